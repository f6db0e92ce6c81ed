"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS_ARROW_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
LABELS_ARROW_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
)
PAGES_ARROW_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string())])

SYLLABLES = ("ka", "mi", "to", "ra", "nu", "se", "lo", "vi", "da", "pe", "gu", "zo")

# Names that collide with the operators' intermediate columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "values",
        "key",
        "node",
        "root",
        "group",
        "size",
        "count",
        "draw",
        "copies",
        "starts",
        "origin",
        "id",
    ),
    *(
        "label",
        "digest",
        "fingerprint",
        "weight",
        "target",
        "threshold",
        "budget",
        "_salt",
        "a.b",
        "c`d",
    ),
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_texts():
    """Return texts that every operator must handle: null, blank, short, non-ASCII, control characters, very long."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a",
        "12 345 !?",
        "Ünï çödé 漢字 🙂  x\x1cy\x00z \x85",
        "same " * 5000,
        "x" * 150_000,
        generate_text("very long", 40_000),
    ]


def table(rows, schema=DOCUMENTS_ARROW_SCHEMA):
    """Build an Arrow table from rows, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def make_df(spark, rows, schema=DOCUMENTS_ARROW_SCHEMA, partitions=3):
    return spark.createDataFrame(table(rows, schema)).repartition(partitions)


def with_conflicting_columns(docs, *extra_columns):
    return docs.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        ),
    )


def write_tables(folder, documents=(), labels=(), pages=()):
    tables = {
        "documents": table(documents),
        "labels": table(labels, LABELS_ARROW_SCHEMA),
        "pages": table(pages, PAGES_ARROW_SCHEMA),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(
        zip(*(values.to_pylist() for values in arrow_table.columns), strict=True)
    )


def make_labelled_df(spark, rows, label_type="int", partitions=3):
    return spark.createDataFrame(rows, f"text string, label {label_type}").repartition(
        partitions
    )


def evaluate_column(spark, column, texts):
    """Evaluate a column expression on ``texts`` in a DataFrame with conflicting column names, preserving order."""
    docs = with_conflicting_columns(make_df(spark, list(enumerate(texts))))
    return [value for _, value in sorted(docs.select("doc_id", column).collect())]


def generate_low_quality_text(seed, num_words):
    """Generate symbol-heavy, all-uppercase or repetitive text, depending on the seed."""
    text = generate_text(seed, num_words)
    return (
        text.replace(" ", "### "),
        text.upper(),
        f"{generate_text(seed, 6)} " * (num_words // 6),
    )[seed % 3]


def generate_quality_samples(seeds):
    """Generate (text, label) rows, one fifth of which are low quality."""
    return [
        (
            (generate_text(seed, 40 + seed % 150), 1)
            if seed % 5
            else (generate_low_quality_text(seed, 40 + seed % 150), 0)
        )
        for seed in seeds
    ]
