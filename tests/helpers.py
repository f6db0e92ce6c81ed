"""Helpers for building test inputs and comparing results."""

import gzip
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clipledger.sources.schemas import OFFLINE_COLUMNS

LEDGER_ARROW_SCHEMA = pa.schema([(column, pa.string()) for column in OFFLINE_COLUMNS])
UPDATES_ARROW_SCHEMA = pa.schema(
    [
        ("update_id", pa.int64()),
        ("reported_at", pa.timestamp("us")),
        *LEDGER_ARROW_SCHEMA,
    ]
)
LINES_ARROW_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]
)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_ledger_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(rows, LEDGER_ARROW_SCHEMA))


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("o*line_*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_tuples(rows):
    """Convert a DataFrame, an Arrow table or an iterable of rows to a list of tuples."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates. Floats may differ only by summation error."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), [
            (position, float(f"{value:.9g}"))
            for position, value in enumerate(row)
            if isinstance(value, float)
        ]

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, data_dir, query):
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def write_file(path, lines):
    """Write lines to a text file, gzipped if the suffix is ``.gz``, and return the path as a string."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def read_part_files(path):
    """Return one list of lines per file, for a single file or a directory's part files sorted by name."""
    parts = sorted(Path(path).glob("part-*")) if Path(path).is_dir() else [Path(path)]
    contents = (
        (
            gzip.decompress(part.read_bytes())
            if part.suffix == ".gz"
            else part.read_bytes()
        )
        for part in parts
    )
    return [content.decode().split("\n")[:-1] for content in contents]


def read_lines(path):
    return [line for part in read_part_files(path) for line in part]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_stages(spark, action):
    """Run ``action`` and return Spark's status data for each of its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    # In a long session Spark quickly evicts skipped stages. They did no work, so they can be ignored.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a specific point."""


def stop(*_, **__):
    raise SimulatedCrash
