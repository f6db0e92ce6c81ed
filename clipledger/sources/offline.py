"""Reader for the offline (in-store) ledger: plain or gzip CSV with a header, with all columns read as strings.

Raw files are parsed line by line, so an unbalanced quote corrupts only its own row and cannot fail the scan. Lines
end in LF or CRLF. The first line of a file is always treated as its header, and later lines of only spaces are skipped.
Use ``multiline`` for well-formed files whose quoted values may contain line breaks. These are read by Spark's
built-in CSV parser, one task per file.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from clipledger.functions.parsing import with_pushdown_barrier, lower_ascii
from clipledger.sources.schemas import (
    HEADER_NAMES,
    NULL_MARKER,
    OFFLINE_COLUMNS,
    text_schema,
)

STANDARD_POSITIONS = {
    column: position for position, column in enumerate(OFFLINE_COLUMNS)
}

# Matches a comma and the following cell. Possessive quantifiers prevent backtracking, so cells can be any length.
CELL_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'

MULTILINE_OPTIONS = {
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


@dataclass(frozen=True)
class CsvRecords:
    """Batch or streaming CSV ``rows`` with ``file_path`` and ``is_header``. ``cell`` returns a value by position."""

    rows: DataFrame
    cell: Callable[[Column | int], Column]

    @classmethod
    def by_line(
        cls, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> "CsvRecords":
        """Read one record per line, keeping its raw values in ``cells``. Uncompressed files are split across tasks."""
        line = F.col("value")
        df = _with_header_flag(reader.text(paths, lineSep="\n"))
        df = df.withColumn(
            "value",
            F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
                line
            ),
        )
        quote_aware_cells = F.regexp_extract_all(
            F.concat(F.lit(","), line), F.lit(CELL_PATTERN)
        )
        cells = with_pushdown_barrier(
            F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))
        )
        records_df = (
            df.filter(F.col("is_header") | (F.trim(line) != ""))
            .withColumn("cells", cells)
            .drop("value")
        )
        return cls(records_df, lambda position: cell_value(F.get("cells", position)))

    @classmethod
    def across_lines(
        cls, spark: SparkSession, paths: str | list[str], num_columns: int
    ) -> "CsvRecords":
        """Read the first ``num_columns`` cells of each record, allowing line breaks in quoted values."""
        columns = [f"cell_{position}" for position in range(num_columns)]
        reader = spark.read.schema(text_schema(*columns)).options(
            **MULTILINE_OPTIONS, nullValue=NULL_MARKER
        )
        return cls(
            _with_header_flag(reader.csv(paths)),
            lambda position: F.get(F.array(*columns), position),
        )

    def ledger(
        self,
        positions: Mapping[str, int] = STANDARD_POSITIONS,
        refuse: Column | None = None,
    ) -> DataFrame:
        """Return the data rows in the ledger schema. The scan fails if a header matches the ``refuse`` condition."""
        is_data = ~F.col("is_header")
        if refuse is not None:
            expected = ",".join(
                HEADER_NAMES[column] for column in sorted(positions, key=positions.get)
            )
            error_msg = F.format_string(
                f"the header of %s does not have the columns {expected} in place",
                "file_path",
            )
            is_data = (
                F.when(is_data, True)
                .when(refuse, F.raise_error(error_msg))
                .otherwise(False)
            )
        return self.rows.filter(is_data).select(
            *(self.cell(positions[name]).alias(name) for name in OFFLINE_COLUMNS)
        )

    def departs_from(
        self, positions: Mapping[str, int], required: tuple[str, ...] = ()
    ) -> Column:
        """Flag headers that have the wrong ledger column, or lack a ``required`` one, at any of the ``positions``."""
        expected = {
            column: header_name.lower() for column, header_name in HEADER_NAMES.items()
        }

        def is_mismatch(column: str) -> Column:
            actual = lower_ascii(F.trim(self.cell(positions[column])))
            return ~actual.eqNullSafe(expected[column]) & (
                F.lit(column in required) | actual.isin(*expected.values())
            )

        return reduce(or_, map(is_mismatch, positions))


def read_offline_csv(
    spark: SparkSession,
    paths: str | list[str],
    *,
    by_header: bool = False,
    needs_date: bool = False,
    refuse_reordered: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read ledger rows from CSV files or directories. Missing cells become null and extra cells are dropped.

    Columns are read in the standard order by default. With ``refuse_reordered``, a reordered header fails the scan.
    With ``by_header``, the order is inferred from the first file's header, and a file with a different order fails
    the scan. In that mode, a missing ``Date`` column yields a null ``date_used`` unless ``needs_date`` requires it.
    """
    required = (
        OFFLINE_COLUMNS if needs_date else OFFLINE_COLUMNS[:-1] if by_header else ()
    )
    positions = (
        _read_header_positions(spark, paths, required)
        if by_header
        else STANDARD_POSITIONS
    )
    num_columns = max(positions.values()) + 1
    records = (
        CsvRecords.across_lines(spark, paths, num_columns)
        if multiline
        else CsvRecords.by_line(spark.read, paths)
    )
    return records.ledger(
        positions,
        (
            records.departs_from(positions, required)
            if required or refuse_reordered
            else None
        ),
    )


def cell_value(cell: Column) -> Column:
    """Unquote a CSV cell. The null marker (quoted or not) and unquoted empty cells become null."""
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", NULL_MARKER, f'"{NULL_MARKER}"'), None)
        .when(is_quoted, unquoted)
        .otherwise(cell)
    )


def _read_header_positions(
    spark: SparkSession, paths: str | list[str], required: tuple[str, ...]
) -> Mapping[str, int]:
    """Map columns to their positions in one file's header. A missing ``Date`` maps to one past the last cell."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(CELL_PATTERN))
    first_block_df = spark.read.text(paths).filter(
        F.col("_metadata.file_block_start") == 0
    )
    header = first_block_df.select(F.transform(cells, cell_value)).first()
    if header is None:
        return STANDARD_POSITIONS
    names = [(name or "").strip().lower() for name in header[0]]
    positions = {
        column: names.index(name.lower())
        for column, name in HEADER_NAMES.items()
        if name.lower() in names
    }
    if missing := [
        HEADER_NAMES[column] for column in required if column not in positions
    ]:
        raise ValueError(f"the CSV header lacks {', '.join(missing)}")
    return {"date_used": len(names)} | positions


def _with_header_flag(df: DataFrame) -> DataFrame:
    """Add ``file_path`` and an ``is_header`` flag that marks the first record of each file.

    Spark does not expose line numbers, and a task may read many files, so an Arrow UDF detects block boundaries
    from an 8-byte hash of each record's file block. The text stays in the JVM, and no shuffle is needed.
    """

    def is_block_start(block_hashes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = None
        for batch in map(np.asarray, block_hashes):
            yield pa.array(
                np.append(batch[0] != previous_hash, batch[1:] != batch[:-1])
            )
            previous_hash = batch[-1]

    path = F.col("_metadata.file_path")
    offset = F.col("_metadata.file_block_start")
    is_header = F.arrow_udf(is_block_start, "boolean")(F.xxhash64(path, offset)) & (
        offset == 0
    )
    # Prevent predicate pushdown, or a file's first record to pass the filter would be mistaken for its header.
    record = with_pushdown_barrier(
        F.struct(*df.columns, path.alias("file_path"), is_header.alias("is_header"))
    )
    return df.select(record.alias("record")).select("record.*")
