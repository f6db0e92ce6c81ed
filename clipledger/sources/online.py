"""Reader for the online ledger: comma-delimited text with positional fields.

Unlike CSV, the format has no quoting. Every comma is a delimiter, and only the literal ``null`` is a missing value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.functions.parsing import with_pushdown_barrier, parse_integer
from clipledger.sources.schemas import NULL_MARKER, ONLINE_COLUMNS, ONLINE_HEADER


def read_online_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the plain or gzip files under ``paths`` as rows of ``file_name`` and ``line``."""
    return spark.read.text(paths).select(
        source_file_name(), F.col("value").alias("line")
    )


def list_online_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """List the ``file_name`` and glob-escaped ``path`` of every file under ``paths``.

    This only lists directories; no file is opened.
    """
    escaped_path = F.regexp_replace(
        decode_uri("_metadata.file_path"), r"([\\*?\[\]{}])", r"\\$1"
    )
    return (
        spark.read.format("binaryFile")
        .load(paths)
        .select(source_file_name(), escaped_path.alias("path"))
    )


def source_file_name() -> Column:
    """Return the name of each row's source file."""
    return decode_uri("_metadata.file_name").alias("file_name")


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array with the line's first seven fields and any remainder as an eighth element."""
    return lines_df.withColumn(
        "fields", with_pushdown_barrier(F.split("line", ",", len(ONLINE_COLUMNS) + 1))
    )


def field(name: str) -> Column:
    """Return the raw value of the named field from the ``fields`` array."""
    return F.get("fields", ONLINE_COLUMNS.index(name))


def is_header() -> Column:
    """Flag header lines, which can appear anywhere in concatenated files."""
    return F.col("line") == ONLINE_HEADER


def is_short() -> Column:
    """Flag lines whose ``fields`` array has fewer than seven elements."""
    return F.size("fields") < len(ONLINE_COLUMNS)


def parse_online_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a batch or stream of lines into ledger rows, dropping headers and lines with too few fields.

    ``merchant_id`` is parsed as an integer, or null if invalid. The other fields remain strings.
    """
    columns = {
        name: F.when(field(name) != NULL_MARKER, field(name)) for name in ONLINE_COLUMNS
    }
    columns["merchant_id"] = parse_integer(field("merchant_id"))
    valid_df = with_fields(lines_df.filter(~is_header())).filter(~is_short())
    return valid_df.select(*(column.alias(name) for name, column in columns.items()))


def filter_short_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that ``parse_online_lines`` rejects for having too few fields, with their file names."""
    before_last_field = F.substring_index("line", ",", len(ONLINE_COLUMNS) - 1)
    return lines_df.filter(before_last_field == F.col("line")).select(
        "file_name", "line"
    )


def decode_uri(uri: Column | str) -> Column:
    """Decode a percent-encoded file path or name, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
