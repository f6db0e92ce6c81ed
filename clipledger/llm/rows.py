"""Row identity and skew-safe join helpers, implemented with DataFrame functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.session import get_shuffle_partitions

# Number of salts a hot key gets for each average-sized partition its rows would fill.
SALTS_PER_PARTITION = 4


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def utf8_bytes_or_empty(name: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as the empty string."""
    return text_or_empty(name).cast("binary")


def unique_column_name(df: DataFrame, suffix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * max(map(len, df.columns)) + suffix


def row_identity(id_column: str, text_column: str) -> Column:
    """Build a compact struct that identifies a row and acts as its sort key; its ``id`` field holds the row's id.

    Rows sort by id, nulls last. Ties are broken by a content hash, so the order is independent of partitioning.
    Rows that are equal in every column have the same identity.
    """
    content_hash = F.xxhash64(text_or_empty(text_column), F.struct("*").cast("string"))
    doc_id = column(id_column)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        content_hash.alias("content"),
    )


def filter_by_identity(
    docs: DataFrame, identity: Column, identities_df: DataFrame
) -> DataFrame:
    """Deduplicate ``docs`` and keep the rows whose ``identity`` appears in the ``row`` column of ``identities_df``."""
    keyed_df = docs.select(identity.alias("row"), F.struct("*").alias("values"))
    return (
        keyed_df.dropDuplicates(["row"])
        .join(identities_df.hint("merge"), "row", "left_semi")
        .select("values.*")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    counted: bool = False
) -> DataFrame:
    """Inner- or left-join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key, salting hot keys.

    A key is hot if it has more rows than an average shuffle partition, so there are fewer hot keys than partitions.
    Only these keys are broadcast. Their rows are salted by a hash of ``spread_by``, and their lookup rows are
    replicated for each salt. Counting keys rescans ``df`` unless ``counted`` is set, in which case ``lookup_df``
    must provide the ``count`` of every key that is not rare.
    """
    key_counts_df = (
        lookup_df.select(key, "count") if counted else df.groupBy(key).count()
    )
    total_df = key_counts_df.agg(F.sum("count")) if counted else df.agg(F.count("*"))
    skew_ratio = (
        F.col("count") * get_shuffle_partitions(df.sparkSession) / total_df.scalar()
    )
    hot_keys_df = F.broadcast(
        key_counts_df.filter(skew_ratio > 1).select(
            key, F.ceil(skew_ratio * SALTS_PER_PARTITION).alias("_salts")
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [key, "_salt"], how)
        .drop("_salt")
    )
