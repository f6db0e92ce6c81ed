"""Global row numbers and running totals, computed without shuffling all rows to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipledger.session import materialize, get_shuffle_partitions

REPORT_LENGTH = 10


def top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, *, per: str | None = None
) -> DataFrame:
    """Return the top ``limit`` rows overall, or within each ``per`` group, with the row number in ``place``.

    In both cases Spark applies the limit to each input partition before the shuffle, so large groups do not
    cause task skew.
    """
    if per is None:
        return (
            df.orderBy(*order_by)
            .limit(limit)
            .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
        )
    row_number = F.row_number().over(Window.partitionBy(per).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_range_ids(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` into roughly equal partitions and add the partition ID as ``_range``."""
    return df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())


def repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Give each ``_range`` its own partition. A window's default hash partitioning would put several in one task."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "_range")


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its grand total as ``<name>_total``.

    ``order_by`` must have no ties. Rows are range-partitioned and summed in parallel, and each range is offset
    by the total of the preceding ranges. Range boundaries are sampled, so the partitioned data is materialized
    before it is read twice. The broadcast offsets table has one row per shuffle partition.
    """
    partitioned = materialize(with_range_ids(df, order_by))
    range_totals = partitioned.groupBy("_range").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    cumulative_window = Window.orderBy("_range")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = range_totals.select(
        "_range",
        F.struct(
            *(
                (F.sum(name).over(cumulative_window) - F.col(name)).alias(name)
                for name in measures
            )
        ).alias("_start"),
        *(F.sum(name).over(global_window).alias(f"{name}_total") for name in measures),
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.col("_start")[name] + F.sum(measure).over(partition_window)
        for name, measure in measures.items()
    }
    return (
        repartition_by_range_id(partitioned)
        .join(F.broadcast(offsets), "_range")
        .withColumns(running_totals)
        .drop("_range", "_start")
    )


def with_row_numbers(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a global, 1-based row number as ``place``. ``order_by`` must have no ties."""
    return with_running_totals(df, order_by, {"place": F.lit(1)}).drop("place_total")
