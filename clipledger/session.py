"""Spark session utilities and the shared directory for intermediate results."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clipledger.files import get_input_size_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Clean up unreferenced checkpoints so that they do not accumulate in long-running streams.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Target rows per task. Sorting or aggregating this many ledger rows takes a few hundred megabytes.
TASK_ROWS = 1_000_000

# Approximate size of a ledger row in a Parquet or gzip file.
FILE_BYTES_PER_ROW = 10

Result = TypeVar("Result")


def build_session(
    app_name: str, *, hive: bool = False, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving the master and cluster sizing to ``spark-submit``.

    With ``hive`` the session uses the Hive metastore, so catalog tables outlive the application. In local mode,
    shuffle partitions default to one per core because streaming queries keep state in every partition.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.enableHiveSupport() if hive else builder).getOrCreate()
    if _is_local_master(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        spark.conf.set(PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    A checkpoint directory is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local_master(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clipledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def tasks_for(rows: DataFrame) -> int:
    """Return a shuffle partition count targeting ``TASK_ROWS`` rows each, with the session's count as the minimum."""
    return max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(rows.count() / TASK_ROWS)
    )


def auto_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily size shuffles to about ``TASK_ROWS`` rows per partition, based on the input file size of ``rows``.

    Unlike an explicit repartition, this preserves map-side aggregation of hot keys. The estimate needs no scan,
    and AQE coalesces small partitions if it is too high.
    """
    spark = rows.sparkSession
    num_tasks = max(
        get_shuffle_partitions(spark),
        math.ceil(get_input_size_bytes(rows) / FILE_BYTES_PER_ROW / TASK_ROWS),
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_tasks,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return default_settings(spark, settings)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all cores when a scan has too few splits, as with a single gzip file.

    Scans with enough parallelism are returned unchanged, without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result], at_once: int = 5
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local_master(spark: SparkSession) -> bool:
    return (
        re.fullmatch(r"local(-cluster)?(\[.*])?", spark.sparkContext.master) is not None
    )
