"""Intermediate tables, stored in the cluster's shared scratch directory so they survive executor loss."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from clipledger.session import new_scratch_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the scratch directory and read it back.

    This truncates the lineage and, unlike a checkpoint, gives downstream plans column pruning and accurate size
    statistics. The shuffle files for ``df`` are released immediately. The table is deleted on application exit.
    """
    spark = df.sparkSession
    output_path = new_scratch_path(spark, label)
    with _shuffle_cleanup_enabled(spark):
        df.write.mode("errorifexists").parquet(output_path)
    fs, hadoop_path = _get_fs_and_path(spark, output_path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(output_path)


def write_scratch_file(
    spark: SparkSession, content: bytes, label: str, suffix: str
) -> str:
    """Create a small file in the scratch directory and return its path. It is deleted on application exit."""
    fs, hadoop_path = _get_fs_and_path(spark, new_scratch_path(spark, label) + suffix)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
