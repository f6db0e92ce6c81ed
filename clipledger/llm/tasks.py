"""Helpers for running Python code on Arrow batches in Spark tasks with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

import clipledger
from clipledger.llm.scratch import write_scratch_file

# Stay below Spark's 64 MiB default: each running task holds several copies of a batch, off-heap and in the worker.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as an Arrow UDF."""
    _configure_session(SparkSession.active())
    return F.arrow_udf(func, from_arrow_type(return_type))


def make_row_udf(
    func: Callable[..., Any], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap a row-wise function as a UDF that receives its input in Arrow batches."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *map(values, columns)), return_type, size=len(columns[0])
        )

    return make_batch_udf(apply, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def values(array: pa.Array) -> Iterator[Any]:
    """Lazily convert an Arrow array to Python values, so a batch of texts is never held in memory twice."""
    return (value.as_py() for value in array)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*map(values, batch.columns), strict=True)


def chunk_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _configure_session(spark: SparkSession) -> None:
    """Ship the library and set the Arrow batch size if unset. The setting stays in place because plans run lazily."""
    _ship_library(spark.sparkContext)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


@cache
def _ship_library(context: SparkContext) -> None:
    """Distribute the package to executors as a zip. Skipped if loaded from an archive, which they already have."""
    package_dir = Path(clipledger.__file__).parent
    buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        context.addPyFile(
            write_scratch_file(
                SparkSession.active(), buffer.getvalue(), package_dir.name, ".zip"
            )
        )
