"""Small-file I/O and directory listings, using the same Hadoop file systems as Spark."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str, *names: str) -> str:
    """Append the path segments ``names`` to ``folder``, which may be a URI."""
    return "/".join((str(folder).rstrip("/"), *names))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, so that every application resolves it to the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, excluding those Spark treats as hidden, or [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's input files, or 0 if it is not file-backed."""
    jvm = rows.sparkSession._jvm
    hadoop_conf = rows.sparkSession._jsc.hadoopConfiguration()
    path_class = jvm.org.apache.hadoop.fs.Path
    uri_class = jvm.java.net.URI
    input_paths = (path_class(uri_class(file_uri)) for file_uri in rows.inputFiles())
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
        for path in input_paths
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically, so readers see either the previous file or the complete new one."""
    fs_package, (fs, target_path) = spark._jvm.org.apache.hadoop.fs, _get_fs_and_path(
        spark, path
    )
    temp_path = fs_package.Path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path.toString(), text)
    if not fs.rename(temp_path, target_path):
        rename_options = spark.sparkContext._gateway.new_array(
            fs_package.Options.Rename, 1
        )
        rename_options[0] = fs_package.Options.Rename.OVERWRITE
        fs_package.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, target_path, rename_options
        )


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small file in ``folder``, raising ``FileExistsError`` if it already exists."""
    temp_path = join_path(folder, f"_draft-{uuid.uuid4().hex}")
    path = join_path(folder, name)
    write_text(spark, temp_path, text)
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], target_path
    ):
        raise FileExistsError(f"another run has already written {path}")


def publish_version(
    spark: SparkSession, folder: str, version: int, content: dict
) -> None:
    """Write a new versioned JSON file to ``folder``. Existing versions are never modified."""
    publish_text(
        spark,
        folder,
        f"{version:012d}.json",
        json.dumps({"version": version, **content}, indent=2),
    )


def read_latest_version(spark: SparkSession, folder: str) -> dict | None:
    """Return the ``version`` and content of the latest versioned JSON file in ``folder``, or None if there is none."""
    names = list_names(spark, folder)
    return json.loads(read_text(spark, join_path(folder, names[-1]))) if names else None


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
