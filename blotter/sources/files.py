"""Utilities for small files on any file system Spark is configured for: local, HDFS or an object store."""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from blotter.errors import MissingArtifactError


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find_first_existing_path(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return the first candidate path that exists."""
    paths = list(paths)
    existing_path = next((path for path in paths if exists(spark, path)), None)
    if existing_path is None:
        raise MissingArtifactError(f"None of these exists: {', '.join(paths)}")
    return existing_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """The sorted names in a folder, without hidden ones; none if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_files(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the non-hidden files under `directory` as sorted full paths."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    statuses = fs.listFiles(hadoop_path, True)
    paths = []
    while statuses.hasNext():
        paths.append(statuses.next().getPath().toString())
    return sorted(
        path for path in paths if not path.rpartition("/")[2].startswith((".", "_"))
    )


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial write."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        rename_enum = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_class = _get_java_class(spark, "org.apache.hadoop.fs.FileContext")
        file_context_class.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, target_path, options
        )


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted when the application exits."""
    temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir
