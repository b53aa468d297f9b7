"""File system helpers for any storage that Spark supports: local disk, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from fleetlens.session import new_scratch_path


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's configuration."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Normalize `path` to a fully qualified URI with a trailing slash."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString().rstrip("/") + "/"


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains Spark's `_SUCCESS` marker."""
    fs, marker_path = hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it doesn't exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(jvm_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it doesn't exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return None
    stream = fs.open(jvm_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named staging directory and delete it on exit."""
    staging_dir = new_scratch_path(spark, "staging")
    fs, jvm_path = hadoop_path(spark, staging_dir)
    fs.mkdirs(jvm_path)
    try:
        yield staging_dir
    finally:
        fs.delete(jvm_path, True)
