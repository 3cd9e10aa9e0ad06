"""Path utilities for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_file_system_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a location with its scheme and authority, so that it resolves the same way on every node."""
    fs, path = get_file_system_and_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of the existing paths that match a glob pattern."""
    fs, path = get_file_system_and_path(spark, pattern)
    statuses = fs.globStatus(path)
    return sorted(status.getPath().toString() for status in statuses or ())


def list_committed_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Return the directories that match a glob pattern and contain a `_SUCCESS` marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]
