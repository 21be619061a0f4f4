"""Names of entries in, and small files written to, any storage that Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of the entries of ``folder``; none if it does not exist."""
    path, system = _path(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(path)) if system.exists(path) else []


def write_new_file(spark: SparkSession, path: str, content: str = "") -> None:
    """Write a small text file; fails if ``path`` exists."""
    target, system = _path(spark, path)
    stream = system.create(target, False)
    try:
        stream.write(bytearray(content.encode("utf-8")))
    finally:
        stream.close()
