"""A columnar copy of a raw table: build it once, reuse it while the source stays as it is."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def source_state(spark: SparkSession, path: str) -> str:
    """A name that changes when the file or folder is rewritten or gets other files."""
    fs, hadoop = _file_system(spark, path)
    size = fs.getContentSummary(hadoop)
    return f"{fs.getFileStatus(hadoop).getModificationTime()}-{size.getFileCount()}-{size.getLength()}"


def complete_copy(spark: SparkSession, folder: str, state: str) -> str | None:
    """A copy of that state whose writer committed it, i.e. one with ``_SUCCESS``; None if there is none."""
    fs, pattern = _file_system(spark, f"{folder}/{state}-*/_SUCCESS")
    found = fs.globStatus(pattern)
    return min((str(status.getPath().getParent()) for status in found or ()), default=None)


def cached_table(spark: SparkSession, source: str, folder: str, source_format: str = "parquet") -> DataFrame:
    """Return the table at ``source`` through a columnar copy in ``folder``.

    The first call writes the copy, later calls read it without touching the source's rows. A source that has changed gets a
    new copy. Copies that an interrupted run left incomplete are never read; each copy has a folder of its own, and none is removed.
    """
    state = source_state(spark, source)
    path = complete_copy(spark, folder, state)
    if path is None:
        path = f"{folder}/{state}-{uuid.uuid4().hex[:12]}"
        spark.read.format(source_format).load(source).write.parquet(path)
    return spark.read.parquet(path)
