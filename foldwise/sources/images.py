"""Image folders as tables: listing by extension and decoding into an image table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

# File extensions treated as images (matched without regard to case).
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png", ".ppm", ".bmp", ".pgm", ".tif")


def _extension_pattern() -> str:
    return r"(?i)(" + "|".join(e.replace(".", r"\.") for e in IMAGE_EXTENSIONS) + r")$"


def list_images(spark: SparkSession, folder: str) -> DataFrame:
    """Paths, names and sizes of the image files under ``folder`` (recursively).

    Only file metadata is read: the binary-file source is projected to its path and
    length columns, so file contents are never loaded.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    name = F.element_at(F.split("path", "/"), -1)
    return files.where(name.rlike(_extension_pattern())).select("path", name.alias("file_name"), "length")


@F.pandas_udf(ArrayType(IntegerType()))
def _rgb_pixels(data: pd.Series, channels: pd.Series) -> pd.Series:
    """Interleaved pixel values in RGB(A) or gray order from bytes in BGR(A) or gray order."""
    def decode(raw: bytes, n: int) -> np.ndarray:
        pixels = np.frombuffer(raw, np.uint8).reshape(-1, n)
        return (pixels[:, [2, 1, 0, *range(3, n)]] if n >= 3 else pixels).ravel().astype(np.int32)

    return pd.Series([decode(raw, n) if raw and n > 0 else None for raw, n in zip(data, channels)], dtype=object)


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Decode image files into (path, file_name, height, width, channels, pixels) with RGB channel order.

    A file that cannot be decoded keeps its row, with nulls in the last four columns.
    """
    img = spark.read.format("image").option("recursiveFileLookup", "true").load(folder).select("image.*")
    name = F.element_at(F.split("origin", "/"), -1)
    read = F.col("height") > 0
    return img.where(name.rlike(_extension_pattern())).select(
        F.col("origin").alias("path"), name.alias("file_name"), F.when(read, F.col("height")).alias("height"),
        F.when(read, F.col("width")).alias("width"), F.when(read, F.col("nChannels")).alias("channels"),
        _rgb_pixels("data", "nChannels").alias("pixels"))
