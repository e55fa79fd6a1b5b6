"""Sources and sinks: image folders, declared-schema reads, file blends, round trips."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np

from pyspark.sql import functions as F
from foldwise.operators.images import score_batches
from foldwise.sources import images
from foldwise.sources.cache import cached_table
from foldwise.streaming.bike import latest_records_stream


def _png_gray(pixels: np.ndarray) -> bytes:
    h, w = pixels.shape

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    raw = b"".join(b"\x00" + pixels[r].tobytes() for r in range(h))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_image_folder_listing_and_decoding(spark, tmp_path):
    rng = np.random.default_rng(1)
    made = {}
    for i, name in enumerate(["a.png", "B.PNG", "sub/c.Png"]):
        arr = rng.integers(0, 256, (3 + i, 5), dtype=np.uint8)
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(_png_gray(arr))
        made[os.path.basename(name)] = arr
    (tmp_path / "notes.txt").write_text("not an image")
    (tmp_path / "png").write_text("no extension")
    (tmp_path / "broken.png").write_bytes(b"made up for the test: no image")
    listed = sorted(r["file_name"] for r in images.list_images(spark, str(tmp_path)).collect())
    assert listed == sorted([*made, "broken.png"])
    read = {r["file_name"]: r for r in images.read_images(spark, str(tmp_path)).collect()}
    broken = read.pop("broken.png")
    assert broken["height"] is None and broken["pixels"] is None and sorted(read) == sorted(made)
    for r in read.values():
        arr = made[r["file_name"]]
        assert (r["height"], r["width"], r["channels"]) == (arr.shape[0], arr.shape[1], 1)
        assert list(r["pixels"]) == arr.reshape(-1).tolist()


def test_scores_arrays_of_every_length(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [3]), (3, None), (4, [4, 5])], "id int, x array<int>")
    scored = score_batches(rows, lambda: lambda x: 2 * x, "x").orderBy("id").collect()
    assert [r["scores"] for r in scored] == [[2, 4], [6], None, [8, 10]]


def test_stream_reads_new_files_of_a_folder_and_resumes(spark, tmp_path, tiny):
    source = str(tmp_path / "bike.parquet")
    rows = spark.read.parquet(f"{tiny}/bike_rentals.parquet")
    early = F.col("recorded_at") < F.lit("2012-01-01").cast("timestamp_ntz")
    places = source, str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    rows.where(early).repartition(3).write.parquet(source)
    latest_records_stream(spark, *places)
    rows.where(~early).write.mode("append").parquet(source)
    got = latest_records_stream(spark, *places)
    want = rows.groupBy("datetime", "station_id").agg(F.max("recorded_at"), F.count("*"))
    assert sorted(map(tuple, got.select("datetime", "station_id", "recorded_at", "copies").collect())) == sorted(map(tuple, want.collect()))


def test_a_copy_is_reused_until_its_source_changes(spark, tmp_path):
    source, folder = str(tmp_path / "table"), str(tmp_path / "copies")
    spark.range(5).write.parquet(source)
    assert cached_table(spark, source, folder).count() == 5
    (copy,) = (tmp_path / "copies").iterdir()
    assert cached_table(spark, source, folder).inputFiles()[0].split("/")[-2] == copy.name
    (copy / "_SUCCESS").unlink()  # as an interrupted run leaves it
    assert cached_table(spark, source, folder).inputFiles()[0].split("/")[-2] != copy.name
    spark.range(3).write.mode("append").parquet(source)
    assert cached_table(spark, source, folder).count() == 8
