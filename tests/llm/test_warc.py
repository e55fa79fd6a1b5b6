"""WARC archives: exact round trips of pages, with shared, small, null and repeated ones."""

import gzip
import hashlib
import io
import os

import pytest

from foldwise.llm import warc
from foldwise.session import new_work_dir

LONG, OTHER = "é" * 700, "<p>\r\n\r\nWARC/1.1\r\n</p>" * 90
PAGES = [(1, "http://a.example/ x\n", LONG), (5, None, LONG), (3, "http://a.example/3", LONG), (3, "http://a.example/3", LONG),
         (5, None, LONG), (7, "u", OTHER), (8, "u", ""), (9, "u", None), (10, "u", "small"), (11, "u", "small"), (None, "n", LONG),
         (12, "u", "x" * 300_000), (13, "u", "a" * 999), (14, "u", "a" * 999), (15, "u", "b" * 1000), (16, "u", "b" * 1000)]


@pytest.fixture(scope="module")
def archive(spark):
    folder = new_work_dir(spark, "test-archives")
    pages = spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, digest string").repartition(5)
    return folder, warc.write_warc(pages, folder, file_bytes=900).collect()


def test_pages_come_back_whole(spark, archive):
    rows = warc.read_warc(spark, archive[0]).collect()
    payloads = {row.record_id: bytes(row.payload) for row in rows if row.record_type == "response"}
    assert len({row.record_id for row in rows}) == len(PAGES)
    back = [(row.page_id and int(row.page_id), payloads[row.refers_to or row.record_id]) for row in rows]
    assert sorted(back, key=str) == sorted(((key, (html or "").encode()) for key, _, html in PAGES), key=str)
    for row in rows:
        payload = payloads[row.refers_to or row.record_id]
        assert row.payload_bytes == len(payload) and row.payload_digest == hashlib.sha1(payload).hexdigest()


def test_shared_payloads_are_stored_with_the_greatest_key(spark, archive):
    rows = warc.read_warc(spark, archive[0]).collect()
    found = sorted((str(row.page_id), row.record_type, row.refers_to_page) for row in rows if row.payload_bytes in (1000, 1400))
    assert found == [("1", "revisit", "5"), ("15", "revisit", "16"), ("16", "response", None), ("3", "revisit", "5"), ("3", "revisit", "5"),
                     ("5", "response", None), ("5", "revisit", "5"), ("None", "revisit", "5")]
    assert all(row.record_type == "response" for row in rows if row.payload_bytes < 1000)


def test_files_are_rolled_named_and_listed(archive):
    folder, files = archive
    folder = folder.removeprefix("file:")
    assert len(files) > 2 and sorted(name for name in os.listdir(folder) if name.endswith(".gz")) == sorted(row.file for row in files)
    assert not os.listdir(f"{folder}/_temporary")
    for row in files:
        with open(f"{folder}/{row.file}", "rb") as file:
            data = file.read()
        assert len(data) == row.bytes and hashlib.sha1(data).hexdigest() == row.sha1
        assert row.bytes <= 900 or row.records == 2  # the file's own record and one that is larger alone
        assert gzip.decompress(data).count(b"WARC-Record-ID") == row.records


def test_the_same_pages_give_the_same_files(spark, archive):
    pages = spark.createDataFrame(PAGES[::-1], "page_id long, url string, html string")
    again = warc.write_warc(pages.repartition(5), new_work_dir(spark, "test-archives"), file_bytes=900).collect()
    assert sorted(row.sha1 for row in again) == sorted(row.sha1 for row in archive[1])


def test_damaged_files_stop_the_reader(archive):
    folder, files = archive
    with gzip.open(f"{folder.removeprefix('file:')}/{files[0].file}") as file:
        data = file.read()
    with pytest.raises(ValueError, match="cut short"):
        list(warc.read_records(io.BytesIO(gzip.compress(data[:-3]))))


def test_no_pages_make_an_empty_archive(spark):
    folder = new_work_dir(spark, "test-archives")
    assert warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder).count() == 0
    assert warc.read_warc(spark, folder).count() == 0
