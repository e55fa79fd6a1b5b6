"""CSV files against the rows that they were written from, cut into blocks of a few bytes."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import types as T

from foldwise.sources.csv import read_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("x", T.DoubleType()), T.StructField("last", T.StringType())])
TEXTS = ["plain", " outer spaces ", 'a "quoted" word', "comma, comma", "two\nlines", "\n\n\nmany\n\n" + "long " * 60 + "\n", "é日本\r\nnext", '"', '""\n""', "tab\t", None,
         "\\", 'back\\"slash', "Na", "null", "NaN", "#no comment", "ends with return\r", "x" * 500]
NUMBERS = [0.1, -1e-300, 1 / 3, None, 1.7976931348623157e308, 5.0]


def rows(n: int) -> list[tuple]:
    return [(i, TEXTS[i % len(TEXTS)], NUMBERS[i % len(NUMBERS)], TEXTS[i * 7 % len(TEXTS)]) for i in range(n)]


def write(path, data, end="\n", names=SCHEMA.names, quoting=csv.QUOTE_MINIMAL) -> None:
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=end, quoting=quoting)
        writer.writerow(names)
        writer.writerows([["" if cell is None else repr(cell) if isinstance(cell, float) else cell for cell in row] for row in data])


@pytest.fixture(params=[40, 1000, 1 << 27])
def blocks(spark, request):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_every_cell_survives(spark, tmp_path, blocks, end):
    data = rows(150)
    write(tmp_path / "one.csv", data[:100], end)
    write(tmp_path / "two.csv", data[100:] + data[100:], end, quoting=csv.QUOTE_ALL)
    found = [tuple(row) for row in read_csv(spark, str(tmp_path), SCHEMA).collect()]
    assert sorted(found, key=str) == sorted(data + data[100:], key=str)


def test_missing_cells_and_other_columns(spark, tmp_path):
    write(tmp_path / "a.csv", [("NA", 7, "", "NA"), ("x", 8, "1", "")], names=["Last", "ID", "x", "text"], quoting=csv.QUOTE_ALL)
    schema = T.StructType([field for field in SCHEMA if field.name != "x"])
    assert sorted(map(tuple, read_csv(spark, str(tmp_path), schema).collect())) == [(7, None, None), (8, None, "x")]
    with pytest.raises(ValueError, match="missing"):
        read_csv(spark, str(tmp_path), T.StructType([*schema, T.StructField("other", T.StringType())]))


@pytest.mark.parametrize("row", [("one", "a", "1", "b"), ("1", "a"), ("1", "a", "2", "b", "c")])
def test_cells_that_do_not_fit_stop_the_job(spark, tmp_path, row):
    write(tmp_path / "a.csv", [row])
    with pytest.raises(Exception, match="(?i)cast|malformed"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_files_with_different_headers_stop_the_job(spark, tmp_path):
    write(tmp_path / "a.csv", rows(3))
    write(tmp_path / "b.csv", rows(3), names=["id", "x", "text", "last"])
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()
