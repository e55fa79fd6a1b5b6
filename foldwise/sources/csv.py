"""Read CSV files into typed tables in parallel, also where cells hold line breaks.

A line break ends a record only outside quotes, so a file can't be cut at any line. A first pass counts the quotes in each
block of a file. Their running sum tells whether a block starts inside a quoted cell; with that, each task finds the
records of its own blocks. Only the pieces of records that cross from one block to the next are brought together.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.session import ensure_checkpoint_dir

#: Cells that are missing values, quoted or not.
MISSING = ("", "NA")
_OUT = {"record": pa.string(), "file": pa.string(), "block": pa.int64(), "starts": pa.bool_()}


class _Block:
    """The lines of one block: where quotes are open, and the lines of a record that spans several."""

    def __init__(self, file: str, start: int, inside: bool) -> None:
        self.place, self.open = (file, start), inside
        self.lines, self.starts = [], not inside

    def piece(self) -> tuple:
        return "\n".join(self.lines), *self.place, self.starts

    def read(self, lines: pa.Array) -> tuple[pa.Array, list[tuple]]:
        """The records of one line, and rows for those of several lines, with a place if they began in an earlier block."""
        after = (self.open + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2 == 1
        before = np.append(self.open, after[:-1])
        rows = []
        for i in np.flatnonzero(before | after).tolist():
            self.lines.append(lines[i].as_py())
            if not after[i]:
                rows.append(("\n".join(self.lines), None, None, None) if self.starts else self.piece())
                self.lines, self.starts = [], True
        self.open = bool(after[-1])
        return lines.filter(pa.array(~before & ~after)), rows


def _records(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Records of a stream of (file, block, inside, line); pieces of records that cross blocks come with their place."""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _OUT.values())], list(_OUT))

    block = None
    for batch in batches:
        files, starts, inside, lines = batch.columns
        numbers = starts.to_numpy()
        new = np.ones(len(lines), bool)
        new[1:] = np.diff(numbers) != 0
        new[1:] |= pc.not_equal(files.slice(1), files.slice(0, len(files) - 1)).to_numpy(zero_copy_only=False)
        bounds = [*np.flatnonzero(new).tolist(), len(lines)]
        for low, high in zip(bounds, bounds[1:]):
            place = (files[low].as_py(), int(numbers[low]))
            if block is None or block.place != place:
                if block is not None and block.lines:
                    yield table([block.piece()])
                block = _Block(*place, inside[low].as_py())
                if place[1] == 0:
                    found = next(csv.reader([lines[low].as_py().removeprefix("﻿").removesuffix("\r")]), [])
                    if found != names:
                        raise ValueError(f"{place[0]}: the header is {found}, other files have {names}")
                    low += 1
            if low < high:
                single, rows = block.read(lines.slice(low, high - low))
                yield pa.RecordBatch.from_arrays([single, *(pa.nulls(len(single), t) for t in list(_OUT.values())[1:])], list(_OUT))
                if rows:
                    yield table(rows)
    if block is not None and block.lines:
        yield table([block.piece()])


def csv_records(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """(record): every record of the CSV files in ``path`` as text, without their headers, which must hold ``names``."""
    ensure_checkpoint_dir(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    quotes = F.char_length("line") - F.char_length(F.replace("line", F.lit('"'), F.lit("")))
    order = Window.partitionBy("file").orderBy("block")
    before = F.coalesce(F.sum("quotes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).select("file", "block", (before % 2 == 1).alias("inside"))
    # One row for each block of 128 MB or so: 100 TB have less than a million.
    blocks = blocks.withColumn("cut", F.col("inside") | F.coalesce(F.lead("inside").over(order), F.lit(False))).checkpoint()
    schema = "record string, file string, block long, starts boolean"

    def found(part: DataFrame) -> DataFrame:
        rows = lines.join(F.broadcast(part), ["file", "block"]).select("file", "block", "inside", "line")
        return rows.mapInArrow(lambda batches: _records(batches, names), schema)

    pieces = found(blocks.where("cut")).where("block is not null")
    record = F.sum(F.col("starts").cast("int")).over(Window.partitionBy("file").orderBy("block", "starts"))
    joined = pieces.withColumn("number", record).groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("block", "record"))).alias("pieces"))
    crossing = joined.select(F.array_join(F.col("pieces.record"), "\n").alias("record"))
    records = found(blocks).where("block is null").select("record").unionByName(crossing)
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header as a table with the columns of ``schema``, matched by name.

    Cells are separated by commas and may be quoted; quotes in them are doubled. Empty cells and ``NA`` are missing, quoted
    or not; all other text stays as it is, with its spaces and line breaks. Every file needs the same header. A column that
    the files lack, a cell that does not fit its type or a record with too few or too many cells stops the job; columns that
    ``schema`` does not name are left out.
    """
    names = spark.read.option("header", True).option("lineSep", "\n").csv(path).columns
    names[-1:] = [name.removesuffix("\r") for name in names[-1:]]
    places = {name.lower(): i for i, name in enumerate(names)}
    missing = [field.name for field in schema if field.name.lower() not in places]
    if missing:
        raise ValueError(f"{path}: columns missing from the files: {missing}")
    cells = F.from_csv("record", ", ".join(f"c{i} STRING" for i in range(len(names))),
                       {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"})
    parsed = csv_records(spark, path, names).select(cells.alias("cells"))

    def value(field: T.StructField) -> F.Column:
        text = F.col(f"cells.c{places[field.name.lower()]}")
        return F.when(~text.isin(*MISSING), text).cast(field.dataType).alias(field.name)

    return parsed.select(*map(value, schema))
