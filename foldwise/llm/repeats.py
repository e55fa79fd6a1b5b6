"""Remove passages that an earlier document already has.

A passage is a window of a fixed number of consecutive words. Windows are not compared one by one:
shorter anchors are hashed only where a word's position modulo a period lies in a difference cover.
Whatever the two positions of a shared window, some anchor inside it is hashed in both documents, so
documents without a shared anchor need no further work. Around shared anchors every window is hashed with
96 bits, and the smallest key that has it is found by a combinable aggregate; no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.llm.frames import add_columns
from foldwise.llm.words import covered, hash_words, slices
from foldwise.session import ensure_checkpoint_dir

#: Periods and perfect difference sets: each shift modulo the period is the difference of two members.
COVERS = {1: (0,), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18)}

#: Most rows, and most positions in them, of a table that is sent to every executor.
SMALL_ROWS, SMALL_WEIGHT = 1_000_000, 10_000_000


def cover_for(length: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least two fifths of the window."""
    period = max(p for p in COVERS if length - p + 1 >= 0.4 * length)
    return period, COVERS[period]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _take(column: pa.Array, rows: np.ndarray) -> pa.Array:
    return column.take(pa.array(rows))


def shared_anchors(source: DataFrame, length: int) -> DataFrame:
    """(key, positions): where documents hold anchors that occur elsewhere too, and perhaps a few more.

    Anchors are sorted over the cluster by hash and key, which splits a very common one over many tasks;
    equal neighbours are shared. The ends of a batch have unseen neighbours and are passed on.
    """
    period, cover = cover_for(length)
    size = length - period + 1
    at_cover = np.zeros(period, bool)
    at_cover[list(cover)] = True
    kind = source.schema["key"].dataType.simpleString()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column(1))
            start, hashes = words.runs(size)
            text = words.texts()[start]
            position = start - words.first[text]
            chosen = at_cover[position % period] & (words.counts[text] >= length)
            yield pa.RecordBatch.from_arrays(
                [_signed(hashes[chosen]), _take(batch.column(0), text[chosen]), pa.array(position[chosen].astype(np.int32))],
                ["anchor", "key", "position"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor = batch.column(0).to_numpy()
            same = np.ones(len(anchor) + 1, bool)
            same[1:-1] = anchor[1:] == anchor[:-1]
            yield batch.select([1, 2]).filter(pa.array(same[1:] | same[:-1]))

    return (source.mapInArrow(anchors, f"anchor long, key {kind}, position int")
            .repartitionByRange("anchor", "key").sortWithinPartitions("anchor", "key")
            .mapInArrow(repeated, f"key {kind}, position int")
            .groupBy("key").agg(F.collect_set("position").alias("positions")))


def windows_near(candidates: DataFrame, length: int) -> DataFrame:
    """(high, low, key, place) of every window that holds one of its document's shared anchors.

    ``high`` and ``low`` are the window's hash of 96 bits, ``place`` its first word with a check of the text above it,
    as several texts may have one key.
    """
    size = length - cover_for(length)[0] + 1
    kind = candidates.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column(1))
            positions = batch.column(2)
            text = np.repeat(np.arange(batch.num_rows), positions.value_lengths().to_numpy())
            position = positions.flatten().to_numpy()
            fits = position + size <= words.counts[text]
            first = words.first[text[fits]] + position[fits]
            near = covered(np.maximum(first - (length - size), words.first[text[fits]]), first + 1, len(words.hashes))
            start, high = words.runs(length)
            _, low = words.runs(length, lane=1)
            chosen = near[start]
            text = words.texts()[start][chosen]
            place = (batch.column(3).to_numpy()[text] << 32) | (start[chosen] - words.first[text])
            yield pa.RecordBatch.from_arrays([_signed(high[chosen]), pa.array((low[chosen] >> np.uint64(32)).astype(np.uint32).view(np.int32)), _take(batch.column(0), text), pa.array(place)],
                                             ["high", "low", "key", "place"])

    return candidates.mapInArrow(run, f"high long, low int, key {kind}, place long")


def broadcast_if_small(side: DataFrame, weight: str) -> DataFrame:
    """Mark a checkpointed side of a join for broadcasting if its rows and their summed ``weight`` are few."""
    rows, total = side.agg(F.count("*"), F.sum(F.expr(weight))).first()
    return F.broadcast(side) if rows <= SMALL_ROWS and (total or 0) <= SMALL_WEIGHT else side


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """``docs`` with every word removed that lies in a window which also starts in a document of smaller key.

    Windows are ``length`` words long and judged on the texts as given, not on what is left of them. Adds
    ``n_words`` and ``n_removed``. A text that loses words keeps the others joined by one space; other texts,
    null ones among them, stay as they are. Rows of one key never remove each other's words, and rows with a
    null key neither lose words nor cause a loss. Other columns are passed through.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    # Of equal texts only the one with the smallest key needs a closer look: the others go whole.
    prints = source.select("key", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    firsts = prints.groupBy("a", "b").agg(F.min("key").alias("first_key"), F.max("key").alias("last_key")).where("first_key < last_key")
    copies = prints.join(firsts, ["a", "b"]).where("key > first_key").groupBy("key").agg(F.collect_set("a").alias("copies"))
    found = (shared_anchors(source, length).join(copies, "key", "left")
             .select(F.col("key").alias("_found"), F.col("positions").alias("_positions"), F.col("copies").alias("_copies")).checkpoint())
    found = broadcast_if_small(found, "size(_positions)")

    candidates = (docs.join(found, docs[key] == found["_found"])
                  .withColumn("_copy", F.coalesce(F.array_contains("_copies", F.xxhash64(text)), F.lit(False)))
                  .withColumn("_check", F.crc32(F.col(text).cast("binary")).bitwiseAND(0x7FFFFFFF)).drop("_copies").checkpoint())
    windows = windows_near(candidates.where(~F.col("_copy") & F.col(text).isNotNull())
                           .select(F.col("_found").alias("key"), F.col(text).alias("text"), "_positions", "_check"), length)
    earliest = (windows.groupBy("high", "low").agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"))
                .where("first_key < last_key").drop("last_key"))
    spans = (windows.join(earliest, ["high", "low"]).where("key > first_key")
             .groupBy(F.col("key").alias("_key")).agg(F.collect_set("place").alias("_places")))

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        column, places = batch[text], batch["_places"]
        words = hash_words(column)
        row = np.repeat(np.arange(batch.num_rows), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        place = places.flatten().to_numpy()
        own = place >> 32 == batch["_check"].fill_null(-1).to_numpy(zero_copy_only=False)[row]
        start = words.first[row[own]] + (place[own] & 0xFFFFFFFF)
        whole = batch["_copy"].to_numpy(zero_copy_only=False) & (words.counts >= length)
        gone = covered(start, start + length, len(words.hashes)) | whole[words.texts()]
        removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
        texts, data = column.to_pylist(), words.data.tobytes()
        for i in np.flatnonzero(removed):
            kept = np.flatnonzero(~gone[words.first[i] : words.first[i + 1]]) + words.first[i]
            texts[i] = b" ".join([data[a:b] for a, b in zip(words.start[kept].tolist(), words.end[kept].tolist())]).decode()
        return [pa.array(texts, column.type), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64())]

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        counts = hash_words(batch[text]).counts
        return [pa.array(counts, pa.int64()), pa.array(np.zeros(len(counts)), pa.int64())]

    added = StructType().add(text, "string").add("n_words", "long").add("n_removed", "long").toDDL()
    helpers = ("_found", "_positions", "_copy", "_check", "_key", "_places")
    cleaned = add_columns(candidates.join(spans, F.col("_found") == F.col("_key"), "left"), text, added, cut, helpers)
    others = add_columns(docs.join(found, docs[key] == found["_found"], "left_anti"), text, "n_words long, n_removed long", count)
    return cleaned.select(*docs.columns, "n_words", "n_removed").unionByName(others)
