"""Pack the tokens of documents into training sequences of a fixed length.

Each partition keeps a fixed number of open sequences. A document's tokens go to the open sequence that
they fill best; if none has room, the fullest one is topped up with a cut piece and finished. At the end
the open sequences are merged into each other, and the last remainder is cut into sequences whose lengths
are powers of two, which need no padding. Documents never leave their partition, so nothing is shuffled
and the memory of a task does not grow with its input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.encoding import library_encoding, ship_file
from foldwise.llm.words import slices

Piece = tuple[object, int, bytes, int]


class OpenSequences:
    """The open sequences of one partition; pieces are (key, start, 32-bit ids, tokens of the document)."""

    def __init__(self, length: int, n_open: int):
        self.length, self.n_open = length, n_open
        self.open: list[list[Piece]] = []
        self.room: list[int] = []

    def add(self, key: object, ids: bytes) -> Iterator[list[Piece]]:
        """Place a document; yields the sequences that it finishes."""
        total = len(ids) // 4
        start = 0
        while total - start >= self.length:
            yield [(key, start, ids[4 * start : 4 * (start + self.length)], total)]
            start += self.length
        while start < total:
            size = total - start
            fits = [(room, i) for i, room in enumerate(self.room) if room >= size]
            if fits:
                at = min(fits)[1]
            elif len(self.open) < self.n_open:
                at = len(self.open)
                self.open.append([])
                self.room.append(self.length)
            else:
                at = min(range(self.n_open), key=self.room.__getitem__)
            taken = min(size, self.room[at])
            self.open[at].append((key, start, ids[4 * start : 4 * (start + taken)], total))
            self.room[at] -= taken
            start += taken
            if not self.room[at]:
                yield self.open.pop(at)
                self.room.pop(at)

    def finish(self) -> Iterator[list[Piece]]:
        """Merge what is open: full sequences first, then one for each power of two in the remainder."""
        pieces = [piece for sequence in self.open for piece in sequence]
        left = sum(len(piece[2]) // 4 for piece in pieces)
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                key, start, ids, total = pieces.pop(0)
                taken = min(room, len(ids) // 4)
                sequence.append((key, start, ids[: 4 * taken], total))
                if 4 * taken < len(ids):
                    pieces.insert(0, (key, start + taken, ids[4 * taken :], total))
                room -= taken
            yield sequence


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int, length: int = 2048, n_open: int = 16,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of every document's tokens with their places in sequences of at most ``length`` tokens.

    Returns (key, start, length, tokens, doc_tokens, sequence_id, offset): ``tokens`` are little-endian
    32-bit ids, ``start`` counts the document's ids before the piece. Each document ends with ``end_id``, so a
    null or empty text is that id alone. Repeated rows are packed each; an empty table gives no row.
    """
    name = ship_file(docs, ranks_path)
    end = np.array([end_id], "<u4").tobytes()
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, state = library_encoding(name), OpenSequences(length, n_open)
        sequence_id = TaskContext.get().partitionId() << 33
        schema = None

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence_id
            pieces = [piece for sequence in sequences for piece in sequence]
            sizes = [len(piece[2]) // 4 for piece in pieces]
            numbers, offsets = [], []
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    numbers.append(sequence_id)
                    offsets.append(offset)
                    offset += len(piece[2]) // 4
                sequence_id += 1
            keys, starts, tokens, totals = zip(*pieces)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, schema), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(tokens, pa.binary()),
                 pa.array(totals, pa.int64()), pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())],
                ["key", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

        for batch in slices(batches, "text"):
            schema = batch.schema.field(0).type
            done = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoding.encode_to_numpy(value or "", disallowed_special=()).astype("<u4").tobytes()
                done += state.add(doc, ids + end)
            if done:
                yield rows(done)
        if rest := list(state.finish()):
            yield rows(rest)

    packed = source.mapInArrow(run, f"key {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("key", key)
