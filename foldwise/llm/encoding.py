"""Byte-level BPE: encode texts to token ids by a ranks file, and decode ids back to bytes.

Merging follows the rank order: of all neighbouring pairs whose joined bytes are a token, the pair
with the lowest rank (the leftmost of equals) is joined first. A segment tree over the byte positions
holds the lowest pair rank of each span, so a merge costs a few updates on the way to the root
however long the piece is.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.words import slices

#: The split pattern of the public byte-level vocabularies: merges never cross its matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text parts and their ids that a task remembers before it starts afresh, and what Python adds to each part.
REMEMBERED, OVERHEAD = 64 << 20, 180
#: Pieces of up to so many bytes are merged many at a time, so many together.
SHORT, TOGETHER = 64, 8192
_NONE = 1 << 40


class PartCache:
    """Encodes texts by their distinct parts, which it remembers.

    A text is cut before each single space, where no match of the split pattern can cross; texts with
    white space on both sides of a cut stay whole. ``encode`` takes a list of strings and returns the
    little-endian 32-bit ids of each.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.known: dict[str, bytes | None] = {}
        self.size = 0

    def texts(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts; a null text has none."""
        parts = [text.split(" ") if text else [] for text in texts]
        for cut in parts:
            if cut:
                cut[0] = " " + cut[0]  # marks the one part that has no space before it in the text
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        missing = list(set(chain.from_iterable(parts)) - self.known.keys())
        safe = [part for part in missing if part and not part[-1].isspace() and (part[0] == " " or not part[0].isspace())]
        ids = self.encode([part[1:] if part[0] == " " else " " + part for part in safe])
        self.known.update(dict.fromkeys(missing))
        self.known.update(zip(safe, ids))
        self.size += OVERHEAD * len(missing) + sum(map(len, missing)) + sum(map(len, ids))
        out = []
        for text, cut in zip(texts, parts):
            try:
                out.append(b"".join(map(self.known.__getitem__, cut)))
            except TypeError:
                out.append(self.encode([text])[0])
        return out


class PairRanks:
    """Ranks of token pairs, looked up for whole arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[token[:i]] << 32) | ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[key] for key in self.keys.tolist()] + [_NONE], np.int64)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair, _NONE where the pair is no token."""
        wanted = (left << 32) | right
        at = np.searchsorted(self.keys, wanted)
        at[self.keys[np.minimum(at, len(self.keys) - 1)] != wanted] = len(self.keys)
        return self.values[at]


def merge_pieces(pieces: list[bytes], size: int, pairs: PairRanks) -> list[bytes]:
    """32-bit ids of many pieces of 2 to ``size`` bytes (a power of two), one merge of every piece at a time."""
    n = len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, n)
    tokens = pairs.bytes[np.frombuffer(b"".join(piece.ljust(size, b"\0") for piece in pieces), np.uint8)].reshape(n, size)
    position = np.arange(size)
    after = np.minimum(position + 1, lengths[:, None])
    before = np.tile(position - 1, (n, 1))
    # A node holds rank * size + position, so the least value is the leftmost pair of the lowest rank.
    tree = np.full((n, 2 * size), _NONE * size, np.int64)
    row, at = np.nonzero(position + 1 < lengths[:, None])
    tree[row, size + at] = pairs.of(tokens[row, at], tokens[row, at + 1]) * size + at
    for low in (1 << level for level in range(size.bit_length() - 2, -1, -1)):
        tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])

    def update(row: np.ndarray, at: np.ndarray) -> None:
        right = after[row, at]
        rank = np.full(len(row), _NONE)
        paired = right < lengths[row]
        rank[paired] = pairs.of(tokens[row[paired], at[paired]], tokens[row[paired], right[paired]])
        node = size + at
        tree[row, node] = rank * size + at
        for _ in range(size.bit_length() - 1):
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    alive = np.ones((n, size), bool)
    row = np.flatnonzero(tree[:, 1] < _NONE * size)
    while len(row):
        rank, left = np.divmod(tree[row, 1], size)
        right = after[row, left]
        following = after[row, right]
        tokens[row, left] = rank
        alive[row, right] = False
        after[row, left] = following
        inner = following < lengths[row]
        before[row[inner], following[inner]] = left[inner]
        after[row, right] = size
        update(row, right)
        update(row, left)
        ahead = before[row, left]
        update(row[ahead >= 0], ahead[ahead >= 0])
        row = row[tree[row, 1] < _NONE * size]
    alive &= position < lengths[:, None]
    ids, ends = tokens[alive].astype("<u4").tobytes(), (4 * np.cumsum(alive.sum(1))).tolist()
    return [ids[low:high] for low, high in zip([0, *ends], ends)]


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match of the split pattern."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # A node holds rank * size + position, so the least value is the leftmost pair of the lowest rank.
    tree = [_NONE * size] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(position: int) -> None:
        middle = after[position]
        rank = ranks.get(piece[position : after[middle]]) if middle < n else None
        node = size + position
        tree[node] = (_NONE if rank is None else rank) * size + position
        while node > 1:
            node >>= 1
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right

    while tree[1] < _NONE * size:
        left = tree[1] % size
        right = after[left]
        after[left] = after[right]
        if after[right] < n:
            before[after[right]] = left
        after[right] = n
        update(right)
        update(left)
        if before[left] >= 0:
            update(before[left])
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at : after[at]]])
        at = after[at]
    return out


def bpe_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[list[str]], list[bytes]]:
    """A function from strings to their little-endian 32-bit ids."""
    split, pairs = regex.compile(pattern), PairRanks(ranks)

    def encode(texts: list[str]) -> list[bytes]:
        matches = [[match.encode() for match in split.findall(text)] for text in texts]
        ids: dict[bytes, bytes] = {}
        by_size: dict[int, list[bytes]] = defaultdict(list)
        for piece in set(chain.from_iterable(matches)):
            if piece in ranks:
                ids[piece] = ranks[piece].to_bytes(4, "little")
            elif len(piece) <= SHORT:
                by_size[1 << (len(piece) - 1).bit_length()].append(piece)
            else:
                ids[piece] = np.array(merge_piece(piece, ranks), "<u4").tobytes()
        for size, pieces in by_size.items():
            for low in range(0, len(pieces), TOGETHER):
                part = pieces[low : low + TOGETHER]
                ids.update(zip(part, merge_pieces(part, size, pairs)))
        return [b"".join(map(ids.__getitem__, found)) for found in matches]

    return encode


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


@lru_cache(maxsize=2)
def library_encoding(name: str) -> tiktoken.Encoding:
    """The compiled encoder for a ranks file that was sent to the executors."""
    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(SparkFiles.get(name)), special_tokens={})


def ship_file(df: DataFrame, path: str) -> str:
    """Send a small file to every executor; returns the name under which tasks find it."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


@lru_cache(maxsize=2)
def _bpe_cache(name: str, pattern: str) -> PartCache:
    return PartCache(bpe_encoder(read_ranks(SparkFiles.get(name)), pattern))


@lru_cache(maxsize=2)
def _token_bytes(name: str) -> list[bytes]:
    ranks = read_ranks(SparkFiles.get(name))
    out = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        out[rank] = token
    return out


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Lists of ids from their 32-bit bytes."""
    offsets = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(ids) // 4 for ids in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode_texts(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN,
                 decode: bool = False) -> DataFrame:
    """(key, ids): the token ids of every whole text; with ``decode`` also ``decoded``, the bytes that the ids stand for.

    Null and empty texts give an empty list; repeated rows each give a row; other columns are left out. Decoding here saves a
    second Python process a task.
    """
    name = ship_file(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _bpe_cache(name, pattern)
        for batch in slices(batches, "text"):
            encoded = cache.texts(batch.column(1).to_pylist())
            columns = [batch.column(0), id_lists(encoded)]
            if decode:
                tokens = _token_bytes(name)
                columns.append(pa.array([b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in encoded], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "decoded"][: len(columns)])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, ids array<int>" + (", decoded binary" if decode else "")
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that a column of id lists stands for; a null list gives null."""
    name = ship_file(encoded, ranks_path)

    @F.pandas_udf("binary")
    def decode(lists):
        tokens = _token_bytes(name)
        return lists.map(lambda row: None if row is None else b"".join(map(tokens.__getitem__, row)))

    return encoded.withColumn(out, decode(ids))
