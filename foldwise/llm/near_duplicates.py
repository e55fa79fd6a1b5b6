"""Groups of documents whose sets of word shingles are nearly the same.

MinHash signatures cut into bands give the candidates: documents with an equal band. Candidates that hang
together form a group, large groups are cut into blocks, and each task compares one pair of blocks. It
reads the signatures a batch of hashes at a time and drops a pair as soon as the posterior chance that the
pair is similar enough falls below the allowed miss probability. The rest is confirmed on the full sets.
Documents with equal sets are compared once, and a pair whose ends are linked already is not compared at
all, so a group of copies costs about one confirmed link per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.llm.words import Words, hash_words, mix, run_hashes, slices
from foldwise.session import ensure_checkpoint_dir

#: A pair at similarity 0.8 has no equal band with probability (1 - 0.8 ** ROWS) ** BANDS, about 0.00003.
BANDS, ROWS = 26, 5
#: Hashes compared before each look at the posterior, and the chance of dropping a similar pair there.
BATCH, MISS = 26, 1e-6
#: Documents of a group that one side of a task compares.
BLOCK = 1024

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, hashes): distinct sorted shingle hashes, those of text i from first[i] to first[i + 1].

    A text with fewer than ``size`` words is one shingle.
    """
    start, hashes = words.runs(size)
    text = words.texts()[start]
    for length in range(1, size):
        short = np.flatnonzero(words.counts == length)
        text = np.append(text, short)
        hashes = np.append(hashes, mix(run_hashes(words.hashes, length)[words.first[short]] + np.uint64(length)))
    order = np.argsort(hashes)
    order = order[np.argsort(text[order], kind="stable")]
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return np.searchsorted(text[new], np.arange(len(words.counts) + 1)), hashes[new]


def signatures(first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """MinHash signature of every set; that of an empty set is all ones."""
    out = np.full((len(_FACTORS), len(first) - 1), 2**32 - 1, np.uint32)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        high = (hashes >> np.uint64(32)).astype(np.uint32)
        for row, factor, term in zip(out, _FACTORS, _TERMS):
            row[some] = np.minimum.reduceat(high * factor + term, first[some])
    return out.T


def fewest_matches(n: int, similarity: float, miss: float = MISS) -> int:
    """Fewest equal hashes of n at which similarity or more is not yet unlikely, from a uniform prior."""
    chance = 0.0
    for matches in range(n + 1):
        chance += comb(n + 1, matches) * similarity**matches * (1 - similarity) ** (n + 1 - matches)
        if chance >= miss:
            return matches
    return n


def confirmed_links(first: np.ndarray, hashes: np.ndarray, block: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that join the similar sets of a task; with two blocks, only pairs across them are compared."""
    n, percent = len(first) - 1, round(100 * similarity)
    signs, sizes, root = signatures(first, hashes), np.diff(first), np.arange(n)
    bounds = [(end, fewest_matches(end, similarity)) for end in range(BATCH, signs.shape[1] + 1, BATCH)]
    across = block.min() != block.max()
    links = []
    for i in range(1, n):
        j = np.flatnonzero((root[:i] != root[i]) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i]))
                           & ((block[:i] != block[i]) | (not across)))
        matches = np.zeros(len(j), np.int64)
        for end, fewest in bounds:
            if not len(j):
                break
            matches += (signs[j, end - BATCH : end] == signs[i, end - BATCH : end]).sum(1)
            j, matches = j[matches >= fewest], matches[matches >= fewest]
        own = hashes[first[i] : first[i + 1]]
        for other in j[np.argsort(-matches)]:
            if root[other] == root[i]:
                continue
            theirs = hashes[first[other] : first[other + 1]]
            both = int((own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs).sum())
            if 100 * both >= percent * (len(own) + len(theirs) - both):
                links.append((i, int(other)))
                root[root == root[i]] = root[other]
    return links


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def describe_sets(source: DataFrame, size: int) -> DataFrame:
    """(key, n_shingles, a, b, bands): a 128-bit digest of every document's set and the hashes of its bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            first, hashes = shingles(hash_words(batch.column(1), lower=True), size)
            sizes = np.diff(first)
            sums = np.zeros((2, len(hashes) + 1), np.uint64)
            np.cumsum(hashes, out=sums[0, 1:])
            np.cumsum(mix(hashes + np.uint64(1)), out=sums[1, 1:])
            digest = sums[:, first[1:]] - sums[:, first[:-1]]
            signs = signatures(first, hashes).astype(np.uint64).reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), signs.shape[:2]).copy()
            for row in range(ROWS):
                bands = mix(bands + signs[:, :, row])
            offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), _signed(digest[0]), _signed(digest[1]),
                 pa.ListArray.from_arrays(offsets, _signed(bands.ravel()))], ["key", "n_shingles", "a", "b", "bands"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, n_shingles long, a long, b long, bands array<long>")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """(key, n_shingles, component_id, kept) of every document.

    Words are compared without regard to A-Z case. Documents are linked if the sets of their ``shingle``-word
    shingles have at least ``similarity`` in common (Jaccard, in whole percent); ``component_id`` is the smallest
    key reachable over links and ``kept`` marks that document. Null and empty texts have no set and no link.
    Rows of one key count as one document; rows with a null key are kept and have no component unless
    their set equals that of a document with a key.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    sets = describe_sets(source, shingle).checkpoint()
    classes = sets.where("n_shingles > 0").groupBy("a", "b").agg(F.min("key").alias("first_key"))

    bands = (sets.where("n_shingles > 0").join(classes, ["a", "b"]).where("key = first_key")
             .select("key", F.explode("bands").alias("band")))
    shared = bands.groupBy("band").agg(F.min("key").alias("a"), F.max("key").alias("last")).where("a < last")
    groups = connected_components(bands.join(shared, "band").select("a", F.col("key").alias("b")))
    members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (members.join(blocks, "component").withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
             .select("node", "component", "block", other.alias("other"))
             .select("node", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        column = rows["text"].chunk(0) if rows.num_rows else pa.array([], pa.string())
        first, hashes = shingles(hash_words(column, lower=True), shingle)
        links = np.array(confirmed_links(first, hashes, rows["block"].to_numpy(), similarity), np.int64).reshape(-1, 2)
        return pa.table({"a": rows["node"].take(pa.array(links[:, 0])), "b": rows["node"].take(pa.array(links[:, 1]))})

    links = (source.join(tasks, source["key"] == tasks["node"]).select("node", "text", "component", "block", "low", "high")
             .groupBy("component", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}"))
    linked = connected_components(links)
    named = classes.join(linked, classes["first_key"] == linked["node"], "left").select("a", "b", F.coalesce("component", "first_key").alias("found"))
    component = F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("key"))
    return (sets.join(named, ["a", "b"], "left")
            .select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("key") == component, F.col("key").isNull()).alias("kept")))
