"""Score texts by their nearest labelled examples.

The examples are a bounded sample of labelled texts. Their vectors hold TF-IDF weights of word stems that
mark toxic texts; how many documents have a stem is counted over the whole corpus.
A block-max inverted index finds each text's nearest examples by exact cosine: blocks of examples are
visited by falling upper bound, until no block can hold a nearer one. The examples' votes, weighted by
their nearness and by how many labelled rows each stands for, give the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.frames import add_columns
from foldwise.llm.near_duplicates import confirmed_links
from foldwise.llm.words import hash_words, slices

#: Labelled rows used of each class, and examples that vote.
EXAMPLES, NEIGHBOURS = 2000, 15
#: A word's stems are its first bytes, up to each of these numbers.
STEMS = (4, 6, 8)
#: A stem counts if toxic examples have it more often than others by so many standard errors, if at least this
#: share of all documents that have it would be toxic by its rate among toxic examples, and if so many toxic
#: examples would have it by chance with a probability below exp(-EVIDENCE).
ERRORS, PRECISION, EVIDENCE = 4.0, 0.6, 14.0
#: Examples in a block of the index, and the weight of the rate among examples without any stem that counts.
BLOCK, PRIOR = 64, 0.05
#: Examples whose stems are this similar are copies of one text, which votes once.
COPY = 0.6


def stems(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, stem hash, occurrences) of every distinct stem of every text, or of those in ``known`` (sorted)."""
    texts, values, shorter = [], [], 0
    for length in STEMS:
        words = hash_words(column, lower=True, prefix=length)
        chosen = words.end - words.start > shorter
        if known is not None:
            chosen &= known[np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)] == words.hashes if len(known) else False
        texts.append(words.texts()[chosen])
        values.append(words.hashes[chosen])
        shorter = length
    return count_pairs(np.concatenate(texts), np.concatenate(values))


def count_pairs(text: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (values[1:] != values[:-1]))[: len(text)])
    return text[new], values[new], np.diff(np.append(new, len(text)))


@dataclass
class ExampleIndex:
    """Weighted stems of the examples, by stem and block."""

    stems: np.ndarray
    idf: np.ndarray
    toxic: np.ndarray
    stands_for: np.ndarray
    ids: np.ndarray
    rate: float
    postings: list[dict[int, tuple[np.ndarray, np.ndarray]]] = field(default_factory=list)
    most: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def vectors(self, text: np.ndarray, values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, stem number, weight) of the stems that count, each text's weights of length 1."""
        if not len(self.stems):
            return text[:0], text[:0], np.zeros(0)
        number = np.minimum(np.searchsorted(self.stems, values), len(self.stems) - 1)
        known = self.stems[number] == values
        text, number = text[known], number[known]
        weight = (1 + np.log(counts[known])) * self.idf[number]
        length = np.sqrt(np.bincount(text, weight**2))
        return text, number, weight / length[text] if len(text) else weight

    def build(self, text: np.ndarray, values: np.ndarray, counts: np.ndarray) -> None:
        """Index the examples' stems."""
        example, number, weight = self.vectors(text, values, counts)
        self.postings = [{} for _ in self.stems]
        self.most = np.zeros((len(self.stems), len(self.toxic) // BLOCK + 1))
        np.maximum.at(self.most, (number, example // BLOCK), weight)
        for stem, block in set(zip(number.tolist(), (example // BLOCK).tolist())):
            own = (number == stem) & (example // BLOCK == block)
            self.postings[stem][block] = (example[own] % BLOCK, weight[own])

    def nearest(self, number: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(examples, cosines) of the nearest examples of a text, ties to the first example."""
        bounds = weight @ self.most[number]
        found, near = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(near) == NEIGHBOURS and bounds[block] < near[-1] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for stem, own in zip(number.tolist(), weight.tolist()):
                if posting := self.postings[stem].get(int(block)):
                    scores[posting[0]] += own * posting[1]
            hits = np.flatnonzero(scores)
            found, near = np.append(found, hits + block * BLOCK), np.append(near, scores[hits])
            order = np.lexsort((found, -near))[:NEIGHBOURS]
            found, near = found[order], near[order]
        return found, near

    def score(self, column: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Score and nearest examples' ids of every text."""
        text, number, weight = self.vectors(*stems(column, self.stems))
        scores, evidence = np.full(len(column), self.rate), [[] for _ in range(len(column))]
        first = np.flatnonzero(np.diff(text, prepend=-1))
        for low, high in zip(first.tolist(), [*first[1:].tolist(), len(text)]):
            examples, near = self.nearest(number[low:high], weight[low:high])
            votes = near * self.stands_for[examples]
            scores[text[low]] = (votes @ self.toxic[examples] + PRIOR * self.rate) / (votes.sum() + PRIOR)
            evidence[text[low]] = self.ids[examples].tolist()
        return scores, evidence


def marking_stems(example: np.ndarray, values: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(stems, rates): stems clearly more frequent in toxic examples than in others, and their share of the toxic ones."""
    names, number = np.unique(values, return_inverse=True)
    sizes = np.array([(~toxic).sum(), toxic.sum()])
    if not len(names) or not sizes.all():
        return names[:0], np.zeros(0)
    found = np.stack([np.bincount(number[toxic[example] == kind], minlength=len(names)) for kind in (False, True)])
    rates, both = found / sizes[:, None], found.sum(0) / sizes.sum()
    clear = (rates[1] - rates[0] > ERRORS * np.sqrt(both * (1 - both) * (1 / sizes).sum())) & (found[1] > 1)
    return names[clear], rates[1][clear]


def fit_examples(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ExampleIndex:
    """Build the index from at most EXAMPLES labelled rows of each class, picked by a hash of their key.

    ``labels`` (key, label) may hold nulls and repeated keys: null labels are left out, and a key with both
    labels counts as toxic. Without labelled texts of both classes every score is the toxic share of the labels.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label"))
    totals = {row["toxic"]: row["n"] for row in known.groupBy((F.col("label") > 0).alias("toxic")).agg(F.count("*").alias("n")).collect()}
    picked = None
    for kind in (False, True):
        part = known.where((F.col("label") > 0) == kind).orderBy(F.xxhash64("key"), "key").limit(EXAMPLES)
        picked = part if picked is None else picked.unionByName(part)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    chosen = source.join(F.broadcast(picked), "key")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, values, counts = stems(batch.column(1))
            first = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(first), pa.array(x)) for x in (values.view(np.int64), counts.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *lists], ["key", "label", "stems", "counts"])

    kinds = f"key {source.schema['key'].dataType.simpleString()}, label {picked.schema['label'].dataType.simpleString()}"
    # One row per key, so that the number of collected rows has the bound of the sample.
    rows = chosen.dropDuplicates(["key"]).select("key", "text", "label").mapInArrow(gather, f"{kinds}, stems array<long>, counts array<int>").toArrow()
    rows = rows.take(pc.sort_indices(rows["key"])).combine_chunks()
    ids, toxic, lists = rows["key"].to_numpy(), rows["label"].to_numpy() > 0, pa.concat_arrays([pa.array([], rows["stems"].type), *rows["stems"].chunks])
    example = np.repeat(np.arange(len(ids), dtype=np.int32), lists.value_lengths().to_numpy())
    values = lists.flatten().to_numpy().view(np.uint64)
    counts = np.concatenate([np.zeros(0, np.int32), *(chunk.flatten().to_numpy() for chunk in rows["counts"].chunks)])
    del rows, lists
    copies = [i for i, _ in confirmed_links(np.searchsorted(example, np.arange(len(ids) + 1)), values, np.zeros(len(ids) + 1), COPY)]
    keep = ~np.isin(np.arange(len(ids)), copies)
    ids, toxic, own = ids[keep], toxic[keep], keep[example]
    example, values, counts = (np.cumsum(keep) - 1)[example[own]], values[own], counts[own]
    names, rates = marking_stems(example, values, toxic)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(len(names) + 1, np.int64), 0
        for batch in slices(batches, "text"):
            found[:-1] += np.bincount(np.searchsorted(names, stems(batch.column(0), names)[1]), minlength=len(names))
            n += batch.num_rows
        found[-1] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["stem", "n"])

    in_docs = np.zeros(len(names) + 1, np.int64)
    for row in source.select("text").mapInArrow(frequencies, "stem long, n long").groupBy("stem").agg(F.sum("n").alias("n")).collect():
        in_docs[row["stem"]] = row["n"]
    share = totals.get(True, 0) / max(1, sum(totals.values()))
    # Chernoff's bound for a Poisson count, against the number that the stem's frequency in the corpus predicts.
    found, expected = rates * toxic.sum(), np.maximum(in_docs[:-1], 1) * toxic.sum() / max(1, in_docs[-1])
    marks = ((share * rates * in_docs[-1] >= PRECISION * in_docs[:-1]) & (found > expected)
             & (found * np.log(np.maximum(found, 1) / np.maximum(expected, 1e-9)) - found + expected > EVIDENCE))
    names, idf = names[marks], np.log1p(in_docs[-1] / np.maximum(in_docs[:-1][marks], 1))
    stands_for = np.where(toxic, totals.get(True, 0) / max(1, toxic.sum()), totals.get(False, 0) / max(1, (~toxic).sum()))
    index = ExampleIndex(names, idf, toxic.astype(float), stands_for, ids, 0.0)
    index.build(example, values, counts)
    plain = np.ones(len(ids), bool)
    plain[index.vectors(example, values, counts)[0]] = False
    group = plain if plain.any() else ~plain
    index.rate = float(np.average(toxic[group], weights=stands_for[group])) if len(ids) else 0.0
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``evidence``, the keys of the nearest examples.

    A text without any stem that counts, null and empty texts among them, gets the toxic share of such examples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = docs.schema[key].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        scores, evidence = shared.value.score(batch[text])
        return [pa.array(scores), pa.array(evidence, pa.list_(batch[key].type))]

    return add_columns(docs, text, f"score double, evidence array<{kind}>", run)
