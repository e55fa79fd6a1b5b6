"""Exact nearest rows by inner product, for sparse or dense rows of whole numbers.

Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is one task. There the
candidates are kept by term: for each position, the rows that have a value there. A query adds its weight times
those values to a dense array of scores, term by term, and a partial selection takes its best rows. The best of
all blocks are merged by rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of queries and of candidates.
QUERY_BLOCK, ROW_BLOCK = 256, 8192


def quantize(vector: str, scale: int = 256):
    """floor(scale * x) of every component; null for a vector that is null or has a null or non-finite component."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, position, value) of every component that is not 0."""
    lists = table["vector"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(lists)), sizes)
    value = lists.flatten().to_numpy()
    position = np.arange(len(value)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    some = value != 0
    return row[some], position[some], value[some]


def best_rows(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows for each query of a block, ties to the smaller id."""
    row, position, value = _rows(rows)
    order = np.lexsort((row, position))
    row, value = row[order], value[order]
    terms, start = np.unique(position[order], return_index=True)
    postings = {term: (row[a:b] if b - a < rows.num_rows else slice(None), value[a:b])
                for term, a, b in zip(terms.tolist(), start, [*start[1:], len(row)])}
    ids, own = rows["id"].to_numpy(), queries["id"].to_numpy()
    of_query, terms, weights = (x.tolist() for x in _rows(queries))
    first = np.searchsorted(of_query, np.arange(len(own) + 1))
    found = []
    for i, name in enumerate(own):
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(terms[first[i] : first[i + 1]], weights[first[i] : first[i + 1]]):
            if term in postings:
                at, values = postings[term]
                scores[at] += weight * values
        others = np.flatnonzero(ids != name)
        if len(others) > k:
            least = np.partition(scores[others], len(others) - k)[len(others) - k]
            others = others[scores[others] >= least]
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        found.append((np.full(len(best), name), ids[best], scores[best]))
    columns = [np.concatenate([x[i] for x in found]) if found else np.zeros(0, np.int64) for i in range(3)]
    return pa.table(dict(zip(("query_id", "id", "score"), map(pa.array, columns))))


def top_matches(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): the k best ``rows`` for each of ``queries``, both (id long, vector array<long>).

    Rows with the query's own id take no part, other repeated rows count each. Null ids and vectors are left
    out. Vectors of different lengths are compared on the positions that they share. Scores are whole 64-bit numbers
    and wrap around beyond them.
    """
    known = "id is not null and vector is not null"
    queries, rows = queries.where(known).dropDuplicates(["id"]), rows.where(known)
    across, down = (max(1, -(-x.count() // size)) for x, size in ((queries, QUERY_BLOCK), (rows, ROW_BLOCK)))

    def dealt(table: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        # All copies of a row must bear one number, so it is taken before the row is copied.
        numbered = table.select("id", "vector", (F.monotonically_increasing_id() % own).cast("int").alias(names[0]))
        return numbered.select("*", F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1]))

    left = dealt(queries, across, down, ("across", "down")).groupBy("across", "down")
    right = dealt(rows, down, across, ("down", "across")).groupBy("across", "down")
    best = left.cogroup(right).applyInArrow(lambda q, r: best_rows(q, r, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
