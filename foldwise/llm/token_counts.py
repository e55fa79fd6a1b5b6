"""How many tokens a corpus has, whole or cut to any context limit, from an exact histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.encoding import library_encoding, ship_file
from foldwise.llm.words import slices

#: Lengths summed together before the suffix sums, so that no window spans the whole histogram.
LENGTH_RANGE = 4096


def count_tokens(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """(n_tokens) of every row's whole text; null and empty texts have 0."""
    name = ship_file(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoding(name).encode_ordinary
        for batch in slices(batches, "text"):
            counts = [len(encode(value or "")) for value in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "n_tokens long")


def length_totals(lengths: DataFrame, n_tokens: str = "n_tokens") -> DataFrame:
    """One row per distinct length, with what a context limit of that length does to the corpus.

    ``n_docs`` have this length, ``n_longer`` are longer, ``quantile`` is the share of documents at most
    this long, ``kept_tokens`` remain when every document is cut to this length and ``cut_tokens`` go.
    Between two lengths a, b of the result, a limit x keeps ``kept_tokens(a) + (x - a) * n_longer(a)``.
    Null lengths count as 0; an empty table gives no row.
    """
    counts = lengths.groupBy(F.coalesce(n_tokens, F.lit(0)).cast("long").alias("length")).agg(F.count("*").alias("n_docs"))
    counts = counts.withColumn("part", F.floor(F.col("length") / LENGTH_RANGE))
    tokens = F.col("length") * F.col("n_docs")
    parts = counts.groupBy("part").agg(F.sum("n_docs").alias("part_docs"), F.sum(tokens).alias("part_tokens"))
    above = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select("part", F.coalesce(F.sum("part_docs").over(above), F.lit(0)).alias("docs_above"),
                         F.coalesce(F.sum("part_tokens").over(above), F.lit(0)).alias("tokens_above"),
                         F.sum("part_docs").over(whole).alias("docs"), F.sum("part_tokens").over(whole).alias("tokens"))
    longer = Window.partitionBy("part").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.join(parts, "part").select(
        "length", "n_docs", "docs", "tokens",
        (F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_above")).alias("n_longer"),
        (F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("tokens_above")).alias("longer_tokens"))
    cut = F.col("longer_tokens") - F.col("length") * F.col("n_longer")
    return sums.select("length", "n_docs", "n_longer", ((F.col("docs") - F.col("n_longer")) / F.col("docs")).alias("quantile"),
                       (F.col("tokens") - cut).alias("kept_tokens"), cut.alias("cut_tokens"))
