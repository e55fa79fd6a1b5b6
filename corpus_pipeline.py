"""Turn raw documents into packed training sequences, one stage after the other.

Each stage takes (spark, docs, root), where ``root`` is the folder with the tables, and returns a DataFrame that is
written before the next stage reads it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import near_duplicates, packing, quality, repeats, toxicity
from foldwise.llm.queries import TOXIC_FROM, held_out, table, vocabulary
from foldwise.session import checkpoint_root, new_work_dir


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with neutral names for all columns but the id and the text, so that no operator replaces them."""
    return docs.toDF(*(name if name in ("doc_id", "text") else f"own_{i}" for i, name in enumerate(docs.columns)))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return rows.select(*set_aside(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score as not toxic, by examples from the labelled ones."""
    index = toxicity.fit_examples(docs, table(spark, root, "labels").where(~held_out()))
    return restored(toxicity.score_toxicity(set_aside(docs), index).where(F.col("score") < TOXIC_FROM), docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return restored(quality.score_quality(set_aside(docs)).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    Repeated rows count once. Rows that share a doc_id, or have none, but differ in their texts all stay.
    """
    rows, print_ = set_aside(docs), F.xxhash64("text")
    unclear = docs.groupBy("doc_id").agg(F.min(print_).alias("low"), F.max(print_).alias("high")).where("low != high").select("doc_id")
    groups = near_duplicates.near_duplicate_groups(docs.select("doc_id", "text"))
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct().join(unclear, "doc_id", "left_anti")
    kept = rows.join(dropped, "doc_id", "left_anti").withColumn("print", print_).dropDuplicates(["doc_id", "print"])
    return restored(kept, docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that earlier ones have; a document with nothing left goes."""
    cleaned = restored(repeats.remove_repeats(set_aside(docs)).where("n_removed = 0 or n_removed < n_words"), docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the table ``documents`` and return what the last one made."""
    checkpoint_root(spark)
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        path = f"{new_work_dir(spark, name.replace(' ', '-'))}/table"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
