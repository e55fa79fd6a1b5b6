"""The operators of this package applied to whole tables, one function (spark, folder) per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import encoding, license_scan, main_text, near_duplicates, packing, quality, repeats, token_counts, top_matches, toxicity, warc, whitening
from foldwise.session import new_work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """For every document length in tokens, what the corpus keeps and loses at a context limit of that length."""
    counted = token_counts.count_tokens(table(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    return token_counts.length_totals(counted)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words earlier documents already have in passages of 50 words, and a digest of the rest."""
    cleaned = repeats.remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, repetition shares and the verdict of the quality rules for every document."""
    return quality.score_quality(table(spark, root, "documents").select("doc_id", "text")).drop("text")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = encoding.encode_texts(table(spark, root, "documents"), ranks, decode=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document by its four-word shingles, and which document of each stays."""
    return near_duplicates.near_duplicate_groups(table(spark, root, "documents"), shingle=4)


#: Score from which a text counts as toxic.
TOXIC_FROM = 0.3


def held_out(key: str = "doc_id"):
    """Whether a document is among the quarter whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples, none of them from the held-out quarter."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    index = toxicity.fit_examples(docs, table(spark, root, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract_main_text(table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five rows of highest inner product for every fiftieth embedding, over all others."""
    rows = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), top_matches.quantize("embedding").alias("vector"))
    found = top_matches.top_matches(rows.where("id % 50 = 0"), rows, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are a known licence text, and lines in documents that are a known licence notice."""
    return license_scan.find_licenses(table(spark, root, "documents"), license_scan.known_licenses(spark))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four leading components of the distinct ones, each with variance 1."""
    rows = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), top_matches.quantize("embedding").alias("vector"))
    return whitening.whiten(rows, whitening.fit_whitening(rows, k=4)).withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Size, digest and record type of every web page, read back from the WARC archives that it was written to."""
    folder = new_work_dir(spark, "archives")
    warc.write_warc(table(spark, root, "pages"), folder)
    return warc.read_warc(spark, folder).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to_page").cast("long").alias("refers_to"))
