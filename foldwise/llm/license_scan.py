"""Find known licence texts and notices by the digest of their canonical form.

Two texts have one canonical form if they differ only in case, punctuation, white space, copyright lines and
British or American spelling. The digests of whole documents and of their lines are joined with those of the
known texts; everything runs in Spark's built-in functions.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Standard notices that name a licence in one line.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]

#: A copyright line, not a line of the licence that happens to begin with the word: a sign, a year or a place for one follows.
STATEMENT = r"(?m)^ ?(?:copyright ?(?:©|(?:c|\d{4}|yyyy|year)(?![\p{L}\p{N}]))|©|c \d{4})[^\n]*$"
#: Copyright lines with a name only, at the head of a text or below its title. Elsewhere such a line may be a short paragraph.
BARE_STATEMENT = r"\A(\s*+(?:[^\n]++\n\s*+)?)(?:copyright [^\n]*(?:\n ?|\z))++(?=\n|\z)"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without empty and copyright lines.

    Spelling follows rules, not a word list: -ise, -isation and the like get a z, -our becomes -or and -ence or
    -icence get an s. A rule may alter other words too, but alters them alike in every text.
    """
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n©]+", " ")
    plain = F.regexp_replace(plain, STATEMENT, "")
    plain = F.regexp_replace(plain, r"\ball\s+rights\s+reserved\b", " ")
    plain = F.regexp_replace(plain, BARE_STATEMENT, "$1")
    plain = F.regexp_replace(plain, r"(\p{L}{3}i)s(?=(?:e|ed|es|er|ing|ations?)\b)", "$1z")
    plain = F.regexp_replace(plain, r"(\p{L}{2}o)u(?=rs?\b)", "$1")
    plain = F.regexp_replace(plain, r"(\p{L}{2}en)c(?=e[sd]?\b)", "$1s")
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def whole_text(lines: Column) -> Column:
    """Canonical lines as one text. The BSD clause on endorsement names the holder, who differs like a copyright line."""
    return F.regexp_replace(F.array_join(lines, " "), r"\bneither the names? of .{1,200}? nor the names? of", "neither the name of nor the names of")


def digest(text: Column) -> Column:
    return F.md5(text.cast("binary"))


def text_forms(text: str) -> set[str]:
    """A licence text as projects copy it: with or without its title, its instructions for use and its list numbers."""
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    forms = {text, terms, terms + end}
    forms |= {form.split("\n", 1)[1] for form in forms}
    return forms | {re.sub(r"(?m)^\s*\d+\. ", "", form) for form in forms}


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text): the licence texts kept beside this module, in all their forms, and NOTICES.

    A file is named by its licence; where a licence has several wordings, a word after "_" tells them apart.
    """
    texts = list(NOTICES)
    for path in sorted(Path(__file__).with_name("licenses").glob("*.txt")):
        texts += [(path.stem.split("_")[0], form) for form in sorted(text_forms(path.read_text("utf-8")))]
    return spark.createDataFrame(texts, "license_id string, text string")


def find_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, license_id, line): ``line`` is 0 where the whole text is the known one, else the line's place among
    the canonical lines, from 1.

    Null and empty texts match nothing, repeated rows each give their matches, and a known text that is listed
    under several licences gives a row for each. A one-line document matches as a whole and as its line.
    """
    lines = canonical_lines(F.col("text"))
    digests = known.select("license_id", digest(whole_text(lines)).alias("digest")).distinct()
    units = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).select("key", lines.alias("lines")).where("size(lines) > 0")
             .select("key", F.posexplode(F.concat(F.array(whole_text(F.col("lines"))), "lines")).alias("line", "unit")))
    return units.select("key", "line", digest(F.col("unit")).alias("digest")).join(digests, "digest").select(F.col("key").alias(key), "license_id", "line")
