"""Each stage of the corpus pipeline on small made-up documents with nulls, repeated ids and clashing column names."""

import random

import pytest

import corpus_pipeline
from foldwise.session import new_work_dir

random.seed(8)
WORDS = ["".join(random.choices("abcdefghiklmnoprstu", k=random.randint(2, 9))) for _ in range(3000)]
SCHEMA = "kept int, doc_id long, text string, n_chars int, score string, n_words int, _copy int, own_0 int"


def prose(words: int, known: int = len(WORDS)) -> str:
    return " ".join(random.choices(WORDS[:known], k=words))


def table(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(7, key, text, None if text is None else len(text), "mine", 8, 9, 10) for key, text in texts], SCHEMA)


def kept(docs, result) -> list[tuple]:
    """(id, text) of the rows that a stage kept; their other columns must be as they were."""
    assert result.columns == docs.columns and result.dtypes == docs.dtypes
    rows = result.collect()
    for row in rows:
        assert (row.kept, row.score, row.n_words, row._copy, row.own_0) == (7, "mine", 8, 9, 10)
        assert row.n_chars == (None if row.text is None else len(row.text))
    return sorted(((row.doc_id, row.text) for row in rows), key=str)


@pytest.fixture(scope="module")
def root(spark):
    """A folder with labels: made-up documents with the word 'grobnik' are toxic."""
    path = new_work_dir(spark, "pipeline-test")
    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxic_documents_go(spark, root):
    texts = [(i, prose(60, 80) + (" grobnik grobnik grobnik" if i % 2 else "")) for i in range(400)]
    odd = [(None, prose(60, 80)), (1000, prose(60, 80)), (1000, prose(70, 80)), (1001, None), (1002, "")]
    docs = table(spark, texts + odd)
    found = kept(docs, corpus_pipeline.drop_toxic(spark, docs, root))
    assert {key for key, _ in found if key is not None and key < 400} == set(range(0, 400, 2))
    assert {row for row in odd if row[1]} <= set(found)


def test_poor_documents_go(spark, root):
    good = [(1, prose(90)), (1, prose(80)), (None, prose(70))]
    docs = table(spark, [*good, (2, "one two three " * 40), (3, "short"), (4, None), (5, "#$%& " * 60 + prose(60))])
    assert kept(docs, corpus_pipeline.drop_low_quality(spark, docs, root)) == sorted(good, key=str)


def test_one_of_each_near_duplicate_group_stays(spark, root):
    text, other = prose(200), prose(200)
    stay = [(1, text), (4, other), (6, prose(90)), (6, prose(90)), (None, prose(60)), (None, prose(60)), (8, None), (9, "")]
    docs = table(spark, [*stay, (2, text + " end"), (3, text), (4, other), (5, other.upper())])
    assert kept(docs, corpus_pipeline.drop_near_duplicates(spark, docs, root)) == sorted(stay, key=str)


def test_repeated_passages_go(spark, root):
    passage, one, two = prose(60), prose(30), prose(30)
    stay = [(1, f"{one} {passage}"), (3, None), (4, "a  b"), (None, passage), (5, prose(70)), (5, prose(70))]
    docs = table(spark, [*stay, (2, f"{passage} {two}"), (6, passage)])
    assert kept(docs, corpus_pipeline.drop_repeats(spark, docs, root)) == sorted([*stay, (2, two)], key=str)


def test_stages_take_an_empty_table(spark, root):
    docs = table(spark, [(1, "a")]).where("doc_id > 1")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
