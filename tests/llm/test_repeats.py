"""Removal of repeated passages against a plain statement of the rule."""

import random
import re

import pytest

from foldwise.llm.repeats import COVERS, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, length):
    """Per row, the words that stay."""
    first = {}
    windows = [[tuple(w[i : i + length]) for i in range(len(w) - length + 1)] for w in (WORD.findall(text or "") for _, text in rows)]
    for (key, _), own in zip(rows, windows):
        for window in own:
            if key is not None:
                first[window] = min(key, first.get(window, key))
    out = []
    for (key, text), own in zip(rows, windows):
        words = WORD.findall(text or "")
        gone = {j for i, window in enumerate(own) if key is not None and first[window] < key for j in range(i, i + length)}
        out.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("period", COVERS)
def test_every_shift_is_a_difference(period):
    cover = COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("length", [3, 12, 50])
def test_matches_the_rule(spark, length):
    random.seed(length)
    passages = [[f"p{k}w{i}" for i in range(length + 10 * k)] for k in range(4)]
    rows = []
    for key in range(60):
        words = [random.choice("abcdefgh") + str(random.randrange(30)) for _ in range(random.randrange(0, 2 * length))]
        for passage in random.sample(passages, random.randrange(3)):
            cut = random.randrange(len(passage) // 3)
            words[len(words) // 2 : len(words) // 2] = passage[cut:]
        rows.append((random.randrange(50) if key % 7 else None, random.choice([" ", "\n"]).join(words)))
    rows += [(3, None), (4, ""), rows[10], rows[11], (90, rows[12][1]), (91, rows[12][1])]
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows], "doc_id long, text string, n_words int, `key` string")
    got = remove_repeats(docs, length=length)
    assert got.columns == ["doc_id", "text", "key", "n_words", "n_removed"]
    result = [(r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in got.collect()]
    assert sorted(result, key=str) == expected(rows, length)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
