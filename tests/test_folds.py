"""Fold assignment: disjoint, complete, balanced within each class and independent of partitioning."""

from __future__ import annotations

from collections import Counter

from foldwise.operators.folds import kfold, stratified_holdout, stratified_kfold


def _rows(n: int):
    # made-up labels: about one in seven rows is class 1, plus a null label
    return [(i, 1 if i % 7 == 0 else 0) for i in range(n)] + [(n, None)]


def test_stratified_folds_balanced_and_complete(spark):
    df = spark.createDataFrame(_rows(503), "id long, y int")
    out = stratified_kfold(df, ["id"], "y", 4, 71).collect()
    assert sorted(r["id"] for r in out) == list(range(504))
    for y in (0, 1, None):
        sizes = Counter(r["fold"] for r in out if r["y"] == y)
        assert max(sizes.values()) - min(sizes.values()) <= 1 or len(sizes) == 1


def test_folds_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_rows(300), "id long, y int")
    a = {r["id"]: r["fold"] for r in stratified_kfold(df.repartition(1), ["id"], "y", 4, 71).collect()}
    b = {r["id"]: r["fold"] for r in stratified_kfold(df.repartition(7), ["id"], "y", 4, 71).collect()}
    assert a == b
    c = {r["id"]: r["fold"] for r in stratified_kfold(df, ["id"], "y", 4, 72).collect()}
    assert c != a


def test_plain_kfold_sizes(spark):
    df = spark.range(101).withColumnRenamed("id", "k")
    sizes = Counter(r["fold"] for r in kfold(df, ["k"], 4, 71).collect())
    assert sorted(sizes.values()) == [25, 25, 25, 26]


def test_holdout_takes_rounded_share_of_each_class(spark):
    df = spark.createDataFrame(_rows(503), "id long, y int")
    out = stratified_holdout(df, ["id"], "y", 0.2, 71).collect()
    for y in (0, 1):
        n = sum(1 for r in out if r["y"] == y)
        valid = sum(1 for r in out if r["y"] == y and r["part"] == "valid")
        assert valid == int(n * 0.2 + 0.5)
