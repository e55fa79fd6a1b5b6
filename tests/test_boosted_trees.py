"""Boosted trees that grow together: against trees grown alone with plain loops, and how few jobs they take."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators import boosted_trees as B
from foldwise.operators import learners as L


@pytest.fixture(scope="module")
def data(spark):
    """Made-up rows: the label follows one feature, with some labels turned round."""
    random = np.random.default_rng(3)
    x = random.integers(0, 12, (400, 3)).astype(float)
    y = ((x[:, 1] > 5) != (random.random(400) < 0.1)).astype(float)
    rows = [(i, *map(float, x[i]), float(y[i]), i % 4) for i in range(400)]
    table = spark.createDataFrame(rows, "id long, a double, b double, c double, label double, fold int")
    return L.assemble(table, ["a", "b", "c"], ["id", "label", "fold"]).persist(), x, y


def grow(x: np.ndarray, target: np.ndarray, asked: np.ndarray, depth: int) -> np.ndarray:
    """Values for the rows asked by a regression tree that tries every split."""
    def error(side: np.ndarray) -> float:
        return ((target[side] - target[side].mean()) ** 2).sum()

    splits = [(f, v) for f in range(x.shape[1]) for v in np.arange(0.5, 12) if 0 < (x[:, f] <= v).sum() < len(x)]
    best = min(splits, key=lambda s: error(x[:, s[0]] <= s[1]) + error(x[:, s[0]] > s[1]), default=None) if depth else None
    if best is None:
        return np.full(len(asked), target.mean())
    left, own = x[:, best[0]] <= best[1], asked[:, best[0]] <= best[1]
    out = np.empty(len(asked))
    out[own], out[~own] = grow(x[left], target[left], asked[own], depth - 1), grow(x[~left], target[~left], asked[~own], depth - 1)
    return out


def test_fold_models_equal_models_grown_alone(data):
    table, x, y = data
    learners = [B.GradientBoosting(7, 2, 0.3), B.GradientBoosting(6, 1, 0.5, task="regression")]
    models = B.fit_together(table, [one for one in learners for _ in range(4)], [0, 1, 2, 3] * 2)
    fold, sign = np.arange(400) % 4, 2 * y - 1
    for n, model in enumerate(models):
        learner, own = learners[n // 4], fold != n % 4
        score = np.zeros(400)
        for turn in range(learner.rounds):
            if learner.task == "classification":
                target = 4 * sign / (1 + np.exp(2 * sign * score)) if turn else sign
            else:
                target = 2 * (y - score) if turn else y
            score += (learner.rate if turn else 1) * grow(x[own], target[own], x, learner.depth)
        assert np.allclose(model.scores(x), score if n > 3 else 1 / (1 + np.exp(-2 * score)))


def test_boosting_by_weights_learns_and_all_folds_share_their_jobs(spark, data):
    table, x, y = data
    tracker = spark.sparkContext.statusTracker()
    for learner, most in ((B.GradientBoosting(6, 2), 20), (B.AdaBoostClassifier(6), 20), (B.AdaBoostRegressor(6, max_depth=2), 30)):
        spark.sparkContext.setJobGroup(f"trees-{learner!r}", "")
        models = learner.fit_folds(table, "fold", 4)
        # Adaptive execution runs each stage as a job.
        assert len(tracker.getJobIdsForGroup(f"trees-{learner!r}")) <= 2 * most
        right = sum(((model.scores(x) > 0.5) == y)[np.arange(400) % 4 == fold].sum() for fold, model in enumerate(models))
        assert right > 340


def test_rows_are_predicted_by_the_model_of_their_fold_in_one_pass(spark, data):
    table, _, _ = data
    models = B.GradientBoosting(3, 2).fit_folds(table, "fold", 4)
    asked = table.unionByName(table.limit(5).withColumn("fold", F.lit(None).cast("int")))
    found = {row.id: row.probability[1] for row in B.predict_held_out(models, asked, "fold").collect()}
    expected = {row.id: row.probability[1] for i, model in enumerate(models) for row in model.transform(table.where(table.fold == i)).collect()}
    assert found == expected and len(found) == 400
    result = L.cross_fit(asked, ["id", "label", "fold"], "label", lambda: B.GradientBoosting(3, 2), 4, L.classifier_output, models=models)
    assert {row.id: row.prob for row in result.oof.collect()} == expected and result.oof.count() == 400
