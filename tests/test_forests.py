"""Forests that grow together: their splits against plain loops, what they learn, and how few jobs they take."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.operators import forests as R
from foldwise.operators import learners as L
from foldwise.operators.saved import load_model


@pytest.fixture(scope="module")
def data(spark):
    """Made-up rows: the label follows two of four features, with some labels turned round."""
    random = np.random.default_rng(5)
    x = random.integers(0, 12, (600, 4)).astype(float)
    y = ((x[:, 1] + x[:, 2] > 11) != (random.random(600) < 0.1)).astype(float)
    rows = [(i, *map(float, x[i]), float(y[i]), i % 4) for i in range(600)]
    table = spark.createDataFrame(rows, "id long, a double, b double, c double, d double, label double, fold int")
    return L.assemble(table, ["a", "b", "c", "d"], ["id", "label", "fold"]).persist(), x, y


def test_sums_of_a_level_equal_plain_loops():
    random = np.random.default_rng(1)
    bins, label, times = random.integers(0, 32, (3, 200), np.uint8), random.integers(0, 3, 200).astype(float), random.integers(0, 3, 200, np.uint8)
    splits, nodes, choices = np.array([[1, 15], [0, 9], [2, 20]]), np.array([0, 1, 3]), np.array([[0, 1], [2, 0], [1, 2]])
    want = np.zeros((3, 2, 2, 32))
    for row in range(200):
        right = int(bins[1, row] > 15)
        node = 2 * right + int(bins[2, row] > 20 if right else bins[0, row] > 9)
        for place in np.flatnonzero(nodes == node):
            for i, feature in enumerate(choices[place]):
                want[place, i, :, bins[feature, row]] += times[row], times[row] * label[row]
    assert np.array_equal(R.level_sums(bins, label, times, splits, 2, nodes, choices), want)


def test_all_trees_of_all_folds_share_their_jobs_and_learn(spark, data, tmp_path):
    table, x, y = data
    tracker, fold = spark.sparkContext.statusTracker(), np.arange(600) % 4
    for task in ("classification", "regression"):
        spark.sparkContext.setJobGroup(f"forest-{task}", "")
        models = L.random_forest(30, 5, task=task).fit_folds(table, "fold", 4)
        # Two stages a level, and a few jobs to bin the rows; they don't depend on the number of trees or folds.
        assert len(tracker.getJobIdsForGroup(f"forest-{task}")) <= 2 * 5 + 8
        scores = np.choose(fold, [model.scores(x) for model in models])
        assert ((scores > 0.5) == y).mean() > 0.8 and 0 <= scores.min() and scores.max() <= 1
        for model in models:
            assert model.importances.sum() == pytest.approx(1) and set(model.importances.argsort()[2:]) == {1, 2}
    models[0].save(f"{tmp_path}/forest")
    again = load_model(spark, f"{tmp_path}/forest")
    assert np.array_equal(again.scores(x), models[0].scores(x)) and np.array_equal(again.importances, models[0].importances)


def test_a_tree_that_cannot_split_is_one_leaf(data):
    table, x, y = data
    model = R.RandomForest(3, 4, least=10_000).fit(table)
    assert len(set(model.scores(x))) == 1 and model.scores(x)[0] == pytest.approx(y.mean(), abs=0.1)
