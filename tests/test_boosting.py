"""Softmax boosting: its splits against an exhaustive search, and its fold models against the out-of-fold scores."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.operators import boosting, saved
from foldwise.operators import learners as L

SETTINGS = boosting.BoostingSettings(rounds=4, depth=2, rate=0.5, penalty=1.0, least=0.5)


@pytest.fixture(scope="module")
def data(spark):
    """Made-up rows: the class follows two of four features; some cells, folds and labels are missing."""
    random = np.random.default_rng(5)
    x = random.normal(size=(600, 4)).round(2)
    y = (x[:, 0] > 0).astype(int) + (x[:, 2] > 0.5)
    rows = [(i, [None if random.random() < 0.02 else float(v) for v in x[i]], int(y[i]), i % 3) for i in range(600)]
    rows[5] = (5, None, 1, None)
    rows[6] = (6, [0.5, float("nan")], None, None)
    return spark.createDataFrame(rows, "id long, features array<double>, label int, fold int")


@pytest.fixture(scope="module")
def fitted(data):
    models, scored = boosting.cross_fit_boosting(data, ["id", "fold", "label"], 3, 3, SETTINGS)
    return models, {row.id: row for row in scored.collect()}


def cells(row) -> np.ndarray:
    return np.array([[*(row.features or []), *[None] * 4][:4]], float)


def test_scores_are_out_of_fold_and_learn_the_classes(data, fitted):
    models, scored = fitted
    right = 0
    for row in data.collect():
        probs = [boosting.softmax(model.scores(cells(row)))[0] for model in models]
        assert np.allclose(scored[row.id].probs, np.mean(probs, axis=0) if row.fold is None else probs[row.fold])
        right += row.label == np.argmax(scored[row.id].probs)
    assert len(scored) == 600 and right > 540


def test_a_split_is_the_best_of_all(data):
    settings = boosting.BoostingSettings(rounds=1, depth=1, rate=0.3, penalty=2.0, least=1.0)
    models, _ = boosting.cross_fit_boosting(data, ["id"], 3, 3, settings)
    rows = [row for row in data.collect() if row.fold is not None]
    for fold, model in enumerate(models):
        own = [row for row in rows if row.fold != fold]
        bins = boosting.binned(np.concatenate([cells(row) for row in own]), model.edges)
        probs = boosting.softmax(model.prior)
        for k in range(3):
            slope = np.array([probs[k] - (row.label == k) for row in own])
            curve = probs[k] * (1 - probs[k])
            worth = lambda side: slope[side].sum() ** 2 / (side.sum() * curve + 2)
            gains = {(f, b): worth(bins[:, f] <= b) + worth(bins[:, f] > b) for f in range(4) for b in range(boosting.BINS)
                     if min((bins[:, f] <= b).sum(), (bins[:, f] > b).sum()) * curve >= 1}
            feature, edge = model.splits[0, k, 0]
            assert gains[feature, edge] == pytest.approx(max(gains.values()))
            left = bins[:, feature] <= edge
            expected = [-0.3 * slope[side].sum() / (side.sum() * curve + 2) for side in (left, ~left)]
            assert np.allclose(model.values[0, k], expected)


def test_a_saved_model_predicts_the_same(spark, data, fitted, tmp_path):
    fitted[0][1].save(f"{tmp_path}/trees")
    model = saved.load_model(spark, f"{tmp_path}/trees")
    columns = [data.features[i].alias(f"x{i}") for i in range(4)]
    rows = L.assemble(data.where("fold = 1").select("id", *columns), [f"x{i}" for i in range(4)], ["id"])
    for row in model.transform(rows).collect():
        assert np.allclose(row.probability, fitted[1][row.id].probs) and row.prediction == np.argmax(row.probability)
