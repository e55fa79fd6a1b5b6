"""Losses and threshold sweeps against plain statements of their definitions."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.operators import images, losses
from foldwise.operators import masks as M
from foldwise.plans import salt


def lovasz(labels: np.ndarray, probs: np.ndarray) -> float:
    """Pixel by pixel, in the order of falling errors."""
    found = []
    for c in set(labels.tolist()):
        errors = np.abs((labels == c) - probs[c])
        mine = others = before = loss = 0
        for i in np.argsort(-errors):
            mine, others = mine + (labels[i] == c), others + (labels[i] != c)
            jaccard = 1 - ((labels == c).sum() - mine) / ((labels == c).sum() + others)
            loss, before = loss + errors[i] * (jaccard - before), jaccard
        found.append(loss)
    return np.mean(found)


def test_losses_follow_their_definitions(spark):
    random = np.random.default_rng(6)
    table = random.normal(size=(5, 8)).round(1)
    model = lambda pixels: table[:, pixels]
    maps = {"a": random.integers(0, 5, 60), "b": random.integers(2, 4, 60), "void": np.full(60, 255)}
    maps["a"][::7] = 255
    seen = random.integers(0, 8, 60)
    rows = [(name, labels.tolist(), seen.tolist()) for name, labels in maps.items()] + [("null", None, None)]
    df = spark.createDataFrame(rows, "id string, labels array<int>, pixels array<int>")
    found = {row.id: row for row in losses.label_map_losses(df, "id", model, "pixels", weights=(1.0, 0.5)).collect()}
    for name in ("void", "null"):
        assert tuple(found[name])[1:] == (0, None, None, None)
    for name in ("a", "b"):
        kept = maps[name] != 255
        labels, scores = maps[name][kept], model(seen)[:, kept]
        probs = np.exp(scores) / np.exp(scores).sum(0)
        entropy, surface = -np.log(probs[labels, np.arange(len(labels))]).mean(), lovasz(labels, probs)
        assert tuple(found[name])[1:] == pytest.approx((kept.sum(), entropy, surface, entropy + surface / 2))


@pytest.mark.parametrize("digits", [0, 1, 9])
def test_surface_loss_with_equal_and_extreme_errors(digits):
    random = np.random.default_rng(digits)
    for size in (1, 2, 7, 80):
        labels = np.unique(random.integers(0, 4, size), return_inverse=True)[1]
        probs = random.random((4, size)).round(digits)
        assert losses.lovasz_softmax(labels, probs) == pytest.approx(lovasz(labels, probs))
    assert losses.lovasz_softmax(np.zeros(0, int), np.zeros((4, 0))) == 0


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_holdout_scores_add_up_to_the_whole_sweep(spark, data_root, size):
    whole = {row.i: row for row in salt.salt_threshold_sweep(spark, f"{data_root}/{size}").collect()}
    rows = salt.salt_threshold_sweep_holdout(spark, f"{data_root}/{size}").collect()
    assert len(rows) == len(whole) == 100
    for row in rows:
        both = (row.valid_images * (row.valid_score or 0) + row.train_images * row.train_score) / (row.valid_images + row.train_images)
        assert both == pytest.approx(whole[row.i].mean_score) and row.threshold == whole[row.i].threshold
    for name, table in (("valid_score", rows), ("mean_score", whole.values())):
        scores = {row.i: round(row[name], 9) for row in table if 9 <= row.i <= 89 and row[name] is not None}
        best = [i for i, score in sorted(scores.items()) if score == max(scores.values())][:1]  # none without a holdout
        assert [row.i for row in table if row.best] == best


def test_the_mean_precision_equals_numpy(spark, tiny):
    images = [row for row in salt.training_images(spark, tiny).collect()]
    found = {row.i: row.mean_score for row in salt.salt_threshold_sweep(spark, tiny).collect()}
    for i in (0, 50, 99):
        scores = []
        for row in images:
            guess, truth = np.array(row.logits, float) > salt.thresholds()[i], np.array(row["mask"]) != 0
            both, either = (guess & truth).sum(), (guess | truth).sum()
            iou = both / either if either else 1.0
            scores.append(sum(iou > 0.5 + 0.05 * step for step in range(10)) / 10)
        assert found[i] == pytest.approx(np.mean(scores), abs=0.02)


def test_hinge_loss_moves_whole_images(spark):
    rows = [("a", [0.5, 0.5], [1, 0]), ("b", [2.0, -3.0, 0.5], [1, 0, 0]), ("b", [None, 1.0], [1, None]), ("c", None, [1]), ("d", [], [])]
    table = spark.createDataFrame(rows, "id string, logits array<float>, mask array<tinyint>")
    found = M.lovasz_hinge(table)
    # Image b: one error of 1.5 on background before two foreground pixels, 1 - 2 / 3.
    assert dict(map(tuple, found.collect())) == pytest.approx({"a": 1.0, "b": 0.5})
    assert "Generate" not in found._jdf.queryExecution().toString()


def test_images_are_scored_a_bounded_number_at_a_time(spark):
    table = spark.range(0, 500, 1, 1).selectExpr("id", "if(id = 7, null, array_repeat(int(id), if(id = 9, 3, 100000))) pixels")

    def make():
        def model(x: np.ndarray) -> np.ndarray:
            assert x.size <= 1 << 22
            return x[:, :2] + 1
        return model

    found = {row.id: row.scores for row in images.score_batches(table, make, "pixels").select("id", "scores").collect()}
    assert found == {i: None if i == 7 else [i + 1, i + 1] for i in range(500)}
