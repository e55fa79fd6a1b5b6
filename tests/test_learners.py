"""Cross-fitting inside a search, saved models, and the nearest-neighbour search."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression

from foldwise.operators import learners as L
from foldwise.operators.neighbors import knn


def _labelled(spark):
    # made-up rows: the label follows the first feature, with every ninth row turned round
    rows = [(i, float((i % 10 > 4) != (i % 9 == 0)), i % 3, float(i % 10), float(i % 7)) for i in range(120)]
    return L.assemble(spark.createDataFrame(rows, "id long, label double, fold int, a double, b double"), ["a", "b"], ["id", "label", "fold"])


def _cross(data, penalty: float):
    return L.cross_fit(data, ["id", "label", "fold"], "label", lambda: LogisticRegression(regParam=penalty), 3, L.classifier_output)


def test_search_points_cross_fit_inside_their_threads(spark):
    data = _labelled(spark)
    found = L.fit_concurrently([lambda p=p: _cross(data, p).oof.count() for p in (0.01, 0.1, 1.0)], parallelism=3)
    assert found == [120, 120, 120]


def test_neighbours_equal_brute_force_despite_outliers(spark):
    rng = np.random.default_rng(3)
    points, asked = rng.normal(size=(400, 2)).round(2), rng.normal(size=(60, 2)).round(2)
    points[7], asked[5], asked[6] = (5000.0, 0.0), (-90000.0, 3.0), (4000.0, 1.0)
    points[20:30] = points[20]
    frame = lambda rows: spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(rows)], "id long, x double, y double")
    found = {r["id"]: [n["id"] for n in r["neighbors"]] for r in knn(frame(points), frame(asked), "id", ["x", "y"], 3).collect()}
    for i, one in enumerate(asked):
        distance = (one[0] - points[:, 0]) ** 2 + (one[1] - points[:, 1]) ** 2
        assert found[i] == np.lexsort((np.arange(400), distance))[:3].tolist()


def test_kernel_features_are_one_matrix_product(spark):
    data = _labelled(spark)
    fourier = L.FourierMap.draw(2, 5, 0.3, 1)
    mapped = data.select("features", fourier.column(data.features).alias("z"))
    for row in mapped.collect():
        expected = np.sqrt(2 / 5) * np.cos(np.array(fourier.weights) @ row.features.toArray() + fourier.offsets)
        assert np.allclose(row.z.toArray(), expected)
    assert "lambdafunction" not in mapped._jdf.queryExecution().toString()


def test_kernel_regressions_of_all_folds_equal_single_fits(spark):
    data = _labelled(spark)
    rows = data.collect()
    x, y, folds = np.array([row.features for row in rows]), np.array([row.label for row in rows]), np.array([row.fold for row in rows])
    learner = L.KernelLearner(gamma=0.3, C=2.0, dim=8, seed=1, task="regression")
    drawn = L.FourierMap.draw(2, 8, 0.3, 1)
    for fold, model in enumerate(learner.fit_folds(data, "fold", 3)):
        own = folds != fold
        z = np.sqrt(2 / 8) * np.cos((x - x[own].mean(0)) / x[own].std(0, ddof=1) @ np.array(drawn.weights).T + drawn.offsets)
        centred, label = z[own] - z[own].mean(0), y[own] - y[own].mean()
        w = np.linalg.solve(centred.T @ centred + np.eye(8) / (2.0 * label.std()), centred.T @ label)
        expected = (z - z[own].mean(0)) @ w + y[own].mean()
        single = learner.fit(data.where(data.fold != fold))
        for one in (model, single):
            assert np.allclose([row.prediction for row in one.transform(data).collect()], expected)
