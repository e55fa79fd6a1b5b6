"""Learners and cross-fitting.

``cross_fit`` is the fold loop: for each fold a fresh estimator is fitted on the other
folds, predicts its held-out rows and, optionally, every test row. The assembled frame is
persisted once for the loop and released afterwards.

Besides MLlib's own estimators this module adds two learners that MLlib lacks, each a
Spark job rather than a local library: an RBF-kernel model through random Fourier
features, and bagged trees on seeded row and feature samples. Boosted trees and forests come
from ``boosted_trees`` and ``forests``, which grow the models of all folds together. All follow the
``fit(df) -> model`` / ``model.transform(df)`` protocol and read a ``features`` vector.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType
from pyspark.util import inheritable_thread_target

from foldwise.functions.columns import portable_hash
from foldwise.operators.boosted_trees import AdaBoostClassifier as AdaBoostClassifier
from foldwise.operators.boosted_trees import AdaBoostRegressor as AdaBoostRegressor
from foldwise.operators.boosted_trees import GradientBoosting, TreeLearner, TreesModel, fit_together, predict_held_out
from foldwise.operators.forests import RandomForest, fit_forests
from foldwise.operators.saved import ComposedModel
from foldwise.session import ensure_checkpoint_dir

FEATURES = "features"


def assemble(df: DataFrame, columns: Sequence[str], keep: Sequence[str], out: str = FEATURES) -> DataFrame:
    """Pack feature columns into one vector; keys, label and fold stay beside it."""
    cast = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="keep").transform(cast).select(*keep, out)


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


# ---------------------------------------------------------------- cross-fitting

@dataclass
class CrossFitResult:
    oof: DataFrame
    test: DataFrame | None
    models: list = field(default_factory=list)


def cross_fit(
    train: DataFrame,
    keep: Sequence[str],
    label: str,
    make_estimator: Callable[[], object],
    k: int,
    output: Callable[[DataFrame], list[Column]],
    fold_col: str = "fold",
    test: DataFrame | None = None,
    test_keep: Sequence[str] | None = None,
    parallelism: int = 4,
    models: Sequence | None = None,
) -> CrossFitResult:
    """Fit one model per fold on the other folds; predict held-out rows and the test rows.

    ``train`` and ``test`` already carry the ``features`` vector. ``output`` maps a
    scored frame to the prediction columns to keep. Held-out predictions come back with
    their fold; test predictions with the fold of the model that made them. Both are
    checkpointed, so that the frames persisted here can be released. ``models`` are those of
    all folds, in order, if they are fitted already.
    """
    ensure_checkpoint_dir(train.sparkSession)
    held_here = [df for df in (train, test) if df is not None and not (df.storageLevel.useMemory or df.storageLevel.useDisk)]
    cached, tcached = train.persist(StorageLevel.MEMORY_AND_DISK), None if test is None else test.persist(StorageLevel.MEMORY_AND_DISK)
    oof_parts, test_parts = [], []
    keep = list(keep)
    tkeep = list(test_keep) if test_keep is not None else [c for c in keep if c != label and c != fold_col]
    learner = make_estimator()
    if models is None and isinstance(learner, (TreeLearner, RandomForest, KernelLearner)):
        models = learner.fit_folds(cached, fold_col, k)
    elif models is None:
        models = fit_concurrently([lambda f=f: make_estimator().fit(cached.where(F.col(fold_col) != f)) for f in range(k)],
                                  parallelism)
    together = all(isinstance(model, TreesModel) for model in models)
    if together:
        held = predict_held_out(models, cached, fold_col)
        oof_parts.append(held.select(*keep, *output(held)))
    for f, model in enumerate(models):
        if not together:
            held = model.transform(cached.where(F.col(fold_col) == f))
            oof_parts.append(held.select(*keep, *output(held)))
        if tcached is not None:
            scored = model.transform(tcached)
            test_parts.append(scored.select(*tkeep, F.lit(f).alias(fold_col), *output(scored)))
    oof = _union(oof_parts).checkpoint()
    tst = _union(test_parts).checkpoint() if test_parts else None
    for df in held_here:
        df.unpersist()
    return CrossFitResult(oof, tst, list(models))


def cross_fit_members(
    train: DataFrame,
    test: DataFrame,
    members: dict[str, Callable[[], object]],
    keep: Sequence[str],
    k: int,
    output: Callable[[DataFrame], list[Column]],
    test_keep: Sequence[str],
) -> dict[str, CrossFitResult]:
    """``cross_fit`` of several learners at the same time, on rows that are persisted once for all of them."""
    held_here = [df for df in (train, test) if not (df.storageLevel.useMemory or df.storageLevel.useDisk)]
    for df in held_here:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    fits = [lambda make=make: cross_fit(train, keep, "label", make, k, output, test=test, test_keep=test_keep) for make in members.values()]
    found = dict(zip(members, fit_concurrently(fits)))
    for df in held_here:
        df.unpersist()
    return found


def fit_concurrently(fits: Sequence[Callable[[], object]], parallelism: int = 4) -> list:
    """Run independent fits from several driver threads, results in input order.

    Each fit is itself a distributed job sequence; running a few at once lets their
    stages share the cluster instead of waiting on each other's scheduling gaps, as
    MLlib's own cross-validator does with its ``parallelism`` setting.
    """
    # Inside such a thread no session is active: fits started there run one after the other.
    session = SparkSession.getActiveSession()
    if session is None or parallelism <= 1 or len(fits) <= 1:
        return [fit() for fit in fits]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(fits))) as pool:
        return list(pool.map(lambda fit: inheritable_thread_target(session)(fit)(), fits))


def fit_tree_settings(train: DataFrame, learners: Sequence[object], k: int, fold_col: str = "fold") -> list[list | None]:
    """The fold models of every learner that grows trees, all boosted ones and all forests together; None for the others."""
    found: list[list | None] = [None] * len(learners)
    for kind, fit in ((TreeLearner, fit_together), (RandomForest, fit_forests)):
        own = [i for i, learner in enumerate(learners) if isinstance(learner, kind)]
        models = fit(train, [learners[i] for i in own for _ in range(k)], [*range(k)] * len(own), fold_col) if own else []
        for n, i in enumerate(own):
            found[i] = models[n * k : (n + 1) * k]
    return found


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def classifier_output(df: DataFrame) -> list[Column]:
    p = positive_probability()
    return [p.alias("prob"), (p > F.lit(0.5)).cast("int").alias("label_pred")]


def regressor_output(df: DataFrame) -> list[Column]:
    return [F.col("prediction").cast("double").alias("prediction")]


# ---------------------------------------------------------------- MLlib learners

def scaled(estimator, with_mean: bool = True) -> Pipeline:
    """Standardize the feature vector with training-fold statistics, then fit."""
    scaler = StandardScaler(inputCol=FEATURES, outputCol="__scaled", withMean=with_mean, withStd=True)
    estimator.setFeaturesCol("__scaled")
    return Pipeline(stages=[scaler, estimator])


def logistic(C: float = 1.0, n_rows: int = 1, max_iter: int = 100) -> Pipeline:
    """L2 logistic regression with inverse strength ``C`` on standardized features.

    A penalty ``||w||^2 / (2C)`` on a summed loss equals MLlib's mean-loss penalty with
    ``regParam = 1 / (C * n)``.
    """
    lr = LogisticRegression(labelCol="label", regParam=1.0 / (C * max(n_rows, 1)), elasticNetParam=0.0,
                            maxIter=max_iter, standardization=False)
    return scaled(lr)


def random_forest(num_trees: int = 60, max_depth: int = 8, seed: int = 71, task: str = "classification", subsample: float = 1.0) -> RandomForest:
    return RandomForest(num_trees, max_depth, "sqrt" if task == "classification" else "onethird", subsample=subsample, seed=seed, task=task)


def gradient_boosted(max_iter: int = 40, max_depth: int = 4, step: float = 0.1, seed: int = 71, task: str = "classification",
                     subsample: float = 1.0, min_leaf: int = 1) -> GradientBoosting:
    """Boosted trees; ``subsample`` < 1 fits each round on a row sample (stochastic boosting)."""
    return GradientBoosting(max_iter, max_depth, step, subsample, min_leaf, seed, task)


def mlp(layers: Sequence[int], seed: int = 71, max_iter: int = 200) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(labelCol="label", layers=list(layers), seed=seed, maxIter=max_iter)


# ---------------------------------------------------------------- random Fourier features

@dataclass
class FourierMap:
    """``z(x) = sqrt(2/D) cos(W x + b)`` with ``W ~ N(0, 2 gamma)`` and ``b ~ U(0, 2 pi)``.

    Approximates the RBF kernel ``exp(-gamma ||x - y||^2)`` (Rahimi and Recht, 2007).
    Applied as one matrix product a batch.
    """

    weights: list[list[float]]
    offsets: list[float]

    @classmethod
    def draw(cls, n_inputs: int, dim: int, gamma: float, seed: int) -> "FourierMap":
        rng = np.random.default_rng(seed)
        w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dim, n_inputs))
        b = rng.uniform(0.0, 2.0 * math.pi, size=dim)
        return cls(w.tolist(), b.tolist())

    def column(self, vec: Column) -> Column:
        weights, offsets = np.array(self.weights).T, np.array(self.offsets)
        scale = math.sqrt(2.0 / len(offsets))
        project = predict_batch_udf(lambda: lambda x: np.cos(x @ weights + offsets) * scale, return_type=ArrayType(DoubleType()),
                                    batch_size=4096, input_tensor_shapes=[[len(weights)]])
        return array_to_vector(project(vector_to_array(vec)))


class KernelModel(ComposedModel):
    """A linear model on the Fourier features of standardized inputs."""

    def __init__(self, scaler, fourier: FourierMap, model) -> None:
        super().__init__()
        self.scaler, self.fourier, self.model = scaler, fourier, model

    def parts(self) -> tuple[dict[str, object], list]:
        return {"weights": self.fourier.weights, "offsets": self.fourier.offsets}, [self.scaler, self.model]

    @classmethod
    def of_parts(cls, values: dict[str, object], models: list) -> "KernelModel":
        return cls(models[0], FourierMap(values["weights"], values["offsets"]), models[1])

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.scaler.transform(df)
        z = s.withColumn("__rff", self.fourier.column(F.col("__scaled")))
        return self.model.transform(z)


class RidgeModel(ComposedModel):
    """A regression on the Fourier features of the inputs; the map holds their standardization."""

    def __init__(self, fourier: FourierMap, coefficients: Sequence[float], intercept: float) -> None:
        super().__init__()
        self.fourier, self.coefficients, self.intercept = fourier, list(coefficients), intercept

    def parts(self) -> tuple[dict[str, object], list]:
        return {"weights": self.fourier.weights, "offsets": self.fourier.offsets, "coefficients": self.coefficients, "intercept": self.intercept}, []

    @classmethod
    def of_parts(cls, values: dict[str, object], models: list) -> "RidgeModel":
        return cls(FourierMap(values["weights"], values["offsets"]), values["coefficients"], values["intercept"])

    def _transform(self, df: DataFrame) -> DataFrame:
        weights, offsets = np.array(self.fourier.weights).T, np.array(self.fourier.offsets)
        each, intercept = np.array(self.coefficients) * math.sqrt(2 / len(offsets)), self.intercept
        predict = predict_batch_udf(lambda: lambda x: np.cos(x @ weights + offsets) @ each + intercept, return_type=DoubleType(),
                                    batch_size=4096, input_tensor_shapes=[[len(weights)]])
        return df.withColumn("prediction", predict(vector_to_array(FEATURES)))


@dataclass
class KernelLearner:
    """RBF-kernel classifier or regressor: standardize, map to Fourier features, fit a linear model.

    Classification uses an L2 logistic model (``C`` as inverse strength), which also
    yields probabilities; regression fits a ridge model on the features (``loss="huber"``
    gives the robust variant closest to the epsilon-insensitive loss).
    """

    gamma: float = 0.1
    C: float = 10.0
    dim: int = 200
    seed: int = 71
    task: str = "classification"
    loss: str = "squaredError"

    def fit(self, df: DataFrame) -> KernelModel | RidgeModel:
        if self._ridge:
            return self._fit_ridge(df.withColumn("__fold", F.lit(-1)), "__fold", [-2])[0]
        scaler = StandardScaler(inputCol=FEATURES, outputCol="__scaled", withMean=True, withStd=True).fit(df)
        n_inputs = len(df.select(FEATURES).first()[0])
        fourier = FourierMap.draw(n_inputs, self.dim, self.gamma, self.seed)
        n = df.count()
        # Not kept: the features are far wider than the rows, and the solvers keep their own blocks.
        z = scaler.transform(df).select("label", fourier.column(F.col("__scaled")).alias("__rff"))
        if self.task == "classification":
            est = LogisticRegression(featuresCol="__rff", labelCol="label", regParam=1.0 / (self.C * max(n, 1)),
                                     standardization=False, maxIter=200)
        else:
            est = LinearRegression(featuresCol="__rff", labelCol="label", loss=self.loss,
                                   regParam=1.0 / (self.C * max(n, 1)), standardization=False, maxIter=200)
        return KernelModel(scaler, fourier, est.fit(z))

    def fit_folds(self, df: DataFrame, fold: str, k: int) -> list[KernelModel | RidgeModel]:
        """One model per fold, fitted on the rows of all others."""
        if self._ridge:
            return self._fit_ridge(df, fold, range(k))
        return fit_concurrently([lambda f=f: self.fit(df.where(F.col(fold) != f)) for f in range(k)])

    @property
    def _ridge(self) -> bool:
        return self.task == "regression" and self.loss == "squaredError"

    def _fit_ridge(self, df: DataFrame, fold: str, left_out: Sequence[int]) -> list[RidgeModel]:
        """One ridge model for each fold ``left_out``, all from one pass that sums the products of the Fourier features."""
        rows = df.where(F.col(fold).isNotNull())
        found = rows.groupBy(F.col(fold).cast("int").alias("fold")).agg(Summarizer.metrics("count", "mean", "variance").summary(F.col(FEATURES)).alias("s")).collect()
        maps = []
        for out in left_out:
            n, mean, variance = _pooled([(row.s["count"], row.s["mean"].toArray(), row.s["variance"].toArray()) for row in found if row.fold != out])
            scale = np.divide(1, np.sqrt(variance), out=np.zeros(len(mean)), where=variance > 0)
            drawn = FourierMap.draw(len(mean), self.dim, self.gamma, self.seed)
            weights = np.array(drawn.weights) * scale
            maps.append((weights, np.array(drawn.offsets) - weights @ mean))

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(maps), self.dim + 2, self.dim + 2))
            for batch in batches:
                label, folds = batch["label"].to_numpy(), batch["fold"].to_numpy()
                x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(label), -1)
                for total, out, (weights, offsets) in zip(sums, left_out, maps):
                    own = folds != out
                    z = np.column_stack([np.cos(x[own] @ weights.T + offsets) * math.sqrt(2 / self.dim), label[own], np.ones(own.sum())])
                    total += z.T @ z
            yield pa.RecordBatch.from_arrays([pa.array(range(len(maps)), pa.int32()), pa.array([total.tobytes() for total in sums], pa.binary())], ["model", "sums"])

        def solve(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(part.as_buffer()) for part in table["sums"]).reshape(self.dim + 2, -1)
            n, mean = total[-1, -1], total[-1, :-1] / total[-1, -1]
            spread = total[:-1, :-1] / n - np.outer(mean, mean)
            # The penalty is relative to the label's deviation, as in MLlib's linear regression.
            deviation = math.sqrt(max(spread[-1, -1], 0))
            w = np.linalg.solve(spread[:-1, :-1] + np.eye(self.dim) / (self.C * n * deviation), spread[:-1, -1]) if deviation != 0 else np.zeros(self.dim)
            return pa.table({"model": table["model"][:1], "coefficients": [w.tolist()], "intercept": [mean[-1] - mean[:-1] @ w]})

        made = (rows.select(vector_to_array(FEATURES).alias("x"), F.col("label").cast("double").alias("label"), F.col(fold).cast("int").alias("fold"))
                .where("label is not null").mapInArrow(products, "model int, sums binary")
                .groupBy("model").applyInArrow(solve, "model int, coefficients array<double>, intercept double").collect())
        return [RidgeModel(FourierMap(maps[row.model][0].tolist(), maps[row.model][1].tolist()), row.coefficients, row.intercept)
                for row in sorted(made, key=lambda row: row.model)]


def _pooled(parts: Sequence[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, mean and sample variance of all rows, from those of their parts."""
    n = sum(part[0] for part in parts)
    mean = sum(own * m for own, m, _ in parts) / n
    squares = sum((own - 1) * v + own * (m - mean) ** 2 for own, m, v in parts)
    return n, mean, squares / max(n - 1, 1)


# ---------------------------------------------------------------- bagging

def poisson_weight(u: Column) -> Column:
    """A Poisson(1) draw from a uniform ``u`` in [0, 1) by inverting the distribution function."""
    cdf, term = 0.0, math.exp(-1.0)
    expr = None
    for kk in range(0, 12):
        cdf += term
        cond = u < F.lit(cdf)
        expr = F.when(cond, F.lit(float(kk))) if expr is None else expr.when(cond, F.lit(float(kk)))
        term = term / (kk + 1)
    return expr.otherwise(F.lit(12.0))


class BaggedModel(ComposedModel):
    """The mean of trees, each on its own features."""

    def __init__(self, members: list[tuple[list[int], object]], task: str) -> None:
        super().__init__()
        self.members, self.task = members, task

    def parts(self) -> tuple[dict[str, object], list]:
        return {"task": self.task, "indices": [indices for indices, _ in self.members]}, [model for _, model in self.members]

    @classmethod
    def of_parts(cls, values: dict[str, object], models: list) -> "BaggedModel":
        return cls(list(zip(values["indices"], models)), values["task"])

    def _transform(self, df: DataFrame) -> DataFrame:
        out = df
        cols = []
        for i, (idx, model) in enumerate(self.members):
            sliced = VectorSlicer(inputCol=FEATURES, outputCol=f"__f{i}", indices=idx).transform(out)
            model.setFeaturesCol(f"__f{i}")
            model.setPredictionCol(f"__p{i}")
            if self.task == "classification":
                model.setProbabilityCol(f"__prob{i}").setRawPredictionCol(f"__raw{i}")
                out = model.transform(sliced).drop(f"__f{i}", f"__raw{i}", f"__p{i}")
                cols.append(vector_to_array(F.col(f"__prob{i}"))[1])
            else:
                out = model.transform(sliced).drop(f"__f{i}")
                cols.append(F.col(f"__p{i}"))
        mean = sum(cols[1:], cols[0]) / F.lit(float(len(cols)))
        if self.task == "classification":
            out = out.withColumn("probability", array_to_vector(F.array(F.lit(1.0) - mean, mean)))
            return out.withColumn("prediction", (mean > 0.5).cast("double"))
        return out.withColumn("prediction", mean)


@dataclass
class BaggingLearner:
    """Decision trees on seeded Poisson row weights and random feature subsets, averaged."""

    n_estimators: int = 10
    max_features: float = 0.7
    max_depth: int = 6
    seed: int = 71
    key: str = "__key"
    task: str = "classification"
    min_leaf: int = 1

    def fit(self, df: DataFrame) -> BaggedModel:
        n_inputs = len(df.select(FEATURES).first()[0])
        rng = np.random.default_rng(self.seed)
        members = []
        base = df.persist(StorageLevel.MEMORY_AND_DISK)
        for t in range(self.n_estimators):
            m = max(1, int(round(self.max_features * n_inputs)))
            idx = sorted(rng.choice(n_inputs, size=m, replace=False).tolist())
            u = portable_hash(f"{self.seed}-{t}", self.key).cast("double") / F.lit(float(1 << 32))
            rows = VectorSlicer(inputCol=FEATURES, outputCol="__sub", indices=idx).transform(base).withColumn("__w", poisson_weight(u))
            if self.task == "classification":
                est = DecisionTreeClassifier(featuresCol="__sub", labelCol="label", weightCol="__w", maxDepth=self.max_depth,
                                             minInstancesPerNode=self.min_leaf, seed=self.seed + t)
            else:
                est = DecisionTreeRegressor(featuresCol="__sub", labelCol="label", weightCol="__w", maxDepth=self.max_depth,
                                            minInstancesPerNode=self.min_leaf, seed=self.seed + t)
            members.append((idx, est.fit(rows.where(F.col("__w") > 0))))
        base.unpersist()
        return BaggedModel(members, self.task)
