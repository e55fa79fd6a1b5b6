"""Gradient-boosted trees for many classes, cross-fitted on all folds at once.

Every round adds one tree for each class and fold model, all on the gradients of one shared softmax loss. The trees of a
round grow together, level by level: each task sums the gradients of its rows by tree, node, feature and bin, the sums are
added up tree by tree, and each tree's best splits follow from them. A level is one job, whatever the number of trees, and
only finished splits reach the driver. A row never counts for the model of its own fold, whose score for it is
therefore out of fold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.operators.saved import ComposedModel
from foldwise.session import ensure_checkpoint_dir

BINS = 32
#: Tasks whose sums are added together first.
PARTS = 64


@dataclass(frozen=True)
class BoostingSettings:
    rounds: int = 10
    depth: int = 3
    rate: float = 0.1
    #: Added to the second derivatives of a leaf, and the least that they must reach in it.
    penalty: float = 5.0
    least: float = 2.0


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def binned(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The bin of every value by its feature's edges; missing values share the first bin."""
    return np.stack([np.searchsorted(own, column) for own, column in zip(edges, np.nan_to_num(values, nan=-np.inf).T)], 1).astype(np.uint8)


def leaves(bins: np.ndarray, splits: np.ndarray, depth: int) -> np.ndarray:
    """The node of every row after ``depth`` levels of each tree; ``splits`` holds (feature, bin) by tree and node."""
    node, row = np.zeros((len(splits), len(bins)), np.int64), np.arange(len(bins))
    for level in range(depth):
        feature, edge = np.moveaxis(splits[np.arange(len(splits))[:, None], node + 2**level - 1], -1, 0)
        node = 2 * node + (bins[row, feature] > edge)
    return node


def best_splits(sums: np.ndarray, settings: BoostingSettings) -> tuple[np.ndarray, np.ndarray]:
    """(feature, bin) of each node's best split and the values of its two children, from sums by (node, feature, bin, derivative)."""
    left = sums.cumsum(2)
    total = left[:, :1, -1:]
    right = total - left

    def worth(part: np.ndarray) -> np.ndarray:
        return part[..., 0] ** 2 / (part[..., 1] + settings.penalty)

    gain = worth(left) + worth(right) - worth(total)
    gain[(left[..., 1] < settings.least) | (right[..., 1] < settings.least)] = 0
    feature, edge = np.unravel_index(gain.reshape(len(sums), -1).argmax(1), gain.shape[1:])
    node = np.arange(len(sums))
    # Without a gain all rows go left, to a leaf with the node's own value.
    edge = np.where(gain[node, feature, edge] > 0, edge, sums.shape[2] - 1)
    children = np.stack([left[node, feature, edge], right[node, feature, edge]], 1)
    return np.stack([feature, edge], 1), -settings.rate * children[..., 0] / (children[..., 1] + settings.penalty)


class SoftmaxTrees(ComposedModel):
    """A fitted model: class priors, bin edges, and splits and leaf values by (round, class)."""

    def __init__(self, prior: np.ndarray, edges: np.ndarray, splits: np.ndarray, values: np.ndarray) -> None:
        super().__init__()
        self.prior, self.edges, self.splits, self.values = prior, edges, splits, values

    def parts(self) -> tuple[dict[str, object], list]:
        return {name: getattr(self, name).tolist() for name in ("prior", "edges", "splits", "values")}, []

    @classmethod
    def of_parts(cls, values: dict[str, object], models: list) -> "SoftmaxTrees":
        return cls(*(np.array(values[name]) for name in ("prior", "edges", "splits", "values")))

    def scores(self, features: np.ndarray) -> np.ndarray:
        bins, out = binned(features, self.edges), np.tile(self.prior, (len(features), 1))
        for splits, values in zip(self.splits, self.values):
            out += np.take_along_axis(values, leaves(bins, splits, values.shape[1].bit_length() - 1), 1).T
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        width = len(self.edges)
        score = predict_batch_udf(lambda: lambda features: softmax(self.scores(features)), return_type=T.ArrayType(T.DoubleType()),
                                  batch_size=4096, input_tensor_shapes=[[width]])
        scored = df.withColumn("__probs", score(vector_to_array("features")))
        first = F.array_position("__probs", F.array_max("__probs")) - 1
        return scored.withColumn("probability", array_to_vector("__probs")).withColumn("prediction", first.cast("double")).drop("__probs")


def _unpack(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _pack(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(rows)], pa.binary())


def cross_fit_boosting(df: DataFrame, keep: Sequence[str], classes: int, folds: int, settings: BoostingSettings = BoostingSettings(),
                       features: str = "features", label: str = "label", fold: str = "fold") -> tuple[list[SoftmaxTrees], DataFrame]:
    """One model per fold, and (keep, probs): class probabilities of every row by the model of its own fold.

    ``features`` is an array of doubles, in which null and NaN are missing values, as is the rest of shorter arrays. Rows without a fold train no
    model, and their probabilities are the mean over all. ``label`` is a class from 0. Needs a row with a fold.
    """
    ensure_checkpoint_dir(df.sparkSession)
    fitting = df.where(F.col(fold).isNotNull())
    counts = dict(map(tuple, fitting.groupBy(F.col(label).cast("int")).count().collect()))
    width = fitting.agg(F.max(F.size(features))).first()[0]
    shares = np.array([counts.get(i, 0) + 0.5 for i in range(classes)], float)
    prior = np.log(shares / shares.sum())
    quantiles = [i / BINS for i in range(1, BINS)]
    known = [F.nanvl(F.get(features, F.lit(i)), F.lit(None)) for i in range(width)]
    missing = F.array_repeat(F.lit(0.0), len(quantiles))
    edges = np.array(fitting.agg(F.array(*[F.coalesce(F.percentile_approx(x, quantiles), missing) for x in known])).first()[0], float)

    trees, shape = folds * classes, (folds, classes)
    names = [f"own_{i}" for i in range(len(keep))]
    rows = df.select(*[F.col(c).alias(name) for c, name in zip(keep, names)], F.col(label).cast("int").alias("label"),
                     F.col(fold).cast("int").alias("fold"), F.array(*known).alias("state"))

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch["state"].to_pylist(), float).reshape(len(batch), width)
            scores = np.tile(prior, (len(batch), folds, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _pack(binned(values, edges)), _pack(scores)], [*batch.schema.names[:-1], "bins", "scores"])

    schema = rows.drop("state").schema.add("bins", "binary").add("scores", "binary")
    state = rows.mapInArrow(start, schema).checkpoint()
    splits, values = [], []
    for _ in range(settings.rounds):
        found = np.zeros((trees, 2**settings.depth - 1, 2), np.int64)
        for level in range(settings.depth):

            def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                sums = np.zeros((trees, 2**level * width * BINS, 2))
                for batch in batches:
                    bins, own = _unpack(batch["bins"], np.uint8, width), batch["fold"].to_numpy()
                    probs = softmax(_unpack(batch["scores"], float, *shape))
                    slope = probs - (batch["label"].to_numpy()[:, None] == np.arange(classes))[:, None]
                    counts = (own[:, None] != np.arange(folds))[..., None]
                    both = np.stack([slope * counts, probs * (1 - probs) * counts], -1).reshape(len(bins), trees, 2)
                    place = np.arange(width) * BINS + bins
                    for tree, node in enumerate(leaves(bins, found, level)):
                        at = (node[:, None] * width * BINS + place).ravel()
                        for i in range(2):
                            sums[tree, :, i] += np.bincount(at, np.repeat(both[:, tree, i], width), sums.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(range(trees), pa.int32()), _pack(sums)], ["tree", "sums"])

            def add(table: pa.Table) -> pa.Table:
                total = sum(np.frombuffer(sums, float) for sums in table["sums"].to_pylist())
                return pa.table({"tree": table["tree"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

            def split(table: pa.Table) -> pa.Table:
                sums = np.frombuffer(add(table)["sums"][0].as_py(), float).reshape(2**level, width, BINS, 2)
                places, children = best_splits(sums, settings)
                return pa.table({"tree": table["tree"][:1], "splits": [places.ravel().tolist()], "children": [children.ravel().tolist()]})

            gathered = state.where("fold is not null").select("label", "fold", "bins", "scores").mapInArrow(gather, "tree int, sums binary")
            added = gathered.groupBy("tree", (F.spark_partition_id() % PARTS).alias("part")).applyInArrow(add, "tree int, sums binary")
            grown = added.groupBy("tree").applyInArrow(split, "tree int, splits array<long>, children array<double>").orderBy("tree").collect()
            found[:, 2**level - 1 : 2 ** (level + 1) - 1] = np.array([row.splits for row in grown]).reshape(trees, 2**level, 2)
        leaf = np.array([row.children for row in grown])
        splits.append(found)
        values.append(leaf)

        def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                step = np.take_along_axis(leaf, leaves(_unpack(batch["bins"], np.uint8, width), found, settings.depth), 1).T
                scores = _unpack(batch["scores"], float, *shape) + step.reshape(-1, *shape)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _pack(scores)], batch.schema.names)

        state = state.mapInArrow(update, schema).checkpoint()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probs = softmax(_unpack(batch["scores"], float, *shape))
            own = batch["fold"].fill_null(-1).to_numpy()
            chosen = np.where((own < 0)[:, None], probs.mean(1), probs[np.arange(len(own)), own])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(chosen.tolist(), pa.list_(pa.float64()))], [*names, "probs"])

    schema = rows.select(*names).schema.add("probs", T.ArrayType(T.DoubleType()))
    out = state.mapInArrow(finish, schema).toDF(*keep, "probs")
    by_model = np.array(splits).reshape(settings.rounds, *shape, -1, 2), np.array(values).reshape(settings.rounds, *shape, -1)
    return [SoftmaxTrees(prior, edges, by_model[0][:, i], by_model[1][:, i]) for i in range(folds)], out
