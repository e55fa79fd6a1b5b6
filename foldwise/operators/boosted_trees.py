"""Boosted trees for one label, grown for many models at once.

Cross-fitting and parameter search fit the same rows again and again. Here the models of all folds and settings grow together: the
rows are binned once, and one job sums the weights and targets of every model's next tree by node, feature and bin. The number of
jobs so depends on the rounds and the depth alone. Only finished splits reach the driver, or the sums themselves where they are small.

A learner says what the next tree aims at, given the state that a row has reached in its model, and how the tree moves that state:
``GradientBoosting`` fits the residuals of its loss, ``AdaBoostClassifier`` and ``AdaBoostRegressor`` the label itself with new row weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from foldwise.operators.saved import ComposedModel
from foldwise.session import ensure_checkpoint_dir

BINS = 32
#: Ranks of borders between bins are right to this part of the rows; a bin holds 1 in BINS.
ACCURACY = 2_000
#: Rows that are kept as one, the most and the fewest rows that are worth a task, and rounds between two writes of the rows' states.
BLOCK, MOST, FEWEST, WRITE_EVERY = 1 << 15, 250_000, 2_000, 5
#: Most bytes of a level's sums that the tasks send straight back; larger ones are added up in a shuffle first.
SENT = 1 << 24


@dataclass(frozen=True)
class GrownTree:
    """(feature, bin) of each node's split, level by level, the values of the leaves, and the tree's weight."""

    splits: np.ndarray
    values: np.ndarray
    weight: float

    def leaf(self, bins: np.ndarray) -> np.ndarray:
        return self.values[nodes_of(bins, self.splits, len(self.values).bit_length() - 1)]


def binned(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """(feature, row) bins; a value equal to an edge lies below it, and missing values lie in the last bin."""
    return np.stack([np.searchsorted(own, column) for own, column in zip(edges, features.T)]).astype(np.uint8)


def nodes_of(bins: np.ndarray, splits: np.ndarray, depth: int) -> np.ndarray:
    """The node that each row reaches ``depth`` levels below the root."""
    if depth > 8:
        node, row = np.zeros(bins.shape[1], np.int64), np.arange(bins.shape[1])
        for level in range(depth):
            feature, edge = splits[node + 2**level - 1].T
            node = 2 * node + (bins[feature, row] > edge)
        return node
    # From the bottom up: where a row would end if it came to each node. Whole bytes are far faster to compare and mix than to look up.
    ends = list(np.arange(2**depth, dtype=np.uint8)[:, None])
    for level in reversed(range(depth)):
        own = splits[2**level - 1 : 2 ** (level + 1) - 1].tolist()
        ends = [left if edge >= BINS - 1 else left ^ ((left ^ right) & -(bins[feature] > edge).view(np.uint8))
                for (feature, edge), left, right in zip(own, ends[::2], ends[1::2])]
    return np.broadcast_to(ends[0], bins.shape[1:]).astype(np.int64)


def worth(part: np.ndarray) -> np.ndarray:
    """What a mean explains of its rows, from their (weight, weighted target)."""
    return np.divide(part[..., 1] ** 2, part[..., 0], out=np.zeros(part.shape[:-1]), where=part[..., 0] > 0)


def best_splits(sums: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(feature, bin) of each node's best split, and (weight, weighted target) of its two children.

    ``sums`` holds weights and weighted targets by (node, feature, bin). The best split leaves the least squared error, which for
    two classes is also the least Gini impurity. Without one, all rows go left.
    """
    left = sums.cumsum(2)
    total = left[:, :1, -1:]
    right = total - left
    whole = worth(total)
    gain = worth(left) + worth(right) - whole
    gain[(np.minimum(left[..., 0], right[..., 0]) < least) | (gain <= 1e-12 * whole)] = 0
    feature, edge = np.unravel_index(gain.reshape(len(sums), -1).argmax(1), gain.shape[1:])
    node = np.arange(len(sums))
    edge = np.where(gain[node, feature, edge] > 0, edge, sums.shape[2] - 1)
    return np.stack([feature, edge], 1), np.stack([left[node, feature, edge], right[node, feature, edge]], 1)


def means(leaves: np.ndarray) -> np.ndarray:
    return np.divide(leaves[:, 1], leaves[:, 0], out=np.zeros(len(leaves)), where=leaves[:, 0] > 0)


class TreeLearner:
    """What the learners share. ``rounds``, ``depth``, ``least``, ``subsample`` and ``seed`` are fields or constants of each."""

    subsample, least, measured, kind = 1.0, 1e-300, False, ""

    def fit(self, df: DataFrame) -> "TreesModel":
        return fit_together(df, [self], [None])[0]

    def fit_folds(self, df: DataFrame, fold: str, k: int) -> list["TreesModel"]:
        """One model per fold, fitted on the rows of all others."""
        return fit_together(df, [self] * k, list(range(k)), fold)

    def goal(self, state: np.ndarray, label: np.ndarray, first: bool) -> tuple[np.ndarray, np.ndarray]:
        """Weight and target of each row for the next tree."""
        return np.exp(state), label

    def values(self, leaves: np.ndarray) -> np.ndarray:
        return means(leaves)

    def judge(self, leaves: np.ndarray, first: bool, errors: tuple[float, float, float] | None) -> tuple[float | None, dict[str, float] | None]:
        """The new tree's weight (None: leave it out), and what ``advance`` needs, None after the last tree."""
        raise NotImplementedError

    def advance(self, state: np.ndarray, label: np.ndarray, value: np.ndarray, **move: float) -> np.ndarray:
        raise NotImplementedError


@dataclass(frozen=True)
class GradientBoosting(TreeLearner):
    """Trees on the residuals of the logistic or the squared loss (Friedman, 2001); ``subsample`` < 1 fits each on a sample of the rows."""

    rounds: int = 40
    depth: int = 4
    rate: float = 0.1
    subsample: float = 1.0
    least: int = 1
    seed: int = 71
    task: str = "classification"

    @property
    def kind(self) -> str:
        return "margin" if self.task == "classification" else "sum"

    def goal(self, state, label, first):
        if self.task == "classification":
            sign = 2 * label - 1
            target = sign if first else 4 * sign / (1 + np.exp(2 * sign * state))
        else:
            target = label if first else 2 * (label - state)
        return np.ones(len(label)), target

    def judge(self, leaves, first, errors):
        weight = 1.0 if first else self.rate
        return weight, {"weight": weight}

    def advance(self, state, label, value, weight):
        return state + weight * value


@dataclass(frozen=True)
class AdaBoostClassifier(TreeLearner):
    """SAMME boosting (Zhu et al., 2009) of shallow trees for two classes: misclassified rows weigh more for the next tree."""

    n_estimators: int = 20
    learning_rate: float = 1.0
    max_depth: int = 2
    seed: int = 71
    kind = "vote"

    rounds = property(lambda self: self.n_estimators)
    depth = property(lambda self: self.max_depth)

    def values(self, leaves):
        return (2 * leaves[:, 1] > leaves[:, 0]).astype(float)

    def judge(self, leaves, first, errors):
        total = leaves[:, 0].sum() or 1.0
        error = np.minimum(leaves[:, 1], leaves[:, 0] - leaves[:, 1]).clip(0).sum() / total
        if error <= 1e-12:
            return 1.0, None
        if error >= 0.5:
            return (1e-6 if first else None), None
        weight = self.learning_rate * math.log((1 - error) / error)
        return weight, {"weight": weight, "total": total}

    def advance(self, state, label, value, weight, total):
        return state + weight * (value != label) - math.log(total)


@dataclass(frozen=True)
class AdaBoostRegressor(TreeLearner):
    """AdaBoost.R2 (Drucker, 1997) with linear loss; predictions are the weighted median."""

    n_estimators: int = 20
    learning_rate: float = 1.0
    max_depth: int = 6
    seed: int = 71
    kind, measured = "median", True

    rounds = property(lambda self: self.n_estimators)
    depth = property(lambda self: self.max_depth)

    def judge(self, leaves, first, errors):
        top, total, weights = errors
        if top <= 0:
            return 1.0, None
        loss = total / top / (weights or 1.0)
        if loss >= 0.5:
            return (1.0 if first else None), None
        beta = max(loss / (1 - loss), 1e-12)
        return self.learning_rate * math.log(1 / beta), {"beta": beta, "top": top, "total": weights}

    def advance(self, state, label, value, beta, top, total):
        return state + self.learning_rate * (1 - np.abs(label - value) / top) * math.log(beta) - math.log(total)


class TreesModel(ComposedModel):
    """Fitted trees; ``kind`` says how they are combined: sum, share of a class, margin of a probability, weighted vote or weighted median."""

    def __init__(self, kind: str, edges: Sequence[np.ndarray], trees: Sequence[GrownTree]) -> None:
        super().__init__()
        self.kind, self.edges, self.trees = kind, list(edges), list(trees)

    @property
    def totalNumNodes(self) -> int:
        return sum(len(tree.splits) + len(tree.values) for tree in self.trees)

    def parts(self) -> tuple[dict[str, object], list]:
        trees = [[tree.splits.tolist(), tree.values.tolist(), tree.weight] for tree in self.trees]
        return {"kind": self.kind, "edges": [own.tolist() for own in self.edges], "trees": trees}, []

    @classmethod
    def of_parts(cls, values: dict[str, object], models: list) -> "TreesModel":
        trees = [GrownTree(np.array(splits), np.array(leaves), weight) for splits, leaves, weight in values["trees"]]
        return cls(values["kind"], [np.array(own, float) for own in values["edges"]], trees)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The prediction of a regression, or the probability of class 1."""
        bins, weights = binned(features, self.edges), np.array([tree.weight for tree in self.trees])
        if self.kind == "median":
            found = np.stack([tree.leaf(bins) for tree in self.trees], 1)
            order = found.argsort(1)
            middle = (weights[order].cumsum(1) >= 0.5 * weights.sum() * (1 - 1e-12)).argmax(1)
            return np.take_along_axis(found, order, 1)[np.arange(len(found)), middle]
        total = np.zeros(len(features))
        for tree in self.trees:
            total += tree.weight * (2 * tree.leaf(bins) - 1 if self.kind == "vote" else tree.leaf(bins))
        return total if self.kind in ("sum", "share") else 1 / (1 + np.exp(-2 * total / (weights.sum() if self.kind == "vote" else 1)))

    def _transform(self, df: DataFrame) -> DataFrame:
        score = predict_batch_udf(lambda: self.scores, return_type=DoubleType(), batch_size=1 << 14, input_tensor_shapes=[[len(self.edges)]])
        return self._with_value(df, score(vector_to_array("features")))

    def _with_value(self, df: DataFrame, value: Column) -> DataFrame:
        if self.kind in ("sum", "median"):
            return df.withColumn("prediction", value)
        scored = df.withColumn("__one", value)
        return (scored.withColumn("probability", array_to_vector(F.array(1 - F.col("__one"), F.col("__one"))))
                .withColumn("prediction", (F.col("__one") > 0.5).cast("double")).drop("__one"))


def predict_held_out(models: Sequence[TreesModel], df: DataFrame, fold: str) -> DataFrame:
    """``df`` with each row's prediction by the model of its fold, in one pass; rows without a fold are left out."""
    def score(features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        found = np.zeros(len(features))
        for i, model in enumerate(models):
            own = folds == i
            if own.any():
                found[own] = model.scores(features[own])
        return found

    predict = predict_batch_udf(lambda: score, return_type=DoubleType(), batch_size=1 << 14, input_tensor_shapes={0: [len(models[0].edges)]})
    held = df.where(F.col(fold).between(0, len(models) - 1))
    return models[0]._with_value(held, predict(vector_to_array("features"), F.col(fold).cast("int")))


def bin_edges(rows: DataFrame, width: int) -> list[np.ndarray]:
    """Borders between the bins of every feature: between all its values if they are few, else near its quantiles."""
    def few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[np.ndarray | None] = [np.zeros(0)] * width
        for batch in batches:
            for i, column in enumerate(matrix(batch["x"], width).T):
                if seen[i] is not None:
                    found = np.unique(np.append(seen[i], column[~np.isnan(column)]))
                    seen[i] = found if len(found) <= BINS else None
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(seen, pa.list_(pa.float64()))], ["feature", "seen"])

    known: list[np.ndarray | None] = [np.zeros(0)] * width
    for row in rows.select("x").mapInArrow(few, "feature int, seen array<double>").collect():
        if known[row.feature] is not None:
            found = None if row.seen is None else np.union1d(known[row.feature], row.seen)
            known[row.feature] = found if found is not None and len(found) <= BINS else None
    many = [i for i, found in enumerate(known) if found is None]
    if many:
        shares = [i / BINS for i in range(1, BINS)]
        cell = lambda i: F.nanvl(F.get("x", F.lit(i)), F.lit(None))
        quantiles = rows.agg(F.array(*[F.percentile_approx(cell(i), shares, ACCURACY) for i in many])).first()[0]
    middle = [None if found is None else (found[1:] + found[:-1]) / 2 for found in known]
    for i, own in zip(many, quantiles if many else ()):
        middle[i] = np.unique(own)
    return middle


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def labelled_rows(df: DataFrame, left_out: Sequence[int | None], fold: str) -> tuple[DataFrame, int, int]:
    """The rows with a label as (x, label, fold), their number, and the number of features."""
    own = F.lit(-1) if all(out is None for out in left_out) else F.col(fold).cast("int")
    rows = df.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("label"), own.alias("fold")).where("label is not null")
    size, width = rows.agg(F.count("*"), F.max(F.size("x"))).first()
    if not size:
        raise ValueError("there are no rows to fit on")
    return rows, size, width


def fit_together(df: DataFrame, learners: Sequence[TreeLearner], left_out: Sequence[int | None], fold: str = "fold") -> list[TreesModel]:
    """One model per learner, fitted on the rows of all folds but the one ``left_out`` for it.

    Reads the ``features`` vector and ``label``, 0 or 1 for classes. Rows without a label train nothing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows, size, width = labelled_rows(df, left_out, fold)
    tasks = max(1, size // MOST, min(df.sparkSession.sparkContext.defaultParallelism, size // FEWEST))
    edges = bin_edges(rows, width)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def block(number: int) -> pa.RecordBatch:
            bins, label, folds = (np.concatenate(parts, -1) for parts in zip(*held))
            held.clear()
            cells = [np.ascontiguousarray(bins), label, folds, np.zeros((len(learners), len(label)))]
            return pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([x.tobytes()], pa.binary()) for x in cells)], ["block", "bins", "label", "fold", "state"])

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            held.append((binned(matrix(batch["x"], width), edges), batch["label"].to_numpy(), batch["fold"].fill_null(-1).to_numpy()))
            if sum(len(x[1]) for x in held) >= BLOCK:
                yield block(number)
                number += 1
        if held:
            yield block(number)

    schema = "block long, bins binary, label binary, fold binary, state binary"
    state = rows.repartition(tasks).mapInArrow(pack, schema).checkpoint()
    trees: list[list[GrownTree]] = [[] for _ in learners]
    # What the rows' stored states don't hold yet: by round, each model's new tree and its move.
    pending: list[dict[int, tuple[GrownTree, dict[str, float]]]] = []
    growing = set(range(len(learners)))

    def unpack(row: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        label = np.frombuffer(row["label"])
        bins, states = np.frombuffer(row["bins"], np.uint8).reshape(width, -1), np.frombuffer(row["state"]).reshape(len(learners), -1)
        return bins, label, np.frombuffer(row["fold"], np.int32), states

    def reached(i: int, bins: np.ndarray, label: np.ndarray, own: np.ndarray) -> np.ndarray:
        for step in pending:
            if i in step:
                tree, move = step[i]
                own = learners[i].advance(own, label, tree.leaf(bins), **move)
        return own

    def aims(i: int, turn: int, row: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bins, label, weight and target of a block's rows for the next tree of a model."""
        bins, label, folds, states = unpack(row)
        weight, target = learners[i].goal(reached(i, bins, label, states[i]), label, turn == 0)
        if left_out[i] is not None:
            weight = weight * (folds != left_out[i])
        if learners[i].subsample < 1:
            weight = weight * (np.random.default_rng([learners[i].seed, turn, row["block"]]).random(len(label)) < learners[i].subsample)
        return bins, label, weight, target

    for turn in range(max(learner.rounds for learner in learners)):
        growing = {i for i in growing if turn < learners[i].rounds}
        if not growing:
            break
        splits = {i: np.zeros((2 ** learners[i].depth - 1, 2), np.int64) for i in growing}
        leaves: dict[int, np.ndarray] = {}
        for level in range(max(learners[i].depth for i in growing)):
            now = sorted(i for i in growing if learners[i].depth > level)

            def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                sums = {i: np.zeros((width, 2, 2**level * BINS)) for i in now}
                for row in (row for batch in batches for row in batch.to_pylist()):
                    for i in now:
                        bins, _, weight, target = aims(i, turn, row)
                        base, both = nodes_of(bins, splits[i], level) * BINS, weight * target
                        for total, column in zip(sums[i], bins):
                            at = base + column
                            total[0] += np.bincount(at, weight, total.shape[1])
                            total[1] += np.bincount(at, both, total.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(now, pa.int32()), pa.array([sums[i].tobytes() for i in now], pa.binary())], ["tree", "sums"])

            def chosen(i: int, parts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
                total = np.zeros(width * 2 * 2**level * BINS)
                for part in parts:
                    total += np.frombuffer(part)
                return best_splits(total.reshape(width, 2, 2**level, BINS).transpose(2, 0, 3, 1), learners[i].least)

            def split(table: pa.Table) -> pa.Table:
                places, children = chosen(table["tree"][0].as_py(), (part.as_buffer() for part in table["sums"]))
                return pa.table({"tree": table["tree"][:1], "places": [places.ravel().tolist()], "children": [children.ravel().tolist()]})

            sums = state.mapInArrow(gather, "tree int, sums binary")
            if tasks * len(now) * width * 2 ** (level + 1) * BINS * 8 <= SENT:
                parts: dict[int, list[bytes]] = {i: [] for i in now}
                for row in sums.collect():
                    parts[row.tree].append(row.sums)
                found = [(i, *chosen(i, parts[i])) for i in now]
            else:
                found = sums.groupBy("tree").applyInArrow(split, "tree int, places array<long>, children array<double>").collect()
            for i, places, children in found:
                splits[i][2**level - 1 : 2 ** (level + 1) - 1] = np.reshape(places, (-1, 2))
                leaves[i] = np.reshape(children, (-1, 2))
        grown = {i: GrownTree(splits[i], learners[i].values(leaves[i]), 1.0) for i in growing}
        errors = {}
        if any(learners[i].measured for i in growing):

            def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for row in (row for batch in batches for row in batch.to_pylist()):
                    found = []
                    for i in grown:
                        bins, label, weight, _ = aims(i, turn, row)
                        error = np.abs(label - grown[i].leaf(bins))
                        found.append((i, error[weight > 0].max(initial=0), error @ weight, weight.sum()))
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["tree", "top", "total", "weights"])

            sums = state.mapInArrow(measure, "tree long, top double, total double, weights double").groupBy("tree").agg(F.max("top"), F.sum("total"), F.sum("weights"))
            errors = {row[0]: tuple(row[1:]) for row in sums.collect()}
        step = {}
        for i, tree in grown.items():
            weight, move = learners[i].judge(leaves[i], turn == 0, errors.get(i))
            if weight is not None:
                trees[i].append(GrownTree(tree.splits, tree.values, weight))
            if move is None:
                growing.discard(i)
            else:
                step[i] = tree, move
        pending.append(step)
        if growing and len(pending) == WRITE_EVERY:

            def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for n, row in enumerate(batch.to_pylist()):
                        bins, label, _, states = unpack(row)
                        new = np.stack([reached(i, bins, label, own) for i, own in enumerate(states)])
                        yield pa.RecordBatch.from_arrays([*batch.slice(n, 1).columns[:-1], pa.array([new.tobytes()], pa.binary())], batch.schema.names)

            state = state.mapInArrow(write, schema).checkpoint()
            pending = []
    return [TreesModel(learner.kind, edges, own) for learner, own in zip(learners, trees)]
