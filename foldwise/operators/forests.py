"""Random forests for one label, all trees of all models grown together.

The rows are binned once and kept in few, full partitions. One job then finds the splits of a whole level: its tasks share out the
partitions and the trees, so that each histogram is summed over as few tasks as the rows need, however many cores there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from foldwise.operators.boosted_trees import BINS, GrownTree, TreesModel, best_splits, bin_edges, binned, labelled_rows, matrix, means, worth
from foldwise.session import ensure_checkpoint_dir

#: Most rows, and most bytes of binned features, of a partition; bytes of a block of it; cells of a tree that are sent at once.
ROWS, HELD, BLOCK, CELLS = 1 << 20, 1 << 27, 1 << 24, 1 << 17


@lru_cache
def draws(rate: float) -> np.ndarray:
    """Poisson counts for the 65,536 equal parts of the interval from 0 to 1."""
    shares = np.cumsum([math.exp(-rate) * rate**k / math.factorial(k) for k in range(20)])
    return np.searchsorted(shares, np.arange(1 << 16) / (1 << 16), "right").astype(np.uint8)


@dataclass(frozen=True)
class RandomForest:
    """Trees that each see their own sample of the rows, and choose each split among a few features (Breiman, 2001).

    ``among`` is ``sqrt`` or ``onethird`` of the features. Rows are drawn with replacement, ``subsample`` times their number.
    """

    n_trees: int = 60
    depth: int = 8
    among: str = "sqrt"
    least: int = 1
    subsample: float = 1.0
    seed: int = 71
    task: str = "classification"

    def fit(self, df: DataFrame) -> "ForestModel":
        return fit_forests(df, [self], [None])[0]

    def fit_folds(self, df: DataFrame, fold: str, k: int) -> list["ForestModel"]:
        """One model per fold, fitted on the rows of all others."""
        return fit_forests(df, [self] * k, list(range(k)), fold)

    def choices(self, tree: int, level: int, width: int) -> np.ndarray:
        """The features among which each node of a level chooses."""
        few = math.ceil(width / 3 if self.among == "onethird" else math.sqrt(width))
        return np.random.default_rng([self.seed, tree, level]).random((2**level, width)).argpartition(few - 1, 1)[:, :few]

    def copies(self, tree: int, block: int, size: int) -> np.ndarray:
        """How often each row of a block is in a tree's sample."""
        return draws(self.subsample)[np.random.default_rng([self.seed, tree, block]).integers(0, 1 << 16, size, np.uint16)]


class ForestModel(TreesModel):
    """The mean of trees; ``importances`` are each feature's share of what the splits of a tree gain, averaged over the trees."""

    def __init__(self, kind: str, edges: Sequence[np.ndarray], trees: Sequence[GrownTree], importances: np.ndarray | None = None) -> None:
        super().__init__(kind, edges, trees)
        self.importances = importances

    def parts(self) -> tuple[dict[str, object], list]:
        values, models = super().parts()
        return values | {"importances": self.importances.tolist()}, models

    @classmethod
    def of_parts(cls, values: dict[str, object], models: list) -> "ForestModel":
        model = super().of_parts(values, models)
        model.importances = np.array(values["importances"])
        return model


def level_sums(bins: np.ndarray, label: np.ndarray, times: np.ndarray, splits: np.ndarray, level: int, nodes: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Number and label total of a block's rows by (node, choice, which of both, bin), for the ``nodes`` of a level."""
    rows, size = np.flatnonzero(times), bins.shape[1]
    flat, node = bins.ravel(), np.zeros(len(rows), np.int64)
    for above in range(level):
        feature, edge = splits[2**above - 1 : 2 ** (above + 1) - 1].T
        node = 2 * node + (flat[feature[node].astype(np.int64) * size + rows] > edge[node])
    place = np.full(2**level, len(nodes), np.uint16)
    place[nodes] = np.arange(len(nodes))
    place = place[node]
    rows, ends = rows[np.argsort(place, kind="stable")], np.bincount(place, minlength=len(nodes) + 1).cumsum()
    weight, value = times[rows].astype(float), label[rows]
    sums = np.zeros((len(nodes), choices.shape[1], 2, BINS))
    for total, own, low, high in zip(sums, choices, [0, *ends], ends):
        part, count = rows[low:high], weight[low:high]
        # Rows with label 0 add nothing to the label total.
        some = np.flatnonzero(value[low:high])
        other, both = part[some], (count * value[low:high])[some]
        for cells, feature in zip(total, own):
            column = bins[feature]
            cells[0] += np.bincount(column.take(part), count, BINS)
            cells[1] += np.bincount(column.take(other), both, BINS)
    return sums


def fit_forests(df: DataFrame, forests: Sequence[RandomForest], left_out: Sequence[int | None], fold: str = "fold") -> list[ForestModel]:
    """One model per forest, fitted on the rows of all folds but the one ``left_out`` for it.

    Reads the ``features`` vector and ``label``, 0 or 1 for classes. Rows without a label train nothing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows, size, width = labelled_rows(df, left_out, fold)
    edges = bin_edges(rows, width)
    most = max(1, BLOCK // width)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def block(number: int) -> pa.RecordBatch:
            cells = [np.concatenate(parts, -1).tobytes() for parts in zip(*held)]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([x], pa.binary()) for x in cells)], ["block", "bins", "label", "fold"])

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            held.append((binned(matrix(batch["x"], width), edges), batch["label"].to_numpy(), batch["fold"].fill_null(-1).to_numpy()))
            if sum(len(x[1]) for x in held) >= most:
                yield block(number)
                number += 1
        if held:
            yield block(number)

    parts = 1 + max(size // ROWS, size * width // HELD)
    blocks = rows.repartition(parts).mapInArrow(pack, "block long, bins binary, label binary, fold binary").checkpoint()
    trees = [(i, tree) for i, forest in enumerate(forests) for tree in range(forest.n_trees)]
    shares = min(len(trees), math.ceil(2 * df.sparkSession.sparkContext.defaultParallelism / parts))
    splits = [np.tile(np.array([0, BINS - 1], np.int32), (2 ** forests[i].depth - 1, 1)) for i, _ in trees]
    leaves, open_nodes = [np.zeros((1, 2)) for _ in trees], [np.zeros(1, np.int64) for _ in trees]
    gains = np.zeros((len(trees), width))
    # Counts, and totals of labels 0 and 1, are whole numbers that 32 bits hold.
    kinds = [np.float32 if forest.task == "classification" else np.float64 for forest in forests]

    for level in range(max(forest.depth for forest in forests)):
        now = [n for n, (i, _) in enumerate(trees) if forests[i].depth > level and len(open_nodes[n])]
        if not now:
            break

        def choices(n: int) -> np.ndarray:
            return forests[trees[n][0]].choices(trees[n][1], level, width)[open_nodes[n]]

        def gather(batches: Iterator[pa.RecordBatch], share: int) -> Iterator[pa.RecordBatch]:
            held = [(row["block"], np.frombuffer(row["bins"], np.uint8).reshape(width, -1), np.frombuffer(row["label"]), np.frombuffer(row["fold"], np.int32))
                    for batch in batches for row in batch.to_pylist()]
            for n in now[share::shares] if held else ():
                (i, tree), among = trees[n], choices(n)
                step = max(1, CELLS // (among.shape[1] * BINS))
                total = 0
                for block, bins, label, folds in held:
                    times = forests[i].copies(tree, block, len(label)) * (folds != (-2 if left_out[i] is None else left_out[i]))
                    total = total + level_sums(bins, label, times, splits[n], level, open_nodes[n], among)
                low = range(0, len(total), step)
                cells = [total[at : at + step].astype(kinds[i]).tobytes() for at in low]
                yield pa.RecordBatch.from_arrays([pa.array([n] * len(low), pa.int32()), pa.array(low, pa.int32()), pa.array(cells, pa.binary())], ["tree", "low", "sums"])

        def split(table: pa.Table) -> pa.Table:
            n, low = table["tree"][0].as_py(), table["low"][0].as_py()
            i, among = trees[n][0], choices(n)
            total = sum(np.frombuffer(part.as_buffer(), kinds[i]).astype(float) for part in table["sums"])
            places, children = best_splits(total.reshape(-1, among.shape[1], 2, BINS).transpose(0, 1, 3, 2), forests[i].least)
            places[:, 0] = among[low : low + len(places)][np.arange(len(places)), places[:, 0]]
            return pa.table({"tree": table["tree"][:1], "low": table["low"][:1], "places": [places.astype(np.int32).tobytes()], "children": [children.tobytes()]})

        sums = reduce(DataFrame.unionAll, [blocks.mapInArrow(lambda x, share=share: gather(x, share), "tree int, low int, sums binary") for share in range(min(shares, len(now)))])
        below = {n: np.stack([leaves[n], np.zeros_like(leaves[n])], 1) for n in now}
        divided: dict[int, list[np.ndarray]] = {n: [] for n in now}
        for row in sums.groupBy("tree", "low").applyInArrow(split, "tree int, low int, places binary, children binary").collect():
            places, children = np.frombuffer(row.places, np.int32).reshape(-1, 2), np.frombuffer(row.children).reshape(-1, 2, 2)
            nodes = open_nodes[row.tree][row.low : row.low + len(places)]
            splits[row.tree][nodes + 2**level - 1] = places
            below[row.tree][nodes] = children
            np.add.at(gains[row.tree], places[:, 0], worth(children).sum(1) - worth(children.sum(1)))
            divided[row.tree].append(nodes[places[:, 1] < BINS - 1])
        for n in now:
            leaves[n] = below[n].reshape(-1, 2)
            nodes = np.sort(np.concatenate(divided[n]))
            nodes = np.stack([2 * nodes, 2 * nodes + 1], 1).ravel()
            open_nodes[n] = nodes[leaves[n][nodes, 0] >= 2 * forests[trees[n][0]].least]

    models = []
    for i, forest in enumerate(forests):
        own = [n for n, (model, _) in enumerate(trees) if model == i]
        grown = []
        for n in own:
            # A tree that stopped early has its leaves at the left end of the last level.
            values = np.zeros(2**forest.depth)
            values[:: 2**forest.depth // len(leaves[n])] = means(leaves[n])
            grown.append(GrownTree(splits[n], values, 1 / forest.n_trees))
        total = gains[own].clip(0).sum(1, keepdims=True)
        shares_of = np.divide(gains[own].clip(0), total, out=np.zeros((len(own), width)), where=total > 0)
        models.append(ForestModel("share" if forest.task == "classification" else "sum", edges, grown, shares_of.mean(0)))
    return models
