"""Reproducible splits: k folds, stratified k folds and stratified holdouts.

Every assignment is a function of the row key, the label and a seed through the
portable hash, so reruns, row order and partitioning never change it. Exact fold sizes
need a rank of each row within its class. A window partitioned by a binary label would
run on two tasks, so ranks are computed in two phases: rows are bucketed by the high
bits of their hash, the small (class, bucket) count table gives each bucket its running
offset, and a window partitioned by (class, bucket) numbers the rows inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import portable_hash

HASH_SPACE = 1 << 32
DEFAULT_BUCKETS = 4096
BROADCAST_ROWS = 2_000_000


def rank_by_hash(
    df: DataFrame,
    key_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    seed: int = 71,
    buckets: int = DEFAULT_BUCKETS,
    rank_col: str = "__rank",
    size_col: str | None = None,
) -> DataFrame:
    """Add the 0-based rank of each row within its group, ordered by (hash, key).

    ``size_col``, when given, receives the group's row count. The offsets table has at
    most (groups x buckets) rows; it is broadcast only when that bound is small.
    """
    groups = list(group_cols)
    keys = list(key_cols)
    hashed = df.withColumn("__h", portable_hash(seed, *keys)).withColumn(
        "__b", (F.col("__h") * F.lit(buckets) / F.lit(HASH_SPACE)).cast("int")
    )
    counts = hashed.groupBy(*groups, "__b").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*groups).orderBy("__b") if groups else Window.orderBy("__b")
    offsets = counts.select(
        *groups, "__b",
        (F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__n")).alias("__off"),
        F.sum("__n").over(Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(1))).alias("__size"),
    )
    n_offsets = counts.count()
    side = F.broadcast(offsets) if n_offsets <= BROADCAST_ROWS else offsets
    # Null-safe on the group columns, so rows with a missing label form their own group
    # instead of vanishing from the join.
    side = side.select(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)], "__b", "__off", "__size") \
        .withColumnRenamed("__b", "__sb")
    cond = [hashed["__b"] == side["__sb"]] + [hashed[g].eqNullSafe(side[f"__g{i}"]) for i, g in enumerate(groups)]
    joined = hashed.join(side, cond, "inner").drop("__sb", *[f"__g{i}" for i in range(len(groups))])
    inner = Window.partitionBy(*groups, "__b").orderBy("__h", *keys)
    ranked = joined.withColumn(rank_col, F.col("__off") + F.row_number().over(inner) - F.lit(1))
    if size_col:
        ranked = ranked.withColumnRenamed("__size", size_col)
    else:
        ranked = ranked.drop("__size")
    return ranked.drop("__h", "__b", "__off")


def kfold(df: DataFrame, key_cols: Sequence[str], k: int = 4, seed: int = 71, fold_col: str = "fold") -> DataFrame:
    """Disjoint shuffled folds whose sizes differ by at most one."""
    ranked = rank_by_hash(df, key_cols, (), seed)
    return ranked.withColumn(fold_col, F.pmod(F.col("__rank"), F.lit(k)).cast("int")).drop("__rank")


def stratified_kfold(
    df: DataFrame, key_cols: Sequence[str], label: str, k: int = 4, seed: int = 71, fold_col: str = "fold"
) -> DataFrame:
    """Folds with each class spread evenly: within a class, sizes differ by at most one."""
    ranked = rank_by_hash(df, key_cols, [label], seed)
    return ranked.withColumn(fold_col, F.pmod(F.col("__rank"), F.lit(k)).cast("int")).drop("__rank")


def stratified_holdout(
    df: DataFrame, key_cols: Sequence[str], label: str, rate: float = 0.2, seed: int = 71, part_col: str = "part"
) -> DataFrame:
    """Exactly round-half-up(rate * n) rows of each class of n go to ``valid``, the rest to ``train``."""
    ranked = rank_by_hash(df, key_cols, [label], seed, size_col="__size")
    quota = F.floor(F.col("__size") * F.lit(rate) + F.lit(0.5))
    return ranked.withColumn(part_col, F.when(F.col("__rank") < quota, "valid").otherwise("train")).drop("__rank", "__size")
