"""Exact k-nearest neighbours (Euclidean) as equi-joins on grid cells.

Training points are placed in cubic cells of width w; each query is joined to the 3^d
cells around its own. Every point within distance w of the query lies in that
neighbourhood, so when a query's k-th candidate is at distance <= w its answer is exact
and final. Queries that are not yet resolved move on to a grid twice as coarse. Fine
levels resolve dense regions with few candidates; sparse regions reach coarse levels
with few points per cell. Before any join, identical training vectors are reduced to
their k smallest keys (the only ones that can ever be chosen), so a group of copies
never reaches the join.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reduce_copies(train: DataFrame, key: str, feats: Sequence[str], k: int, salts: int = 64) -> DataFrame:
    """Keep at most k rows (smallest keys) per distinct feature vector, in two salted phases."""
    salted = train.withColumn("__salt", F.pmod(F.xxhash64(key), F.lit(salts)))
    w1 = Window.partitionBy(*feats, "__salt").orderBy(key)
    first = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__salt")
    w2 = Window.partitionBy(*feats).orderBy(key)
    return first.withColumn("__r", F.row_number().over(w2)).where(F.col("__r") <= k).drop("__r")


def knn(train: DataFrame, query: DataFrame, key: str, feats: Sequence[str], k: int = 3,
        carry: Sequence[str] = ()) -> DataFrame:
    """For every query row: ``neighbors`` (keys, ascending distance then key) and the carried train columns.

    ``train`` holds ``key``, ``feats`` and ``carry`` columns; ``query`` holds ``key`` and
    ``feats``. Output: query key, ``neighbors`` array of structs (key, d2, carry...).
    """
    d = len(feats)
    pts = reduce_copies(train.select(key, *feats, *carry), key, feats, k).persist(StorageLevel.MEMORY_AND_DISK)
    n, *middles = pts.agg(F.count(F.lit(1)), *[F.percentile_approx(c, [0.25, 0.75]) for c in feats]).first()
    ends = pts.select(*feats).unionByName(query.select(*feats)).agg(*[F.max(c) - F.min(c) for c in feats]).first()
    span = max((float(x) for x in ends if x is not None), default=0.0) or 1.0
    # The middle half of the points sets the first cells, so that far outliers cannot make them coarse.
    middle = max((float(x[1] - x[0]) for x in middles if x), default=0.0) or span
    w = 2 * middle / max(1.0, n ** (1.0 / d))
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=d)]
    offs = F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])
    qkey = f"__q_{key}"
    pending = query.select(F.col(key).alias(qkey), *[F.col(c).alias(f"__q{i}") for i, c in enumerate(feats)])
    done = []
    while True:
        # Cells wider than the whole data have every point in the cells around a query.
        final = w > 1.01 * span
        cells = [F.floor(F.col(c) / F.lit(w)).cast("long").alias(f"__c{i}") for i, c in enumerate(feats)]
        tp = pts.select("*", *cells)
        q = pending.select("*", F.explode(offs).alias("__o")).select(
            qkey, *[f"__q{i}" for i in range(d)],
            *[(F.floor(F.col(f"__q{i}") / F.lit(w)).cast("long") + F.col("__o")[i]).alias(f"__c{i}") for i in range(d)])
        cand = q.join(tp, [f"__c{i}" for i in range(d)], "inner")
        d2 = sum(((F.col(f"__q{i}") - F.col(c)) ** 2 for i, c in enumerate(feats)), F.lit(0.0))
        cand = cand.select(qkey, key, d2.alias("d2"), *carry)
        ranked = cand.withColumn("__r", F.row_number().over(Window.partitionBy(qkey).orderBy("d2", key))).where(F.col("__r") <= k)
        best = ranked.groupBy(qkey).agg(
            F.sort_array(F.collect_list(F.struct("d2", key, *carry))).alias("neighbors"),
            F.max("d2").alias("__kth"), F.count(F.lit(1)).alias("__found"))
        ok = (F.col("__found") >= F.lit(min(k, n))) & (F.col("__kth") <= F.lit(w * w))
        if final:
            ok = F.lit(True)
        scored = pending.join(best, qkey, "left").withColumn("__ok", F.coalesce(ok, F.lit(final)))
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
        done.append(scored.where("__ok").select(qkey, "neighbors"))
        pending = scored.where(~F.col("__ok")).select(qkey, *[f"__q{i}" for i in range(d)]).checkpoint()
        if final or pending.isEmpty():
            break
        w *= 2
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.withColumnRenamed(qkey, key)
