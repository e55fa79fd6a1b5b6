"""Ensembles over a long prediction table ``(id, member, prediction)``.

Working on the long table lets freshly fitted and already trained members mix freely.
Averages and votes are one grouping per id. The blend-weight search needs only one
aggregate over the data: with residuals ``r_k = p_k - y`` the mean squared error of the
blend ``sum(w p) / sum(w)`` is ``w' G w / (sum w)^2`` for ``G = E[r r']``, so every
candidate is scored from a k x k matrix without another pass.
"""

from __future__ import annotations

import re
import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weights_frame(spark, weights: dict[str, float]) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "member string, weight double")


def weighted_average(preds: DataFrame, id_cols: Sequence[str], weights: dict[str, float], value: str = "prediction") -> DataFrame:
    """``sum(w p) / sum(w)`` per id; null when any member's prediction is missing.

    ``missing_members`` counts the members without a prediction for the id.
    """
    w = F.broadcast(weights_frame(preds.sparkSession, weights))
    j = preds.join(w, "member", "inner")
    p = F.col(value).cast("double")
    g = j.groupBy(*id_cols).agg(
        F.sum(F.col("weight") * p).alias("__num"), F.sum(F.when(p.isNotNull(), F.col("weight"))).alias("__den"),
        F.count_if(p.isNull()).alias("__miss"), F.count(F.lit(1)).alias("__seen"),
    )
    missing = (F.col("__miss") + F.lit(len(weights)) - F.col("__seen")).cast("int")
    blend = F.when(missing == 0, F.col("__num") / F.col("__den"))
    return g.select(*id_cols, blend.alias("blend"), missing.alias("missing_members"))


def soft_vote(preds: DataFrame, id_cols: Sequence[str], weights: dict[str, float], probs: str = "probs") -> DataFrame:
    """Class with the largest weighted mean probability (lowest class on ties); ``probs`` is an array.

    Rows with any missing member give nulls.
    """
    w = F.broadcast(weights_frame(preds.sparkSession, weights))
    j = preds.join(w, "member", "inner").select(*id_cols, "weight", F.posexplode_outer(F.col(probs)).alias("cls", "p"))
    per_class = j.groupBy(*id_cols, "cls").agg(
        (F.sum(F.col("weight") * F.col("p")) / F.sum("weight")).alias("mean_p"),
        F.count_if(F.col("p").isNull()).alias("__miss"),
    )
    best = per_class.groupBy(*id_cols).agg(
        F.max_by(F.col("cls"), F.struct(F.col("mean_p"), -F.col("cls"))).alias("label"),
        F.sum("__miss").alias("__miss"),
        F.sort_array(F.collect_list(F.struct("cls", "mean_p"))).alias("__probs"),
    )
    ok = F.col("__miss") == 0
    return best.select(*id_cols, F.when(ok, F.transform("__probs", lambda s: s["mean_p"])).alias("probs"),
                       F.when(ok, F.col("label").cast("int")).alias("label"))


def hard_vote(preds: DataFrame, id_cols: Sequence[str], weights: dict[str, float], label: str = "label") -> DataFrame:
    """Label with the largest summed member weight among non-null votes; ties go to the lowest label."""
    w = F.broadcast(weights_frame(preds.sparkSession, weights))
    j = preds.join(w, "member", "inner")
    per_label = j.where(F.col(label).isNotNull()).groupBy(*id_cols, label).agg(F.sum("weight").alias("__w"))
    best = per_label.groupBy(*id_cols).agg(F.max_by(F.col(label), F.struct(F.col("__w"), -F.col(label))).alias("label"))
    ids = preds.select(*id_cols).distinct()
    return ids.join(best, list(id_cols), "left")


def pivot_predictions(preds: DataFrame, id_cols: Sequence[str], members: Sequence[str], value: str = "prediction") -> DataFrame:
    """One column per member (in the given order) from the long table; the member list fixes the output schema."""
    return preds.groupBy(*id_cols).pivot("member", list(members)).agg(F.first(F.col(value), ignorenulls=True))


def blend_files(spark, paths: Sequence[str], weights: Sequence[float], key: str, column: str) -> DataFrame:
    """Weighted mean of ``column`` across CSV prediction files, matched by ``key``.

    All files are read in one scan; each row's file comes from the hidden
    ``_metadata.file_path`` column and picks that file's weight. A key missing from a
    file makes the blend null rather than silently renormalizing.
    """
    df = spark.read.option("header", True).csv(list(paths)).select(
        F.col(key), F.col(column).cast("double").alias("__v"), F.col("_metadata.file_path").alias("__file"))
    # Paths may be given with or without a scheme; each names one file or a folder of part files.
    file, member, w = F.url_decode(F.regexp_replace("__file", r"^\w+:/+", "/")), F.lit(None).cast("int"), F.lit(None).cast("double")
    for i, (path, weight) in enumerate(zip(paths, weights)):
        plain = re.sub(r"^\w+:/+", "/", path.rstrip("/"))
        inside = (file == plain) | file.startswith(plain + "/")
        member, w = F.when(inside, i).otherwise(member), F.when(inside, float(weight)).otherwise(w)
    g = df.withColumn("__w", w).withColumn("__member", member).groupBy(key).agg(
        F.sum(F.col("__w") * F.col("__v")).alias("__num"), F.sum("__w").alias("__den"),
        F.count_distinct("__member").alias("__files"), F.count_if(F.col("__v").isNull()).alias("__nulls"))
    ok = (F.col("__files") == F.lit(len(paths))) & (F.col("__nulls") == 0)
    return g.select(key, F.when(ok, F.col("__num") / F.col("__den")).alias(column))


def residual_moments(df: DataFrame, label: str, members: Sequence[str]) -> tuple[int, list[list[float]]]:
    """Row count and the mean residual cross-products ``E[(p_i - y)(p_j - y)]``."""
    r = {m: F.col(m).cast("double") - F.col(label).cast("double") for m in members}
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(members):
        for j, b in enumerate(members):
            if j >= i:
                aggs.append(F.avg(r[a] * r[b]).alias(f"g{i}_{j}"))
    row = df.agg(*aggs).first()
    k = len(members)
    g = [[0.0] * k for _ in range(k)]
    for i in range(k):
        for j in range(i, k):
            g[i][j] = g[j][i] = row[f"g{i}_{j}"]
    return row["n"], g


def weight_grid(members: int, steps: int = 10) -> list[tuple[int, ...]]:
    """Integer weights 0..steps per member, not all zero (weight = integer / steps)."""
    return [c for c in itertools.product(range(steps + 1), repeat=members) if any(c)]


def search_blend_weights(df: DataFrame, label: str, members: Sequence[str], steps: int = 10) -> list[tuple[tuple[float, ...], float]]:
    """(weights, rmse) for every grid candidate, scored from one moment matrix.

    Candidates are reduced to lowest terms before scoring, so proportional weight
    vectors get bit-identical scores and tie exactly.
    """
    n, g = residual_moments(df, label, members)
    if not n:
        return [(tuple(c / steps for c in cand), None) for cand in weight_grid(len(members), steps)]
    cache: dict[tuple[int, ...], float] = {}
    out = []
    for cand in weight_grid(len(members), steps):
        d = math.gcd(*cand)
        red = tuple(c // d for c in cand)
        if red not in cache:
            total = sum(red)
            w = [Fraction(c, total) for c in red]
            mse = sum(float(w[i] * w[j]) * g[i][j] for i in range(len(w)) for j in range(len(w)))
            cache[red] = math.sqrt(max(mse, 0.0))
        out.append((tuple(c / steps for c in cand), cache[red]))
    return out
