"""Validation metrics as aggregates: accuracy, RMSE, log loss and ROC AUC.

ROC AUC is computed from per-score counts: rows are grouped by score (a map-side
combine, so a score shared by a third of all rows is one row), and each score's count of
negatives strictly below it comes from a running sum over sampled score ranges, so no
single task sees all distinct scores, however crowded some of them are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.ranks import total_before

def accuracy(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    ok = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(ok).alias("accuracy"))


def rmse(df: DataFrame, label: str, prediction: str, by: Sequence[str] = (), log_target: bool = False) -> DataFrame:
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    if log_target:
        y, p = F.exp(y), F.exp(p)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(F.pow(y - p, 2))).alias("rmse"))


def log_loss(df: DataFrame, label: str, prob: str, by: Sequence[str] = (), eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col(prob).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    ll = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(ll).alias("log_loss"))


def class_log_loss(label: Column | str, probs: Column | str, eps: float = 1e-15) -> Column:
    """-ln of the probability that an array gives to the class ``label``, counted from 0; null without a label."""
    label, probs = (F.col(x) if isinstance(x, str) else x for x in (label, probs))
    return F.when(label.isNotNull(), -F.log(F.greatest(F.get(probs, label), F.lit(eps))))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting one half, for each of a few ``by`` groups."""
    groups = list(by) or ["__all"]
    s = F.col(score).cast("double")
    base = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    if not by:
        base = base.withColumn("__all", F.lit(0))
    base = base.select(*groups, s.alias("__s"), F.col(label).alias("__y"))
    per_score = base.groupBy(*groups, "__s").agg(
        F.count_if(F.col("__y") == 1).alias("__pos"), F.count_if(F.col("__y") != 1).alias("__neg")
    )
    ranked = total_before(per_score, ["__s"], F.col("__neg"), "__below", groups)
    credit = F.col("__pos") * (F.col("__below") + F.col("__neg") * F.lit(0.5))
    out = ranked.groupBy(*groups).agg(
        F.sum("__pos").cast("bigint").alias("positives"),
        F.sum("__neg").cast("bigint").alias("negatives"),
        F.sum(credit).alias("__credit"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__credit") / (F.col("positives").cast("double") * F.col("negatives")))
    return out.select(*[g for g in groups if g != "__all"], "positives", "negatives", auc.alias("auc"))


def threshold_label(prob: Column | str, t: float = 0.5) -> Column:
    """1 when the score is strictly above ``t``, else 0."""
    p = F.col(prob) if isinstance(prob, str) else prob
    return (p > F.lit(t)).cast("int")
