"""Metrics, ranks and profiles against short NumPy and pandas statements."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldwise.operators import metrics
from foldwise.operators.ranks import total_before


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up scores, 99 % of them in a thousandth of their range, with ties and missing ones."""
    random = np.random.default_rng(2)
    label = random.integers(0, 2, 4000)
    score = np.where(random.random(4000) < 0.99, (random.random(4000) + 0.3 * label).round(3) / 1000, random.random(4000))
    table = pd.DataFrame({"label": label, "score": score, "part": np.where(np.arange(4000) % 3, "a", "b")})
    rows = [(int(y), float(s), part) for y, s, part in table.itertuples(index=False)] + [(None, 0.5, "a"), (1, None, "b")]
    return spark.createDataFrame(rows, "label int, score double, part string").repartition(7), table


def auc(table: pd.DataFrame) -> float:
    ranks, positive = table.score.rank(), table.label == 1
    return (ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())


def test_auc_of_crowded_scores(scored):
    df, table = scored
    assert metrics.roc_auc(df, "label", "score").first().auc == pytest.approx(auc(table))
    found = {row.part: row.auc for row in metrics.roc_auc(df, "label", "score", ["part"]).collect()}
    assert found == pytest.approx({part: auc(own) for part, own in table.groupby("part")})
    assert metrics.roc_auc(df.where("label = 1"), "label", "score").first().auc is None


def test_running_totals_over_an_order(scored):
    df, table = scored
    counts = df.where("label is not null and score is not null").groupBy("part", "score").count()
    found = total_before(counts, [F.desc("score")], F.col("count"), "before", ["part"]).toPandas().sort_values(["part", "score"], ascending=[True, False])
    want = table.groupby(["part", "score"]).size().reset_index(name="n").sort_values(["part", "score"], ascending=[True, False])
    assert found.before.tolist() == (want.groupby("part").n.cumsum() - want.n).tolist()


def test_accuracy_rmse_and_log_losses(scored):
    df, table = scored
    known = df.where("label is not null and score is not null").withColumn("guess", (F.col("score") > 0.0006).cast("int"))
    assert metrics.accuracy(known, "label", "guess").first().accuracy == pytest.approx(((table.score > 0.0006) == table.label).mean())
    assert metrics.rmse(known, "label", "score").first().rmse == pytest.approx(np.sqrt(((table.label - table.score) ** 2).mean()))
    p = table.score.clip(1e-15, 1 - 1e-15)
    want = -(table.label * np.log(p) + (1 - table.label) * np.log(1 - p))
    assert metrics.log_loss(known, "label", "score").first().log_loss == pytest.approx(want.mean())
    both = known.select(metrics.class_log_loss("label", F.array(1 - F.col("score"), "score")).alias("loss"))
    assert both.agg(F.avg("loss")).first()[0] == pytest.approx(want.mean())
