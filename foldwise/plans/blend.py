"""Blending jobs whose members are the three external credit scores.

Member k predicts the default probability ``1 - ext_source_k``; the same long table feeds
the weighted average, both votes, the pivot and the blend-weight search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.operators import ensemble as E
from foldwise.plans.credit import KEY, applicants
from foldwise.sources.tables import read_table

MEMBERS = ("ext_source_1", "ext_source_2", "ext_source_3")
AVERAGE_WEIGHTS = {"ext_source_1": 1.0, "ext_source_2": 2.0, "ext_source_3": 3.0}
VOTE_WEIGHTS = {"ext_source_1": 2.0, "ext_source_2": 1.0, "ext_source_3": 1.0}


def member_predictions(df: DataFrame) -> DataFrame:
    """Long table (sk_id_curr, member, prediction) with prediction = 1 - score."""
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("member"), (F.lit(1.0) - F.col(m)).alias("prediction")) for m in MEMBERS]))
    return df.select(KEY, rows.alias("r")).select(KEY, "r.member", "r.prediction")


def weighted_average_blend(spark: SparkSession, root: str) -> DataFrame:
    """Weights 1, 2, 3 over the three member probabilities; null when a member is missing."""
    return E.weighted_average(member_predictions(applicants(spark, root)), [KEY], AVERAGE_WEIGHTS)


def soft_vote(spark: SparkSession, root: str) -> DataFrame:
    """Class of the larger weighted mean class probability (weights 1, 2, 3), ties to class 0."""
    preds = member_predictions(applicants(spark, root)).withColumn(
        "probs", F.when(F.col("prediction").isNotNull(), F.array(F.lit(1.0) - F.col("prediction"), F.col("prediction"))))
    w = E.weights_frame(spark, AVERAGE_WEIGHTS)
    j = preds.join(F.broadcast(w), "member")
    p = F.col("prediction")
    g = j.groupBy(KEY).agg((F.sum(F.col("weight") * p) / F.sum("weight")).alias("__p1"), F.count_if(p.isNull()).alias("__miss"))
    ok = F.col("__miss") == 0
    p1 = F.when(ok, F.col("__p1"))
    return g.select(KEY, p1.alias("prob_1"), F.when(ok, (F.col("__p1") > F.lit(1.0) - F.col("__p1")).cast("int")).alias("label"))


def hard_vote(spark: SparkSession, root: str) -> DataFrame:
    """Each member votes its label (probability > 0.5) with weight 2, 1, 1; ties to the lower label."""
    preds = member_predictions(applicants(spark, root))
    votes = preds.withColumn("label", (F.col("prediction") > 0.5).cast("int"))
    best = E.hard_vote(votes, [KEY], VOTE_WEIGHTS)
    w = F.broadcast(E.weights_frame(spark, VOTE_WEIGHTS))
    ones = votes.join(w, "member").groupBy(KEY).agg(
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("weight"))), F.lit(0.0)).alias("votes_1"))
    return best.join(ones, KEY).select(KEY, "votes_1", F.col("label").cast("int"))


def pivot_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The long member table of the training applicants as one column per member."""
    return E.pivot_predictions(member_predictions(read_table(spark, root, "application_train")), [KEY], list(MEMBERS))


def blend_weight_search(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of every weight candidate (0, 0.1, ..., 1 per member, not all 0), ranked."""
    train = read_table(spark, root, "application_train")
    rows = train.where(F.col("target").isNotNull() & F.col(MEMBERS[0]).isNotNull() & F.col(MEMBERS[1]).isNotNull()
                       & F.col(MEMBERS[2]).isNotNull())
    wide = rows.select(F.col("target"), *[(F.lit(1.0) - F.col(m)).alias(m) for m in MEMBERS])
    scored = E.search_blend_weights(wide, "target", list(MEMBERS))
    table = spark.createDataFrame([(*w, r) for w, r in scored], "w1 double, w2 double, w3 double, rmse double")
    order = Window.orderBy(F.asc_nulls_last("rmse"), "w1", "w2", "w3")
    return table.withColumn("rank", F.row_number().over(order).cast("int"))
