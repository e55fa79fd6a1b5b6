"""Profiling jobs over the training applicants: the tables behind the usual EDA pictures,
plus constant and duplicate column detection, external-score metrics and a 2-D view."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import string_fields
from foldwise.operators import clean, learners as L, profile as P
from foldwise.operators.columns import constant_columns, duplicate_columns
from foldwise.operators.metrics import roc_auc
from foldwise.operators.quantiles import exact_column_quantiles
from foldwise.plans.credit import KEY
from foldwise.session import new_work_dir
from foldwise.sources.tables import read_table

LABEL = "target"
SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")


def _train(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "application_train")


def _measures(df: DataFrame) -> list[str]:
    return P.numeric_columns(df, exclude=[KEY])


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Per column: type, missing, zeros, distinct values, mean, sd, range, skewness and kurtosis."""
    return P.profile(_train(spark, root))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sample sd, min, exact quartiles and max of every numeric column."""
    df = _train(spark, root)
    return P.describe(df, _measures(df))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values per column, without and with the missing value."""
    return P.distinct_counts(_train(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ranked frequency and share of every value of every string column."""
    df = _train(spark, root)
    return P.value_counts(df, string_fields(df))


def histogram_bins(spark: SparkSession, root: str) -> DataFrame:
    """Fifty equal-width bins of every numeric column."""
    df = _train(spark, root)
    return P.histogram(df, _measures(df), 50)


def box_stats_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of the credit amount per education level."""
    return P.box_stats(_train(spark, root), "name_education_type", "amt_credit")


def class_density_curves(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density and cumulative curve of the third external score, per default class."""
    return P.class_density(_train(spark, root), "ext_source_3", LABEL, 200)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of numeric columns."""
    df = _train(spark, root)
    return P.correlation_matrix(df, _measures(df))


def top_target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The 30 numeric columns most positively correlated with the default label."""
    df = _train(spark, root)
    return P.top_correlated(df, _measures(df), LABEL, 30)


def target_grid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each numeric column's 20 bins against the label."""
    df = _train(spark, root)
    return P.target_grid(df, [c for c in _measures(df) if c != LABEL], LABEL, 20)


def train_test_distribution_compare(spark: SparkSession, root: str) -> DataFrame:
    """Train and test histograms of every shared numeric column on common edges."""
    train, test = _train(spark, root), read_table(spark, root, "application_test")
    shared = [c for c in _measures(train) if c in set(test.columns)]
    return P.compare_distributions(train, test, shared, 50)


def drop_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Training columns with a single non-null value, with that value; writes both applicant tables without them."""
    train, test = _train(spark, root), read_table(spark, root, "application_test")
    found = constant_columns(train)
    work = new_work_dir(spark, "without-constants")
    for name, kept in zip(("application_train", "application_test"), drop_constants(train, test, list(found))):
        kept.write.parquet(f"{work}/{name}")
    rows = [(c, str(v)) for c, v in found.items()]
    return spark.createDataFrame(rows, "column_name string, value string")


def drop_constants(train: DataFrame, test: DataFrame, constant: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables without the columns that are constant in train."""
    return train.drop(*constant), test.drop(*constant)


def drop_duplicate_columns(spark: SparkSession, root: str) -> DataFrame:
    """Training columns that repeat an earlier column exactly, with the column they repeat."""
    train = _train(spark, root)
    return spark.createDataFrame(duplicate_columns(train, key=KEY), "column_name string, kept_column string")


PROJECTION_FEATURES = ["ext_source_1", "ext_source_2", "ext_source_3", "days_birth", "amt_credit", "amt_income_total", "amt_annuity"]


def project_2d(spark: SparkSession, root: str) -> DataFrame:
    """First two principal-component scores of median-filled, standardized applicant features."""
    df = _train(spark, root)
    medians = {c: v[0] for c, v in exact_column_quantiles(df, PROJECTION_FEATURES, [0.5]).items()}
    filled = clean.apply_fills(df.select(KEY, LABEL, *[F.col(c).cast("double").alias(c) for c in PROJECTION_FEATURES]), medians)
    scaled = clean.fit_standardize(filled, PROJECTION_FEATURES).transform(filled)
    vec = L.assemble(scaled, PROJECTION_FEATURES, [KEY, LABEL])
    model = PCA(k=2, inputCol=L.FEATURES, outputCol="__pc").fit(vec)
    out = model.transform(vec)
    arr = L.vector_to_array(F.col("__pc"))
    return out.select(KEY, F.col(LABEL).cast("int").alias(LABEL), arr[0].alias("x"), arr[1].alias("y"))


def score_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of one minus each external score as a predictor of default."""
    df = _train(spark, root)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), (F.lit(1.0) - F.col(c)).alias("score")) for c in SCORES]))
    long = df.select(F.col(LABEL), pairs.alias("p")).select("p.column_name", "p.score", LABEL)
    return roc_auc(long, LABEL, "score", by=["column_name"]).select("column_name", "positives", "negatives", "auc")


def score_log_loss_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Cross-entropy and accuracy of one minus the second external score as the default probability."""
    df = _train(spark, root).where(F.col("ext_source_2").isNotNull() & F.col(LABEL).isNotNull())
    p = F.least(F.greatest(F.lit(1.0) - F.col("ext_source_2"), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col(LABEL).cast("double")
    ll = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    hit = ((p > 0.5).cast("int") == F.col(LABEL)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.avg(ll).alias("log_loss"), F.avg(hit).alias("accuracy"))
