"""Credit-risk jobs: child-table rollups, applicant features, cleaning and the feature mart.

Applicants (``application_train`` with a label, ``application_test`` without) own bureau
credits and prior applications; those in turn own monthly rows. Every rollup aggregates
the child before it meets its parent, and every child joins the applicants on the same
key, so the plan is one shuffle per child plus joins on an already-partitioned key.
"""

from __future__ import annotations

import hashlib
import itertools
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import days_to_years, numeric_fields, right_closed_bin, safe_divide, string_fields
from foldwise.operators import aggregate as agg
from foldwise.operators import clean
from foldwise.operators.columns import select_by_type as _select_by_type
from foldwise.operators.columns import union_splits as _union_splits
from foldwise.operators.preparation import fit_preparation
from foldwise.session import checkpoint_root, new_work_dir
from foldwise.sources.cache import cached_table
from foldwise.sources.csv import read_csv
from foldwise.sources.sinks import write_quarantine
from foldwise.sources.tables import CREDIT_KEYS, CREDIT_PARENT_COLUMN, CREDIT_SCHEMAS, read_declared, read_table, table_path

KEY = "sk_id_curr"
SENTINEL = 365243
ID_COLUMNS = ("sk_id_curr", "sk_id_bureau", "sk_id_prev")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _typed_order(df: DataFrame, exclude: tuple[str, ...]) -> list[str]:
    """Columns grouped by type (strings, integers, floating), each group in table order."""
    fields = [f for f in df.schema.fields if f.name not in exclude]
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    ints = [f.name for f in fields if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    floats = [f.name for f in fields if isinstance(f.dataType, (T.FloatType, T.DoubleType, T.DecimalType))]
    others = [f.name for f in fields if f.name not in set(strings + ints + floats)]
    return strings + ints + floats + others


# ---------------------------------------------------------------- child rollups

def previous_numeric_agg(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, max, min and sum of every numeric prior-application column, per applicant."""
    prev = _t(spark, root, "previous_application")
    return agg.agg_numeric(prev, KEY, "previous", exclude=ID_COLUMNS)


def bureau_numeric_agg(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, max, min and sum of every numeric bureau column, per applicant."""
    bureau = _t(spark, root, "bureau")
    return agg.agg_numeric(bureau, KEY, "bureau", exclude=ID_COLUMNS)


def bureau_categorical_agg(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant, string column and value: occurrences and share of the applicant's bureau rows."""
    bureau = _t(spark, root, "bureau")
    return agg.agg_categorical_long(bureau, KEY, string_fields(bureau))


def previous_label_code_agg(spark: SparkSession, root: str) -> DataFrame:
    """Label codes of the prior-application strings (fitted on the whole table), summed per applicant."""
    prev = _t(spark, root, "previous_application")
    cols = string_fields(prev)
    encoder = clean.fit_label_encoder(prev, cols)
    return agg.agg_label_codes(encoder.transform(prev), KEY, "previous", cols)


def bureau_balance_two_level(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bureau balances rolled up per credit, then per applicant (wide)."""
    bureau = _t(spark, root, "bureau")
    balance = _t(spark, root, "bureau_balance")
    return agg.agg_two_level(balance, "sk_id_bureau", bureau, KEY, "bureau_balance", ["months_balance"])


def _monthly_columns(df: DataFrame) -> list[str]:
    return numeric_fields(df, exclude=ID_COLUMNS)


def _two_level_long(spark: SparkSession, root: str, table: str, prefix: str) -> DataFrame:
    prev = _t(spark, root, "previous_application")
    child = _t(spark, root, table)
    cols = _monthly_columns(child)
    wide = agg.agg_two_level(child, "sk_id_prev", prev, KEY, prefix, cols)
    return agg.two_level_long(wide, KEY, prefix, cols)


def installments_two_level(spark: SparkSession, root: str) -> DataFrame:
    """Instalment payments per prior application, then per applicant; one row per applicant and column."""
    return _two_level_long(spark, root, "installments_payments", "installments")


def credit_card_two_level(spark: SparkSession, root: str) -> DataFrame:
    """Monthly card balances per prior application, then per applicant; one row per applicant and column."""
    return _two_level_long(spark, root, "credit_card_balance", "credit_card")


def pos_cash_two_level(spark: SparkSession, root: str) -> DataFrame:
    """Monthly point-of-sale balances per prior application, then per applicant; long form."""
    return _two_level_long(spark, root, "pos_cash_balance", "pos_cash")


def pos_cash_weighted_two_level(spark: SparkSession, root: str) -> DataFrame:
    """Loan statistics weighted by the loan's row count at the applicant level; long form."""
    pos = _t(spark, root, "pos_cash_balance")
    cols = _monthly_columns(pos)
    wide = agg.agg_two_level_weighted(pos, "sk_id_prev", KEY, "pos_cash_w", cols)
    return agg.two_level_long(wide, KEY, "pos_cash_w", cols)


def status_two_level(months: DataFrame, loan: str, status: str, loans: DataFrame) -> DataFrame:
    """Months and share of months that each applicant's loans spent in each status; a loan without a status counts as 0.

    ``loans`` holds each loan's applicant. Months are counted per loan first, so a loan with very many is a few rows afterwards.
    """
    per_status = months.groupBy(loan, F.col(status).alias("value")).agg(F.count("*").alias("months"))
    known = loans.select(KEY, loan).where(F.col(KEY).isNotNull()).distinct()
    share = F.col("months") / F.sum("months").over(Window.partitionBy(loan))
    owned = per_status.withColumn("share", share).join(known, loan)
    per_applicant = owned.groupBy(KEY).agg(F.count_distinct(loan).alias("loans"))
    found = owned.where("value is not null").groupBy(KEY, "value").agg(
        F.count("*").alias("with_value"), *[f(c).alias(f"{c}_{name}") for c in ("months", "share") for name, f in (("sum", F.sum), ("max", F.max), ("min", F.min))])
    every = F.col("with_value") == F.col("loans")
    out = [KEY, "value", "loans"]
    for c in ("months", "share"):
        out += [f"{c}_sum", (F.col(f"{c}_sum") / F.col("loans")).alias(f"{c}_mean"), f"{c}_max", F.when(every, F.col(f"{c}_min")).otherwise(0).alias(f"{c}_min")]
    return found.join(per_applicant, KEY).select(out)


def credit_status_two_level(spark: SparkSession, root: str) -> DataFrame:
    """How many months, and what share of them, the earlier loans of each applicant spent in each status, by source table."""
    sources = {"bureau_balance": ("sk_id_bureau", "status", "bureau"), "pos_cash_balance": ("sk_id_prev", "name_contract_status", "previous_application"),
               "credit_card_balance": ("sk_id_prev", "name_contract_status", "previous_application")}
    parts = [status_two_level(_t(spark, root, name), loan, status, _t(spark, root, parent)).select(F.lit(name).alias("source_table"), "*")
             for name, (loan, status, parent) in sources.items()]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- applicant features

def applicants(spark: SparkSession, root: str) -> DataFrame:
    """Train and test applicants stacked by name, ``split`` marking the side."""
    return _union_splits(_t(spark, root, "application_train"), _t(spark, root, "application_test"))


def union_splits(spark: SparkSession, root: str) -> DataFrame:
    """All applicants of both tables, matched by column name, with their split."""
    train = _t(spark, root, "application_train")
    both = applicants(spark, root)
    order = [KEY, "split", "target"] + _typed_order(train, (KEY, "target"))
    order += [c for c in both.columns if c not in order]
    return both.select(order)


def domain_columns(df: DataFrame) -> dict[str, object]:
    """Ratio, sentinel and age features; the sentinel is removed before its ratio is taken."""
    employed = F.when(F.col("days_employed") == F.lit(SENTINEL), F.lit(None).cast("int")).otherwise(F.col("days_employed"))
    return {
        "credit_income_percent": safe_divide("amt_credit", "amt_income_total"),
        "annuity_income_percent": safe_divide("amt_annuity", "amt_income_total"),
        "credit_term": safe_divide("amt_annuity", "amt_credit"),
        "days_employed_anom": F.coalesce(F.col("days_employed") == F.lit(SENTINEL), F.lit(False)),
        "days_employed": employed,
        "days_employed_percent": safe_divide(employed, F.col("days_birth")),
        "days_birth": (-F.col("days_birth")).cast("int"),
        "years_birth": days_to_years("days_birth"),
    }


def application_domain_features(spark: SparkSession, root: str) -> DataFrame:
    """Credit/income, annuity/income and annuity/credit ratios, the employment sentinel flag and age."""
    apps = applicants(spark, root)
    cols = domain_columns(apps)
    return apps.select(KEY, "split", *[e.alias(n) for n, e in cols.items()])


POLY_INPUTS = ("ext_source_1", "ext_source_2", "ext_source_3", "days_birth")


def polynomial_columns(inputs: tuple[str, ...], degree: int = 3, prefix: str = "poly") -> list[tuple[str, tuple[str, ...]]]:
    """Every product of at most ``degree`` inputs, repetition allowed, the empty product first."""
    terms = [(f"{prefix}_1", ())]
    for d in range(1, degree + 1):
        for combo in itertools.combinations_with_replacement(inputs, d):
            terms.append((f"{prefix}_" + "_".join(combo), combo))
    return terms


def ext_source_polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    """Median-imputed external scores and age, expanded into all 35 monomials of degree <= 3."""
    train = _t(spark, root, "application_train")
    apps = applicants(spark, root)
    base = apps.select(KEY, *[F.col(c).cast("double").alias(c) for c in POLY_INPUTS[:3]],
                       (-F.col("days_birth")).cast("double").alias("days_birth"))
    train_base = train.select(*[F.col(c).cast("double").alias(c) for c in POLY_INPUTS[:3]],
                              (-F.col("days_birth")).cast("double").alias("days_birth"))
    medians = clean.fit_medians(train_base, list(POLY_INPUTS))
    filled = clean.apply_fills(base, medians)
    out = [F.col(KEY)]
    for name, combo in polynomial_columns(POLY_INPUTS):
        e = F.lit(1.0)
        for c in combo:
            e = e * F.col(c)
        out.append(e.alias(name))
    return filled.select(out)


def application_one_hot_align(spark: SparkSession, root: str) -> DataFrame:
    """One-hot columns fitted on train, keeping only values that occur in both tables."""
    train = _t(spark, root, "application_train")
    test = _t(spark, root, "application_test")
    cols = string_fields(train)
    vt = clean.fit_vocabulary(train, cols)
    vs = clean.fit_vocabulary(test, cols)
    shared = {c: [v for v in vt[c] if v in set(vs.get(c, []))] for c in cols}
    model = clean.OneHotModel(shared)
    both = applicants(spark, root)
    return model.transform(both)


def application_fill_encode(spark: SparkSession, root: str) -> DataFrame:
    """Type-wise fills and train-fitted sorted integer codes for both applicant tables."""
    train = _t(spark, root, "application_train")
    both = applicants(spark, root)
    strings = string_fields(train)
    encoder = clean.fit_label_encoder(train, strings)
    filled = clean.fill_defaults(both, skip=[KEY, "target", "split"])
    coded = encoder.transform(filled)
    order = [KEY, "split", "target"] + _typed_order(train, (KEY, "target"))
    return coded.select(order)


def applicant_prepared_table(spark: SparkSession, root: str) -> DataFrame:
    """Both applicant tables ready for learning, in long form; the wide tables are written with key and target.

    The family size replaces the number of children. Text becomes codes, gaps are filled (the car's age by its mean), amounts and
    other floating numbers are standardized, and columns with one training value go. All of it is fitted on the training table.
    """
    work = new_work_dir(spark, "prepared-applicants")
    tables = {}
    for split in ("train", "test"):
        table = _t(spark, root, f"application_{split}")
        tables[split] = table.select("*", (F.col("cnt_children") + 1).alias("family_size")).drop("cnt_children")
    fitted = fit_preparation(tables["train"], skip=(KEY, "target"), mean_filled=("own_car_age",))
    fitted.save(spark, f"{work}/fitted")
    parts = []
    for split, table in tables.items():
        beside = [name for name in (KEY, "target") if name in table.columns]
        fitted.transform(table, beside).write.parquet(table_path(work, split))
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in fitted.columns]))
        parts.append(read_table(spark, work, split).select(KEY, F.lit(split).alias("split"), cells.alias("cell")))
    value = F.when(F.abs("cell.value") < 1e-9, 0.0).otherwise(F.col("cell.value"))
    return parts[0].unionByName(parts[1]).select(KEY, "split", "cell.column_name", value.alias("value"))


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Fill the external scores and car age of both tables with their training means."""
    cols = ["ext_source_1", "ext_source_2", "ext_source_3", "own_car_age"]
    means = clean.fit_means(_t(spark, root, "application_train"), cols)
    both = applicants(spark, root).select(KEY, "split", *cols)
    return clean.apply_fills(both, means)


def impute_random_band(spark: SparkSession, root: str, seed: int = 71) -> DataFrame:
    """Per table, fill missing car ages with one seeded integer near the table's mean."""
    parts = []
    for name, split in (("application_train", "train"), ("application_test", "test")):
        df = _t(spark, root, name)
        fill = clean.random_band_fill(df, "own_car_age", seed=hash_seed(seed, split))
        parts.append(df.select(
            KEY, F.lit(split).alias("split"),
            F.coalesce(F.col("own_car_age"), F.lit(float(fill))).alias("own_car_age"),
            F.lit(fill).cast("bigint").alias("fill_value"),
        ))
    return parts[0].unionByName(parts[1])


def hash_seed(seed: int, label: str) -> int:
    return int(hashlib.md5(f"{seed}:{label}".encode()).hexdigest()[:8], 16)


AMOUNT_COLUMNS = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"]


def standardize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Amount columns scaled by training mean and population sd, for both tables."""
    model = clean.fit_standardize(_t(spark, root, "application_train"), AMOUNT_COLUMNS)
    return model.transform(applicants(spark, root).select(KEY, "split", *AMOUNT_COLUMNS))


# Gender code to number, exact match.
GENDER_CODES = {"F": 0, "M": 1}
DEFAULT_SUITE = "Unaccompanied"


def map_values(spark: SparkSession, root: str) -> DataFrame:
    """Gender codes mapped to numbers (kept or blanked when unmapped) and a default accompaniment."""
    both = applicants(spark, root)
    g = F.col("code_gender")
    return both.select(
        KEY,
        clean.map_values(g, GENDER_CODES, keep_unmapped=True).alias("gender_kept"),
        clean.map_values(g, GENDER_CODES, keep_unmapped=False).cast("int").alias("gender_blanked"),
        F.coalesce(F.col("name_type_suite"), F.lit(DEFAULT_SUITE)).alias("suite_filled"),
    )


def select_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Numeric and string columns of each applicant table, identifier-like columns left out."""
    rows = []
    for name in ("application_train", "application_test"):
        for col, kind, pos in _select_by_type(_t(spark, root, name)):
            rows.append((name, col, kind, pos))
    schema = "table_name string, column_name string, kind string, position int"
    return spark.createDataFrame(rows, schema)


AGE_EDGES = [20.0 + 5.0 * i for i in range(11)]


def age_bin_default_rate(spark: SparkSession, root: str) -> DataFrame:
    """Default rate of training applicants per right-closed five-year age band, 20 to 70."""
    train = _t(spark, root, "application_train").where(F.col("target").isNotNull())
    age = days_to_years("days_birth")
    banded = train.select(right_closed_bin(age, AGE_EDGES).alias("band"), age.alias("age"), "target")
    return (
        banded.where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("applicants"), F.sum((F.col("target") == 1).cast("long")).alias("defaults"),
             F.avg("age").alias("mean_age"))
        .select(
            F.col("band").cast("int").alias("band"),
            (F.lit(20.0) + F.col("band") * 5.0).alias("lo"),
            (F.lit(25.0) + F.col("band") * 5.0).alias("hi"),
            "applicants", "defaults",
            (F.col("defaults") / F.col("applicants")).alias("default_rate"),
            "mean_age",
        )
    )


# ---------------------------------------------------------------- loading and caching

def credit_load_validate(spark: SparkSession, root: str) -> DataFrame:
    """Read the eight credit tables with declared schemas; count rows, null keys, repeats and orphans.

    Rows whose own key is null are written to a quarantine folder under the shared
    work root. Repeats are counted with one grouping over all columns (nulls compare
    equal); orphans with an anti join against the parent's distinct keys.
    """
    tables = {name: read_declared(spark, table_path(root, name), schema) for name, schema in CREDIT_SCHEMAS.items()}
    quarantine = new_work_dir(spark, "credit-quarantine")
    rows = []
    for name, df in tables.items():
        own, parents = CREDIT_KEYS[name]
        nulls = df.where(F.col(own).isNull())
        write_quarantine(nulls, f"{quarantine}/{name}")
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(own).isNull()).alias("nk")).first()
        distinct = df.distinct().count()
        orphans = 0
        if parents:
            pcol = CREDIT_PARENT_COLUMN[name]
            parent_key = "sk_id_curr" if pcol == "sk_id_curr" else pcol
            keys = None
            for p in parents:
                k = tables[p].select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull())
                keys = k if keys is None else keys.unionByName(k)
            keys = keys.distinct()
            valid = df.where(F.col(own).isNotNull())
            orphans = valid.join(keys, valid[pcol] == keys["__pk"], "left_anti").count()
        rows.append((name, stats["n"], stats["nk"], stats["n"] - distinct, orphans))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, null_key_rows bigint, repeated_rows bigint, orphan_rows bigint")


def table_contents(df: DataFrame, name: str) -> DataFrame:
    """One row per column: its type, rows, nulls, and the sum of its numbers or the characters of its texts."""
    columns = []
    for f in df.schema.fields:
        size = F.char_length(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        columns.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                F.count("*").alias("row_count"), F.count_if(F.col(f.name).isNull()).alias("null_count"),
                                F.sum(size.cast("double")).alias("total")))
    return df.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))


def import_credit_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Import the eight credit tables from ``<folder>/<table>.csv`` into typed tables, and report what each column holds.

    Numbers that do not fit their declared type stop the import. The tables are written to a new work folder and
    the report is read from them.
    """
    out = new_work_dir(spark, "credit-tables")
    reports = []
    for name, schema in CREDIT_SCHEMAS.items():
        read_csv(spark, f"{folder}/{name}.csv", schema).write.parquet(table_path(out, name))
        reports.append(table_contents(read_table(spark, out, name), name))
    return reduce(DataFrame.unionByName, reports)


def cached_columnar_copy(spark: SparkSession, root: str) -> DataFrame:
    """The instalment payments table read through a reusable, commit-checked columnar copy."""
    source = table_path(root, "installments_payments")
    digest = hashlib.md5(source.encode()).hexdigest()[:16]
    cache = f"{checkpoint_root(spark)}/columnar-cache/installments_payments-{digest}"
    return cached_table(spark, source, cache)
