"""Cleaning and encoding stages: fills, imputers, sentinels, value maps, label codes,
one-hot columns and standardization.

Each fitted stage gathers the statistics for all of its columns in one job, brings only
those statistics (or a capped vocabulary) to the Spark driver, and applies them as a
single projection, so train and test get identical codes and fills.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import INTEGRAL, FRACTIONAL, portable_hash, quoted, string_fields
from foldwise.operators.ranks import total_before

MISSING_TEXT = "NA"
VOCAB_CAP = 10_000


def safe_name(name: str) -> str:
    """A column name made of letters, digits and underscores."""
    return re.sub(r"[^0-9A-Za-z_]+", "_", name).strip("_")


def fill_defaults(df: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Fill nulls by type: integers 0, floating 0.0, strings ``'NA'``; ``skip`` is untouched."""
    defaults = [(INTEGRAL, "0"), (FRACTIONAL, "0"), ((T.StringType,), f"'{MISSING_TEXT}'")]
    out = []
    for f in df.schema.fields:
        name = quoted(f.name)
        fill = None if f.name in skip else next((value for kinds, value in defaults if isinstance(f.dataType, kinds)), None)
        out.append(name if fill is None else f"COALESCE({name}, CAST({fill} AS {f.dataType.simpleString()})) AS {name}")
    return df.selectExpr(*out)


def distinct_values(df: DataFrame, columns: Sequence[str], fill_missing: bool = True, up_to: int = 0) -> tuple[DataFrame | list, dict[str, int]]:
    """(c, v) for the distinct values v of each string column c, and how many each column has.

    If there are no more than ``up_to`` in all columns together, they come as a list, in one job.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), (F.coalesce(F.col(quoted(c)), F.lit(MISSING_TEXT)) if fill_missing else F.col(quoted(c))).alias("v"))
        for c in columns
    ]))
    distinct = df.select(pairs.alias("p")).select("p.c", "p.v").where(F.col("v").isNotNull()).distinct()
    if up_to:
        first = distinct.limit(up_to + 1).collect()
        if len(first) <= up_to:
            return first, Counter(row.c for row in first)
    return distinct, {r["c"]: r["n"] for r in distinct.groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}


def fit_vocabulary(df: DataFrame, columns: Sequence[str], cap: int = VOCAB_CAP, fill_missing: bool = True) -> dict[str, list[str]]:
    """Sorted distinct values per string column (nulls as ``'NA'`` when ``fill_missing``).

    One job unpivots all columns, removes duplicates with a map-side combine and
    checks the size per column before anything reaches the driver; a column with
    more than ``cap`` values is an error rather than an unbounded collect.
    """
    if not columns:
        return {}
    distinct, sizes = distinct_values(df, columns, fill_missing)
    over = {c: n for c, n in sizes.items() if n > cap}
    if over:
        raise ValueError(f"vocabulary above the cap of {cap}: {over}")
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    for r in distinct.collect():
        vocab[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in vocab.items()}


CODES = "column_name string, value string, code long"


@dataclass
class LabelEncoderModel:
    """Codes 0..n-1 in code-point order of the fitted values; an unseen value gets n.

    ``vocab`` holds the sorted values of each column. ``tables`` holds (value, code) and n for columns with too many values for
    the driver; they are joined by value. Nulls are looked up as ``'NA'``.
    """

    vocab: dict[str, list[str]]
    tables: dict[str, tuple[DataFrame, int]] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        out, made = df, {}
        for i, c in enumerate(name for name in (*self.vocab, *self.tables) if name in df.columns):
            text, code = f"__text_{i}", f"__code_{i}"
            out = out.withColumn(text, F.coalesce(F.col(quoted(c)), F.lit(MISSING_TEXT)))
            if c in self.tables:
                table, n = self.tables[c]
                out = out.join(table.toDF(f"__value_{i}", code), F.col(text) == F.col(f"__value_{i}"), "left")
            elif self.vocab[c]:
                n = len(self.vocab[c])
                out = StringIndexerModel.from_labels(self.vocab[c], text, code, handleInvalid="keep").transform(out)
            else:
                n, out = 0, out.withColumn(code, F.lit(0))
            made[c] = F.coalesce(F.col(code), F.lit(n)).cast("int").alias(c)
        return out.select([made[name] if name in made else F.col(quoted(name)) for name in df.columns])

    def codes(self, spark: SparkSession) -> DataFrame:
        """(column_name, value, code) of every fitted value."""
        rows = [(c, value, i) for c, values in self.vocab.items() for i, value in enumerate(values)]
        out = spark.createDataFrame(rows, CODES)
        for c, (table, _) in self.tables.items():
            out = out.unionByName(table.select(F.lit(c).alias("column_name"), "value", "code"))
        return out

    @property
    def sizes(self) -> dict[str, int]:
        return {c: len(values) for c, values in self.vocab.items()} | {c: n for c, (_, n) in self.tables.items()}

    def save(self, spark: SparkSession, path: str) -> None:
        self.codes(spark).write.parquet(f"{path}/codes")
        spark.createDataFrame(list(self.sizes.items()), "column_name string, size long").coalesce(1).write.json(f"{path}/sizes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LabelEncoderModel":
        codes = spark.read.schema(CODES).parquet(f"{path}/codes")
        sizes = dict(map(tuple, spark.read.schema("column_name string, size long").json(f"{path}/sizes").collect()))
        vocab: dict[str, list[str]] = {c: [] for c, n in sizes.items() if n <= VOCAB_CAP}
        for row in codes.where(F.col("column_name").isin(list(vocab))).orderBy("column_name", "code").collect():
            vocab[row.column_name].append(row.value)
        if any(len(values) != sizes[c] for c, values in vocab.items()):
            raise ValueError(f"{path}: the saved codes are incomplete")
        return cls(vocab, {c: (codes.where(F.col("column_name") == c).select("value", "code"), n) for c, n in sizes.items() if c not in vocab})


def fit_label_encoder(df: DataFrame, columns: Sequence[str] | None = None, cap: int = VOCAB_CAP, fill_missing: bool = True) -> LabelEncoderModel:
    """Fit the codes of string columns; those of a column with more than ``cap`` values stay in a table."""
    cols = list(columns) if columns is not None else string_fields(df)
    if not cols:
        return LabelEncoderModel({})
    distinct, sizes = distinct_values(df, cols, fill_missing, up_to=cap)
    vocab: dict[str, list[str]] = {c: [] for c in cols if sizes.get(c, 0) <= cap}
    if isinstance(distinct, list):
        small = distinct
    else:
        small = distinct.where(F.col("c").isin(list(vocab))).collect()
    for c, value in small:
        vocab[c].append(value)
    tables = {}
    for c in cols:
        if c not in vocab:
            numbered = total_before(distinct.where(F.col("c") == c).select(F.col("v").alias("value")), ["value"], out="code")
            tables[c] = (numbered, sizes[c])
    return LabelEncoderModel({c: sorted(values) for c, values in vocab.items()}, tables)


@dataclass
class OneHotModel:
    """A 0/1 INT column ``<col>_<value>`` per fitted value, nulls filled as ``'NA'`` first."""

    vocab: dict[str, list[str]]
    drop_input: bool = True

    def output_names(self) -> list[str]:
        return [safe_name(f"{c}_{v}") for c, vals in self.vocab.items() for v in vals]

    def transform(self, df: DataFrame) -> DataFrame:
        out = [F.col(c) for c in df.columns if not (self.drop_input and c in self.vocab)]
        for c, vals in self.vocab.items():
            filled = F.coalesce(F.col(c), F.lit(MISSING_TEXT))
            for v in vals:
                out.append((filled == F.lit(v)).cast("int").alias(safe_name(f"{c}_{v}")))
        return df.select(out)


def fit_one_hot(df: DataFrame, columns: Sequence[str] | None = None, cap: int = 1000) -> OneHotModel:
    cols = list(columns) if columns is not None else string_fields(df)
    vocab = fit_vocabulary(df, cols, cap)
    names = [safe_name(f"{c}_{v}").lower() for c, vals in vocab.items() for v in vals]
    clashes = {n for n in names if names.count(n) > 1}
    if clashes:
        raise ValueError(f"one-hot names clash ignoring case: {sorted(clashes)}")
    return OneHotModel(vocab)


def impute_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls of the named columns by given values."""
    return df.select([F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in values else F.col(c) for c in df.columns])


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (an even count averages the middle pair), computed by distributed ranks."""
    from foldwise.operators.quantiles import exact_column_quantiles

    return {c: v[0] for c, v in exact_column_quantiles(df, columns, [0.5]).items()}


def apply_fills(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    out = []
    for c in df.columns:
        if c in fills and fills[c] is not None:
            out.append(F.coalesce(F.col(c).cast("double"), F.lit(float(fills[c]))).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


@dataclass
class StandardizeModel:
    """``(x - mean) / population sd``; a zero sd divides by 1; nulls stay null."""

    stats: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)

    def column(self, c: str) -> Column:
        mean, sd = self.stats[c]
        if mean is None:
            return F.col(c).cast("double")
        scale = sd if sd not in (None, 0.0) else 1.0
        return (F.col(c).cast("double") - F.lit(mean)) / F.lit(scale)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select([self.column(c).alias(c) if c in self.stats else F.col(c) for c in df.columns])


def fit_standardize(df: DataFrame, columns: Sequence[str]) -> StandardizeModel:
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return StandardizeModel({c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns})


def flag_sentinel(df: DataFrame, col: str, value: int = 365243, flag: str | None = None) -> DataFrame:
    """Add ``<col>_anom`` (true exactly at the sentinel) and blank the sentinel."""
    name = flag or f"{col}_anom"
    c = F.col(col)
    is_sentinel = F.coalesce(c == F.lit(value), F.lit(False))
    out = [F.when(c == F.lit(value), F.lit(None).cast(df.schema[col].dataType)).otherwise(c).alias(col) if x == col else F.col(x) for x in df.columns]
    return df.select(*out, is_sentinel.alias(name))


def map_values(col: Column, mapping: dict[str, object], keep_unmapped: bool) -> Column:
    """Look ``col`` up in ``mapping``; unmapped values are kept (as text) or blanked."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    hit = F.try_element_at(m, col)
    if keep_unmapped:
        return F.coalesce(hit.cast("string"), col)
    return hit


def random_band_fill(df: DataFrame, col: str, seed: int) -> int:
    """One integer drawn, seeded, from ``[floor(m - s), floor(m + s))`` of a column.

    ``m`` is the mean and ``s`` the sample sd of the non-null values. The draw comes
    from the portable hash of the seed, so it depends only on the seed and the two
    statistics, never on partitioning.
    """
    import math

    row = df.agg(F.avg(F.col(col)).alias("m"), F.stddev_samp(F.col(col)).alias("s")).first()
    m, s = row["m"], row["s"]
    if m is None:
        return 0
    s = s or 0.0
    lo, hi = math.floor(m - s), math.floor(m + s)
    if hi <= lo:
        return int(lo)
    import hashlib

    draw = int(hashlib.md5(f"{seed}:{col}".encode()).hexdigest()[:8], 16)
    return int(lo + draw % (hi - lo))


__all__ = [
    "fill_defaults", "fit_vocabulary", "LabelEncoderModel", "fit_label_encoder", "OneHotModel",
    "fit_one_hot", "impute_constant", "fit_means", "fit_medians", "apply_fills", "StandardizeModel",
    "fit_standardize", "flag_sentinel", "map_values", "random_band_fill", "safe_name", "portable_hash",
]
