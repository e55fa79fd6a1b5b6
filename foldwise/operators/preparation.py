"""One fitted chain that makes a table ready for learning: encode text, fill gaps, scale, drop constant columns.

Each stage works on what the stage before leaves, and so do its statistics. They need no job of their own: counts, means,
deviations and bounds of the raw columns, gathered together once, give the mean and deviation after any fill.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import numeric_fields, quoted, string_fields
from foldwise.operators.clean import LabelEncoderModel, fit_label_encoder

_DOUBLES = (T.DoubleType, T.FloatType)


@dataclass(frozen=True)
class NumberStep:
    """What happens to a number: nulls become ``fill``, then (x - mean) / scale if there is a scale."""

    fill: float
    mean: float = 0.0
    scale: float | None = None

    def sql(self, column: str) -> str:
        filled = f"COALESCE(CAST({quoted(column)} AS DOUBLE), {self.fill!r}D)"
        return filled if self.scale is None else f"({filled} - {self.mean!r}D) / {self.scale!r}D"


def _after_fill(rows: int, known: int, mean: float, deviation: float, fill: float) -> tuple[float, float]:
    """Mean and population deviation of a column once its nulls hold ``fill``."""
    if known == 0:
        return fill, 0.0
    new = (known * mean + (rows - known) * fill) / rows
    spread = (known * (deviation**2 + (mean - new) ** 2) + (rows - known) * (fill - new) ** 2) / rows
    return new, math.sqrt(spread)


@dataclass
class PreparedTable:
    """A fitted chain; ``numbers`` and ``texts`` are the columns that it keeps."""

    numbers: dict[str, NumberStep]
    texts: list[str]
    codes: LabelEncoderModel

    @property
    def columns(self) -> list[str]:
        return [*self.texts, *self.numbers]

    def transform(self, df: DataFrame, beside: Sequence[str] = ()) -> DataFrame:
        """The prepared columns, after those in ``beside`` unchanged. Text codes are integers, numbers doubles."""
        coded = self.codes.transform(df.select(*map(quoted, (*beside, *self.columns))))
        return coded.selectExpr(*map(quoted, (*beside, *self.texts)), *(f"{step.sql(c)} AS {quoted(c)}" for c, step in self.numbers.items()))

    def save(self, spark: SparkSession, path: str) -> None:
        about = {"numbers": {c: asdict(step) for c, step in self.numbers.items()}, "texts": self.texts}
        self.codes.save(spark, f"{path}/codes")
        spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/steps")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreparedTable":
        about = json.loads(spark.read.text(f"{path}/steps").first()[0])
        return cls({c: NumberStep(**step) for c, step in about["numbers"].items()}, about["texts"], LabelEncoderModel.load(spark, f"{path}/codes"))


def fit_preparation(df: DataFrame, skip: Sequence[str] = (), mean_filled: Sequence[str] = ()) -> PreparedTable:
    """Fit the chain on all columns of ``df`` but ``skip``; other than text and number columns are left out.

    Nulls in text become the value ``'NA'`` before it gets its code, nulls in ``mean_filled`` the column's mean, others 0.
    Columns of floating type are scaled to mean 0 and population deviation 1. Columns with one value in ``df`` are dropped.
    """
    texts, numbers = string_fields(df, skip), numeric_fields(df, skip)
    codes = fit_label_encoder(df, texts)
    gathered = ", ".join(f"STRUCT(COUNT({x}), AVG({x}), STDDEV_POP({x}), MIN({x}), MAX({x}))" for x in (f"CAST({quoted(c)} AS DOUBLE)" for c in numbers))
    rows, found = df.agg(F.count("*"), F.expr(f"ARRAY({gathered})")).first()
    steps = {}
    for c, (known, mean, deviation, least, greatest) in zip(numbers, found):
        fill = mean if c in mean_filled and known else 0.0
        if known == 0 or least == greatest and (known == rows or fill == least):
            continue
        if isinstance(df.schema[c].dataType, _DOUBLES):
            center, scale = _after_fill(rows, known, mean, deviation, fill)
            steps[c] = NumberStep(fill, center, scale or 1.0)
        else:
            steps[c] = NumberStep(fill)
    return PreparedTable(steps, [c for c in texts if codes.sizes.get(c, 0) > 1], codes)
