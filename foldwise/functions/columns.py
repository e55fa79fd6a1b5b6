"""Scalar column expressions: hashing, ratios, day offsets, calendar parts and bins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def quoted(name: str) -> str:
    """A column name as SQL reads it, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def computed_once(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is computed once per row however often ``result`` names it.

    A filter takes the place of a column by the column's own expression wherever its condition names it, so a
    costly one, such as a split text, would be computed again each time.
    """
    return F.transform(F.array(value), result)[0]


def is_numeric_type(dt: T.DataType) -> bool:
    """Integer and floating types count as numeric; booleans do not."""
    return isinstance(dt, INTEGRAL + FRACTIONAL)


def numeric_fields(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in skip]


def string_fields(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def portable_hash(seed: int | str, *keys: Column | str) -> Column:
    """First 32 bits of ``md5('<seed>:<key>')`` as a BIGINT in [0, 2^32).

    Depends only on the key values and the seed, never on row order or
    partitioning, and is easy to restate in other engines. Several key columns are
    joined with ``|`` before hashing.
    """
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    text = parts[0].cast("string") if len(parts) == 1 else F.concat_ws("|", *[p.cast("string") for p in parts])
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as DOUBLE; a null operand or a zero divisor gives NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def days_to_years(col: Column | str) -> Column:
    """A negative day offset as positive years: ``-days / 365``."""
    c = F.col(col) if isinstance(col, str) else col
    return (-c.cast("double")) / F.lit(365.0)


def calendar_parts(ts: Column, base_year: int) -> dict[str, Column]:
    """Year index, month, hour and weekday (Monday 0 .. Sunday 6) of a timestamp."""
    return {
        "year_index": (F.year(ts) - F.lit(base_year)).cast("int"),
        "month": F.month(ts).cast("int"),
        "hour": F.hour(ts).cast("int"),
        "weekday": F.weekday(ts).cast("int"),
    }


def right_closed_bin(x: Column, edges: Sequence[float]) -> Column:
    """Index of the right-closed interval ``(edges[i], edges[i+1]]`` holding ``x``.

    Values at or below the first edge, above the last edge, or null, get NULL.
    """
    expr = None
    for i in range(len(edges) - 1):
        cond = (x > F.lit(float(edges[i]))) & (x <= F.lit(float(edges[i + 1])))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def first_digit_run(text: Column) -> Column:
    """The first run of decimal digits in ``text`` as an exact DECIMAL(38,0), NULL when there is none."""
    run = F.regexp_extract(text, r"(\d+)", 1)
    return F.when(run == "", F.lit(None).cast("decimal(38,0)")).otherwise(run.cast("decimal(38,0)"))
