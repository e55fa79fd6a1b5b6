"""Schema-driven column operators: type selection, split stacking, alignment, constant and
duplicate column detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import is_numeric_type, portable_hash


def select_by_type(df: DataFrame, exclude_like: str = "sk_id") -> list[tuple[str, str, int]]:
    """(column, kind, position) for numeric and string columns not named like ``exclude_like``."""
    out = []
    for pos, f in enumerate(df.schema.fields):
        if exclude_like.lower() in f.name.lower():
            continue
        if is_numeric_type(f.dataType):
            out.append((f.name, "numeric", pos))
        elif isinstance(f.dataType, T.StringType):
            out.append((f.name, "string", pos))
    return out


def union_splits(train: DataFrame, test: DataFrame, split_col: str = "split") -> DataFrame:
    """Stack train and test by column name; absent columns are null; ``split`` marks the side."""
    a = train.withColumn(split_col, F.lit("train"))
    b = test.withColumn(split_col, F.lit("test"))
    return a.unionByName(b, allowMissingColumns=True)


def align_columns(train: DataFrame, test: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Keep the columns both frames share, in train order, plus ``keep`` where present."""
    shared = [c for c in train.columns if c in set(test.columns) or c in keep]
    return train.select(shared), test.select([c for c in shared if c in test.columns])


def constant_columns(df: DataFrame) -> dict[str, str]:
    """Columns whose non-null values are all equal (at least one non-null), with that value.

    One aggregate over all columns: min equals max on the non-null values.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs += [F.min(c).alias(f"mn_{f.name}"), F.max(c).alias(f"mx_{f.name}")]
    row = df.agg(*aggs).first()
    out = {}
    for f in df.schema.fields:
        mn, mx = row[f"mn_{f.name}"], row[f"mx_{f.name}"]
        if mn is not None and mn == mx:
            out[f.name] = mn
    return out


def duplicate_columns(df: DataFrame, key: str | None = None) -> list[tuple[str, str]]:
    """(column, first earlier identical column) for every column repeating an earlier one.

    Identical means the same type and equal values in every row, nulls equal. A
    fingerprint per column (the XOR of a hash of each row's position-free identity and
    value) groups candidates in one pass; candidates are then confirmed exactly with a
    null-safe comparison over all rows, so hash collisions never produce a wrong answer.
    """
    row_id = F.col(key) if key else F.monotonically_increasing_id()
    fields = df.schema.fields
    prints = df.agg(*[
        F.bit_xor(F.xxhash64(row_id, F.col(f.name))).alias(f"h{i}") for i, f in enumerate(fields)
    ] + [F.count(F.col(f.name)).alias(f"n{i}") for i, f in enumerate(fields)]).first()
    groups: dict[tuple, list[int]] = {}
    for i, f in enumerate(fields):
        groups.setdefault((f.dataType.simpleString(), prints[f"h{i}"], prints[f"n{i}"]), []).append(i)
    candidates = []
    for idx in groups.values():
        for later in idx[1:]:
            for earlier in idx:
                if earlier < later:
                    candidates.append((later, earlier))
    if not candidates:
        return []
    checks = df.agg(*[
        F.min(F.col(fields[a].name).eqNullSafe(F.col(fields[b].name)).cast("int")).alias(f"c{a}_{b}")
        for a, b in candidates
    ]).first()
    found: dict[int, int] = {}
    for a, b in candidates:
        if checks[f"c{a}_{b}"] in (1, None) and a not in found:
            found[a] = b
    return [(fields[a].name, fields[b].name) for a, b in sorted(found.items())]


__all__ = ["select_by_type", "union_splits", "align_columns", "constant_columns", "duplicate_columns", "portable_hash"]
