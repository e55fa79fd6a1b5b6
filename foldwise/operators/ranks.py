"""Positions and running totals over an order, without gathering a column or a crowded range of values in one task.

Rows are sorted by ranges of the order, which are sampled so that each task gets a similar share. The totals of the
ranges before a range are one number, added to what a window inside the range finds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.session import ensure_checkpoint_dir


def total_before(df: DataFrame, order: Sequence[str | Column], amount: Column | None = None, out: str = "before",
                 groups: Sequence[str] = ()) -> DataFrame:
    """``df`` with the sum of ``amount`` (by default 1, so the position from 0) over all rows that come earlier in ``order``.

    ``groups`` start at 0 each; their number must not grow with the data, as with one group per column. Rows that are equal in
    the order count one another in any order and share a task, so callers combine repeated values first. The sorted rows
    are checkpointed, as their ranges are sampled.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = [*groups, *order]
    ranged = df.withColumn("__amount", F.lit(1) if amount is None else amount).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("__place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__place", 33).alias("__part")
    starts = ranged.groupBy(*groups, part).agg(F.sum("__amount").alias("__total"))
    earlier = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(*[F.col(name).alias(f"__group_{i}") for i, name in enumerate(groups)], F.col("__part").alias("__of"),
                           F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(*groups, "__part").orderBy("__place").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("__part", part).withColumn("__inside", F.coalesce(F.sum("__amount").over(inside), F.lit(0)))
    same = F.col("__part") == F.col("__of")
    for i, name in enumerate(groups):
        same &= F.col(name).eqNullSafe(F.col(f"__group_{i}"))
    # One row for each range and group in it, whatever the data's size.
    return summed.join(F.broadcast(starts), same).select(*df.columns, (F.col("__start") + F.col("__inside")).alias(out))
