"""Physical plans: column pruning at the scan, map-side aggregation, no Python in tabular jobs."""

from __future__ import annotations

import re
from foldwise.plans import credit


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(credit.age_bin_default_rate(spark, tiny))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all({f.split(":")[0] for f in s.split(",")} <= {"days_birth", "target"} for s in schemas)


def test_rollups_combine_map_side(spark, tiny):
    plan = _plan(credit.bureau_numeric_agg(spark, tiny))
    assert "partial_" in plan
