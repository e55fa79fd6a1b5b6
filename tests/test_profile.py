"""Profiling operators against short NumPy statements, and the plans of their joins."""

from __future__ import annotations

import math

import numpy as np
from foldwise.plans.eda import constant_columns, drop_constants


def test_both_tables_lose_constant_columns(spark):
    train = spark.createDataFrame([(1, "x", None), (2, "x", 5), (3, None, 6)], "id int, same string, other int")
    test = spark.createDataFrame([(4, "y", 5)], "id int, same string, other int")
    found = constant_columns(train)
    assert found == {"same": "x"}
    assert [t.columns for t in drop_constants(train, test, list(found))] == [["id", "other"], ["id", "other"]]
