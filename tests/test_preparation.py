"""The preparation chain against the same stages in pandas, one after the other."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from foldwise.operators.preparation import PreparedTable, fit_preparation
from foldwise.plans import credit


def prepare(train: pd.DataFrame, test: pd.DataFrame, mean_filled: list[str]) -> list[pd.DataFrame]:
    out = [train.copy(), test.copy()]
    for c in train:
        if pd.api.types.is_numeric_dtype(train[c]):
            fill = train[c].mean() if c in mean_filled else 0
            doubles = train[c].dtype == float
            for table in out:
                table[c] = table[c].fillna(fill).astype(float)
            if doubles:
                mean, deviation = out[0][c].mean(), out[0][c].std(ddof=0)
                for table in out:
                    table[c] = (table[c] - mean) / (deviation or 1)
        else:
            values = sorted(set(train[c].fillna("NA")), key=lambda text: text.encode())
            for table in out:
                table[c] = [values.index(v) if v in values else len(values) for v in table[c].fillna("NA")]
    constant = [c for c in train if out[0][c].nunique() == 1]
    return [table.drop(columns=constant).astype(float) for table in out]


def test_applicants_equal_the_stages_in_pandas(spark, tiny):
    tables = [pd.read_parquet(f"{tiny}/application_{split}.parquet").set_index("sk_id_curr") for split in ("train", "test")]
    for table in tables:
        table.insert(0, "family_size", table.pop("cnt_children") + 1)
    want = prepare(tables[0].drop(columns="target"), tables[1], ["own_car_age"])
    found = credit.applicant_prepared_table(spark, tiny).toPandas()
    assert not found.duplicated(["sk_id_curr", "column_name"]).any()
    for split, table in zip(("train", "test"), want):
        wide = found[found.split == split].pivot(index="sk_id_curr", columns="column_name", values="value")
        assert sorted(wide) == sorted(table) and "flag_document_12" not in wide
        pd.testing.assert_frame_equal(wide[table.columns], table.sort_index(), check_names=False, atol=1e-8)


def test_odd_columns_and_a_saved_chain(spark, tmp_path):
    rows = [(1, None, 4.0, None, "x", "one", 2.0, 1e9), (2, None, None, 3, None, "one", 2.0, 1e9 + 1), (3, None, 7.5, 3, "NA", "one", None, None)]
    names = ["id", "empty", "x", "whole", "text.of", "same", "mean same", "`large`"]
    df = spark.createDataFrame(rows, "id long, empty double, x double, whole int, `text.of` string, same string, `mean same` double, ```large``` double")
    fitted = fit_preparation(df, skip=["id"], mean_filled=["mean same", "`large`"])
    assert fitted.columns == ["text.of", "x", "whole", "`large`"]
    new = df.unionByName(spark.createDataFrame([(4, 1.0, None, None, "unseen", "two", 5.0, None)], df.schema))
    fitted.save(spark, f"{tmp_path}/chain")
    found, again = (chain.transform(new, ["id"]).orderBy("id").collect() for chain in (fitted, PreparedTable.load(spark, f"{tmp_path}/chain")))
    assert found == again and [row["text.of"] for row in found] == [1, 0, 0, 2] and [row.whole for row in found] == [0, 3, 3, 0]
    train = pd.DataFrame(rows, columns=names)
    x = train.x.fillna(0)
    assert np.allclose([row.x for row in found[:3]], (x - x.mean()) / x.std(ddof=0))
    assert [row["`large`"] for row in found] == pytest.approx([-np.sqrt(1.5), np.sqrt(1.5), 0, 0], abs=1e-6)
