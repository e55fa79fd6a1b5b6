"""Fitted encodings."""

from __future__ import annotations

from foldwise.operators import clean


def test_label_codes_of_columns_with_many_values(spark):
    rows = [(i, f"v{i % 50}é", "x" if i % 2 else None) for i in range(200)] + [(200, None, "y")]
    df = spark.createDataFrame(rows, "id long, many string, few string")
    new = spark.createDataFrame([(900, "unseen", "unseen"), (901, "v7é", "x")], df.schema)
    small, large = clean.fit_label_encoder(df), clean.fit_label_encoder(df, cap=10)
    assert list(large.tables) == ["many"] and list(large.vocab) == ["few"]
    for table in (df, new):
        assert sorted(large.transform(table).collect()) == sorted(small.transform(table).collect())
