"""Add columns that an Arrow function computes to a DataFrame of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from foldwise.llm.words import slices


def add_columns(docs: DataFrame, text: str, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]], used: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the columns of the schema ``added`` at its end, and without those in ``used``.

    ``compute`` gets batches of bounded text with all columns. A column of ``docs`` that has the name of an added
    one is replaced. Inside the job columns have neutral names, so that no name of ``docs`` can clash.
    """
    columns, new = docs.columns, StructType.fromDDL(added)
    names = [f"c{i}" for i in range(len(columns))]
    plain = docs.toDF(*names)
    kept = [i for i, name in enumerate(columns) if name not in used and name not in new.names]
    schema = StructType([plain.schema[i] for i in kept])
    for field in new:
        schema.add(f"new_{field.name}", field.dataType)
    text_name = names[columns.index(text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_name):
            made = compute(pa.RecordBatch.from_arrays(batch.columns, columns))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *made], schema.names)

    return plain.mapInArrow(run, schema).toDF(*(columns[i] for i in kept), *new.names)
