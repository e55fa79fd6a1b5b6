"""Image-table operators: seeded geometric augmentation and batched model scoring.

Augmentation draws each copy's parameters from the portable hash of (image id, copy), so
the same image and mask always get the same transform, and applies one inverse
coordinate map to every array of the row with array functions. Scoring builds
the model once per task and feeds it Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from foldwise.functions.columns import portable_hash

#: Values that a task scores at a time.
VALUES = 1 << 22


def _uniform(seed: str, *keys: Column) -> Column:
    return portable_hash(seed, *keys).cast("double") / F.lit(float(1 << 32))


def augment_params(id_col: Column, copy: Column, seed: int, max_angle: float = 10.0, zoom: float = 0.1, shift: float = 0.1) -> dict[str, Column]:
    """Per-copy flips, rotation (degrees), zoom factor and shifts (share of the size)."""
    u = lambda name: _uniform(f"{seed}-{name}", id_col, copy)
    return {
        "flip_h": u("fh") < 0.5,
        "flip_v": u("fv") < 0.5,
        "angle": (u("rot") * 2 - 1) * F.lit(max_angle),
        "zoom": F.lit(1.0) + (u("zoom") * 2 - 1) * F.lit(zoom),
        "dx": (u("dx") * 2 - 1) * F.lit(shift),
        "dy": (u("dy") * 2 - 1) * F.lit(shift),
    }


def source_index(k: Column, height: Column, width: Column, p: dict[str, Column]) -> Column:
    """Row-major source index of target pixel k under the inverse of (flip, rotate, zoom, shift); -1 outside."""
    r = F.floor(k / width)
    c = k % width
    cy = (height - 1) / 2.0
    cx = (width - 1) / 2.0
    y = r - cy - p["dy"] * height
    x = c - cx - p["dx"] * width
    a = F.radians(p["angle"])
    xs = (F.cos(a) * x + F.sin(a) * y) / p["zoom"] + cx
    ys = (-F.sin(a) * x + F.cos(a) * y) / p["zoom"] + cy
    sr = F.round(ys).cast("int")
    sc = F.round(xs).cast("int")
    sr = F.when(p["flip_v"], height - 1 - sr).otherwise(sr)
    sc = F.when(p["flip_h"], width - 1 - sc).otherwise(sc)
    inside = (sr >= 0) & (sr < height) & (sc >= 0) & (sc < width)
    return F.when(inside, sr * width + sc).otherwise(F.lit(-1))


def augment_random(df: DataFrame, arrays: Sequence[str], copies: int = 2, seed: int = 71, id_col: str = "id") -> DataFrame:
    """``copies`` augmented versions of every row; all listed arrays share the copy's transform.

    Nearest-neighbour sampling keeps masks binary; pixels mapped from outside the image
    become 0. The source index map is its own column, referenced by every array.
    """
    h, w = F.col("height"), F.col("width")
    rows = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    params = augment_params(F.col(id_col), F.col("copy"), seed)
    rows = rows.select("*", *[v.alias(f"__{k}") for k, v in params.items()])
    p = {k: F.col(f"__{k}") for k in params}
    rows = rows.withColumn("__src", F.transform(F.sequence(F.lit(0), h * w - 1), lambda k: source_index(k, h, w, p)))
    src = F.col("__src")
    out = [F.col(c) for c in rows.columns if c not in arrays and not c.startswith("__")]
    for name in arrays:
        dtype = df.schema[name].dataType.elementType
        out.append(F.transform(src, lambda i: F.when(i >= 0, F.col(name)[i]).otherwise(F.lit(0).cast(dtype))).alias(name))
    out += [F.col(f"__{k}").alias(k) for k in params]
    return rows.select(out)


def score_batches(df: DataFrame, make_model: Callable[[], Callable[[np.ndarray], np.ndarray]], input_col: str,
                  output: str = "scores") -> DataFrame:
    """Score every row's array with a model built once per task.

    ``make_model`` returns a function from a (batch, length) float array to a (batch, outputs) array. Arrays of
    one length are scored together, a bounded number of values at a time; a null array gives null.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = make_model()
        for batch in batches:
            step = max(1, VALUES // max(1, pc.max(batch[input_col].value_lengths()).as_py() or 1))
            for low in range(0, len(batch), step):
                part = batch.slice(low, step)
                arrays, sizes = part[input_col], part[input_col].value_lengths().fill_null(-1).to_numpy()
                out: list[np.ndarray | None] = [None] * len(part)
                for size in set(sizes.tolist()) - {-1}:
                    rows = np.flatnonzero(sizes == size)
                    inputs = np.stack([arrays[int(row)].values.to_numpy(zero_copy_only=False) for row in rows]).astype(np.float32)
                    for row, values in zip(rows, np.asarray(model(inputs), np.float32)):
                        out[row] = values
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.list_(pa.float32()))], [*part.schema.names, output])

    return df.mapInArrow(score, StructType([*df.schema.fields, StructField(output, ArrayType(FloatType()))]))


def logistic_pixel_model(weight: float, bias: float, scale: float = 255.0) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """Factory of a per-pixel logistic scorer ``sigmoid(weight * x / scale + bias)``."""
    def make():
        def model(x: np.ndarray) -> np.ndarray:
            return 1.0 / (1.0 + np.exp(-(weight * x / scale + bias)))
        return model
    return make


__all__ = ["augment_random", "score_batches", "logistic_pixel_model", "augment_params", "source_index"]
