"""Segmentation masks: pixel arrays, run-length text and run tables.

Images and masks are row-major arrays with ``height`` and ``width`` columns. Run-length
text counts 1-based positions down each column first: the pixel at 0-based (row, col) is
position ``col * height + row + 1``. Per-image work is done with higher-order array
functions, so it stays inside the JVM and needs no shuffle; multi-class label maps are
kept as run tables ``(image, label, start, length)``, never as one row per pixel. To bring the
runs of an image together, each task first packs its runs into few rows of whole numbers, so
that a shuffle moves and sorts those instead of a row per run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from foldwise.functions.columns import computed_once

IOU_CUTOFFS = [0.5 + 0.05 * j for j in range(10)]


def per_element(arr: Column, result: Column) -> Column:
    """``result`` (a per-element lambda over ``arr``) with ``arr`` computed once per row.

    A lambda that names an array once would let the optimizer paste the array's own
    expression into the lambda, recomputing the whole array for every element. Naming
    it a second time, outside the lambda, keeps it a separate, once-computed column.
    """
    return F.when(F.size(arr) >= 0, result)


def column_major(arr: Column, height: Column, width: Column) -> Column:
    """The row-major array re-read down each column first."""
    n = height * width
    return per_element(arr, F.transform(F.sequence(F.lit(0), n - 1),
                                        lambda p: arr[(p % height) * width + F.floor(p / height).cast("int")]))


def encode_runs(df: DataFrame, arr: Column, height: Column, width: Column, out: str, above: float | None = None) -> DataFrame:
    """Add run-length text of the foreground pixels: ``start length`` pairs, ascending, '' when empty.

    Foreground is non-zero, or strictly above ``above`` when given (thresholding
    happens during the column-major pass, so ``arr`` should be a stored column). The
    column-major copy is its own column, referenced several times, so the run filters
    read its values instead of re-deriving the array per element.
    """
    cm_expr = column_major(arr, height, width)
    if above is not None:
        cm_expr = F.transform(cm_expr, lambda x: (x.cast("double") > F.lit(float(above))).cast("tinyint"))
    staged = df.withColumn("__cm", cm_expr)
    cm = F.col("__cm")
    n = F.size(cm)
    idx = F.sequence(F.lit(0), n - 1)
    starts = F.filter(idx, lambda p: (cm[p] != 0) & ((p == 0) | (cm[F.greatest(p - 1, F.lit(0))] == 0)))
    ends = F.filter(idx, lambda p: (cm[p] != 0) & ((p == n - 1) | (cm[F.least(p + 1, n - 1)] == 0)))
    pairs = F.zip_with(starts, ends, lambda s, e: F.concat_ws(" ", (s + 1).cast("string"), (e - s + 1).cast("string")))
    text = F.when(n > 0, F.array_join(pairs, " ")).otherwise(F.lit(""))
    return staged.withColumn(out, text).drop("__cm")


def rle_tokens(text: Column) -> Column:
    """Tokens of run-length text: outer spaces trimmed, split on runs of spaces."""
    return F.filter(F.split(F.trim(text), " +"), lambda t: t != "")


def rle_pairs(text: Column) -> Column:
    """``array<struct<start, length>>`` from run-length text; a dangling last number is dropped.

    Starts and lengths are the even and odd tokens, paired with ``zip_with``, so each
    token is read once (no per-element indexing into a derived array).
    """
    def pairs(tokens: Column) -> Column:
        starts = F.filter(tokens, lambda t, i: i % 2 == 0)
        lengths = F.filter(tokens, lambda t, i: i % 2 == 1)
        return F.zip_with(starts, lengths, lambda a, b: F.struct(a.cast("bigint").alias("start"), b.cast("bigint").alias("length")))

    return F.filter(computed_once(rle_tokens(text), pairs), lambda r: r["length"].isNotNull())


def decode_runs(df: DataFrame, text: Column, height: Column, width: Column, out: str) -> DataFrame:
    """Add the row-major 0/1 TINYINT mask of run-length text; positions past the image are ignored."""
    pairs = F.filter(rle_pairs(text), lambda r: r["length"] > 0)
    positions = F.array_distinct(F.flatten(F.transform(pairs, lambda r: F.sequence(r["start"], r["start"] + r["length"] - 1))))
    staged = df.withColumn("__pos", positions).withColumn(
        "__lookup", F.map_from_arrays(F.col("__pos"), F.array_repeat(F.lit(1), F.size(F.col("__pos")))))
    n = height * width
    lookup = F.col("__lookup")
    mask = F.transform(F.sequence(F.lit(0), n - 1), lambda k: F.coalesce(
        F.element_at(lookup, ((k % width) * height + F.floor(k / width) + 1).cast("bigint")), F.lit(0)).cast("tinyint"))
    # The map is referenced twice, so the optimizer keeps it as one column instead of
    # rebuilding it inside the per-pixel lambda.
    guarded = F.when(F.size(lookup) >= 0, mask)
    return staged.withColumn(out, guarded).drop("__pos", "__lookup")


def threshold(arr: Column, t: float | Column) -> Column:
    """1 where the score is strictly above ``t``."""
    tv = t if isinstance(t, Column) else F.lit(float(t))
    return F.transform(arr, lambda x: (x.cast("double") > tv).cast("tinyint"))


def overlap_counts(pred: Column, truth: Column) -> tuple[Column, Column]:
    """(intersection, union) pixel counts of two 0/1 arrays."""
    both = F.aggregate(F.zip_with(pred, truth, lambda a, b: ((a != 0) & (b != 0)).cast("long")), F.lit(0).cast("long"), lambda s, v: s + v)
    either = F.aggregate(F.zip_with(pred, truth, lambda a, b: ((a != 0) | (b != 0)).cast("long")), F.lit(0).cast("long"), lambda s, v: s + v)
    return both, either


def iou_precision(inter: Column, union: Column) -> Column:
    """Share of the cutoffs 0.50..0.95 that I/U strictly exceeds; an empty union scores 1.

    Compared in integers (``20 I > j U`` for j = 10..19) so cutoffs are exact.
    """
    hits = sum((F.when(F.lit(20) * inter > F.lit(j) * union, 1).otherwise(0) for j in range(10, 20)), F.lit(0))
    return F.when(union == 0, F.lit(1.0)).otherwise(hits.cast("double") / F.lit(10.0))


def flip_left_right(arr: Column, height: Column, width: Column) -> Column:
    return per_element(arr, F.transform(F.sequence(F.lit(0), height * width - 1),
                                        lambda k: arr[F.floor(k / width).cast("int") * width + (width - 1 - k % width)]))


def resize_nearest(arr: Column, height: Column, width: Column, out_h: int | Column, out_w: int | Column) -> Column:
    """Nearest-neighbour resize: target (r, c) takes source (floor(r*H/h), floor(c*W/w))."""
    oh = out_h if isinstance(out_h, Column) else F.lit(out_h)
    ow = out_w if isinstance(out_w, Column) else F.lit(out_w)
    return per_element(arr, F.transform(F.sequence(F.lit(0), oh * ow - 1), lambda k: arr[
        F.floor(F.floor(k / ow) * height / oh).cast("int") * width + F.floor((k % ow) * width / ow).cast("int")]))


def threshold_counts(images: DataFrame, id_col: str, scores: str, truth: str, cuts: Sequence[float]) -> DataFrame:
    """Per image and threshold index i: foreground pixels above ``cuts[i]`` (``inter``) and the union.

    Pixels are exploded once; each score is placed in its threshold bucket (the number
    of cuts strictly below it, found by arithmetic on the even grid and corrected by
    exact comparison), counted per (image, bucket, class), and turned into counts above
    every cut by summing the buckets past it. Only standard, code-generated operators
    touch the pixels.
    """
    n = len(cuts)
    lo, step = cuts[0], (cuts[-1] - cuts[0]) / (n - 1)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    px = pixel_rows(images, id_col, [scores, truth]).select(
        id_col, F.col(scores).cast("double").alias("x"), (F.col(truth) != 0).alias("y"))
    guess = F.least(F.greatest(F.ceil((F.col("x") - F.lit(lo)) / F.lit(step)), F.lit(0)), F.lit(n)).cast("int")
    px = px.withColumn("__g", guess)
    up = F.when((F.col("__g") < n) & (F.element_at(arr, F.least(F.col("__g") + 1, F.lit(n))) < F.col("x")), F.col("__g") + 1)
    down = F.when((F.col("__g") > 0) & (F.element_at(arr, F.greatest(F.col("__g"), F.lit(1))) >= F.col("x")), F.col("__g") - 1)
    px = px.withColumn("b", F.coalesce(up, down, F.col("__g")))
    per_bucket = px.groupBy(id_col, "b").agg(F.count_if("y").alias("fg"), F.count_if(~F.col("y")).alias("bg"))
    totals = per_bucket.groupBy(id_col).agg(F.sum("fg").alias("fg_total"))
    above = per_bucket.select(id_col, "fg", "bg", F.explode(F.sequence(F.lit(0), F.col("b") - 1)).alias("i")).where(F.col("b") > 0)
    sums = above.groupBy(id_col, "i").agg(F.sum("fg").alias("inter"), F.sum("bg").alias("bg_above"))
    grid = totals.select(id_col, "fg_total", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"))
    out = grid.join(sums, [id_col, "i"], "left").select(
        id_col, "i", F.coalesce("inter", F.lit(0)).cast("bigint").alias("inter"),
        (F.col("fg_total") + F.coalesce("bg_above", F.lit(0))).cast("bigint").alias("union_px"))
    return out


def pixel_rows(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """One row per pixel (id, pos, values): for per-pixel windows over small images only."""
    z = F.arrays_zip(*[F.col(c) for c in cols])
    return df.select(id_col, F.posexplode(z).alias("pos", "v")).select(id_col, "pos", *[F.col(f"v.{c}").alias(c) for c in cols])


def lovasz_hinge(df: DataFrame, id_col: str = "id", logits: str = "logits", mask: str = "mask") -> DataFrame:
    """Per-image Lovasz hinge loss: errors sorted descending, weighted by the Jaccard-loss steps.

    Running foreground counts give the Jaccard loss at every prefix of an image's sorted pixels, and its first difference weighs
    each positive error. Rows of one id are one image. A pixel without a score or a class comes last and adds no error. Images move
    as whole arrays, so a task never holds a row per pixel.
    """
    def cells(values: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
        out, known = np.zeros(size), np.zeros(size, bool)
        known[: len(values)] = values.is_valid().to_numpy(zero_copy_only=False)
        out[: len(values)] = values.cast(pa.float64()).fill_null(0).to_numpy()
        return out, known

    def loss(table: pa.Table) -> pa.Table:
        errors, classes = [], []
        for one, two in zip(table["x"], table["y"]):
            size = max(len(one.values), len(two.values))
            (x, scored), (y, marked) = cells(one.values, size), cells(two.values, size)
            errors.append(np.where(scored & marked, 1 - x * (2 * y - 1), -np.inf))
            classes.append(y)
        error, y = np.concatenate(errors), np.concatenate(classes)
        order = np.argsort(-error, kind="stable")
        error, y = error[order], y[order]
        seen = y.cumsum()
        jaccard = 1 - (seen[-1] - seen) / (seen[-1] + np.arange(1, len(y) + 1) - seen)
        return pa.table({"k0": table["k0"][:1], "loss": pa.array([np.maximum(error, 0) @ np.diff(jaccard, prepend=0)])})

    images = df.select(F.col(id_col).alias("k0"), F.col(logits).alias("x"), F.col(mask).alias("y")).where(
        "x is not null and y is not null and size(x) + size(y) > 0")
    return images.groupBy("k0").applyInArrow(loss, images.select("k0").schema.add("loss", "double")).withColumnRenamed("k0", id_col)


# ---------------------------------------------------------------- run tables

def explode_runs(df: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """One row per (keys, start, length) run of the text; zero-length runs dropped."""
    return df.select(*keys, F.explode(rle_pairs(F.col(text))).alias("r")).select(
        *keys, F.col("r.start").alias("start"), F.col("r.length").alias("length")).where(F.col("length") > 0)


def painted_runs(start: np.ndarray, length: np.ndarray, label: np.ndarray, lowest_wins: bool = True) -> np.ndarray:
    """Maximal runs (start, length, label as rows) of what is seen when the runs are painted over each other and the lowest (or highest) label wins."""
    points, at = np.unique(np.concatenate([start, start + length]), return_inverse=True)
    begin, end = at[: len(start)], at[len(start) :]
    seen, some = np.zeros(len(points), np.int64), np.zeros(len(points), bool)
    names = np.unique(label)
    for name in names[::-1] if lowest_wins else names:
        own = label == name
        is_open = (np.bincount(begin[own], minlength=len(points)) - np.bincount(end[own], minlength=len(points))).cumsum() > 0
        seen[is_open], some[is_open] = name, True
    border = np.flatnonzero(np.append(True, (seen[1:] != seen[:-1]) | (some[1:] != some[:-1])))
    stop = np.append(border[1:], len(points) - 1)
    kept = some[border]
    border, stop = border[kept], stop[kept]
    return np.stack([points[border], points[stop] - points[border], seen[border]])


def pack_runs(runs: DataFrame, keys: Sequence[str], label: str | None = None, lowest_wins: bool = True) -> DataFrame:
    """(k0, k1, ..., runs): neighbouring rows (start, length, label) of one key as one row of 64-bit numbers, already painted over each other."""
    names = [f"k{i}" for i in range(len(keys))]
    plain = runs.where("start is not null and length > 0").select(
        *[F.col(key).alias(name) for key, name in zip(keys, names)], F.col("start").cast("long").alias("start"), F.col("length").cast("long").alias("length"),
        (F.lit(0) if label is None else F.col(label)).cast("long").alias("label"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            new = np.zeros(len(batch), bool)
            new[0] = True
            for name in names:
                new[1:] |= np.diff(batch[name].dictionary_encode("encode").indices.to_numpy()) != 0
            first = np.flatnonzero(new)
            columns = [batch[name].to_numpy() for name in ("start", "length", "label")]
            packed = [painted_runs(*(column[low:high] for column in columns), lowest_wins).tobytes() for low, high in zip(first, [*first[1:], len(batch)])]
            yield pa.RecordBatch.from_arrays([*(batch[name].take(pa.array(first)) for name in names), pa.array(packed, pa.binary())], [*names, "runs"])

    return plain.mapInArrow(pack, plain.select(*names).schema.add("runs", "binary"))


def unpack_runs(packed: pa.ChunkedArray) -> np.ndarray:
    """The runs of all packed rows: start, length and label as rows."""
    parts = [np.frombuffer(row, np.int64).reshape(3, -1) for row in packed.to_pylist()]
    return np.concatenate(parts, 1) if parts else np.zeros((3, 0), np.int64)


def _paint(runs: DataFrame, keys: Sequence[str], label: str | None, lowest_wins: bool = True) -> DataFrame:
    """(k0, k1, ..., start, length, label): the runs of each key painted over each other."""
    packed = pack_runs(runs, keys, label, lowest_wins)
    names = packed.columns[:-1]

    def paint(table: pa.Table) -> pa.Table:
        start, length, seen = painted_runs(*unpack_runs(table["runs"]), lowest_wins)
        owner = table.select(names).take(np.zeros(len(start), np.int64))
        return owner.append_column("start", pa.array(start)).append_column("length", pa.array(length)).append_column("label", pa.array(seen))

    schema = StructType(packed.schema.fields[:-1]).add("start", "long").add("length", "long").add("label", "long")
    return packed.groupBy(*names).applyInArrow(paint, schema)


def union_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or touching runs within each key into maximal runs."""
    return _paint(runs, keys, None).drop("label").toDF(*keys, "start", "length")


def merge_label_runs(runs: DataFrame, image: str, label: str = "label", lowest_wins: bool = True, highest: int = 46) -> DataFrame:
    """One label map per image from overlapping label runs: the lowest (or highest) label wins.

    Adjacent segments of one label are joined into maximal runs. Labels are 0 to ``highest``; others are left out.
    """
    seen = _paint(runs.where(F.col(label).between(0, highest)), [image], label, lowest_wins)
    return seen.select(F.col("k0").alias(image), "start", "length", F.col("label").cast("int").alias(label))


def cut_at_columns(runs: DataFrame) -> DataFrame:
    """Column-major runs (start, length) of images of a ``height`` as vertical runs (col, row_lo, row_hi); other columns stay."""
    h, begin, end = F.col("height").cast("bigint"), F.col("start") - 1, F.col("start") + F.col("length") - 2
    columns = runs.select("*", F.explode(F.sequence(F.floor(begin / h), F.floor(end / h))).alias("col"))
    top = F.col("col") * h
    return columns.select(*[c for c in runs.columns if c not in ("start", "length")], F.col("col").cast("int").alias("col"),
                          (F.greatest(begin, top) - top).cast("int").alias("row_lo"), (F.least(end, top + h - 1) - top).cast("int").alias("row_hi"))


def sampled_map(runs: np.ndarray, height: int, width: int, out_h: int, out_w: int) -> np.ndarray:
    """Row-major ``out_h`` x ``out_w`` labels of non-overlapping runs (start, length, label) of a ``height`` x ``width`` map, 0 elsewhere."""
    start, length, label = runs[:, runs[0].argsort()]
    # The source position of every target pixel, and the last run that starts at or before it.
    source = ((np.arange(out_w) * width // out_w * height) + (np.arange(out_h) * height // out_h)[:, None] + 1).ravel()
    run = np.searchsorted(start, source, "right")
    stop, label = np.append(0, start + length), np.append(0, label)
    return np.where(source < stop[run], label[run], 0).astype(np.int32)


def runs_to_grid(runs: DataFrame, sizes: DataFrame, image: str, label: str, out_h: int, out_w: int) -> DataFrame:
    """Nearest-neighbour resample of a run-table label map to an ``out_h`` x ``out_w`` array (row-major).

    ``runs`` hold non-overlapping column-major runs (image, start, length, label) over each
    image's ``height`` x ``width`` from ``sizes``. Every target pixel looks up the run that holds
    the position it samples, so no image is ever expanded to its full pixel count.
    """
    def lay(packed: pa.Table, own: pa.Table) -> pa.Table:
        found = unpack_runs(packed["runs"])
        maps = [sampled_map(found, height, width, out_h, out_w) for height, width in zip(own["height"].to_pylist(), own["width"].to_pylist())]
        return pa.table({"k0": own["k0"], "labels": pa.array(maps, pa.list_(pa.int32()))})

    own = sizes.select(F.col(image).alias("k0"), F.col("height").cast("long").alias("height"), F.col("width").cast("long").alias("width"))
    laid = pack_runs(runs, [image], label).groupBy("k0").cogroup(own.groupBy("k0")).applyInArrow(
        lay, own.select("k0").schema.add("labels", ArrayType(IntegerType())))
    return laid.withColumnRenamed("k0", image)


def label_pairs(left: DataFrame, right: DataFrame, image: str, labels: str = "labels") -> DataFrame:
    """(left, right, n): how many pixels have each pair of labels in two label maps of the same images.

    Maps are sent to each other as borders and labels of their runs, and images in only one table do not count.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for row in batch["labels"]:
                seen = row.values.to_numpy(zero_copy_only=False).astype(np.int64)
                border = np.flatnonzero(np.append(True, seen[1:] != seen[:-1])) if len(seen) else np.zeros(0, np.int64)
                packed.append(np.stack([border, np.diff(border, append=len(seen)), seen[border]]).tobytes())
            yield pa.RecordBatch.from_arrays([batch["k0"], pa.array(packed, pa.binary())], ["k0", "runs"])

    def count(one: pa.Table, other: pa.Table) -> pa.Table:
        maps = [[np.repeat(runs[2], runs[1]) for runs in (unpack_runs(table["runs"].slice(i, 1)) for i in range(len(table)))] for table in (one, other)]
        pairs = [np.stack([a, b]) for a in maps[0] for b in maps[1]]
        a, b = np.concatenate(pairs, 1) if pairs else np.zeros((2, 0), np.int64)
        low, span = b.min(initial=0), b.max(initial=0) - b.min(initial=0) + 1
        both, n = np.unique(a * span + b - low, return_counts=True)
        return pa.table({"left": pa.array(both // span), "right": pa.array(both % span + low), "n": pa.array(n)})

    packed = []
    for table in (left, right):
        plain = table.where(F.col(labels).isNotNull()).select(F.col(image).alias("k0"), F.col(labels).alias("labels"))
        packed.append(plain.mapInArrow(pack, plain.select("k0").schema.add("runs", "binary")).groupBy("k0"))
    counts = packed[0].cogroup(packed[1]).applyInArrow(count, "left long, right long, n long")
    return counts.groupBy("left", "right").agg(F.sum("n").alias("n"))


def voc_palette(n: int) -> list[tuple[int, int, int]]:
    """The common segmentation palette built by spreading the bits of the class index over RGB."""
    out = []
    for i in range(n):
        r = g = b = 0
        c = i
        for j in range(8):
            r |= ((c >> 0) & 1) << (7 - j)
            g |= ((c >> 1) & 1) << (7 - j)
            b |= ((c >> 2) & 1) << (7 - j)
            c >>= 3
        out.append((r, g, b))
    return out


def colorize(labels: Column, palette: Sequence[tuple[int, int, int]]) -> Column:
    """Channel-last RGB array in [0, 1]; a label outside the palette is gray at its own value."""
    pal = F.array(*[F.array(*[F.lit(v / 255.0) for v in rgb]) for rgb in palette])
    per_px = F.transform(labels, lambda v: F.coalesce(F.get(pal, v), F.array_repeat(v.cast("double") / 255.0, 3)))
    return F.flatten(per_px)


def argmax_labels(scores: Column, floor: float | None = None) -> Column:
    """Per pixel, the index of the highest class score (the first on ties).

    ``scores`` is ``array<array<number>>`` indexed ``[class][pixel]``. Where ``floor`` is
    given, a pixel whose best score is not strictly above it gets -1.
    """
    n = F.size(scores[0])
    c = F.size(scores)
    start = F.struct(F.lit(-1).alias("i"), F.lit(None).cast("double").alias("v"))

    def best(k: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), c - 1), start,
            lambda acc, i: F.when(acc["v"].isNull() | (scores[i][k].cast("double") > acc["v"]),
                                  F.struct(i.alias("i"), scores[i][k].cast("double").alias("v"))).otherwise(acc),
            lambda acc: acc["i"] if floor is None else F.when(acc["v"] > F.lit(float(floor)), acc["i"]).otherwise(F.lit(-1)))

    return F.transform(F.sequence(F.lit(0), n - 1), best)


def column_runs(df: DataFrame, keys: Sequence[str], labels: str, height: Column, width: Column, background: int = 0) -> DataFrame:
    """Vertical runs of equal labels in row-major label maps: one row per (keys, label, col, row_lo, row_hi).

    Runs are found inside the array (a run starts at the top of a column or where the
    label changes going down), so only runs, never pixels, become rows. Pixels labelled
    ``background`` are left out.
    """
    names = [f"k{i}" for i in range(len(keys))]
    plain = df.select(*[F.col(key).alias(name) for key, name in zip(keys, names)], F.col(labels).alias("labels"),
                      height.cast("int").alias("height"), width.cast("int").alias("width")).where("size(labels) > 0")
    parts = ["label", "col", "row_lo", "row_hi"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, found = [], []
            for i, (row, h, w) in enumerate(zip(batch["labels"], batch["height"].to_pylist(), batch["width"].to_pylist())):
                seen = row.values.to_numpy(zero_copy_only=False).reshape(h, w).T
                new = np.ones((w, h), bool)
                new[:, 1:] = seen[:, 1:] != seen[:, :-1]
                first = np.flatnonzero(new)
                runs = np.stack([seen.ravel()[first], first // h, first % h, (np.append(first[1:], h * w) - 1) % h]).astype(np.int32)
                found.append(runs[:, runs[0] != background])
                owner.append(np.full(found[-1].shape[1], i))
            if found:
                at = pa.array(np.concatenate(owner))
                yield pa.RecordBatch.from_arrays([*(batch[name].take(at) for name in names), *map(pa.array, np.concatenate(found, 1))], [*names, *parts])

    schema = plain.select(*names).schema
    for part in parts:
        schema.add(part, IntegerType())
    return plain.mapInArrow(find, schema).toDF(*keys, *parts)


def resize_column_runs(runs: DataFrame, src_h: Column, src_w: Column, height: Column, width: Column) -> DataFrame:
    """Nearest-neighbour resize of vertical runs into 1-based column-major ``start length`` runs.

    Target pixel (r, c) samples source (floor(r * src_h / height), floor(c * src_w / width)),
    so source rows a..b cover target rows ceil(a * height / src_h) .. ceil((b + 1) * height / src_h) - 1,
    and source column j covers target columns ceil(j * width / src_w) .. ceil((j + 1) * width / src_w) - 1.
    All bounds are integer ceilings, so no pixel is lost or doubled.
    """
    def ceil_div(a: Column, b: Column) -> Column:
        return F.floor((a + b - 1) / b).cast("bigint")

    lo = ceil_div(F.col("row_lo") * height, src_h)
    hi = ceil_div((F.col("row_hi") + 1) * height, src_h) - 1
    c_lo = ceil_div(F.col("col") * width, src_w)
    c_hi = ceil_div((F.col("col") + 1) * width, src_w) - 1
    staged = runs.withColumn("__lo", lo).withColumn("__hi", hi).withColumn("__h", height.cast("bigint")).where(
        (F.col("__hi") >= F.col("__lo")) & (c_hi >= c_lo))
    cols = F.explode(F.sequence(c_lo, c_hi)).alias("__c")
    out = staged.select("*", cols)
    keep = [c for c in runs.columns if c not in ("col", "row_lo", "row_hi")]
    return out.select(*keep, (F.col("__c") * F.col("__h") + F.col("__lo") + 1).alias("start"),
                      (F.col("__hi") - F.col("__lo") + 1).alias("length"))


def runs_to_text(runs: DataFrame, keys: Sequence[str], out: str = "encoded_pixels", *others: Column) -> DataFrame:
    """One run-length text per key from its (start, length) rows, ascending by start; ``others`` are more aggregates of a key's runs."""
    pairs = F.sort_array(F.collect_list(F.struct("start", "length")))
    text = F.array_join(F.transform(pairs, lambda r: F.concat_ws(" ", r["start"].cast("string"), r["length"].cast("string"))), " ")
    return runs.groupBy(*keys).agg(text.alias(out), *others)
