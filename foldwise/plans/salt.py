"""Seismic salt masks: RLE text, IoU scores, threshold calibration, the submission, and
image-table preparation (normalization, channels, resizing, flips, depth channel).

Every job reads ``salt_images`` (one row-major gray image per row, with its true mask
for training images and a model's per-pixel logits) and works per row with array
functions, so none of them shuffles image data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.operators import masks as M
from foldwise.operators.folds import stratified_holdout
from foldwise.operators.resizing import network_input
from foldwise.session import new_work_dir
from foldwise.sources.sinks import write_csv
from foldwise.sources.tables import read_table

log = logging.getLogger("foldwise")
N_THRESHOLDS = 100


def _images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "salt_images")


def training_images(spark: SparkSession, root: str) -> DataFrame:
    """Images with split train and a known mask."""
    return _images(spark, root).where((F.col("split") == "train") & F.col("mask").isNotNull())


def masks_to_rle(spark: SparkSession, root: str) -> DataFrame:
    """Run-length text of every known mask and its foreground pixel count."""
    df = _images(spark, root).where(F.col("mask").isNotNull())
    fg = F.aggregate(F.col("mask"), F.lit(0).cast("bigint"), lambda s, v: s + (v != 0).cast("bigint"))
    return M.encode_runs(df, F.col("mask"), F.col("height"), F.col("width"), "rle_mask").select("id", "rle_mask", fg.alias("pixels"))


def _scored(df: DataFrame, t) -> DataFrame:
    pred = M.threshold(F.col("logits"), t)
    inter, union = M.overlap_counts(pred, F.col("mask"))
    return df.select("id", inter.alias("intersection"), union.alias("union_px"))


def salt_iou_precision(spark: SparkSession, root: str) -> DataFrame:
    """Per training image: intersection, union, IoU and IoU precision score at logit threshold 0."""
    s = _scored(training_images(spark, root), 0.0)
    iou = F.when(F.col("union_px") > 0, F.col("intersection") / F.col("union_px"))
    return s.select("id", "intersection", "union_px", iou.alias("iou"),
                    M.iou_precision(F.col("intersection"), F.col("union_px")).alias("score"))


def binary_iou(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-image IoU in percent at threshold 0, an empty union counting as 1."""
    s = _scored(training_images(spark, root), 0.0)
    iou = F.when(F.col("union_px") > 0, F.col("intersection") / F.col("union_px")).otherwise(F.lit(1.0))
    return s.agg(F.count(F.lit(1)).alias("images"), (F.avg(iou) * 100.0).alias("mean_iou_pct"))


def thresholds(n: int = N_THRESHOLDS) -> list[float]:
    """n evenly spaced logit thresholds from -0.95 to 0.95."""
    return [-0.95 + 1.9 * i / (n - 1) for i in range(n)]


def threshold_sweep(images: DataFrame, n: int = N_THRESHOLDS, skip_low: int = 9, skip_high: int = 10) -> DataFrame:
    """Mean IoU precision over images at every threshold; ``best`` marks the first maximum
    among thresholds ``skip_low .. n - 1 - skip_high``.

    Pixel scores are bucketed between thresholds once, so every threshold's counts come
    from one pass over the pixels.
    """
    curve = image_tenths(images, n).groupBy("i", "threshold").agg(F.sum("tenths").alias("total"), F.count("*").alias("images"))
    return curve.select("i", "threshold", (F.col("total") / (10 * F.col("images"))).alias("mean_score"), first_best("total", n, skip_low, skip_high).alias("best"))


def image_tenths(images: DataFrame, n: int = N_THRESHOLDS) -> DataFrame:
    """(id, i, threshold, tenths): every image's IoU precision at each threshold, in whole tenths, so that sums compare exactly."""
    cuts = thresholds(n)
    counts = M.threshold_counts(images, "id", "logits", "mask", cuts)
    cut_of = F.element_at(F.array(*[F.lit(float(t)) for t in cuts]), F.col("i") + 1)
    score = M.iou_precision(F.col("inter"), F.col("union_px"))
    return counts.select("id", F.col("i").cast("int").alias("i"), cut_of.alias("threshold"), F.round(score * 10).cast("bigint").alias("tenths"))


def first_best(total: str, n: int = N_THRESHOLDS, skip_low: int = 9, skip_high: int = 10) -> F.Column:
    """Whether a threshold is the first with the greatest total, the extreme ones left out; false everywhere if totals are null."""
    eligible = F.col("i").between(skip_low, n - 1 - skip_high) & F.col(total).isNotNull()
    # One row a threshold, so the window stays small.
    rank = F.row_number().over(Window.partitionBy(eligible).orderBy(F.desc(total), "i"))
    return eligible & (rank == 1)


def salt_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Mean IoU precision of the training images at 100 logit thresholds and the best one."""
    return threshold_sweep(training_images(spark, root))


def salt_threshold_sweep_holdout(spark: SparkSession, root: str) -> DataFrame:
    """The threshold of greatest mean IoU precision on the stratified holdout, with the scores of both parts at every threshold."""
    scored = image_tenths(training_images(spark, root)).join(salt_holdout_split(spark, root).select("id", "part"), "id")
    sums = [F.sum(F.when(F.col("part") == part, F.col("tenths"))).alias(f"{part}_total") for part in ("valid", "train")]
    counts = [F.count_if(F.col("part") == part).alias(f"{part}_images") for part in ("valid", "train")]
    means = [F.try_divide(F.col(f"{part}_total"), 10 * F.col(f"{part}_images")).alias(f"{part}_score") for part in ("valid", "train")]
    return scored.groupBy("i", "threshold").agg(*sums, *counts).select(
        "i", "threshold", "valid_images", "train_images", *means, first_best("valid_total").alias("best"))


def salt_mask_submission(spark: SparkSession, root: str) -> DataFrame:
    """Run-length masks of the test images at the threshold calibrated on training images; written as CSV."""
    best = salt_threshold_sweep(spark, root).where("best").select("threshold").first()
    t = best["threshold"] if best else 0.0
    log.warning("salt calibrated threshold %s", t)
    test = _images(spark, root).where(F.col("split") == "test")
    sub = M.encode_runs(test, F.col("logits"), F.col("height"), F.col("width"), "rle_mask", above=t).select("id", "rle_mask")
    write_csv(sub, f"{new_work_dir(spark, 'salt-submission')}/submission")
    return sub


def coverage_classes(df: DataFrame) -> DataFrame:
    fg = F.aggregate(F.col("mask"), F.lit(0).cast("bigint"), lambda s, v: s + (v != 0).cast("bigint"))
    cov = fg / (F.col("height") * F.col("width"))
    return df.select("*", cov.alias("coverage"), F.ceil(cov * 10).cast("int").alias("coverage_class"))


def salt_coverage_class(spark: SparkSession, root: str) -> DataFrame:
    """Foreground share of each training mask and its coverage class 0..10."""
    return coverage_classes(training_images(spark, root)).select("id", "coverage", "coverage_class")


def salt_holdout_split(spark: SparkSession, root: str, rate: float = 0.2, seed: int = 71) -> DataFrame:
    """A fifth of each coverage class (rounded half up) to validation, chosen by a seeded hash of the id."""
    df = coverage_classes(training_images(spark, root)).select("id", "coverage_class")
    return stratified_holdout(df, ["id"], "coverage_class", rate, seed).select("id", "part")


def salt_depth_channel(spark: SparkSession, root: str) -> DataFrame:
    """Standardized depth attached to every image and spread as a constant second channel.

    An image without a depth row fails the job.
    """
    depths = read_table(spark, root, "salt_depths")
    stats = depths.agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s"))
    row = stats.first()
    sd = row["s"] if row["s"] not in (None, 0.0) else 1.0
    depths = depths.select("id", "z", ((F.col("z") - F.lit(row["m"])) / F.lit(sd)).alias("z_std"))
    img = _images(spark, root).select("id", "pixels", "height", "width").join(depths, "id", "left")
    checked = F.when(F.col("z").isNull(), F.raise_error(F.concat(F.lit("no depth for image "), F.col("id")))).otherwise(F.col("z_std"))
    img = img.withColumn("z_std", checked.cast("double"))
    two = F.transform(F.sequence(F.lit(0), F.lit(2) * F.col("height") * F.col("width") - 1), lambda i: F.when(
        i % 2 == 0, F.col("pixels")[F.floor(i / 2).cast("int")].cast("double") / 255.0).otherwise(F.col("z_std")))
    return img.select("id", "z", "z_std", two.alias("pixels2"))


def flip_augmentation(spark: SparkSession, root: str) -> DataFrame:
    """Each training image as itself (variant 0) and mirrored left to right (variant 1), mask and logits alike."""
    df = training_images(spark, root)
    variants = df.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("variant"))
    flip = lambda c: F.when(F.col("variant") == 1, M.flip_left_right(F.col(c), F.col("height"), F.col("width"))).otherwise(F.col(c))
    return variants.select("id", "variant", flip("pixels").alias("pixels"), flip("mask").alias("mask"), flip("logits").alias("logits"))


def pixel_losses(spark: SparkSession, root: str) -> DataFrame:
    """Pixel-weighted L1 on probabilities, accuracy and binary cross-entropy of the logits."""
    df = training_images(spark, root)
    z = F.zip_with(F.col("logits"), F.col("mask"), lambda x, y: F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")))
    total = lambda f: F.aggregate(F.transform(z, f), F.lit(0.0), lambda s, v: s + v)
    per = df.select(
        F.size("mask").cast("bigint").alias("n"),
        total(lambda p: F.abs(F.lit(1.0) / (F.lit(1.0) + F.exp(-p["x"])) - p["y"])).alias("l1"),
        total(lambda p: ((p["x"] > 0).cast("double") == p["y"]).cast("double")).alias("acc"),
        total(lambda p: F.greatest(p["x"], F.lit(0.0)) - p["x"] * p["y"] + F.log1p(F.exp(-F.abs(p["x"])))).alias("bce"),
    )
    return per.agg(F.sum("n").alias("pixels"), (F.sum("l1") / F.sum("n")).alias("l1"),
                   (F.sum("acc") / F.sum("n")).alias("accuracy"), (F.sum("bce") / F.sum("n")).alias("bce"))


def lovasz_hinge_score(spark: SparkSession, root: str) -> DataFrame:
    """Per-image Lovasz hinge loss of the logits against the true masks."""
    return M.lovasz_hinge(training_images(spark, root), "id", "logits", "mask")


def resize_masks_nearest(spark: SparkSession, root: str, size: int = 128) -> DataFrame:
    """Every known mask resized to 128 x 128 and back by nearest neighbour."""
    df = _images(spark, root).where(F.col("mask").isNotNull())
    up = M.resize_nearest(F.col("mask"), F.col("height"), F.col("width"), size, size)
    df = df.select("id", "height", "width", up.alias("up"))
    down = M.resize_nearest(F.col("up"), F.lit(size), F.lit(size), F.col("height"), F.col("width"))
    return df.select("id", F.col("up").cast("array<tinyint>"), down.cast("array<tinyint>").alias("down"))


def normalize_images(spark: SparkSession, root: str) -> DataFrame:
    """Pixels scaled to [-1, 1] and restored to bytes by clamping and truncation."""
    df = _images(spark, root)
    norm = F.transform("pixels", lambda p: (p.cast("double") / 255.0 - 0.5) / 0.5)
    restored = F.transform(norm, lambda x: F.least(F.greatest((x + 1.0) * 127.5, F.lit(0.0)), F.lit(255.0)).cast("int"))
    return df.select("id", norm.alias("norm"), restored.alias("restored"))


def convert_channels(spark: SparkSession, root: str) -> DataFrame:
    """Gray pixels as three identical channels (channel last) and back to luminance."""
    df = _images(spark, root)
    rgb = F.transform(F.sequence(F.lit(0), F.lit(3) * F.size("pixels") - 1), lambda i: F.col("pixels")[F.floor(i / 3).cast("int")].cast("int"))
    df = df.select("id", rgb.alias("rgb"))
    gray = F.transform(F.sequence(F.lit(0), F.floor(F.size("rgb") / 3).cast("int") - 1), lambda k:
                       F.lit(0.299) * F.col("rgb")[3 * k] + F.lit(0.587) * F.col("rgb")[3 * k + 1] + F.lit(0.114) * F.col("rgb")[3 * k + 2])
    return df.select("id", "rgb", gray.alias("gray_back"))


def ordered_head(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first n image ids in text order, and by their first embedded number (ids without digits last)."""
    from foldwise.functions.columns import first_digit_run

    ids = _images(spark, root).select("id")
    by_text = ids.select(F.lit("text").alias("ordering"), F.row_number().over(Window.orderBy("id")).alias("rank"), "id")
    num = first_digit_run(F.col("id"))
    by_num = ids.select(F.lit("number").alias("ordering"),
                        F.row_number().over(Window.orderBy(num.asc_nulls_last(), F.col("id"))).alias("rank"), "id")
    return by_text.where(F.col("rank") <= n).unionByName(by_num.where(F.col("rank") <= n)).select(
        "ordering", F.col("rank").cast("int"), "id")


def augment_random(spark: SparkSession, root: str, copies: int = 2, seed: int = 71) -> DataFrame:
    """Two seeded random flips, rotations, zooms and shifts of every training image, mask and logits alike."""
    from foldwise.operators.images import augment_random as augment

    df = training_images(spark, root).select("id", "height", "width", "pixels", "mask", "logits")
    return augment(df, ["pixels", "mask", "logits"], copies, seed)


def score_images_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per-pixel salt probability of every image from a logistic pixel model fitted on training pixels.

    The model (one weight on the gray level and a bias) is fitted with MLlib on the
    training images' exploded pixels; scoring then loads it once per worker and runs
    Arrow batches through it.
    """
    from pyspark.ml.classification import LogisticRegression

    from foldwise.operators import images as I
    from foldwise.operators import learners as L

    px = M.pixel_rows(training_images(spark, root), "id", ["pixels", "mask"]).select(
        (F.col("pixels").cast("double") / 255.0).alias("x"), F.col("mask").cast("double").alias("label"))
    fit = LogisticRegression(labelCol="label", maxIter=50).fit(L.assemble(px, ["x"], ["label"]))
    weight, bias = float(fit.coefficients[0]), float(fit.intercept)
    images = _images(spark, root).select("id", "pixels")
    return I.score_batches(images, I.logistic_pixel_model(weight, bias), "pixels").select("id", "scores")


def image_network_input(spark: SparkSession, root: str) -> DataFrame:
    """Every image as the input of a pretrained colour network: 224 x 224, three normalized channels, channel first."""
    return network_input(_images(spark, root), "id")
