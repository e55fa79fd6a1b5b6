"""Mask operators against short NumPy statements of the same rules, on small made-up maps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from foldwise.operators import masks as M


def rle_numpy(mask: np.ndarray) -> str:
    """Column-major, 1-based ``start length`` text of the non-zero pixels."""
    flat = mask.T.reshape(-1) != 0
    out, i = [], 0
    while i < flat.size:
        if flat[i]:
            j = i
            while j + 1 < flat.size and flat[j + 1]:
                j += 1
            out += [str(i + 1), str(j - i + 1)]
            i = j + 1
        else:
            i += 1
    return " ".join(out)


def nearest(arr: np.ndarray, h: int, w: int) -> np.ndarray:
    sh, sw = arr.shape
    rows = (np.arange(h) * sh) // h
    cols = (np.arange(w) * sw) // w
    return arr[rows][:, cols]


def test_encode_decode_round_trip(spark):
    rng = np.random.default_rng(3)
    cases = [np.zeros((3, 4), int), np.ones((3, 4), int), rng.integers(0, 2, (5, 7)), rng.integers(0, 2, (1, 9))]
    rows = [(i, m.shape[0], m.shape[1], m.reshape(-1).tolist()) for i, m in enumerate(cases)]
    df = spark.createDataFrame(rows, "id int, height int, width int, mask array<int>")
    enc = M.encode_runs(df, F.col("mask"), F.col("height"), F.col("width"), "rle")
    dec = M.decode_runs(enc, F.col("rle"), F.col("height"), F.col("width"), "back")
    for r in dec.collect():
        m = cases[r["id"]]
        assert r["rle"] == rle_numpy(m)
        assert list(r["back"]) == m.reshape(-1).tolist()


def test_decode_tolerates_raw_text(spark):
    # made-up raw texts: extra spaces, a dangling last number, and a run past the image end
    df = spark.createDataFrame([("  1 2  5 1 ", 3, 2), ("1 2 4", 3, 2), ("5 9", 3, 2)], "t string, height int, width int")
    got = [list(r["m"]) for r in M.decode_runs(df, F.col("t"), F.col("height"), F.col("width"), "m").collect()]
    assert got[0] == [1, 0, 1, 1, 0, 0]  # positions 1, 2 and 5 down the columns of a 3 x 2 image
    assert got[1] == [1, 0, 1, 0, 0, 0]
    assert got[2] == [0, 0, 0, 1, 0, 1]  # positions 5 and 6; the rest of the run lies past the image


def test_union_runs_matches_pixel_union(spark):
    rng = np.random.default_rng(5)
    runs = [(int(rng.integers(0, 3)), int(s), int(n)) for s, n in zip(rng.integers(1, 60, 40), rng.integers(1, 8, 40))]
    df = spark.createDataFrame(runs, "k int, start long, length long")
    merged = M.union_runs(df, ["k"]).collect()
    for k in {r[0] for r in runs}:
        want = set()
        for kk, s, n in runs:
            if kk == k:
                want |= set(range(s, s + n))
        got_runs = sorted((r["start"], r["length"]) for r in merged if r["k"] == k)
        got = set()
        for s, n in got_runs:
            got |= set(range(s, s + n))
        assert got == want
        # maximal: no two merged runs touch
        assert all(a[0] + a[1] < b[0] for a, b in zip(got_runs, got_runs[1:]))


def test_argmax_labels_first_on_ties(spark):
    scores = [[0.1, 0.5, 0.2, 0.3], [0.1, 0.7, 0.2, 0.3], [0.9, 0.7, 0.2, 0.1]]
    df = spark.createDataFrame([(scores,)], "s array<array<double>>")
    got = df.select(M.argmax_labels(F.col("s")).alias("a"), M.argmax_labels(F.col("s"), 0.35).alias("b")).first()
    assert list(got["a"]) == [2, 1, 0, 0]
    assert list(got["b"]) == [2, 1, -1, -1]


def test_resize_nearest_matches_numpy(spark):
    rng = np.random.default_rng(2)
    a = rng.integers(0, 9, (7, 5))
    df = spark.createDataFrame([(a.reshape(-1).tolist(), 7, 5)], "a array<int>, height int, width int")
    got = df.select(M.resize_nearest(F.col("a"), F.col("height"), F.col("width"), 11, 3).alias("r")).first()["r"]
    assert list(got) == nearest(a, 11, 3).reshape(-1).tolist()


def test_flip_twice_is_identity(spark):
    a = list(range(12))
    df = spark.createDataFrame([(a, 3, 4)], "a array<int>, height int, width int")
    once = M.flip_left_right(F.col("a"), F.col("height"), F.col("width"))
    row = df.select(once.alias("f")).select(M.flip_left_right(F.col("f"), F.lit(3), F.lit(4)).alias("g"), "f").first()
    assert list(row["g"]) == a
    assert list(row["f"])[:4] == [3, 2, 1, 0]


def _runs_of(lab: np.ndarray):
    """Column-major 1-based (start, length, label) runs of a label map, background left out."""
    flat = lab.T.reshape(-1)
    out, i = [], 0
    while i < flat.size:
        j = i
        while j + 1 < flat.size and flat[j + 1] == flat[i]:
            j += 1
        if flat[i] != 0:
            out.append((i + 1, j - i + 1, int(flat[i])))
        i = j + 1
    return out


def test_runs_to_grid_matches_numpy(spark):
    rng = np.random.default_rng(7)
    runs, sizes, want = [], [], {}
    for i, (h, w) in enumerate([(13, 21), (5, 3), (300, 7), (9, 9)]):
        lab = rng.integers(0, 3, (h, w))
        lab[rng.random((h, w)) < 0.5] = 0
        image = f"m{i}"
        runs += [(image, s, n, v) for s, n, v in _runs_of(lab)]
        sizes.append((image, h, w))
        want[image] = nearest(lab, 6, 10).reshape(-1).tolist()
    sizes.append(("empty", 4, 4))
    want["empty"] = [0] * 60
    rdf = spark.createDataFrame(runs, "image_id string, start long, length long, label int")
    sdf = spark.createDataFrame(sizes, "image_id string, height int, width int")
    got = {r["image_id"]: list(r["labels"]) for r in M.runs_to_grid(rdf, sdf, "image_id", "label", 6, 10).collect()}
    assert got == want


def test_merged_label_maps_equal_painted_ones(spark):
    rng = np.random.default_rng(8)
    runs = [(int(rng.integers(0, 3)), int(rng.integers(0, 130)), int(rng.integers(1, 80)), int(rng.integers(1, 25))) for _ in range(120)]
    df = spark.createDataFrame(runs, "image int, label int, start long, length long")
    for lowest in (True, False):
        painted = np.full((3, 120), -1)
        for image, label, start, length in sorted(runs, key=lambda run: run[1], reverse=lowest):
            painted[image, start - 1 : start - 1 + length] = label
        found = np.full((3, 120), -1)
        rows = M.merge_label_runs(df, "image", lowest_wins=lowest, highest=129).collect()
        for row in rows:
            assert (found[row.image, row.start - 1 : row.start - 1 + row.length] == -1).all()
            found[row.image, row.start - 1 : row.start - 1 + row.length] = row.label
        assert (found == painted).all()
        assert len(rows) == sum((np.diff(np.append(-1, own)) != 0).sum() - ((own == -1) & (np.append(-1, own[:-1]) != -1)).sum() for own in painted)


def test_runs_of_an_image_travel_in_few_rows(spark):
    runs = spark.range(0, 9000, 1, 3).selectExpr("id div 4500 image", "id % 4500 * 3 + 1 start", "2L length", "1 label")
    packed = M.pack_runs(runs, ["image"], "label").collect()
    assert len(packed) <= 6 and sum(len(row.runs) for row in packed) == 9000 * 24
    assert M.union_runs(runs, ["image"]).count() == 9000


def test_label_pairs_count_pixels(spark):
    rng = np.random.default_rng(4)
    maps = rng.integers(-1, 3, (2, 3, 50))
    left, right = (spark.createDataFrame([(i, own.tolist()) for i, own in enumerate(side)], "image int, labels array<int>") for side in maps)
    got = {(row.left, row.right): row.n for row in M.label_pairs(left, right, "image").collect()}
    assert got == {(a, b): n for a in range(-1, 3) for b in range(-1, 3) if (n := int(((maps[0] == a) & (maps[1] == b)).sum()))}
