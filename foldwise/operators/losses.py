"""Validation losses of class scores against label maps: cross-entropy and Lovasz softmax.

The order of pixels with equal errors does not change the Lovasz loss of a class. An image is scored and judged
inside one task, and its scores are never stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pixels whose scores are turned into probabilities at a time.
PIXELS = 2048


def lovasz_softmax(labels: np.ndarray, probs: np.ndarray) -> float:
    """Mean over the classes among ``labels`` of the Lovasz loss of ``probs`` (class, pixel); 0 without pixels."""
    losses = []
    for c in np.unique(labels):
        own = labels == c
        # Negative errors, so that sorting puts the greatest error first. Other pixels after the last one of the class add nothing.
        mine, others = np.sort(probs[c][own] - 1), -probs[c][~own]
        others = np.sort(others[others < mine[-1]])
        # For each pixel of the class, the others before it; for each other pixel, those of the class after it.
        before = np.searchsorted(others, mine)
        after = len(mine) - np.bincount(before, minlength=len(others) + 1)[:-1].cumsum()
        union = len(mine) + np.arange(len(others) + 1)
        losses.append(-(mine / union[before]).sum() - others @ (after / (union[:-1] * union[1:])))
    return float(np.mean(losses)) if losses else 0.0


def present_probabilities(scores: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Softmax over all classes of raw scores (class, pixel), kept for ``classes`` only; few pixels at a time, so that they stay in the processor's cache."""
    probs = np.empty((len(classes), scores.shape[1]))
    for low in range(0, scores.shape[1], PIXELS):
        part = scores[:, low : low + PIXELS]
        part = np.exp(part - part.max(0))
        probs[:, low : low + PIXELS] = part[classes] / part.sum(0)
    return probs


def label_map_losses(maps: DataFrame, key: str, score: Callable[[np.ndarray], np.ndarray], inputs: str, labels: str = "labels",
                     void: int = 255, weights: tuple[float, float] = (1.0, 1.0)) -> DataFrame:
    """(key, pixels, cross_entropy, lovasz_softmax, total) of every label map.

    ``score`` is the model: it gets the array ``inputs`` of a row and returns raw scores (class, pixel). Pixels labelled ``void``
    count nowhere. ``total`` weighs the two losses. Maps without other pixels, or null ones, have 0 pixels and null losses.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, seen in zip(batch["labels"], batch["inputs"]):
                truth = row.values.to_numpy(zero_copy_only=False).astype(np.int64) if row.is_valid else np.zeros(0, np.int64)
                kept = truth != void
                if not kept.any():
                    found.append((0, None, None, None))
                    continue
                classes, truth = np.unique(truth[kept], return_inverse=True)
                probs = present_probabilities(score(seen.values.to_numpy(zero_copy_only=False)), classes)[:, kept]
                entropy = float(-np.log(np.maximum(probs[truth, np.arange(len(truth))], np.finfo(float).tiny)).mean())
                lovasz = lovasz_softmax(truth, probs)
                found.append((len(truth), entropy, lovasz, weights[0] * entropy + weights[1] * lovasz))
            columns = zip(*found) if found else ([],) * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, t) for x, t in zip(columns, [pa.int64(), *[pa.float64()] * 3]))],
                                             ["key", "pixels", "cross_entropy", "lovasz_softmax", "total"])

    kind = maps.schema[key].dataType.simpleString()
    return maps.select(F.col(key).alias("key"), F.col(labels).alias("labels"), F.col(inputs).alias("inputs")).mapInArrow(
        run, f"key {kind}, pixels long, cross_entropy double, lovasz_softmax double, total double").withColumnRenamed("key", key)
