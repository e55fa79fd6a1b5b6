"""Quality rules for texts: how much of a document is said twice.

Words are hashed once per batch, then runs of several lengths by a rolling hash, all in numpy. For each
length the rule is the share of the document's characters that lie in runs found more than once; another
rule is the share in repeated lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.llm.frames import add_columns
from foldwise.llm.words import Words, covered, hash_words, mix

#: Greatest share of a document's characters in repeated runs of so many words. A long passage that a good
#: document says twice stays within them.
RUN_LIMITS = {5: 0.50, 7: 0.50, 10: 0.45}
#: Greatest share of characters in repeated lines, and greatest number of symbols per word.
LINE_LIMIT, SYMBOL_LIMIT = 0.30, 0.10
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item, whether its hash occurs twice or more in its group, and whether it is one of those but the first."""
    keys = mix(hashes ^ mix(groups.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def line_hashes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, first word) of every line that holds a word, hashed with all its bytes."""
    breaks = np.union1d(np.flatnonzero(words.data == 10) + 1, words.text_start)
    line = np.searchsorted(breaks, words.start, "right") - 1
    first = np.flatnonzero(np.diff(line, prepend=-1))
    low, number = breaks[line[first]], line[first]
    high = np.where(number + 1 < len(breaks), breaks[np.minimum(number + 1, len(breaks) - 1)], len(words.data))
    high = high - (words.data[high - 1] == 10)
    text = words.texts()[first]
    data = words.data.tobytes()
    hashes = np.fromiter((hash(data[a:b]) & (2**64 - 1) for a, b in zip(low.tolist(), high.tolist())), np.uint64, len(low))
    return text, hashes, first


def measure(column: pa.Array, run_lengths: list[int]) -> dict[str, np.ndarray]:
    """Counts of every text of a column and the shares of its characters in repeated runs and lines."""
    words, n = hash_words(column), len(column)
    text = words.texts()
    characters = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum((words.data & 0xC0) != 0x80, out=characters[1:])
    symbols = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(_SYMBOL[words.data], out=symbols[1:])
    size = characters[words.end] - characters[words.start]

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=sums[1:])
        return sums[words.first[1:]] - sums[words.first[:-1]]

    chars = total(size)
    share = np.maximum(chars, 1)
    line_text, hashes, line_first = line_hashes(words)
    _, later = repeated(line_text, hashes)
    line_size = np.add.reduceat(size, line_first) if len(line_first) else np.zeros(0)
    out = {"n_words": words.counts, "word_chars": chars, "n_symbols": np.diff(symbols[words.text_start]),
           "n_dup_lines": np.bincount(line_text[later], minlength=n),
           "line_share": np.bincount(line_text[later], line_size[later], minlength=n) / share}
    for length in {3, *run_lengths}:
        starts, runs = words.runs(length)
        twice, _ = repeated(text[starts], runs)
        inside = covered(starts[twice], starts[twice] + length, len(text))
        if length == 3:
            out["n_repeat_words"] = total(inside)
        out[f"run_share_{length}"] = total(inside * size) / share
    return out


def score_quality(docs: DataFrame, text: str = "text", run_limits: dict[int, float] | None = None,
                  line_limit: float = LINE_LIMIT, symbol_limit: float = SYMBOL_LIMIT) -> DataFrame:
    """``docs`` with counts, line_share, run_shares, base_failed and kept of every whole text.

    A text fails the base rules with fewer than 50 words, or with more than half of its words in repeated
    three-word runs; it is kept if it passes these and stays within the limits on repeated runs, repeated
    lines and symbols per word. Null and empty texts have counts of 0 and fail. Repeated rows each give a row.
    """
    limits = dict(sorted((run_limits or RUN_LIMITS).items()))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        found = measure(batch[text], list(limits))
        base_failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
        shares = np.stack([found[f"run_share_{length}"] for length in limits], 1)
        kept = (~base_failed & (shares <= np.array(list(limits.values()))).all(1) & (found["line_share"] <= line_limit)
                & (found["n_symbols"] <= symbol_limit * found["n_words"]))
        offsets = pa.array(np.arange(len(kept) + 1, dtype=np.int32) * len(limits))
        return [*(pa.array(found[name], pa.int64()) for name in COUNTS), pa.array(found["line_share"]),
                pa.ListArray.from_arrays(offsets, pa.array(shares.ravel())), pa.array(base_failed), pa.array(kept)]

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return add_columns(docs, text, f"{counts}, line_share double, run_shares array<double>, base_failed boolean, kept boolean", run)
