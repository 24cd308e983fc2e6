"""A document quality classifier: boosted trees on statistics of the text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.arrays import prefix_sums, row_chunks, span_hashes, text_buffer, word_hashes

TRAINING_ROWS = 40_000
# Character classes: 0 lower case and all non-ASCII, then upper case, digits, white space, and groups of punctuation.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c", b".,;:'\"-()", b"!?", b"|", b"#*$%&<>@^~_=+\\/[]{}`"]
_CLASS_OF = np.zeros(256, np.int64)
for _number, _members in enumerate(_CLASSES, 1):
    _CLASS_OF[list(_members)] = _number
FEATURES = ["log_words", "word_bytes", "upper", "digits", "space", "punctuation", "exclaims", "pipes", "symbols",
            "distinct_words", "repeated_neighbours", "distinct_triples", "line_words", "distinct_lines"]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, over the whole text; null and empty texts have zeros."""
    data, starts = text_buffer(column)
    out = np.zeros((len(column), len(FEATURES)), np.float32)
    width = len(_CLASSES) + 1
    for lo, hi in row_chunks(starts):
        at = starts[lo:hi + 1] - starts[lo]
        part = data[starts[lo]:starts[hi]]
        sizes = np.diff(at)
        counts = np.bincount(np.repeat(np.arange(hi - lo) * width, sizes) + _CLASS_OF[part],
                             minlength=(hi - lo) * width).reshape(-1, width)
        words, first = word_hashes(part, at)
        n_words = np.diff(first)
        breaks = np.flatnonzero(part == 10)
        cuts = np.union1d(np.append(breaks + 1, at[:-1]), at[-1:])
        lines = span_hashes(prefix_sums(part), cuts[:-1], cuts[1:]) if len(cuts) > 1 else np.zeros(0, np.uint64)
        first_line = np.searchsorted(cuts[:-1], at)
        triples = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)
        rows = out[lo:hi]
        rows[:, 0] = np.log1p(n_words)
        rows[:, 1] = (sizes - counts[:, 3]) / np.maximum(n_words, 1)
        rows[:, 2:9] = counts[:, 1:] / np.maximum(sizes, 1)[:, None]
        for i in range(hi - lo):
            a, b = first[i], first[i + 1]
            if b > a:
                own = words[a:b]
                rows[i, 9] = len(np.unique(own)) / (b - a)
                rows[i, 10] = np.count_nonzero(own[1:] == own[:-1]) / (b - a)
                rows[i, 11] = len(np.unique(triples[a:b - 2])) / (b - a - 2) if b - a > 2 else 1
                c, d = first_line[i], first_line[i + 1]
                rows[i, 12] = (b - a) / max(1, d - c)
                rows[i, 13] = len(np.unique(lines[c:d])) / max(1, d - c)
    return out


@dataclass
class BoostedTrees:
    """Trees of one depth as flat arrays: node i of a tree has children 2i + 1 and 2i + 2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; greater values go right
    value: np.ndarray  # trees x leaves
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
                      bins: int = 64, least_weight: float = 5.0) -> BoostedTrees:
    """Fit by histograms: each feature is cut at its quantiles once, and splits are chosen from sums per bin."""
    share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    start = float(np.log(share / (1 - share)))
    inner = (1 << depth) - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), start)
    if not len(y):
        return model
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)])
    total = np.full(len(y), start)
    for t in range(trees):
        guess = 1 / (1 + np.exp(-total))
        slope, curve = y - guess, guess * (1 - guess)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            place = (node - first) * bins
            sums = np.stack([[np.bincount(place + column, weight, count * bins).reshape(count, bins).cumsum(1)
                              for weight in (slope, curve)] for column in binned])
            left, whole = sums[:, :, :, :-1], sums[:, :, :, -1:]
            right = whole - left
            gain = np.square(left[:, 0]) / (left[:, 1] + 1) + np.square(right[:, 0]) / (right[:, 1] + 1)
            gain -= np.square(whole[:, 0]) / (whole[:, 1] + 1)
            gain[(left[:, 1] < least_weight) | (right[:, 1] < least_weight)] = 0
            best = gain.transpose(1, 0, 2).reshape(count, -1).argmax(1)
            feature, cut = np.divmod(best, bins - 1)
            split = gain[feature, np.arange(count), cut] > 1e-6
            model.feature[t, first:first + count] = feature
            model.threshold[t, first:first + count] = np.where(split, cuts[feature, cut], np.inf)
            own = node - first
            node = 2 * node + 1 + (split[own] & (binned[feature[own], np.arange(len(y))] > cut[own]))
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        model.value[t] = value
        total += value[leaf]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit on the statistics of at most ``training_rows`` labelled documents, picked by a hash of their id.

    Labels other than 0 and 1, and labels or documents without an id, are not
    used. Several labels of one document all count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"quality": batch.column("quality").cast(pa.int32()), "statistics": pa.array(
                [row.tobytes() for row in text_statistics(batch.column("text"))], pa.binary())})

    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows))
    # Bounded: a few bytes for each of at most training_rows labels.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(run, "quality int, statistics binary").limit(2 * training_rows).collect())
    x = np.frombuffer(b"".join(bytes(r["statistics"]) for r in rows), np.float32).reshape(-1, len(FEATURES))
    return fit_boosted_trees(x, np.array([r["quality"] for r in rows], float))


def with_quality_score(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1, where higher is better.

    Keeps all rows and columns, but replaces a ``quality_score`` that is already
    there. Null and empty texts are scored too, by their zero statistics.
    """
    from pyspark.sql.types import DoubleType, StructField, StructType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("quality_score", pa.array(model.scores(text_statistics(batch.column("text"))), pa.float64()))

    docs = docs.drop("quality_score")
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("quality_score", DoubleType())]))
