"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin, and the model is a lookup table per feature and
per chosen pair of features. The tables are learned by boosting shallow trees on one
feature at a time, in turn, so that correlated features share the credit. A score is the
logistic function of the sum of the looked-up values.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.words import LINES, Words, repeated, sums, with_text_columns

FEATURES = ("words", "word_length", "capitals", "digits", "punctuation", "symbols", "exclamations", "non_ascii", "line_length",
            "repeated_lines", "repeated_triples", "distinct_words", "words_without_letters", "words_ending_in_symbols")

#: Labelled rows used for training at most, chosen by a hash of their ID.
TRAINING_ROWS = 20_000


def _bytes(chars: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(chars.encode())] = True
    return out


_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes("0123456789")
_PUNCTUATION = _bytes(".,;:?'\"()-")
_SYMBOLS = _bytes("#*$%&|<>=+@^~_{}[]\\/`")
_LETTERS = _CAPITALS | _bytes("abcdefghijklmnopqrstuvwxyz")
_LETTERS[128:] = True


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text; shares are of bytes, words or lines. A text without words has zeros."""
    words, lines = Words(texts), Words(texts, LINES)
    raw, n = words.raw, np.maximum(words.count, 1)
    inside = np.concatenate(([0], np.cumsum(_LETTERS[raw])))
    hashes = words.hashes()
    triples, first = words.shingles(3, hashes)
    length = np.maximum(words.text_end - words.text_start, 1)
    n_lines = np.maximum(lines.count, 1)
    share = [words.per_text(kind[raw]) / length for kind in (_CAPITALS, _DIGITS, _PUNCTUATION, _SYMBOLS, _bytes("!"))]
    high = words.per_text(raw >= 128) / length
    return np.column_stack([
        np.log1p(words.count), sums(words.end - words.start, words.first) / n, *share, high, np.log1p(length / n_lines),
        sums(repeated(lines.hashes(), lines.first, True), lines.first) / n_lines,
        sums(repeated(triples, first, False), first) / np.maximum(np.diff(first), 1),
        1 - sums(repeated(hashes, words.first, True), words.first) / n,
        sums(inside[words.end] == inside[words.start], words.first) / n,
        sums((_SYMBOLS | _bytes("!"))[raw[words.end - 1]], words.first) / n,
    ]).astype(np.float32)


def _split(g: np.ndarray, h: np.ndarray, depth: int, smoothing: float = 5.0) -> np.ndarray:
    """Newton steps of the best tree over ordered bins, given gradients and curvatures per bin."""
    def leaf():
        return np.full(len(g), g.sum() / (h.sum() + smoothing))
    if depth == 0 or len(g) < 2:
        return leaf()
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = gl**2 / (hl + smoothing) + (g.sum() - gl)**2 / (h.sum() - hl + smoothing)
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= g.sum()**2 / (h.sum() + smoothing) + 1e-12:
        return leaf()
    return np.concatenate((_split(g[:cut], h[:cut], depth - 1, smoothing), _split(g[cut:], h[cut:], depth - 1, smoothing)))


def _quadrants(g: np.ndarray, h: np.ndarray, smoothing: float = 5.0) -> tuple[float, np.ndarray]:
    """The best tree with one cut on each of two features: its gain, and the step per cell."""
    def parts(x):
        c = np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0)))[1:-1, 1:-1]
        rows, columns = x.sum(1).cumsum()[:-1, None], x.sum(0).cumsum()[None, :-1]
        return np.stack([c, rows - c, columns - c, x.sum() - rows - columns + c])
    steps = parts(g) / (parts(h) + smoothing)
    gain = (steps * parts(g)).sum(0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = steps[:, i, j]
    return float(gain[i, j]), out


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; small enough to send along with each task."""

    cuts: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    coarse: int = 4

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, x[:, k], side="right") for k, c in enumerate(self.cuts)])

    def raw(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i] // self.coarse, bins[:, j] // self.coarse]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.raw(self.bins(x))))


def fit(x: np.ndarray, y: np.ndarray, n_bins: int = 32, turns: int = 150, rate: float = 0.1, n_pairs: int = 8) -> AdditiveModel:
    """Fit the tables by cyclic boosting, first those of features, then those of the most useful pairs."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) for c in x.T] if len(x) else [np.zeros(0)] * x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(n_bins) for _ in cuts])
    bins, total, side = model.bins(x), np.full(len(y), model.intercept), n_bins // model.coarse

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(turns):
        for k, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _split(np.bincount(bins[:, k], g, n_bins), np.bincount(bins[:, k], h, n_bins), 2)
            table += step
            total += step[bins[:, k]]

    def grid(i, j):
        g, h = slopes()
        cell = bins[:, i] // model.coarse * side + bins[:, j] // model.coarse
        return cell, _quadrants(*(np.bincount(cell, v, side * side).reshape(side, side) for v in (g, h)))

    gains = {(i, j): grid(i, j)[1][0] for i, j in combinations(range(len(cuts)), 2)}
    model.pairs = {p: np.zeros((side, side)) for p in sorted(gains, key=gains.get)[-n_pairs:]}
    for _ in range(turns // 3):
        for (i, j), table in model.pairs.items():
            cell, (_, step) = grid(i, j)
            table += rate * step
            total += rate * step.reshape(-1)[cell]
    return model


def training_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """``(label, text)`` of at most ``rows`` labelled documents, chosen by a hash of the ID.

    The IDs are broadcast, which the row limit bounds, so the documents aren't shuffled.
    """
    chosen = (labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")


def train_quality_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> AdditiveModel:
    """Learn from ``labels.quality`` and the texts of the labelled documents that are ``usable``."""
    rows = training_sample(docs, labels, "quality", F.lit(True) if usable is None else usable)
    found = with_text_columns(rows, "features array<float>", lambda: lambda t: {"features": list(text_features(t))}).toPandas()
    # Sorted, so that the fit doesn't depend on the order in which rows arrive.
    x = np.array(found["features"].tolist(), dtype=np.float32).reshape(-1, len(FEATURES))
    order = np.lexsort(np.column_stack([x, found["label"]]).T) if len(x) else np.zeros(0, int)
    return fit(x[order], found["label"].to_numpy(float)[order])


def _scorer(model: AdditiveModel):
    return lambda texts: {"score": model.score(text_features(texts)).astype(float)}


def score_quality(docs: DataFrame, model: AdditiveModel, keep_text: bool = False) -> DataFrame:
    """``docs`` with ``score``: how likely the whole text is of good quality, 0 to 1. Null counts as empty."""
    return with_text_columns(docs, "score double", partial(_scorer, model), keep_text=keep_text)


def held_out(remainder: int = 1, parts: int = 3) -> Column:
    """Whether a document is kept from training, by a checksum of its ID."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that hasn't seen the labels of the held-out third."""
    model = train_quality_model(docs, labels, ~held_out())
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without those whose quality score is below ``least``."""
    scored = score_quality(docs.withColumn("own score", F.col("score")) if "score" in docs.columns else docs,
                           train_quality_model(docs, labels), keep_text=True).where(F.col("score") >= least)
    return scored.select(*[F.col("own score").alias(c) if c == "score" else c for c in docs.columns])
