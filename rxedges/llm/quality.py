"""Text quality scores from a generalised additive model with pairwise terms.

The log-odds of a good text are an intercept plus one lookup table per feature
and one two-way table per chosen pair of features. The tables are learned by
cyclic boosting: round after round each feature in turn fits one shallow tree to
the current residuals over its bins and adds a small part of it to its table;
then the pairs that explain most of what is left do the same over their bin grid.
Scoring is a sum of table cells, so every score can be read off the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxedges.llm.sampling import drawn
from rxedges.session import ship_code

FEATURES = ["log_bytes", "log_words", "word_bytes", "distinct_words", "top_word", "line_words", "distinct_lines",
            "upper", "digits", "stops", "marks", "symbols", "other_bytes"]


def text_features(text: str | None) -> list[float]:
    """The feature values of one whole text, in the order of FEATURES; all zero for null or blank texts."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = data.split(b"\n")
    size = len(data)
    byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, digits, stops = byte[65:91].sum(), byte[48:58].sum(), byte[[44, 46]].sum()
    marks = byte[[33, 34, 39, 40, 41, 45, 58, 59, 63]].sum()
    symbols = byte[33:127].sum() - byte[65:91].sum() - byte[97:123].sum() - digits - stops - marks
    n = len(words)
    return [np.log1p(size), np.log1p(n), size / n, len(counts) / n, max(counts.values()) / n, n / len(lines),
            len(set(lines)) / len(lines), upper / size, digits / size, stops / size, marks / size, symbols / size,
            byte[128:].sum() / size]


def with_features(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, features) for every input row; whole texts are read."""
    ship_code(docs.sparkSession)

    def work(batches):
        for batch in batches:
            rows = np.array([text_features(t.as_py()) for t in batch.column(1)], np.float32)
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES))
            lists = pa.ListArray.from_arrays(ends, pa.array(rows.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "features"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(work, "doc_id long, features array<float>"))


@dataclass
class AdditiveModel:
    """Bin edges and log-odds tables: one per feature, one grid per pair."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    grids: list[np.ndarray] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, k], "right") for k, e in enumerate(self.edges)], 1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(np.asarray(features, np.float64))
        odds = self.intercept + sum(t[bins[:, k]] for k, t in enumerate(self.tables))
        for (a, b), grid in zip(self.pairs, self.grids):
            odds = odds + grid[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-odds))


def _split(grad: np.ndarray, hess: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best cut of ordered bins."""
    g, h = np.cumsum(grad)[:-1], np.cumsum(hess)[:-1]
    if not len(g):
        return 0.0, 0
    total_g, total_h = grad.sum(), hess.sum()
    gain = g ** 2 / (h + ridge) + (total_g - g) ** 2 / (total_h - h + ridge) - total_g ** 2 / (total_h + ridge)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _tree(grad: np.ndarray, hess: np.ndarray, leaves: int, ridge: float) -> tuple[np.ndarray, float]:
    """A tree of at most ``leaves`` boxes over a table's bins: its value in each cell, and its gain."""
    boxes, gained = [tuple((0, n) for n in grad.shape)], 0.0
    while len(boxes) < leaves:
        best = (1e-9, None)
        for k, box in enumerate(boxes):
            own = tuple(slice(*side) for side in box)
            for axis in range(grad.ndim):
                rest = tuple(i for i in range(grad.ndim) if i != axis)
                gain, at = _split(grad[own].sum(rest), hess[own].sum(rest), ridge)
                if gain > best[0]:
                    best = (gain, (k, axis, box[axis][0] + at))
        if best[1] is None:
            break
        k, axis, at = best[1]
        box = boxes.pop(k)
        boxes += [tuple((box[i][0], at) if i == axis else s for i, s in enumerate(box)),
                  tuple((at, box[i][1]) if i == axis else s for i, s in enumerate(box))]
        gained += best[0]
    value = np.zeros(grad.shape)
    for box in boxes:
        own = tuple(slice(*side) for side in box)
        value[own] = grad[own].sum() / (hess[own].sum() + ridge)
    return value, gained


def fit(features: np.ndarray, good: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6,
        rate: float = 0.1, ridge: float = 5.0) -> AdditiveModel:
    """Learn the tables from feature rows and 0/1 labels."""
    features, good = np.asarray(features, np.float64), np.asarray(good, np.float64)
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(features[:, k], cuts)) for k in range(features.shape[1])])
    at = model.bins(features)
    size = [len(e) + 1 for e in model.edges]
    mean = np.clip(good.mean(), 0.01, 0.99)
    model.intercept = float(np.log(mean / (1 - mean)))
    odds = np.full(len(good), model.intercept)
    model.tables = [np.zeros(n) for n in size]

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return good - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            grad, hess = (np.bincount(at[:, k], x, size[k]) for x in residuals())
            step, _ = _tree(grad, hess, 4, ridge)
            table += rate * step
            odds += rate * step[at[:, k]]

    def grid(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        cell = at[:, a] * size[b] + at[:, b]
        return tuple(np.bincount(cell, x, size[a] * size[b]).reshape(size[a], size[b]) for x in residuals())

    every = [(a, b) for a in range(len(size)) for b in range(a + 1, len(size))]
    gains = [_tree(*grid(a, b), 4, ridge)[1] for a, b in every]
    model.pairs = [every[k] for k in np.argsort(gains)[::-1][:pairs]]
    model.grids = [np.zeros((size[a], size[b])) for a, b in model.pairs]
    for _ in range(rounds // 2):
        for (a, b), own in zip(model.pairs, model.grids):
            step, _ = _tree(*grid(a, b), 4, ridge)
            own += rate * step
            odds += rate * step[at[:, a], at[:, b]]
    return model


def train(featured: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on labelled documents: ``featured`` from ``with_features``, ``labels`` (doc_id, quality).

    About ``max_rows`` labelled rows are used, chosen by a hash of doc_id, which
    bounds what reaches the driver. Null labels are left out; if none remain, the model
    gives every text a score of 0.5.
    """
    known = labels.where("quality is not null").select("doc_id", "quality")
    some = known.where(drawn("doc_id", max_rows / max(1, known.count())))
    rows = featured.join(some, "doc_id").select("features", "quality").collect()
    if not rows:
        return AdditiveModel([np.zeros(0)] * len(FEATURES), tables=[np.zeros(1)] * len(FEATURES))
    return fit(np.array([r["features"] for r in rows]), np.array([r["quality"] for r in rows]))


def score(featured: DataFrame, model: AdditiveModel) -> DataFrame:
    """Rows (doc_id, score) for every row of ``featured``; score in 0 to 1, higher for better texts."""
    ship_code(featured.sparkSession)

    def work(batches):
        for batch in batches:
            values = np.asarray(batch.column(1).flatten()).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(values))], ["doc_id", "score"])

    return featured.select("doc_id", "features").mapInArrow(work, "doc_id long, score double")
