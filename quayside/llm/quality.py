"""Text quality by naive Bayes support vectors over byte n-grams.

Every text is a set of indicators: its byte pairs, its (hashed) byte triples, and
whether a word occurs three times in a row. Indicators are scaled by the log-count
ratio of the two classes, and a linear hinge-loss model is fitted on the scaled,
length-normalised sets by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrow_text import CHUNK_BYTES, byte_values
from quayside.llm.labelled import in_held_out_fold, training_rows

PAIRS = TRIPLES = 1 << 16
REPEATED_WORD = PAIRS + TRIPLES
SIZE = REPEATED_WORD + 1


@dataclass
class QualityModel:
    """``ratio``: log-count ratios; ``weight``: one per indicator, then the bias;
    ``slope`` and ``shift`` turn a margin into a probability."""

    ratio: np.ndarray
    weight: np.ndarray
    slope: float
    shift: float

    def margins(self, sets: list[np.ndarray]) -> np.ndarray:
        norms = np.array([np.linalg.norm(self.ratio[s]) or 1.0 for s in sets])
        return np.array([self.ratio[s] @ self.weight[s] for s in sets]) / norms + self.weight[-1]

    def scores(self, sets: list[np.ndarray]) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(sets) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def indicators(text: bytes) -> np.ndarray:
    """The distinct indicators of a whole text, ascending."""
    seen = np.zeros(SIZE, bool)
    for start in range(0, max(len(text) - 1, 0), CHUNK_BYTES):
        x = np.frombuffer(text, np.uint8)[start : start + CHUNK_BYTES + 2].astype(np.uint32)
        pairs = x[:-1] << 8 | x[1:]
        seen[pairs] = True
        triples = (pairs[:-1] << 8 | x[2:]) * np.uint32(2654435761)  # a multiplicative hash, kept to its high bits
        seen[PAIRS + (triples >> 16)] = True
    words = text.split()
    seen[REPEATED_WORD] = b"\1\1" in bytes(map(eq, words, words[1:]))
    return np.flatnonzero(seen).astype(np.int32)


def fit(sets: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 10, seed: int = 7) -> QualityModel:
    """Fit the model; a fifth of the rows sets the probability scale instead."""
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: the share of label 1, or one half
        share = float(labels.mean()) if len(labels) else 0.5
        return QualityModel(np.zeros(SIZE), np.zeros(SIZE + 1), 0.0, 6.0 * (2 * share - 1))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sets))
    fitted, scale = order[len(order) // 5 :], order[: len(order) // 5]
    counts = np.ones((2, SIZE))
    for i in fitted:
        counts[labels[i], sets[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = {}
    for i in fitted:
        row = ratio[sets[i]]
        rows[i] = row / (np.linalg.norm(row) or 1.0)
    sign, dual, weight = labels * 2.0 - 1, np.zeros(len(sets)), np.zeros(SIZE + 1)
    for _ in range(epochs):
        for i in rng.permutation(fitted):
            gap = sign[i] * (weight[sets[i]] @ rows[i] + weight[-1]) - 1
            new = min(max(dual[i] - gap / 2, 0.0), cost)  # each row, with the bias, has squared length 2
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weight[sets[i]] += step * rows[i]
                weight[-1] += step
                dual[i] = new
    model = QualityModel(ratio, weight, 1.0, 0.0)
    rest = [sets[i] for i in scale] or sets
    model.slope, model.shift = _probability_scale(model.margins(rest), labels[scale] if len(scale) else labels)
    return model


def _probability_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton steps on smoothed targets."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x, theta = np.stack([margins, np.ones(len(margins))], 1), np.zeros(2)
    for _ in range(30):
        p = _sigmoid(x @ theta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta -= np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * theta)
    return max(float(theta[0]), 0.0), float(theta[1])


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> QualityModel:
    """Fit on a sample of at most ``max_rows`` rows labelled in ``labels.quality``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([indicators(t) for t in byte_values(batch.column("text"))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([sets, batch.column("label").cast(pa.int32())], ["found", "label"])

    rows = training_rows(docs, labels, "quality", max_rows).mapInArrow(extract, "found array<int>, label int").toArrow()
    sets = [np.array(s.values) for s in rows.column("found")]
    return fit(sets, np.array(rows.column("label"), np.int64))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every row.

    Scores depend on the text alone. Null and empty texts get the score of a text
    without indicators. Repeated rows are scored alike, other columns are ignored, and
    an empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores([indicators(t)])[0] for t in byte_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select(
        "doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
