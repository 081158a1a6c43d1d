"""A quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

The machine adds a weight for each feature and, for each pair of features, the
inner product of their factor vectors. The sum over all pairs is half the squared
sum less the sum of squares in each factor, so scoring takes time linear in
the features.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labelled import bounded_sample
from quarry.llm.text import map_texts

WORD_BINS = 2048
EDGES = np.array([0.002, 0.01, 0.03, 0.08, 0.15, 0.3, 0.5, 0.75])
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SIGNS = b"#*$%&|<>{}[]\\/=+_~^@"
STATISTICS = 11
FEATURES = WORD_BINS + STATISTICS * (len(EDGES) + 1)


def share_of(text: bytes, chars: bytes) -> float:
    return (len(text) - len(text.translate(None, chars))) / len(text)


def features(text: bytes | None, stated: int | None) -> np.ndarray:
    """The features of one text; ``stated`` is the length that its metadata gives, or None.

    Each statistic, a share or a scaled number from 0 to 1, sets one of nine steps. Hashed words
    have length one together, however long the text is.
    """
    text = text or b""
    words = text.split()
    row = np.zeros(FEATURES, np.float32)
    shares = [0.0] * STATISTICS
    if words:
        hashed = np.fromiter(map(crc32, text.lower().split()), np.uint32, len(words))
        row[:WORD_BINS] = np.sqrt(np.bincount(hashed % WORD_BINS, minlength=WORD_BINS) / len(words))
        lines = text.split(b"\n")
        shares = [
            share_of(text, UPPER), share_of(text, DIGITS), share_of(text, SIGNS), share_of(text, b"!?"), share_of(text, b".,;:"),
            float((hashed[1:] == hashed[:-1]).mean()) if len(words) > 1 else 0.0,
            1 - len(np.unique(hashed)) / len(words), 1 - len(set(lines)) / len(lines),
            min(1.0, len(text) / len(words) / 20), min(1.0, np.log10(len(words)) / 5),
            0.0 if stated is None else min(1.0, np.log10(1 + max(0, stated)) / 6),
        ]
    step = np.searchsorted(EDGES, shares)
    row[WORD_BINS + np.arange(STATISTICS) * (len(EDGES) + 1) + step] = 1 / np.sqrt(STATISTICS)
    return row


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray  # features
    factors: np.ndarray  # features x factors

    def margins(self, rows: np.ndarray) -> np.ndarray:
        pairs = ((rows @ self.factors) ** 2 - rows**2 @ self.factors**2).sum(axis=1) / 2
        return self.bias + rows @ self.linear + pairs

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows), -30, 30)))


def trained(rows: np.ndarray, labels: np.ndarray, factors: int = 6, steps: int = 200, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by Adam on the logistic loss over all rows at once, with both classes weighing as much."""
    rng = np.random.default_rng(0)
    values = [np.zeros(1, np.float32), np.zeros(rows.shape[1], np.float32), rng.normal(0, 0.05, (rows.shape[1], factors)).astype(np.float32)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        return FactorisationMachine(float(np.where(labels.any(), 5.0, 0.0)), values[1], 0 * values[2])
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum())).astype(np.float32)
    squares = rows**2
    for t in range(1, steps + 1):
        model = FactorisationMachine(float(values[0][0]), values[1], values[2])
        off = ((model.scores(rows) - labels) * weight).astype(np.float32)
        summed = rows @ values[2]
        slopes = [
            np.array([off.sum()], np.float32), off @ rows + decay * values[1],
            rows.T @ (off[:, None] * summed) - values[2] * (off @ squares)[:, None] + decay * values[2],
        ]
        for v, m, s, g in zip(values, first, second, slopes, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.99**t)) + 1e-8)
    return FactorisationMachine(float(values[0][0]), values[1], values[2])


def scored(
    df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars", per_class: int = 2000,
    threshold: float = 0.7,
) -> DataFrame:
    """``(id_col, score, predicted)`` for every row of ``df``: how likely label 1 is, and whether that reaches ``threshold``.

    ``labels`` has ``id`` and ``label`` (0 or 1); the machine learns from at most
    ``per_class`` documents of each. Null texts count as empty and null lengths as
    unknown; every row gets a score.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(length_col).cast("long").alias("stated"))

    def packed(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([features(*parted(t)).astype(np.float16).tobytes() for t in texts], pa.binary())]

    joint = F.concat(F.coalesce(F.col("stated").cast("string"), F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")))
    rows = rows.select("id", joint.alias("text"))
    sample = map_texts(bounded_sample(rows, labels, per_class), packed, "row binary", keep=["id", "label"]).collect()
    sample.sort(key=lambda r: r["id"])
    table = np.array([np.frombuffer(r["row"], np.float16) for r in sample], np.float32).reshape(len(sample), FEATURES)
    shared = df.sparkSession.sparkContext.broadcast(trained(table, np.array([r["label"] for r in sample], np.float32)))

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        scores = [np.zeros(0)]
        for k in range(0, len(texts), 256):
            scores.append(shared.value.scores(np.array([features(*parted(t)) for t in texts[k : k + 256]])))
        score = np.concatenate(scores).astype(np.float64)
        return [pa.array(score), pa.array((score >= threshold).astype(np.int32))]

    return map_texts(rows, compute, "score double, predicted int", keep=["id"]).withColumnRenamed("id", id_col)


def parted(joint: bytes) -> tuple[bytes, int | None]:
    """Text and stated length from the two joined by a line break."""
    stated, _, text = joint.partition(b"\n")
    return text, int(stated) if stated else None
