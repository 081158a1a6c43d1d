"""Language identification with string kernels.

The kernel of two texts counts the character grams of one to three bytes that
both hold, whatever their number (a blended spectrum of presences), and is
normalised by their lengths in that space. A bounded set of training texts
serves as landmarks (the Nyström method): a text is described by its kernel
values with them, and one ridge regression for each language against the rest gives
its scores. Both steps are matrix products over batches of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.labelled import bounded_sample
from quarry.llm.text import map_texts

BINS = 1 << 13
NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
TO_SPACE = bytes.maketrans(NOT_LETTERS, b" " * len(NOT_LETTERS))
PIECE = 1 << 20
UNKNOWN = "und"


def grams(text: bytes | None) -> np.ndarray:
    """Which of the hashed grams a text holds. Letters are lowered, ASCII signs and digits count as spaces."""
    held = np.zeros(BINS, bool)
    data = (text or b"").decode("utf-8", "replace").lower().encode().translate(TO_SPACE)
    for k in range(0, len(data), PIECE):
        code = np.frombuffer(data[k : k + PIECE + 2], np.uint8).astype(np.uint32)
        gram = code
        for n in (1, 2, 3):
            held[(gram + np.uint32(n << 28)) * np.uint32(0x9E3779B1) >> np.uint32(19)] = True
            gram = gram[:-1] << np.uint32(8) | code[n:]
    return held


def unit_rows(held: np.ndarray) -> np.ndarray:
    rows = held.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # grams x landmarks
    weights: np.ndarray  # landmarks x languages

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """About 1 for a text's own language and -1 for others."""
        rows = [np.zeros((0, len(self.languages)))]
        for k in range(0, len(texts), 256):
            rows.append(unit_rows(np.array([grams(t) for t in texts[k : k + 256]])) @ self.landmarks @ self.weights)
        return np.concatenate(rows)


def fit(docs: DataFrame, labels: DataFrame, per_language: int = 500, landmarks: int = 256, ridge: float = 1e-4) -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language; ``landmarks`` of them, spread over the languages, are kept.

    ``docs`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label``. Only gram bits come to the driver, 1 KB a text.
    """

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([np.packbits(grams(t)).tobytes() for t in texts], pa.binary())]

    found = map_texts(bounded_sample(docs, labels, per_language), compute, "bits binary", keep=["id", "label", "place"])
    rows = sorted(found.collect(), key=lambda r: (r["place"], r["label"], r["id"]))
    languages = sorted({r["label"] for r in rows})
    held = np.array([np.unpackbits(np.frombuffer(r["bits"], np.uint8)) for r in rows], bool).reshape(len(rows), BINS)
    every = unit_rows(held)
    kept = every[:landmarks]
    target = np.array([[1.0 if r["label"] == name else -1.0 for name in languages] for r in rows]).reshape(len(rows), len(languages))
    with_all = (every @ kept.T).astype(np.float64)
    within = (kept @ kept.T).astype(np.float64)
    balance = np.array([1 / max(1, sum(r["label"] == q["label"] for q in rows)) for r in rows])[:, None] if len(languages) else np.ones((0, 1))
    system = with_all.T @ (with_all * balance) + ridge * within + 1e-8 * np.eye(len(kept))
    weights = np.linalg.solve(system, with_all.T @ (target * balance))
    return LanguageModel(languages, kept.T.copy(), weights.astype(np.float32))


def predict(df: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns with ``lang_pred`` and ``score`` from 0 to 1 for every row.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text if nothing was learned.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        model = shared.value
        known = [bool(model.languages and t and any(map(str.isalpha, t.decode("utf-8", "replace")))) for t in texts]
        scores = model.scores(texts) if any(known) else np.zeros((len(texts), 1))
        best = scores.argmax(axis=1) if len(texts) else []
        names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        score = [min(1.0, max(0.0, (float(s[b]) + 1) / 2)) if k else 0.0 for s, b, k in zip(scores, best, known, strict=True)]
        return [pa.array(names, pa.string()), pa.array(score, pa.float64())]

    return map_texts(df, compute, "lang_pred string, score double", text_col, keep)


def identified(df: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """``(id_col, lang_pred, score)`` for every row; the model learns from rows that ``learn`` selects and that have a label."""
    rows = df.filter(learn & F.col(text_col).isNotNull())
    docs = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    return predict(df, fit(docs, labels), text_col, keep=[id_col])
