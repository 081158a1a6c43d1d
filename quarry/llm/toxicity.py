"""Toxicity by weak supervision: many weak voters, a model of how far to trust them, and a linear classifier.

1. Voters are lexicon terms and patterns. A term is a word of two letters or
   more, or the first four to eight letters of one, which catches inflected forms. Terms are found in a bounded
   sample of labelled texts: those that occur with toxic texts far more often
   than chance among so many terms allows.
2. A generative model takes each text's true class as hidden. An annotator's label is
   one more voter, whose reliability is given: otherwise the hidden classes drift to
   texts with many insults against all others. The model estimates by expectation maximisation how
   often each voter fires in either class, measures how far voters fire together beyond that,
   and gives correlated voters less weight. A voter that doesn't fire abstains, as most
   insults are missing from most toxic texts. The result is the probability that a text is toxic.
3. A logistic regression on the presence of terms and patterns learns these
   probabilities, and scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labelled import bounded_sample
from quarry.llm.text import map_texts

WORD = re.compile(r"[^\W\d_]{2,}")
#: How often annotators mark toxic texts as toxic, and clean ones.
MARKED = 0.95, 0.005
#: Shouting, insults masked by signs, and threats or insults aimed at the reader.
PATTERNS = [
    re.compile(r"\b[A-Z]{4,}(?:\W+[A-Z]{4,}){2,}"),
    re.compile(r"\b[a-zA-Z][*#@$%]{2,}[a-zA-Z]*\b"),
    re.compile(r"(?i)\b(?:shut up|kill yourself|go to hell|you are (?:a|an|so) \w+)"),
    re.compile(r"!{3,}"),
]


def terms_of(word: str) -> set[str]:
    """The word itself, and its beginnings marked by a hyphen."""
    return {word, *(word[:n] + "-" for n in range(4, 9) if len(word) >= n)}


@dataclass
class Voters:
    terms: list[str]

    def __post_init__(self) -> None:
        self.place = {t: k for k, t in enumerate(self.terms)}
        self.begins = {t[:4] for t in self.terms}

    def votes(self, text: bytes | None) -> np.ndarray:
        """Which terms and patterns a text holds."""
        plain = (text or b"").decode("utf-8", "replace")
        out = np.zeros(len(self.terms) + len(PATTERNS), np.float32)
        for word in set(WORD.findall(plain.lower())):
            if word[:4] in self.begins:
                for term in terms_of(word):
                    if term in self.place:
                        out[self.place[term]] = 1
        out[len(self.terms) :] = [p.search(plain) is not None for p in PATTERNS]
        return out


def found_terms(sample: DataFrame, chance: float = 0.01) -> list[str]:
    """Terms of ``sample`` (``text``, ``label``) that speak for label 1, the most telling first.

    A term tells if its share of texts with label 1 is so far above the sample's that
    less than one such term is expected by chance.
    """

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        found = [set().union(*map(terms_of, WORD.findall((t or b"").decode("utf-8", "replace").lower()))) for t in texts]
        return [pa.array([list(f) for f in found], pa.list_(pa.string()))]

    sizes = sample.agg(F.count("*"), F.sum("label")).first()
    if not sizes[0] or not sizes[1] or sizes[1] == sizes[0]:
        return []
    terms = map_texts(sample, compute, "terms array<string>", keep=["label"]).select("label", F.explode("terms").alias("term"))
    counts = terms.groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).filter("n >= 4").persist()
    n_terms, base = max(1, counts.count()), float(sizes[1] / sizes[0])
    share = F.col("toxic") / F.col("n")
    surprise = F.col("n") * (share * F.log(share / base) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0))
    telling = counts.filter((share > 0.5) & (surprise > float(np.log(n_terms / chance)))).orderBy(surprise.desc(), "term")
    found = [r["term"] for r in telling.collect()]
    counts.unpersist()
    return found


def separate(votes: np.ndarray, overlap: float = 0.9) -> np.ndarray:
    """The voters that aren't nearly contained in one that fires more often, such as a word in its own beginning."""
    size, kept = votes.sum(axis=0), []
    together = votes.T @ votes
    for k in np.argsort(-size, kind="stable").tolist():
        if size[k] and not any(together[k, j] > overlap * size[k] for j in kept):
            kept.append(k)
    return np.array(sorted(kept), int)


def hidden_class(votes: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """Probability of the toxic class for each row of ``votes``, whose annotators gave ``labels`` (1: toxic)."""

    def odds(share):
        return np.log(share / (1 - share))

    marked = np.where(labels == 1, np.log(MARKED[0] / MARKED[1]), np.log((1 - MARKED[0]) / (1 - MARKED[1])))
    known = odds(np.clip(labels.mean(), 0.01, 0.99)) + marked
    toxic, trust = 1 / (1 + np.exp(-known)), np.ones(votes.shape[1])
    for step in range(steps):
        fires = np.clip([(toxic @ votes + 0.1) / (toxic.sum() + 1), ((1 - toxic) @ votes + 0.1) / ((1 - toxic).sum() + 10)], 1e-5, 1 - 1e-5)
        if step == steps // 2:  # voters that fire together beyond what the class explains share their weight
            rest = votes - toxic[:, None] * fires[0] - (1 - toxic)[:, None] * fires[1]
            spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
            together = np.abs(rest.T @ rest / len(rest)) / np.outer(spread, spread)
            trust = 1 / np.maximum(1, np.where(together > 0.3, together, 0).sum(axis=1))
        toxic = 1 / (1 + np.exp(-np.clip(known + votes @ (trust * np.log(fires[0] / fires[1])), -30, 30)))
    return toxic


def logistic(rows: np.ndarray, target: np.ndarray, decay: float = 1e-4, steps: int = 30) -> np.ndarray:
    """Weights, the constant last, of a logistic regression on probabilities, by Newton steps."""
    rows = np.c_[rows, np.ones(len(rows))].astype(float)
    weights, penalty = np.zeros(rows.shape[1]), decay * len(rows) * np.r_[np.ones(rows.shape[1] - 1), 1e-6]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - target) + penalty * weights
        curve = (rows * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ rows + np.diag(penalty + 1e-6)
        move = np.linalg.solve(curve, slope)
        weights -= move
        if np.abs(move).max() < 1e-4:
            break
    return weights


def scored(
    df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_class: int = 4000, threshold: float = 0.5
) -> DataFrame:
    """``(id_col, score, predicted)`` for every row of ``df``: how likely the text is toxic, and whether that reaches ``threshold``.

    ``labels`` has ``id`` and ``label`` (1: toxic). At most ``per_class`` documents of each label
    serve to find the voters and fit both models; which ones is decided by a hash of the id, so ties don't
    matter. Null texts count as empty; if nothing can be learned, every score is 0. Repeated rows each get their score.
    Other columns don't matter, whatever their names.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = bounded_sample(rows, labels, per_class).select("id", "text", F.col("label").cast("int").alias("label")).persist()
    terms = found_terms(sample)
    voters = Voters(terms)

    def vote(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([np.packbits(voters.votes(t).astype(bool)).tobytes() for t in texts], pa.binary())]

    n = len(terms) + len(PATTERNS)
    weights = np.r_[np.zeros(n), -30.0]
    if terms:
        voted = sorted((r["id"], r["label"], r["votes"]) for r in map_texts(sample, vote, "votes binary", keep=["id", "label"]).collect())
        votes = np.array([np.unpackbits(np.frombuffer(v, np.uint8), count=n) for _, _, v in voted], np.float32)
        judges = np.r_[separate(votes[:, : len(terms)]), np.arange(len(terms), n)]
        weights = logistic(votes, hidden_class(votes[:, judges], np.array([label for _, label, _ in voted])))
    sample.unpersist()

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        margin = np.array([voters.votes(t) @ weights[:-1] for t in texts], float) + weights[-1]
        score = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return [pa.array(score), pa.array((score >= threshold).astype(np.int32))]

    return map_texts(rows, compute, "score double, predicted int", keep=["id"]).withColumnRenamed("id", id_col)
