"""Ranked search against scoring every document with plain whole numbers."""

import math
import random
import re
from collections import Counter

import numpy as np

from quarry.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id int, score string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def by_brute_force(docs, items, k=10):
    held = [(i, Counter(terms(t))) for i, t, *_ in docs]
    held = [(i, c) for i, c in held if c]
    n, total, df = len(held), sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in held:
            m = 100 - 75 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if score > 0 and i is not None:
                scores.append((-score, i))
        if scores:
            out[item] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def results(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.item_id, r["rank"])):
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert len(found[r.item_id]) == r["rank"]
    return found


def test_against_scoring_every_document(spark):
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(5000)] + ["Été", "ÉTÉ", "a-b", "x_y", "K", "k", "K"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.choice([1, 5, 40, 300]))), 1, "") for i in range(1500)]
    docs += [(2000 + i, docs[3][1], 1, "") for i in range(300)]  # many equal scores
    docs += [(3000, None, 1, ""), (3001, "", 1, ""), (3002, "?! -", 1, ""), (None, docs[3][1], 1, ""), (3003, "w1 " * 400_000, 1, ""), docs[7]]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(25)]
    items += [(30, docs[3][1]), (31, None), (32, ""), (33, "unheard"), (34, "w1 w1 W1 é"), items[0]]
    found = ranked_search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert results(found) == by_brute_force(docs, items)


def test_no_documents_and_no_queries(spark):
    docs, none = spark.createDataFrame([(1, "some text", 1, "")], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert ranked_search.search(docs, none).count() == 0
    assert ranked_search.search(docs.limit(0), spark.createDataFrame([(1, "text")], "item_id long, text string")).count() == 0


def test_subtrees_are_left_out():
    # Documents of ten unlike subjects: a query on one of them needn't look at the others.
    rng = np.random.default_rng(8)
    places = (np.arange(10) + 10 * (np.arange(2000) % 10)[:, None]).ravel()
    block = ranked_search.Documents(np.arange(2000), np.arange(0, 20001, 10), places, rng.integers(900, 1000, 20000), 100)
    best = []
    scored = block.search(np.arange(10), np.full(10, 50), best, 10)
    assert len(best) == 10 and all(i % 10 == 0 for _, i in best) and scored <= 500
