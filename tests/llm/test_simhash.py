"""Fingerprints, links and groups against plain versions that compare every pair."""

import random

import numpy as np
import pytest
import xxhash

from quarry.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, ids, radius=3):
    label = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return [min(ids[k] for k in range(len(ids)) if label[k] == label[i]) for i in range(len(ids))]


def test_fingerprint_counts_every_shingle():
    rng = random.Random(5)
    for n in (0, 1, 2, 3, 4, 50):
        text = " \t\n".join(rng.choice(["One", "two", "É", "x y"]) for _ in range(n))
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)
    long = " ".join(str(rng.randrange(100)) for _ in range(140_000))  # more than one piece
    assert simhash.fingerprint(long.encode()) == plain_fingerprint(long)


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_close_pairs_equal_brute_force(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 12, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (60, 3), dtype=np.uint64), axis=1)
    prints = base[rng.integers(0, 12, 60)] ^ flips
    sizes = np.array([31, 20, 9])
    found = {(int(a), int(b)) for x, y in simhash.close_pairs(prints, sizes, radius, block=16) for a, b in zip(x, y)}
    group = np.repeat([0, 1, 2], sizes)
    expected = {
        (i, j) for i in range(60) for j in range(i + 1, 60)
        if group[i] == group[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= radius
    }
    assert found == expected


@pytest.mark.parametrize("group_limit", [20_000, 3])
def test_groups_equal_all_pairs(spark, group_limit):
    rng = random.Random(1)
    texts = [None, "", " ", "one", "One", "two words"]
    for _ in range(12):
        words = [str(rng.randrange(10**6)) for _ in range(150)]
        for _ in range(rng.randrange(1, 6)):
            texts.append(" ".join(words))
            words[rng.randrange(150)] = "changed"
    rows = [(7 * i % 101, t, "clash", i) for i, t in enumerate(texts)] + [(0, None, "clash", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, node int")
    got = sorted(tuple(r) for r in simhash.near_duplicates(df, group_limit=group_limit).collect())
    prints = [plain_fingerprint(r[1]) for r in rows]
    roots = plain_components(prints, [r[0] for r in rows])
    assert got == sorted((r[0], f"{p:016x}", c) for r, p, c in zip(rows, prints, roots))
    kept = simhash.one_per_group(df)
    assert kept.columns == df.columns
    assert sorted({r.doc_id for r in kept.collect()}) == sorted(set(roots))


def test_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    df = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (None, "only without an id here")], schema)
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert got == {(None, 5), (5, 5), (None, None)}
