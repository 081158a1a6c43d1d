"""Removed bytes against a plain version that looks up every window."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import suffix_dedup
from quarry.llm.suffix_dedup import repeated_starts, sorted_suffixes, without_repeats


def plain(texts, length):
    windows = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if windows[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def corpus():
    rng = random.Random(2)
    fresh = lambda n: "".join(rng.choice("abcdé ñ,\n") for _ in range(n))
    passage, other = fresh(260), fresh(230)
    texts = [None, "", "short", "a" * 199, "a" * 700, "ab" * 300, fresh(900)]
    texts += [fresh(rng.randrange(60, 300)) + passage + fresh(rng.randrange(60, 300)) for _ in range(8)]
    texts += [other + fresh(50) + other, passage[:199] + "|", texts[-1], texts[-2][:100] + "!" + texts[-2][101:]]
    return texts


def test_suffix_order_equals_plain_sort():
    rng = random.Random(4)
    for _ in range(300):
        strings = [bytes(rng.choices(b"abc", k=rng.randrange(12, 30))) for _ in range(rng.randrange(1, 5))]
        text, spans = b"".join(strings), []
        for s in strings:
            begin = spans[-1][2] if spans else 0
            spans.append((begin, len(s) - 10 + 1, begin + len(s)))
        wanted = [p for b, n, _ in spans for p in range(b, b + n)]
        got = [p for p in sorted_suffixes(text, spans, 10) if p in set(wanted)]
        assert sorted(got) == sorted(wanted)
        assert [text[p : p + 10] for p in got] == sorted(text[p : p + 10] for p in wanted)


def test_repeated_starts_count_copies_of_a_string():
    a, b = b"0123456789abc", b"x123456789abcdef"
    flags = repeated_starts([a, b], [4, 7], [1, 1], 10)
    assert [f.tolist() for f in flags] == [[False, True, True, True], [False, True, True, True, False, False, False]]
    assert repeated_starts([a], [4], [2], 10)[0].all()


@pytest.mark.parametrize("group_limit", [20_000, 2])
def test_removed_bytes_equal_brute_force(spark, group_limit):
    texts = corpus()
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, KEPT string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(df, group_limit=group_limit).collect()}
    expected = plain([(t or "").encode() for t in texts], 200)
    assert got == dict(enumerate(expected))


def test_runs_of_one_character(spark):
    texts = [a + c * n + b for n, c in ((200, "="), (300, "-")) for a, b in ("xy", "pq", ("some text ", " and more"), ("~", "!"), ("\n", "\n"), ("", ""))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(df).collect()}
    assert got == dict(enumerate(plain([t.encode() for t in texts], 200)))


@pytest.mark.parametrize("size", [200, 330])
def test_shared_passage_leaves_no_large_group(spark, monkeypatch, size):
    rng = random.Random(5)
    fresh = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = fresh(size)
    texts = [fresh(150) + passage + fresh(150) for _ in range(40)]
    compared, compare = [], suffix_dedup.repeated_ranges
    monkeypatch.setattr(suffix_dedup, "repeated_ranges", lambda strings, length: compared.append(strings) or compare(strings, length))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(df, group_limit=5).collect()}
    assert got == dict(enumerate(plain([t.encode() for t in texts], 200)))
    assert compared[0].groupBy("key").count().agg(F.max("count")).first()[0] <= 5


def test_readable_text_has_whole_characters(spark):
    passage = "".join(chr(0xE0 + i % 31) for i in range(110))  # two bytes each; ñ and ű end in the same byte
    df = spark.createDataFrame([(1, "ñ" + passage[:100] + "x"), (2, "ű" + passage[:100] + "y")], "doc_id long, text string")
    assert sorted(r.kept for r in without_repeats(df, readable=True).collect()) == ["x", "y"]


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(str(i) for i in range(100))
    df = spark.createDataFrame([(1, text), (1, text), (None, "x" * 150)], "doc_id long, text string")
    got = sorted((r.n_bytes, r.n_removed) for r in without_repeats(df).collect())
    assert got == [(150, 0), (len(text), len(text)), (len(text), len(text))]
    assert without_repeats(df.limit(0)).count() == 0
