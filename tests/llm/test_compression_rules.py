"""Counts against plain versions, and the verdict on prose, repetition and noise."""

import base64
import random
import re
from collections import Counter

import zstandard

from quarry.llm.compression_rules import Bands, in_bands, quality_rules, repeated_words


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(covered)


def prose(rng, n):
    parts = ["ka", "lo", "mi", "ten", "sur", "ve", "dra", "pol", "ing", "er", "st", "ou"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


def test_counts_and_verdicts(spark):
    rng = random.Random(3)
    noise = " ".join(base64.b64encode(rng.randbytes(6)).decode() for _ in range(900))
    texts = {
        "prose": prose(rng, 400), "short": prose(rng, 49), "repeated": "buy this now " * 80,
        "same lines": "\n".join([prose(rng, 6)] * 3 + [prose(rng, 200), " ", " "]), "null": None, "empty": "",
        "odd": "é è #1 <b> a\x0bb\x0cc\rd\n\n|", "noise": noise,
        "long": prose(rng, 60_000), "half repeated": prose(rng, 3000) + " " + " ".join(f"again{i % 97}" for i in range(3000)),
    }
    df = spark.createDataFrame([(k, v, "clash") for k, v in texts.items()], "doc_id string, text string, KEPT string")
    got = {r.doc_id: r for r in quality_rules(df, keep=["doc_id", "KEPT"]).collect()}
    for name, text in texts.items():
        r = got[name]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), name
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert {k for k, r in got.items() if r.kept} == {"prose", "same lines", "long"}


def test_noise_at_the_end_is_judged():
    rng = random.Random(6)
    good = prose(rng, 2000).encode()
    noise = base64.b64encode(rng.randbytes(4096))  # made up for the test
    pack = zstandard.ZstdCompressor(level=3)
    assert in_bands(good[:8191], Bands(), pack)[0]
    kept, ratio, _, lowest = in_bands(good[:4096] + noise[:4095], Bands(), pack)
    assert ratio > 1.4 and lowest < 1.35 and not kept


def test_repeated_words_renumbers_large_vocabularies():
    words = [str(i).encode() for i in range(3_000_000)] + [b"0", b"1", b"2", b"9"]
    assert repeated_words(words) == 6


def test_empty_table(spark):
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
