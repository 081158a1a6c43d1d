"""The audit of five filters against counting each order document by document."""

import random
import re
from itertools import permutations

from quarry.llm import filter_audit

DOCS = "doc_id long, text string, lang string, mask int"


def failures(rows):
    """The filters that each row fails, written out one by one."""
    out = []
    for i, text, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = "A" if len(words) < 100 else ""
        failed += "B" if 100 * len(set(words)) < 80 * len(words) else ""
        failed += "C" if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else ""
        failed += "D" if re.search("[#$%&*|]", text) else ""
        failed += "E" if i is not None and any(j is not None and j < i and (t or "") == text for j, t, _, _ in rows) else ""
        out.append(failed)
    return out


def counted(rows, labels):
    failed, out = failures(rows), {}
    for order in map("".join, permutations("ABCDE")):
        for step, letter in enumerate(order, 1):
            for (i, _, lang, _), f in zip(rows, failed, strict=True):
                gone = bool(set(order[: step - 1]) & set(f))
                good, toxic = labels.get(i, (0, 0))
                removed = letter in f and not gone
                row = out.setdefault((lang or "", order, step), [0] * 6)
                for k, v in enumerate([not gone and letter not in f, removed, letter in f and gone, f == letter, removed and good == 1, removed and toxic == 1]):
                    row[k] += v
    for (lang, order, step), row in out.items():
        row.append(sum(r[1] for (p, o, s), r in out.items() if p == lang and o[s - 1] == order[step - 1]))
    return out


def test_against_counting_each_document(spark):
    rng = random.Random(6)
    rows = []
    for i in range(60):
        words = [f"w{rng.randrange(rng.choice([60, 5000]))}é" for _ in range(rng.choice([0, 20, 99, 100, 150]))]
        text = rng.choice([" ", "\n", "\x0b\t", "  "]).join(words)
        rows.append((i, rng.choice([text, text.upper(), text + " #", " " + text + "\x1f\x85 "]), rng.choice(["en", "de", None]), 7))
    rows += [(100 + i, rows[rng.randrange(9)][1], "en", 7) for i in range(30)]
    rows += [(200, None, None, 7), (201, "", "fr", 7), (None, "", "en", 7), (None, rows[3][1], "en", 7), (202, "word " * 300_000, "en", 7), (5, *rows[5][1:])]
    marks = [(i, rng.randrange(2), rng.choice([0, 1, None])) for i in range(0, 130, 2)]
    labels = spark.createDataFrame(marks + marks[:5], "id long, good int, toxic int")
    found = filter_audit.audited(spark.createDataFrame(rows, DOCS), labels)
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = {(r.part, r.filter_order, r.step): [r[n] for n in names] for r in found.collect()}
    assert got == counted(rows, {i: (g, t) for i, g, t in marks})


def test_matrix_has_one_number_for_each_word(spark):
    rows = [(i, "en", f"shared word{i % 7} word{i % 7} own{i}") for i in range(50)]
    matrix = filter_audit.document_terms(spark.createDataFrame(rows, "id long, part string, text string").repartition(5)).collect()
    assert len(matrix) > 1
    assert len({t for shard in matrix for t in shard.terms}) == 1 + 7 + 50
    assert len(set.intersection(*(set(shard.terms) for shard in matrix))) >= 1


def test_no_documents(spark):
    assert filter_audit.audited(spark.createDataFrame([], DOCS), spark.createDataFrame([], "id long, good int, toxic int")).count() == 0
