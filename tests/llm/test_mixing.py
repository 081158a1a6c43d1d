"""Targets against a plain resharing loop; copies near their targets."""

import random

import pytest

from quarry.llm.mixing import mix, mixed_copies, source_targets


def plain_targets(sizes, share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    total, target, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        level = (total - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        open_ -= full
    return target


def table(spark, seed, n=900):
    rng = random.Random(seed)
    rows = [(i, " ".join("w" for _ in range(int(rng.paretovariate(1.1) * 20))), rng.choice(["hot"] * 6 + ["b", "Z", "é", None, "tiny"]))
            for i in range(n)]
    rows += [(n, None, "b"), (n + 1, "", "only empty"), (n + 2, "one", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("seed", [1, 2])
def test_targets_and_copies(spark, seed):
    df = table(spark, seed)
    got = mixed_copies(df).toPandas()
    source = {r.doc_id: r.source for r in df.collect()}
    got["source"] = got["doc_id"].map(source).map(lambda s: "￿" if s is None else s)
    sizes = got.groupby("source")["size"].sum().to_dict()
    targets = plain_targets({None if s == "￿" else s: v for s, v in sizes.items()})
    assert len(got) == df.count()
    assert (got["taken"] <= 2 * got["size"]).all() and (got["taken"] == got["copies"] * got["size"]).all()
    for name, rows in got.groupby("source"):
        target = targets[None if name == "￿" else name]
        assert rows["target"].iloc[0] == pytest.approx(target)
        assert rows["source_size"].iloc[0] == sizes[name]
        assert abs(rows["taken"].sum() - target) <= 0.02 * target + 20
    again = mixed_copies(df.repartition(5)).toPandas().sort_values("doc_id")
    assert again["taken"].tolist() == got.sort_values("doc_id")["taken"].tolist()


def test_targets_of_many_sources(spark):
    rng = random.Random(9)
    sizes = {f"s{i}": int(rng.paretovariate(0.7) * 10) for i in range(40)} | {None: 55}
    df = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == {s: pytest.approx(t) for s, t in plain_targets(sizes).items()}


def test_mix_repeats_rows(spark):
    df = table(spark, 3, 200)
    copies = {r.doc_id: r.copies for r in mixed_copies(df).collect()}
    rows = mix(df)
    assert rows.columns == df.columns
    counted = {r.doc_id: r["count"] for r in rows.groupBy("doc_id").count().collect()}
    assert counted == {k: v for k, v in copies.items() if v}


def test_empty_table(spark):
    assert mixed_copies(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_long_ids_beside_a_null_id(spark):
    rows = [(2**53 + i, "some words " * 5, "a", 1) for i in range(1, 8)] + [(None, "more words", "a", 2), (5, "w " * 300_000, "b", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = {r.doc_id: r.copies for r in mixed_copies(df).collect()}
    assert got.keys() == {r[0] for r in rows}
    mixed = mix(df)
    assert mixed.columns == df.columns and mixed.count() == sum(got.values())
