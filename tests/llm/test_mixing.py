"""Mixes against targets worked out step by step."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.mixing import copies, mix_sources, plan_mix, source_mix
from tests.llm.odd_rows import documents


def targets(sizes, weights=(3, 1, 2), total=1.5, most=2.0):
    """Share by weight, stop at the limit, share the excess again, until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, open_, left = {}, set(names), total * sum(sizes.values())
    while open_:
        share = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if share * weight[s] > most * sizes[s]}
        if not above:
            return out | {s: share * weight[s] for s in open_}
        out |= {s: most * sizes[s] for s in above}
        left -= sum(out[s] for s in above)
        open_ -= above
    return out


def check(rows):
    sizes, taken, of = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        of.setdefault(r.source, []).append(r)
        assert 0 <= r.taken <= 2 * r.size
    want = targets(sizes)
    for s, own in of.items():
        assert {r.source_size for r in own} == {sizes[s]}
        assert own[0].target == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= max(r.size for r in own)


def test_targets_are_met(spark):
    rng = random.Random(2)
    n = 900
    sources = [rng.choice(["big"] * 9 + ["é", "Z", "a", None, "tiny"]) for _ in range(n)]
    texts = [None if i % 50 == 0 else "" if i % 51 == 0 else "w\t" * (1 if s == "tiny" else rng.randrange(1, 90)) for i, s in enumerate(sources)]
    docs = documents(spark, texts, source=sources)
    docs = docs.unionByName(docs.where("doc_id < 20"))
    features, plan = plan_mix(docs)
    first = mix_sources(docs)
    assert first.columns == docs.columns
    assert sorted(map(str, first.collect())) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    assert features.count() == docs.count()
    joined = features.alias("f").join(plan.alias("p"), F.col("f.source").eqNullSafe(F.col("p.source")))
    rows = joined.select("f.source", "size", "source_size", "target", (copies(F.col("key")) * F.col("size")).alias("taken")).collect()
    check(rows)
    assert sum(r.taken for r in rows) == sum(len((r.text or "").split()) for r in first.collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_columns_may_have_other_names(spark):
    docs = documents(spark, [f"some words {i}" for i in range(40)], source=["a", None] * 20)
    renamed = docs.withColumnsRenamed({"text": "body", "source": "site", "doc_id": "key"})
    mixed = mix_sources(renamed, text="body", source="site", identity=("key",))
    assert sorted(r.key for r in mixed.collect()) == sorted(r.doc_id for r in mix_sources(docs).collect())


def test_better_documents_are_taken_more_often(spark):
    texts = ["plain words only here"] * 600 + ["#$%& *** <<>> |||"] * 600
    rows = mix_sources(documents(spark, texts), total=0.5).collect()
    clean = sum(r.doc_id < 600 for r in rows)
    assert 500 < len(rows) < 700 and clean > 0.7 * len(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_table(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = source_mix(spark, data).collect()
    check(rows)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    assert all(r.size == len((texts[r.doc_id] or "").encode().split()) for r in rows)
    assert sorted(rows) == sorted(source_mix(spark, data).collect()) if folder == "sf001" else True
