"""Shards fit their limit, hold every row once, and follow the bits of one directory."""

import random

from pyspark.sql import functions as F

from ledgerline.llm.sharding import assign_shards, document_shards, write_shards
from tests.llm.odd_rows import documents


def check(rows, limit):
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    for name, own in shards.items():
        total = sum(r.n_bytes for r in own)
        assert {r.shard_bytes for r in own} == {total}
        assert total <= limit or len(own) == 1
        assert not any(other != name and other.startswith(name) for other in shards)
    return shards


def test_shards_fit(spark):
    rng = random.Random(4)
    texts = [None, "", "é" * 700] + ["x" * rng.choice([1, 10, 100, 450, 990]) for _ in range(500)]
    docs = documents(spark, texts)
    rows = assign_shards(docs, limit=1000).collect()
    assert sorted(r.row.doc_id for r in rows) == list(range(len(texts)))
    shards = check(rows, 1000)
    assert sum(len((t or "").encode()) for t in texts) / 1000 < len(shards)
    again = assign_shards(docs.repartition(5), limit=1000).collect()
    assert {r.row.doc_id: r.shard for r in rows} == {r.row.doc_id: r.shard for r in again}
    assert {r.shard for r in assign_shards(docs, limit=1 << 30).collect()} == {"bits-"}
    assert assign_shards(docs.limit(0)).count() == 0


def test_equal_rows_are_dealt_to_several_shards(spark):
    one = documents(spark, ["same text"])
    copies = one.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(1000)))).drop("copy").repartition(3).union(documents(spark, ["other", None], start=7))
    rows = assign_shards(copies, limit=20).collect()
    shards = check(rows, 20)
    assert len(rows) == 1002
    assert len([n for n, own in shards.items() if own[0].row.text == "same text"]) == 500


def test_copies_of_a_large_document(spark):
    docs = documents(spark, ["x" * 50])
    rows = assign_shards(docs.union(docs).union(documents(spark, ["small"], start=3)), limit=20).collect()
    assert len(check(rows, 20)) == 3


def test_written_shards_read_back(spark, tmp_path):
    docs = documents(spark, [f"text {i}" * 9 for i in range(60)])
    assigned = assign_shards(docs, limit=700)
    write_shards(assigned, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(back.drop("shard").select(docs.columns).collect()) == sorted(docs.collect())
    assert back.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("n")).where("n > 700").count() == 0


def test_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = document_shards(spark, odd).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.select("doc_id").collect())
