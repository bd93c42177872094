"""The whole corpus pipeline: what each stage keeps, and that documents stay whole."""

import pytest

import corpus_pipeline
from ledgerline.llm.near_duplicates import near_duplicates


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stages(spark, request, folder):
    data = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{data}/documents.parquet")
    docs, kept = raw, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data)
        assert docs.columns[: len(raw.columns)] == raw.columns
        kept[name] = docs.select("doc_id").collect()
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    sizes = [len(v) for v in kept.values()]
    assert raw.count() > sizes[0] > sizes[1] >= sizes[2] and sizes[3] == sizes[4]
    whole = {tuple(r) for r in raw.collect()}
    assert all(tuple(r) in whole for r in docs.select(raw.columns).collect())
    left = docs.dropDuplicates(["doc_id"])
    assert near_duplicates(left).where("not first").count() == 0


def test_run(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001).collect()
    assert rows and all(r.shard for r in rows)
