"""Rankings against scoring every made-up document for every query."""

import math
import random
import re

import numpy as np
import pytest

from ledgerline.llm import ranked_search as module
from ledgerline.llm.ranked_search import benchmark_ranking, rank_documents
from tests.llm.odd_rows import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def plain(docs, queries, depth=50):
    """Ranks of (query, document, score) by scoring all pairs; ``docs`` and ``queries`` are pairs of id and text."""
    terms = [(i, WORD.findall((t or "").translate(FOLD))) for i, t in docs]
    n_docs, n_terms = sum(bool(w) for _, w in terms), sum(len(w) for _, w in terms)
    df = {}
    for _, words in terms:
        for w in set(words):
            df[w] = df.get(w, 0) + 1
    asked = {}
    for i, t in queries:
        asked.setdefault(i, set()).update(WORD.findall((t or "").translate(FOLD)))
    out = []
    for item, wanted in asked.items():
        scored = []
        for doc, words in terms:
            m = 50 + 50 * len(words) * n_docs // max(1, n_terms)
            score = 0
            for w in wanted & set(words):
                tf = words.count(w)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * tf // (1000 * tf + 20 * m))
            if score:
                scored.append((-score, math.inf if doc is None else doc))
        out += [(item, k + 1, None if d == math.inf else d, -s) for k, (s, d) in enumerate(sorted(scored)[:depth])]
    return sorted(out, key=str)


def made_up(rng):
    words = [f"w{k}" for k in range(80)] + ["Ärger", "ärger", "ÄRGER", "A1", "don't", "x_y", "10.5", "日本"]
    texts = [None, "", " .,- "] + [" ".join(rng.choices(words, k=rng.choice([1, 5, 30, 200]))) for _ in range(150)]
    return texts + [texts[5]] * 70 + [texts[6].upper(), texts[6], texts[6] + " unknown"]


@pytest.mark.parametrize("most_words, cells", [(200_000, 1 << 23), (10, 200)])
def test_same_as_all_pairs(spark, monkeypatch, most_words, cells):
    monkeypatch.setattr(module, "CELLS", cells)
    rng = random.Random(2)
    texts = made_up(rng)
    queries = [(k, " ".join(rng.choices(texts[3:150], k=1)[0].split()[:9])) for k in range(12)]
    queries += [(3, "w1 W1 ärger"), (20, None), (21, "nothing known"), (None, "a1 日本")]
    got = rank_documents(documents(spark, texts).repartition(7), spark.createDataFrame(queries, "item_id long, text string"), most_words=most_words)
    assert sorted(map(tuple, got.collect()), key=str) == plain(list(enumerate(texts)), queries)


def test_repeated_and_missing_ids(spark):
    docs = [(None, "red fox"), (4, "red fox"), (4, "red fox"), (1, "fox red"), (2, "blue"), (None, "red fox")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame([("a", "Red")], "item_id string, text string")
    for depth in (2, 50):
        assert sorted(map(tuple, rank_documents(table, asked, depth=depth).collect()), key=str) == plain(docs, [("a", "Red")], depth)
    assert rank_documents(table.limit(0), asked).count() == rank_documents(table, asked.limit(0)).count() == 0


def test_long_text(spark):
    """A text of several slices counts whole."""
    docs = [(1, "aa bb " * 900_000 + "cc"), (2, "cc dd"), (3, "x" * 3_000_000 + " cc")]
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, "cc aa")], "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, [(1, "cc aa")])


def test_table(spark, sf001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(i, "text").collect()]
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = benchmark_ranking(spark, sf001).collect()
    assert sorted(map(tuple, got), key=str) == plain(docs, items)
    assert np.unique([r["rank"] for r in got]).tolist() == list(range(1, 51))
