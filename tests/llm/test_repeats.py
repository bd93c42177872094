"""Removed bytes against looking at every string of every made-up text."""

import hashlib
import random
from collections import Counter

import pytest

from ledgerline.llm.repeats import find_repeats, remove_repeats, repeated_passages
from tests.llm.odd_rows import documents


def brute(texts, length):
    """For each text, its length, removed runs, and the bytes left."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        edges = [i for i in range(len(d) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(d) else 0)]
        out.append((len(d), edges, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("length", [16, 40, 200])
def test_same_as_brute_force(spark, length):
    rng = random.Random(length)
    some = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [some(rng.randrange(length - 5, 3 * length)) for _ in range(12)] + [some(length)[:length], "z" * 3 * length]
    texts = [None, "", "a", "q" * (length - 1), "q" * length, "x" * (length + 1), "ab" * length]
    for _ in range(90):
        cut = rng.choice(passages)
        at = rng.randrange(len(cut) // 2)
        texts.append(some(rng.randrange(60)) + cut[at if rng.random() < 0.4 else 0 :] + some(rng.choice([0, 9, 300])) + rng.choice(passages)[: rng.randrange(3 * length)])
    texts += [texts[-1], some(5000)]
    docs = documents(spark, texts)
    rows = remove_repeats(docs, "text", ["doc_id", "row"], find_repeats(docs, "text", length)).collect()
    got = {r.row.doc_id: (r.n_bytes, r.spans, bytes(r.kept)) for r in rows}
    assert got == dict(enumerate(brute(texts, length)))


def test_empty_table(spark):
    docs = documents(spark, [])
    assert remove_repeats(docs, "text", ["doc_id"], find_repeats(docs, "text")).count() == 0


def test_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    rows = repeated_passages(spark, sf001).orderBy("doc_id").collect()
    for r, (size, edges, kept) in zip(rows, brute([d.text for d in docs], 200), strict=True):
        assert (r.n_bytes, r.n_spans, r.n_removed) == (size, len(edges) // 2, size - len(kept))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
