"""Secret scans against plain searches of every text; all credentials here are made up for the test."""

import hashlib
import random

import pytest

from ledgerline.llm.secrets import BASE, FORMATS, find_secrets, secret_spans, trigram_query
from tests.llm.odd_rows import documents


def brute(text, rules):
    found = []
    for k, rule in enumerate(rules):
        for m in rule.compiled().finditer(text or ""):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append((m.start(), k, rule.kind, m.end()))
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


@pytest.mark.parametrize("pattern, query", [
    ("AKIA[A-Z0-9]+", ("and", ("aki", "kia"))),
    ("[0-9a-f]+", None),
    ("(abc|x?yzq)d*", ("or", ("abc", ("and", ("xyz", "yzq")), "yzq"))),
    ("ab(c|d)?", None),
    ("(?:foo)+bar", ("and", ("foo", "bar"))),
])
def test_trigram_queries(pattern, query):
    assert trigram_query(pattern) == query


def test_same_as_searching_every_text(spark):
    rng = random.Random(5)
    parts = ["password", "PassWord", "ſecret", "api_key", "apikey", "Token", '": "', " = ", ":", "'", "x" * 8, "abc", "é日", "\n",
             "AKIA" + "Z9" * 8, "AKIA12", "0123456789abcdef" * 2, "deadbeef", "ghp_" + "a1" * 20, "xoxb-" + "1" * 12,
             "AIza" + "b" * 35, "eyJhbGciOi1.eyJhbGciOi2.abcdefghi", "https://me:pw@host", "-----BEGIN RSA PRIVATE KEY-----", " "]
    texts = [None, "", "ab"] + ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(200)]
    texts += ["plain " * 20_000 + "password=12345678", texts[-1]]
    rows = find_secrets(documents(spark, texts), "text", ["doc_id", "row"]).collect()
    got = {r.row.doc_id: [tuple(s) for s in r.secrets] for r in rows}
    assert got == {i: brute(t, BASE + FORMATS) for i, t in enumerate(texts)}
    assert {kind for spans in got.values() for kind, _, _ in spans} == {r.kind for r in BASE + FORMATS}


def test_table(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = secret_spans(spark, sf01).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = brute(texts[r.doc_id], BASE)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == k.kind for s in base) for k in BASE]
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in base).encode()).hexdigest()
        assert r.spans == ",".join("%s:%d:%d" % s for s in brute(texts[r.doc_id], BASE + FORMATS))
    assert any(r.spans for r in rows)
