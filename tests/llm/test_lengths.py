"""Token counts and their histogram against encoding and counting every text."""

import os

from ledgerline.llm.lengths import at_limits, count_tokens, encoding, length_histogram, quantile, token_counts, token_lengths
from tests.llm.odd_rows import documents

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def test_counts_equal_round_trip(spark):
    texts = [None, "", "one", "one", "l'été à Paris 2024 <|endoftext|>", "日本 " * 3000, "x" * 5000]
    rows = token_counts(documents(spark, texts), "text", ["doc_id"], RANKS).collect()
    for r in rows:
        ids = encoding(RANKS).encode_ordinary(texts[r.row.doc_id] or "")
        assert r.n_tokens == len(ids) and encoding(RANKS).decode(ids) == (texts[r.row.doc_id] or "")


def test_long_white_space(spark):
    """Runs that are encoded apart count as the pattern would have it, and a million spaces do not stop the job."""
    coder = encoding(RANKS)
    for space in (" " * 2500, "\n" * 3000, " \t\r\n\u3000" * 700, "\n" * 2100 + " "):
        for text in (space, f"a{space}b", f"{space}12", f"end.{space}", f"a  {space}!{space}b{space}"):
            assert count_tokens(coder, text) == len(coder.encode_ordinary(text))
    row = token_counts(documents(spark, ["a" + " " * 1_000_000 + "b"]), "text", ["doc_id"], RANKS).first()
    assert row.n_tokens > 2


def test_sums_for_every_limit(spark):
    lengths = [0, 0, 1, 5, 5, 5, 4095, 4096, 4097, 9000, 9000, 50_000]
    hist = length_histogram(spark.createDataFrame([(n,) for n in lengths] + [(None,)], "n_tokens long"))
    rows = {r.n_tokens: r for r in hist.collect()}
    assert sorted(rows) == sorted(set(lengths))
    for n, r in rows.items():
        up, longer = [x for x in lengths if x <= n], [x for x in lengths if x > n]
        assert (r.docs, r.tokens) == (lengths.count(n), n * lengths.count(n))
        assert (r.docs_up_to, r.tokens_up_to, r.docs_longer, r.tokens_longer) == (len(up), sum(up), len(longer), sum(longer))
        assert r.tokens_cut == sum(min(x, n) for x in lengths)
    limits = [0, 3, 4096, 10_000, 60_000]
    assert [tuple(r) for r in at_limits(hist, limits).collect()] == [
        (m, sum(x <= m for x in lengths), sum(min(x, m) for x in lengths)) for m in limits]
    assert [quantile(hist, q) for q in (0, 0.25, 0.5, 1)] == [0, 1, 5, 50_000]
    assert length_histogram(hist.limit(0)).count() == 0 and quantile(hist.limit(0), 0.5) is None


def test_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = token_lengths(spark, sf001, RANKS).collect()
    assert sum(r.docs for r in rows) == docs.count()
    assert sum(r.tokens for r in rows) == sum(len(encoding(RANKS).encode_ordinary(r.text)) for r in docs.collect())
