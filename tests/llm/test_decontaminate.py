"""Benchmark passages against a brute-force search over made-up texts."""

import hashlib
import random
import re

from ledgerline.llm.decontaminate import benchmark_parts, benchmark_passages, find_passages, hit_words, remove_contaminated
from tests.llm.odd_rows import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute(text, items, window=13):
    words = WORD.findall(fold(text))
    hit, found = set(), set()
    for item, other in items:
        own = WORD.findall(fold(other))
        for k in range(max(1, len(own) - window + 1)) if own else ():
            part = own[k : k + window]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def cases():
    rng = random.Random(3)
    vocabulary = ["a", "B", "çé", "the", "x1", "of", "日本", "Zed"]
    some = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, some(rng.choice([1, 3, 12, 13, 14, 30]))) for i in range(30)] + [(3, "again an id"), (50, None), (51, " ?! ")]
    texts = [None, "", "!!", items[5][1], items[5][1].upper()]
    texts += [some(40) + items[rng.randrange(30)][1] + some(rng.choice([0, 5, 300])) for _ in range(40)]
    return items, texts + texts[-2:]


def test_same_as_brute_force_in_one_pass_or_several(spark):
    items, texts = cases()
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for most_words in (1_000_000, 60):
        rows = find_passages(docs, benchmark, "text", ["doc_id"], most_words=most_words).withColumn("hit", hit_words())
        got = {r.row.doc_id: (r.n_words, r.hit, r["items"]) for r in rows.collect()}
        assert got == {i: brute(t, items) for i, t in enumerate(texts)}


def test_an_item_of_more_than_a_million_words_is_cut(spark):
    words = [f"w{i}" for i in range(1_050_000)]
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    parts = [p.collect() for p in benchmark_parts(benchmark, "item_id", "text", 200_000, 13)]
    windows = []
    for part in parts:
        own = [r.text.split(" ") for r in part]
        assert {r["item"] for r in part} <= {"7"} and sum(map(len, own)) < 500_000
        windows += [int(piece[at][1:]) for piece in own for at in range(len(piece) - 12)]
        assert all(int(piece[-1][1:]) - int(piece[0][1:]) == len(piece) - 1 for piece in own)
    # Every window of the item is in exactly one piece.
    assert sorted(windows) == list(range(len(words) - 12))


def test_spans_name_characters_of_the_original(spark):
    items = [(1, "où est l'été de mille neuf cents quatre vingt dix neuf à Paris même alors")]
    text = "Ça — début! " + items[0][1].upper().replace("É", "é").replace("Ù", "ù").replace("À", "à").replace("Ê", "ê") + " fin"
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    row = find_passages(documents(spark, [text]), benchmark, "text", ["doc_id"]).first()
    assert text[row.spans[0] : row.spans[1]].lower() == items[0][1].lower()


def test_removal_keeps_rows_whole(spark):
    question = " ".join(f"word{i}" for i in range(20))
    docs = documents(spark, [question, None, "clean text", question + " and" * 500, "clean text"])
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4]
    assert remove_contaminated(docs.limit(0), benchmark).count() == 0
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 5


def test_items_without_an_id(spark):
    question = " ".join(f"word{i}" for i in range(20))
    docs = documents(spark, [question, "clean text"])
    benchmark = spark.createDataFrame([(None, question)], "item_id long, text string")
    row = find_passages(docs.where("doc_id = 0"), benchmark, "text", ["doc_id"]).first()
    assert (row.runs, row["items"]) == ([0, 20], [])
    assert [r.doc_id for r in remove_contaminated(docs, benchmark).collect()] == [1]


def test_table(spark, sf001):
    rows = benchmark_passages(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows[::12] + [r for r in rows if r.n_hit][:5]:
        n, hit, found = brute(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
