"""Quality counts against plain Python, and verdicts on made-up clean and junk texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.quality import distance, judge, quality_verdicts
from tests.llm.odd_rows import documents


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, spots = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            spots |= {i + k for i in places for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(spots) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(spots), failed)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def prose(rng, n):
    """Made-up English: one word in three is a common one."""
    common = ["the", "of", "and", "to", "a", "in", "is", "that", "for", "on", "with", "was"]
    return " ".join(rng.choice(common) if rng.random() < 0.33 else "".join(rng.choices("etaoinshr", k=rng.randrange(3, 9))) for _ in range(n))


def test_counts_and_verdicts(spark):
    rng = random.Random(1)
    clean = [prose(rng, n) for n in [150] * 40 + [25, 5000]]
    junk = [" ".join("".join(rng.choices("#$%&*|", k=4)) for _ in range(200)), prose(rng, 200).upper(), "zq " * 0 + " ".join(f"x{i}" for i in range(300))]
    phrase = "one two three four five six seven eight nine"
    odd = [None, "", " \t\n\x0b", "é b c d", "\n".join(["same line ", "same line ", " ", "other"] * 3), phrase + " x " + phrase + " y",
           "a " * 50, phrase + " " + " ".join(map(str, range(60))) + " " + phrase]
    texts = clean + junk + odd
    rows = {r.row.doc_id: r for r in judge(documents(spark, texts, lang=["en"] * 45 + [None, "xx", "en", "en", "de", "en", "en", "en"])).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(rows[i][c] for c in COUNTS) == brute(text), text
    assert all(rows[i].kept for i in range(len(clean)))
    assert not any(rows[i].kept for i in range(len(clean), len(clean) + 3))
    assert judge(documents(spark, [])).count() == 0


def test_distance(spark):
    array = lambda *x: F.array(*map(F.lit, map(float, x)))
    row = spark.range(1).select(distance(array(1, 0), array(1, 0)), distance(array(1, 0), array(0, 1)), distance(array(0.5, 0.5), array(1, 0))).first()
    assert list(row) == pytest.approx([0, 1, 0.55795], abs=1e-4)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_table(spark, request, folder):
    data = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    rows = quality_verdicts(spark, data).collect()
    assert len(rows) >= len(texts)
    assert all(tuple(r[c] for c in COUNTS) == brute(texts[r.doc_id]) for r in rows)
    assert not any(r.base_failed and r.kept for r in rows)


def test_labelled_documents(spark, sf01):
    """Documents labelled good are kept, and fewer of those labelled poor."""
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    share = {r.quality: r.kept for r in quality_verdicts(spark, sf01).where("not base_failed").join(labels, "doc_id")
             .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.5
