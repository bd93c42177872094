"""Components against comparing the full shingle sets of every pair of made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm.coordinate_join import document_components, least_matches, shingle_classes, shingles
from tests.llm.odd_rows import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def sets_of(texts, n=4):
    words = [WORD.findall((t or "").translate(FOLD)) for t in texts]
    return [{tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set() for w in words]


def plain(texts):
    """Set sizes, and the least index that links of 80 in 100 reach, from all pairs."""
    sets, numbers = sets_of(texts), {}
    flat = [np.array(sorted(numbers.setdefault(g, len(numbers)) for g in s), np.int64) for s in sets]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(flat):
        for j in range(i):
            b = flat[j]
            if len(a) and len(b) and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and find(i) != find(j):
                shared = len(np.intersect1d(a, b, True))
                if 100 * shared >= 80 * (len(a) + len(b) - shared):
                    root[max(find(i), find(j))] = min(find(i), find(j))
    return [len(s) for s in sets], [find(i) for i in range(len(texts))]


def made_up(rng):
    """Originals, copies with a few words changed, short texts, and one line that most texts have."""
    common = " ".join(rng.choices("abcdefgh", k=30))
    texts = [None, None, "", " \n", "a b", "A  b", "b a", "a b c d", "a b c e", "one"]
    for _ in range(50):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.choice([8, 60, 150, 400]))]
        for edits in [0] + rng.choices([0, 1, 2, 3, 8, 14], k=rng.choice([0, 1, 2, 5])):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(999)}"
            text = " ".join(copy) + (f"\n{common}" if rng.random() < 0.7 else "")
            texts.append(text.upper() if rng.random() < 0.1 else text)
    return texts


def found(spark, texts):
    rows = {r.row.doc_id: r for r in shingle_classes(documents(spark, texts).repartition(3)).collect()}
    return [rows[i].n_shingles for i in range(len(texts))], [rows[i].component_id for i in range(len(texts))]


def test_same_as_all_pairs(spark):
    texts = made_up(random.Random(7))
    assert found(spark, texts) == plain(texts)


def test_large_group(spark):
    """Most texts are copies of one, some too far from it to be linked but through others."""
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(200)]
    texts = []
    for i in range(400):
        copy = list(base) if i % 4 else ["".join(rng.choices("abcdefgh", k=4)) for _ in range(90)]
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    sizes, roots = plain(texts)
    got_sizes, got = found(spark, texts)
    assert got_sizes == sizes
    assert sum(a != b for a, b in zip(got, roots)) <= 2


def test_shingles():
    texts = ["a b c d e", "b a c d e", "A\tb c d", "x y", "y x", "x", "", None]
    hashes, first = shingles(4)(pa.array(texts))
    own = [hashes[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
    assert [len(o) for o in own] == [2, 2, 1, 1, 1, 1, 0, 0]
    assert own[2][0] == own[0][0] and len(set(sum(own, []))) == 7


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9995), (0.5, 0.99)])
def test_least_matches(threshold, recall):
    least = least_matches(64, threshold, recall)
    rng = np.random.default_rng(1)
    shared = rng.binomial(64, threshold, 200_000)
    assert (shared >= least).mean() >= recall - 0.0005 and (shared >= least + 1).mean() < recall + 0.0005


def test_odd_rows(spark):
    assert shingle_classes(documents(spark, [])).count() == 0
    rows = [(None, "same text", "a"), (7, "same text", "b"), (7, "same text", "b"), (9, None, "c"), (9, "other", None)]
    got = shingle_classes(spark.createDataFrame(rows, "doc_id long, text string, node string")).collect()
    assert sorted((r.row.node or "", r.n_shingles, r.component_id) for r in got) == [("", 1, 9), ("a", 1, 7), ("b", 1, 7), ("b", 1, 7), ("c", 0, 9)]


def test_table(spark, sf001):
    rows = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    ids = sorted(rows)
    sizes, roots = plain([rows[i].text for i in ids])
    got = {r.doc_id: r for r in document_components(spark, sf001).collect()}
    assert [got[i].n_shingles for i in ids] == sizes
    assert [got[i].component_id for i in ids] == [ids[r] for r in roots]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
