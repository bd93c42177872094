"""Classes and links against comparing every pair of made-up texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerline.llm import near_duplicates as module
from ledgerline.llm.components import components
from ledgerline.llm.near_duplicates import banding, document_classes, keep_first, near_duplicates
from tests.llm.odd_rows import documents


def grams(text, n=5):
    words = (text or "").encode().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def classes(texts, threshold=0.8):
    """Least index of each text's class, and its links to different texts, from all pairs."""
    sets, root = [grams(t) for t in texts], list(range(len(texts)))
    links = [set() for _ in texts]

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        same = texts[i] and texts[i] == texts[j]
        alike = sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])
        if same or alike:
            root[max(find(i), find(j))] = min(find(i), find(j))
        if alike and not same:
            links[i].add(texts[j])
            links[j].add(texts[i])
    return [find(i) for i in range(len(texts))], [len(x) for x in links]


def made_up(rng):
    """Originals, exact copies, and copies with a few words changed."""
    texts = [None, None, "", "", "a b", "a b", "four words are short"]
    for _ in range(60):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.choice([8, 60, 150, 400]))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 1, 4])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 5, 12])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return texts


def test_banding():
    bands, rows = banding(0.8, 0.99)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99 and bands * rows <= 400


def test_same_as_all_pairs(spark):
    texts = made_up(random.Random(9))
    want, links = classes(texts)
    rows = {r.row.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i].class_id for i in range(len(texts))] == want
    assert [rows[i].n_links for i in range(len(texts))] == links
    assert sorted(i for i in rows if rows[i].first) == sorted(set(want))
    kept = keep_first(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    assert near_duplicates(documents(spark, [])).count() == 0


def test_rows_delivered_twice(spark):
    """One row of each repeated identity and text stays, and missing texts are no exception."""
    docs = documents(spark, ["a b c d e f", "g h i j k l", None, "", "a b c d e f"])
    twice = docs.union(docs).union(docs.limit(1))
    assert sorted(r.doc_id for r in keep_first(twice).collect()) == [0, 1, 2, 3]


def test_one_large_group(spark):
    """A third of all rows are different copies of one text; those within reach of each other share a class."""
    rng = random.Random(4)
    base = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(150)]
    texts = []
    for i in range(300):
        copy = list(base) if i % 3 == 0 else ["".join(rng.choices("abcdefgh", k=4)) for _ in range(100)]
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    want, _ = classes(texts)
    got = {r.row.doc_id: r.class_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert sum(got[i] != want[i] for i in got) <= 2
    assert all(i % 3 or got[i] % 3 == 0 for i in got)


def test_every_link_of_a_large_class_counts(spark, monkeypatch):
    """Made-up copies of one text, long and short ones: all similar pairs count, in whatever parts they meet."""
    monkeypatch.setattr(module, "PART", 16)
    rng = random.Random(12)
    base = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(200)]
    texts = []
    for i in range(90):
        copy = base[: 200 - i]
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    _, links = classes(texts)
    assert 32 < max(links) < 89
    got = {r.row.doc_id: r.n_links for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == links


def test_chains(spark):
    """Every text is similar only to the one before and the one after, so no text is close to all of its chain."""
    rng = random.Random(6)
    texts = []
    for _ in range(12):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
        for step in range(30):
            words = list(words)
            for k in range(4):
                words[(step * 7 + k * 75) % 300] = f"edit{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    want, _ = classes(texts)
    assert len(set(want)) == 12
    got = {r.row.doc_id: r.class_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_loose_group_without_its_original(spark):
    """Copies of which few are close to each other, and none to all: links that no common neighbour shows are still found."""
    rng = random.Random(8)
    base = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = []
    for _ in range(500):
        copy = list(base)
        for _ in range(5):
            copy[rng.randrange(300)] = f"edit{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    want, _ = classes(texts)
    got = {r.class_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert len(set(want)) < 400
    assert len(got) <= len(set(want)) + 8


def test_large_loose_group(spark):
    """Thousands of loose copies in the same buckets have the classes that comparing every pair gives."""
    rng = random.Random(8)
    base = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    edits = [{rng.randrange(300): f"edit{rng.randrange(10**6)}" for _ in range(5)} for _ in range(5000)]
    texts = [" ".join(e.get(k, w) for k, w in enumerate(base)) for e in edits]
    # All other words are the same, so two copies differ in the five-word runs that hold an edit of either.
    touched = np.zeros((5000, 296), np.float32)
    for i, e in enumerate(edits):
        for k in e:
            touched[i, max(0, k - 4) : k + 1] = 1
    shared = (1 - touched) @ (1 - touched).T
    root = np.arange(5000)
    alike = shared >= 0.8 * (2 * 296 - shared)
    while True:
        least = np.array([root[row].min() for row in alike])
        if (least == root).all():
            break
        root = least
    got = {r.class_id for r in near_duplicates(documents(spark, texts)).collect()}
    want = len(set(root.tolist()))
    assert want < 2500
    assert want <= len(got) <= 1.01 * want


def test_shared_counts(monkeypatch):
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, size, np.uint64) << np.uint64(58)) for size in (0, 1, 30, 50, 90)]
    want = [[len(np.intersect1d(a, b)) for b in sets[1:]] for a in sets]
    for grams, columns in ((1 << 21, 4096), (20, 3)):
        monkeypatch.setattr(module, "GRAMS", grams)
        monkeypatch.setattr(module, "COLUMNS", columns)
        assert module.shared_counts(sets, sets[1:]).tolist() == want


@pytest.mark.parametrize("edges, roots", [
    ([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], {i: 0 for i in range(1, 41)} | {101: 100}),
    ([(0, i) for i in range(1, 50)] + [(49, 60)], {i: 0 for i in [*range(1, 50), 60]}),
    ([], {}),
])
def test_components(spark, edges, roots):
    found = components(spark.createDataFrame(edges, "u long, v long"))
    assert {r.node: r.root for r in found.collect()} == roots


def test_table(spark, sf001):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()]
    want, _ = classes(texts)
    assert [r.class_id for r in document_classes(spark, sf001).orderBy("doc_id").collect()] == want
