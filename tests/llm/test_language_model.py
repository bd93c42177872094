"""The bigram model against a plain one of dictionaries, and its accuracy on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from ledgerline.llm.language_model import discounts, score, text_scores, train
from tests.llm.odd_rows import documents


def words(text):
    return [*(text or "").lower().encode().split(), "END"]


class Plain:
    def __init__(self, texts):
        self.one, self.two, self.after = Counter(), Counter(), defaultdict(Counter)
        for text in texts:
            self.one.update(words(text))
            for a, b in zip(["START", *words(text)], words(text), strict=False):
                self.two[a, b] += 1
        for (a, b), c in self.two.items():
            self.after[a][b] = c
        self.kinds = Counter(b for _, b in self.two)
        some = lambda counts: [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
        self.d2, self.d1 = [0, *discounts(some(self.two))], [0, *discounts(some(self.kinds))]

    def probability(self, a, b):
        all_kinds, follow = len(self.two), self.after.get(a, {})
        spare = sum(self.d1[min(k, 3)] for k in self.kinds.values()) / all_kinds
        alone = (self.kinds[b] - self.d1[min(self.kinds[b], 3)]) / all_kinds + spare / (len(self.one) + 1)
        if not follow:
            return alone
        total, c = sum(follow.values()), follow.get(b, 0)
        return (c - self.d2[min(c, 3)]) / total + sum(self.d2[min(x, 3)] for x in follow.values()) / total * alone


def test_same_as_plain_model(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(30)] + ["É", "The"]
    texts = [None, "", "The the THE"] + [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 40))) for _ in range(80)]
    plain = Plain(texts)
    assert sum(plain.probability("the", b) for b in [*plain.one, "unknown"]) == pytest.approx(1)
    model = train(documents(spark, texts), "text")
    assert (model.tokens, model.distinct) == (sum(plain.one.values()), len(plain.one))
    asked = texts + ["never seen words", "w1 unseen w2"]
    rows = {r.row.doc_id: r for r in score(documents(spark, asked), "text", ["doc_id"], model).collect()}
    for i, text in enumerate(asked):
        own = words(text)
        best = sum(math.log10(plain.probability(a, b)) for a, b in zip(["START", *own], own, strict=False))
        base = sum(math.log10((plain.one[w] + 1) / (model.tokens + model.distinct + 1)) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(plain.one[w] > 0 for w in own))
        assert rows[i].base_score == pytest.approx(base) and rows[i].score == pytest.approx(best, rel=1e-5)


def test_nothing_to_learn_from(spark):
    model = train(documents(spark, []), "text")
    row = score(documents(spark, ["some words"]), "text", ["doc_id"], model).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and math.isfinite(row.score)


def test_held_out_documents(spark, sf01):
    rows = [r for r in text_scores(spark, sf01).collect() if r.held_out]
    assert len(rows) > 100
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
