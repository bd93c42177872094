"""Codes, errors and codebooks against plain loops over made-up vectors."""

import hashlib
import math
import random

import numpy as np

from ledgerline.llm import vector_codes as module
from ledgerline.llm.vector_codes import SplitTree, compress, nearest_entries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def plain(rows, parts=8, entries=16, rounds=6):
    """Code and error by id, and the codebooks, with nothing but loops."""
    usable = {i: [math.floor(4096 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(usable.values()))) // parts
    cut = {i: [v[k * width : (k + 1) * width] for k in range(parts)] for i, v in usable.items()}
    books = [[cut[i][k] for i in sorted(cut)[:entries]] for k in range(parts)]

    def nearest(k, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(books[k]))

    for _ in range(rounds):
        for k in range(parts):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(k, v[k])[1], []).append(v[k])
            for n, group in groups.items():
                books[k][n] = [sum(xs) // len(group) for xs in zip(*group)]
    found = {i: [nearest(k, v[k]) for k in range(parts)] for i, v in cut.items()}
    codes = {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}
    return codes, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def made_up(rng, n, width=16):
    vectors = [[rng.gauss(0, 0.3) for _ in range(width)] for _ in range(n)]
    return vectors + [vectors[0]] * 5 + [None, [], [None] + [0.1] * (width - 1), [math.nan] * width, [math.inf] * width]


def test_same_as_loops(spark, tmp_path):
    rng = random.Random(3)
    # Ids fall, so the first rows are not the first ids; floats are rounded as the table does.
    rows = [(500 - i, v and [x and float(np.float32(x)) for x in v], rng.choice([None, 1, 1, 2]), "kept") for i, v in enumerate(made_up(rng, 300))]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vector_codes(spark, str(tmp_path)).collect()
    want, digest = plain([r[:2] for r in rows])
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(want)
    assert {r.codebooks_sha256 for r in got} == {digest}
    label = {r[0]: r[2] for r in rows}
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in want.items() if label[i] == label[r.vec_id])


def test_tree_finds_the_lowest_nearest_entry():
    rng = np.random.default_rng(5)
    for spread in (3, 40, 1 << 22):
        entries = rng.integers(-spread, spread + 1, (120, 3))
        points = np.concatenate([entries, rng.integers(-spread, spread + 1, (500, 3))])
        name, best = nearest_entries(points, SplitTree(entries))
        apart = ((points[:, None] - entries) ** 2).sum(2)
        assert (best == apart.min(1)).all() and (name == apart.argmin(1)).all()


def test_tree_skips_groups(monkeypatch):
    """Far clusters are not compared entry by entry."""
    rng = np.random.default_rng(6)
    entries = (rng.integers(0, 8, (64, 1)) * 10_000 + rng.integers(0, 100, (64, 2))).astype(np.int64)
    tree, compared = SplitTree(entries), []
    plain_distances = module.squared_distances
    monkeypatch.setattr(module, "squared_distances", lambda a, b: compared.append(len(a) * len(b)) or plain_distances(a, b))
    points = np.repeat(entries, 20, 0) + 1
    nearest_entries(points, tree)
    assert sum(compared) < len(points) * len(entries) / 2


def test_odd_tables(spark):
    empty, books = compress(spark.createDataFrame([], SCHEMA), "embedding", "vec_id", ["row"])
    assert empty.count() == 0 and books is None
    # Missing ids come last, repeated rows are each coded, other lengths and huge components have no code.
    rows = [(None, [0.5] * 9, 1, "a"), (1, [0.25] * 9, 1, "b"), (1, [0.25] * 9, 1, "b"), (2, [0.1] * 4, 1, "c"), (3, [1e30] * 9, 1, "d")]
    coded, books = compress(spark.createDataFrame(rows, SCHEMA), "embedding", "vec_id", ["row"], entries=3, rounds=2)
    assert sorted((r.row.row, r.code.hex(), r.error) for r in coded.collect()) == [("a", "02" * 8, 0), ("b", "00" * 8, 0), ("b", "00" * 8, 0)]
    assert books.entries.tolist() == [[1024] * 9, [1024] * 9, [2048] * 9]


def test_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    want, digest = plain([tuple(r) for r in rows])
    got = vector_codes(spark, odd).collect()
    if len({r.vec_id for r in rows}) == len(rows):
        assert {r.vec_id: (r.code, r.error) for r in got} == want and {r.codebooks_sha256 for r in got} == {digest}
    assert len(got) >= len(want)
