"""Compressing vectors to codes of one byte for each part of a vector.

Components become integers, and a vector is cut into equal parts.  Every part
position has a codebook of a few entries, learned by alternating two steps:
assign each part to its nearest entry, and move each entry to the mean of its
parts.  A vector's code lists the entries nearest to its parts.

The nearest entry is found in a tree of split points (a GNAT).  A node knows,
for each of its split points and each group of entries below it, the range of
their distances.  By the triangle inequality a group whose range is too far
from a part's own distance cannot hold its nearest entry and is skipped whole.
Ranges are compared as rounded roots with room for the rounding, and a group
is skipped only if it is strictly farther, so ties are always settled on exact
squared distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import ship_package, stored
from ledgerline.sources.tables import table_path

#: Integer components are smaller than this, so squared distances of 8,192 of them fit 64 bits.
LARGEST = 1 << 24

#: Vectors that are compared to a codebook at a time.
ROWS = 1 << 15

#: Relative room for the rounding of two roots and their difference.
ROOM = 2.0**-48


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of all ``points`` to all ``others`` (integer rows)."""
    most = int(np.abs(points).max(initial=0)) + int(np.abs(others).max(initial=0))
    # Products of floats are much faster, and exact while sums stay below 2**53.
    kind = np.float64 if most * most * max(1, points.shape[1]) < 1 << 53 else np.int64
    a, b = points.astype(kind), others.astype(kind)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


class SplitTree:
    """The entries of one codebook below a few split points."""

    def __init__(self, entries: np.ndarray, names: np.ndarray | None = None, splits: int = 4):
        names = np.arange(len(entries)) if names is None else names
        apart = squared_distances(entries, entries)
        chosen = [0]
        while len(chosen) < min(splits, len(entries)):
            # The entry farthest from all split points so far.
            least = apart[chosen].min(0)
            least[chosen] = -1
            chosen.append(int(least.argmax()))
        self.splits, self.names = entries[chosen], names[chosen]
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        nearest = apart[np.ix_(chosen, rest)].argmin(0)
        self.groups = []
        for k in range(len(chosen)):
            own = rest[nearest == k]
            if len(own):
                distances = np.sqrt(apart[np.ix_(chosen, own)])
                self.groups.append((distances.min(1), distances.max(1), SplitTree(entries[own], names[own], splits)))

    def search(self, points: np.ndarray, best: np.ndarray, name: np.ndarray) -> None:
        """Where this tree has an entry nearer than ``best`` (or as near, with a lower name), write it down."""
        found = squared_distances(points, self.splits)
        for k, own in enumerate(self.names):
            nearer = (found[:, k] < best) | ((found[:, k] == best) & (own < name))
            best[nearer], name[nearer] = found[nearer, k], own
        distances = np.sqrt(found)
        for low, high, tree in self.groups:
            radius = np.sqrt(best)[:, None]
            room = ROOM * (distances + high + radius)
            beyond = np.maximum(distances - high, low - distances) > radius + room
            rows = np.flatnonzero(~beyond.any(1))
            if len(rows):
                inner = best[rows], name[rows]
                tree.search(points[rows], *inner)
                best[rows], name[rows] = inner


def nearest_entries(points: np.ndarray, tree: SplitTree) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the lower one if two are as near, and its squared distance."""
    best, name = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), np.iinfo(np.int64).max)
    tree.search(points, best, name)
    return name, best


def _integers(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps rows with usable vectors, as bytes of 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            lengths = np.asarray(vectors.value_lengths().fill_null(0))
            values = np.asarray(vectors.flatten().fill_null(np.nan), np.float64)
            with np.errstate(invalid="ignore", over="ignore"):
                scaled = np.floor(values * scale)
            good = np.abs(scaled) < LARGEST
            ends = np.cumsum(lengths)
            bad = np.concatenate([[0], np.cumsum(~good)])
            keep = (lengths > 0) & (bad[ends] == bad[ends - lengths])
            data = np.where(good, scaled, 0).astype("<i4")
            cut = [data[b - n : b].tobytes() for b, n in zip(ends[keep].tolist(), lengths[keep].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row").filter(pa.array(keep)), batch.column("id").filter(pa.array(keep)),
                                              pa.array(cut, pa.binary())], names=["row", "id", "vector"])
    return run


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            yield part, np.frombuffer(b"".join(part.column("vector").to_pylist()), "<i4").reshape(len(part), -1).astype(np.int64)


class Codebooks:
    """``entries``: one row for each entry number, with the parts of all positions side by side."""

    def __init__(self, entries: np.ndarray, parts: int):
        self.entries = entries
        self.cuts = np.array_split(np.arange(entries.shape[1]), parts)

    def assign(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part position: its columns, the nearest entries and their squared distances."""
        for columns in self.cuts:
            yield columns, *nearest_entries(points[:, columns], SplitTree(self.entries[:, columns]))

    def improved(self, vectors: DataFrame) -> Codebooks:
        """Every entry moved to the mean of its parts, rounded down; unused entries stay."""
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shape = len(self.cuts), len(self.entries)
            counts, totals = np.zeros(shape, np.int64), [np.zeros((shape[1], len(c)), np.int64) for c in self.cuts]
            for _, points in _points(batches):
                for k, (columns, names, _) in enumerate(self.assign(points)):
                    counts[k] += np.bincount(names, minlength=shape[1])
                    for entry in np.unique(names):
                        totals[k][entry] += points[names == entry][:, columns].sum(0)
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                 pa.array([totals[k][e] for k, e in zip(part, entry, strict=True)], pa.list_(pa.int64()))],
                names=["part", "entry", "n", "sums"])

        found = vectors.mapInArrow(sums, "part long, entry long, n long, sums array<long>").groupBy("part", "entry").agg(
            F.sum("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(max(map(len, self.cuts)))]))
        entries = self.entries.copy()
        # One row for each entry of each codebook, whatever the number of vectors.
        for part, entry, n, total in found.collect():
            entries[entry, self.cuts[part]] = np.array(total[: len(self.cuts[part])], np.int64) // n
        return Codebooks(entries, len(self.cuts))

    def digest(self) -> str:
        """SHA-256 of all components in decimal: by part, entry and place."""
        values = (x for columns in self.cuts for x in self.entries[:, columns].ravel())
        return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def compress(vectors: DataFrame, vector: str, identity: str, keep: list[str], *, parts: int = 8, entries: int = 16,
             rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks | None]:
    """``row`` (the columns in ``keep``), ``code`` (bytes) and ``error`` of every usable vector, and the codebooks.

    Codebooks start as the parts of the vectors with the least identities (missing ones last, ties by
    value).  Vectors that are NULL or empty, that hold a NULL or non-finite component or one of
    ``LARGEST / scale`` or more, or that are not as long as the first have no code and no row.  Parts
    differ in length by one if their number does not divide the length.  With no usable vector there
    are no codebooks.  Repeated rows are each coded.  A code byte holds up to 256 ``entries``.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code byte can name 1 to 256 entries")
    ship_package(vectors.sparkSession)
    source = vectors.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{identity}`").alias("id"),
                            F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    schema = T.StructType([source.schema["row"], source.schema["id"], T.StructField("vector", T.BinaryType())])
    usable = stored(source.mapInArrow(_integers(scale), schema), "vectors")
    order = [F.asc_nulls_last("id"), F.asc("vector")]
    first = usable.orderBy(*order).select("vector").first()
    code_schema = T.StructType([schema["row"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if first is None:
        return vectors.sparkSession.createDataFrame([], code_schema), None
    usable = usable.where(F.octet_length("vector") == len(first.vector))
    start = [np.frombuffer(r.vector, "<i4") for r in usable.orderBy(*order).select("vector").limit(entries).collect()]
    books = Codebooks(np.array(start, np.int64), parts)
    for _ in range(rounds):
        books = books.improved(usable)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points in _points(batches):
            _, names, errors = zip(*books.assign(points), strict=True)
            codes = np.stack(names, 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(errors))],
                                             names=["row", "code", "error"])

    return usable.mapInArrow(code, code_schema), books


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's code and error, and the error of all embeddings with its label."""
    vectors = spark.read.parquet(table_path(source_dir, "embeddings"))
    coded, books = compress(vectors, "embedding", "vec_id", ["vec_id", "label"])
    coded = stored(coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256"))
