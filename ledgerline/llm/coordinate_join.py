"""Near duplicates by an inverted index over the coordinates of MinHash signatures.

Two texts agree on each coordinate of their signatures with a probability equal
to the similarity of their shingle sets, so similar texts agree on a known number
of coordinates at least.  Every text is posted under pairs of a coordinate and its
value, and texts that share enough postings are compared on their full sets.

- *Prefix.*  Of two texts that share ``least`` of all coordinates, one shared posting
  is among the first ``coordinates - least + 1`` of each in any common order.
  Only these are posted, rarest first.  What many unrelated texts have in common
  comes last, and a value that no other text has needs no posting.
- *Skipping.*  Within a posting, texts are first held against a few central ones.
  Texts that verified links connect already are not compared again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import components
from ledgerline.llm.hash_tables import RUN_SCHEMA, HashTable, mounted_folder, runs, write_table
from ledgerline.llm.near_duplicates import Grams, group_links
from ledgerline.llm.text import FOLDED, SPACED, STEP, Words, map_texts, mix, stored
from ledgerline.sources.tables import table_path

#: Postings whose counts are kept in one part of the table of frequencies, about.
PART_POSTINGS = 1 << 21


def shingles(n: int) -> Grams:
    """All runs of ``n`` words, A-Z as a-z.  A text of fewer words is one run, one without words has none."""
    def make(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, SPACED, FOLDED)
        length = np.minimum(words.counts, n)
        count = np.where(length > 0, words.counts - length + 1, 0)
        first = np.concatenate([[0], np.cumsum(count)])
        at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
        length = np.repeat(length, count)
        found = words.hash[at]
        for k in range(1, n):
            longer = length > k
            found[longer] = mix(found[longer] * STEP + words.hash[at[longer] + k])
        return found, first
    return make


def least_matches(coordinates: int, threshold: float, recall: float) -> int:
    """The most coordinates that two texts at the threshold share with this probability."""
    missed = 0.0
    for k in range(coordinates + 1):
        missed += math.comb(coordinates, k) * threshold**k * (1 - threshold) ** (coordinates - k)
        if missed > 1 - recall:
            return max(1, k)
    return coordinates


class Coordinates:
    """MinHash signatures (32 bits for each coordinate) and set sizes of a slice of texts."""

    def __init__(self, grams: Grams, coordinates: int):
        self.grams = grams
        random = mix(np.arange(1, 2 * coordinates + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
        self.factor, self.shift = random[::2] | np.uint64(1), random[1::2]

    def __call__(self, part: pa.RecordBatch) -> list:
        hashes, first = self.grams(part.column("text"))
        sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        sizes = np.array([len(s) for s in sets], np.int64)
        some = np.flatnonzero(sizes)
        least = np.zeros((len(part), len(self.factor)), np.uint32)
        if len(some):
            together, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[some]
            for k, (a, b) in enumerate(zip(self.factor, self.shift, strict=True)):
                least[some, k] = np.minimum.reduceat(((together * a + b) >> np.uint64(32)).astype(np.uint32), starts)
        return [pa.array([row.tobytes() for row in least], pa.binary()), sizes]


def _signatures(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(len(batch), -1)


def _postings(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit name for each coordinate with its value."""
    return mix(signatures.astype(np.uint64) | (np.arange(1, signatures.shape[1] + 1, dtype=np.uint64) << np.uint64(32)))


def posted(nodes: DataFrame, prefix: int) -> DataFrame:
    """``node`` and ``bucket`` (the posting) for the rarest ``prefix`` postings of each node that others share."""
    spark = nodes.sparkSession
    folder = mounted_folder(spark, "posting-counts")
    coordinates = nodes.select(F.max(F.octet_length("signature"))).first()[0] or 0
    bits = max(4, (nodes.count() * coordinates // 4 // PART_POSTINGS).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (_postings(_signatures(batch)).ravel() for batch in batches if len(batch))
        return runs(((n, np.ones((len(n), 1), np.uint64)) for n in names), bits, np.uint64)

    sent = nodes.select("signature").mapInArrow(count, RUN_SCHEMA)
    write_table(sent, folder, "postings", np.uint64, 1, lambda values: [len(values)], "n", singles=False).agg(F.sum("n")).first()

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = HashTable(folder, "postings", bits, np.uint64, 1)
        for batch in batches:
            if not len(batch):
                continue
            names = _postings(_signatures(batch))
            held = frequencies.get(names.ravel())[:, 0].reshape(names.shape)
            # Equally frequent postings are ordered by name, so all texts agree on the order.
            order = np.lexsort((names, held), axis=1)[:, :prefix]
            names, held = np.take_along_axis(names, order, 1), np.take_along_axis(held, order, 1)
            row, place = np.nonzero(held > 1)
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(row)), pa.array(names[row, place].view(np.int64))],
                                             names=["node", "bucket"])

    return nodes.select("node", "signature").mapInArrow(post, "node binary, bucket long")


def folded_key(text: Column) -> Column:
    """Equal for texts that differ in the case of A-Z at most."""
    upper = "".join(map(chr, range(65, 91)))
    return F.unhex(F.md5(F.translate(text, upper, upper.lower())))


def shingle_classes(docs: DataFrame, text: str = "text", identity: str = "doc_id", keep: list[str] | None = None, *, n: int = 4,
                    threshold: float = 0.8, coordinates: int = 64, recall: float = 0.9995) -> DataFrame:
    """``row`` (the columns in ``keep``), ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of ``n``-word shingles have this Jaccard similarity or more;
    ``component_id`` is the least identity that links reach.  Each pair at the threshold is found with
    a probability of ``recall``, closer ones almost surely, and every link is confirmed on full sets.
    A text of fewer than ``n`` words is one shingle.  NULL, empty and wordless texts have none and
    are linked with nothing.  Rows that repeat a text are linked, whatever their identities.
    """
    least = least_matches(coordinates, threshold, recall)
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), F.col(f"`{identity}`").alias("id"),
                         folded_key(F.col(f"`{text}`")).alias("node"))
    texts = docs.select(F.col(f"`{text}`").cast("string").alias("text")).where("text is not null").withColumn("node", folded_key(F.col("text")))
    signed = map_texts(texts, "text", ["node"], lambda: Coordinates(shingles(n), coordinates),
                       [T.StructField("signature", T.BinaryType()), T.StructField("size", T.LongType())])
    nodes = signed.where("size > 0").groupBy("row.node").agg(F.first("signature").alias("signature"), F.first("size").alias("n_shingles"))
    nodes = stored(nodes, "coordinates")
    members = stored(posted(nodes, coordinates - least + 1), "postings")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "bucket").select("node", "bucket", "size"), "posting-members")
    # Eight bits of each coordinate tell different values apart well enough to count matches.
    short = nodes.select("node", "signature").mapInArrow(_short, "node binary, sign binary")
    links = group_links(members, short, texts, shingles(n), threshold, least / coordinates)
    roots = components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    known = nodes.select("node", "n_shingles").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    known = known.join(source.groupBy("node").agg(F.min("id").alias("least")), "node")
    named = known.groupBy("root").agg(F.min("least").alias("component_id"))
    labelled = stored(known.join(named, "root").select("node", "n_shingles", "component_id"), "components-of-texts")
    return source.join(labelled, "node", "left").select(
        "row", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signs = _signatures(batch).astype(np.uint8) if len(batch) else []
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([s.tobytes() for s in signs], pa.binary())], names=["node", "sign"])


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of four-word shingles and component, and whether it stands for its component."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    found = shingle_classes(docs, keep=["doc_id"]).select("row.doc_id", "n_shingles", "component_id")
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
