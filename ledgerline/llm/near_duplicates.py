"""Joining documents whose sets of word n-grams are similar (Jaccard).

Equal texts are one node.  Every node gets a MinHash signature, cut into bands;
nodes that agree on a whole band meet in a bucket.  The number of bands and rows
follows from the recall wanted at the threshold.  Within a bucket each node is
compared to two hubs, the most central node and a random one, instead of to all
others, so a group of any size costs work in proportion to its members.  A pair
usually meets in several buckets with different hubs.  Nodes of a bucket that these links
leave unconnected are then all compared to each other.  In small buckets signatures rule
out most pairs, and the rest is verified on full n-gram sets.  Large buckets are cut into
parts, and every two parts are compared by one matrix product that counts shared n-grams,
so no list of pairs is ever written.  Verified links are closed into classes.

Hubs find classes, not every link.  Similar texts share a class, so the links of a text are
counted by comparing the texts of each class with each other, once and on full sets.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import components
from ledgerline.llm.hash_tables import mapped, member_of, mounted_folder
from ledgerline.llm.text import SPACED, Words, map_texts, mix, ngrams, stored
from ledgerline.sources.tables import table_path


#: Buckets of at most this many nodes are compared as a list of pairs, larger ones part by part.
SMALL = 64

#: Nodes in a part of a large bucket, about.
PART = 512

#: n-grams that are counted at a time, and columns of one matrix product.
GRAMS, COLUMNS = 1 << 21, 4096


def banding(threshold: float, recall: float, most: int = 400) -> tuple[int, int]:
    """Bands and rows: the most selective bands that find a pair at the threshold with this probability."""
    def bands(rows: int) -> int:
        return math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))

    rows = max(r for r in range(1, 33) if r == 1 or r * bands(r) <= most)
    return bands(rows), rows


class Signer:
    """MinHash signatures of a slice of texts."""

    def __init__(self, n: int, bands: int, rows: int):
        self.n, self.bands, self.rows = n, bands, rows
        random = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.factor = random[::2].astype(np.uint32) | np.uint32(1)
        self.shift = random[1::2].astype(np.uint32)

    def __call__(self, part: pa.RecordBatch) -> list:
        hashes, first = ngrams(Words(part.column("text"), SPACED), self.n)
        some = np.flatnonzero(np.diff(first))
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.empty((len(self.factor), len(some)), np.uint32)
        if len(some):
            for k, (a, b) in enumerate(zip(self.factor, self.shift, strict=True)):
                least[k] = np.minimum.reduceat(low * a + b, first[some])
        signs = least.T.astype(np.uint8)
        band = np.zeros((self.bands, len(some)), np.uint64)
        for k in range(self.bands):
            band[k] = np.uint64(k + 1)
            for row in least[k * self.rows : (k + 1) * self.rows]:
                band[k] = mix(band[k] + row)
        out_signs, out_bands = [None] * len(part), [None] * len(part)
        for i, doc in enumerate(some.tolist()):
            out_signs[doc], out_bands[doc] = signs[i].tobytes(), band[:, i].view(np.int64)
        return [pa.array(out_signs, pa.binary()), pa.array(out_bands, pa.list_(pa.int64()))]


#: Hashes of a slice's word runs, and where each text's begin.
Grams = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def word_runs(n: int) -> Grams:
    """All runs of ``n`` words between white space; shorter texts have none."""
    return lambda texts: ngrams(Words(texts, SPACED), n)


class SetWriter:
    """Appends the n-gram set of each text, in order, to a new file in ``folder``, and says where it lies."""

    def __init__(self, folder: str, grams: Grams):
        self.path, self.grams, self.end = os.path.join(folder, uuid4().hex), grams, 0

    def __call__(self, part: pa.RecordBatch) -> list:
        hashes, first = self.grams(part.column("text"))
        sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        counts = np.array([len(s) for s in sets], np.int64)
        starts = self.end + np.cumsum(counts) - counts
        with open(self.path, "ab") as file:
            for s in sets:
                file.write(s.tobytes())
        self.end += int(counts.sum())
        return [pa.array([self.path] * len(part), pa.string()), starts, counts]


def written_sets(nodes: DataFrame, texts: DataFrame, grams: Grams) -> DataFrame:
    """``node``, ``path``, ``start`` and ``grams``: where the sets of these nodes lie."""
    folder = mounted_folder(nodes.sparkSession, "ngram-sets")
    known = texts.where(member_of(nodes.select(F.xxhash64("node")).distinct(), F.xxhash64("node")))
    places = map_texts(known.dropDuplicates(["node"]), "text", ["node"], lambda: SetWriter(folder, grams), [
        T.StructField("path", T.StringType()), T.StructField("start", T.LongType()), T.StructField("grams", T.LongType())])
    return stored(places.select("row.node", "path", "start", "grams"), "ngram-places")


def read_sets(path: list[str], start: list[int], grams: list[int]) -> list[np.ndarray]:
    return [mapped(p, np.uint64)[a : a + n] if n else np.zeros(0, np.uint64) for p, a, n in zip(path, start, grams, strict=True)]


def _verified(threshold: float):
    """Keeps pairs whose sets are similar enough; rows say where the two sets lie, and are sorted by ``a``."""
    def run(batches):
        for batch in batches:
            one, two = (read_sets(*(batch.column(c + end).to_pylist() for c in ("path", "start", "grams"))) for end in ("_a", "_b"))
            sizes = np.array([[len(x), len(y)] for x, y in zip(one, two, strict=True)], np.int64).reshape(-1, 2)
            shared, nodes, at = np.zeros(len(batch)), batch.column("a").to_pylist(), 0
            while at < len(batch):
                # All partners of one text at once, or as many as fit.
                end, held = at + 1, sizes[at, 1]
                while end < len(batch) and nodes[end] == nodes[at] and held + sizes[end, 1] <= GRAMS:
                    held += sizes[end, 1]
                    end += 1
                own, others = one[at], np.concatenate(two[at:end])
                known = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
                shared[at:end] = np.add.reduceat(known, np.cumsum(sizes[at:end, 1]) - sizes[at:end, 1], dtype=np.int64)
                at = end
            alike = shared / (sizes.sum(1) - shared)
            out = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike)], names=["a", "b", "similarity"])
            yield out.filter(pa.array(alike >= threshold))
    return run


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each sorted set on the left shares with each on the right."""
    out = np.zeros((len(left), len(right)))
    steps = max(1, -(-sum(map(len, left + right)) // GRAMS))
    edges = np.array([(k << 64) // steps for k in range(1, steps)], np.uint64)

    def cut(sets: list[np.ndarray]) -> list[np.ndarray]:
        return [np.concatenate([[0], np.searchsorted(s, edges), [len(s)]]).astype(np.int64) for s in sets]

    cuts = cut(left), cut(right)
    for k in range(steps):
        # Values of one range at a time, so memory does not depend on the length of texts.
        sides = [[s[c[k] : c[k + 1]] for s, c in zip(sets, at, strict=True)] for sets, at in zip((left, right), cuts, strict=True)]
        values = [np.concatenate(side) for side in sides]
        owners = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in sides]
        both = np.intersect1d(*values)
        if not len(both):
            continue
        places = [np.minimum(np.searchsorted(both, v), len(both) - 1) for v in values]
        known = [both[p] == v for p, v in zip(places, values, strict=True)]
        for at in range(0, len(both), COLUMNS):
            held = []
            for side, owner, place, ok in zip(sides, owners, places, known, strict=True):
                here = ok & (place >= at) & (place < at + COLUMNS)
                matrix = np.zeros((len(side), min(COLUMNS, len(both) - at)), np.float32)
                matrix[owner[here], place[here] - at] = 1
                held.append(matrix)
            out += held[0] @ held[1].T
    return out


def _compare_parts(threshold: float):
    """Links between the nodes of two parts of a bucket, or within one part, that have different roots."""
    def run(table: pa.Table) -> pa.Table:
        sets = read_sets(*(table[c].to_pylist() for c in ("path", "start", "grams")))
        part, node = table["part"].to_numpy(), np.array(table["node"].to_pylist(), object)
        root = np.unique(np.array(table["root"].to_pylist(), object), return_inverse=True)[1]
        one, two = (np.flatnonzero(part == table[c][0].as_py()) for c in ("one", "two"))
        shared = shared_counts([sets[i] for i in one], [sets[i] for i in two])
        sizes = np.array([len(s) for s in sets], float)
        alike = shared / (sizes[one][:, None] + sizes[two] - shared)
        a, b = np.nonzero((alike >= threshold) & (root[one][:, None] != root[two]))
        return pa.table({"a": pa.array(node[one[a]], pa.binary()), "b": pa.array(node[two[b]], pa.binary()), "similarity": alike[a, b]})
    return run


def _alike(least: float):
    """Keeps pairs whose signatures agree in at least this share of places."""
    def run(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1) for c in ("sign_a", "sign_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least)) if len(batch) else batch.select(["a", "b"])
    return run


def text_nodes(docs: DataFrame, text: str) -> DataFrame:
    """``text`` and ``node`` (its MD5) of every row that has a text."""
    return docs.select(F.col(f"`{text}`").alias("text")).where("text is not null").withColumn("node", F.unhex(F.md5("text")))


def similar_links(docs: DataFrame, text: str, *, n: int = 5, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Verified links that connect all similar texts: ``a``, ``b`` (MD5 of each text) and ``similarity``."""
    bands, rows = banding(threshold, recall)
    texts = text_nodes(docs, text)
    signed = map_texts(texts, "text", ["node"], lambda: Signer(n, bands, rows),
                       [T.StructField("sign", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])
    nodes = stored(signed.where("sign is not null").groupBy("row.node").agg(F.first("sign").alias("sign"), F.first("bands").alias("bands")),
                   "signatures")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "bucket"), "bucket-members")
    # A signature of this length is off by more than four standard deviations once in thirty thousand pairs.
    slack = 4 * math.sqrt(threshold * (1 - threshold) / (bands * rows))
    return group_links(members, nodes.select("node", "sign"), texts, word_runs(n), threshold, threshold - slack)


def group_links(members: DataFrame, signs: DataFrame, texts: DataFrame, grams: Grams, threshold: float, least: float) -> DataFrame:
    """Verified links (``a``, ``b``, ``similarity``) that connect what is similar within each bucket.

    ``members`` has ``node``, ``bucket`` and the bucket's ``size``; pairs whose signatures agree in a
    share of fewer than ``least`` places are taken as different.
    """
    # The text that most others were derived from meets the most of them, so it makes the best hub.
    meets = members.groupBy("node").agg(F.sum("size").alias("meets"))
    central = F.max(F.struct("meets", F.xxhash64("node"), "node"))["node"]
    random = F.min(F.struct(F.xxhash64(F.lit(1), "node"), "node"))["node"]
    buckets = members.join(meets, "node").groupBy("bucket").agg(F.array_distinct(F.array(central, random)).alias("hubs"))
    met = members.join(buckets, "bucket").groupBy("node").agg(F.array_distinct(F.flatten(F.collect_set("hubs"))).alias("hubs"))
    pairs = met.select("node", F.explode("hubs").alias("hub")).where("node <> hub")
    pairs = pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    tasks = _tasks(members.sparkSession)

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.join(signs.toDF("a", "sign_a"), "a").join(signs.toDF("b", "sign_b"), "b")
        likely = stored(both.mapInArrow(_alike(least), "a binary, b binary"), "likely-pairs")
        if likely.isEmpty():
            return likely.withColumn("similarity", F.lit(None).cast("double"))
        places = written_sets(likely.select(F.explode(F.array("a", "b")).alias("node")), texts, grams)
        joined = likely.join(places.toDF("a", "path_a", "start_a", "grams_a"), "a").join(places.toDF("b", "path_b", "start_b", "grams_b"), "b")
        checked = joined.repartition(tasks, "a", "b").sortWithinPartitions("a").mapInArrow(_verified(threshold), "a binary, b binary, similarity double")
        return stored(checked, "links")

    links = verified(pairs)
    apart = unlinked_members(members, links)
    few = apart.where(F.col("size") <= SMALL)
    met = few.withColumnRenamed("node", "a").join(few.select("bucket", F.col("node").alias("b"), F.col("root").alias("other")), "bucket")
    met = met.where("a < b and root <> other").select("a", "b").distinct()
    links = links.unionByName(verified(met.join(pairs, ["a", "b"], "left_anti")))
    many = apart.where(F.col("size") > SMALL)
    if many.isEmpty():
        return links
    rest = large_bucket_links(many, texts, grams, threshold)
    return links.unionByName(rest.join(links, ["a", "b"], "left_anti"))


def _tasks(spark: SparkSession) -> int:
    """For few bytes and much work: a fixed number of tasks, as sizes alone would put all of it into one."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def unlinked_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` (node, bucket, size) of buckets that ``links`` do not connect whole, with the ``root`` of each node."""
    roots = components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = placed.groupBy("bucket").agg((F.min("root") < F.max("root")).alias("apart")).where("apart").select("bucket")
    return stored(placed.join(apart, "bucket").select("bucket", "size", "node", "root"), "unlinked-members")


def large_bucket_links(members: DataFrame, texts: DataFrame, grams: Grams, threshold: float) -> DataFrame:
    """All links between nodes that share a bucket and have different roots.

    A root with many nodes in a bucket has parts of its own, which are not compared to each other.
    """
    sets = written_sets(members, texts, grams)
    counts = members.groupBy("bucket", "root").agg(F.count("*").alias("own"))
    large = F.col("own") > PART
    part = F.when(large, F.xxhash64("root", F.pmod(F.xxhash64("node"), F.ceil(F.col("own") / PART)))).otherwise(
        F.pmod(F.xxhash64("bucket", "root"), F.ceil(F.col("size") / PART)))
    dealt = stored(members.join(counts, ["bucket", "root"]).select("bucket", part.alias("part"), F.when(large, F.col("root")).alias("only"), "node", "root"),
                   "bucket-parts")
    parts = dealt.select("bucket", "part", "only").distinct()
    pairs = parts.toDF("bucket", "one", "only").join(parts.toDF("bucket", "two", "other"), "bucket").where(
        "one <= two and coalesce(only <> other, true)").select("bucket", "one", "two")
    sides = pairs.withColumn("part", F.explode(F.array_distinct(F.array("one", "two"))))
    sent = dealt.join(sides, ["bucket", "part"]).join(sets, "node")
    found = sent.select("bucket", "one", "two", "part", "node", "root", "path", "start", "grams").repartition(_tasks(members.sparkSession), "bucket", "one", "two")
    found = found.groupBy("bucket", "one", "two").applyInArrow(_compare_parts(threshold), "a binary, b binary, similarity double")
    return stored(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity").dropDuplicates(["a", "b"]), "links")


def _count_links(threshold: float):
    """How many texts of part ``two`` each text of part ``one`` is similar to, and the other way round, class by class."""
    def run(table: pa.Table) -> pa.Table:
        sets = read_sets(*(table[c].to_pylist() for c in ("path", "start", "grams")))
        sizes, count = np.array([len(s) for s in sets], float), np.zeros(len(sets), np.int64)
        part, ends = table["part"].to_numpy(), [table[c].to_numpy() for c in ("one", "two")]
        root = np.unique(np.array(table["root"].to_pylist(), object), return_inverse=True)[1]
        order = np.argsort(root, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(root[order])) + 1):
            one, two = (own[part[own] == end[own]] for end in ends)
            shared = shared_counts([sets[i] for i in one], [sets[i] for i in two])
            alike = shared / (sizes[one][:, None] + sizes[two] - shared) >= threshold
            count[one] += alike.sum(1)
            if part[one[0]] == part[two[0]]:
                count[one] -= 1  # itself
            else:
                count[two] += alike.sum(0)
        return pa.table({"node": table["node"], "n_links": count})
    return run


def link_counts(roots: DataFrame, texts: DataFrame, grams: Grams, threshold: float) -> DataFrame:
    """``node`` and ``n_links``: how many other texts of its class each text is similar to.

    ``roots`` has ``node`` and ``root`` for every node of a class but the root itself.  A class is cut
    into parts by the sizes of its n-gram sets; parts whose sizes rule out similar texts do not meet.
    """
    nodes = stored(roots.union(roots.select("root", "root")).distinct(), "class-members")
    placed = nodes.join(written_sets(nodes, texts, grams), "node")
    sizes = nodes.groupBy("root").agg(F.count("*").alias("size"))
    place = F.row_number().over(Window.partitionBy("root").orderBy("grams", "node")) - 1
    dealt = stored(placed.join(sizes, "root").withColumn("part", F.floor(place / PART)), "class-parts")
    parts = dealt.groupBy("root", "part").agg(F.min("grams").alias("least"), F.max("grams").alias("most"), F.first("size").alias("size"))
    pairs = parts.select("root", "size", F.col("part").alias("one"), "most").join(
        parts.select("root", F.col("part").alias("two"), "least"), "root").where(F.expr("one <= two") & (F.col("most") >= threshold * F.col("least")))
    tasks = _tasks(nodes.sparkSession)
    # Many small classes share a group; two parts of a large one are a group of their own.
    pairs = pairs.withColumn("dealt", F.when(F.col("size") <= PART, F.pmod(F.xxhash64("root"), F.lit(4 * tasks))).otherwise(F.xxhash64("root", "one", "two")))
    sides = pairs.select("root", "one", "two", "dealt", F.explode(F.array_distinct(F.array("one", "two"))).alias("part"))
    sent = dealt.select("root", "part", "node", "path", "start", "grams").join(sides, ["root", "part"]).repartition(tasks, "dealt")
    found = sent.groupBy("dealt").applyInArrow(_count_links(threshold), "node binary, n_links long")
    return stored(found.groupBy("node").agg(F.sum("n_links").alias("n_links")), "link-counts")


def near_duplicates(docs: DataFrame, text: str = "text", identity: str = "doc_id", keep: list[str] | None = None, *,
                    n: int = 5, threshold: float = 0.8, recall: float = 0.99, count_links: bool = True) -> DataFrame:
    """``row`` (the columns in ``keep``), ``node`` (MD5 of the text), ``class_id``, ``n_links``, ``copies`` and ``first`` for every document.

    Documents share a class if their texts are equal or connected by verified links; its id is
    the least identity in it.  ``n_links`` counts the different texts that the text is similar to
    (0 everywhere without ``count_links``), ``copies`` the documents with exactly this text.
    ``first`` marks one document of each class.  Texts of fewer than ``n`` words are linked to
    equal texts only; NULL texts and empty ones are alone in their class.
    """
    links = similar_links(docs, text, n=n, threshold=threshold, recall=recall)
    roots = components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    if count_links:
        degree = link_counts(roots, text_nodes(docs, text), word_runs(n), threshold)
    else:
        degree = roots.select("node", F.lit(0).cast("long").alias("n_links"))
    own = F.when(F.length(text) > 0, F.unhex(F.md5(F.col(text))))
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), own.alias("node"), F.col(identity).alias("id"))
    linked = roots.join(degree, "node", "full").select("node", "root", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    texts = found.where("node is not null").groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    texts = texts.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = texts.groupBy("root").agg(F.min("least").alias("class_id"), F.min_by("node", F.struct("least", "node")).alias("leader"))
    labelled = stored(texts.join(classes, "root").select("node", "class_id", "copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                         (F.col("node") == F.col("leader")).alias("leads")), "classes")
    return found.join(labelled, "node", "left").select(
        "row", "node", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("copies"),
        (F.col("node").isNull() | (F.col("leads") & F.col("id").eqNullSafe(F.col("class_id")))).alias("first"))


def keep_first(docs: DataFrame, text: str = "text", identity: str = "doc_id", **options) -> DataFrame:
    """One document of each class, with its columns unchanged.  Rows that repeat an identity and a text count as one."""
    found = near_duplicates(docs.select(identity, text), text, identity, keep=[identity], count_links=False, **options)
    found = stored(found.select(F.xxhash64(f"row.{identity}", "node").alias("key"), "first"), "kept-keys")
    key = F.xxhash64(identity, F.when(F.length(text) > 0, F.unhex(F.md5(F.col(text)))))
    kept = docs.where(~member_of(found.where("not first").select("key"), key))
    repeated = found.where("first").groupBy("key").count().where("count > 1").select("key")
    if repeated.isEmpty():
        return kept
    again = member_of(repeated, key)
    return kept.where(~again).unionByName(kept.where(again).dropDuplicates([identity, text]))


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and how many different texts it is linked to."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return near_duplicates(docs, keep=["doc_id"]).select("row.doc_id", "class_id", "n_links", "copies")
