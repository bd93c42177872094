"""Ranking all documents for each of many short queries by the words they share.

A document's score depends only on how often it holds the queries' words and on
its length, so texts are first restricted to that vocabulary.  What is left, the
document's bag, is a few numbers for each text.  Documents with the same bag and
length norm form a class: they are brought together by a hash, told apart by the
whole bag, and scored once.  Of a class only the first documents by id can be
ranked, so no more of them are kept, and the best classes are expanded again.

Queries are taken in blocks whose vocabulary fits a worker's memory; usually one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import ALNUM, FOLDED, Words, map_texts, stored
from ledgerline.sources.tables import table_path

#: Stands for a missing document id, which sorts last.
NO_ID = (1 << 63) - 1

#: Scores that are worked out at a time: classes times words of the queries.
CELLS = 1 << 23


def _distinct_words(part: pa.RecordBatch) -> list:
    words = Words(part.column("text"), ALNUM, FOLDED)
    return [pa.array([np.unique(words.hash[a:b]).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:], strict=True)],
                     pa.list_(pa.int64()))]


class Queries:
    """A block of queries: their ids, and the words of each as places in a common vocabulary."""

    def __init__(self, rows: list[tuple]):
        words: dict[object, list[int]] = {}
        for name, hashes in rows:
            words.setdefault(name, []).extend(hashes)
        self.names = list(words)
        sets = [np.unique(np.array(h, np.int64).view(np.uint64)) for h in words.values()]
        self.vocabulary = np.unique(np.concatenate(sets))
        self.words = [np.searchsorted(self.vocabulary, s) for s in sets]

    def bags(self, part: pa.RecordBatch) -> list:
        """How many words each text has, and the vocabulary's words in it: pairs of place and count."""
        words = Words(part.column("text"), ALNUM, FOLDED)
        size = len(self.vocabulary)
        place = np.minimum(np.searchsorted(self.vocabulary, words.hash), size - 1)
        known = self.vocabulary[place] == words.hash
        keys, counts = np.unique(words.owner[known] * size + place[known], return_counts=True)
        pairs = np.stack([keys % size, counts], 1).astype("<i4")
        edges = np.searchsorted(keys, np.arange(len(part) + 1) * size)
        return [words.counts, pa.array([pairs[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())]


def _pairs(bags: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(bags.to_pylist()), "<i4").reshape(-1, 2)


def document_frequencies(bags: DataFrame, size: int) -> np.ndarray:
    """In how many documents each word of the vocabulary occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(_pairs(batch.column("bag"))[:, 0], minlength=size)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], names=["word", "n"])

    out = np.zeros(size, np.int64)
    for word, n in bags.select("bag").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        out[word] = n
    return out


class Ranking:
    """The best documents of each query among the classes one task has seen."""

    def __init__(self, queries: Queries, weights: np.ndarray, depth: int):
        self.queries, self.weights, self.depth = queries, weights, depth
        self.scores = [np.zeros(0, np.int64) for _ in queries.names]
        self.docs = [np.zeros(0, np.int64) for _ in queries.names]

    def add(self, batch: pa.RecordBatch) -> None:
        pairs, norm = _pairs(batch.column("bag")).astype(np.int64), batch.column("norm").to_numpy()
        sizes = np.array([len(b) // 8 for b in batch.column("bag").to_pylist()], np.int64)
        owner = np.repeat(np.arange(len(batch)), sizes)
        members = batch.column("members")
        counts, ids = np.asarray(members.value_lengths(), np.int64), np.asarray(members.flatten())
        first = np.cumsum(counts) - counts
        word, tf = pairs.T
        table = np.zeros((len(self.weights), len(batch)), np.int64)
        table[word, owner] = self.weights[word] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[owner]))
        for k, own in enumerate(self.queries.words):
            found = table[own].sum(0)
            # A full list takes in only what is as good as its last document.
            least = self.scores[k][-1] if len(self.scores[k]) == self.depth else 1
            chosen = np.flatnonzero(found >= least)
            if len(chosen):
                n = counts[chosen]
                at = np.arange(n.sum()) + np.repeat(first[chosen] - (np.cumsum(n) - n), n)
                scores = np.concatenate([self.scores[k], np.repeat(found[chosen], n)])
                docs = np.concatenate([self.docs[k], ids[at]])
                best = np.lexsort((docs, -scores))[: self.depth]
                self.scores[k], self.docs[k] = scores[best], docs[best]


def rank_documents(docs: DataFrame, queries: DataFrame, *, text: str = "text", identity: str = "doc_id", query: str = "item_id",
                   query_text: str = "text", depth: int = 50, most_words: int = 200_000) -> DataFrame:
    """The ``depth`` best documents of each query: ``query``, ``rank``, ``identity`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.  Each word of a
    query adds its weight, which is higher for rarer words, times a share that grows with its count
    in the document and falls with the document's length.  Documents without a word of the query
    are not ranked, so a query may have fewer than ``depth`` or none.  Equal scores are ordered by
    identity (a long), missing ones last.  Rows that repeat a document are ranked each.  Queries that share an id
    are one query with the words of all.  NULL, empty and wordless texts match nothing.
    Blocks hold about ``most_words`` different words, or a single query.
    """
    spark = docs.sparkSession
    asked = map_texts(queries, query_text, [query], lambda: _distinct_words, [T.StructField("words", T.ArrayType(T.LongType()))])
    asked = stored(asked.select(F.col("row")[query].alias("name"), "words").where(F.size("words") > 0), "query-words")
    kind = asked.schema["name"].dataType
    blocks = -(-(asked.agg(F.sum(F.size("words"))).first()[0] or 0) // most_words)
    found = spark.createDataFrame([], T.StructType([T.StructField("name", kind), T.StructField("doc", T.LongType()), T.StructField("score", T.LongType())]))
    for k in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == k).collect()
        if rows:
            found = found.union(_rank_block(docs, Queries([tuple(r) for r in rows]), text, identity, depth, found.schema))
    best = Window.partitionBy("name").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= depth)
    return ranked.select(F.col("name").alias(query), "rank", F.nullif("doc", F.lit(NO_ID)).alias(identity), "score")


def _rank_block(docs: DataFrame, queries: Queries, text: str, identity: str, depth: int, schema: T.StructType) -> DataFrame:
    """The best documents that each task found for each query of a block."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(queries)
    bags = map_texts(docs, text, [identity], lambda: shared.value.bags, [T.StructField("n", T.LongType()), T.StructField("bag", T.BinaryType())])
    bags = stored(bags.select(F.coalesce(F.col("row")[identity].cast("long"), F.lit(NO_ID)).alias("doc"), "n", "bag"), "bags")
    n_docs, n_words = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in document_frequencies(bags, len(queries.vocabulary)).tolist()])
    # A length's product with the number of documents may pass 64 bits; the quotient does not.
    norm = F.expr(f"50 + (cast(50 * n as decimal(20, 0)) * cast({n_docs} as decimal(18, 0))) div {max(1, n_words)}")
    held = bags.where(F.octet_length("bag") > 0).select("doc", "bag", norm.alias("norm")).withColumn("hash", F.xxhash64("bag", "norm"))
    same = ["hash", "bag", "norm"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("doc"))
    classes = held.withColumn("place", place).where(F.col("place") <= depth).groupBy(*same).agg(F.collect_list("doc").alias("members"))
    # Few bytes, much work: a fixed number of tasks, as sizes alone would put it into few.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking, most = Ranking(shared.value, weights, depth), max(1, CELLS // len(weights))
        for batch in batches:
            for at in range(0, len(batch), most):
                ranking.add(batch.slice(at, most))
        names = [n for n, s in zip(shared.value.names, ranking.scores, strict=True) for _ in s]
        yield pa.RecordBatch.from_arrays([pa.array(names, kind), pa.array(np.concatenate(ranking.docs)), pa.array(np.concatenate(ranking.scores))],
                                         names=["name", "doc", "score"])

    kind = pa.array([n for n in queries.names if n is not None][:1]).type
    return classes.repartition(tasks, "hash").select("bag", "norm", "members").mapInArrow(rank, schema)


def benchmark_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that are closest to each benchmark item."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return rank_documents(docs, spark.read.parquet(table_path(source_dir, "benchmark")))
