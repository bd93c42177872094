"""Scoring texts with an interpolated, modified Kneser-Ney bigram model.

Counting takes two passes over the training texts.  The first counts words and
pairs of words.  The second looks every pair's count c up again: a pair that
occurs c times adds 1/c at each occurrence to the number of different words
before its second word, and D(c)/c to the mass that discounting frees after its
first word.  So only hashes and sums are ever sent, never the pairs' words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.hash_tables import RUN_SCHEMA, HashTable, mounted_folder, runs, summed, write_table
from ledgerline.llm.text import FOLDED, SPACED, Words, map_texts, mix, ship_package, slices
from ledgerline.sources.tables import table_path

START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)

#: Bytes of text for each part of a table.
PART_BYTES = 8 << 20


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (the words in lower case, then an end), of what precedes each, and where texts start."""
    words = Words(texts, SPACED, FOLDED)
    n = len(texts)
    first = words.first + np.arange(n + 1)
    token = np.empty(first[-1], np.uint64)
    token[np.arange(len(words.hash)) + words.owner] = words.hash
    token[first[1:] - 1] = END
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[first[:-1]] = START
    return token, before, first


def pair(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + token)


def discounts(n: list[float]) -> list[float]:
    """What is taken off counts of 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4."""
    y = n[0] / max(1.0, n[0] + 2 * n[1])
    return [float(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.1, k - 0.05)) if n[k - 1] and n[k] else 0.5 * k for k in (1, 2, 3)]


def _counts(values: np.ndarray) -> list[float]:
    """Number of entries, their sum, and how many are 1, 2, 3 and 4."""
    first = np.rint(values[:, 0])
    return [len(values), values[:, 0].sum(), *[(first == k).sum() for k in (1, 2, 3, 4)]]


FIELDS = "n, total, n1, n2, n3, n4"


@dataclass
class Model:
    """Where the tables are, and the sums over them.  Small enough to send with every task."""

    folder: str
    bits: int
    tokens: int
    distinct: int
    texts: int
    pair_discounts: list[float] | None = None
    word_discounts: list[float] | None = None
    preceded: float = 0.0
    spare: float = 1.0

    def table(self, name: str) -> HashTable:
        kind, columns = (np.float64, 2) if name == "around" else (np.uint64, 1)
        return HashTable(self.folder, name, self.bits, kind, columns)

    def counted(self, token: np.ndarray) -> np.ndarray:
        return self.table("words").get(token)[:, 0].astype(np.float64)

    def probability(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Of each token after the one before it.  All unknown words together are one token."""
        taken = np.array([0.0, *self.pair_discounts])
        less = np.array([0.0, *self.word_discounts])
        seen = self.table("pairs").get(pair(before, token))[:, 0].astype(np.float64)
        earlier = np.where(before == START, self.texts, self.counted(before))
        kinds = np.rint(self.table("around").get(token)[:, 0].astype(np.float64))
        freed = self.table("around").get(before)[:, 1].astype(np.float64)
        spare = self.spare / (self.distinct + 1)
        alone = np.maximum(kinds - less[np.minimum(kinds, 3).astype(int)], 0) / max(1.0, self.preceded) + spare
        share = np.where(earlier > 0, freed / np.maximum(earlier, 1), 1.0)
        return np.maximum(seen - taken[np.minimum(seen, 3).astype(int)], 0) / np.maximum(earlier, 1) + share * alone


def train(docs: DataFrame, text: str) -> Model:
    """Count all texts and write the model's tables.  NULL counts as an empty text."""
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(f"`{text}`").cast("string").alias("text"))
    size, texts = source.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    bits = max(4, (size // PART_BYTES).bit_length())
    folder = mounted_folder(spark, "language-model")

    def each(batches):
        for batch in batches:
            column = batch.column("text")
            yield from (tokens(column.slice(a, b - a))[:2] for a, b in slices(column))

    one = lambda h: (h, np.ones((len(h), 1), np.uint64))
    words = source.mapInArrow(lambda b: runs((one(t) for t, _ in each(b)), bits, np.uint64), RUN_SCHEMA)
    pairs = source.mapInArrow(lambda b: runs((one(pair(p, t)) for t, p in each(b)), bits, np.uint64), RUN_SCHEMA)
    total = lambda table: [x or 0 for x in table.agg(*[F.sum(f.strip()) for f in FIELDS.split(",")]).first()]
    known = total(write_table(words, folder, "words", np.uint64, 1, _counts, FIELDS))
    paired = total(write_table(pairs, folder, "pairs", np.uint64, 1, _counts, FIELDS))
    model = Model(folder, bits, int(known[1]), int(known[0]), texts, discounts(paired[2:]))

    def around(batches):
        taken = np.array([0.0, *model.pair_discounts])
        for token, before in each(batches):
            c = model.table("pairs").get(pair(before, token))[:, 0].astype(np.float64)
            freed = taken[np.minimum(c, 3).astype(int)] / c
            none = np.zeros_like(c)
            yield summed(np.concatenate([token, before]),
                         np.stack([np.concatenate([1 / c, none]), np.concatenate([none, freed])], axis=1))

    sent = source.mapInArrow(lambda b: runs(around(b), bits, np.float32), RUN_SCHEMA)
    preceded = total(write_table(sent, folder, "around", np.float64, 2, _counts, FIELDS, sent_kind=np.float32))
    model.preceded, model.word_discounts = float(paired[0]), discounts(preceded[2:])
    d, n = model.word_discounts, preceded[2:]
    # START is an entry that nothing precedes.
    more = preceded[0] - n[0] - n[1] - (1 if texts else 0)
    model.spare = (d[0] * n[0] + d[1] * n[1] + d[2] * more) / model.preceded if texts else 1.0
    return model


SCORES = [T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
          T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())]


def score(docs: DataFrame, text: str, keep: list[str], model: Model) -> DataFrame:
    """``row`` (the columns in ``keep``) and the log10 probability of each text.

    ``base_score`` uses word counts with one added to each; ``score`` is the bigram model's.
    Every text has an end token, so empty and NULL texts have a score too.
    """
    def make():
        def work(part: pa.RecordBatch) -> list:
            token, before, first = tokens(part.column("text"))
            c = model.counted(token)
            base = np.log10((c + 1) / (model.tokens + model.distinct + 1))
            best = np.log10(model.probability(before, token))
            add = lambda x: np.add.reduceat(x, first[:-1])
            return [np.diff(first), add((c > 0).astype(np.int64)), add(base), add(best)]
        return work

    return map_texts(docs, text, keep, make, SCORES)


def held_out(identity: str = "doc_id") -> Column:
    """One document in seven, by its id alone."""
    return F.crc32(F.col(identity).cast("string").cast("binary")) % 7 == 2


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents under a model trained on six in seven of them."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    model = train(docs.where(~held_out()), "text")
    return score(docs, "text", ["doc_id"], model).select(
        "row.doc_id", F.coalesce(held_out("row.doc_id"), F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
