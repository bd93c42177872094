"""Removing passages that occur more than once anywhere in the corpus, to the byte.

A string of ``length`` bytes is judged by a hash of its content.  Sending one for
every position would be eight times the corpus, so each string is assigned to an
anchor: the least hash of 16 bytes inside it.  Equal strings have the same
anchor at the same place.  Neighbouring strings share an anchor, and with it a
context that holds them all:

1. Contexts are counted, and with each the 16 bytes and what surrounds them on
   the left or right, which any string of the anchor must contain.
2. A context that occurs twice repeats all its strings.  One whose surroundings
   occur once repeats none.  Only where different contexts share surroundings,
   at the edges of a repeated passage, are single strings sent and counted.
3. Every text looks its contexts and strings up and drops what is repeated.

Sorted runs of hashes are exchanged, and the tables they add up to are mapped
into the workers' memory, so no text is ever moved.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.hash_tables import RUN_SCHEMA, HashTable, mounted_folder, runs, write_table
from ledgerline.llm.text import BYTE_VALUES, STEP, map_texts, mix, ship_package, slices, text_bytes
from ledgerline.sources.tables import table_path

GRAM = 16
PART_BYTES = 8 << 20
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the power of 0 to n - 1, modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(n, base)
        known[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(known)
    return known[:n]


class Strings:
    """All strings of ``length`` bytes in a slice of texts, grouped by anchor.

    Group g has the strings that start at ``low[g]`` to ``high[g]``; their anchor is at ``anchor[g]``.
    """

    def __init__(self, texts: pa.Array, length: int):
        self.length = length
        self.data, self.starts = text_bytes(texts)
        n = len(self.data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * powers(STEP, n), out=self.sums[1:])
        reach = length - GRAM + 1
        start = np.arange(max(0, n - length + 1))
        ends = self.starts[np.searchsorted(self.starts, start, side="right")] if len(start) else start
        start = start[start + length <= ends]
        if not len(start):
            self.low = self.high = self.anchor = np.zeros(0, np.int64)
            return
        grams = np.full(-(-n // reach) * reach, np.iinfo(np.uint64).max)
        at = np.arange(n - GRAM + 1)
        grams[at] = (self.hash(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        blocks = grams.reshape(-1, reach)
        up_to = np.minimum.accumulate(blocks, axis=1).ravel()
        onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(onward[start], up_to[start + reach - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)]))
        self.low, self.anchor = start[first], anchor[first]
        self.high = start[np.concatenate([first[1:], [len(start)]]) - 1]

    def hash(self, a: np.ndarray, b: np.ndarray, kind: int = 0) -> np.ndarray:
        """Hashes of the bytes from a to b; different kinds never meet."""
        return mix((self.sums[b] - self.sums[a]) * powers(BACK, len(self.sums))[a] + np.uint64(kind * 0x632BE59BD9B4E019 & (1 << 64) - 1))

    def contexts(self) -> np.ndarray:
        return self.hash(self.low, self.high + self.length, 1)

    def surroundings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Groups with strings that hold the bytes after their anchor, and hashes of those; the same for before."""
        half = (self.length - GRAM) // 2
        after = np.flatnonzero(self.high >= self.anchor - half)
        before = np.flatnonzero(self.low <= self.anchor - half)
        a, b = self.anchor[after], self.anchor[before]
        return after, self.hash(a, a + self.length - half, 2), before, self.hash(b - half, b + GRAM, 3)

    def open(self, counts: HashTable) -> tuple[np.ndarray, np.ndarray]:
        """Which groups' contexts are repeated, and the starts of strings that must be judged one by one."""
        half = (self.length - GRAM) // 2
        own = np.maximum(counts.get(self.contexts())[:, 0], 1)
        after, right, before, left = self.surroundings()
        low, high = np.full(len(own), 1), np.zeros(len(own), np.int64)
        mixed = before[counts.get(left)[:, 0] > own[before]]
        low[mixed], high[mixed] = self.low[mixed], np.minimum(self.high[mixed], self.anchor[mixed] - half)
        mixed = after[counts.get(right)[:, 0] > own[after]]
        fresh = high[mixed] < low[mixed]
        low[mixed] = np.where(fresh, np.maximum(self.low[mixed], self.anchor[mixed] - half), low[mixed])
        high[mixed] = self.high[mixed]
        return own > 1, spread(low, high)


def spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each low to its high."""
    sizes = np.maximum(high - low + 1, 0)
    return np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)


@dataclass
class Repeats:
    """Where the tables of repeated contexts and strings are."""

    folder: str
    bits: int
    length: int

    def table(self, name: str) -> HashTable:
        return HashTable(self.folder, name, self.bits, np.uint64, 1)


def find_repeats(docs: DataFrame, text: str, length: int = 200) -> Repeats:
    """Count contexts and strings of all texts; ``length`` is at least 16."""
    if length < GRAM:
        raise ValueError(f"repeats are found from {GRAM} bytes on")
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(f"`{text}`").cast("string").alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = Repeats(mounted_folder(spark, "repeats"), max(4, (size // PART_BYTES).bit_length()), length)

    def each(batches):
        for batch in batches:
            column = batch.column("text")
            yield from (Strings(column.slice(a, b - a), length) for a, b in slices(column))

    def contexts(batches):
        for strings in each(batches):
            _, right, _, left = strings.surroundings()
            yield ones(np.concatenate([strings.contexts(), right, left]))

    def edges(batches):
        for strings in each(batches):
            _, at = strings.open(found.table("contexts"))
            yield ones(strings.hash(at, at + length, 4))

    for name, hashes in (("contexts", contexts), ("strings", edges)):
        sent = source.mapInArrow(lambda batches, hashes=hashes: runs(hashes(batches), found.bits, np.uint64), RUN_SCHEMA)
        write_table(sent, found.folder, name, np.uint64, 1, lambda values: [len(values)], "n", singles=False).agg(F.sum("n")).first()
    return found


def ones(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes, np.ones((len(hashes), 1), np.uint64)


FIELDS = [T.StructField("n_bytes", T.LongType()), T.StructField("spans", T.ArrayType(T.LongType())),
          T.StructField("kept", T.BinaryType())]


def remove_repeats(docs: DataFrame, text: str, keep: list[str], repeats: Repeats) -> DataFrame:
    """``row`` (the columns in ``keep``), ``n_bytes``, ``spans`` and ``kept`` for every text.

    ``spans`` are the first and last-plus-one byte of each removed run, flat; ``kept`` are the
    other bytes.  Every occurrence of a repeated string is removed, the first included.  Texts
    shorter than a string, empty and NULL ones lose nothing.  Bytes are not characters: a
    span may end inside one.
    """
    def work(part: pa.RecordBatch) -> list:
        strings = Strings(part.column("text"), repeats.length)
        whole, at = strings.open(repeats.table("contexts"))
        at = at[repeats.table("strings").get(strings.hash(at, at + repeats.length, 4))[:, 0] > 1]
        change = np.zeros(len(strings.data) + 1, np.int64)
        np.add.at(change, np.concatenate([strings.low[whole], at]), 1)
        np.add.at(change, np.concatenate([strings.high[whole], at]) + repeats.length, -1)
        gone = np.cumsum(change)[:-1] > 0
        spans, kept = [], []
        for a, b in zip(strings.starts[:-1], strings.starts[1:], strict=True):
            own = gone[a:b]
            spans.append(np.flatnonzero(np.diff(np.concatenate([[0], own.astype(np.int8), [0]]))) if own.any() else [])
            kept.append((strings.data[a:b][~own] if len(spans[-1]) else strings.data[a:b]).tobytes())
        return [np.diff(strings.starts), pa.array(spans, pa.list_(pa.int64())), pa.array(kept, pa.binary())]

    return map_texts(docs, text, keep, lambda: work, FIELDS)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses when strings of 200 bytes that occur twice or more are removed."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    found = remove_repeats(docs, "text", ["doc_id"], find_repeats(docs, "text"))
    sign = F.transform("spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return found.select("row.doc_id", "n_bytes", F.aggregate(sign, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_removed"),
                        (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
