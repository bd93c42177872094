"""Running numpy code over whole texts, one Arrow batch at a time.

Texts reach the workers as Arrow string arrays.  Their UTF-8 bytes are used in
place: :func:`map_texts` hands a function one flat byte array and the position
where each text starts, in slices of bounded size, so memory does not depend on
how Spark cut its batches.  A single text longer than a slice is a slice of its
own and is never cut.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import run_dir

SLICE_BYTES = 2 << 20

#: Word characters when words are whatever stands between white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Word characters when only letters, digits and non-ASCII characters count.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each starts (one more entry at the end). NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[starts[0] : starts[-1]], starts - starts[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``most`` bytes, or a single text."""
    _, starts = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + most, side="right")) - 1)
        yield at, min(end, len(texts))
        at = end


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the workers, once in each application, so that they need no installation of it."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), root.name), "zip", root.parent, root.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def map_texts(
    df: DataFrame, text: str, keep: list[str],
    make: Callable[[], Callable[[pa.RecordBatch], list]], fields: list[T.StructField],
) -> DataFrame:
    """``row`` (a struct of the columns in ``keep``) and the columns ``make()`` computes from each text.

    ``make`` runs once for each task and returns a function from a slice (columns
    ``row`` and ``text``) to one array for each field.  Because the kept columns stay
    inside ``row``, they may carry any name.
    """
    ship_package(df.sparkSession)
    source = df.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                       F.col(f"`{text}`").cast("string").alias("text"))
    names = ["row", *[f.name for f in fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for a, b in slices(batch.column("text")):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part.column("row"), *map(_array, work(part))], names=names)

    return source.mapInArrow(run, T.StructType([source.schema["row"], *fields]))


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: A random 64-bit value for each byte; capital and small ASCII letters share theirs in FOLDED.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
FOLDED = BYTE_VALUES.copy()
FOLDED[0x41:0x5B] = FOLDED[0x61:0x7B]
STEP = np.uint64(0xD6E8FEB86659FD93)


class Words:
    """The words of a slice of texts: where they are, and a 64-bit hash of each.

    ``first[i]`` to ``first[i + 1]`` are the words of text i; ``start`` and ``end``
    are positions in the slice's bytes.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self.data, self.starts = text_bytes(texts)
        held = inside[self.data]
        opens, closes = held.copy(), held.copy()
        opens[1:] &= ~held[:-1]
        closes[:-1] &= ~held[1:]
        edges = self.starts[self.starts < len(held)]
        opens[edges] = held[edges]
        before = edges[edges > 0] - 1
        closes[before] = held[before]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.starts)
        self.hash = self._hashes(held, values)

    def _hashes(self, held: np.ndarray, values: np.ndarray) -> np.ndarray:
        lengths = self.end - self.start
        powers = np.full(int(lengths.max(initial=1)), STEP)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        out, ends, at = np.empty(len(lengths), np.uint64), np.cumsum(lengths), 0
        while at < len(lengths):
            # Some words at a time, so a very long text needs little room besides its own bytes.
            to = max(at + 1, int(np.searchsorted(ends, ends[at] - lengths[at] + SLICE_BYTES, side="right")))
            own, span = lengths[at:to], slice(self.start[at], self.end[to - 1])
            offsets = np.cumsum(own) - own
            within = np.arange(int(own.sum())) - np.repeat(offsets, own)
            sums = np.add.reduceat(values[self.data[span][held[span]]] * powers[within], offsets)
            out[at:to], at = mix(sums + own.astype(np.uint64)), to
        return out

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and where each text's runs start."""
    counts = np.maximum(words.counts - n + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    h = np.zeros(len(at), np.uint64)
    for k in range(n):
        h = mix(h + words.hash[at + k]) if k else words.hash[at]
    return h, first


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared working folder and read back, so a lost executor costs no recomputation."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
