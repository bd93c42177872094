"""Tables of 64-bit hashes and values, as sorted arrays in files that workers map into memory.

A table is cut by the leading bits of its hashes.  Tasks send sorted runs of
hashes with values to the task of each part, which adds up equal ones and writes
the part.  The files lie in a folder that every worker has mounted, so a part is
read from the page cache by all workers of a machine, and survives any of them.
"""

from __future__ import annotations

import mmap
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import ship_package
from ledgerline.session import run_dir

RUN_SCHEMA = "part int, size long, hashes binary, data binary"
WAITING = 3_000_000


def mounted_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared working folder, as a path that ``open`` understands."""
    place = urlsplit(run_dir(spark, job))
    if place.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped tables need a working folder that all workers mount, not {place.scheme}://")
    os.makedirs(place.path, exist_ok=True)
    return place.path


@lru_cache(maxsize=4096)
def mapped(path: str, kind: type) -> np.ndarray:
    """A file's values, read from memory as they are used.

    The mapping keeps no file handle (from Python 3.13 on), so their limit does not bound the
    number of files; mappings that have not been used for long are given up.
    """
    if not os.path.exists(path) or not os.path.getsize(path):
        return np.zeros(0, kind)
    options = {"trackfd": False} if sys.version_info >= (3, 13) else {}
    with open(path, "rb") as file:
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, **options), kind)


def summed(hashes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and the sums of their values (one column for each kind of value)."""
    if not len(hashes):
        return hashes, values
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[first], np.add.reduceat(values[order], first, axis=0, dtype=values.dtype)


def runs(parts: Iterable[tuple[np.ndarray, np.ndarray]], bits: int, kind: type) -> Iterator[pa.RecordBatch]:
    """Sorted runs for each part of a table.  Rows whose values are all 1 need no values."""
    held, size = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        hashes, values = summed(np.concatenate([h for h, _ in held]), np.concatenate([v for _, v in held]))
        at = (hashes >> np.uint64(64 - bits)).astype(np.int32)
        ones = (values == 1).all(axis=1)
        for chosen, plain in ((ones, True), (~ones, False)):
            keys, rest, parts_ = hashes[chosen], values[chosen], at[chosen]
            edges = np.flatnonzero(np.concatenate([[True], parts_[1:] != parts_[:-1], [True]])) if len(keys) else []
            cut = list(zip(edges[:-1], edges[1:], strict=True))
            if cut:
                yield pa.RecordBatch.from_arrays([
                    pa.array([parts_[a] for a, _ in cut], pa.int32()), pa.array([b - a for a, b in cut], pa.int64()),
                    pa.array([keys[a:b].tobytes() for a, b in cut], pa.binary()),
                    pa.array([b"" if plain else rest[a:b].astype(kind).tobytes() for a, b in cut], pa.binary())],
                    names=["part", "size", "hashes", "data"])

    for hashes, values in parts:
        held.append((hashes, values))
        size += len(hashes)
        if size >= WAITING:
            yield from flush()
            held, size = [], 0
    if size:
        yield from flush()


def write_table(sent: DataFrame, folder: str, name: str, kind: type, columns: int,
                describe: Callable[[np.ndarray], list[float]], fields: str, singles: bool = True, sent_kind: type | None = None) -> DataFrame:
    """Add up runs and write each part; returns one row of ``fields`` that describes it.

    Runs have values of ``sent_kind``, sums are of ``kind``.  Without ``singles`` hashes whose values are all 1 are left out, and read as 0.
    """
    names = [f.split()[0] for f in fields.split(",")]

    def write(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
        values = [np.frombuffer(d, sent_kind or kind).reshape(-1, columns).astype(kind) if d else np.ones((n, columns), kind)
                  for n, d in zip(table["size"].to_pylist(), table["data"].to_pylist(), strict=True)]
        hashes, values = summed(hashes, np.concatenate(values))
        # Single occurrences are most of a table, and take no room for their count.
        ones = (values == 1).all(axis=1)
        part = table["part"][0].as_py()
        for end, array in (("one", hashes[ones & singles]), ("many", hashes[~ones]), ("values", values[~ones])):
            fresh = os.path.join(folder, f".{name}-{part}-{end}-{uuid4().hex}")
            array.tofile(fresh)
            os.replace(fresh, os.path.join(folder, f"{name}-{part}.{end}"))
        return pa.table({n: [float(x)] for n, x in zip(names, describe(values), strict=True)})

    return sent.groupBy("part").applyInArrow(write, ", ".join(f"{n} double" for n in names))


class HashTable:
    """Reads a written table; hashes that it lacks have value 0."""

    def __init__(self, folder: str, name: str, bits: int, kind: type, columns: int):
        self.folder, self.name, self.bits, self.kind, self.columns = folder, name, bits, kind, columns

    def _part(self, part: int) -> tuple:
        one, many, values = (os.path.join(self.folder, f"{self.name}-{part}.{end}") for end in ("one", "many", "values"))
        return mapped(one, np.uint64), mapped(many, np.uint64), mapped(values, self.kind).reshape(-1, self.columns)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        wanted, back = np.unique(hashes, return_inverse=True)
        out = np.zeros((len(wanted), self.columns), self.kind)
        at = (wanted >> np.uint64(64 - self.bits)).astype(np.int64)
        edges = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1], [True]])) if len(wanted) else []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            one, many, values = self._part(int(at[a]))
            own = wanted[a:b]
            if len(one):
                place = np.minimum(np.searchsorted(one, own), len(one) - 1)
                out[a:b][one[place] == own] = 1
            if len(many):
                place = np.minimum(np.searchsorted(many, own), len(many) - 1)
                found = many[place] == own
                out[a:b][found] = values[place[found]]
        return out[back]


def member_of(hashes: DataFrame, of: Column) -> Column:
    """Whether the 64-bit hash ``of`` a row is among ``hashes`` (one column of longs).

    The hashes become a mapped table, so rows are tested where they are: wide rows need no
    shuffle to be filtered by a long list.
    """
    hashes, spark = hashes.toDF("hash"), hashes.sparkSession
    ship_package(spark)
    folder, bits = mounted_folder(spark, "members"), max(4, (hashes.count() >> 20).bit_length())

    def send(batches):
        keys = (batch.column("hash").to_numpy().view(np.uint64) for batch in batches)
        return runs(((k, np.ones((len(k), 1), np.uint32)) for k in keys), bits, np.uint32)

    write_table(hashes.mapInArrow(send, RUN_SCHEMA), folder, "members", np.uint32, 1, lambda v: [len(v)], "n").agg(F.sum("n")).first()

    def test(keys: pd.Series) -> pd.Series:
        table = HashTable(folder, "members", bits, np.uint32, 1)
        return pd.Series(table.get(keys.to_numpy(np.int64).view(np.uint64))[:, 0] > 0)

    return F.pandas_udf(test, "boolean")(of)
