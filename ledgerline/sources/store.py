"""Publishing tables on plain parquet.

Parquet has no ``MERGE``, ``UPDATE`` or ``DELETE``, and a query may not
overwrite the files it is reading.  A :class:`VersionedTable` therefore keeps
each state of a table in its own folder ``<root>/v=<n>``; the newest folder
with Spark's ``_SUCCESS`` marker is the current state.  Writing version n+1
never touches version n, so readers see either the old or the new state, the
old one survives a failed write, and history that cannot be rebuilt (type-2
snapshots) keeps every version.  One writer per table is assumed.

A :class:`BucketTable` also has numbered states, but deals its rows to folders
by a hash of their key.  A change reads and writes only the folders of the keys
it touches, and the state it leaves is, for every folder, the newest one written.
Where a change touches few rows of every folder, the changed rows alone can be stored.
A :class:`HistoryTable` keeps closed versions of rows apart and writes them once.

An :class:`AppendTable` adds batches as new folders, so an append never
rewrites what is stored.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.history import IS_DELETED, is_open
from ledgerline.operators.merge import latest_per_key, merge_upsert

BUCKETS_CONF = "ledgerline.table.buckets"
# Tables are written once and kept, so smaller files are worth some CPU time.
CODEC = "zstd"

_VERSION = re.compile(r"^v=(\d+)(?:-retry-[0-9a-f]+)?$")
_FULL = re.compile(r"^full=(\d+)(?:-retry-[0-9a-f]+)?$")
_CHANGE = re.compile(r"^part=(\d+)(?:-retry-[0-9a-f]+)?$")
_ROWS = re.compile(r"^rows=(\d+)(?:-retry-[0-9a-f]+)?$")
_SCHEMA = re.compile(r"^schema=(\d+)(?:-retry-[0-9a-f]+)?$")
_BATCH = re.compile(r"^batch=(\d+)(?:-retry-[0-9a-f]+)?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _complete_children(spark: SparkSession, root: str, pattern: re.Pattern) -> list[tuple[int, str]]:
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hroot):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        m = pattern.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(m.group(1)), f"{root.rstrip('/')}/{name}"))
    return sorted(found)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly ``schema``'s columns, in order and type."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _unused(spark: SparkSession, path: str) -> str:
    """``path``, or a name beside it if a failed earlier attempt left files there; those stay."""
    fs, hpath = _fs(spark, path)
    return f"{path}-retry-{uuid.uuid4().hex[:8]}" if fs.exists(hpath) else path


class VersionedTable:
    """A parquet table whose states are numbered folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        return [v for v, _ in _complete_children(self.spark, self.root, _VERSION)]

    def exists(self) -> bool:
        return bool(self.versions())

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def read(self, version: int | None = None) -> DataFrame:
        """The given version, by default the newest complete one."""
        found = _complete_children(self.spark, self.root, _VERSION)
        if not found:
            raise FileNotFoundError(f"no complete version under {self.root}")
        if version is None:
            return self.spark.read.parquet(found[-1][1])
        paths = dict(found)
        if version not in paths:
            raise FileNotFoundError(f"version {version} of {self.root} is missing or incomplete")
        return self.spark.read.parquet(paths[version])

    def schema(self) -> T.StructType:
        return self.read().schema

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        existing = self.versions()
        version = (existing[-1] + 1) if existing else 1
        df.write.mode("errorifexists").parquet(_unused(self.spark, self.path(version)), compression=CODEC)
        return version

    def merge(self, updates: DataFrame, key: str, stored_columns: list[Column] | None = None) -> int:
        """Publish the rows with ``updates`` merged in by key; ``stored_columns`` reshapes stored rows first."""
        stored = self.read().select(*(stored_columns or ["*"]))
        return self.publish(merge_upsert(stored, updates, key))

    def insert_overwrite(self, df: DataFrame) -> int:
        """Replace every row at once, keeping the table's columns and types."""
        return self.publish(conform(df, self.schema()))


class PartedTable(VersionedTable):
    """A table in folders by a value of each row, of which a new state writes only some.

    A state is ``full=<n>`` or ``part=<n>``: the whole table, or what changed.  Nothing is
    overwritten, so earlier states stay readable and a stopped write changes nothing.  Columns
    are kept apart from the rows: files written before a column existed read as NULL there, and
    need no rewriting.  Publish the whole table now and then, so that states do not pile up.
    """

    #: The column that names a row's folder.
    PART = "__part"

    def _part(self) -> Column:
        raise NotImplementedError

    def _states(self, pattern: re.Pattern, version: int | None) -> list[tuple[int, str]]:
        return [(n, p) for n, p in _complete_children(self.spark, self.root, pattern) if version is None or n <= version]

    def versions(self) -> list[int]:
        return sorted(n for kind in (_FULL, _CHANGE, _ROWS) for n, _ in self._states(kind, None))

    def _written(self, version: int | None) -> list[tuple[str, str]]:
        """Name and path of every folder written since the last full state, oldest first."""
        start = self._states(_FULL, version)[-1:]
        if not start:
            raise FileNotFoundError(f"no complete version under {self.root}")
        found = []
        for _, path in start + [s for s in self._states(_CHANGE, version) if s[0] > start[0][0]]:
            fs, hpath = _fs(self.spark, path)
            names = sorted(s.getPath().getName() for s in fs.listStatus(hpath))
            found += [(n.split("=")[1], f"{path}/{n}") for n in names if n.startswith(f"{self.PART}=")]
        return found

    def schema(self, version: int | None = None) -> T.StructType:
        return self.spark.read.parquet(self._states(_SCHEMA, version)[-1][1]).schema

    def _read(self, paths: list[str], version: int | None) -> DataFrame:
        if version is not None and version not in self.versions():
            raise FileNotFoundError(f"version {version} of {self.root} is missing or incomplete")
        schema = self.schema(version)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next state of the whole table."""
        return self._write("full", df, (self.versions() or [0])[-1] + 1)

    def _write(self, kind: str, df: DataFrame, version: int) -> int:
        columns = [(f.name, f.dataType) for f in df.schema.fields]
        known = self._states(_SCHEMA, version)
        if not known or columns != [(f.name, f.dataType) for f in self.schema(version).fields]:
            self.spark.createDataFrame([], df.schema).write.parquet(_unused(self.spark, f"{self.root}/schema={version:06d}"))
        # Tasks write to the folders of the rows they hold: moving the whole table for fewer files would cost more.
        df.withColumn(self.PART, self._part()).write.partitionBy(self.PART).parquet(
            _unused(self.spark, f"{self.root}/{kind}={version:06d}"), compression=CODEC)
        return version


class BucketTable(PartedTable):
    """A table in folders by a hash of ``key``, so a change costs only the folders it touches.

    ``buckets``, the number of folders, is fixed for the life of the table; the session's
    ``ledgerline.table.buckets`` by default.

    A state ``rows=<n>`` holds nothing but the rows that changed (:meth:`change_rows`); reading takes
    the latest row of every key.  The next change of whole folders writes the table in full.
    """

    #: The state that stored a changed row; 0 for rows in folders.
    STATE = "__state"

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int | None = None):
        super().__init__(spark, root)
        self.key, self.buckets = key, buckets or int(spark.conf.get(BUCKETS_CONF, "16"))

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(self.buckets))

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The newest folder of every bucket as of a version."""
        return {int(name): path for name, path in self._written(version)}

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets of these keys; never more numbers than the table has buckets."""
        return [r[0] for r in keys.select(self._part()).distinct().collect()]

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The rows as of a version, by default the newest; of all buckets or only some."""
        rows = self._read([p for b, p in self.folders(version).items() if buckets is None or b in buckets], version)
        changed = self._changed_rows(version)
        if changed is None:
            return rows
        latest = latest_per_key(changed, self.key, [self.STATE]).drop(self.STATE)
        return merge_upsert(rows, latest if buckets is None else latest.where(self._part().isin(buckets)), self.key)

    def _changed_rows(self, version: int | None) -> DataFrame | None:
        """The rows that :meth:`change_rows` stored since the last full state, or None."""
        full = self._states(_FULL, version)[-1][0]
        paths = [path for n, path in self._states(_ROWS, version) if n > full]
        return self.spark.read.schema(self.schema(version).add(self.STATE, T.IntegerType())).parquet(*paths) if paths else None

    def stored(self, version: int | None = None) -> DataFrame:
        """All rows stored since the last full state, with the state of each; rows replaced by later states are among them."""
        rows = self._read(list(self.folders(version).values()), version).withColumn(self.STATE, F.lit(0))
        changed = self._changed_rows(version)
        return rows if changed is None else rows.unionByName(changed)

    def change(self, keys: DataFrame, next_rows: Callable[[DataFrame], DataFrame], version: int | None = None) -> int:
        """Replace the buckets of ``keys`` by what ``next_rows`` makes of their rows.

        ``next_rows`` leaves no bucket without rows.  With a ``version``, a change that is already
        complete is not made again, and it goes on from the state before that version.  Without
        keys no state is written.
        """
        done = self.versions()
        if version in done:
            return version
        version = version or done[-1] + 1
        touched = self.touched(keys)
        if not touched:
            return done[-1]
        before = max(n for n in done if n < version)
        if self._changed_rows(before) is not None:
            return self._write("full", next_rows(self.read(before)), version)
        return self._write("part", next_rows(self.read(before, touched)), version)

    def change_rows(self, keys: DataFrame, next_rows: Callable[[DataFrame], DataFrame], version: int | None = None) -> int:
        """Replace the rows of ``keys`` by what ``next_rows`` makes of them, and store only those.

        Keys are unique and not NULL, and no row is removed.  A state is written even if nothing
        changed.  Keep ``keys`` in a stored table: Spark then knows when they are few, and looks them
        up without moving the rows.  A ``version`` means the same as in :meth:`change`.
        """
        done = self.versions()
        if version in done:
            return version
        version = version or done[-1] + 1
        before = max(n for n in done if n < version)
        theirs = self.stored(before).join(keys.select(self.key), self.key, "left_semi")
        rows = conform(next_rows(latest_per_key(theirs, self.key, [self.STATE]).drop(self.STATE)), self.schema(before))
        rows.withColumn(self.STATE, F.lit(version)).write.parquet(_unused(self.spark, f"{self.root}/rows={version:06d}"))
        return version

    def merge(self, updates: DataFrame, key: str, stored_columns: list[Column] | None = None) -> int:
        stored = {f.name: f.dataType for f in self.schema().fields}
        if any(stored.get(f.name, f.dataType) != f.dataType for f in updates.schema.fields):
            return super().merge(updates, key, stored_columns)  # stored files have another type
        return self.change(updates, lambda rows: merge_upsert(rows.select(*(stored_columns or ["*"])), updates, key))


class HistoryTable(PartedTable):
    """A type-2 history whose closed versions are written once.

    A version of a row that is closed never changes again.  Every run therefore writes the open
    versions anew and adds those it closed; what was closed before is neither read nor copied.
    """

    def _part(self) -> Column:
        return F.when(is_open(), "open").otherwise("closed")

    def read(self, version: int | None = None) -> DataFrame:
        """All versions as of a run, by default the latest."""
        written = self._written(version)
        current = [path for name, path in written if name == "open"][-1:]
        return self._filled(self._read([path for name, path in written if name == "closed"] + current, version))

    def open_rows(self) -> DataFrame:
        """The open versions after the latest run."""
        return self._filled(self._read([path for name, path in self._written(None) if name == "open"][-1:], None))

    @staticmethod
    def _filled(rows: DataFrame) -> DataFrame:
        # Versions stored before deletions were tracked were none.
        return rows.fillna(False, [IS_DELETED]) if IS_DELETED in rows.columns else rows

    def add_run(self, rows: DataFrame) -> int:
        """Store the outcome of a run over the open versions: those open now, and those it closed."""
        return self._write("part", rows, self.versions()[-1] + 1)


class AppendTable:
    """A parquet table stored as numbered batches under ``root``.

    Appending writes a new ``batch=<n>`` folder and never rewrites a stored
    batch.  Appending with an explicit number is idempotent: a batch that is
    already complete is left alone, so a replayed micro-batch writes nothing
    twice.  Each row carries its batch number in ``__batch``; reads take
    complete batches only and drop that column unless asked for it.
    """

    BATCH_COLUMN = "__batch"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _complete(self) -> list[tuple[int, str]]:
        return _complete_children(self.spark, self.root, _BATCH)

    def batches(self) -> list[int]:
        return [n for n, _ in self._complete()]

    def exists(self) -> bool:
        return bool(self._complete())

    def has_batch(self, number: int) -> bool:
        return number in self.batches()

    def read(self, upto: int | None = None, with_batch: bool = False, after: int | None = None) -> DataFrame:
        """Complete batches numbered above ``after`` and up to ``upto``."""
        found = [(n, p) for n, p in self._complete()
                 if (upto is None or n <= upto) and (after is None or n > after)]
        if not found:
            raise FileNotFoundError(f"no complete batch under {self.root}")
        df = self.spark.read.parquet(*[p for _, p in found])
        return df if with_batch else df.drop(self.BATCH_COLUMN)

    def append(self, df: DataFrame, number: int | None = None) -> int:
        """Write ``df`` as batch ``number`` (default: the next one); return the number."""
        found = self._complete()
        if number is None:
            number = (found[-1][0] + 1) if found else 1
        elif number in dict(found):
            return number
        path = f"{self.root}/batch={number:06d}"
        fs, hpath = _fs(self.spark, path)
        if fs.exists(hpath):
            # An earlier attempt of this batch stopped before committing; its
            # files stay where they are and this attempt writes beside them.
            path = f"{self.root}/batch={number:06d}-retry-{uuid.uuid4().hex[:8]}"
        df.withColumn(self.BATCH_COLUMN, F.lit(number)).write.mode("errorifexists").parquet(path)
        return number


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view, recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, table: VersionedTable) -> DataFrame:
    """Rebuild a stored table from ``df`` and return the stored rows."""
    table.publish(df)
    return table.read()
