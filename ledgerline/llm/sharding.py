"""Cutting a corpus into shards that fit a byte limit, by extendible hashing.

Documents are placed by the leading bits of a hash.  The directory starts with
just enough bits for the corpus; only buckets over the limit are split on one
more bit, again and again, until each fits.  A shard is named by its bits, so a
corpus that grows later splits the shards that overflow and leaves the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import stored
from ledgerline.sources.tables import table_path

#: 64 MiB of text: a shard that a data loader can fetch while it reads another.
LIMIT = 64 << 20


def prefix(h: Column, bits) -> Column:
    """The first ``bits`` bits of a 64-bit hash."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", h, (64 - bits).cast("int")))


def bits_name(kind: str, value: Column, bits: Column) -> Column:
    return F.concat(F.lit(kind), F.when(bits > 0, F.lpad(F.bin(value), bits, "0")).otherwise(""))


def shard_directory(sizes: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Shards for rows of ``hash`` and ``bytes``, grouped by their first bits; and how many bits those are."""
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    first = max(0, (total // limit).bit_length() - 1)
    bits, open_, shards = first, sizes, []
    while bits <= 64:
        at = prefix(F.col("hash"), bits)
        sums = open_.groupBy(at.alias("value")).agg(F.sum("bytes").alias("bytes"), (F.min("hash") < F.max("hash")).alias("splits"))
        over = F.col("splits") & (F.col("bytes") > limit)
        level = stored(sums.select("value", "bytes", over.alias("over"), F.lit(bits).alias("bits")), "shard-directory")
        shards.append(level.where("not over"))
        split = level.where("over").select("value")
        if split.isEmpty():
            break
        open_ = sizes.join(split, at == F.col("value"), "left_semi")
        bits += 1
    leaves = reduce(DataFrame.unionAll, shards)
    top = F.call_function("shiftrightunsigned", F.col("value"), F.col("bits") - first)
    return stored(leaves.groupBy(top.alias("top")).agg(F.collect_list(F.struct("bits", "value", "bytes")).alias("shards")),
                  "shard-directory"), first


def number_copies(rows: DataFrame, limit: int) -> DataFrame:
    """Deal the rows of each ``name`` to shards within the limit, and name these ``shard``.

    Rows are numbered by the task that holds them and their place there, so a name with a third of
    all rows is never gathered.  They are stored with that place first: it must not change when a
    task is run again.
    """
    fixed = stored(rows.withColumn("at", F.monotonically_increasing_id()), "shard-copies").withColumn("task", F.shiftright("at", 33))
    counts = fixed.groupBy("name", "task").agg(F.count("*").alias("n"), F.max("n_bytes").alias("most"))
    before = Window.partitionBy("name").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("name", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
                            F.max("most").over(Window.partitionBy("name")).alias("most"))
    place = F.col("offset") + F.row_number().over(Window.partitionBy("name", "task").orderBy("at")) - 1
    each = F.greatest(F.lit(1), F.expr(f"{limit} div most"))
    number = F.format_string("-%012d", F.floor(place / each).cast("long"))
    return fixed.join(offsets, ["name", "task"]).withColumn("shard", F.concat("name", number)).select(
        "row", "n_bytes", "shard", F.sum("n_bytes").over(Window.partitionBy("shard")).alias("shard_bytes"))


def assign_shards(docs: DataFrame, text: str = "text", limit: int = LIMIT, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns in ``keep``, by default all), ``n_bytes``, ``shard`` and ``shard_bytes``.

    Sizes are bytes of UTF-8 text; NULL has none.  Every shard holds at most ``limit`` bytes, but
    for a document larger than that, which is a shard of its own.  Rows that are equal in every
    column share all bits of their hash; where they pass the limit they are dealt to numbered
    shards.  The same rows get the same shards in every run.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # A hash passes over NULLs, so where they are is hashed as well.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), size.alias("n_bytes"),
                       F.xxhash64(*columns, *[c.isNull() for c in columns]).alias("hash"))
    sizes = stored(rows.select("hash", F.col("n_bytes").alias("bytes")), "shard-sizes")
    directory, bits = shard_directory(sizes.where(F.col("bytes") <= limit), limit)
    large = F.col("n_bytes") > limit
    placed = rows.join(directory, (prefix(F.col("hash"), bits) == F.col("top")) & ~large, "left")
    own = F.filter("shards", lambda s: prefix(F.col("hash"), s.bits) == s.value)[0]
    named = placed.withColumn("own", F.when(~large, own)).select(
        "row", "n_bytes", F.col("own.bytes").alias("shard_bytes"),
        F.when(large, bits_name("document-", F.col("hash"), F.lit(64))).otherwise(bits_name("bits-", F.col("own.value"), F.col("own.bits"))).alias("name"))
    fitting = named.where(F.col("shard_bytes") <= limit).select("row", "n_bytes", F.col("name").alias("shard"), "shard_bytes")
    if sizes.where(F.col("bytes") > limit).isEmpty() and directory.where(F.exists("shards", lambda s: s.bytes > limit)).isEmpty():
        return fitting
    return fitting.unionByName(number_copies(named.where(large | (F.col("shard_bytes") > limit)).drop("shard_bytes"), limit))


def write_shards(assigned: DataFrame, path: str) -> None:
    """One folder for each shard; a task writes whole shards."""
    assigned.select("row.*", "shard").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return assign_shards(docs, keep=["doc_id"]).select("row.doc_id", "n_bytes", "shard", "shard_bytes")
