"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target in words.  It is met with whole passes over the
source first; what remains is a fraction of it.  For the fraction every document
draws an exponential key divided by its quality weight (the sampling scheme of
Efraimidis and Spirakis: smallest keys first), and keys are taken until their
documents' sizes add up to what remains.  The cut is found from sums over key
ranges, so no source is ever sorted as a whole, and a document needs nothing but
its source's cut to know how often it is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerline.llm.text import stored
from ledgerline.sources.tables import table_path

#: Ranges that a source's keys are cut into.
RANGES = 4096


def word_count(text: str) -> Column:
    """Number of words between white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def clean_share(text: str) -> Column:
    """A quality weight: the share of characters that are no symbols, at least a twentieth."""
    n = F.length(text)
    kept = F.length(F.translate(F.col(text), "#*$%&|<>{}[]\\^~=_@", ""))
    return F.coalesce(F.greatest(F.lit(0.05), kept / F.nullif(n, F.lit(0))), F.lit(1.0))


def sampling_key(identity: list[str], weight: Column, seed: int) -> Column:
    """An exponential key over ``weight``, the same in every run for the same identity."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in identity]), 11).cast("double")
    return -F.log((bits + 0.5) / F.lit(float(1 << 53))) / weight


def key_range(key: Column) -> Column:
    return F.floor((1 - F.exp(-key)) * RANGES).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """Targets for sources (columns ``source``, ``source_size``) that add up to ``total`` times all sizes.

    Sources in the order of their names, NULL last, weigh ``weights`` in turn.  A target
    stops at ``most`` times its source's size, and the excess goes to the others by weight.
    With sources ordered by the share at which they stop, that share is found with running sums.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    stops = F.col("source_size") * most / F.col("weight")
    by_stop = W.orderBy("stop", F.col("source").asc_nulls_last())
    before, after = by_stop.rowsBetween(W.unboundedPreceding, -1), by_stop.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy(F.lit(0))
    share = ((F.sum("source_size").over(everything) * total - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most)
             / F.sum("weight").over(after))
    shared = weighed.withColumn("stop", stops).withColumn("share", share)
    level = F.min(F.when(F.col("share") <= F.col("stop"), F.struct("stop", "share"))).over(everything)["share"]
    target = F.least(F.col("source_size") * most, F.coalesce(level * F.col("weight"), F.col("source_size") * most))
    return shared.select("source", "source_size", target.alias("target"))


def sampling_plan(features: DataFrame, targets: DataFrame) -> DataFrame:
    """How each source meets its target: ``passes`` over all of it, then keys up to a cut.

    ``features`` has ``source``, ``size`` and ``key`` of every document.  Keys in ranges
    below ``cut_range`` are taken, and in that range those up to ``cut_key``.
    """
    plan = targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    ranged = features.withColumn("at", key_range(F.col("key")))
    sums = ranged.groupBy("source", "at").agg(F.sum("size").alias("size"))
    running = W.partitionBy("source").orderBy("at").rowsBetween(W.unboundedPreceding, 0)
    sums = sums.withColumn("upto", F.sum("size").over(running))
    cut = (sums.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
           .where("upto >= rest and upto - size < rest")
           .groupBy(F.col("s.source").alias("source")).agg(F.min_by(F.struct("at", (F.col("upto") - F.col("size")).alias("below"), "rest"), "at").alias("c"))
           .select("source", F.col("c.at").alias("cut_range"), "c.below", "c.rest"))
    inside = (ranged.alias("r").join(cut.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("at") == F.col("cut_range")))
              .select("r.source", "key", "size", "below", "rest"))
    upto = F.sum("size").over(W.partitionBy("source").orderBy("key")) + F.col("below")
    nearest = (inside.withColumn("off", F.abs(upto - F.col("rest"))).where(F.col("off") <= F.abs(F.col("below") - F.col("rest")))
               .groupBy("source").agg(F.min_by("key", F.struct("off", "key")).alias("cut_key")))
    return (plan.alias("p").join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
            .join(nearest.alias("n"), F.col("p.source").eqNullSafe(F.col("n.source")), "left")
            .select("p.source", "source_size", "target", "passes", "cut_range", "cut_key"))


def copies(key: Column) -> Column:
    """How often a document with this key is taken, given its source's plan."""
    at = key_range(key)
    chosen = (at < F.col("cut_range")) | ((at == F.col("cut_range")) & (key <= F.col("cut_key")))
    return (F.col("passes") + F.coalesce(chosen, F.lit(False)).cast("int")).cast("int")


def plan_mix(docs: DataFrame, *, text: str = "text", source: str = "source", identity: tuple[str, ...] = ("doc_id",),
             weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Features of every document (identity, ``source``, ``size``, ``key``) and the plan of every source.

    NULL and empty texts have size 0; NULL is a source like any other; rows that repeat an
    identity share its key, so they are taken together.  Both tables are stored, and hold no text.
    """
    key = sampling_key(list(identity), clean_share(text), seed)
    features = stored(docs.select(F.struct(*identity).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"),
                                  key.alias("key")), "mix-features")
    sizes = features.groupBy("source").agg(F.sum("size").alias("source_size"))
    return features, stored(sampling_plan(features, source_targets(sizes, weights, total, most)), "mix-plan")


def mix_sources(docs: DataFrame, *, text: str = "text", source: str = "source", identity: tuple[str, ...] = ("doc_id",),
                seed: int = 17, **options) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, with its columns unchanged."""
    _, plan = plan_mix(docs, text=text, source=source, identity=identity, seed=seed, **options)
    key = sampling_key(list(identity), clean_share(text), seed)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source).alias("of"), key.alias("key"))
    taken = rows.join(plan, F.col("of").eqNullSafe(F.col("source")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), copies(F.col("key"))))).select("row.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    features, plan = plan_mix(spark.read.parquet(table_path(source_dir, "documents")))
    joined = features.alias("f").join(plan.alias("p"), F.col("f.source").eqNullSafe(F.col("p.source")))
    return joined.select("f.id.doc_id", "size", "source_size", "target",
                         (copies(F.col("key")) * F.col("size")).alias("taken"), "f.source")
