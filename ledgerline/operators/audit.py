"""Reconciling one relation against another."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = [
    "column_name", "perfect_match", "null_in_a", "null_in_b",
    "missing_from_a", "missing_from_b", "conflicting_values",
]

# Parts of the keys whose checksums are compared before rows; their numbers fit in a broadcast.
KEY_PARTS = 65536


def row_counts(relations: Mapping[str, DataFrame]) -> DataFrame:
    """``relation_name, total_records`` for each named relation."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("total_records")).select(
            F.lit(name).alias("relation_name"), "total_records"
        )
        for name, df in relations.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def compare_all_columns(a: DataFrame, b: DataFrame, primary_key: str,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Per column, how rows matched on ``primary_key`` agree.

    One full outer join and a single aggregation of conditional counts, then
    one row per column.  For keys on both sides a value is a perfect match
    (equal or both NULL), NULL only in a, NULL only in b, or a conflict (two
    different non-NULL values); keys on one side count as missing from the
    other.  The six counts add up to the joined row count.  Keys must be
    unique and non-NULL on each side.
    """
    columns = list(columns or a.columns)
    joined = a.select(*columns).alias("a").join(
        b.select(*columns).alias("b"), F.col(f"a.{primary_key}") == F.col(f"b.{primary_key}"), "full"
    )
    in_a = F.col(f"a.{primary_key}").isNotNull()
    in_b = F.col(f"b.{primary_key}").isNotNull()
    both = in_a & in_b
    aggs = [
        F.count_if(~in_a).alias("__missing_from_a"),
        F.count_if(~in_b).alias("__missing_from_b"),
    ]
    for i, c in enumerate(columns):
        va, vb = F.col(f"a.{c}"), F.col(f"b.{c}")
        aggs += [
            F.count_if(both & va.eqNullSafe(vb)).alias(f"__m{i}"),
            F.count_if(both & va.isNull() & vb.isNotNull()).alias(f"__na{i}"),
            F.count_if(both & va.isNotNull() & vb.isNull()).alias(f"__nb{i}"),
            F.count_if(both & va.isNotNull() & vb.isNotNull() & (va != vb)).alias(f"__c{i}"),
        ]
    totals = joined.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__m{i}").alias("perfect_match"),
            F.col(f"__na{i}").alias("null_in_a"),
            F.col(f"__nb{i}").alias("null_in_b"),
            F.col("__missing_from_a").alias("missing_from_a"),
            F.col("__missing_from_b").alias("missing_from_b"),
            F.col(f"__c{i}").alias("conflicting_values"),
        )
        for i, c in enumerate(columns)
    ])
    return totals.select(F.inline(rows)).select(
        "column_name", *[F.col(c).cast("long").alias(c) for c in AUDIT_COLUMNS[1:]]
    )


def differing_parts(a: DataFrame, b: DataFrame, key: str, parts: int = KEY_PARTS) -> tuple[DataFrame, DataFrame]:
    """The rows of two stored relations whose key lies in a part of the keys that is not alike in both.

    Keys are dealt to ``parts`` by hash.  For each part, both sides' numbers of rows and sums of two
    64-bit row hashes are compared, so rows of equal parts are read but never move.  Two different
    parts have equal sums about once in 2^128.  Both relations are read twice: pass stored rows, not
    a query that would run again.
    """
    part = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(parts)).alias("__part")

    def hashes(df: DataFrame, sign: int) -> DataFrame:
        # A hash passes over NULLs, so (NULL, 1) and (1, NULL) differ only in where their NULLs are.
        values = [F.col(c) for c in a.columns] + [F.col(c).isNull() for c in a.columns]
        signed = [(F.lit(sign) * F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).cast("decimal(20,0)") for seed in (1, 2)]
        return df.select(part, F.lit(sign).alias("__n"), signed[0].alias("__h1"), signed[1].alias("__h2"))

    sums = hashes(a, 1).unionByName(hashes(b, -1)).groupBy("__part").agg(*[F.sum(c).alias(c) for c in ("__n", "__h1", "__h2")])
    # Never more numbers than there are parts.
    differing = F.broadcast(sums.where("__n <> 0 or __h1 <> 0 or __h2 <> 0").select("__part"))
    return tuple(df.withColumn("__part", part).join(differing, "__part", "left_semi").drop("__part") for df in (a, b))


def multiset_difference(a: DataFrame, b: DataFrame, side_a: str = "a", side_b: str = "b",
                        side_column: str = "side") -> DataFrame:
    """Rows in only one of two relations, compared on all columns null-safely.

    A row found k times in one and j times in the other (k > j) appears k - j
    times, tagged with the side that holds more.  Both inputs meet in one
    aggregation over all columns, which counts copies map-side before the
    shuffle.
    """
    cols = list(a.columns)
    tagged = a.select(*cols, F.lit(1).alias("__na"), F.lit(0).alias("__nb")).unionByName(
        b.select(*cols, F.lit(0).alias("__na"), F.lit(1).alias("__nb"))
    )
    counted = (
        tagged.groupBy(*cols)
        .agg(F.sum("__na").alias("__na"), F.sum("__nb").alias("__nb"))
        .filter(F.col("__na") != F.col("__nb"))
    )
    extra = F.abs(F.col("__na") - F.col("__nb")).cast("int")
    return counted.select(
        *cols,
        F.when(F.col("__na") > F.col("__nb"), F.lit(side_a)).otherwise(F.lit(side_b)).alias(side_column),
        F.explode(F.sequence(F.lit(1), extra)).alias("__copy"),
    ).drop("__copy")


def set_difference(a: DataFrame, b: DataFrame, side_a: str, side_b: str,
                   side_column: str = "side") -> DataFrame:
    """Rows of ``a`` with no equal row in ``b`` and the reverse, each tagged.

    Compared on all columns null-safely; each row of a keyed table appears
    at most once per side.
    """
    cols = list(a.columns)
    tagged = a.select(*cols, F.lit(1).alias("__na"), F.lit(0).alias("__nb")).unionByName(
        b.select(*cols, F.lit(0).alias("__na"), F.lit(1).alias("__nb"))
    )
    counted = tagged.groupBy(*cols).agg(F.sum("__na").alias("__na"), F.sum("__nb").alias("__nb"))
    only = counted.filter((F.col("__na") == 0) | (F.col("__nb") == 0))
    copies = F.greatest(F.col("__na"), F.col("__nb")).cast("int")
    return only.select(
        *cols,
        F.when(F.col("__nb") == 0, F.lit(side_a)).otherwise(F.lit(side_b)).alias(side_column),
        F.explode(F.sequence(F.lit(1), copies)).alias("__copy"),
    ).drop("__copy")
