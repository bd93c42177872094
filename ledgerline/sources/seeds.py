"""Loading small static CSV seeds.

Spark's CSV options cannot express the seed rules in one setting: keeping a
leading space in a string while ignoring it around a number.  So every field
is read as text, header names are trimmed, and numbers are cast after
trimming; a malformed number fails the load, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.store import VersionedTable


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV seed into ``schema``.

    Strings are kept exactly, leading spaces included; numeric and date
    fields ignore surrounding white space; empty fields are NULL.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"seed {path} lacks columns {missing}")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
        else:
            text = F.nullif(F.trim(c), F.lit(""))
            value = text.try_cast(field.dataType)
            wrong = F.raise_error(F.concat(F.lit(f"seed column {field.name}: "), text)).cast(field.dataType)
            cols.append(F.when(text.isNotNull() & value.isNull(), wrong).otherwise(value).alias(field.name))
    return raw.select(*cols)


def load_seed(spark: SparkSession, path: str, schema: T.StructType, table: VersionedTable) -> DataFrame:
    """Read the seed and replace the seed table with its rows."""
    rows = read_seed(spark, path, schema)
    table.publish(rows)
    return table.read()
