"""From raw documents to training shards.

Each stage takes what the one before kept, decides by one operator, and hands on
whole documents.  Stages are written as tables in the shared working folder, so a
failed run can go on from the last one that ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontaminate import remove_contaminated
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import keep_first
from ledgerline.llm.quality import judge
from ledgerline.llm.sharding import assign_shards
from ledgerline.llm.text import stored
from ledgerline.sources.tables import table_path


def reject_junk(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts that are short, repeat themselves or are far from their language."""
    return judge(docs, keep=docs.columns).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return keep_first(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents with benchmark passages in a twentieth of their words or more."""
    return remove_contaminated(docs, spark.read.parquet(table_path(source_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or sample documents until sources have their target shares."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Name the shard of every document."""
    return assign_shards(docs).select("row.*", "shard", "shard_bytes")


STAGES = [
    ("quality rules", reject_junk),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", decontaminate),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
