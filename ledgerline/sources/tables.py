"""Reading raw tables by logical name.

A source folder holds one parquet table per name (``<dir>/<name>.parquet``).
Tables are read with their declared schema so that column types do not drift
with the files, and filters and projections push down into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sources.schemas import SOURCE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """A path for ``readStream`` that names exactly table ``name``.

    The file stream source wants a folder or a glob; a glob whose last
    character is a class (``.parque[t]``) matches the table whether it is one
    file or a folder of part files, and nothing else.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_source(spark: SparkSession, base_dir: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema.

    The schema is given to the reader, so no footer inference runs and the
    relation's types do not drift with the files.
    """
    schema = schema or SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


class Sources:
    """The raw shop tables of one folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.base_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.read("shop_customers")

    @property
    def orders(self) -> DataFrame:
        return self.read("shop_orders")

    @property
    def payments(self) -> DataFrame:
        return self.read("payments")

    @property
    def payment_updates(self) -> DataFrame:
        return self.read("payment_updates")

    @property
    def order_history(self) -> DataFrame:
        return self.read("order_history")

    @property
    def events(self) -> DataFrame:
        return self.read("shop_events")

    @property
    def employees(self) -> DataFrame:
        return self.read("employees")
