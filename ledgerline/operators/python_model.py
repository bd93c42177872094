"""Table-to-table Python transforms that run on executors.

A Python model is a function from a pandas frame to a pandas frame.  Here it
runs on every Arrow batch of the input inside the executors, so the table is
never gathered into one process; only row-local logic belongs here (a model
that needs whole groups should aggregate with Spark first).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def python_model(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to each batch of ``df`` and return the union of its outputs.

    ``schema`` is the schema of the frames ``fn`` returns.  Batches are sized
    by ``spark.sql.execution.arrow.maxRecordsPerBatch``; ``fn`` must not rely on
    seeing any particular rows together.  ``fn`` is shipped to the executors:
    it must be importable there, or be a closure over plain values (see
    :func:`ledgerline.functions.calendar.pandas_holiday_rule`).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)
