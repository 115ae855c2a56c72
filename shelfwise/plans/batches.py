"""User hook: run a pandas function over each Arrow batch of a table or stream."""

from __future__ import annotations

import sys
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to each batch and return rows of the declared ``schema``.

    Works on batch and streaming DataFrames alike. Columns are matched to the
    schema by name. This is the slow path: use it for logic that has no
    Spark expression, not for the library's own transforms.
    """

    _ship_by_value(fn)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def _ship_by_value(fn: Callable) -> None:
    """Send this package's code to Python workers inside the task.

    Functions of an importable module are normally pickled by reference,
    which fails on workers where the package is not installed.
    """
    from pyspark import cloudpickle

    module = sys.modules.get(__name__.split(".")[0])
    if module is not None:
        cloudpickle.register_pickle_by_value(module)
