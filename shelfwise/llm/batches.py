"""Arrow helpers for operators that work on whole texts inside tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, _parse_datatype_string


T = TypeVar("T")


def shared(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast ``value`` with the code of its class; the result gives it back inside tasks."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)


def add_columns(
    df: DataFrame, column: str, schema: str, compute: Callable[[Iterator[pa.Array]], Iterator[list[pa.Array]]], max_bytes: int = 8 << 20
) -> DataFrame:
    """Add the columns of ``schema`` that ``compute`` makes from the string column ``column``.

    ``compute`` gets the column piece by piece, each of about ``max_bytes`` of
    text, or of one row where that is longer. Columns of the same names are
    replaced.
    """
    added = _parse_datatype_string(schema)
    names = {f.name.lower() for f in added}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in names]
    source = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def texts() -> Iterator[pa.Array]:
            for batch in batches:
                for piece in pieces(batch, source, max_bytes):
                    waiting.append(piece)
                    yield piece.column(source).cast(pa.string())

        for columns in compute(texts()):
            piece = waiting.pop(0)
            yield pa.RecordBatch.from_arrays([*(piece.column(i) for i in kept), *columns], names=out_names)

    out = StructType([*(df.schema[i] for i in kept), *added])
    out_names = out.names
    return df.mapInArrow(run, out)


def pieces(batch: pa.RecordBatch, column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` in the given column."""
    ends = text_bytes(batch.column(column))[1][1:]
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and the n + 1 offsets of the n texts; NULL is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]
