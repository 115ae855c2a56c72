"""Reading input tables and writing result tables.

Result tables are Parquet directories. Clustered writes range-partition on
the cluster keys and sort inside each file, so readers skip row groups by
those keys; the sort key ends with a unique-ish tie-breaker so one hot key
value spreads over several files instead of landing in one task. Along a
space-filling curve, readers that filter by any one of the keys skip files.
"""

from __future__ import annotations

import uuid
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType
from pyspark.errors import AnalysisException


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def clustered(df: DataFrame, cluster_by: Sequence[str], tie_breaker: Sequence[str] = ()) -> DataFrame:
    """Range-partition and sort rows by ``cluster_by`` (then ``tie_breaker``) before a write."""
    keys = [*cluster_by, *tie_breaker]
    return df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys]).sortWithinPartitions(*keys)


def _as_number(df: DataFrame, key: str) -> Column:
    """A number that orders the values of ``key``; texts that agree in their first seven bytes are equal."""
    kind = df.schema[key].dataType
    if isinstance(kind, StringType):
        first = F.rpad(F.hex(F.substring(F.encode(key, "UTF-8"), 1, 7)), 14, "0")
        return F.conv(first, 16, 10).cast("double")
    if isinstance(kind, DateType):
        return F.unix_date(key).cast("double")
    return F.col(key).cast("double")


def _curve_part(value: Column, bounds: Sequence[float], bit_of: Callable[[int], int], first: int = 0) -> Column:
    """The bits that a value's rank among ``bounds`` adds to the place on the curve, found by halving; NULL ranks last."""
    if not bounds:
        return F.lit(sum(1 << bit_of(b) for b in range(first.bit_length()) if first >> b & 1))
    half = len(bounds) // 2
    upper = _curve_part(value, bounds[half + 1 :], bit_of, first + half + 1)
    return F.when(value < bounds[half], _curve_part(value, bounds[:half], bit_of, first)).otherwise(upper)


def clustered_on_curve(df: DataFrame, cluster_by: Sequence[str], tie_breaker: Sequence[str] = (), bits: int = 5) -> DataFrame:
    """Lay rows along a Z-order curve through all keys, so that files are narrow in each of them.

    Each key is cut into up to ``2 ** bits`` ranges with about equal numbers of
    rows, which takes one more pass over ``df``. Rows of one cell are ordered by
    the keys, then by ``tie_breaker``.
    """
    numbers = [_as_number(df, key) for key in cluster_by]
    shares = F.array(*[F.lit(i / 2**bits) for i in range(1, 2**bits)])
    bounds = df.agg(*[F.percentile_approx(n, shares, 1000) for n in numbers]).first()
    parts = [_curve_part(n, sorted(set(b or [])), lambda bit, i=i: bit * len(numbers) + i) for i, (n, b) in enumerate(zip(numbers, bounds))]
    place = sum(parts[1:], parts[0]).cast("long")
    order = [place, *[F.col(k).asc_nulls_first() for k in [*cluster_by, *tie_breaker]]]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    cluster_by: Sequence[str] = (),
    tie_breaker: Sequence[str] = (),
    curve: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``, clustered when ``cluster_by`` is given: by the first key first, or along a ``curve``."""
    if cluster_by:
        df = (clustered_on_curve if curve else clustered)(df, cluster_by, tie_breaker)
    df.write.mode(mode).parquet(path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType, base: str | None = None) -> DataFrame:
    """Read a Parquet directory with a known schema; an absent directory reads as empty.

    ``path`` may be a glob; partition columns are then taken from the folders below ``base``.
    """
    try:
        return spark.read.schema(schema).options(**({"basePath": base} if base else {})).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def attempt_token() -> str:
    """A fresh name part, so every write attempt gets its own folder and nothing is overwritten."""
    return uuid.uuid4().hex[:12]


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs and state, under the cluster's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (set by the cluster). Only a
    local session without it gets a private temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and state")
        import tempfile

        root = tempfile.mkdtemp(prefix="shelfwise-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return f"{root.rstrip('/')}/shelfwise/{purpose}-{uuid.uuid4().hex[:12]}"
