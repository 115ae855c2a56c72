"""Snapshots of versioned (SCD type 2) tables.

A versioned table holds one row per version, valid from ``__START_AT``
(inclusive) to ``__END_AT`` (exclusive); a NULL end marks the current version.
Both snapshots are plain filters, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import instant, utc_date

START = "__START_AT"
END = "__END_AT"


def current_versions(df: DataFrame, start: str = START, end: str = END, keep_validity: bool = False) -> DataFrame:
    """Rows whose version is still open; repeated rows stay repeated."""
    current = df.where(F.col(end).isNull())
    return current if keep_validity else current.drop(start, end)


def versions_as_of(df: DataFrame, at: dt.datetime, start: str = START, end: str = END) -> DataFrame:
    """The version of each entity valid at instant ``at``: start <= at < end (or open)."""
    at_col = instant(at)
    return df.where((F.col(start) <= at_col) & (F.col(end).isNull() | (F.col(end) > at_col)))


def valid_at(at: Column, start: Column, end: Column) -> Column:
    """Whether a version with these bounds is valid at the time ``at``."""
    return (start <= at) & (end.isNull() | (end > at))


def with_validity(states: DataFrame, key: str, changed_at: str) -> DataFrame:
    """Turn states into versions: each is valid until the next state of its key begins.

    There must be one state per key and time. The next state is looked for
    within a day first and then among the first changes of each day, so a key
    with very many changes is spread over its days.
    """
    day = states.withColumn("_day", utc_date(F.col(changed_at)))
    same_day = Window.partitionBy(key, "_day").orderBy(changed_at)
    days = day.groupBy(key, "_day").agg(F.min(changed_at).alias("_first"))
    days = days.select(key, "_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")).alias("_next_day"))
    return (
        day.withColumn("_next", F.lead(changed_at).over(same_day))
        .join(days, [key, "_day"])
        .select(*[c for c in states.columns if c != changed_at], F.col(changed_at).alias(START), F.coalesce("_next", "_next_day").alias(END))
    )
