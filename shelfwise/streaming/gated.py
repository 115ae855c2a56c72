"""Structured Streaming runner for silver tables gated by quality rules.

Each micro-batch is cleaned, all rules are counted in one aggregate, a
violated fail rule aborts the query before anything of that batch is written,
and the kept rows are written to a fresh folder of this attempt,
``<table>/batch_id=<n>/attempt=<a>`` (nothing is overwritten), after which
the attempt is recorded in ``<table>/batches``. Readers take, per batch, its
latest recorded attempt, so a batch that fails halfway is never seen and a
replayed batch (after a crash between the write and the checkpoint commit)
replaces its earlier attempt instead of adding to it; the checkpoint makes a
re-run skip everything already processed.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from shelfwise.operators.quality import QualityReport, RuleSet
from shelfwise.sources.tables import attempt_token, clustered, read_parquet_or_empty

# One row per written micro-batch of a streamed table.
_BATCHES_SCHEMA = "batch_id long, attempt string, rows long, recorded_at timestamp"


def run_gated_stream(
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    rules: RuleSet,
    table_path: str,
    checkpoint: str,
    metrics_path: str | None = None,
    cluster_by: Sequence[str] = (),
    tie_breaker: Sequence[str] = (),
) -> None:
    """Process every available input of ``source`` in micro-batches, then stop."""

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned = transform(batch)
        report = rules.check(cleaned)
        report.raise_on_failure()
        kept = rules.kept(cleaned)
        if cluster_by:
            kept = clustered(kept, cluster_by, tie_breaker)
        write_batch(kept, table_path, batch_id, report.rows_kept, report, metrics_path)

    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(rows: DataFrame, table_path: str, batch_id: int, count: int, report: QualityReport, metrics_path: str | None = None) -> None:
    """Write one micro-batch of a streamed table and its rule counts, then record this attempt.

    It replaces earlier attempts of the batch. ``count`` is the number of ``rows``.
    """
    attempt = attempt_token()
    rows.write.parquet(f"{table_path}/batch_id={batch_id}/attempt={attempt}")
    if metrics_path:
        figures = report.to_frame(rows.sparkSession).withColumn("batch_id", F.lit(batch_id))
        figures.coalesce(1).write.parquet(f"{metrics_path}/batch_id={batch_id}/attempt={attempt}")
    entry = rows.sparkSession.createDataFrame([(batch_id, attempt, count, dt.datetime.now(dt.timezone.utc))], _BATCHES_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{table_path}/batches")


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, whether it names a file or a folder.

    The file stream source insists on a folder unless it is given a glob, and a
    table may be stored as a single Parquet file.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def table_stream(spark, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to a Parquet table (folder or single file), as a stream of new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(path))


def named_table_stream(spark, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to a file-based table of the catalog, as a stream of new files."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.table(name)


def _latest_attempts(spark, table_path: str) -> DataFrame:
    recorded = read_parquet_or_empty(spark, f"{table_path}/batches", _BATCHES_SCHEMA)
    return recorded.groupBy("batch_id").agg(F.max_by("attempt", "recorded_at").alias("attempt"), F.max_by("rows", "recorded_at").alias("rows"))


def streamed_folders(spark, table_path: str) -> list[str]:
    """The folder below a streamed table of every micro-batch that has rows."""
    batches = _latest_attempts(spark, table_path).where("rows > 0").orderBy("batch_id")
    return [f"batch_id={batch}/attempt={attempt}" for batch, attempt in batches.select("batch_id", "attempt").collect()]


def read_streamed_table(spark, table_path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``run_gated_stream``: the latest recorded attempt of every batch.

    The record of batches is joined to the folders' partition columns, so it
    may grow without passing through the driver.
    """
    latest = _latest_attempts(spark, table_path)
    stored = StructType([*schema]).add("batch_id", LongType()).add("attempt", StringType())
    rows = read_parquet_or_empty(spark, f"{table_path}/batch_id=*", stored, base=table_path)
    return rows.join(latest, ["batch_id", "attempt"], "left_semi").select(*schema.fieldNames())
