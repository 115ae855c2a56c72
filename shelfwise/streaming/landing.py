"""Stream a landing directory of CSV files into a bronze table.

The file stream source lists the directory and remembers, in its checkpoint,
which files it has handed out, so each micro-batch holds only files that
appeared since the last one (a file rewritten in place under the same path is
not handed out again). Each micro-batch is read whole-file, split into
numbered lines and given to ``BronzeTable.load``, whose own loaded-file record
makes a replayed micro-batch add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.bronze import BronzeTable


def landing_stream(spark: SparkSession, directory: str, pattern: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a landing directory as a stream of numbered lines."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(directory).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "value",
    )
    return files.select(
        "file_path",
        "landed_at",
        F.posexplode(F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n")).alias("pos", "line"),
    ).select("file_path", "landed_at", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def ingest_landing_directory(
    table: BronzeTable,
    directory: str,
    checkpoint: str,
    pattern: str = "*.csv",
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every file that landed since the last run into ``table``, then stop."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        table.load(batch)

    query = (
        landing_stream(table.spark, directory, pattern, max_files_per_trigger)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
