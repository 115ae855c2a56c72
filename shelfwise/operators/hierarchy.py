"""The top of a hierarchy that is kept as parent ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import shared_folder


def topmost(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(id, top) for every row: the last row reached by following parents.

    A parent that is NULL or has no row ends the walk. A walk that runs into a
    circle ends at the circle's smallest id. Ids must be unique.

    Each round doubles the number of steps taken, so the rounds follow the
    logarithm of the longest chain. Every round is written to the shared folder.
    """
    spark, at = df.sparkSession, shared_folder(df.sparkSession, "hierarchy")
    rows = df.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    ids = rows.select(F.col("id").alias("parent"), F.col("id").alias("reached"))
    # low: the smallest id among the rows that the steps so far have left.
    start = rows.join(ids, "parent", "left").select("id", F.coalesce("reached", "id").alias("reached"), F.col("id").alias("low"))
    start.write.parquet(f"{at}/0")
    done, ends = 0, -1
    while True:
        steps = spark.read.parquet(f"{at}/{done}")
        onward = steps.select(F.col("id").alias("reached"), F.col("reached").alias("further"), F.col("low").alias("low_ahead"))
        walked = steps.join(onward, "reached").select(
            "id", F.col("further").alias("reached"), F.least("low", "low_ahead").alias("low"), (F.col("low_ahead") < F.col("low")).alias("lower")
        )
        done += 1
        walked.write.parquet(f"{at}/{done}")
        written = spark.read.parquet(f"{at}/{done}")
        state = written.agg(F.count_distinct("reached").alias("ends"), F.count_if("lower").alias("lower")).first()
        # Only tops and circles are left as ends, and each circle has been walked whole.
        if state["ends"] == ends and not state["lower"]:
            break
        ends = state["ends"]
    # A top has left no row but itself.
    tops = written.select(F.col("id").alias("reached"), F.col("low").alias("top"))
    return written.select("id", "reached").join(tops, "reached").select("id", "top")
