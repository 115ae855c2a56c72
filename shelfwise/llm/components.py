"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of the links (a, b); a component is named by its smallest id.

    Each round every node takes the smallest label among its neighbours, then
    that label's own label, so chains shrink by half. Each round is written to
    the shared folder, which bounds the plan and survives lost executors.
    """
    spark, at = links.sparkSession, shared_folder(links.sparkSession, "components")
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{at}/links")
    both = spark.read.parquet(f"{at}/links")
    both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "id").write.parquet(f"{at}/0")
    done, changed = 0, 1
    while changed:
        labels = spark.read.parquet(f"{at}/{done}")
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        taken = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        further = labels.select(F.col("id").alias("label"), F.col("component").alias("further"))
        taken.join(further, "label", "left").select("id", "old", F.coalesce("further", "label").alias("component")).write.parquet(f"{at}/{done + 1}")
        done += 1
        changed = spark.read.parquet(f"{at}/{done}").where("component <> old").count()
    return spark.read.parquet(f"{at}/{done}").select("id", "component")
