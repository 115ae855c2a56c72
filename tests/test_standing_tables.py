"""Tables by name, their comments, and what changed between two states."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from shelfwise.operators.merge import KeyedTable
from shelfwise.plans.bronze import BronzeTable
from shelfwise.sources.catalog import publish
from shelfwise.sources.tables import shared_folder


def test_a_name_follows_its_table(spark):
    schema = StructType.fromDDL("id long, price double")
    table = KeyedTable(spark, shared_folder(spark, "named"), schema, "id", buckets=3)
    name = lambda comment: publish(spark, "named_prices", *table.folders(), schema, comment)
    assert name("none yet").count() == 0
    for change, comment in (([(1, 1.0), (2, 2.0)], "it's new"), ([(2, 3.0), (4, None)], "C:\\prices")):
        table.upsert_replacing(spark.createDataFrame(change, schema))
        name(comment)
        assert spark.catalog.getTable("named_prices").description == comment
    assert sorted(map(tuple, spark.sql("SELECT * FROM named_prices").collect())) == [(1, 1.0), (2, 3.0), (4, None)]
    assert len(spark.catalog.listTables("default", "named_prices_files_*")) == 1


def test_older_runs_of_a_named_table_lack_later_columns(spark):
    table = BronzeTable(spark, shared_folder(spark, "named-bronze"))
    lines = lambda path, *text: spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(text)], "file_path string, line_no int, line string").withColumn("landed_at", F.timestamp_seconds(F.lit(0)))
    table.load(lines("a", "id", "1"))
    table.load(lines("b", "id,note", "2,x"))
    named = publish(spark, "named_bronze", *table.folders(), table.read().schema)
    assert sorted(tuple(r) for r in named.select("id", F.coalesce("note", F.lit(""))).collect()) == [(1, ""), (2, "x")]
