"""Silver transactions against a plain-Python model, and as a stream that goes on where it ended."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

import landing_model as model
from shelfwise import jobs
from shelfwise.functions.text import STRIP_CHARACTERS
from shelfwise.plans.bronze import BASE_PROPERTY, BronzeTable
from shelfwise.plans.transactions import SILVER_TRANSACTION_SCHEMA, SilverTransactions
from shelfwise.sources.catalog import publish
from shelfwise.sources.tables import read_table, shared_folder
from shelfwise.streaming.gated import named_table_stream, read_streamed_table

TEXTS = ("store_id", "customer_id", "product_id", "notes", "payment_method", "channel")


def cleaned(values, rescued):
    row = {c: values.get(c) for c in SILVER_TRANSACTION_SCHEMA.names if c not in ("source_file", "silver_processed_at")}
    for c in TEXTS:
        row[c] = row[c] and row[c].strip(STRIP_CHARACTERS)
    for c in ("payment_method", "channel"):
        row[c] = row[c] and row[c].upper()
    for c, raw in (rescued or {}).items():
        if c in ("unit_price", "amount") and re.fullmatch(r"[+-]?[0-9]+,[0-9]{2}", raw):
            row[c] = float(raw.replace(",", "."))
        if c == "transaction_ts" and re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}", raw):
            try:
                row[c] = dt.datetime.strptime(raw, "%d/%m/%Y %H:%M")
            except ValueError:
                pass
    return row


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_equals_the_model(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    _, rows = model.load([r.asDict() for r in read_table(spark, folder, "landing_lines").collect()])
    newest, dropped = {}, 0
    for values, rescued, path, landed, line in rows:
        row = cleaned(values, rescued)
        if row["transaction_id"] is None or not row["store_id"] or not row["product_id"] or row["transaction_ts"] is None:
            dropped += 1
            continue
        rank = (landed, path.encode(), line)
        if row["transaction_id"] not in newest or rank > newest[row["transaction_id"]][0]:
            newest[row["transaction_id"]] = rank, tuple(row.values()) + (path,)
    home = shared_folder(spark, "silver-test")
    got = jobs.silver_transactions(spark, folder, target=home)
    assert got.columns == SILVER_TRANSACTION_SCHEMA.names
    assert sorted(map(repr, got.drop("silver_processed_at").toLocalIterator())) == sorted(
        repr(r) for r in spark.createDataFrame([v for _, v in newest.values()], got.drop("silver_processed_at").schema).collect()
    )
    assert SilverTransactions(spark, f"{home}/silver_transactions").quarantine().count() == dropped


def test_a_stream_by_name_reads_each_run_once(spark):
    home = shared_folder(spark, "silver-stream")
    bronze, silver = BronzeTable(spark, f"{home}/bronze", jobs.TRANSACTION_TYPES, key="transaction_id"), SilverTransactions(spark, f"{home}/silver", buckets=2)
    seen = []

    def land(load, path, day, *lines):
        # Made-up sales.
        header = "transaction_id,store_id,product_id,amount,transaction_ts"
        rows = [(path, dt.datetime(2024, 5, day), i, line) for i, line in enumerate([header, *lines], 1)]
        load(spark.createDataFrame(rows, "file_path string, landed_at timestamp, line_no int, line string"))
        publish(spark, "followed", *bronze.folders(), bronze.read().schema, properties={BASE_PROPERTY: bronze.base})
        by_name = BronzeTable.named(spark, "followed")
        appended = by_name.appended
        by_name.appended = lambda *commits: (seen.append(appended(*commits).count()), appended(*commits))[1]
        silver.refresh(by_name)
        return {r.transaction_id: r.amount for r in silver.read().collect()}

    at = "2024-05-01 10:00:00"
    assert land(bronze.load, "b", 9, f'1,S,P,"1,50",{at}', f"2,S,P,2,{at}", f"3, ,P,3,{at}") == {1: 1.5, 2: 2.0}
    # An older file that is loaded later does not replace newer copies.
    assert land(bronze.load, "a", 2, f"1,S,P,9,{at}", "4,S,P,4,31/12/2024 18:05", "5,S,P,5,31/02/2024 18:05") == {1: 1.5, 2: 2.0, 4: 4.0}
    assert seen == [3, 3]
    silver.refresh(bronze)
    assert silver.quarantine().selectExpr("transaction_id", "failed_rules[0]").orderBy("transaction_id").collect() == [(3, "valid_store_id"), (5, "valid_transaction_ts")]
    # A full reload replaces the table.
    assert land(bronze.reload, "c", 1, f"7,S,P,7,{at}") == {7: 7.0}
    assert read_streamed_table(spark, f"{silver.home}/generation=1/quarantine", silver.quarantine().schema).count() == 2


def test_rows_appended_to_a_table_of_the_catalog(spark):
    folder = shared_folder(spark, "named-stream")
    name = "stock_counts"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} (item string, units int) USING parquet LOCATION '{folder}/source'")
    sizes = []

    def run():
        stream = named_table_stream(spark, name, max_files_per_trigger=10).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
        stream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()

    for rows in (3, 2):
        spark.range(rows).select(F.lit("x").alias("item"), F.col("id").cast("int").alias("units")).coalesce(1).write.insertInto(name)
        run()
    run()
    assert sizes == [3, 2]


def test_stored_sketches_answer_the_audit(spark, sf0001, tmp_path):
    exact = jobs.ingest_audit(spark, sf0001, str(tmp_path)).first()
    table = BronzeTable(spark, f"{tmp_path}/bronze_transactions")
    # The audit needs the log only.
    table.read = None
    audit = table.approximate_audit().first()
    assert (audit.total_records, audit.first_ingestion, audit.last_ingestion) == (exact.total_records, exact.first_ingestion, exact.last_ingestion)
    assert abs(audit.approx_unique - exact.unique_transactions) <= 0.03 * exact.unique_transactions


def test_sketches_of_several_runs_merge(spark, tmp_path):
    lines = lambda path, ids: spark.createDataFrame([(path, dt.datetime(2024, 1, 1), i, str(v)) for i, v in enumerate(["k", *ids], 1)], "file_path string, landed_at timestamp, line_no int, line string")
    table = BronzeTable(spark, f"{tmp_path}/keyed", key="k")
    assert table.approximate_audit().first()[:2] == (0, 0.0)
    table.load(lines("a", range(100)))
    table.load(lines("b", range(50, 150)))
    total, distinct, *_ = table.approximate_audit().first()
    assert total == 200 and abs(distinct - 150) < 5
    # A run without a sketch makes an audit read rows instead.
    BronzeTable(spark, table.base).load(lines("c", [1]))
    assert table.approximate_audit() is None


def test_surplus_cells_are_kept_with_their_row(spark, tmp_path):
    # Made-up lines with more cells than their header.
    lines = ["id,note", "1,x", '2,"a,b"', '3,"a,b",c,"d ""e"""', "4"]
    rows = [("f", dt.datetime(2024, 1, 1), i, line) for i, line in enumerate(lines, 1)]
    table = BronzeTable(spark, f"{tmp_path}/ragged")
    table.load(spark.createDataFrame(rows, "file_path string, landed_at timestamp, line_no int, line string"))
    assert "surplus_cells" not in table.read().columns
    kept = {r.id: (r.note, r.surplus_cells) for r in table.read(hidden_lineage=True).collect()}
    assert kept == {1: ("x", None), 2: ("a,b", None), 3: ("a,b", ["c", 'd "e"']), 4: (None, None)}
