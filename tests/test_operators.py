"""Quality gate, snapshots, upserts and streams on small rows built here."""

import datetime as dt

import pytest

from shelfwise import jobs
from shelfwise.operators.scd import current_versions, versions_as_of
from shelfwise.sources.tables import read_table, shared_folder

T0 = dt.datetime(2023, 1, 1)
T1 = dt.datetime(2024, 6, 1)


def test_snapshots(spark):
    df = spark.createDataFrame(
        [("P1", T0, T1), ("P1", T1, None), ("P2", T0, dt.datetime(2024, 3, 1)), ("P3", dt.datetime(2024, 7, 1), None)],
        "product_id string, __START_AT timestamp, __END_AT timestamp",
    )
    assert sorted(r[0] for r in current_versions(df).collect()) == ["P1", "P3"]
    at = versions_as_of(df, dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)).collect()
    assert [(r[0], r[1]) for r in at] == [("P1", T1)]
    late = versions_as_of(df, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    assert sorted(r[0] for r in late.collect()) == sorted(r[0] for r in df.where("__END_AT IS NULL").collect())


def test_refresh_outcome_agrees_with_quality_metrics(spark, sf001):
    outcome = {r["flow"]: r for r in jobs.refresh_outcome(spark, sf001).collect()}
    metrics = jobs.quality_metrics(spark, sf001).collect()
    for flow, table in [("accounts", "accounts"), ("product_catalog", "product_catalog"), ("inventory", "inventory")]:
        rows = [m for m in metrics if m["table_name"] == table]
        o = outcome[flow]
        assert o["rows_in"] == rows[0]["rows_checked"]
        assert o["failed"] == any(m["violations"] > 0 for m in rows if m["action"] == "fail")
        assert o["rows_out"] == (0 if o["failed"] else o["rows_in"] - o["rows_dropped"])
    assert outcome["inventory"]["rows_out"] == jobs.silver_inventory_snapshot(spark, sf001).count()
    b = outcome["bronze_transactions"]
    assert b["rows_in"] == b["rows_out"] and b["rows_dropped"] == 0 and not b["failed"]


def test_batch_hook_runs_on_a_stream(spark, sf0001):
    from shelfwise.plans.batches import map_batches
    from shelfwise.sources.tables import table_path
    from shelfwise.streaming.gated import table_stream

    path = table_path(sf0001, "account")
    stream = current_versions(table_stream(spark, path, spark.read.parquet(path).schema)).select("Id", "Name", "Phone", "Website")
    out = map_batches(stream, jobs.contact_card, jobs.CONTACT_CARD_SCHEMA)
    folder = shared_folder(spark, "test_hook_stream")
    query = (
        out.writeStream.format("parquet")
        .option("path", f"{folder}/table")
        .option("checkpointLocation", f"{folder}/ck")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    streamed = spark.read.parquet(f"{folder}/table")
    batch = jobs.account_batch_hook(spark, sf0001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


INVENTORY_DDL = (
    "inventory_id string, product_id string, store_id string, stock_quantity int, reorder_level int, "
    "warehouse_location string, last_stock_update timestamp"
)


def test_batch_hook_equals_the_function_on_all_rows(spark, sf0001):
    import pandas as pd

    current = current_versions(read_table(spark, sf0001, "account")).select("Id", "Name", "Phone", "Website")
    expected = jobs.contact_card(pd.DataFrame([r.asDict() for r in current.collect()], columns=current.columns))
    want = sorted(tuple(None if pd.isna(v) else v for v in row) for row in expected.itertuples(index=False))
    got = sorted(tuple(r) for r in jobs.account_batch_hook(spark, sf0001).collect())
    assert got == want


@pytest.mark.parametrize("job", [jobs.silver_inventory, jobs.silver_accounts, jobs.inventory_latest, jobs.silver_accounts_merge])
def test_a_second_call_on_a_standing_table_adds_nothing(spark, sf0001, job):
    target = shared_folder(spark, "test_standing")
    first = job(spark, sf0001, target=target).drop("processed_at")
    second = job(spark, sf0001, target=target).drop("processed_at")
    assert first.count() == second.count() > 0 and first.exceptAll(second).count() == 0
