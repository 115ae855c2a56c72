"""Sales joined with versions, rolled up over hierarchies, and changes of rewritten files."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.functions.dates import DEFAULT_AS_OF
from shelfwise.operators.hierarchy import topmost
from shelfwise.plans import expected_sql
from shelfwise.plans.sales import with_versions

from compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(spark, folder):
    return jobs.transactions_deduplicated(spark, folder).toArrow()


def test_facts_and_missing_references_match_sql(spark, folder, sales):
    for name in ("sales_facts", "missing_references"):
        assert_same_rows(getattr(jobs, name)(spark, folder), expected_sql(name), folder, {"sales": sales})


def test_sales_to_guests_are_spread_over_tasks(spark):
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    sales = spark.range(4000).select(
        F.col("id").alias("transaction_id"),
        F.lit(at).alias("transaction_ts"),
        F.when(F.col("id") % 4 == 1, " ").when(F.col("id") % 4 == 2, "known").alias("customer_id"),
    )
    start = F.lit(at - dt.timedelta(days=1)).alias("customer_start")
    # One version has a blank id, which sales with a blank id do match.
    versions = spark.createDataFrame([("known", "a"), ("", "b"), ("other", "c")], "customer_key string, customer string")
    versions = versions.select("*", start, F.lit(None).cast("timestamp").alias("customer_end"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = with_versions(sales, versions, "customer_id", "customer").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert Counter(r["customer"] for r in rows) == {None: 2000, "b": 1000, "a": 1000}
    for found in (None, "b"):
        tasks = Counter(r["task"] for r in rows if r["customer"] == found)
        assert max(tasks.values()) < tasks.total() / 3


def test_categories_add_up_to_all_sales(spark, folder, sales):
    rows = jobs.sales_by_category(spark, folder).collect()
    assert len({(r["month"], r["category"]) for r in rows}) == len(rows)
    assert sum(r["transactions"] for r in rows) == len(sales)
    assert sum(r["units"] for r in rows) == sum(q or 0 for q in sales["quantity"].to_pylist())
    assert sum(r["revenue"] for r in rows) == pytest.approx(sum(a or 0 for a in sales["amount"].to_pylist()), abs=0.01 * len(rows))


def test_stock_cover_counts_recent_sales(spark, folder, sales):
    sold = Counter()
    for r in sales.to_pylist():
        if r["transaction_ts"] and DEFAULT_AS_OF - dt.timedelta(days=90) <= r["transaction_ts"] < DEFAULT_AS_OF:
            sold[(r["store_id"] or "").strip(), (r["product_id"] or "").strip()] += r["quantity"] or 0
    rows = jobs.stock_cover(spark, folder).collect()
    assert len(rows) == jobs.inventory_latest(spark, folder).count()
    for r in rows:
        units = sold[r["store_id"], r["product_id"]]
        assert r["units_sold"] == units
        assert r["days_of_cover"] == (pytest.approx(r["stock_quantity"] * 90 / units) if units > 0 else None)


def walk(parents: dict, start):
    """The top of ``start``, one step at a time."""
    seen = [start]
    while parents.get(seen[-1]) in parents:
        following = parents[seen[-1]]
        if following in seen:
            return min(seen[seen.index(following) :])
        seen.append(following)
    return seen[-1]


def test_customer_sales_roll_up(spark, folder, sales):
    accounts = {r["Id"]: r for r in jobs.silver_accounts_merge(spark, folder).collect()}
    parents = {i: r["ParentId"] and r["ParentId"].strip() for i, r in accounts.items()}
    mine, groups = defaultdict(list), Counter()
    for r in sales.to_pylist():
        mine[(r["customer_id"] or "").strip()].append(r)
    revenue = {i: sum(r["amount"] or 0 for r in mine[i]) for i in accounts}
    for i in accounts:
        groups[walk(parents, i)] += revenue[i]
    rows = jobs.customer_sales(spark, folder).collect()
    assert sorted(r["Id"] for r in rows) == sorted(accounts)
    for r in rows:
        bought = [s["transaction_ts"] for s in mine[r["Id"]] if (s["quantity"] or 0) > 0]
        assert (r["purchases"], r["returns"]) == (len(bought), sum((s["quantity"] or 0) < 0 for s in mine[r["Id"]]))
        assert (r["first_purchase"] is None) == (not any(bought))
        assert r["group_id"] == walk(parents, r["Id"])
        assert r["revenue"] == pytest.approx(revenue[r["Id"]], abs=0.006)
        assert r["group_revenue"] == pytest.approx(groups[r["group_id"]], abs=0.006)


def test_topmost_follows_long_chains_and_circles(spark):
    parents = {f"c{i:02}": f"c{i - 1:02}" for i in range(1, 20)} | {"c00": None, "lost": "nowhere", "own": "own"}
    parents |= {"r1": "r5", "r5": "r2", "r2": "r6", "r6": "r1", "a": "b", "b": "c", "c": "r6", "x1": "x3", "x3": "x2", "x2": "x1"}
    found = topmost(spark.createDataFrame(list(parents.items()), "id string, parent string"), "id", "parent")
    assert {r["id"]: r["top"] for r in found.collect()} == {i: walk(parents, i) for i in parents}


def test_rewritten_files_explain_the_change_in_rows(spark, folder):
    rows = jobs.rewritten_file_changes(spark, folder).collect()
    assert rows and {r["change"] for r in rows} <= {"added", "removed", "changed"}
    first, latest = (
        Counter((r["source_file"], r["transaction_id"]) for r in load(spark, folder).select("source_file", "transaction_id").collect())
        for load in (jobs.bronze_transactions, jobs.bronze_transactions_reload)
    )
    for r in rows:
        key = (r["source_file"], r["transaction_id"])
        assert (r["rows_before"], r["rows_after"]) == (first[key], latest[key])
    assert sum(r["rows_after"] - r["rows_before"] for r in rows) == latest.total() - first.total()
