"""Results are the same instants whatever the session time zone."""

from pyspark.sql import functions as F

from shelfwise import jobs


def _instants(df):
    cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_jobs_do_not_depend_on_session_time_zone(spark, sf0001):
    names = ["stale_inventory", "silver_inventory_snapshot", "product_catalog_as_of", "transaction_load_log"]
    utc = {n: _instants(getattr(jobs, n)(spark, sf0001)) for n in names}
    utc_bronze = _instants(jobs.bronze_transactions(spark, sf0001).drop("ingestion_timestamp"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for n in names:
            assert _instants(getattr(jobs, n)(spark, sf0001)) == utc[n], n
        assert _instants(jobs.bronze_transactions(spark, sf0001).drop("ingestion_timestamp")) == utc_bronze
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
