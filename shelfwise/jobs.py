"""Runnable jobs over a folder of input tables.

Every job takes a Spark session and the folder holding the input tables
(``account``, ``product_catalog``, ``inventory``, ``landing_lines`` as
``<name>.parquet``) and returns a DataFrame. Jobs that maintain a table return
it as read back, so the result is what a downstream reader would see. They keep
it, with its checkpoint, in the folder ``target``, where the next call goes on;
without one, each call starts in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import DEFAULT_AS_OF, as_utc, utc_date
from shelfwise.functions.text import strip_text
from shelfwise.operators.merge import KeyedTable, VersionedTable
from shelfwise.operators.scd import START, current_versions, versions_as_of
from shelfwise.plans import accounts as acc
from shelfwise.plans import inventory as inv
from shelfwise.plans import products as prod
from shelfwise.plans import sales as sold
from shelfwise.plans.batches import map_batches
from shelfwise.plans.bronze import BASE_PROPERTY, BronzeTable
from shelfwise.plans.bronze_reports import (
    bronze_audit,
    bronze_deduplicated,
    bronze_duplicates,
    bronze_rescued_cells,
    changed_transactions,
    preview_typed,
    scan_latest_text,
)
from shelfwise.plans.transactions import SilverTransactions
from shelfwise.sources import landing
from shelfwise.sources.catalog import publish
from shelfwise.sources.tables import read_table, shared_folder
from shelfwise.sources.tables import table_path
from shelfwise.streaming.gated import read_streamed_table, run_gated_stream, table_stream

# Instant of the default point-in-time product snapshot.
DEFAULT_SNAPSHOT_AT = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)


def _home(spark: SparkSession, purpose: str, target: str | None) -> str:
    """The folder of a maintained table: the standing one that is named, or else a fresh one."""
    return target.rstrip("/") if target else shared_folder(spark, purpose)


# --- snapshots of versioned tables -------------------------------------------


def account_current(spark: SparkSession, tables: str) -> DataFrame:
    """Current account versions, validity columns removed, values untouched."""
    return current_versions(read_table(spark, tables, "account"))


def product_current(spark: SparkSession, tables: str) -> DataFrame:
    """Current product versions, validity columns removed, values untouched."""
    return current_versions(read_table(spark, tables, "product_catalog"))


def product_catalog_as_of(spark: SparkSession, tables: str, at: dt.datetime = DEFAULT_SNAPSHOT_AT) -> DataFrame:
    """The product versions valid at instant ``at``, all columns."""
    return versions_as_of(read_table(spark, tables, "product_catalog"), as_utc(at))


# --- gated batch refreshes ----------------------------------------------------


def refresh_versioned(table: VersionedTable, cleaned: DataFrame, rules, cluster_by=(), tie_breaker=()) -> DataFrame:
    """Count every rule, abort on a fail rule, then atomically replace ``table``'s contents.

    The rule counts of a successful refresh are kept beside the table, in
    ``<table>/quality/v=<version>``.
    """
    report = rules.check(cleaned)
    report.raise_on_failure()
    result = table.replace(rules.kept(cleaned), cluster_by=cluster_by, tie_breaker=tie_breaker)
    quality = report.to_frame(table.spark).coalesce(1)
    quality.write.parquet(f"{table.path}/quality/v={table.current_version()}")
    return result


def silver_inventory_snapshot(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Rebuild silver inventory from the whole inventory table, replacing its contents."""
    as_of = as_utc(as_of)
    table = VersionedTable(spark, f"{_home(spark, 'silver_inventory', target)}/table", inv.SILVER_INVENTORY_SCHEMA)
    cleaned = inv.clean_inventory(read_table(spark, tables, "inventory"), as_of)
    return refresh_versioned(table, cleaned, inv.inventory_rules(as_of))


def silver_product_catalog(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Refresh the silver product catalog view, clustered by category and subcategory."""
    as_of = as_utc(as_of)
    view = VersionedTable(spark, f"{_home(spark, 'silver_product_catalog', target)}/view", prod.SILVER_PRODUCT_SCHEMA)
    cleaned = prod.products_reaching_rules(read_table(spark, tables, "product_catalog"), as_of)
    return refresh_versioned(view, cleaned, prod.PRODUCT_RULES, prod.CLUSTER_BY, ("product_id",))


def silver_product_catalog_as_of(spark: SparkSession, tables: str, at: dt.datetime = DEFAULT_SNAPSHOT_AT, target: str | None = None) -> DataFrame:
    """Clean, tier and check the product catalog as it stood at instant ``at``."""
    at = as_utc(at)
    view = VersionedTable(spark, f"{_home(spark, 'silver_product_catalog_as_of', target)}/view", prod.SILVER_PRODUCT_SCHEMA)
    return refresh_versioned(view, prod.clean_products(product_catalog_as_of(spark, tables, at), at), prod.PRODUCT_RULES, prod.CLUSTER_BY, ("product_id",))


def refresh_silver_accounts(spark: SparkSession, account: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Rebuild a silver accounts table from a versioned account source, replacing its contents.

    The source may lack some of the 49 account columns: they become typed
    NULLs, a missing revenue or head-count column leaves every tier at
    ``Small`` and a missing address part leaves that address flag false.
    """
    as_of = as_utc(as_of)
    table = VersionedTable(spark, f"{_home(spark, 'silver_accounts', target)}/table", acc.SILVER_ACCOUNT_SCHEMA)
    cleaned = acc.accounts_reaching_rules(account, as_of)
    return refresh_versioned(table, cleaned, acc.ACCOUNT_RULES, acc.CLUSTER_BY, ("Id",))


def silver_accounts_snapshot(
    spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Rebuild silver accounts in one batch from the current account snapshot."""
    return refresh_silver_accounts(spark, read_table(spark, tables, "account"), as_of, target)


# --- quarantines --------------------------------------------------------------


def _write_and_read(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Replace a table's contents with ``df`` (atomically, as a new version) and read it back."""
    return VersionedTable(spark, f"{shared_folder(spark, purpose)}/table", df.schema).replace(df)


def account_quarantine(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the account rows the drop rules remove to a quarantine table."""
    return _write_and_read(
        spark, acc.account_quarantine(read_table(spark, tables, "account"), as_utc(as_of)), "account_quarantine"
    )


def product_quarantine(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the product rows the drop rules remove to a quarantine table."""
    return _write_and_read(
        spark,
        prod.product_quarantine(read_table(spark, tables, "product_catalog"), as_utc(as_of)),
        "product_quarantine",
    )


def inventory_quarantine(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the inventory rows the drop rules remove to a quarantine table."""
    return _write_and_read(
        spark, inv.inventory_quarantine(read_table(spark, tables, "inventory"), as_utc(as_of)), "inventory_quarantine"
    )


# --- streams ------------------------------------------------------------------


def silver_inventory(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Stream the inventory table's appended rows into silver inventory, then read it back."""
    as_of = as_utc(as_of)
    folder = _home(spark, "silver_inventory_stream", target)
    source_path = table_path(tables, "inventory")
    source = table_stream(spark, source_path, spark.read.parquet(source_path).schema)
    run_gated_stream(
        source,
        lambda batch: inv.clean_inventory(batch, as_of),
        inv.inventory_rules(as_of),
        table_path=f"{folder}/table",
        checkpoint=f"{folder}/checkpoint",
        metrics_path=f"{folder}/quality",
    )
    return read_streamed_table(spark, f"{folder}/table", inv.SILVER_INVENTORY_SCHEMA)


def silver_accounts(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Stream current account versions as they are appended into silver accounts, then read it back.

    Rows that are current when they arrive are appended; a version closed
    later is not retracted (use ``silver_accounts_snapshot`` for a true snapshot).
    """
    as_of = as_utc(as_of)
    folder = _home(spark, "silver_accounts_stream", target)
    source_path = table_path(tables, "account")
    source = table_stream(spark, source_path, spark.read.parquet(source_path).schema)
    run_gated_stream(
        current_versions(source),
        lambda batch: acc.clean_accounts(batch, as_of),
        acc.ACCOUNT_RULES,
        table_path=f"{folder}/table",
        checkpoint=f"{folder}/checkpoint",
        metrics_path=f"{folder}/quality",
        cluster_by=acc.CLUSTER_BY,
        tie_breaker=("Id",),
    )
    return read_streamed_table(spark, f"{folder}/table", acc.SILVER_ACCOUNT_SCHEMA)


# --- upserts ------------------------------------------------------------------


def merge_accounts(table: KeyedTable, account: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Upsert the cleaned current versions of ``account`` into ``table`` by Id.

    Every Id seen in ``account`` (any version) is affected: it ends up with its
    latest kept current row, or with no row when its current version is
    dropped or closed.
    """
    cleaned = acc.clean_accounts(current_versions(account, keep_validity=True), as_of, keep=(START,))
    acc.ACCOUNT_RULES.check(cleaned).raise_on_failure()
    upserts = acc.latest_account_per_id(acc.ACCOUNT_RULES.kept(cleaned))
    affected = account.select(strip_text(F.col("Id")).alias("Id"))
    return table.upsert_replacing(upserts, affected)


def silver_accounts_merge(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Maintain silver accounts at one row per Id by upserting instead of appending."""
    table = KeyedTable(spark, f"{_home(spark, 'silver_accounts_merge', target)}/table", acc.SILVER_ACCOUNT_SCHEMA, "Id")
    return merge_accounts(table, read_table(spark, tables, "account"), as_utc(as_of))


def merge_inventory(table: KeyedTable, inventory: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Upsert kept inventory changes into the current-stock table, ignoring older states."""
    return table.upsert_latest(inv.silver_inventory(inventory, as_of), inv.LATEST_ORDER)


def inventory_latest(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Current-stock table: the latest kept state of each stock record."""
    table = KeyedTable(
        spark, f"{_home(spark, 'inventory_latest', target)}/table", inv.SILVER_INVENTORY_SCHEMA, "inventory_id"
    )
    return merge_inventory(table, read_table(spark, tables, "inventory"), as_utc(as_of))


def _latest_inventory(spark: SparkSession, tables: str, as_of: dt.datetime) -> DataFrame:
    return inv.latest_inventory(inv.silver_inventory(read_table(spark, tables, "inventory"), as_of))


def reorder_list(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stock records whose latest kept state needs reordering."""
    return inv.reorder_list(_latest_inventory(spark, tables, as_utc(as_of)))


def stale_inventory(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stock records whose latest kept update is older than a year before ``as_of``."""
    as_of = as_utc(as_of)
    return inv.stale_inventory(_latest_inventory(spark, tables, as_of), as_of)


def stock_status_by_store(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Records, units and reorder needs per store and stock status, from the latest states."""
    return inv.stock_status_by_store(_latest_inventory(spark, tables, as_utc(as_of)))


def inventory_history(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the kept stock changes as versions with validity columns, for stock at any past time."""
    return _write_and_read(spark, inv.inventory_history(inv.silver_inventory(read_table(spark, tables, "inventory"), as_utc(as_of))), "inventory_history")


# --- quality report -----------------------------------------------------------


def quality_metrics(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows checked and violations of all sixteen rules of the three silver tables."""
    as_of = as_utc(as_of)
    parts = [
        (acc.ACCOUNT_RULES, acc.accounts_reaching_rules(read_table(spark, tables, "account"), as_of)),
        (prod.PRODUCT_RULES, prod.products_reaching_rules(read_table(spark, tables, "product_catalog"), as_of)),
        (inv.inventory_rules(as_of), inv.clean_inventory(read_table(spark, tables, "inventory"), as_of)),
    ]
    frames = [rules.metrics_rows(rules.measure(df)) for rules, df in parts]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


# --- user batch hook ----------------------------------------------------------


def contact_card(batch: pd.DataFrame) -> pd.DataFrame:
    """Example user function: a compact contact card per account row.

    Name title-cased, phone reduced to its digits, website reduced to its host.
    """
    name = batch["Name"].astype("string").str.strip()
    phone_digits = batch["Phone"].astype("string").str.replace(r"\D", "", regex=True)
    return pd.DataFrame(
        {
            "Id": batch["Id"].astype("string").str.strip(),
            "display_name": name.str.title(),
            "phone_digits": phone_digits.where(phone_digits.str.len() > 0),
            "website_host": batch["Website"]
            .astype("string")
            .str.strip()
            .str.replace(r"^[a-zA-Z]+://", "", regex=True)
            .str.split("/")
            .str[0],
        }
    )


CONTACT_CARD_SCHEMA = "Id string, display_name string, phone_digits string, website_host string"


def account_batch_hook(spark: SparkSession, tables: str) -> DataFrame:
    """Apply a user pandas function to every batch of current account rows."""
    current = current_versions(read_table(spark, tables, "account")).select("Id", "Name", "Phone", "Website")
    return map_batches(current, contact_card, CONTACT_CARD_SCHEMA)


# --- bronze transactions ------------------------------------------------------


#: The columns that point-of-sale files are known to have.
TRANSACTION_TYPES = {
    "transaction_id": "bigint",
    "quantity": "int",
    "unit_price": "double",
    "amount": "double",
    "transaction_ts": "timestamp",
    "discount_pct": "int",
} | dict.fromkeys(["store_id", "customer_id", "product_id", "payment_method", "channel", "notes"], "string")


def _landing(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "landing_lines")


def _bronze_table(spark: SparkSession, purpose: str, target: str | None = None) -> BronzeTable:
    return BronzeTable(spark, f"{_home(spark, purpose, target)}/bronze_transactions", TRANSACTION_TYPES, key="transaction_id")


def load_bronze(spark: SparkSession, tables: str, purpose: str = "bronze", target: str | None = None) -> BronzeTable:
    """Run one incremental load of everything landed that the bronze table does not have yet."""
    table = _bronze_table(spark, purpose, target)
    table.load(_landing(spark, tables))
    return table


def bronze_transactions(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Incrementally load the landed transaction files into bronze; return the table."""
    return load_bronze(spark, tables, "bronze_transactions", target).read()


def bronze_transactions_reload(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Replace bronze, its schema and loaded-file record by one load of every path's latest version."""
    table = _bronze_table(spark, "bronze_transactions_reload", target)
    table.reload(_landing(spark, tables))
    return table.read()


# With ``target``, the folder of a standing bronze table, a report loads only files
# that landed since the last load or report, and reads all others from the table.


def ingest_audit(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Row count, distinct transaction ids and first and last load time of bronze."""
    return bronze_audit(load_bronze(spark, tables, "ingest_audit", target).read())


def ingest_audit_approx(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """As ingest_audit, with an estimated distinct id count: sketches stored with each load run are merged and no row is read."""
    table = load_bronze(spark, tables, "ingest_audit_approx", target)
    audit = table.approximate_audit()
    return bronze_audit(table.read(), approximate=True) if audit is None else audit.withColumnRenamed("approx_unique", "approx_unique_transactions")


def transaction_schema(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """The tracked CSV columns of bronze after loading everything landed."""
    return load_bronze(spark, tables, "transaction_schema", target).tracked_schema().orderBy("position")


def rescued_cells(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Every landed cell that failed its column type, from the bronze rescue column."""
    return bronze_rescued_cells(load_bronze(spark, tables, "rescued_cells", target).read(hidden_lineage=True))


def transaction_duplicates(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Transaction ids present more than once in bronze, with copy and file counts."""
    return bronze_duplicates(load_bronze(spark, tables, "transaction_duplicates", target).read())


def silver_transactions(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, target: str | None = None, name: str = "bronze_transactions") -> DataFrame:
    """Load what landed into bronze, publish it as ``name``, and bring silver transactions up to date from there."""
    home = _home(spark, "silver_transactions", target)
    bronze = load_bronze(spark, tables, target=home)
    publish(spark, name, *bronze.folders(), bronze.read().schema, "Point-of-sale transactions as they landed", properties={BASE_PROPERTY: bronze.base})
    silver = SilverTransactions(spark, f"{home}/silver_transactions")
    silver.refresh(BronzeTable.named(spark, name), as_of)
    return silver.read()


def transactions_deduplicated(spark: SparkSession, tables: str) -> DataFrame:
    """One row per transaction id from a full reload, preferring the latest landed copy."""
    table = _bronze_table(spark, "transactions_deduplicated")
    table.reload(_landing(spark, tables))
    return bronze_deduplicated(table.read(hidden_lineage=True))


def rewritten_file_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions that differ between the first and the latest version of files that landed more than once."""
    lines = _landing(spark, tables)
    rewritten = landing.version_headers(lines).groupBy("file_path").agg(F.count_distinct("landed_at").alias("n")).where("n > 1").select("file_path")
    lines = lines.join(rewritten, "file_path", "left_semi")
    first, latest = _bronze_table(spark, "first_versions"), _bronze_table(spark, "latest_versions")
    first.load(lines)
    latest.reload(lines)
    return changed_transactions(first.read(), latest.read())


# --- sales --------------------------------------------------------------------


def sales_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Write the sales fact table: every transaction once, with product and customer as of the sale."""
    facts = sold.sales_facts(transactions_deduplicated(spark, tables), read_table(spark, tables, "product_catalog"), read_table(spark, tables, "account"))
    return _write_and_read(spark, facts, "sales_facts")


def sales_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly sales per product category."""
    return sold.sales_by_category(sales_facts(spark, tables))


def customer_sales(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What each current account bought and returned, and the revenue of its whole group of accounts."""
    return sold.customer_sales(transactions_deduplicated(spark, tables), silver_accounts_merge(spark, tables, as_of))


def stock_cover(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """How many days the current stock of each record lasts at its recent rate of sale."""
    as_of = as_utc(as_of)
    return sold.stock_cover(_latest_inventory(spark, tables, as_of), transactions_deduplicated(spark, tables), as_of, days)


def missing_references(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product and customer ids that no catalog or account version covers when they are used."""
    stock = inv.silver_inventory(read_table(spark, tables, "inventory"), as_utc(as_of))
    refs = _write_and_read(spark, sold.references(transactions_deduplicated(spark, tables), stock), "references")
    return sold.missing_references(refs, read_table(spark, tables, "product_catalog"), read_table(spark, tables, "account"))


def landing_file_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed file version with header, width, data lines, version number and latest flag."""
    return landing.file_versions(_landing(spark, tables))


def csv_batch_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Latest version of every landed file in one batch, header-bound, all cells as text."""
    return scan_latest_text(_landing(spark, tables))


def transactions_preview(spark: SparkSession, tables: str, rows: int = 10) -> DataFrame:
    """Ten landed transaction rows with header names and inferred types."""
    return preview_typed(_landing(spark, tables), rows)


def transaction_load_log(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Load landed files as one incremental run per UTC landing day; which version each path got, and when."""
    table = _bronze_table(spark, "transaction_load_log", target)
    lines = _landing(spark, tables)
    table.load_by_day(lines)
    versions = landing.version_headers(lines).groupBy("file_path").agg((F.count_distinct("landed_at") - 1).cast("int").alias("ignored_versions"))
    rows = table.read(hidden_lineage=True).groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("rows"))
    return (
        table.loaded_files()
        .join(rows, "file_path", "left")
        .join(versions, "file_path", "left")
        .select("file_path", utc_date(F.col("landed_through")).alias("run_date"), "landed_at", F.coalesce("rows", F.lit(0)).alias("rows_loaded"), "ignored_versions")
    )


# --- full refresh ---------------------------------------------------------------

REFRESH_SCHEMA = (
    "flow string, rows_in bigint, rows_out bigint, rows_dropped bigint, rows_warned bigint, failed boolean"
)


def refresh_all(spark: SparkSession, tables: str, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Refresh bronze and the three silver tables into ``folder``; one outcome row per flow.

    A flow whose fail rule is violated writes nothing and is reported as
    failed; the other flows still run.
    """
    as_of = as_utc(as_of)
    outcomes = []
    bronze = BronzeTable(spark, f"{folder}/bronze_transactions", TRANSACTION_TYPES, key="transaction_id")
    bronze.load(_landing(spark, tables))
    totals = bronze.read().agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_rescued_data").isNotNull()).alias("warned")
    ).first()
    outcomes.append(("bronze_transactions", totals["rows"], totals["rows"], 0, totals["warned"], False))
    flows = [
        (
            "accounts",
            acc.accounts_reaching_rules(read_table(spark, tables, "account"), as_of),
            acc.ACCOUNT_RULES,
            acc.SILVER_ACCOUNT_SCHEMA,
            acc.CLUSTER_BY,
            ("Id",),
        ),
        (
            "product_catalog",
            prod.products_reaching_rules(read_table(spark, tables, "product_catalog"), as_of),
            prod.PRODUCT_RULES,
            prod.SILVER_PRODUCT_SCHEMA,
            prod.CLUSTER_BY,
            ("product_id",),
        ),
        (
            "inventory",
            inv.clean_inventory(read_table(spark, tables, "inventory"), as_of),
            inv.inventory_rules(as_of),
            inv.SILVER_INVENTORY_SCHEMA,
            (),
            (),
        ),
    ]
    for flow, cleaned, rules, schema, cluster_by, tie_breaker in flows:
        report = rules.check(cleaned)
        if report.failed:
            outcomes.append((flow, report.rows_checked, 0, report.rows_dropped, report.rows_warned, True))
            continue
        table = VersionedTable(spark, f"{folder}/{flow}", schema)
        table.replace(rules.kept(cleaned), cluster_by=cluster_by, tie_breaker=tie_breaker)
        outcomes.append((flow, report.rows_checked, report.rows_kept, report.rows_dropped, report.rows_warned, False))
    return spark.createDataFrame(outcomes, REFRESH_SCHEMA)


def refresh_outcome(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run one full refresh of all four flows and report rows read, written, dropped and warned."""
    return refresh_all(spark, tables, shared_folder(spark, "refresh"), as_of)
