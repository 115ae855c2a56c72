"""Sales: transactions joined with products, customers and stock as they stood at the time.

``sales`` is always a table of deduplicated transactions, one row per
``transaction_id``. Ids are compared without surrounding white space.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from shelfwise.functions import retail
from shelfwise.functions.dates import instant, utc_date
from shelfwise.functions.numeric import coerce_number, coerce_whole_int
from shelfwise.functions.text import strip_text, strip_title, strip_upper
from shelfwise.operators.hierarchy import topmost
from shelfwise.operators.scd import END, START, valid_at
from shelfwise.operators.schema import conform

SALE_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("transaction_ts", TimestampType()),
        StructField("store_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DoubleType()),
        StructField("discount_pct", IntegerType()),
        StructField("amount", DoubleType()),
        StructField("payment_method", StringType()),
        StructField("channel", StringType()),
    ]
)
PRODUCT_COLUMNS = ("product_name", "category", "subcategory", "brand", "list_price", "price_tier")
CUSTOMER_COLUMNS = ("industry", "account_tier")
#: Over how many join keys the sales without an id are spread.
BLANK_PARTS = 1024


def _versions(table: DataFrame, key: str, columns: dict[str, Column], name: str) -> DataFrame:
    """Versions with their cleaned key, bounds, and one struct that sorts by start and raw key."""
    found = F.struct(START, F.col(key).alias("_raw"), *[c.alias(n) for n, c in columns.items()])
    return table.select(strip_text(F.col(key)).alias(f"{name}_key"), F.col(START).alias(f"{name}_start"), F.col(END).alias(f"{name}_end"), found.alias(name))


def with_versions(sales: DataFrame, versions: DataFrame, key: str, name: str) -> DataFrame:
    """Every sale with each version, as made by ``_versions``, that its id in ``key`` has at the time of sale.

    Sales without an id, such as those to guests, may be a large share of all.
    They are spread over many join keys, so that no task gets them all.
    """
    id, part = strip_text(F.col(key)), F.pmod(F.xxhash64("transaction_id"), F.lit(BLANK_PARTS)).cast("int")
    sales = sales.withColumns({"_id": id, "_part": F.when(F.coalesce(id, F.lit("")) == "", part).otherwise(0)})
    parts = F.when(F.col(f"{name}_key") == "", F.sequence(F.lit(0), F.lit(BLANK_PARTS - 1))).otherwise(F.array(F.lit(0)))
    versions = versions.withColumn(f"{name}_part", F.explode(parts))
    same = (F.col("_id") == F.col(f"{name}_key")) & (F.col("_part") == F.col(f"{name}_part"))
    fits = same & valid_at(F.col("transaction_ts"), F.col(f"{name}_start"), F.col(f"{name}_end"))
    return sales.join(versions, fits, "left").select(*[c for c in sales.columns if c not in ("_id", "_part")], name)


def sales_facts(sales: DataFrame, catalog: DataFrame, account: DataFrame) -> DataFrame:
    """Every sale once, with its product and customer as they stood at the time of sale.

    Where versions overlap, the one with the greatest start counts, then that
    with the greatest raw id and values. A sale without a fitting version, or
    without a time, has NULLs instead.
    """
    products = _versions(
        catalog,
        "product_id",
        {
            "product_name": strip_title(F.col("product_name")),
            "category": strip_upper(F.col("category")),
            "subcategory": strip_title(F.col("subcategory")),
            "brand": strip_title(F.col("brand")),
            "list_price": F.col("unit_price"),
            "price_tier": retail.price_tier(F.col("unit_price")),
        },
        "product",
    )
    tier = retail.account_tier(coerce_number(F.col("AnnualRevenue")), coerce_whole_int(F.col("NumberOfEmployees")))
    customers = _versions(account, "Id", {"industry": strip_text(F.col("Industry")), "account_tier": tier}, "customer")

    sale = SALE_SCHEMA.fieldNames()
    matched = with_versions(with_versions(conform(sales, SALE_SCHEMA), products, "product_id", "product"), customers, "customer_id", "customer")
    return (
        matched.groupBy("transaction_id")
        .agg(F.any_value(F.struct(*sale)).alias("sale"), F.max("product").alias("product"), F.max("customer").alias("customer"))
        .select(*[f"sale.{c}" for c in sale], *[f"product.{c}" for c in PRODUCT_COLUMNS], *[f"customer.{c}" for c in CUSTOMER_COLUMNS])
    )


def _total(amount: str) -> Column:
    return F.sum(F.coalesce(amount, F.lit(0.0)))


def sales_by_category(facts: DataFrame) -> DataFrame:
    """Sales per UTC month and product category at the time of sale; guests are not counted as customers."""
    customer = strip_text(F.col("customer_id"))
    return facts.groupBy(F.trunc(utc_date(F.col("transaction_ts")), "month").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.coalesce("quantity", F.lit(0)).cast("long")).alias("units"),
        F.round(_total("amount"), 2).alias("revenue"),
        F.count_if(F.col("quantity") < 0).alias("returns"),
        F.count_distinct(F.when(customer != "", customer)).alias("customers"),
    )


def customer_sales(sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Purchases, returns and revenue of each account, and the revenue of all accounts below its topmost parent.

    ``accounts`` holds one silver row per Id.
    """
    bought = F.col("quantity") > 0
    per_customer = sales.groupBy(strip_text(F.col("customer_id")).alias("Id")).agg(
        F.count_if(bought).alias("purchases"),
        F.count_if(F.col("quantity") < 0).alias("returns"),
        _total("amount").alias("revenue"),
        F.min(F.when(bought, F.col("transaction_ts"))).alias("first_purchase"),
        F.max(F.when(bought, F.col("transaction_ts"))).alias("last_purchase"),
    )
    groups = topmost(accounts.select("Id", strip_text(F.col("ParentId")).alias("parent")), "Id", "parent")
    rows = accounts.select("Id", "Name", "account_tier").join(groups.select(F.col("id").alias("Id"), F.col("top").alias("group_id")), "Id")
    rows = rows.join(per_customer, "Id", "left").fillna(0, ["purchases", "returns", "revenue"])
    # A sum per group and a join back, not a window: the largest group may hold most accounts.
    totals = rows.groupBy("group_id").agg(F.round(F.sum("revenue"), 2).alias("group_revenue"))
    return rows.join(totals, "group_id").select(
        "Id", "Name", "account_tier", "purchases", "returns", F.round("revenue", 2).alias("revenue"), "first_purchase", "last_purchase", "group_id", "group_revenue"
    )


def stock_cover(latest: DataFrame, sales: DataFrame, as_of: dt.datetime, days: int = 90) -> DataFrame:
    """How many days the stock on hand lasts at the rate of sale of the last ``days`` days; NULL if nothing sold."""
    recent = (F.col("transaction_ts") >= instant(as_of - dt.timedelta(days=days))) & (F.col("transaction_ts") < instant(as_of))
    sold = sales.where(recent).groupBy(*[strip_text(F.col(c)).alias(c) for c in ("store_id", "product_id")]).agg(F.sum(F.col("quantity").cast("long")).alias("sold"))
    units = F.coalesce("sold", F.lit(0).cast("long"))
    return latest.join(sold, ["store_id", "product_id"], "left").select(
        "store_id",
        "inventory_id",
        "product_id",
        "stock_quantity",
        "needs_reorder",
        units.alias("units_sold"),
        F.when(units > 0, F.col("stock_quantity").cast("double") * days / units).alias("days_of_cover"),
    )


def references(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """How often each product and customer id is referred to at each time: (table_name, column_name, missing_id, at, n)."""

    def of(rows: DataFrame, table: str, column: str, at: str) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), strip_text(F.col(column)).alias("missing_id"), F.col(at).alias("at"))

    rows = of(sales, "transactions", "product_id", "transaction_ts").union(of(sales, "transactions", "customer_id", "transaction_ts"))
    rows = rows.union(of(inventory, "inventory", "product_id", "last_stock_update")).where("missing_id <> ''")
    return rows.groupBy("table_name", "column_name", "missing_id", "at").agg(F.count(F.lit(1)).alias("n"))


def missing_references(refs: DataFrame, catalog: DataFrame, account: DataFrame) -> DataFrame:
    """Ids in ``refs`` that no version covers at the time of some row; a row without a time needs any version."""

    def of(table: DataFrame, key: str, column: str) -> DataFrame:
        return table.select(F.lit(column).alias("column_name"), strip_text(F.col(key)).alias("missing_id"), START, END)

    versions = of(catalog, "product_id", "product_id").union(of(account, "Id", "customer_id"))
    r, v = refs.alias("r"), versions.alias("v")
    same = (F.col("r.column_name") == F.col("v.column_name")) & (F.col("r.missing_id") == F.col("v.missing_id"))
    covered = F.col("r.at").isNull() | valid_at(F.col("r.at"), F.col(f"v.{START}"), F.col(f"v.{END}"))
    key = ["table_name", "column_name", "missing_id"]
    uncovered = r.join(v, same & covered, "left_anti").groupBy(*key).agg(F.sum("n").alias("uncovered_rows"))
    known = versions.select("column_name", "missing_id").distinct().withColumn("known", F.lit(True))
    return (
        uncovered.join(refs.groupBy(*key).agg(F.sum("n").alias("total_rows")), key)
        .join(known, ["column_name", "missing_id"], "left")
        .select(*key, "uncovered_rows", "total_rows", F.coalesce("known", F.lit(False)).alias("known"))
    )
