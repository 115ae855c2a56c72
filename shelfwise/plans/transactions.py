"""Silver transactions: each transaction once, cleaned, with misread dates and amounts recovered.

The table follows bronze as a stream of committed load runs. Every micro-batch
reads the rows of its runs only, writes those that break a drop rule to a
quarantine table, and upserts the others by ``transaction_id``. The copy landed
last wins, so neither the order of runs nor a repeated micro-batch matters. A
full reload of bronze starts a new silver table, which replaces the old one
when its first upsert commits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from shelfwise.functions.dates import DEFAULT_AS_OF, instant
from shelfwise.functions.numeric import parse_decimal
from shelfwise.functions.text import strip_text, strip_upper
from shelfwise.operators.merge import KeyedTable
from shelfwise.operators.quality import DROP, WARN, Rule, RuleSet
from shelfwise.operators.schema import conform, with_missing_as_null
from shelfwise.plans.bronze import BronzeTable
from shelfwise.sources.tables import read_parquet_or_empty
from shelfwise.streaming.gated import read_streamed_table, write_batch

SILVER_TRANSACTION_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("store_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DoubleType()),
        StructField("discount_pct", IntegerType()),
        StructField("amount", DoubleType()),
        StructField("payment_method", StringType()),
        StructField("channel", StringType()),
        StructField("notes", StringType()),
        StructField("transaction_ts", TimestampType()),
        StructField("source_file", StringType()),
        StructField("silver_processed_at", TimestampType()),
    ]
)
#: Which copy of a transaction is the newest: the last landed, then by file and line.
ORDER = ("source_landed_at", "source_file", "source_line_no")
STORED_SCHEMA = StructType([*SILVER_TRANSACTION_SCHEMA]).add("source_landed_at", TimestampType()).add("source_line_no", IntegerType())
QUARANTINE_SCHEMA = StructType([*STORED_SCHEMA]).add("failed_rules", ArrayType(StringType()))

TRANSACTION_RULES = RuleSet(
    "transactions",
    (
        Rule("valid_transaction_id", "transaction_id IS NOT NULL", DROP),
        Rule("valid_store_id", "store_id <> ''", DROP),
        Rule("valid_product_id", "product_id <> ''", DROP),
        Rule("valid_transaction_ts", "transaction_ts IS NOT NULL", DROP),
        Rule("known_quantity", "quantity IS NOT NULL", WARN),
        Rule("known_amount", "amount IS NOT NULL", WARN),
    ),
)


def clean_transactions(bronze: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Strip texts, upper-case codes, and recover rescued cells such as ``31/12/2024 18:05`` and ``12,50``.

    ``bronze`` has hidden lineage; columns that it lacks are NULL.
    """
    rescued = F.from_json("_rescued_data", "map<string,string>")
    rows = with_missing_as_null(bronze, STORED_SCHEMA).withColumn("_rescued", rescued)

    def decimal_comma(name: str):
        cell = F.col("_rescued")[name]
        return F.coalesce(name, F.when(cell.rlike(r"\A[+-]?[0-9]+,[0-9]{2}\z"), parse_decimal(F.replace(cell, F.lit(","), F.lit(".")))))

    written = F.col("_rescued")["transaction_ts"]
    day_first = F.when(
        written.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"),
        F.try_to_timestamp(F.concat(written, F.lit("Z")), F.lit("dd/MM/yyyy HH:mmX")),
    )
    cleaned = rows.withColumns(
        {
            **{c: strip_text(F.col(c)) for c in ("store_id", "customer_id", "product_id", "notes")},
            **{c: strip_upper(F.col(c)) for c in ("payment_method", "channel")},
            **{c: decimal_comma(c) for c in ("unit_price", "amount")},
            "transaction_ts": F.coalesce("transaction_ts", day_first),
            "silver_processed_at": instant(as_of),
        }
    )
    return conform(cleaned, STORED_SCHEMA)


class SilverTransactions:
    """The silver table, its quarantine table and its checkpoint, below one folder."""

    def __init__(self, spark: SparkSession, home: str, buckets: int = 32):
        self.spark, self.home, self.buckets = spark, home.rstrip("/"), buckets

    def _table(self, generation: int) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.home}/generation={generation}/table", STORED_SCHEMA, "transaction_id", self.buckets)

    def _generation(self) -> int:
        """The newest generation with a committed upsert; 0 before the first."""
        logged = read_parquet_or_empty(self.spark, f"{self.home}/generation=*/table/log", StructType().add("version", LongType()).add("generation", IntegerType()), base=self.home)
        return logged.agg(F.max("generation")).first()[0] or 0

    def refresh(self, bronze: BronzeTable, as_of: dt.datetime = DEFAULT_AS_OF) -> None:
        """Take in all runs that ``bronze`` committed since the last refresh, then stop."""

        def take_in(commits: DataFrame, batch_id: int) -> None:
            generation = commits.agg(F.max("generation")).first()[0]
            if generation is None or generation < self._generation():
                return
            cleaned = clean_transactions(bronze.appended(commits, generation), as_of)
            report = TRANSACTION_RULES.check(cleaned)
            dropped = TRANSACTION_RULES.quarantined(cleaned, STORED_SCHEMA.names)
            folder = f"{self.home}/generation={generation}"
            write_batch(dropped, f"{folder}/quarantine", batch_id, report.rows_dropped, report, f"{folder}/quality")
            self._table(generation).upsert_latest(TRANSACTION_RULES.kept(cleaned), ORDER)

        stream = bronze.commits().writeStream.foreachBatch(take_in).option("checkpointLocation", f"{self.home}/checkpoint")
        stream.trigger(availableNow=True).start().awaitTermination()

    def read(self) -> DataFrame:
        """One row for each transaction."""
        return self._table(self._generation()).read().select(SILVER_TRANSACTION_SCHEMA.names)

    def quarantine(self) -> DataFrame:
        """Rows that broke a drop rule, with the names of the rules."""
        return read_streamed_table(self.spark, f"{self.home}/generation={self._generation()}/quarantine", QUARANTINE_SCHEMA)
