"""Reports over the bronze transactions table and the landing area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.latest import latest_by_key
from shelfwise.sources import landing

# Columns of the point-of-sale files that identify a transaction's content.
CSV_COLUMNS_EXCLUDED = ("_rescued_data", "ingestion_timestamp", "source_file", "source_landed_at", "source_line_no", "surplus_cells")


def bronze_audit(bronze: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row: all rows, distinct non-NULL ids (exact or HyperLogLog++), first and last load time."""
    distinct = (
        F.approx_count_distinct("transaction_id", rsd).cast("double").alias("approx_unique_transactions")
        if approximate
        else F.count_distinct("transaction_id").cast("long").alias("unique_transactions")
    )
    return bronze.agg(
        F.count(F.lit(1)).cast("long").alias("total_records"),
        distinct,
        F.min("ingestion_timestamp").alias("first_ingestion"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
    )


def bronze_rescued_cells(bronze: DataFrame) -> DataFrame:
    """One row per rescued cell: file, line, column and raw text."""
    rescued = bronze.where(F.col("_rescued_data").isNotNull()).select(
        "source_file",
        "source_line_no",
        F.explode(F.from_json("_rescued_data", "map<string,string>")).alias("column_name", "raw_value"),
    )
    return rescued.select(
        "source_file", F.col("source_line_no").alias("line_no"), "column_name", "raw_value"
    )


def csv_columns(bronze: DataFrame) -> list[str]:
    return [c for c in bronze.columns if c not in CSV_COLUMNS_EXCLUDED]


def bronze_duplicates(bronze: DataFrame) -> DataFrame:
    """Ids found in more than one row: copies, distinct files, and whether the copies differ.

    Counting runs as hash aggregates on (id, file) and then id, combined
    map-side, so a hot id is reduced inside each task. A 64-bit hash of each
    row's CSV values rides along: copies whose hashes differ certainly
    differ; only duplicated ids whose hashes all agree are compared on the
    rows themselves (NULL equal to NULL), so the exact comparison touches the
    repeated rows alone, not the whole table.
    """
    columns = csv_columns(bronze)
    ids = bronze.where(F.col("transaction_id").isNotNull())
    hashed = ids.withColumn("_h", F.xxhash64(*[F.col(c) for c in columns]))
    per_file = hashed.groupBy("transaction_id", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("_h").alias("lo"), F.max("_h").alias("hi")
    )
    # Only duplicated ids, used twice below: written once to the checkpoint folder.
    per_id = (
        per_file.groupBy("transaction_id")
        .agg(
            F.sum("n").cast("long").alias("copies"),
            F.count(F.lit(1)).cast("long").alias("files"),
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
        )
        .where(F.col("copies") > 1)
    ).checkpoint()
    agreeing = per_id.where(F.col("lo") == F.col("hi")).select("transaction_id")
    content = F.struct(*[F.col(c) for c in columns])
    confirmed = (
        ids.join(agreeing, on="transaction_id", how="left_semi")
        .groupBy("transaction_id")
        .agg(F.min(content).alias("first"), F.max(content).alias("last"))
        .select("transaction_id", (~F.col("first").eqNullSafe(F.col("last"))).alias("differ"))
    )
    return per_id.join(confirmed, on="transaction_id", how="left").select(
        "transaction_id",
        "copies",
        "files",
        F.when(F.col("lo") != F.col("hi"), F.lit(True)).otherwise(F.coalesce(F.col("differ"), F.lit(False))).alias(
            "conflicting"
        ),
    )


def bronze_deduplicated(bronze_with_lineage: DataFrame) -> DataFrame:
    """One row per non-NULL id: the copy from the latest landing, then greater file, then later line."""
    columns = [*csv_columns(bronze_with_lineage), "source_file"]
    rows = bronze_with_lineage.where(F.col("transaction_id").isNotNull())
    return latest_by_key(rows, "transaction_id", ["source_landed_at", "source_file", "source_line_no"], columns)


def changed_transactions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Transactions of a file whose rows differ between two bronze tables of the same files.

    Rows are compared in their CSV columns and rescued cells, with repeats
    counted. Rows without an id count as one transaction of their file.
    """
    columns = sorted({*csv_columns(before), *csv_columns(after)})
    key = ["source_file", "transaction_id"]

    def rows(bronze: DataFrame, side: int) -> DataFrame:
        rescued = F.array_sort(F.map_entries(F.from_json("_rescued_data", "map<string,string>")))
        return bronze.select("source_file", *columns, rescued.alias("rescued"), F.lit(side).alias("side"))

    def of(side: int, value: int) -> Column:
        return F.when(F.col("side") == side, value)

    # Equal rows are counted first; a transaction changed if the two counts of any row differ.
    counted = rows(before, 0).union(rows(after, 1)).groupBy("source_file", *columns, "rescued").agg(
        F.count(of(0, 1)).alias("old"), F.count(of(1, 1)).alias("new")
    )
    totals = counted.groupBy(*key).agg(
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_after"),
        F.round(F.sum(F.when(F.col("old") > 0, F.col("amount") * F.col("old"))), 2).alias("amount_before"),
        F.round(F.sum(F.when(F.col("new") > 0, F.col("amount") * F.col("new"))), 2).alias("amount_after"),
        F.bool_or(F.col("old") != F.col("new")).alias("differs"),
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return totals.where("differs").select(*key, change.alias("change"), "rows_before", "rows_after", "amount_before", "amount_after")


def _latest_text(lines: DataFrame):
    lines = lines.select("file_path", "landed_at", "line_no", "line")
    chosen = landing.pick_version(landing.version_headers(lines), latest=True)
    summary = landing.summarize_layouts(chosen)
    columns = [name for name, _ in summary.columns]
    tagged = landing.data_lines_of(lines, chosen, summary, columns)
    cells = landing.cells_by_name(tagged, summary, columns)
    return lines, chosen, summary, columns, cells


def scan_latest_text(lines: DataFrame) -> DataFrame:
    """Latest version of every path, cells bound by header name, all as text."""
    _, _, _, columns, cells = _latest_text(lines)
    return cells.select(*columns, F.col("file_path").alias("source_file"))


def scan_all_text(lines: DataFrame) -> DataFrame:
    """Every version of every path, cells bound by header name, all as text, with the version's landing time."""
    versions = landing.version_headers(lines)
    summary = landing.summarize_layouts(versions)
    columns = [name for name, _ in summary.columns]
    cells = landing.cells_by_name(landing.data_lines_of(lines, versions, summary, columns), summary, columns)
    return cells.select(*columns, F.col("file_path").alias("source_file"), "landed_at")


def typed_scan(lines: DataFrame) -> DataFrame:
    """Latest version of every file, header-bound, each column typed by inference.

    Types are inferred from all cells; cells that do not parse as their column's type are NULL and
    listed in ``_rescued_data``.
    """
    lines, chosen, summary, columns, cells = _latest_text(lines)
    types = landing.infer_from_files(lines, chosen, summary, columns)
    text = cells.select(*columns, F.col("file_path").alias("source_file"))
    return landing.typed_with_rescue(text, [(c, types[c]) for c in columns], passthrough=["source_file"])


def preview_typed(lines: DataFrame, rows: int = 10) -> DataFrame:
    """A sample of ``rows`` landed rows with header names and inferred types; the limit is the point."""
    return typed_scan(lines).drop("_rescued_data").limit(rows)


def read_csv_directory(spark, directory: str, pattern: str = "*.csv") -> DataFrame:
    """Read a directory of CSV files with headers: cells bound by header name, types inferred."""
    return typed_scan(landing.landed_files_as_lines(spark, directory, pattern))
