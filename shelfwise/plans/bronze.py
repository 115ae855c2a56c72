"""Bronze transactions: incremental, schema-tracking load of landed point-of-sale CSV files.

Storage layout under one base folder (all written with Spark, so it works on
any Hadoop file system)::

    log/                                  one row per committed load run (the commit
                                          point), with the tracked schema after it and
                                          a sketch of the run's keys
    gen=<g>/data/load_run=<n>/load_attempt=<a>/     rows loaded by run n of generation g
    gen=<g>/loaded/load_run=<n>/load_attempt=<a>/   file versions loaded by that run

A run writes its data and loaded-file record into fresh folders of its own
attempt (nothing is ever overwritten) and then appends its row, naming the
attempt, to ``log``. Readers take schema and extent from the newest row of the
log and join the log to the folders, so they see logged attempts only, and a run
that stops halfway is invisible and is simply redone: no file is lost or loaded
twice. A full reload starts a new generation, which replaces the table, its
schema and its loaded-file record together the moment its first run commits.

Loading rules: a path is loaded once, in the earliest version landed when it
is first seen; cells bind to columns by header name; a header column not seen
before is added with a type inferred from its cells; a cell that does not
parse as its column's tracked type is NULL and kept as text in
``_rescued_data``; cells beyond the file's header are kept in the hidden column
``surplus_cells``. Stored types never change.

Readers may follow the table as a stream: the log is its list of appended runs.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfwise.functions.dates import utc_date
from shelfwise.sources import landing
from shelfwise.sources.catalog import published_property
from shelfwise.sources.tables import attempt_token, read_parquet_or_empty
from shelfwise.streaming.gated import table_stream

# Spark types of the type names a tracked schema uses.
TYPES: dict[str, DataType] = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "string": StringType(),
}


def _schema(*fields: tuple[str, str]) -> StructType:
    return StructType([StructField(name, TYPES[t]) for name, t in fields])


LOG_SCHEMA = _schema(
    ("generation", "int"),
    ("run", "int"),
    ("ingestion_timestamp", "timestamp"),
    ("files", "bigint"),
    ("rows", "bigint"),
    ("tracked_schema", "string"),
    ("landed_through", "timestamp"),
    ("attempt", "string"),
).add("key_sketch", BinaryType())
LOADED_SCHEMA = _schema(("file_path", "string"), ("landed_at", "timestamp"))
TRACKED_SCHEMA = _schema(
    ("position", "int"), ("column_name", "string"), ("data_type", "string"), ("first_seen", "timestamp")
)
HIDDEN_LINEAGE = ("source_landed_at", "source_line_no", "surplus_cells")
# The folders of one write attempt.
ATTEMPT = _schema(("load_run", "int"), ("load_attempt", "string"))
# Property of a published name that holds the table's base folder.
BASE_PROPERTY = "bronze.base"
# Registers of the key sketches, as a power of two: a relative error of about 0.8 %.
SKETCH_BITS = 14


@dataclass(frozen=True)
class TableState:
    """What one row of the log says: the generation, its runs up to ``run`` and the tracked schema after them."""

    generation: int = 0
    run: int = 0
    tracked: tuple[tuple[str, str, object], ...] = ()


@dataclass(frozen=True)
class LoadResult:
    generation: int
    run: int
    ingestion_timestamp: dt.datetime
    files: int
    rows: int
    new_columns: tuple[str, ...]


class BronzeTable:
    """An append-only bronze table fed by landed CSV files."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        column_types: dict[str, str] | None = None,
        min_type_share: float = 0.9,
        key: str | None = None,
    ):
        """``column_types``: types of the columns that the files are known to
        have. ``min_type_share``: share of any other new column's non-empty
        cells that must parse for it to get a non-text type. ``key``: a column
        whose distinct values each run sketches, for audits that read no rows.
        """
        self.spark = spark
        self.base = base.rstrip("/")
        self.column_types = column_types or {}
        self.min_type_share = min_type_share
        self.key = key

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> BronzeTable:
        """The bronze table that was published under ``name``, for reading."""
        return cls(spark, published_property(spark, name, BASE_PROPERTY))

    # -- state ---------------------------------------------------------------

    def log(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.base}/log", LOG_SCHEMA)

    def _state(self) -> TableState:
        """The newest committed state; generation 0 before the first run."""
        newest = self.log().orderBy(F.desc("generation"), F.desc("run")).select("generation", "run", "tracked_schema").first()
        return TableState(newest[0], newest[1], tuple(_decode_schema(newest[2]))) if newest else TableState()

    def _stored(self, state: TableState, part: str, schema: StructType) -> DataFrame:
        """Rows of ``part`` that the runs of ``state`` committed, with their run and its last landing time."""
        mine = (F.col("generation") == state.generation) & (F.col("run") <= state.run)
        committed = self.log().where(mine).select(F.col("run").alias("load_run"), F.col("attempt").alias("load_attempt"), "landed_through")
        rows = read_parquet_or_empty(self.spark, f"{self._gen(state.generation)}/{part}", StructType([*schema, *ATTEMPT]))
        return rows.join(committed, ATTEMPT.names)

    def _gen(self, generation: int) -> str:
        return f"{self.base}/gen={generation}"

    def tracked_schema(self) -> DataFrame:
        """The tracked CSV columns: position, name, type and first landing naming it."""
        rows = [(i + 1, name, t, seen) for i, (name, t, seen) in enumerate(self._state().tracked)]
        return self.spark.createDataFrame(rows, TRACKED_SCHEMA)

    def loaded_files(self) -> DataFrame:
        """File versions loaded by the current generation, each with its run and the last landing time of that run."""
        return self._stored(self._state(), "loaded", LOADED_SCHEMA).select("file_path", "landed_at", "load_run", "landed_through")

    def read(self, hidden_lineage: bool = False) -> DataFrame:
        """The bronze table: every committed run of the current generation."""
        state = self._state()
        schema = _row_schema(state)
        return self._stored(state, "data", schema).select([c for c in schema.names if hidden_lineage or c not in HIDDEN_LINEAGE])

    def commits(self) -> DataFrame:
        """The log as a stream: each micro-batch holds the runs committed since the last one."""
        return table_stream(self.spark, f"{self.base}/log", LOG_SCHEMA)

    def appended(self, commits: DataFrame, generation: int) -> DataFrame:
        """Rows that these runs of ``generation`` appended, with hidden lineage; no other run is read.

        Columns are those tracked after the last of the runs.
        """
        mine = commits.where(F.col("generation") == generation)
        last = mine.orderBy(F.desc("run")).select("run", "tracked_schema").first()
        schema = _row_schema(TableState(generation, last[0], tuple(_decode_schema(last[1]))))
        runs = mine.where("rows > 0").select("run", "attempt").distinct().collect()
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self._gen(generation)}/data/load_run={run}/load_attempt={attempt}" for run, attempt in runs])

    def approximate_audit(self) -> DataFrame | None:
        """One row from the log alone: rows, distinct keys (estimated), first and last load time.

        None if a run has no sketch, because the table had no ``key`` then.
        """
        state = self._state()
        runs = self.log().where((F.col("generation") == state.generation) & (F.col("run") <= state.run) & (F.col("rows") > 0))
        if not runs.where("key_sketch IS NULL").isEmpty():
            return None
        return runs.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("total_records"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("key_sketch")), F.lit(0)).cast("double").alias("approx_unique"),
            F.min("ingestion_timestamp").alias("first_ingestion"),
            F.max("ingestion_timestamp").alias("last_ingestion"),
        )

    def folders(self) -> tuple[str, list[str]]:
        """Where the current generation's data lies, and the folder of each of its committed runs."""
        state = self._state()
        runs = self.log().where((F.col("generation") == state.generation) & (F.col("rows") > 0)).select("run", "attempt").orderBy("run").collect()
        return f"{self._gen(state.generation)}/data", [f"load_run={run}/load_attempt={attempt}" for run, attempt in runs]

    # -- loading -------------------------------------------------------------

    def load(self, lines: DataFrame, landed_until: dt.datetime | None = None) -> LoadResult | None:
        """One incremental run: load every landed path not loaded before.

        ``landed_until`` limits the run to versions landed up to that instant
        (for replaying a landing history). Lines are read only from the landing
        times of the files to load, which a landing table ordered or partitioned
        by landing time turns into skipped row groups or partitions. Returns
        None when nothing is new.
        """
        return self._run(lines, self._state(), landed_until)

    def load_by_day(self, lines: DataFrame) -> LoadResult | None:
        """Catch up on everything not loaded before, as one run for each UTC landing day.

        The log, the loaded-file record and the table end up as after one
        ``load`` at the end of each day, but all days are parsed and written
        together. Types of undeclared columns follow from all days' cells.
        """
        return self._run(lines, self._state(), None, by_day=True)

    def reload(self, lines: DataFrame) -> LoadResult | None:
        """Replace table, schema and loaded-file record by one load of every path's latest version."""
        return self._run(lines, TableState(self._state().generation + 1), None, latest=True)

    def _run(
        self, lines: DataFrame, state: TableState, landed_until: dt.datetime | None, latest: bool = False, by_day: bool = False
    ) -> LoadResult | None:
        started = dt.datetime.now(dt.timezone.utc)
        generation, run, tracked = max(state.generation, 1), state.run + 1, state.tracked
        lines = lines.select("file_path", "landed_at", "line_no", "line")
        if landed_until is not None:
            lines = lines.where(F.col("landed_at") <= F.lit(landed_until))
        fresh = landing.version_headers(lines)
        if state.run:
            fresh = fresh.join(self._stored(state, "loaded", LOADED_SCHEMA), on="file_path", how="left_anti")
        chosen = landing.pick_version(fresh, latest=latest).persist()
        try:
            summary = landing.summarize_layouts(chosen)
            if not summary.total_files:
                if latest and generation > 1:
                    self._commit([(generation, run, started, 0, 0, _encode_schema([]), None, attempt_token(), None)])
                return None
            # One row for each run: its number of files and last landing time.
            parts = [(None, summary.total_files, summary.last_landing)]
            number = F.lit(run)
            if by_day:
                day = F.unix_date(utc_date(F.col("landed_at")))
                parts = chosen.groupBy(day.alias("day")).agg(F.count(F.lit(1)), F.max("landed_at")).orderBy("day").collect()
                number = (F.array_position(F.array(*[F.lit(d) for d, _, _ in parts]), day) + (run - 1)).cast("int")
            versions = chosen.withColumn("load_run", number)
            # Every line of a chosen version has one of their landing times.
            lines = lines.where(F.col("landed_at").between(F.lit(summary.first_landing), F.lit(summary.last_landing)))
            known = [name for name, _, _ in tracked]
            added = [(name, seen) for name, seen in summary.columns if name not in known]
            columns = known + [name for name, _ in added]
            tagged = landing.data_lines_of(lines, versions, summary, columns)
            if by_day:
                # Days side by side, so that each task writes into few folders.
                tagged = tagged.repartitionByRange("load_run", "file_path", "line_no")
            inferred = self._infer(lines, chosen, summary, [name for name, _ in added])
            schema_rows = [*tracked, *((name, inferred[name], seen) for name, seen in added)]
            typed = landing.typed_with_rescue(
                landing.cells_by_name(tagged, summary, columns),
                [(name, t) for name, t, _ in schema_rows],
                passthrough=[
                    F.lit(started).cast("timestamp").alias("ingestion_timestamp"),
                    F.col("file_path").alias("source_file"),
                    F.col("landed_at").alias("source_landed_at"),
                    F.col("line_no").alias("source_line_no"),
                    landing.surplus_cells(F.col("line"), F.col("header_cells")).alias("surplus_cells"),
                    F.col("load_run"),
                ],
            )
            attempt, folder = attempt_token(), self._gen(generation)
            for part, rows in ("data", typed), ("loaded", versions.select(*LOADED_SCHEMA.names, "load_run")):
                if by_day:
                    rows.withColumn("load_attempt", F.lit(attempt)).write.partitionBy(*ATTEMPT.names).mode("append").parquet(f"{folder}/{part}")
                else:
                    rows.drop("load_run").write.parquet(f"{folder}/{part}/load_run={run}/load_attempt={attempt}")
            # Only the key is read again of what was written; without one, row counts come from the Parquet footers.
            types = {name: t for name, t, _ in schema_rows}
            stored = StructType([*ATTEMPT, *_schema(*[(self.key, types[self.key])] if self.key in types else [])])
            written = read_parquet_or_empty(self.spark, f"{folder}/data/load_run=*/load_attempt={attempt}", stored, base=f"{folder}/data")
            sketch = _sketch(F.col(self.key) if self.key in types else F.lit(None), types.get(self.key)) if self.key else F.lit(None)
            found = {r[0]: (r[1], r[2]) for r in written.groupBy("load_run").agg(F.count(F.lit(1)), sketch).collect()}
            counts = {n: rows for n, (rows, _) in found.items()}
            # A column joins the schema with the run that first has it.
            until = lambda last: [*tracked, *(c for c in schema_rows[len(tracked) :] if c[2] <= last)]
            self._commit(
                [
                    (generation, n, started, files, counts.get(n, 0), _encode_schema(until(last)), last, attempt, found.get(n, (0, None))[1])
                    for n, (_, files, last) in enumerate(parts, start=run)
                ]
            )
            return LoadResult(generation, run + len(parts) - 1, started, summary.total_files, sum(counts.values()), tuple(n for n, _ in added))
        finally:
            chosen.unpersist()

    def _infer(self, lines: DataFrame, chosen: DataFrame, summary, new_columns: list[str]) -> dict[str, str]:
        """Declared types of the new columns; those of undeclared ones from all their cells."""
        declared = {name: self.column_types[name] for name in new_columns if name in self.column_types}
        others = [name for name in new_columns if name not in declared]
        return declared | landing.infer_from_files(lines, chosen, summary, others, self.min_type_share)

    def _commit(self, entries: list[tuple]) -> None:
        """Make runs visible together: append their rows to the log (one small file)."""
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.base}/log")


def _row_schema(state: TableState) -> StructType:
    """Stored columns of a bronze table, hidden lineage included."""
    return _schema(
        *[(name, t) for name, t, _ in state.tracked],
        ("_rescued_data", "string"),
        ("ingestion_timestamp", "timestamp"),
        ("source_file", "string"),
        ("source_landed_at", "timestamp"),
        ("source_line_no", "int"),
    ).add("surplus_cells", ArrayType(StringType()))


def _sketch(key: Column, data_type: str | None) -> Column:
    """A mergeable sketch of distinct values; types that sketches do not take go in as text."""
    return F.hll_sketch_agg(key if data_type in ("int", "bigint", "string") else key.cast("string"), F.lit(SKETCH_BITS))


def _encode_schema(columns: list[tuple[str, str, object]]) -> str:
    """Columns as JSON; times as microseconds since the epoch, which mean the same on every machine."""
    return json.dumps([[name, t, seen and round(seen.timestamp() * 1_000_000)] for name, t, seen in columns])


def _decode_schema(text: str) -> list[tuple[str, str, object]]:
    at = lambda micros: dt.datetime.fromtimestamp(micros // 1_000_000).replace(microsecond=micros % 1_000_000)
    return [(name, t, seen and at(seen)) for name, t, seen in json.loads(text)]
