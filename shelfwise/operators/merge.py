"""Replacements and upserts of Parquet tables without a transactional table format.

Each change writes new data into a fresh folder (``<path>/v=<n>-<token>``,
never overwriting anything) and then appends one row to the table's commit
log (``<path>/log``) naming the folders that make up the table from then on.
Readers take the highest committed version, so a change that dies halfway
leaves the previous state readable and a retry simply writes a new folder.

A keyed table is split into hash buckets of its key. A merge reads and
rewrites only the buckets its changes touch; the other buckets keep pointing
at the folders of earlier versions. The new state is computed with a key
join or a map-side combined max per key, never by collecting keys.
"""

from __future__ import annotations

import datetime as dt
import json
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from shelfwise.operators.latest import latest_by_key
from shelfwise.sources.tables import attempt_token, read_parquet_or_empty, write_table

_LOG_SCHEMA = StructType(
    [
        StructField("version", LongType()),
        StructField("committed_at", TimestampType()),
        StructField("operation", StringType()),
        StructField("folders", StringType()),
        StructField("buckets", LongType()),
    ]
)


class VersionedTable:
    """A Parquet table whose every change commits a new version.

    Replacing the contents is atomic for readers: they keep reading the last
    committed version until the new one is complete and logged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _head(self) -> tuple[int | None, dict[str, str]]:
        """Latest committed version and its folders (by part name)."""
        log = read_parquet_or_empty(self.spark, f"{self.path}/log", _LOG_SCHEMA)
        row = log.orderBy(F.col("version").desc()).select("version", "folders").first()
        if row is None:
            return None, {}
        return int(row["version"]), json.loads(row["folders"])

    def current_version(self) -> int | None:
        return self._head()[0]

    def read(self) -> DataFrame:
        _, folders = self._head()
        return self._read_folders(list(folders.values()))

    def folders(self) -> tuple[str, list[str]]:
        """The table's path and the folders below it that make up the current version."""
        return self.path, sorted(self._head()[1].values())

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/{f}" for f in folders]
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.schema.fieldNames())

    def _log(self, version: int, operation: str, folders: dict[str, str], buckets: int | None = None) -> None:
        entry = [(version, dt.datetime.now(dt.timezone.utc), operation, json.dumps(folders, sort_keys=True), buckets)]
        self.spark.createDataFrame(entry, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def replace(self, contents: DataFrame, cluster_by: Sequence[str] = (), tie_breaker: Sequence[str] = ()) -> DataFrame:
        """Replace the contents (optionally clustered) and return the table as read back."""
        version = (self.current_version() or 0) + 1
        folder = f"v={version}-{attempt_token()}"
        write_table(
            contents.select(*self.schema.fieldNames()),
            f"{self.path}/{folder}",
            cluster_by=cluster_by,
            tie_breaker=tie_breaker,
        )
        self._log(version, "replace", {"all": folder})
        return self.read()


class KeyedTable(VersionedTable):
    """A table holding one row per key, maintained by merges, stored in hash buckets of the key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str | Sequence[str],
        buckets: int = 32,
    ):
        """``buckets`` is the number of buckets of a table that does not exist yet.

        It is stored with the table, and later merges use the stored number. A
        merge rewrites whole buckets, so a large table with small changes wants many.
        """
        super().__init__(spark, path, schema)
        self.keys = [key] if isinstance(key, str) else list(key)
        self.buckets = buckets

    def _stored_buckets(self) -> int | None:
        log = read_parquet_or_empty(self.spark, f"{self.path}/log", _LOG_SCHEMA)
        row = log.orderBy(F.col("version").desc()).select("buckets").first()
        return row and row["buckets"]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _merge(self, changes: DataFrame, new_state) -> DataFrame:
        """Rewrite the buckets ``changes`` touch with ``new_state(stored rows of those buckets)``."""
        version, folders = self._head()
        version = (version or 0) + 1
        self.buckets = self._stored_buckets() or self.buckets
        if folders:
            touched = sorted(r[0] for r in changes.select(self._bucket()).distinct().collect())
            if not touched:
                return self.read()
        else:
            # An empty table: every bucket is new, no need to find the touched ones.
            touched = list(range(self.buckets))
        stored = self._read_folders([folders[str(b)] for b in touched if str(b) in folders])
        state = new_state(stored).withColumn("bucket", self._bucket())
        folder = f"v={version}-{attempt_token()}"
        target = f"{self.path}/{folder}"
        # Range partitions over (bucket, key): each task writes one or two bucket
        # folders, and a large bucket is split over several tasks.
        ranged = state.repartitionByRange(F.col("bucket"), *[F.col(k) for k in self.keys])
        ranged.write.partitionBy("bucket").parquet(target)
        written = read_parquet_or_empty(self.spark, target, StructType([StructField("bucket", LongType())]))
        present = {int(r[0]) for r in written.select("bucket").distinct().collect()}
        updated = {k: v for k, v in folders.items() if int(k) not in touched}
        updated.update({str(b): f"{folder}/bucket={b}" for b in touched if b in present})
        self._log(version, "merge", updated, self.buckets)
        return self.read()

    def upsert_replacing(self, upserts: DataFrame, affected_keys: DataFrame | None = None) -> DataFrame:
        """Replace stored rows of every affected key by that key's upsert row, if any.

        ``affected_keys`` (default: the upsert keys) may name keys with no
        upsert row; their stored rows are deleted.
        """
        affected = (affected_keys if affected_keys is not None else upserts).select(*self.keys).distinct()
        rows = upserts.select(*self.schema.fieldNames())

        def new_state(stored: DataFrame) -> DataFrame:
            untouched = stored.join(affected, on=self.keys, how="left_anti")
            return untouched.unionByName(rows)

        return self._merge(affected, new_state)

    def upsert_latest(self, changes: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        """Keep per key whichever of the stored row and the incoming rows is greatest by ``order``.

        A late change older than the stored state therefore changes nothing.
        """
        rows = changes.select(*self.schema.fieldNames())

        def new_state(stored: DataFrame) -> DataFrame:
            return latest_by_key(stored.unionByName(rows), self.keys, order, self.schema.fieldNames())

        return self._merge(rows, new_state)
