"""Tables by name: views in Spark's catalog over the current folders of a maintained table.

A maintained table moves to new folders with every change. After one, ``publish``
makes its name lead to the new folders in one step, so SQL users never see half
a change. Only the catalog changes; no data is copied, moved or removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.sources.tables import attempt_token


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish(spark: SparkSession, name: str, base: str, folders: Sequence[str], schema: StructType, comment: str = "", database: str = "default", properties: dict[str, str] | None = None) -> DataFrame:
    """Let ``database.name`` stand for the Parquet ``folders`` below ``base``, with a comment and properties.

    Columns that older folders lack read as NULL. Without folders the table is empty.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    listed = ", ".join(f"`{f.name}`" for f in schema)
    files = f"{name}_files_"
    earlier = [t.name for t in spark.catalog.listTables(database, f"{files}*")]
    if folders:
        current = f"`{database}`.`{files}{attempt_token()}`"
        paths = f"{base.rstrip('/')}/{{{','.join(folders)}}}"
        spark.sql(f"CREATE TABLE {current} ({columns}) USING parquet OPTIONS (path {_quoted(paths)})")
        query = f"SELECT {listed} FROM {current}"
    else:
        query = "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema) + " WHERE false"
    noted = ", ".join(f"{_quoted(k)} = {_quoted(v)}" for k, v in (properties or {}).items())
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` COMMENT {_quoted(comment)} {f'TBLPROPERTIES ({noted})' if noted else ''} AS {query}")
    for table in earlier:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    return spark.table(f"`{database}`.`{name}`")


def published_property(spark: SparkSession, name: str, key: str) -> str:
    """What ``publish`` noted under ``key`` for the table ``name`` (``table`` or ``database.table``)."""
    found = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if key not in found:
        raise ValueError(f"{name} was published without the property {key}")
    return found[key]
