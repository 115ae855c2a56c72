"""Shape a DataFrame to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's fields by name, in its order, cast to its types.

    A field the input lacks becomes a NULL of the declared type; input columns
    outside the schema are dropped. One projection, so it stays in codegen.
    """
    present = set(df.columns)
    return df.select(*[column_or_null(df, f.name, f.dataType, present) for f in schema.fields])


def column_or_null(df: DataFrame, name: str, data_type, present: set[str] | None = None) -> Column:
    present = set(df.columns) if present is None else present
    if name in present:
        return F.col(name).cast(data_type).alias(name)
    return F.lit(None).cast(data_type).alias(name)


def with_missing_as_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Add each field of ``schema`` the input lacks as a typed NULL, keeping other columns."""
    missing = [f for f in schema.fields if f.name not in set(df.columns)]
    if not missing:
        return df
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})
