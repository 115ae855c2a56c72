"""Removal of lines that many documents share.

Lines are exploded and normalised, and only their 128-bit keys are shuffled:
once to count the distinct documents of each key, once to mark the lines to
drop. Texts move a single time, when each document meets its dropped positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import ASCII_SPACE, ascii_lower, bind


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    min_docs: int = 2,
    n_lines: str | None = None,
    n_dropped: str | None = None,
) -> DataFrame:
    """Drop every line whose key is found in ``min_docs`` documents or more, except in the smallest id.

    Returns ``docs`` with the shortened text, and with counts of lines and
    dropped lines where names for them are given, in place of columns of those
    names; all other columns stay.
    Keys under ``min_chars`` code points never count. A NULL or empty text is
    one empty line; NULL stays NULL. Rows that share an id are one document:
    each keeps or loses its own lines. NULL ids together are one document that
    comes after all others. An empty table stays empty.
    """
    lines = (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.split(text_col, "\n", -1).alias("lines"))
        .select("id", "version", F.posexplode("lines").alias("position", "line"))
        .select("id", "version", "position", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        # Two hashes with different seeds make the key 128 bits long.
        .select("id", "version", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    shared = (
        lines.groupBy("h1", "h2")
        .agg(F.countDistinct("id").alias("known"), F.max(F.col("id").isNull()).alias("unknown"), F.min("id").alias("keeper"))
        .where(F.col("known") + F.col("unknown").cast("int") >= min_docs)
        .select("h1", "h2", "keeper")
    )
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "version")
        .agg(F.collect_set("position").alias("dropped"))
    )
    d, x = docs.alias("d"), dropped.alias("x")
    joined = d.join(x, F.col(f"d.`{id_col}`").eqNullSafe(F.col("x.id")) & (F.xxhash64(F.col(f"d.`{text_col}`")) == F.col("x.version")), "left")
    text = F.col(f"d.`{text_col}`")
    parts = F.split(text, "\n", -1)
    gone = F.col("x.dropped")
    kept = F.when(gone.isNull(), text).otherwise(
        bind(
            parts,
            lambda p: F.array_join(
                F.transform(F.array_except(F.sequence(F.lit(0), F.size(p) - 1), gone), lambda i: F.get(p, i)), "\n"
            ),
        )
    )
    counts = {n_lines: F.coalesce(F.size(F.split(F.coalesce(text, F.lit("")), "\n", -1)), F.lit(1)).cast("long")} if n_lines else {}
    counts |= {n_dropped: F.coalesce(F.size(gone), F.lit(0)).cast("long")} if n_dropped else {}
    return joined.select(
        *[kept.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns if c not in counts],
        *[value.alias(name) for name, value in counts.items()],
    )
