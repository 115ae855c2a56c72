"""Landed CSV files, seen as lines: one row per physical line of a file version.

A landing source is a DataFrame of ``file_path``, ``landed_at`` (the version's
modification time), ``line_no`` (1-based; line 1 is the header) and ``line``.
Every file version is one ``(file_path, landed_at)``. Lines are parsed where
they lie with ``from_csv``; only the distinct column names reach the driver,
never lines, headers or paths.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfwise.functions.numeric import INTEGER_PATTERN, parse_decimal, parse_integer

VERSION_KEY = ("file_path", "landed_at")

# RFC 4180 reading: fields quoted by '"', a doubled '""' inside a quoted field.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def landed_files_as_lines(spark: SparkSession, directory: str, pattern: str = "*.csv") -> DataFrame:
    """Read a landing directory of CSV files into the line shape.

    Large files are read in blocks by several tasks. A line's number is its place
    in its block after all lines of earlier blocks; only the number of lines of
    each block is added up. The modification time is the landing time.
    """
    text = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .option("lineSep", "\n")
        .text(directory)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_block_start").alias("block"),
            # Grows by one from line to line of a block.
            F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", "\r$", "").alias("line"),
        )
    )
    blocks = text.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("file_path", "block", (F.coalesce(earlier, F.lit(0)) + 1 - F.col("first")).alias("shift"))
    numbered = text.join(starts, ["file_path", "block"])
    return numbered.select("file_path", "landed_at", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")


def version_headers(lines: DataFrame) -> DataFrame:
    """One row per file version with its header (line 1); a filter the Parquet scan receives."""
    return lines.where(F.col("line_no") == 1).select(*VERSION_KEY, F.col("line").alias("header"))


def file_versions(lines: DataFrame) -> DataFrame:
    """One row per file version: header, header width, non-empty data lines, version number, latest flag.

    Line counts are a hash aggregate combined map-side, so a very large file
    does not gather its lines in one task; the version numbering then runs
    over the small per-version table.
    """
    counts = lines.groupBy(*VERSION_KEY).agg(
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).cast("long").alias("data_lines")
    )
    per_version = counts.join(version_headers(lines), on=list(VERSION_KEY), how="left")
    by_path = Window.partitionBy("file_path")
    return per_version.select(
        "file_path",
        "landed_at",
        "header",
        F.size(F.split(F.col("header"), ",")).cast("int").alias("header_columns"),
        "data_lines",
        F.row_number().over(by_path.orderBy("landed_at")).cast("int").alias("version"),
        (F.col("landed_at") == F.max("landed_at").over(by_path)).alias("latest"),
    )


def pick_version(versions: DataFrame, latest: bool) -> DataFrame:
    """One version per path: the earliest, or with ``latest`` the most recent landing."""
    ranked = F.struct(F.col("landed_at"), F.col("header"))
    agg = F.max(ranked) if latest else F.min(ranked)
    return versions.groupBy("file_path").agg(agg.alias("v")).select("file_path", "v.landed_at", "v.header")


@dataclass(frozen=True)
class LayoutSummary:
    """What the headers of some file versions say together; it grows with the columns, not with the files."""

    #: (name, first landing) in order of that landing, then of the place in its header.
    columns: tuple[tuple[str, object], ...]
    #: Most cells that a header has.
    width: int
    total_files: int
    first_landing: object
    last_landing: object


def _cells(line: Column, width: int) -> Column:
    return F.from_csv(line, ", ".join(f"_c{i} STRING" for i in range(width)), CSV_OPTIONS)


def _header_names(width: int) -> Column:
    """The names in ``header`` as an array."""
    return F.array(*[_cells(F.col("header"), width)[f"_c{i}"] for i in range(width)])


def summarize_layouts(versions: DataFrame) -> LayoutSummary:
    """Which columns the headers of ``versions`` name, and when each first landed."""
    headers = versions.groupBy("header").agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"), F.count(F.lit(1)).alias("files"))
    commas = F.length("header") - F.length(F.replace("header", F.lit(","), F.lit("")))
    files, first, last, width = headers.agg(F.sum("files"), F.min("first"), F.max("last"), F.coalesce(F.max(commas), F.lit(0)) + 1).first()
    named = headers.select("first", "header", F.posexplode(_header_names(width)).alias("place", "name")).where(F.col("name") != "")
    columns = named.groupBy("name").agg(F.min(F.struct("first", "header", "place")).alias("at")).orderBy("at").select("name", "at.first").collect()
    return LayoutSummary(tuple((name, seen) for name, seen in columns), width, files or 0, first, last)


def data_lines_of(lines: DataFrame, versions: DataFrame, summary: LayoutSummary, columns: Sequence[str]) -> DataFrame:
    """Non-empty data lines of the chosen versions, with the place of each of ``columns`` in their file.

    The version table has one row per file. Spark broadcasts it if it is small;
    otherwise adaptive execution splits a skewed file's partition. ``header_cells``
    is the width of the file's header.
    """
    named = versions.withColumn("_names", _header_names(summary.width)).withColumn("header_cells", F.size(line_cells(F.col("header"))))
    # Places count from 0; -1 stands for a column that the file lacks.
    places = F.array(*[(F.array_position("_names", c) - 1).cast("int") for c in columns])
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    return data.join(named.withColumn("_places", places).drop("_names", "header"), on=list(VERSION_KEY), how="inner")


def cells_by_name(tagged: DataFrame, summary: LayoutSummary, columns: Sequence[str]) -> DataFrame:
    """Parse each line once and bind its cells to ``columns``, those that ``data_lines_of`` was given.

    Cells are strings exactly as written (quotes removed); empty cells and
    columns that a file lacks are NULL.
    """
    parsed = tagged.withColumn("_parsed", _cells(F.col("line"), summary.width))
    listed = parsed.withColumn("_cells", F.array(*[F.col(f"_parsed._c{i}") for i in range(summary.width)]))
    bound = [F.nullif(F.get("_cells", F.get("_places", F.lit(i))), F.lit("")).alias(c) for i, c in enumerate(columns)]
    return listed.select(*[c for c in tagged.columns if c != "_places"], *bound)


def line_cells(line: Column) -> Column:
    """All cells of a CSV line, however many it has; quotes around a cell are removed."""
    plain = F.split(line, ",", -1)
    # Each cell with the comma before it, so that an empty one is matched too.
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',([^",]*+(?:"[^"]*+"?+[^",]*+)*+)'), F.lit(1))
    unquoted = F.transform(quoted, lambda c: F.when(c.startswith('"'), F.replace(F.regexp_replace(c, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(c))
    return F.when(F.contains(line, F.lit('"')), unquoted).otherwise(plain)


def surplus_cells(line: Column, header_cells: Column) -> Column:
    """Cells of a line beyond its header's width, as written; NULL if it has none.

    Lines with fewer commas than that, nearly all, are not split.
    """
    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    beyond = F.slice(line_cells(line), header_cells + 1, F.greatest(F.size(line_cells(line)) - header_cells, F.lit(0)))
    return F.when(commas >= header_cells, F.when(F.size(beyond) > 0, beyond))


def ragged_lines(lines: DataFrame) -> DataFrame:
    """Data lines with more or fewer cells than the header of their file version.

    Loading binds cells by the header, so cells beyond it are lost; here they are
    kept in ``surplus_cells``, in order and with their white space. Lines with too
    few cells have none. Empty lines are not reported.
    """
    headers = version_headers(lines).select(*VERSION_KEY, F.size(line_cells(F.col("header"))).alias("header_cells"))
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(*VERSION_KEY, "line_no", line_cells(F.col("line")).alias("cells"))
    found = data.join(headers, list(VERSION_KEY)).where(F.size("cells") != F.col("header_cells"))
    return found.select(
        *VERSION_KEY,
        "line_no",
        "header_cells",
        F.size("cells").alias("line_cells"),
        F.slice("cells", F.col("header_cells") + 1, F.greatest(F.size("cells") - F.col("header_cells"), F.lit(0))).alias("surplus_cells"),
    )


def typed_value(raw: Column, data_type: str) -> Column:
    """Parse a cell as ``data_type``; NULL when it does not parse."""
    if data_type in ("int", "bigint"):
        return parse_integer(raw, data_type)
    if data_type == "double":
        return parse_decimal(raw)
    if data_type == "timestamp":
        # The pattern has exactly 19 characters; the length test spares the regex.
        return F.when(
            (F.length(raw) == 19) & raw.rlike(TIMESTAMP_PATTERN),
            F.try_to_timestamp(F.concat(raw, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
        )
    return raw


def typed_with_rescue(
    cells: DataFrame, schema: Sequence[tuple[str, str]], passthrough: Sequence[str | Column]
) -> DataFrame:
    """Type every tracked column; cells that fail go to ``_rescued_data`` as JSON.

    Each cell is parsed once: the typed values are projected first and the
    rescue map compares them with the raw text in a second projection.
    """
    raw = [F.col(name).alias(f"_raw{i}") for i, (name, _) in enumerate(schema)]
    typed = [typed_value(F.col(name), t).alias(name) for name, t in schema]
    step = cells.select(*raw, *typed, *passthrough)
    passed = step.columns[len(raw) + len(typed) :]
    failed = [
        (name, F.when(F.col(f"_raw{i}").isNotNull() & F.col(name).isNull(), F.col(f"_raw{i}")))
        for i, (name, t) in enumerate(schema)
        if t != "string"
    ]
    if failed:
        rescued_map = F.map_filter(
            F.create_map(*[x for name, c in failed for x in (F.lit(name), c)]), lambda k, v: v.isNotNull()
        )
        rescued = F.when(F.size(rescued_map) > 0, F.to_json(rescued_map))
    else:
        rescued = F.lit(None).cast("string")
    return step.select(*[name for name, _ in schema], rescued.alias("_rescued_data"), *passed)


def cell_kind(raw: Column) -> Column:
    """Narrowest type a cell parses as: 0 int, 1 bigint, 2 double, 3 timestamp, 4 text.

    Every int also parses as bigint and double, and every bigint as double, so
    one short-circuit classification per cell answers all four questions.
    """
    # Numbers and timestamps start with a digit, a sign or a point; other text
    # is classified without running the patterns.
    starts_like_number = F.substring(raw, 1, 1).isin(*"0123456789+-.")
    return (
        F.when(~starts_like_number, F.lit(4))
        .when(raw.rlike(INTEGER_PATTERN) & raw.try_cast("int").isNotNull(), F.lit(0))
        .when(raw.rlike(INTEGER_PATTERN) & raw.try_cast("bigint").isNotNull(), F.lit(1))
        .when(typed_value(raw, "double").isNotNull(), F.lit(2))
        .when(typed_value(raw, "timestamp").isNotNull(), F.lit(3))
        .otherwise(F.lit(4))
    )


def infer_types(cells: DataFrame, columns: Sequence[str], min_share: float = 0.9) -> dict[str, str]:
    """Pick a type per column: the narrowest of int, bigint, double, timestamp
    that at least ``min_share`` of the non-empty cells parse as, else string.

    One aggregate job over the cells; the cells that do not parse are later
    rescued rather than forcing the whole column to text.
    """
    if not columns:
        return {}
    kinds = cells.select(*[F.when(F.col(c).isNotNull(), cell_kind(F.col(c))).alias(f"k{i}") for i, c in enumerate(columns)])
    aggs = []
    for i in range(len(columns)):
        k = F.col(f"k{i}")
        aggs += [
            F.count(k).alias(f"n{i}"),
            F.count_if(k == 0).alias(f"int{i}"),
            F.count_if(k <= 1).alias(f"bigint{i}"),
            F.count_if(k <= 2).alias(f"double{i}"),
            F.count_if(k == 3).alias(f"timestamp{i}"),
        ]
    row = kinds.agg(*aggs).first()
    result = {}
    for i, c in enumerate(columns):
        n = row[f"n{i}"]
        chosen = "string"
        if n:
            for t in ("int", "bigint", "double", "timestamp"):
                if row[f"{t}{i}"] >= min_share * n:
                    chosen = t
                    break
        result[c] = chosen
    return result


def infer_from_files(
    lines: DataFrame, versions: DataFrame, summary: LayoutSummary, columns: Sequence[str], min_share: float = 0.9
) -> dict[str, str]:
    """Infer types of ``columns`` from all cells of the files whose header names any of them."""
    if not columns:
        return {}
    naming = versions.where(F.arrays_overlap(_header_names(summary.width), F.array(*map(F.lit, columns))))
    return infer_types(cells_by_name(data_lines_of(lines, naming, summary, columns), summary, columns), columns, min_share)
