"""Quality rules whose thresholds follow the corpus.

Each document gets a few ratios from built-in functions. Their quantiles are
kept in mergeable sketches per language and source, from which an upper fence
for each ratio follows; documents beyond a fence of their own group go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import shared_folder
from .columns import ASCII_SPACE, ascii_words, bind

SYMBOLS = "#*$%&|<>"
#: A ratio may pass the spread of its group by so much before it counts against a document.
MARGINS = {"symbol_ratio": 0.1, "duplicate_line_ratio": 0.2, "repeat_ratio": 0.2, "word_length": 4.0}


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that is found twice or more.

    Windows are compared by 64-bit hash. Sorting (window, position) puts equal
    ones side by side, so the cost follows the length of the text even where
    every window repeats.
    """

    def of_windows(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def covered(s: Column) -> Column:
            twins = F.filter(s, lambda x, j: F.get(s, j - 1)["h"].eqNullSafe(x["h"]) | F.get(s, j + 1)["h"].eqNullSafe(x["h"]))
            return F.size(F.array_distinct(F.flatten(F.transform(twins, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bind(placed, covered))

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(bind(windows, of_windows))


def text_counts(text: Column) -> Column:
    """A struct of counts over a whole text; NULL has no words.

    ``n_words`` and their characters ``word_chars``; ``n_symbols`` such as #
    and %; ``n_dup_lines``, lines equal to an earlier one; ``n_repeat_words``,
    words inside a three-word window that the text holds twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    spoken = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(ASCII_SPACE)) != "")
    by_words = lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"))
    return F.struct(
        F.length(F.translate(text, ASCII_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(spoken, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        bind(ascii_words(text), by_words).alias("by_words"),
    )


def adaptive_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    spread: float = 6.0,
    prior: int = 100,
) -> DataFrame:
    """Judge every document: its counts, ``base_failed`` and the verdict ``kept``.

    ``base_failed`` marks texts under ``min_words`` or with more than
    ``max_repeat_percent`` of words in repeated windows. Of the others, those
    go that have a ratio above median + ``spread`` x (median - lower quartile)
    + its margin. This fence is taken from their own language and source, blended
    with that of the language as if it had ``prior`` documents more to say, and
    that one likewise with the fence of all documents. So a group of few follows
    the others and one of many itself, with no size at which the rule changes.

    Returns one row for each input row with the id, counts and verdict. NULL
    languages and sources are groups of their own; NULL and empty texts fail
    the base rules. An empty table stays empty. The counts are written once to
    the shared folder, so that texts are read a single time.
    """
    spark = docs.sparkSession
    path = shared_folder(spark, "quality")
    docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{source_col}`").alias("source"), text_counts(F.col(f"`{text_col}`")).alias("c")
    ).select("id", "lang", "source", "c.word_chars", "c.n_symbols", "c.n_dup_lines", "c.by_words.*").write.parquet(path)
    words = F.greatest(F.col("n_words"), F.lit(1))
    judged = (
        spark.read.parquet(path)
        .withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
        .withColumns(
            {
                "symbol_ratio": F.col("n_symbols") / words,
                "duplicate_line_ratio": F.col("n_dup_lines") / words * 10,
                "repeat_ratio": F.col("n_repeat_words") / words,
                "word_length": F.col("word_chars") / words,
            }
        )
    )
    sketches = (
        judged.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MARGINS])
    )

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MARGINS])

    def fences(groups: DataFrame, name: str, *keys: str) -> DataFrame:
        quantile = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
        limits = [(quantile(m, 0.5) + spread * (quantile(m, 0.5) - quantile(m, 0.25)) + margin).alias(m) for m, margin in MARGINS.items()]
        return groups.where("n > 0").select(*[F.col(k).alias(f"of_{k}") for k in keys], F.struct("n", *limits).alias(name))

    def blended(m: str) -> Column:
        fence = F.col(f"overall.{m}")
        for level in ("language", "own"):
            n = F.col(f"{level}.n")
            fence = (n * F.col(f"{level}.{m}") + prior * fence) / (n + prior)
        return fence.alias(m)

    same = lambda *keys: [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    known = (
        sketches.select("lang", "source")
        .join(fences(sketches, "own", "lang", "source"), same("lang", "source"))
        .drop("of_lang", "of_source")
        .join(fences(merged("lang"), "language", "lang"), same("lang"))
        .drop("of_lang")
        .join(fences(merged(), "overall"), how="left")
        .select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*[blended(m) for m in MARGINS]).alias("fence"))
    )
    beyond = F.lit(False)
    for m in MARGINS:
        beyond = beyond | F.coalesce(F.col(m) > F.col(f"fence.{m}"), F.lit(False))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.join(known, same("lang", "source"), "left").select(
        F.col("id").alias(id_col), *counts, "base_failed", (~F.col("base_failed") & ~beyond).alias("kept"), *MARGINS
    )
