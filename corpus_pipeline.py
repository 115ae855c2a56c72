"""From raw documents to token ids for training, in five stages.

Each stage reads what the one before it kept, as Parquet, so a failed run can
be followed from stage to stage and none is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.bpe import encode_texts
from shelfwise.llm.decontamination import find_passages
from shelfwise.llm.jobs import word_tokenizer
from shelfwise.llm.language_id import identify_languages, train_languages
from shelfwise.llm.line_dedup import drop_shared_lines
from shelfwise.llm.ngram_join import link_texts
from shelfwise.sources.tables import read_table, shared_folder


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that have a letter; a missing label is filled in, with ``und`` if no document has one to learn from."""
    found = identify_languages(docs.where(F.col("text").rlike(r"\p{L}")), train_languages(docs))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with nothing left go."""
    kept = drop_shared_lines(docs).where(F.col("text").rlike(r"[^\s]"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies (five-word shingles, similarity 0.8), and all without an id."""
    groups = link_texts(docs, width=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return find_passages(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit = 0").select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    encoded = encode_texts(docs, word_tokenizer(), decoded_col="decoded")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", with_language),
    ("lines", without_shared_lines),
    ("near copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, at = read_table(spark, sf_dir, "documents"), shared_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{at}/{i}")
        docs = spark.read.parquet(f"{at}/{i}")
    return docs
