"""Runnable corpus jobs: each takes a Spark session and the folder of input tables."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..sources.tables import read_table
from .bpe import decode_ids, encode_texts
from .clustering import cluster_vectors
from .decontamination import find_passages
from .exact_dedup import find_copies
from .language_id import identify_languages, train_languages
from .language_model import score_texts
from .line_dedup import drop_shared_lines
from .ngram_join import link_texts
from .quality import adaptive_quality
from .sharding import assign_shards
from .substring_dedup import remove_repeats


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@F.arrow_udf(StringType())
def ids_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of token ids written as little-endian unsigned 32-bit integers."""
    values, offsets = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4"), np.concatenate([[0], np.cumsum([len(x) for x in ids])])
    return pa.array([hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(offsets, offsets[1:])])


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: the number and digest of its token ids, and the digest of the text they decode to."""
    file = tokenizer_file or word_tokenizer()
    ids = encode_texts(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), file)
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), file), 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the words that it shares with benchmark items in windows of ten words, and those items."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return find_passages(docs, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language from the labels of three quarters of the documents."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its lines, how many went as shared lines, and the SHA-256 of what stays."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    kept = drop_shared_lines(docs, n_lines="n_lines", n_dropped="n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents to 16 shards of equal counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judged_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by fixed base rules and by thresholds of its language and source."""
    return adaptive_quality(read_table(spark, sf_dir, "documents"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the bytes and runs removed as repeated strings, and the SHA-256 of what stays."""
    cut = remove_repeats(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by a language model of six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), ~held_out)
    return scored.withColumn("held_out", held_out)


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share 85 of 100 four-word shingles or more."""
    return link_texts(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the one that stays of all with the same text but for white space, and how many there are."""
    return find_copies(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every embedding of 64 components to one of 16 centroids after three rounds of k-means."""
    return cluster_vectors(read_table(spark, sf_dir, "embeddings"))
