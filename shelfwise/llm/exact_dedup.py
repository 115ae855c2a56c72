"""Exact copies of texts, however many copies one text has.

Copies are merged three times, each time by comparing whole texts: inside each
batch of rows, then in groups of digest and salt, then between the salts. Only
texts that make up a good part of all repeats are salted. The last step sees
one row for each of their salts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import shared_folder
from .batches import pieces, text_bytes
from .columns import ASCII_SPACE

SALTS = 64
#: A text is salted if more than one in so many repeats is its own, so no more than that many texts are.
FREQUENT = 10_000
PIECE = 16 << 20


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def distinct_texts(texts: pa.Array) -> dict[bytes, list[int]]:
    """The rows of each different text, compared without ASCII white space; NULL is empty."""
    data, offsets = text_bytes(texts)
    data, rows = data.tobytes(), {}
    for i, (first, end) in enumerate(zip(offsets, offsets[1:])):
        rows.setdefault(data[first:end].translate(None, ASCII_SPACE.encode()), []).append(i)
    return rows


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[bytes], bytes] = sha256) -> DataFrame:
    """Find texts that are equal but for ASCII white space, and choose one of each group.

    Returns for each row the id, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white
    space). The longest original text stays, then the smallest id, with NULL
    last. NULL texts count as empty and are copies of each other. Of rows that
    are repeated with their id, one is kept. Other columns are ignored. Texts
    whose ``digest`` agrees by chance are still told apart.
    """
    spark, at = docs.sparkSession, shared_folder(docs.sparkSession, "copies")
    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.col(f"`{text_col}`")
    # In the order in which rows are preferred.
    rank = F.struct((-F.coalesce(F.length(text), F.lit(0))).alias("shorter"), F.col(f"`{id_col}`").isNull().alias("unknown"), F.col(f"`{id_col}`").alias("id"), F.monotonically_increasing_id().alias("row"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 0, PIECE):
                yield pa.RecordBatch.from_arrays([pa.array([digest(t) for t in distinct_texts(piece.column(0))], pa.binary())], ["digest"])

    def merged_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId() % SALTS
        for batch in batches:
            for piece in pieces(batch, 1, PIECE):
                found = distinct_texts(piece.column(1))
                ends = np.cumsum([0, *(len(rows) for rows in found.values())])
                members = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), piece.column(0).take(pa.array([i for rows in found.values() for i in rows], pa.int64())))
                columns = [pa.array([digest(t) for t in found], pa.binary()), pa.array([hashlib.sha256(t).hexdigest() for t in found], pa.string()), pa.array([salt] * len(found), pa.int32()), pa.array(list(found), pa.binary()), members]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "text_sha256", "salt", "text", "members"])

    repeats = docs.select(text).mapInArrow(digests, "digest binary").groupBy("digest").count().where("count > 1")
    repeats.write.parquet(f"{at}/repeats")
    repeats = spark.read.parquet(f"{at}/repeats")
    total = repeats.agg(F.sum("count")).first()[0] or 0
    frequent = repeats.where(F.col("count") * FREQUENT > total).select("digest", F.lit(True).alias("frequent"))

    members = f"array<struct<shorter:int,unknown:boolean,id:{id_type},row:bigint>>"
    batches = docs.select(rank.alias("rank"), text).mapInArrow(merged_rows, f"digest binary, text_sha256 string, salt int, text binary, members {members}")
    salted = batches.join(F.broadcast(frequent), "digest", "left").withColumn("salt", F.when(F.col("frequent"), F.col("salt")))
    same_text = Window.partitionBy("digest", "salt", "text")
    groups = salted.withColumn("best", F.array_min("members")).select(
        "text_sha256", "members", "frequent", "digest", "text", "best", F.min("best").over(same_text).alias("keep"), F.sum(F.size("members")).over(same_text).alias("group_size")
    )
    # One text for each salt is enough to bring the salts together.
    leads = F.col("frequent") & (F.col("best.row") == F.col("keep.row"))
    groups.select("text_sha256", "members", "keep", "group_size", *[F.when(leads, F.col(c)).alias(c) for c in ("digest", "text")]).write.parquet(f"{at}/groups")
    groups = spark.read.parquet(f"{at}/groups")

    between_salts = Window.partitionBy("digest", "text")
    whole = groups.where("digest is not null").select(
        F.col("keep.row").alias("lead"), F.min("keep").over(between_salts).alias("whole_keep"), F.sum("group_size").over(between_salts).alias("whole_size")
    )
    final = groups.withColumn("lead", F.col("keep.row")).join(whole, "lead", "left")
    keep = F.coalesce("whole_keep", "keep")
    return final.select(keep.alias("keep"), F.coalesce("whole_size", "group_size").alias("group_size"), "text_sha256", F.explode("members").alias("member")).select(
        F.col("member.id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size", (F.col("member.row") == F.col("keep.row")).alias("kept"), "text_sha256"
    )
