"""Removal of long byte strings that occur more than once in a corpus.

Prefix-free parsing over many machines. Rolling hashes set triggers that depend
on nearby bytes only, so equal passages get equal triggers wherever they stand,
and every string of the wanted length holds one with its surroundings. The
surroundings of a trigger act as its dictionary entry. Entries seen once drop
out; for the rest, short slices around the trigger are brought into the order
of their entries, where equal strings are neighbours at equal offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import shared_folder
from .batches import pieces, text_bytes
from .hashing import mixed

LENGTH = 200
GRAM = 8
#: A trigger is the least gram of some run of so many grams.
RUN = 64
#: Bytes of the entry, from BEFORE ahead of the trigger: inside every string of LENGTH that owns the trigger.
ENTRY, BEFORE = 128, 60
#: The strings that own a trigger start at STARTS places, the first of them LEAD bytes ahead of it.
LEAD = LENGTH - GRAM - RUN + 1
STARTS = LENGTH - GRAM - 2 * (RUN - 1) + 1
SLICE = LENGTH + STARTS - 1
_WEIGHTS = np.random.default_rng(5).integers(1, 1 << 63, max(ENTRY // 8, SLICE), dtype=np.uint64) | np.uint64(1)
#: A random value for each byte.
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
#: Slices that are compared at once, entries kept whole.
TOGETHER = 20_000


def _extreme(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of RUN neighbours."""
    width = 1
    while width < RUN:
        values = pick(values[:-width], values[width:])
        width *= 2
    return values


def triggers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, place in it, entry) of each trigger whose strings may lie inside the text, and the texts' offsets."""
    data, offsets = text_bytes(texts)
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, offsets
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    grams = mixed(np.lib.stride_tricks.sliding_window_view(padded, GRAM)[: len(data) - GRAM + 1].copy().view(np.uint64)[:, 0])
    least = _extreme(grams, np.minimum)
    # A gram is the least of some run around it if the largest of those minima is its own value.
    middle = grams[RUN - 1 : len(least)]
    at = np.flatnonzero(_extreme(least, np.maximum) == middle) + RUN - 1
    text = np.searchsorted(offsets, at, side="right") - 1
    inside = (at - (RUN - 1) >= offsets[text]) & (at + RUN - 1 + GRAM <= offsets[text + 1]) & (offsets[text + 1] - offsets[text] >= LENGTH)
    at, text = at[inside], text[inside]
    entry = data[(at - BEFORE)[:, None] + np.arange(ENTRY)].view(np.uint64)
    return text, at - offsets[text], mixed((entry * _WEIGHTS[: ENTRY // 8]).sum(axis=1, dtype=np.uint64)).view(np.int64), offsets


def _all_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, 1, 1 << 20):
            text, place, entry, _ = triggers(piece.column(1))
            yield pa.RecordBatch.from_arrays([piece.column(0).take(pa.array(text)), pa.array(place.astype(np.int32)), pa.array(entry)], ["id", "place", "entry"])


def _listed(owners: np.ndarray, rows: int, values: pa.Array) -> pa.Array:
    """Lists of values, given the row of each value in ascending order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(rows + 1)), pa.int32()), values)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each wanted trigger (columns id, text, places), with zeros beyond the text.

    Equal slices of a piece become one row that lists where they stand, so
    copies and texts that repeat themselves are small before the shuffle.
    """
    for batch in batches:
        for piece in pieces(batch, 1, 1 << 20):
            text, place, entry, offsets = triggers(piece.column(1))
            data, _ = text_bytes(piece.column(1))
            wanted = piece.column(2)
            owner = np.repeat(np.arange(len(piece)), np.diff(wanted.offsets.to_numpy()))
            keep = np.isin(text << 32 | place, owner.astype(np.int64) << 32 | wanted.flatten().to_numpy())
            kept = np.flatnonzero(keep)
            # Text that repeats itself can have a trigger at every byte.
            for part in (kept[k : k + TOGETHER] for k in range(0, len(kept), TOGETHER)):
                yield _equal_slices(piece.column(0), data, offsets, text[part], place[part] - LEAD, entry[part])


def _equal_slices(ids: pa.Array, data: np.ndarray, offsets: np.ndarray, text: np.ndarray, first: np.ndarray, entry: np.ndarray) -> pa.RecordBatch:
    """One row for each distinct slice, with the ids and first bytes of all places that have it."""
    index = (offsets[text] + first)[:, None] + np.arange(SLICE)
    beyond = (index < offsets[text][:, None]) | (index >= offsets[text + 1][:, None])
    found = np.where(beyond, np.uint8(0), data[np.clip(index, 0, max(0, len(data) - 1))])
    low, high = np.maximum(0, -first), np.minimum(STARTS, np.diff(offsets)[text] - first - LENGTH + 1)
    marks = mixed(_BYTES[found] * _WEIGHTS[:SLICE]).sum(axis=1, dtype=np.uint64) + mixed((low << 32 | high).astype(np.uint64) + np.uint64(1))
    _, one, which = np.unique(marks, return_index=True, return_inverse=True)
    # In the order of the texts, where neighbouring slices overlap and compress well.
    in_text = np.argsort(one)
    one, which = one[in_text], np.argsort(in_text)[which]
    order = np.argsort(which, kind="stable")
    cuts = pa.py_buffer((np.arange(len(one) + 1) * SLICE).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(entry[one]),
            pa.array(low[one]),
            pa.array(high[one]),
            pa.Array.from_buffers(pa.binary(), len(one), [None, cuts, pa.py_buffer(np.ascontiguousarray(found[one]))]),
            _listed(which[order], len(one), ids.take(pa.array(text[order]))),
            _listed(which[order], len(one), pa.array(first[order])),
        ],
        ["entry", "low", "high", "bytes", "ids", "firsts"],
    )


def _repeats(rows: pa.Table) -> pa.RecordBatch:
    """(id, first byte, end) covered by strings that slices of one entry share."""
    entry, low, high = (rows[c].to_numpy() for c in ("entry", "low", "high"))
    offset = np.arange(STARTS)
    strings = np.empty((len(rows), STARTS), np.uint64)
    for at in range(0, len(rows), 4096):
        part = rows.slice(at, 4096)
        slices = np.frombuffer(b"".join(part["bytes"].to_pylist()), np.uint8).reshape(-1, SLICE)
        sums = np.zeros((len(part), SLICE + 1), np.uint64)
        np.cumsum(_BYTES[slices] * _WEIGHTS[:SLICE], axis=1, out=sums[:, 1:])
        # Strings are compared at equal offsets only, so the weights need no shift.
        own = mixed(entry[at : at + 4096].view(np.uint64))[:, None] + _WEIGHTS[:STARTS]
        strings[at : at + 4096] = mixed(sums[:, LENGTH:] - sums[:, :STARTS] + own)
    valid = (offset >= low[:, None]) & (offset < high[:, None])
    order = np.argsort(strings[valid])
    values = strings[valid][order]
    same = values[1:] == values[:-1]
    twice = np.zeros(len(values), bool)
    twice[order] = np.append(same, False) | np.append(False, same)
    ids, firsts = rows["ids"].combine_chunks(), rows["firsts"].combine_chunks()
    begins = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
    count = np.diff(begins)
    shared = np.zeros((len(rows), STARTS + 2), np.int8)
    shared[:, 1:-1][valid] = twice | np.repeat(count > 1, valid.sum(axis=1))
    edges = np.diff(shared, axis=1)
    row, begin = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    # Each run of shared strings holds wherever its slice stands.
    run = np.repeat(np.arange(len(row)), count[row])
    place = np.arange(len(run)) - np.repeat(np.cumsum(count[row]) - count[row], count[row]) + begins[row][run]
    first = firsts.flatten().to_numpy()[place]
    return pa.RecordBatch.from_arrays([ids.flatten().take(pa.array(place)), pa.array(first + begin[run]), pa.array(first + end[run] - 1 + LENGTH)], ["id", "first", "end"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare slices that come in the order of their entries, some entries at a time."""
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += len(batch)
        if n >= TOGETHER:
            rows = pa.Table.from_batches(waiting)
            entries = rows["entry"].to_numpy()
            whole = int(np.searchsorted(entries, entries[-1]))  # the last entry may go on in the next batch
            if whole:
                yield _repeats(rows.slice(0, whole))
            waiting = rows.slice(whole).to_batches()
            n = len(rows) - whole
    if n:
        yield _repeats(pa.Table.from_batches(waiting))


def merged_spans(spans: DataFrame) -> DataFrame:
    """Per id the union of its spans (first, end), as a sorted array of those that neither touch nor overlap."""
    so_far = Window.partitionBy("id").orderBy("first", "end")
    fresh = F.coalesce(F.col("first") > F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    runs = spans.withColumn("run", fresh.cast("int")).withColumn("run", F.sum("run").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("id", "run").agg(F.min("first").alias("first"), F.max("end").alias("end"))
    return runs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans"))


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The byte spans of each text that strings of 200 bytes cover which start anywhere else, too.

    Returns ``id`` and ``spans``, an array of (first byte, end), for texts that
    have any. Matches never cross texts; NULL and short texts have none. Ids
    must be unique and not NULL; rows with a NULL id are left out. Exact copies
    of a text are settled by a hash of the whole text, and one of them stands
    for all in the search, so large groups of copies cost no more than one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")).where(F.col("id").isNotNull() & (F.octet_length("text") >= LENGTH))
    id_type = texts.schema["id"].dataType.simpleString()
    marks = texts.select("id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), F.octet_length("text").cast("long").alias("size"))
    groups = marks.groupBy("h1", "h2", "size").agg(F.min("id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    at = shared_folder(spark, "repeats")
    marks.join(groups, ["h1", "h2", "size"]).select("id", "size", (F.col("id") == F.col("keeper")).alias("keeper")).write.parquet(f"{at}/copies")
    copies = spark.read.parquet(f"{at}/copies")

    found = texts.mapInArrow(_all_triggers, f"id {id_type}, place int, entry long")
    common = found.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1").select("entry")
    found.join(common, "entry").groupBy("id").agg(F.collect_list("place").alias("places")).join(copies.where("not keeper"), "id", "left_anti").write.parquet(f"{at}/places")
    slices = texts.join(spark.read.parquet(f"{at}/places"), "id").select("id", "text", F.col("places").cast("array<long>").alias("places"))
    slices = slices.mapInArrow(_slices, f"entry long, low long, high long, bytes binary, ids array<{id_type}>, firsts array<long>")
    spans = slices.repartition("entry").sortWithinPartitions("entry").mapInArrow(_compare, f"id {id_type}, first long, end long")
    merged_spans(spans).join(copies, "id", "left_anti").write.parquet(f"{at}/spans")
    whole = copies.select("id", F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("end"))).alias("spans"))
    return spark.read.parquet(f"{at}/spans").unionByName(whole)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kept_col: str = "kept", spans_col: str = "spans") -> DataFrame:
    """Add the removed spans of every text and the bytes that remain.

    The bytes are binary, since a span may end inside a character. Texts
    without repeats keep all bytes and have an empty array; NULL is empty.
    Columns of these names are replaced.
    """
    d, r = docs.drop(kept_col, spans_col).alias("d"), find_repeats(docs, id_col, text_col).alias("r")
    data = F.coalesce(F.col(f"d.`{text_col}`"), F.lit("")).cast("binary")
    gone = F.col("r.spans")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(gone, lambda s: s["end"]))
    ends = F.concat(F.transform(gone, lambda s: s["first"]), F.array(F.octet_length(data).cast("long")))
    parts = F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")), lambda s: F.substring(data, (s["a"] + 1).cast("int"), (s["b"] - s["a"]).cast("int")))
    kept = F.when(gone.isNull(), data).otherwise(F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part)))
    empty = F.array().cast("array<struct<first:long,end:long>>")
    joined = d.join(r, F.col(f"d.`{id_col}`") == F.col("r.id"), "left")
    return joined.select("d.*", F.coalesce(gone, empty).alias(spans_col), kept.alias(kept_col))
