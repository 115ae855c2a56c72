"""Groups of near-equal texts: an exact Jaccard join on word n-grams.

The global order of n-grams (that of their hashes) is cut into fragments, more
of them than two linked texts can have differences, so linked texts agree on
whole fragments. A text is looked up by as many fragments as can differ, and one
more: any text that it is linked with has one of these among its own.

First, each text is compared with one text that it shares most fragments with.
That puts nearly all copies in groups, with one row for each copy. Then texts
that share a fragment but are in different groups are compared, in blocks of
bounded size, by bitmaps that can only rule out pairs without a link. Pairs that
remain are compared exactly: n-grams in common are counted in each part of the
order by itself and summed per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import shared_folder
from .batches import pieces
from .components import connected_components
from .hashing import STEP, byte_values, hashed_words, mixed

#: So many fragments for each possible difference.
SPARE = 1.15
WORD_BYTES = byte_values(lambda b: b not in (9, 10, 11, 12, 13, 32))
PIECE = 2 << 20
#: Parts of the order of n-grams in which a pair's overlap is counted.
PARTS = 4
#: Texts that are compared with each other at once.
BLOCK = 2000
#: Up to so many rows of four numbers are sent to all tasks, under 100 MB; with more, texts are shuffled instead.
BROADCAST_ROWS = 2_000_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, n-gram) of every distinct n-gram of every text, in order; texts with fewer words have one of all their words."""
    words, counts = hashed_words(texts, WORD_BYTES)
    if not len(words):
        return np.zeros(0, np.int64), words
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words))
    left = ends[text] - place
    grams = np.zeros(len(words), np.uint64)
    for k in range(width):
        inside = left > k
        grams = np.where(inside, grams * STEP + words[np.minimum(place + k, len(words) - 1)], grams)
    starts = (left >= width) | (place == ends[text] - counts[text])
    text, grams = text[starts], mixed(grams[starts])
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    fresh = np.append(True, (text[1:] != text[:-1]) | (grams[1:] != grams[:-1]))
    return text[fresh], grams[fresh]


def fragment_counts(size: int, percent: int) -> list[int]:
    """Into how many fragments a set of ``size`` is cut, to meet all sets that it may be linked with.

    The larger set of a pair decides. Up to 2 * size * (1 - t) / (1 + t) elements
    may differ, and there are more fragments than that.
    """

    def needed(n: int) -> int:
        apart = 2 * n * (100 - percent) // (100 + percent)
        return int(SPARE * (apart + 1)) + 2 if apart else 1

    cuts, least, most = [1], needed(size), needed(size * 100 // percent)
    while cuts[-1] < most:
        cuts.append(int(cuts[-1] * 1.6) + 1)
    # One fragment means equal sets, which need no search.
    return [c for i, c in enumerate(cuts) if c > 1 and (c >= least or i == len(cuts) - 1)]


def _crowded_keys(grams: np.ndarray, apart: int) -> np.ndarray:
    """Keys of a set in order, one of which it shares with every set of this kind that differs in up to ``apart`` elements."""
    if apart > 1:
        # Only differences can come before the first element that both have.
        return grams[: apart + 1]
    whole = mixed(grams).sum(dtype=np.uint64)
    return np.append(whole - mixed(grams), whole)


def _fragments(text: np.ndarray, grams: np.ndarray, texts: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash of a fragment) by which all texts are looked up, in the order of texts."""
    sizes = np.bincount(text, minlength=texts)
    # Each difference to a linked text spoils one fragment at most.
    apart = (sizes + sizes * 100 // percent) * (100 - percent) // (100 + percent)
    cuts: dict[int, list[int]] = {}
    for n in np.unique(sizes[sizes > 0]).tolist():
        for c in fragment_counts(n, percent):
            cuts.setdefault(c, []).append(n)
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for c, of in cuts.items():
        mine = np.isin(sizes, of)[text]
        t, g = text[mine], grams[mine]
        part = (g >> np.uint64(32)) * np.uint64(c) >> np.uint64(32)
        heads = np.flatnonzero(np.append(True, (t[1:] != t[:-1]) | (part[1:] != part[:-1])))
        owner, key = t[heads], mixed(np.add.reduceat(mixed(g), heads) + part[heads] * STEP + np.uint64(c))
        whole = np.bincount(owner, minlength=texts)
        spoilt = np.minimum(apart, max(0, math.ceil((c - 1) / SPARE) - 2))
        # Two texts that agree in all but so many fragments agree in one of their first ones by hash.
        order = np.lexsort((key, owner))
        owner, key = owner[order], key[order]
        first = np.arange(len(owner)) - np.searchsorted(owner, owner) <= spoilt[owner]
        owners.append(owner[first])
        keys.append(key[first])
        # Where n-grams crowd in few fragments, the differences may spoil them all: for both texts of such a pair.
        for i in np.flatnonzero((whole > 0) & (whole <= spoilt)).tolist():
            more = _crowded_keys(g[np.searchsorted(t, i) : np.searchsorted(t, i, side="right")], int(spoilt[i]))
            owners.append(np.full(len(more), i))
            keys.append(mixed(~(more + np.uint64(c))))
    owner, key = np.concatenate(owners), np.concatenate(keys)
    order = np.argsort(owner, kind="stable")
    return owner[order], key[order]


def bitmap(grams: np.ndarray) -> bytes:
    """Bits that tell whether an odd number of n-grams fall on each. A difference between two sets changes one bit at most."""
    bits = 64 << max(0, int(len(grams) // 16).bit_length())
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def possible_links(ids: np.ndarray, groups: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], sides: np.ndarray, percent: int, nearest_only: bool) -> list[tuple[int, int]]:
    """Pairs of texts of different groups whose bitmaps do not rule out a link; for each text the nearest one or all.

    Texts have a side of 0 or 1. If there are both, only pairs across are compared.
    """
    lengths = np.array([len(b) for b in bitmaps])
    pairs = []
    for length in np.unique(lengths).tolist():
        # Linked texts have bitmaps of one length, or one is twice as long: then its halves are laid over each other.
        same, double = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        rows = np.concatenate([same, double])
        bits = np.frombuffer(b"".join(bitmaps[i] for i in same), np.uint64).reshape(len(same), -1)
        if len(double):
            halves = np.frombuffer(b"".join(bitmaps[i] for i in double), np.uint64).reshape(len(double), 2, -1)
            bits = np.concatenate([bits, halves[:, 0] ^ halves[:, 1]])
        both = sides.min() != sides.max()
        for k, i in enumerate(same.tolist()):
            others = rows[k + 1 :]
            apart = np.bitwise_count(bits[k + 1 :] ^ bits[k]).sum(axis=1, dtype=np.int64)
            total = sizes[others] + sizes[i]
            fits = (apart * (100 + percent) <= total * (100 - percent)) & (groups[others] != groups[i])
            if both:
                fits &= sides[others] != sides[i]
            found = np.flatnonzero(fits)
            if nearest_only and len(found):
                found = found[[apart[found].argmin()]]
            pairs += [(int(ids[i]), int(ids[others[j]])) for j in found]
    return pairs


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values.view(np.int64)))


def linked_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int, at: str) -> DataFrame:
    """Those pairs (a, b) of ids whose texts have a similarity of ``percent``, from exact counts.

    Each set travels once, to the parts of the text b that it is compared with. A
    b with very many partners is sent to several tasks, each with some of them.
    """
    shares = pairs.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("shares"))
    own = pairs.join(shares, "b").select(F.col("a").alias("id"), "a", "b", F.pmod(F.xxhash64("a"), "shares").cast("int").alias("share"))
    hubs = shares.select(F.col("b").alias("id"), F.lit(None).cast("long").alias("a"), "b", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    own.union(hubs).write.parquet(at)
    needed = texts.sparkSession.read.parquet(at)
    if needed.count() <= BROADCAST_ROWS:
        needed = F.broadcast(needed)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 3, PIECE):
                text, grams = shingle_sets(piece.column(3), width)
                # The order of n-grams is cut at the same places for all sets.
                place = text * PARTS + (grams >> np.uint64(64 - PARTS.bit_length() + 1)).astype(np.int64)
                sizes = pa.array(np.bincount(text, minlength=len(piece)))
                repeated = [c.take(pa.array(np.repeat(np.arange(len(piece)), PARTS))) for c in (*piece.columns[:3], sizes)]
                part = pa.array(np.tile(np.arange(PARTS, dtype=np.int32), len(piece)))
                yield pa.RecordBatch.from_arrays([*repeated, part, _lists(place, grams, len(piece) * PARTS)], ["a", "b", "share", "n", "part", "grams"])

    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, n_hub = np.zeros(0, np.int64), 0
        for batch in batches:
            ends, grams = batch.column("grams").offsets.to_numpy(), batch.column("grams").values.to_numpy()
            sizes, common = batch.column("n").to_numpy(), np.zeros(len(batch), np.int64)
            hub_sizes = np.zeros(len(batch), np.int64)
            for i, is_hub in enumerate(batch.column("a").is_null().to_pylist()):
                own = grams[ends[i] : ends[i + 1]]
                if is_hub:
                    hub, n_hub = own.copy(), sizes[i]
                elif len(own) and len(hub):
                    both = np.sort(np.concatenate([own, hub]))
                    common[i] = np.count_nonzero(both[1:] == both[:-1])
                hub_sizes[i] = n_hub
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), batch.column("n"), pa.array(hub_sizes), pa.array(common)], ["a", "b", "n", "n_b", "common"])

    cut = texts.join(needed, "id").select("a", "b", "share", "text").mapInArrow(parts, "a long, b long, share int, n long, part int, grams array<long>")
    # The set of b comes before those of its partners.
    met = cut.repartition("b", "share", "part").sortWithinPartitions("b", "share", "part", F.col("a").asc_nulls_first())
    counted = met.mapInArrow(overlaps, "a long, b long, n long, n_b long, common long").where("a is not null")
    # A pair whose rows are repeated has each part more than once.
    summed = counted.groupBy("a", "b", "n", "n_b").agg((PARTS * F.sum("common") / F.count("*")).alias("common"))
    return summed.where(100 * F.col("common") >= percent * (F.col("n") + F.col("n_b") - F.col("common"))).select("a", "b")


def link_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """Group texts whose n-gram sets have a Jaccard similarity of ``percent`` (80 or more) or more.

    Returns for each row the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that links lead to, itself included.
    Words are runs without ASCII white space, A-Z in lower case. A text of fewer
    than ``width`` words has one n-gram; NULL and texts without words have none
    and stay alone, as do rows with a NULL id. Ids are numbers; rows that repeat
    one must repeat its text. Other columns are ignored. Sets are compared by
    64-bit hashes.
    """
    spark, at = docs.sparkSession, shared_folder(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1, PIECE):
                text, grams = shingle_sets(piece.column(1), width)
                bounds = np.searchsorted(text, np.arange(len(piece) + 1))
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(grams + np.uint64(k)))]) for k in (0, 1)]
                marks = [pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]
                bits = pa.array([bitmap(grams[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary())
                columns = [piece.column(0), pa.array(np.diff(bounds)), *marks, bits, _lists(*_fragments(text, grams, len(piece), percent), len(piece))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "h1", "h2", "bits", "keys"])

    texts.mapInArrow(summarise, "id long, n long, h1 long, h2 long, bits binary, keys array<long>").write.parquet(f"{at}/texts")
    known = spark.read.parquet(f"{at}/texts")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{at}/{name}")
        return spark.read.parquet(f"{at}/{name}")

    # Equal sets are one class, and its smallest id stands for it.
    same = known.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("id").alias("class"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(known.select("id", "n", "h1", "h2").join(same, ["n", "h1", "h2"]).where("id <> class").select("id", "class").distinct(), "copies")

    keys = known.where("id is not null").join(copies, "id", "left_anti").select("id", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").drop("last")
    met = stored(keys.join(hubs, "key"), "met")
    common = met.where("id <> hub").groupBy("id", "hub").agg(F.count("*").alias("common"))
    pairs = stored(common.groupBy(F.col("id").alias("a")).agg(F.max_by("hub", F.struct("common", -F.col("hub"))).alias("b")), "pairs")
    links = stored(linked_pairs(pairs, texts, width, percent, f"{at}/compared"), "links")

    def search(nearest_only: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
            found: set[tuple[int, int]] = set()
            batch_of = lambda pairs: pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])
            for _, group in groupby(rows, key=lambda row: row[:3]):
                _, _, _, ids, groups, sizes, bitmaps, sides = zip(*group)
                found.update(possible_links(np.array(ids), np.array(groups), np.array(sizes), bitmaps, np.array(sides), percent, nearest_only))
                if len(found) > 100_000:
                    yield batch_of(found)
                    found = set()
            yield batch_of(found)

        return run

    # The nearest ones first: once they are linked, few texts of different groups are left.
    for nearest_only in (True, False):
        labels = connected_components(links)
        grouped = met.select("key", "id").join(labels, "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
        digest = F.xxhash64("id")
        mixed_keys = grouped.groupBy("key").agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("texts"), F.bit_xor(digest).alias("x"), F.sum(F.shiftright(digest, 32)).alias("y")
        )
        # Of the fragments that the very same texts share, one is enough.
        mixed_keys = mixed_keys.where("low < high").groupBy("texts", "x", "y").agg(F.min("key").alias("key"))
        blocks = F.ceil(F.col("texts") / BLOCK).cast("int")
        own = F.pmod(F.xxhash64("id"), blocks).cast("int")
        facing = grouped.join(mixed_keys.select("key", blocks.alias("blocks"), "texts"), "key").select("key", "id", "group", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        facing = facing.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "group", (F.col("own") > F.col("other")).cast("int").alias("side"))
        described = facing.join(known.select("id", "n", "bits"), "id").select("key", "i", "j", "id", "group", "n", "bits", "side")
        possible = described.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(search(nearest_only), "a long, b long").distinct()
        name = "nearest" if nearest_only else "others"
        more = stored(linked_pairs(stored(possible, f"{name}-pairs"), texts, width, percent, f"{at}/{name}-compared"), f"{name}-links")
        links = links.union(more)

    groups = connected_components(links)
    return (
        known.select("id", "n")
        .join(copies, "id", "left")
        .withColumn("class", F.coalesce("class", "id"))
        .join(groups.withColumnRenamed("id", "class"), "class", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "class").alias("component_id"))
    )
