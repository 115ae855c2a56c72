"""Balanced shards by consistent hashing with bounded loads.

Shards stand on a ring at many points (virtual nodes), and each row belongs to
the next point clockwise of its key's hash. No shard takes more than its share:
rows beyond it continue clockwise to the next shard with room. Only counts of
ring cells reach the driver, so the walk costs the same for any number of rows.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import shared_folder

CELL_BITS = 13
#: Rows of a cell are dealt over so many parts, so that a key that repeats without end has several tasks.
PARTS = 8


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in clockwise order; a shard's points never depend on other shards."""
    return sorted(
        (int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest()) >> (64 - CELL_BITS), s)
        for s in range(shards)
        for v in range(virtual_nodes)
    )


def deal(counts: dict[int, int], shards: int, virtual_nodes: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Deal each cell's rows to shards.

    Returns (cell, first rank, end rank, shard, first slot). All cells first
    fill their own shard up to its share; what is left walks on clockwise.
    """
    total, points = sum(counts.values()), ring_points(shards, virtual_nodes)
    share = int(total * (1 + slack))
    room = [share // shards + (s < share % shards) for s in range(shards)]
    filled, dealt, left = [0] * shards, [], []

    def put(cell: int, rank: int, rows: int, shard: int) -> int:
        take = min(rows, room[shard] - filled[shard])
        if take:
            dealt.append((cell, rank, rank + take, shard, filled[shard]))
            filled[shard] += take
        return take

    for cell, rows in sorted(counts.items()):
        at = bisect.bisect_left(points, (cell, -1)) % len(points)
        taken = put(cell, 0, rows, points[at][1])
        if taken < rows:
            left.append((cell, taken, rows, at))
    for cell, rank, rows, at in left:
        while rank < rows:
            at = (at + 1) % len(points)
            rank += put(cell, rank, rows - rank, points[at][1])
    return dealt


def assign_shards(
    rows: DataFrame,
    key_col: str = "doc_id",
    shards: int = 16,
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to every row.

    With ``slack`` 0 the counts of any two shards differ by one at most; with
    0.1 a shard may hold a tenth more than the mean and fewer rows leave their
    first shard. One more shard moves few rows besides those that it takes.
    Rows with equal or NULL keys start at one point of the ring and may be
    split; an empty table stays empty. Columns of these names are replaced.
    The rows are written once to the shared folder, so pass slim rows: keys and
    sizes, not texts.
    """
    rows = rows.drop("shard", "slot")
    spark, columns = rows.sparkSession, rows.columns
    path = shared_folder(spark, "ring")
    # The part is fixed by the write: later reads must see the same one.
    at = F.shiftrightunsigned(F.xxhash64(F.col(f"`{key_col}`")), 64 - CELL_BITS).cast("int")
    rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), at.alias("cell"), F.pmod(F.xxhash64(F.lit(1), F.col(f"`{key_col}`")) + F.spark_partition_id(), F.lit(PARTS)).cast("int").alias("part")).write.parquet(path)
    placed = spark.read.parquet(path)
    # At most 2^CELL_BITS * PARTS rows, whatever the input.
    parts = {(r.cell, r.part): r.n for r in placed.groupBy("cell", "part").agg(F.count("*").alias("n")).toLocalIterator()}
    cells: dict[int, int] = {}
    offsets = []
    for (cell, part), n in sorted(parts.items()):
        offsets.append((cell, part, cells.get(cell, 0), cells.get(cell, 0) + n))
        cells[cell] = cells.get(cell, 0) + n
    by_cell: dict[int, list] = {}
    for d in deal(cells, shards, virtual_nodes, slack) if cells else []:
        by_cell.setdefault(d[0], []).append(d)
    plan = [
        (cell, part, max(first, begin) - begin, min(last, end) - begin, shard, slot + max(first, begin) - first)
        for cell, part, begin, end in offsets
        for _, first, last, shard, slot in by_cell[cell]
        if first < end and last > begin
    ]
    # About as many rows as cells have parts, a few MB: small enough for every executor.
    plan_df = spark.createDataFrame(plan, "cell int, part int, first long, last long, shard int, start long")
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("cell", "part").orderBy(F.xxhash64(F.col(f"row.`{key_col}`")), F.xxhash64("row"))).cast("long") - 1)
    return (
        ranked.join(F.broadcast(plan_df), ["cell", "part"])
        .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
        .select(*[F.col(f"row.`{c}`") for c in columns], "shard", (F.col("start") + F.col("rank") - F.col("first")).alias("slot"))
    )
