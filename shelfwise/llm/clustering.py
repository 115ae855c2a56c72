"""K-means over any number of vectors, with zone maps of blocks along a Hilbert curve.

The vectors are put in Hilbert order once and stored in blocks. Each block
knows the box that holds its vectors, their number and their sum. In each round,
a centroid is a candidate of a block unless another one is nearer to every
point of the box. A block with one candidate is assigned whole, from its stored
sum; in all others, each vector is compared exactly with the candidates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import shared_folder

BLOCK = 256
#: Larger components count as this, so that all sums below stay exact in 64-bit floats.
LIMIT = 1 << 22


class Zones(NamedTuple):
    """Axes along which boxes are measured: those in which the first centroids differ."""

    axes: np.ndarray
    middle: np.ndarray
    spread: float


def whole_numbers(vectors: pa.Array, dims: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold ``dims`` finite numbers, and these as floor(scale * x)."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == dims)
    values = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), dims)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], np.clip(np.floor(values[finite] * scale), -LIMIT, LIMIT)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell of a grid with 2**bits cells a side on the Hilbert curve (Skilling's transform)."""
    x, n = cells.astype(np.int64).T.copy(), cells.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            high = (x[i] >> level & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | x[i] >> level & 1
    return keys


def candidates(low: np.ndarray, high: np.ndarray, rest: np.ndarray, axes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each block (rows) and centroid (columns): whether it may be the nearest to some vector of the block.

    ``rest`` is the greatest length of a block's vectors beside the axes.
    """
    apart = centroids[:, None] - centroids[None]
    along = apart @ axes.T
    beside = np.sqrt(np.maximum((apart**2).sum(-1) - (along**2).sum(-1), 0))
    norms = (centroids**2).sum(-1)
    # Over a box, the difference of two squared distances is least at a corner.
    reach = np.einsum("br,cdr->bcd", (low + high) / 2, along) + np.einsum("br,cdr->bcd", (high - low) / 2, np.abs(along)) + rest[:, None, None] * beside
    least = norms[:, None] - norms[None] - 2 * reach
    slack = 1e-9 * (1 + np.abs(reach).max(initial=0) + norms.max(initial=0))
    return ~(least > slack).any(axis=2)


def nearest(vectors: np.ndarray, centroids: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid among some, the smaller one of equals, and the squared distance."""
    chosen = centroids[among]
    distances = (vectors**2).sum(1)[:, None] - 2 * vectors @ chosen.T + (chosen**2).sum(1)
    best = distances.argmin(axis=1)
    return among[best], distances[np.arange(len(vectors)), best]


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel(), kind))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def cluster_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64, scale: float = 64, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after so many rounds of k-means.

    Works on whole numbers, floor(scale * x), so results do not depend on how
    rows are spread. The first centroids are the vectors whose ids, behind the
    seed, have the smallest SHA-256. Of equally near centroids the first is
    taken; one that no vector is nearest to stays where it is.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256``. NULL vectors and those with another
    length, a NULL or an infinite component are left out. Repeated rows count
    each. Fewer vectors than clusters give fewer clusters. Other columns are
    ignored. Components are held to +-2**22 after scaling.
    """
    spark, at = df.sparkSession, shared_folder(df.sparkSession, "clusters")
    id_type = df.schema[id_col].dataType.simpleString()
    source = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector"))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = whole_numbers(batch.column(1), dims, scale)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), _lists(values, pa.int32())], ["id", "values"])

    whole = source.mapInArrow(scaled, f"id {id_type}, values array<int>")
    first = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), "values").limit(clusters)
    centroids = np.array([r["values"] for r in first.collect()], np.float64)
    if not len(centroids):
        return whole.select(F.col("id").alias(id_col), *[F.lit(0).cast(t).alias(c) for c, t in (("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))])
    component = [F.get("values", F.lit(i)).cast("double") for i in range(dims)]
    moments = np.array(whole.agg(*map(F.avg, component), *[F.avg(c * c) for c in component]).first()).reshape(2, dims)
    _, lengths, axes = np.linalg.svd(centroids - centroids.mean(0), full_matrices=False)
    axes = axes[: max(1, int((lengths > 1e-9 * lengths[0]).sum()))][:30]
    zones = Zones(axes, axes @ moments[0], float(np.sqrt(np.maximum(moments[1] - moments[0] ** 2, 0).mean())) or 1.0)

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = min(8, 60 // len(zones.axes))
        for batch in batches:
            cells = np.floor((_matrix(batch.column(1), dims) @ zones.axes.T - zones.middle) / zones.spread * 2 ** (bits - 3)) + 2 ** (bits - 1)
            keys = hilbert_keys(np.clip(cells, 0, 2**bits - 1), bits)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *batch.columns], ["place", "id", "values"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch.column(1), dims)
            starts = np.arange(0, len(values), BLOCK)
            ends = np.append(starts[1:], len(values))
            along = values @ zones.axes.T
            beside = np.sqrt(np.maximum((values**2).sum(1) - (along**2).sum(1), 0))
            bounds = pa.array(np.append(starts, len(values)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    _lists(np.minimum.reduceat(along, starts), pa.float64()),
                    _lists(np.maximum.reduceat(along, starts), pa.float64()),
                    pa.array(np.maximum.reduceat(beside, starts)),
                    pa.array(ends - starts),
                    _lists(np.add.reduceat(values, starts), pa.int64()),
                    pa.ListArray.from_arrays(bounds, batch.column(0)),
                    pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)) * dims, pa.int32()), batch.column(1).flatten()),
                ],
                ["low", "high", "rest", "n", "total", "ids", "values"],
            )

    # The id spreads a vector that very many rows have over several tasks.
    along_curve = whole.mapInArrow(ordered, f"place long, id {id_type}, values array<int>").repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    stored = along_curve.select("id", "values").mapInArrow(blocks, f"low array<double>, high array<double>, rest double, n long, total array<long>, ids array<{id_type}>, values array<int>")
    stored.write.parquet(f"{at}/blocks")
    stored = spark.read.parquet(f"{at}/blocks")

    def block_candidates(batch: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
        width = len(zones.axes)
        return candidates(_matrix(batch.column("low"), width), _matrix(batch.column("high"), width), batch.column("rest").to_numpy(), zones.axes, centroids)

    def sums(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, totals = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), dims), np.int64)
            for batch in batches:
                numbers, block_totals = batch.column("n").to_numpy(), _matrix(batch.column("total"), dims).astype(np.int64)
                for i, among in enumerate(block_candidates(batch, centroids)):
                    among = np.flatnonzero(among)
                    if len(among) == 1:
                        counts[among[0]] += numbers[i]
                        totals[among[0]] += block_totals[i]
                        continue
                    vectors = batch.column("values")[i].values.to_numpy().reshape(-1, dims).astype(np.float64)
                    cluster, _ = nearest(vectors, centroids, among)
                    counts += np.bincount(cluster, minlength=len(centroids))
                    totals += ((np.arange(len(centroids))[:, None] == cluster).astype(np.float64) @ vectors).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids)), pa.int32()), pa.array(counts), _lists(totals, pa.int64())], ["cluster", "n", "total"])

        return run

    for _ in range(rounds):
        parts = stored.drop("ids").mapInArrow(sums(centroids), "cluster int, n long, total array<long>").where("n > 0")
        for row in parts.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.get("total", F.lit(i))) for i in range(dims)]).collect():
            centroids[row[0]] = [total // row[1] for total in row[2:]]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, among in enumerate(block_candidates(batch, centroids)):
                vectors = batch.column("values")[i].values.to_numpy().reshape(-1, dims).astype(np.float64)
                cluster, distance = nearest(vectors, centroids, np.flatnonzero(among))
                yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values, pa.array(cluster, pa.int32()), pa.array(distance.astype(np.int64))], ["id", "cluster", "distance"])

    stored.select("low", "high", "rest", "ids", "values").mapInArrow(assigned, f"id {id_type}, cluster int, distance long").write.parquet(f"{at}/assigned")
    result = spark.read.parquet(f"{at}/assigned")
    inertia = {r[0]: r[1] for r in result.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame([(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(facts), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
