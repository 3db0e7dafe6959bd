"""Exact k-means on integer vectors of 64 components, held as bit planes.

Plane ``i`` of a vector is one 64-bit word with bit ``i`` of all its components,
the last plane being the sign. The product of two vectors is then a weighted sum of the
bit counts of planes combined by AND, and squared distances follow from products. All
figures are whole numbers, so reruns agree to the last digit.

Vectors are packed and stored once. Each pass sends the centroids to the tasks and returns
one row for each cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.llm.storage import stored
from tripmill.llm.workers import map_batches

COMPONENTS = 64
#: Larger components could make a squared distance too large for 64 bits.
MOST_PLANES = 28
ROWS_TOGETHER = 8192


def whole_components(vector: Column | str = "embedding", scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component as a long; null for vectors of another length or with a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    vector = vector.cast("array<double>")
    usable = (F.size(vector) == COMPONENTS) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x * scale)))


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """The planes of each row of 64 integers, as rows of unsigned 64-bit words, one column for each vector."""
    bits = (values >> np.arange(planes)[:, None, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane is worth."""
    worth = 1 << np.arange(planes)
    worth[-1] *= -1
    return worth


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the vectors of ``a`` with those of ``b``, column by column or with a single one."""
    worth = weights(len(a)).tolist()
    total = np.zeros(a.shape[1], dtype=np.int64)
    for plane, value in zip(a, worth):
        part = np.zeros(a.shape[1], dtype=np.int64)
        for other, times in zip(b, worth):
            part += np.bitwise_count(plane & other) * np.int64(times)
        total += part * value
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one of two, and the squared distance."""
    packed = bit_planes(centroids, len(planes))
    norms = (centroids**2).sum(axis=1)
    apart = np.stack([norm - 2 * products(planes, packed[:, [i]]) for i, norm in enumerate(norms)])
    cluster = apart.argmin(axis=0)
    return cluster, apart[cluster, np.arange(len(cluster))] + products(planes, planes)


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of all vectors, for each component."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return weights(len(planes)) @ bits.sum(axis=1, dtype=np.int64)


def _planes_of(batch: pa.RecordBatch, planes: int) -> Iterator[tuple[int, np.ndarray]]:
    """The planes of runs of rows, with the number of the first row of each."""
    for start in range(0, batch.num_rows, ROWS_TOGETHER):
        words = b"".join(batch.column("__planes").slice(start, ROWS_TOGETHER).to_pylist())
        yield start, np.ascontiguousarray(np.frombuffer(words, dtype="<u8").reshape(-1, planes).T)


def _packed(vectors: DataFrame, planes: int) -> DataFrame:
    """The table with ``__planes`` in place of ``vector``."""
    kept = [f for f in vectors.schema if f.name != "vector"]
    out = StructType([*kept, *StructType.fromDDL("__planes binary")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().reshape(-1, COMPONENTS)
            parts = [bit_planes(values[i : i + ROWS_TOGETHER], planes).T.tobytes() for i in range(0, len(values), ROWS_TOGETHER)]
            words = pa.Array.from_buffers(pa.binary(8 * planes), len(values), [None, pa.py_buffer(b"".join(parts))])
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), words.cast(pa.binary())], names=out.fieldNames())

    return map_batches(vectors.select(*(F.col(f"`{f.name}`") for f in kept), "vector"), pack, out)


def _moved(packed: DataFrame, planes: int, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for batch in batches:
            for _, part in _planes_of(batch, planes):
                cluster = nearest(part, centroids)[0]
                n += np.bincount(cluster, minlength=len(n))
                total += np.stack([component_sums(part[:, cluster == i]) for i in range(len(n))])
        columns = [np.repeat(np.arange(len(n)), COMPONENTS), np.tile(np.arange(COMPONENTS), len(n)), np.repeat(n, COMPONENTS), total.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "component", "n", "total"])

    by_task = map_batches(packed.select("__planes"), sums, "cluster long, component long, n long, total long")
    moved = centroids.copy()
    # 64 rows for each cluster.
    for r in by_task.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").collect():
        moved[r.cluster, r.component] = r.total // r.n
    return moved


def with_clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: str = "3") -> DataFrame:
    """Adds ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` to every usable vector.

    ``vectors`` has ``vec_id`` and ``vector``, 64 longs each; rows with a null vector are left out, and so is the
    column ``vector``. The first centroids are the ``k`` vectors whose ids have the smallest SHA-256 digests with the seed, or all if there are
    fewer. Repeated rows each count. Other columns are carried along; those with the names of new ones
    are replaced. An empty table gives an empty one. Components beyond 2**27 raise an error.
    """
    new = StructType.fromDDL("cluster int, distance long")
    taken = {*(f.name for f in new), "cluster_inertia", "inertia", "centroid_sha256"}
    vectors = vectors.select(*(F.col(f"`{c}`") for c in vectors.columns if c.lower() not in taken)).where("vector is not null")
    span = vectors.select(F.max(F.array_max("vector")), F.min(F.array_min("vector"))).first()
    planes = 1 + max((max(v, ~v).bit_length() for v in span if v is not None), default=0)
    if planes > MOST_PLANES:
        raise ValueError(f"components must lie within 2**{MOST_PLANES - 1}; they span {span[1]} to {span[0]}")
    packed = stored(_packed(vectors, planes), "bit-planes")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chosen = vectors.select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(k).collect()
    centroids = np.array([r.vector for r in chosen], dtype=np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(packed, planes, centroids)

    kept = [f for f in packed.schema if f.name != "__planes"]
    out = StructType([*kept, *new])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in _planes_of(batch, planes):
                cluster, distance = nearest(part, centroids)
                columns = [c.slice(start, len(cluster)) for c in (batch.column(f.name) for f in kept)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=out.fieldNames())

    assigned = stored(map_batches(packed, assign, out), "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(i, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest()) for i, total in inertia.items()]
    facts = packed.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster.
    return assigned.join(F.broadcast(facts), "cluster").select(*out.fieldNames(), "cluster_inertia", "inertia", "centroid_sha256")
