"""Exact k-means clusters of vectors, with most distances ruled out by bounds.

Every vector remembers its nearest and second-nearest centroid and bounds on its
distances to them.  When the centroids' moves leave the bounds apart, nothing is
computed.  Otherwise the search starts from the closer of the two remembered centroids
and visits that one's neighbours in order of distance, within a ball that shrinks as
closer centroids turn up.  Components are integers, so centroids, distances and ties are
the same however the rows are spread.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.session import fresh_path

#: Scaled components beyond this could give squared distances of more than 64 bits.
LARGEST = 1 << 27
STATE = "cluster int, second int, near double, far double"
RESULT = "cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"


def squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to the centroid in the same row."""
    apart = points - centroids
    return np.einsum("ij,ij->i", apart, apart)


def assign(points: np.ndarray, centroids: np.ndarray, state: tuple | None, moves: np.ndarray) -> tuple:
    """``cluster, second, near, far`` of each point: its two nearest centroids and bounds on its distances.

    ``near`` is at least the distance to the cluster's centroid, ``far`` at most that to
    any other.  ``state`` is what the last call returned, before the centroids moved by
    ``moves``.  Equally near centroids go to the smaller number.
    """
    k = len(centroids)
    apart = np.sqrt(np.array([squared(np.broadcast_to(c, centroids.shape), centroids) for c in centroids], "float64"))
    neighbours = np.argsort(apart, axis=1, kind="stable")
    if k == 1:
        return np.zeros(len(points), "int32"), np.zeros(len(points), "int32"), np.zeros(len(points)), np.full(len(points), np.inf)
    if state is None:
        cluster, second = np.zeros(len(points), "int32"), np.ones(len(points), "int32")
        near, far = np.full(len(points), np.inf), np.zeros(len(points))
    else:
        cluster, second, near, far = (np.array(column) for column in state)
        others = np.array([np.delete(moves, c).max() for c in range(k)])
        near, far = near + moves[cluster], far - others[cluster]
    # Half way to the next centroid, no other one can be nearer.
    half = np.partition(apart + np.diag(np.full(k, np.inf)), 0, axis=1)[:, 0] / 2
    safe = np.maximum(far, half[cluster])
    open_ = np.flatnonzero(~(near + 1e-9 * (1 + near) < safe)) if len(points) else np.zeros(0, int)
    to_cluster = squared(points[open_], centroids[cluster[open_]])
    near[open_] = np.sqrt(to_cluster)
    still = ~(near[open_] + 1e-9 * (1 + near[open_]) < safe[open_])
    open_, to_cluster = open_[still], to_cluster[still]
    some = points[open_]
    a, b = cluster[open_], second[open_]
    best, next_ = to_cluster, squared(some, centroids[b])
    swap = (next_ < best) | ((next_ == best) & (b < a))
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    best, next_ = np.where(swap, next_, best), np.where(swap, best, next_)
    start, other, to_start = a.copy(), b.copy(), np.sqrt(best)
    active = np.arange(len(open_))
    for step in range(k):
        candidate = neighbours[start[active], step]
        ball = to_start[active] + np.sqrt(next_[active])
        inside = apart[start[active], candidate] <= ball * (1 + 1e-9) + 1e-9
        active, candidate = active[inside], candidate[inside]
        if not len(active):
            break
        new = (candidate != start[active]) & (candidate != other[active])
        at, c = active[new], candidate[new]
        found = squared(some[at], centroids[c])
        first = (found < best[at]) | ((found == best[at]) & (c < a[at]))
        later = ~first & ((found < next_[at]) | ((found == next_[at]) & (c < b[at])))
        b[at] = np.where(first, a[at], np.where(later, c, b[at]))
        next_[at] = np.where(first, best[at], np.where(later, found, next_[at]))
        a[at], best[at] = np.where(first, c, a[at]), np.where(first, found, best[at])
    cluster[open_], second[open_] = a, b
    near[open_], far[open_] = np.sqrt(best), np.sqrt(next_)
    return cluster, second, near, far


def _assigned(points: DataFrame, centroids: np.ndarray, moves: np.ndarray, last: bool) -> DataFrame:
    """``points`` with their new state, or at last with their cluster and exact distance."""
    kept = ["vec_id"] if last else ["vec_id", "point"]
    new = StructType.fromDDL("cluster int, distance bigint" if last else STATE)
    schema = StructType([points.schema[c] for c in kept] + new.fields)
    types = to_arrow_schema(new).types

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            at = batch.column("point").flatten().to_numpy().reshape(batch.num_rows, -1).astype("int64")
            known = "cluster" in batch.schema.names
            state = tuple(batch.column(c).to_numpy() for c in ("cluster", "second", "near", "far")) if known else None
            found = assign(at, centroids, state, moves)
            columns = (found[0], squared(at, centroids[found[0]])) if last else found
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(c, type=t) for c, t in zip(columns, types))], schema.names)

    return points.mapInArrow(run, schema)


def _written(df: DataFrame, kind: str) -> DataFrame:
    path = fresh_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def integer_points(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``vec_id, point`` of vectors with ``size`` finite components, each ``floor(scale * x)``."""
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * scale)
    usable = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return (vectors.select(F.col(id_col).alias("vec_id"), scaled.alias("scaled"))
            .where((F.size("scaled") == size) & usable)
            .select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("point")))


def centroid_clusters(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64,
                      scale: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    Components become ``floor(scale * x)``.  The first centroids are the vectors whose
    ids, hashed with ``seed``, come first.  Each round assigns all vectors and moves
    every centroid to the floored mean of its vectors; an empty cluster keeps its
    centroid.  ``distance`` is squared, inertia is its sum over the cluster and over all
    (null beyond 64 bits).

    Null vectors, those of another size, and those with null, non-finite or huge components
    (beyond 2 ** 27 after scaling) get no row.  Repeated rows count and return each for
    itself.  With fewer vectors than ``clusters``, each starts a cluster.
    """
    spark = vectors.sparkSession
    points = _written(integer_points(vectors, id_col, vector_col, size, scale), "points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(order, "point").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], StructType([points.schema["vec_id"], *StructType.fromDDL(RESULT).fields]))
    centroids = np.array([row["point"] for row in first], "int64")
    moves = np.zeros(len(centroids))
    for _ in range(rounds):
        points = _written(_assigned(points, centroids, moves, last=False), "clusters")
        # One row for each cluster.
        sums = points.groupBy("cluster").agg(F.count("*").alias("n"), F.array(*[
            F.sum(F.col("point")[i]) for i in range(size)]).alias("total")).collect()
        before, centroids = centroids, centroids.copy()
        for row in sums:
            centroids[row["cluster"]] = [total // row["n"] for total in row["total"]]
        moves = np.sqrt(squared(centroids, before))
    found = _written(_assigned(points, centroids, moves, last=True), "clusters")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    inertia = {row["cluster"]: int(row["inertia"]) for row in sums}
    long = lambda value: value if value < 1 << 63 else None
    summary = spark.createDataFrame(
        [(c, long(value), long(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, value in inertia.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row for each cluster.
    return found.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, squared distance and inertia of every stored vector."""
    return centroid_clusters(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
