"""Near-duplicate vectors by tiled comparison in the order of principal components.

Equal vectors are compared once.  The others are sorted by their leading component and
cut into tiles; only tiles whose ranges come close enough can hold a link.  A pair of
tiles adds up products over the leading components first: what the rest can still add is
bounded by the norms of the suffixes, and only the pairs whose cosine can still reach the
threshold go on.  Tile pairs return link counts and connecting links, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.arrow import add_columns
from riskloom.llm.components import component_roots
from riskloom.session import fresh_path

MIN_COSINE = 0.9
#: Distinct vectors in a tile (up to twice as many).
TILE = 2048
#: Leading components that are compared before any pair is ruled out, as a share of all.
LEADING = 3 / 8
#: A key with more than one in this many rows is hot; there are fewer such keys than this.
HOT = 1000
#: Vectors, taken by hash, that the components are computed from at most (about); they only set the order of the work.
FIT_VECTORS = 10_000


def principal_components(vectors: DataFrame, fit_vectors: int) -> dict[int, np.ndarray]:
    """Per dimension count, an orthonormal basis (columns) with the widest directions first."""
    total = max(1, vectors.count())
    chosen = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(1_000_000 * min(1, fit_vectors / total)) + 1

    def fit(batches):
        rows: dict[int, list] = {}
        for batch in batches:
            for v in batch.column(0).to_pylist():
                rows.setdefault(len(v), []).append(v)
        for size, some in rows.items():
            units = _units(np.array(some, "float64"))
            basis = np.linalg.eigh(np.cov(units.T).reshape(size, size) if len(units) > 1 else np.eye(size))[1][:, ::-1]
            yield pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()),
                                              "basis": pa.array([basis.tobytes()], pa.binary())})

    rows = vectors.where(chosen).select("vector").repartition(1).mapInArrow(fit, "size int, basis binary").collect()
    return {r["size"]: np.frombuffer(r["basis"], "float64").reshape(r["size"], r["size"]) for r in rows}


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _leading(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Leading components of unit vectors, and the norm of the rest as one more."""
    count = max(1, round(LEADING * basis.shape[1]))
    turned = vectors @ basis
    return np.hstack([turned[:, :count], np.sqrt((turned[:, count:] ** 2).sum(1, keepdims=True))]).astype("float32")


def linked(a: np.ndarray, b: np.ndarray, basis: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b``, all unit vectors, whose cosine is at least ``least``."""
    # The product of the norms bounds what the other components add, so this is a bound of the cosine.
    bound = _leading(a, basis) @ _leading(b, basis).T
    i, j = np.divmod(np.flatnonzero(bound >= least - 1e-4), len(b))
    if len(i) * 16 > bound.size:
        return np.nonzero(a @ b.T >= least)
    found = [np.einsum("ij,ij->i", a[i[at:at + 65536]], b[j[at:at + 65536]]) >= least for at in range(0, len(i), 65536)]
    keep = np.concatenate(found) if found else np.zeros(0, bool)
    return i[keep], j[keep]


def connecting(i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """Few of the links ``(i, j)`` between rows and columns that connect whatever all of them connect."""
    (row_ids, i), (column_ids, j) = (np.unique(side, return_inverse=True) for side in (i, j))
    links = np.zeros((len(row_ids), len(column_ids)), bool)
    links[i, j] = True
    out, rows, columns = [], links.any(1), np.ones(links.shape[1], bool)
    for seed in np.flatnonzero(rows).tolist():
        queue = [(0, seed)] if rows[seed] else []
        rows[seed] = False
        while queue:
            side, at = queue.pop()
            near = np.flatnonzero(links[at] & columns if side == 0 else links[:, at] & rows)
            (columns if side == 0 else rows)[near] = False
            for other in near.tolist():
                out.append((at, other) if side == 0 else (other, at))
                queue.append((1 - side, other))
        # A row whose columns were all reached before still belongs to them.
        if not out or out[-1][0] != seed:
            out.append((seed, int(np.argmax(links[seed]))))
    return [(int(row_ids[row]), int(column_ids[column])) for row, column in out]


def join_with_hot_keys(rows: DataFrame, lookup: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join with ``lookup``, which says in ``n`` how many of the ``total`` rows have each key.

    Rows with a hot key stay where they are: fewer than ``HOT`` keys can be hot, so these are broadcast.
    """
    hot = lookup.where(F.col("n") * HOT > total)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(lookup.where(F.col("n") * HOT <= total), key)
    return rows.join(F.broadcast(hot), key).unionByName(rest)


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    min_cosine: float = MIN_COSINE, tile: int = TILE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Rows link at a cosine of at least ``min_cosine``.  Null, empty and zero vectors, and
    those with null or non-finite components, link with nothing; vectors of different
    lengths never link.  Repeated rows link with each other.  ``kept`` marks the smallest id
    of each component.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(valid, F.transform("vector", lambda x: x + F.lit(0.0))))
    distinct = (rows.where("vector is not null").groupBy("vector").agg(F.count("*").alias("n"), F.min("vec_id").alias("low"))
                .withColumn("v", F.monotonically_increasing_id()))
    distinct.write.parquet(path := fresh_path(spark, "vectors"))
    distinct = spark.read.schema(distinct.schema).parquet(path)
    shared = spark.sparkContext.broadcast(principal_components(distinct, FIT_VECTORS))

    def leading(batch):
        return [(float(_units(np.array([v], "float64"))[0] @ shared.value[len(v)][:, 0]) if len(v) in shared.value else 0.0,)
                for v in batch]

    def cut(batches):
        part, held, number = TaskContext.get().partitionId(), {}, 0

        def flush(size):
            nonlocal number
            some = held.pop(size)
            number += 1
            at = [r["lead"] for r in some]
            return pa.RecordBatch.from_pydict({
                "tile": pa.array([(part << 32) + number], pa.int64()), "size": pa.array([size], pa.int32()),
                "low": pa.array([min(at)]), "high": pa.array([max(at)]),
                "vs": pa.array([np.array([(r["v"], r["n"]) for r in some], "int64").tobytes()], pa.binary()),
                "data": pa.array([np.array([r["vector"] for r in some], "float64").tobytes()], pa.binary())})

        for batch in batches:
            for row in batch.to_pylist():
                held.setdefault(len(row["vector"]), []).append(row)
                if len(held[len(row["vector"])]) == tile:
                    yield flush(len(row["vector"]))
        for size in list(held):
            yield flush(size)

    tiles = (add_columns(distinct, "vector", "lead double", lambda: leading, ["v", "n", "vector"])
             .repartitionByRange("lead").sortWithinPartitions("lead")
             .mapInArrow(cut, "tile bigint, size int, low double, high double, vs binary, data binary"))
    tiles.write.parquet(path := fresh_path(spark, "tiles"))
    tiles = spark.read.schema(tiles.schema).parquet(path)
    # A task's last tile can be small: neighbours are joined, so that their number follows from the vectors alone.
    before = Window.partitionBy("size").orderBy("low", "tile").rowsBetween(Window.unboundedPreceding, -1)
    places = tiles.select("tile", "size", "low", (F.length("vs") / 16).cast("bigint").alias("n")).select(
        "tile", F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / tile).alias("place"))
    tiles = (tiles.join(places, "tile").groupBy("size", "place")
             .agg(F.min("tile").alias("tile"), F.min("low").alias("low"), F.max("high").alias("high"),
                  F.collect_list(F.struct("vs", "data")).alias("parts")))
    tiles.write.parquet(path := fresh_path(spark, "joined-tiles"))
    tiles = spark.read.schema(tiles.schema).parquet(path)
    # Unit vectors with this cosine differ by at most this much in any component.
    reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine))) + 1e-6
    cell = lambda value: F.floor(value / reach).cast("int")
    spans = tiles.select("tile", "size", "low", "high", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high") + reach))).alias("cell"))
    left = spans.select(F.col("tile").alias("a"), "size", "cell", F.col("low").alias("a_low"), F.col("high").alias("a_high"))
    pairs = (left.join(spans.withColumnRenamed("tile", "b"), ["size", "cell"])
             .where("a <= b").where((F.col("low") <= F.col("a_high") + reach) & (F.col("a_low") <= F.col("high") + reach))
             .select("a", "b").distinct())
    side = lambda name: tiles.select(F.col("tile").alias(name), F.struct("parts", "size").alias(f"{name}_tile"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select(F.struct(
        (F.col("a") == F.col("b")).alias("same"), F.col("a_tile").alias("a"), F.col("b_tile").alias("b")).alias("pair"))

    def read(side):
        vs, data = (b"".join(part[name] for part in side["parts"]) for name in ("vs", "data"))
        return *np.frombuffer(vs, "int64").reshape(-1, 2).T, _units(np.frombuffer(data, "float64").reshape(-1, side["size"]))

    def compare(batches):
        for pair in (batch.column(0)[i].as_py() for batch in batches for i in range(batch.num_rows)):
            (a, na, x), (b, nb, y) = read(pair["a"]), read(pair["b"])
            size = pair["a"]["size"]
            i, j = linked(x, y, shared.value.get(size, np.eye(size)), min_cosine)
            if pair["same"]:
                i, j = i[i != j], j[i != j]
            if not len(i):
                continue
            counts = [(a, np.bincount(i, nb[j], len(a)))] + ([] if pair["same"] else [(b, np.bincount(j, na[i], len(b)))])
            yield pa.RecordBatch.from_pylist([{
                "counts": [{"v": int(v), "n": int(n)} for vs, ns in counts for v, n in zip(vs[ns > 0], ns[ns > 0])],
                "links": [{"a": int(a[row]), "b": int(b[column])} for row, column in connecting(i, j)]}], kinds)

    schema = "counts array<struct<v: bigint, n: bigint>>, links array<struct<a: bigint, b: bigint>>"
    kinds = to_arrow_schema(StructType.fromDDL(schema))
    found = both.mapInArrow(compare, schema)
    found.write.parquet(path := fresh_path(spark, "vector-links"))
    found = spark.read.schema(found.schema).parquet(path)
    roots = component_roots(spark, found.select(F.inline("links")))
    others = found.select(F.inline("counts")).groupBy("v").agg(F.sum("n").alias("others"))
    known = (distinct.join(others, "v", "left").join(roots.withColumnRenamed("vertex", "v"), "v", "left")
             .withColumn("root", F.coalesce("root", "v")))
    lowest = known.groupBy("root").agg(F.min("low").alias("component_id"), F.count("*").alias("n"))
    known = join_with_hot_keys(known.withColumnRenamed("n", "copies"), lowest, "root", distinct.count()).select(
        "vector", "component_id", F.col("copies").alias("n"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known.write.parquet(path := fresh_path(spark, "vector-components"))
    known = spark.read.schema(known.schema).parquet(path)
    total = known.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                                F.col("vec_id").alias("component_id"))
    out = join_with_hot_keys(rows.where("vector is not null"), known, "vector", total).select(
        "vec_id", F.col("n_links").cast("bigint").alias("n_links"), "component_id").unionByName(alone)
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every stored vector."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
