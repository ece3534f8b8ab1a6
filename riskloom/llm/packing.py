"""Pack documents into training sequences by cutting-stock column generation.

Documents longer than a sequence are cut into full sequences and a rest; all other
documents stay whole.  Short pieces of one length are bundled, so that rounding costs
little; bundles and the other pieces are grouped by size.  A linear program over
patterns (how many pieces of each length class share one sequence) is solved by column
generation: the current prices of the classes go into a knapsack, whose best pattern
enters the program until none improves it.  The solution is rounded down, what it
leaves over is packed first-fit, and pieces take their places by their rank among
those of their length.  Only the length histogram, of fixed size, reaches the driver.
"""

from __future__ import annotations

from array import array
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.tokens import encoder, vocabulary_path
from riskloom.session import fresh_path

SEQUENCE_TOKENS = 1024
#: Lengths are rounded up to multiples of this many tokens when patterns are sought.
GRAIN = 8
#: Short pieces of one length are bundled up to this many tokens.
BUNDLE = 256
#: Id that ends every document.
END_ID = 0

_PIECE_SCHEMA = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                 "_part int, _rank bigint")


def bundle_lengths(pieces: dict[int, int], room: int) -> tuple[list[tuple], np.ndarray]:
    """Items of whole ``GRAIN`` sizes for this many pieces of each length, and how many items each size has.

    A row ``length, each, whole, size, first, last_size, last`` says that ``each`` pieces share
    an item, that ``whole`` items are full and have the numbers from ``first`` on among those
    of their ``size``, and where the item with the remaining pieces is.
    """
    rows, demand = [], np.zeros(room, "int64")
    for length, count in sorted(pieces.items()):
        # As many to an item as fill a sequence best by themselves.
        each = max(range(1, max(1, min(BUNDLE, room * GRAIN) // length) + 1),
                   key=lambda n: (room // -(-n * length // GRAIN) * n, n))
        whole, rest = divmod(count, each)
        size, last_size = -(-each * length // GRAIN), max(1, -(-rest * length // GRAIN))
        first = int(demand[size - 1])
        demand[size - 1] += whole
        rows.append((length, each, whole, size, first, last_size, int(demand[last_size - 1])))
        demand[last_size - 1] += rest > 0
    return rows, demand


def best_pattern(prices: np.ndarray, room: int) -> tuple[np.ndarray, float]:
    """Unbounded knapsack: counts of classes 1.. (by size) that fit ``room`` at the highest price."""
    worth, taken = np.zeros(room + 1), np.zeros(room + 1, "int64")
    for size in range(1, room + 1):
        most = min(size, len(prices))
        choices = worth[size - most:size][::-1] + prices[:most]
        best = int(np.argmax(choices))
        if choices[best] > worth[size - 1] + 1e-12:
            worth[size], taken[size] = choices[best], best + 1
        else:
            worth[size] = worth[size - 1]
    counts, left = np.zeros(len(prices), "int64"), room
    while left:
        counts[taken[left] - 1] += taken[left] > 0
        left -= max(1, int(taken[left]))
    return counts, float(worth[room])


def pack_histogram(demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """``(times, pattern)`` rows that hold ``demand[i]`` pieces of size ``i + 1`` in bins of size ``room``."""
    sizes = np.flatnonzero(demand) + 1
    n = len(sizes)
    if not n:
        return []
    # Start with one class per bin, then exchange columns while a knapsack finds a better one.
    basis = np.diag(room // sizes).astype("float64")
    inverse, need = np.diag(1 / np.diag(basis)), demand[sizes - 1].astype("float64")
    amounts = inverse @ need
    for step in range(60 * n):
        prices = np.zeros(int(sizes[-1]))
        prices[sizes - 1] = np.maximum(inverse.sum(0), 0)
        pattern, worth = best_pattern(prices, room)
        if worth <= 1 + 1e-7:
            break
        column = pattern[sizes - 1].astype("float64")
        change = inverse @ column
        rows = np.flatnonzero(change > 1e-9)
        out = rows[np.argmin(amounts[rows] / change[rows])]
        amount = amounts[out] / change[out]
        amounts -= amount * change
        amounts[out] = amount
        basis[:, out] = column
        inverse[out] /= change[out]
        others = np.arange(n) != out
        inverse[others] -= np.outer(change[others], inverse[out])
        if step % 50 == 49:  # one Newton step takes back the rounding errors of the updates
            inverse = 2 * inverse - np.einsum("ij,jk->ik", inverse, np.einsum("ij,jk->ik", basis, inverse))
            amounts = np.einsum("ij,j->i", inverse, need)
    left, packed = demand[sizes - 1].astype("int64"), []
    for i in np.argsort(-amounts):
        pattern = basis[:, i].round().astype("int64")
        times = min(int(amounts[i] + 1e-9), int((left[pattern > 0] // pattern[pattern > 0]).min()))
        if times > 0:
            packed.append((times, pattern))
            left -= times * pattern
    # What rounding leaves is a bounded number of pieces per class: largest first into the fullest bin.
    bins: list[tuple[int, np.ndarray]] = []
    for i in range(n - 1, -1, -1):
        fits = room // int(sizes[i])
        while left[i]:
            open_bins = [b for b, (space, _) in enumerate(bins) if space >= sizes[i]]
            if open_bins:
                b = min(open_bins, key=lambda b: bins[b][0])
                count = min(int(left[i]), bins[b][0] // int(sizes[i]))
                bins[b][1][i] += count
                bins[b] = (bins[b][0] - count * int(sizes[i]), bins[b][1])
                left[i] -= count
            elif (whole := int(left[i]) // fits) > 1:
                pattern = np.zeros(n, "int64")
                pattern[i] = fits
                packed.append((whole, pattern))
                left[i] -= whole * fits
            else:
                bins.append((room, np.zeros(n, "int64")))
    packed += [(1, pattern) for _, pattern in bins]
    full = np.zeros((len(packed), len(demand)), "int64")
    full[:, sizes - 1] = [pattern for _, pattern in packed]
    return [(times, pattern) for (times, _), pattern in zip(packed, full)]


def cut_documents(docs: DataFrame, id_col: str, text_col: str, path: str, sequence_tokens: int,
                  end_id: int, keep_ids: bool) -> DataFrame:
    """One row per piece of every document, ranked among those of its length in each task."""
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, {_PIECE_SCHEMA}" + ", ids binary" * keep_ids
    names = StructType.fromDDL(schema).names
    types = to_arrow_schema(StructType.fromDDL(schema)).types
    end = array("I", [end_id]).tobytes()

    def cut(batches):
        encode, part, ranks = encoder(path).encode, TaskContext.get().partitionId(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                rows = []
                for number, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    ids = encode(text) + end
                    total = len(ids) // 4
                    for start in range(0, total, sequence_tokens):
                        piece = ids[4 * start:4 * (start + sequence_tokens)]
                        length = len(piece) // 4
                        ranks[length] = rank = ranks.get(length, -1) + 1
                        rows.append((number, start, length, crc32(piece), total, part, rank)
                                    + (piece,) * keep_ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
                   sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, on
    request, the piece's packed ``ids``.  A document is its token ids and ``end_id``;
    null and empty texts are that id alone.  Pieces of a sequence follow each other
    without a gap.  Very long texts fill as many sequences as they need.  Repeated rows are packed each for itself; no rows give no pieces.
    ``sequence_tokens`` must be a multiple of 8.
    """
    if sequence_tokens % GRAIN:
        raise ValueError(f"sequence_tokens must be a multiple of {GRAIN}")
    spark = docs.sparkSession
    pieces = cut_documents(docs, id_col, text_col, vocabulary_path(vocabulary), sequence_tokens, end_id, keep_ids)
    pieces.write.parquet(path := fresh_path(spark, "pieces"))
    pieces = spark.read.schema(pieces.schema).parquet(path)
    counts = pieces.groupBy("length", "_part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    room = sequence_tokens // GRAIN
    bundles, demand = bundle_lengths(
        {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, room)
    places, first, sequence = [], np.zeros(room, "int64"), 0
    for times, pattern in pack_histogram(demand, room):
        for size in np.flatnonzero(pattern).tolist():
            places.append((size + 1, int(first[size]), int(first[size] + times * pattern[size]), sequence,
                           int(pattern[size])))
            first[size] += times * pattern[size]
        sequence += times
    # One row for each length, and at most a few for each size.
    bundles = spark.createDataFrame(bundles, "length bigint, _each bigint, _whole bigint, _size int, _first bigint, "
                                             "_last_size int, _last bigint")
    places = spark.createDataFrame(places, "_size int, low bigint, high bigint, base bigint, each bigint")
    item = F.floor(F.col("_rank") / F.col("_each"))
    full = item < F.col("_whole")
    items = (pieces.join(before, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
             .join(F.broadcast(bundles), "length")
             .withColumn("_item", F.when(full, F.col("_first") + item).otherwise(F.col("_last")))
             .withColumn("_size", F.when(full, F.col("_size")).otherwise(F.col("_last_size"))))
    placed = (items.join(F.broadcast(places), (items["_size"] == places["_size"])
                         & (F.col("_item") >= F.col("low")) & (F.col("_item") < F.col("high")))
              .withColumn("sequence_id", F.col("base") + F.floor((F.col("_item") - F.col("low")) / F.col("each")))
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "_rank", *["ids"] * keep_ids))
    so_far = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(so_far), F.lit(0))).drop("_rank")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
