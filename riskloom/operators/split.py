"""Exact stratified train/test split and balanced class weights.

The test set gets ``ceil(test_fraction * n)`` rows; the training rows are
shared between classes in proportion to their sizes, leftovers going to the
largest remainders.  Rows are ordered per class by a seeded hash of their
content, so the split is the same on every run with the same seed.

Selecting the first ``k`` rows of a class by a window would put each class in
one task.  Instead rows are counted per (class, hash bucket); whole buckets
below the cut go to training, whole buckets above it to test, and only the one
bucket that straddles the cut is ranked, by distinct content and then copy by
copy within each input partition.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import write_fresh
from ..sources.tables import spread

HASH_BUCKETS = 4096


class SplitError(ValueError):
    """Raised when a class is too small to split."""


def train_quotas(class_counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, int]:
    """Training rows per class: proportional floors plus largest-remainder leftovers.

    The arithmetic is exact (fractions), so a test size like 0.2 x 35 is 7, not
    the 8 that rounding ``0.2 * 35 = 7.000000000000001`` up would give.
    """
    n = sum(class_counts.values())
    if n == 0:
        raise SplitError("cannot split an empty table")
    for label, count in class_counts.items():
        if count < 2:
            raise SplitError(f"class {label} has {count} row(s); at least 2 are needed")
    m = n - math.ceil(Fraction(str(test_fraction)) * n)
    exact = {c: Fraction(m * k, n) for c, k in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = m - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label_col: str = "label", test_fraction: float = 0.2,
                     seed: int = 42, split_col: str = "split") -> DataFrame:
    """Add ``split`` = 'train' or 'test' to every row, with exact per-class counts.

    The rows are written once with their hash and the partition they came from, so ``df``
    is computed once and every later step sees the same rows in the same place.  They are
    spread first, so later steps read them on all cores.  Only the per-class counts (one row
    per class) reach the driver.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    keyed = write_fresh(spread(df).withColumn("_h", h).withColumn(
        "_b", F.pmod(F.shiftrightunsigned(F.col("_h"), 52), F.lit(HASH_BUCKETS)))
        .withColumn("_pid", F.spark_partition_id()), "hashed_rows")
    counts = {int(r[label_col]): int(r["count"])
              for r in keyed.groupBy(label_col).count().collect()}
    quotas = train_quotas(counts, test_fraction)
    quota_col = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    per_bucket = keyed.groupBy(label_col, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(label_col).orderBy("_b")
    per_bucket = (per_bucket
                  .withColumn("_before", F.coalesce(
                      F.sum("_bn").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .withColumn("_quota", quota_col[F.col(label_col)])
                  .withColumn("_take", F.greatest(F.lit(0), F.least(
                      F.col("_bn"), F.col("_quota") - F.col("_before")))))
    # The bucket table has at most classes x HASH_BUCKETS rows, so it is broadcast.
    placed = keyed.join(F.broadcast(per_bucket.select(label_col, "_b", "_bn", "_take")),
                        on=[label_col, "_b"])
    straddle = (F.col("_take") > 0) & (F.col("_take") < F.col("_bn"))
    whole = placed.where(~straddle).withColumn(
        split_col, F.when(F.col("_take") == F.col("_bn"), "train").otherwise("test"))
    # Inside the one straddling bucket per class, rows take the rest of the quota.
    cut = _split_straddling(placed.where(straddle), df.columns, label_col, split_col)
    return whole.select(*df.columns, split_col).unionByName(cut.select(*df.columns, split_col))


def _null_safe_on(left: str, right: str, keys: list[str]):
    """Equality of ``keys`` between two aliased frames, with null equal to null."""
    cond = None
    for k in keys:
        c = F.col(f"{left}.`{k}`").eqNullSafe(F.col(f"{right}.`{k}`"))
        cond = c if cond is None else cond & c
    return cond


def _split_straddling(cut: DataFrame, columns: list[str], label_col: str, split_col: str) -> DataFrame:
    """Assign train/test inside the buckets that straddle a class quota.

    Distinct row contents are ordered by (hash, content) and take the bucket's
    remaining quota in that order.  Identical rows are interchangeable, so a
    content's train share is divided among the input partitions that hold its
    copies, and copies are ranked only within (content, partition): a content
    with a huge number of copies is still spread over many tasks, and the
    result is the same set of rows whatever the partitioning.
    """
    keys = [label_col, "_b", "_take", "_h", *[c for c in columns if c != label_col]]
    contents = cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    wd = Window.partitionBy(label_col, "_b").orderBy("_h", *[c for c in columns if c != label_col])
    contents = (contents
                .withColumn("_cb", F.coalesce(F.sum("_c").over(
                    wd.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .withColumn("_t", F.greatest(F.lit(0), F.least(F.col("_c"), F.col("_take") - F.col("_cb")))))
    per_pid = cut.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_np"))
    wp = Window.partitionBy(*keys).orderBy("_pid")
    per_pid = per_pid.withColumn("_pb", F.coalesce(F.sum("_np").over(
        wp.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    shares = per_pid.alias("p").join(contents.alias("c"), _null_safe_on("p", "c", keys)) \
        .select(*[F.col(f"p.`{k}`").alias(k) for k in keys], F.col("p._pid").alias("_pid"),
                F.greatest(F.lit(0), F.least(F.col("p._np"), F.col("c._t") - F.col("p._pb"))).alias("_kp"))
    joined = cut.alias("l").join(shares.alias("s"), _null_safe_on("l", "s", [*keys, "_pid"])) \
        .select(*[F.col(f"l.`{c}`").alias(c) for c in cut.columns], F.col("s._kp").alias("_kp"))
    wr = Window.partitionBy(*keys, "_pid").orderBy("_h")
    ranked = joined.withColumn("_r", F.row_number().over(wr))
    return ranked.withColumn(split_col, F.when(F.col("_r") <= F.col("_kp"), "train").otherwise("test"))


def class_weights(train: DataFrame, label_col: str = "label") -> DataFrame:
    """Balanced weights ``n / (2 * n_class)`` over the training rows; both classes required."""
    counts = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("train_rows"))
    present = counts.count()
    if present < 2:
        raise SplitError("both classes must be present in the training rows to weight them")
    total = F.sum("train_rows").over(Window.partitionBy())
    return counts.select(F.col(label_col).cast("int").alias("label"),
                         F.col("train_rows").cast("long").alias("train_rows"),
                         (total / (2.0 * F.col("train_rows"))).alias("weight"))
