"""Model-input preparation on stored feature windows: dedup, lookback, impute, scale, encode.

Column statistics are single-pass aggregates (one row); the per-row
transformations are plain projections, so every step is a narrow map over the
table after one aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import FEATURE_COLUMNS
from ..sources.sinks import write_fresh

AMOUNT_COLUMNS = ("avg_amount_1m", "max_amount_1m")


def feature_store_dedup(features: DataFrame) -> DataFrame:
    """Distinct rows over all columns; null equals null and NaN equals NaN.

    Rows that share a key but differ elsewhere are all kept.
    """
    return features.distinct()


def lookback(features: DataFrame, as_of: dt.datetime, days: int = 30,
             time_col: str = "window_start") -> DataFrame:
    """Rows with ``as_of - days <= time_col < as_of``; the filter reaches the Parquet scan."""
    start = as_of - dt.timedelta(days=days)
    return features.where((F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(as_of)))


def _usable(c):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def impute_means(features: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Replace null or NaN values by the mean of the column's usable values."""
    means = features.agg(*[F.avg(F.when(_usable(c), F.col(c))).alias(f"_m_{c}") for c in columns])
    out = features.crossJoin(F.broadcast(means))
    for c in columns:
        out = out.withColumn(c, F.when(_usable(c), F.col(c)).otherwise(F.col(f"_m_{c}")))
    return out.drop(*[f"_m_{c}" for c in columns])


def standardize(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """``(x - mean) / sample_std`` per column, or 0 for a constant column; output is double."""
    stats = features.agg(*[x for c in columns for x in (
        F.avg(F.col(c).cast("double")).alias(f"_m_{c}"),
        F.stddev_samp(F.col(c).cast("double")).alias(f"_s_{c}"))])
    out = features.crossJoin(F.broadcast(stats))
    for c in columns:
        s = F.col(f"_s_{c}")
        out = out.withColumn(c, F.when(s.isNull() | (s == 0), F.lit(0.0))
                             .otherwise((F.col(c).cast("double") - F.col(f"_m_{c}")) / s))
    return out.drop(*[f"_{k}_{c}" for c in columns for k in ("m", "s")])


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency-ordered index of each column's distinct non-null values.

    ``index`` numbers a column's categories from 0 by rows descending, then by
    text in code-point order.  One row per (column_name, category); the one-hot
    width of a column is its number of categories.

    A column can have a long tail of one-off values, so categories are not numbered in one
    window: they are sorted over all tasks and written once with their place, and each
    sorted part then learns how many categories of the column stand before it.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category"))
        for c in columns])).alias("_p")).select("_p.*").where(F.col("category").isNotNull())
    counts = stacked.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("rows"))
    # Binary collation compares UTF-8 bytes, which orders like code points.
    order = [F.asc("column_name"), F.desc("rows"), F.asc("category")]
    placed = write_fresh(counts.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_place", F.monotonically_increasing_id()), "sorted_categories")
    earlier = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("column_name", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    # One row for each column and sorted part.
    ranked = placed.join(F.broadcast(parts.drop("_n")), on=["column_name", "_part"])
    index = F.col("_before") + F.col("_place") - F.col("_first")
    return ranked.select("column_name", "category", "rows", index.cast("int").alias("index"))


def apply_category_index(df: DataFrame, index: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_index`` for each column from a :func:`category_index` table.

    Null values, and values the index has not seen, get a null index.  The
    index columns feed MLlib's ``OneHotEncoder`` (``dropLast=False``), whose
    vectors have one slot per category of the column.
    """
    out = df
    for c in columns:
        mapping = index.where(F.col("column_name") == c).select(
            F.col("category").alias(f"_cat_{c}"), F.col("index").alias(f"{c}_index"))
        out = (out.join(mapping, out[c].cast("string") == mapping[f"_cat_{c}"], "left")
               .drop(f"_cat_{c}"))
    return out


def category_sizes(index: DataFrame) -> DataFrame:
    """Number of categories per column: the one-hot width of each column."""
    return index.groupBy("column_name").agg(F.count(F.lit(1)).alias("categories"))
