"""Synthetic fraud label: a window is fraud when its max amount reaches a global percentile.

The threshold is one number for the whole table, computed before any split.
Ties at the threshold are positive; null and NaN amounts are negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import exact_quantiles


class EmptyTrainingSetError(ValueError):
    """Raised when a table gives no usable rows for labelling or training."""


def exact_threshold(features: DataFrame, column: str = "max_amount_1m", q: float = 0.95) -> float:
    """The exact ``q`` quantile (linear interpolation) of the usable values of ``column``.

    Only the single resulting number reaches the driver.
    """
    row = exact_quantiles(features, column, [q]).select("value").first()
    if row is None or row["value"] is None:
        raise EmptyTrainingSetError(f"no usable {column} values to take a percentile of")
    return float(row["value"])


def approx_threshold(features: DataFrame, column: str = "max_amount_1m", q: float = 0.95,
                     relative_error: float = 0.0005) -> float:
    """A ``q`` quantile whose rank is within ``relative_error * n`` of the exact one.

    Uses the Greenwald-Khanna sketch behind ``approxQuantile``: one pass, a
    bounded summary per partition, no exact sort.
    """
    usable = features.select(F.col(column).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    values = usable.approxQuantile("_v", [q], relative_error)
    if not values:
        raise EmptyTrainingSetError(f"no usable {column} values to take a percentile of")
    return float(values[0])


def label_at(value: Column, threshold: float) -> Column:
    """1 when ``value >= threshold``; null and NaN give 0."""
    return F.when(value.isNotNull() & ~F.isnan(value) & (value >= F.lit(threshold)), 1) \
            .otherwise(0).cast("int")


def percentile_labels(features: DataFrame, threshold: float, column: str = "max_amount_1m",
                      label_col: str = "label") -> DataFrame:
    """Every input row with the threshold and its label."""
    return (features.withColumn("threshold", F.lit(threshold).cast("double"))
            .withColumn(label_col, label_at(F.col(column), threshold)))


def complete_rows(df: DataFrame, columns) -> DataFrame:
    """Rows whose listed columns are neither null nor NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.where(cond)
