"""Per-customer event-time window features.

``window`` buckets event time into epoch-aligned ``[start, end)`` windows; a
row without event time joins no window, and a null customer forms a group of
its own.  The aggregate is a hash aggregate with a map-side partial step, so a
customer that sends a large share of all events is collapsed per input
partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import FEATURE_STORE_COLUMNS


def window_features(txns: DataFrame, duration: str = "60 seconds", suffix: str = "_1m",
                    with_stddev: bool = False, key: str = "customer_id",
                    time_col: str = "event_time", extra: Sequence[Column] = ()) -> DataFrame:
    """Count, mean, max and flagged-fraud count of ``amount`` per key and window.

    * count counts rows, null amounts included;
    * mean and max skip null amounts (null when none; NaN when any is NaN);
    * the fraud count counts rows whose flag is exactly 1;
    * with ``with_stddev``, ``amount_std`` is the sample deviation (null below
      two amounts);
    * ``extra`` named aggregates follow.
    """
    aggs = [
        F.count(F.lit(1)).alias(f"transaction_count{suffix}"),
        F.avg("amount").alias(f"avg_amount{suffix}"),
        F.max("amount").alias(f"max_amount{suffix}"),
    ]
    if with_stddev:
        aggs.append(F.stddev_samp("amount").alias("amount_std"))
    aggs.append(F.count_if(F.col("is_fraud") == 1).alias(f"fraud_count{suffix}"))
    grouped = (txns
               .groupBy(F.window(time_col, duration).alias("_w"), F.col(key))
               .agg(*aggs, *extra))
    names = [a for a in grouped.columns if a not in ("_w", key)]
    return grouped.select(
        F.col(key), *names,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    )


def features_1m(txns: DataFrame) -> DataFrame:
    """The feature-store row: one-minute windows with the ``_1m`` column names."""
    return window_features(txns).select(*FEATURE_STORE_COLUMNS)


def minute_totals(txns: DataFrame, key: str = "customer_id", time_col: str = "event_time") -> DataFrame:
    """Per key and epoch minute: rows, non-null amounts, their sum and max, flagged-fraud rows."""
    return (txns.where(F.col(time_col).isNotNull())
            .groupBy(F.col(key), F.date_trunc("minute", time_col).alias("minute"))
            .agg(F.count(F.lit(1)).alias("_n"), F.count("amount").alias("_na"),
                 F.sum("amount").alias("_sum"), F.max("amount").alias("_max"),
                 F.count_if(F.col("is_fraud") == 1).alias("_fraud")))


def rolling_features(txns: DataFrame, spans_minutes=(5, 60), key: str = "customer_id") -> DataFrame:
    """Rolling activity per key over the last ``span`` minutes, at every minute the key was active.

    For each active (key, minute) and each span, the window covers the minutes
    ``(minute - span, minute]``: row count, mean and max of non-null amounts, and
    flagged-fraud count.  The work is a partial aggregate to one row per key and
    minute followed by range windows over each key's minute series, whose length
    is bounded by the time span rather than by the number of events.
    """
    per_minute = minute_totals(txns, key).withColumn("_sec", F.col("minute").cast("long"))
    out = per_minute
    for span in spans_minutes:
        w = Window.partitionBy(key).orderBy("_sec").rangeBetween(-(span - 1) * 60, 0)
        n_amounts = F.sum("_na").over(w)
        out = (out.withColumn(f"transaction_count_{span}m", F.sum("_n").over(w))
               .withColumn(f"avg_amount_{span}m", F.when(n_amounts > 0, F.sum("_sum").over(w) / n_amounts))
               .withColumn(f"max_amount_{span}m", F.max("_max").over(w))
               .withColumn(f"fraud_count_{span}m", F.sum("_fraud").over(w)))
    cols = [c for span in spans_minutes for c in (f"transaction_count_{span}m", f"avg_amount_{span}m",
                                                  f"max_amount_{span}m", f"fraud_count_{span}m")]
    return out.select(key, F.col("minute").alias("window_end_minute"), *cols)
