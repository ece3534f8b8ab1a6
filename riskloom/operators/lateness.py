"""What the feature stream drops as late, computed over the landed topic as a table.

The feature stream reads the topic in broker-time order with one micro-batch
per broker minute.  A batch's watermark is the latest event time of all earlier
batches minus the delay (none in the first batch), and a row whose window ends
at or before its batch's watermark is dropped.  Because the watermark only
depends on per-minute maxima, the whole audit is one aggregate to a per-minute
table (its size is bounded by the time span, not by the data volume), a
running max over it, and a join back.  It is one query plan: the deduplicated
topic is shuffled once and reused by both sides, and adaptive execution
broadcasts the per-minute table once its measured size is known to be small.

This gives the late-row metric, the list of dropped messages, and the exact
feature-store content the stream appends, for backfills and for checking a
running stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import FEATURE_STORE_COLUMNS
from .features import features_1m, window_features

DELAY_SECONDS = 120
WINDOW_SECONDS = 60


def batch_watermarks(txns: DataFrame, delay_seconds: int = DELAY_SECONDS,
                     latest_us: int | None = None) -> DataFrame:
    """One row per broker minute with messages: input rows and the batch's watermark.

    ``latest_us`` is the latest event time of messages before ``txns``, in microseconds.
    """
    per_minute = (txns.groupBy(F.date_trunc("minute", "broker_ts").alias("batch_minute"))
                  .agg(F.count(F.lit(1)).alias("input_rows"), F.max("event_time").alias("_max_et")))
    # A single ordered window over the per-minute table, one row per minute.
    w = Window.orderBy("batch_minute").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max("_max_et").over(w)
    if latest_us is not None:
        earlier = F.greatest(earlier, F.timestamp_micros(F.lit(latest_us)))
    return per_minute.select(
        "batch_minute", "input_rows", "_max_et",
        (earlier - F.make_interval(secs=F.lit(delay_seconds))).alias("watermark"))


def _attach(txns: DataFrame, marks: DataFrame) -> DataFrame:
    keyed = txns.withColumn("batch_minute", F.date_trunc("minute", "broker_ts"))
    return keyed.join(marks.select("batch_minute", "watermark"), on="batch_minute", how="left")


def late_flagged(txns: DataFrame, delay_seconds: int = DELAY_SECONDS,
                 window_seconds: int = WINDOW_SECONDS, marks: DataFrame | None = None) -> DataFrame:
    """Distinct transactions with their batch minute, watermark, window and a ``late`` flag."""
    if marks is None:
        marks = batch_watermarks(txns, delay_seconds)
    rows = _attach(txns, marks)
    wstart = F.window("event_time", f"{window_seconds} seconds").start
    wend = wstart + F.make_interval(secs=F.lit(window_seconds))
    late = F.col("event_time").isNotNull() & F.col("watermark").isNotNull() & (wend <= F.col("watermark"))
    return rows.withColumn("window_start", wstart).withColumn("late", F.coalesce(late, F.lit(False)))


def late_rows(txns: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Messages the stream drops because their window had closed under the watermark."""
    return late_flagged(txns, delay_seconds).where("late").select(
        "msg_partition", "msg_offset", "customer_id", "event_time", "window_start",
        "batch_minute", "watermark")


def late_drops(txns: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Per micro-batch (broker minute): input rows, rows dropped as late, and the watermark."""
    marks = batch_watermarks(txns, delay_seconds)
    flagged = late_flagged(txns, delay_seconds, marks=marks)
    dropped = flagged.groupBy("batch_minute").agg(F.count_if("late").alias("dropped_rows"))
    return marks.join(dropped, on="batch_minute", how="left").select(
        "batch_minute", "input_rows",
        F.coalesce(F.col("dropped_rows"), F.lit(0)).cast("long").alias("dropped_rows"), "watermark")


def streamed_features(txns: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """The feature rows the stream has appended once the whole topic is read.

    Late rows are left out, and only windows ending at or before the final
    watermark (latest event time minus the delay) have been emitted.
    """
    marks = batch_watermarks(txns, delay_seconds)
    kept = late_flagged(txns, delay_seconds, marks=marks).where(~F.col("late"))
    # One row: the watermark after the last batch.
    final_mark = marks.agg((F.max("_max_et") - F.make_interval(secs=F.lit(delay_seconds)))
                           .alias("_final"))
    feats = features_1m(kept.drop("window_start"))
    return (feats.crossJoin(F.broadcast(final_mark))
            .where(F.col("window_end") <= F.col("_final")).drop("_final"))


def repaired_features(txns: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Every customer window that lost late messages, computed again from all of its messages.

    Beside the features: ``late_messages``, and ``was_stored``, which is false when the
    stream never stored the window because all its messages came late.
    """
    late = F.col("late")
    flagged = late_flagged(txns, delay_seconds).drop("window_start")
    return window_features(flagged, extra=[
        F.count_if(late).alias("late_messages"), (F.count_if(~late) > 0).alias("was_stored")]
    ).where(F.col("late_messages") > 0).select(*FEATURE_STORE_COLUMNS, "late_messages", "was_stored")


def replace_windows(store: DataFrame, repaired: DataFrame) -> DataFrame:
    """``store`` with the windows of ``repaired`` replaced or added: one row per customer and window."""
    keys = repaired.select(F.col("customer_id").alias("_customer"), F.col("window_start").alias("_start"))
    untouched = store.join(keys, F.col("customer_id").eqNullSafe(F.col("_customer"))
                           & (F.col("window_start") == F.col("_start")), "left_anti")
    return untouched.unionByName(repaired.select(*store.columns))
