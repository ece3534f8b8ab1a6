"""Streaming jobs over the prediction log: the prediction counter and drift.

Drift keeps two mergeable samples between micro-batches: the earliest
``baseline_size`` and latest ``recent_size`` rows by ``(ts, id)``.  After each
batch each new sample is the top-k of the previous one plus the batch, so a
refresh reads its own rows and the samples of the batch before, however long the
log has grown.  The samples and the score of each batch are written under its
batch id; a replayed batch rewrites them from the samples of the batch before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import monitoring
from ..sources.sinks import BATCH_COLUMN, batch_writer, read_batch, read_batches, write_batch

SAMPLES = "sample string, id bigint, ts timestamp, avg_amount_1m double"
REFRESH = "60 seconds"


def start_prediction_counter(log: DataFrame, out_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Running prediction counts by model version and result; each logged row counts once.

    Log ids are unique and the source reads each file once per checkpoint, so
    no row needs deduplicating, and no watermark can drop a row that arrives
    out of order.  The totals (one per version and result) live in the
    query's state, so they survive restarts from the checkpoint; every
    micro-batch writes the updated totals.
    """
    counts = monitoring.prediction_counts(log)
    return (counts.writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: write_batch(df, out_path, bid))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def latest_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current totals: for each (version, result), the value written by the latest batch."""
    raw = read_batches(spark, out_path, keep_batch_id=True)
    return (raw.groupBy("model_version", "result")
            .agg(F.max_by("predictions", BATCH_COLUMN).alias("predictions")))


def merge_samples(kept: DataFrame, rows: DataFrame, baseline_size: int = monitoring.BASELINE_SIZE,
                  recent_size: int = monitoring.RECENT_SIZE) -> DataFrame:
    """The samples of all rows seen so far, from those ``kept`` before and the new ``rows``."""
    columns = ["id", "ts", "avg_amount_1m"]

    def seen(sample: str) -> DataFrame:
        return kept.where(F.col("sample") == sample).select(*columns).unionByName(rows.select(*columns))

    return (monitoring.drift_samples(seen("baseline"), baseline_size, 0)
            .unionByName(monitoring.drift_samples(seen("recent"), 0, recent_size)))


def _start_drift_job(log: DataFrame, out_root: str, checkpoint: str, trigger: dict | None,
                     publish: Callable[[DataFrame, int], None], **sizes: int) -> StreamingQuery:
    samples_path = f"{out_root}/samples"

    def _refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(merge_samples(read_batch(spark, samples_path, batch_id - 1, SAMPLES), batch, **sizes),
                    samples_path, batch_id)
        publish(monitoring.drift_score(read_batch(spark, samples_path, batch_id, SAMPLES)), batch_id)

    return (log.writeStream.outputMode("append").foreachBatch(_refresh)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": REFRESH})).start())


def start_drift_stream(log: DataFrame, out_root: str, checkpoint: str,
                       trigger: dict | None = None, baseline_size: int = monitoring.BASELINE_SIZE,
                       recent_size: int = monitoring.RECENT_SIZE) -> StreamingQuery:
    """Keep the drift score current: one refresh per micro-batch (every 60 s by default)."""
    return _start_drift_job(log, out_root, checkpoint, trigger, batch_writer(f"{out_root}/score"),
                            baseline_size=baseline_size, recent_size=recent_size)


def latest_score(spark: SparkSession, out_root: str) -> DataFrame:
    """The score published by the latest refresh."""
    scores = read_batches(spark, f"{out_root}/score", keep_batch_id=True)
    return scores.orderBy(F.col(BATCH_COLUMN).desc()).limit(1).drop(BATCH_COLUMN)


def start_drift_monitor(log: DataFrame, out_root: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Publish the drift of the growing log as the gauge table ``gauge``, every 60 s by default."""
    def gauge(score: DataFrame, _: int) -> DataFrame:
        return score.select("baseline_mean", "recent_mean", F.col("drift_score").alias("data_drift_score"))

    return _start_drift_job(log, out_root, checkpoint, trigger, batch_writer(f"{out_root}/gauge", transform=gauge))
