"""The feature stream over micro-batches of any size.

Spark keeps one watermark per micro-batch, so how a topic is cut into batches decides
which late rows count.  Replays and catch-up runs read hours of a topic at once; this job
gives every row the watermark of its own broker minute instead, and the stored windows are
the same for any cut between two minutes.

Each batch starts from what the batch before left: the latest event time so far and the
messages of windows still open.  Both are written per batch id, as are all outputs, so a
batch that runs again after a failure replaces its own output and nothing is added twice.
A copy of a message is recognised as long as its window is open, and is late afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import ingest, lateness
from ..operators.features import features_1m
from ..schemas import FEATURE_STORE_SCHEMA, MESSAGE_KEY
from ..sources.sinks import read_batch, write_batch

OPEN_MESSAGES = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
])
LATEST = T.StructType([T.StructField("latest_us", T.LongType())])


def close_windows(batch: DataFrame, batch_id: int, root: str,
                  delay_seconds: int = lateness.DELAY_SECONDS) -> DataFrame:
    """Add one batch of messages to the open windows and store those that it closes.

    Returns the closed windows' features, as written to ``<root>/features``.
    """
    spark = batch.sparkSession
    before = read_batch(spark, f"{root}/latest", batch_id - 1, LATEST).first()
    if before is None and batch_id > 0:
        raise RuntimeError(f"the state of batch {batch_id - 1} is missing under {root}")
    txns = ingest.transactions_for_features(batch).persist()
    marks = lateness.batch_watermarks(txns, delay_seconds, before and before["latest_us"])
    on_time = (lateness.late_flagged(txns, delay_seconds, marks=marks)
               .where(~F.col("late") & F.col("event_time").isNotNull()).select(*OPEN_MESSAGES.names))
    held = read_batch(spark, f"{root}/open", batch_id - 1, OPEN_MESSAGES)
    messages = held.unionByName(on_time).dropDuplicates(MESSAGE_KEY).persist()

    newest = txns.agg(F.max(F.unix_micros("event_time"))).first()[0]
    latest = max((us for us in (newest, before and before["latest_us"]) if us is not None), default=None)
    last_start = None if latest is None else latest - (delay_seconds + lateness.WINDOW_SECONDS) * 1_000_000
    closed = F.coalesce(F.unix_micros("window_start") <= F.lit(last_start), F.lit(False))
    write_batch(messages.where(~closed), f"{root}/open", batch_id)
    write_batch(features_1m(messages.where(closed)), f"{root}/features", batch_id)
    # Written last: the next batch starts only from a complete state.
    write_batch(spark.createDataFrame([(latest,)], LATEST), f"{root}/latest", batch_id)
    messages.unpersist()
    txns.unpersist()
    return read_batch(spark, f"{root}/features", batch_id, FEATURE_STORE_SCHEMA)


def start_window_job(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                     delay_seconds: int = lateness.DELAY_SECONDS,
                     then: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Append each batch's closed windows to ``<root>/features`` and hand them to ``then``.

    ``then`` gets the stored windows and the batch id, and may see a batch again after a
    failure.  Batches must follow the broker's order, minute by minute.
    """
    def _close(batch: DataFrame, batch_id: int) -> None:
        windows = close_windows(batch, batch_id, root, delay_seconds)
        if then:
            then(windows, batch_id)

    return (messages.writeStream.outputMode("append").foreachBatch(_close)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())
