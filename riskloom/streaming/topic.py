"""Streaming jobs over the transaction topic: features, dead letters, raw transactions.

The feature job applies the two-minute event-time watermark.  Messages are
deduplicated by ``(msg_partition, msg_offset, window)``: the window carries the
watermark, so dedup state is evicted with the window and a row is dropped as
late exactly when its window has closed (window end at or before the
watermark), while a row behind the watermark whose window is still open counts.
Windows are appended once, when the watermark passes their end.

Since Spark 3.4, with ``spark.sql.streaming.statefulOperator.allowMultiple`` on
(the default, which chained stateful operators need), late rows are filtered
against the previous batch's watermark.  The feature job drops rows against the
watermark of the batch they arrive in (the latest event time of all earlier
batches minus the delay), so it is started with that setting off; its
deduplication emits rows in the batch they arrive, so no row is held back
between its two operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..operators import ingest
from ..schemas import FEATURE_STORE_COLUMNS, MESSAGE_KEY
from ..sources.sinks import batch_writer

WATERMARK_DELAY = "2 minutes"
WINDOW = "60 seconds"


def feature_stream(messages: DataFrame, delay: str = WATERMARK_DELAY, duration: str = WINDOW) -> DataFrame:
    """Final one-minute feature rows from a message stream (append mode)."""
    txns = (ingest.transactions_for_features(messages, dedupe=False)
            .where(F.col("event_time").isNotNull())
            .withWatermark("event_time", delay)
            .withColumn("_w", F.window("event_time", duration)))
    once = txns.dropDuplicates([*MESSAGE_KEY, "_w"])
    agg = (once.groupBy("_w", "customer_id")
           .agg(F.count(F.lit(1)).alias("transaction_count_1m"),
                F.avg("amount").alias("avg_amount_1m"),
                F.max("amount").alias("max_amount_1m"),
                F.count_if(F.col("is_fraud") == 1).alias("fraud_count_1m")))
    return agg.select(*[c for c in FEATURE_STORE_COLUMNS if c not in ("window_start", "window_end")],
                      F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))


CURRENT_BATCH_LATE_FILTER = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
# Window and dedup state lives in RocksDB, off the JVM heap; the dedup keys of all
# open windows (watermark delay plus one window of traffic) can be large.
ROCKSDB_STATE = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def start_feature_job(messages: DataFrame, store_path: str, checkpoint: str,
                      trigger: dict | None = None, name: str | None = None,
                      state_partitions: int | None = None, delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Append each micro-batch of final windows to the feature store, replay-safely.

    Rows may come ``delay`` behind the latest event time before they are late.
    ``state_partitions`` (default: the session's shuffle partitions) and the
    state store are fixed by the first run of a checkpoint.
    """
    spark = messages.sparkSession
    writer = (feature_stream(messages, delay).writeStream.outputMode("append")
              .foreachBatch(batch_writer(store_path))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
    pinned = {**CURRENT_BATCH_LATE_FILTER, **ROCKSDB_STATE}
    if state_partitions:
        pinned["spark.sql.shuffle.partitions"] = str(state_partitions)
    return _start_with(writer, spark, pinned)


def _start_with(writer: DataStreamWriter, spark: SparkSession, pinned: dict[str, str]) -> StreamingQuery:
    """Start a query under ``pinned`` settings; it keeps a copy of the session's settings at start."""
    previous = {k: spark.conf.get(k, None) for k in pinned}
    for k, v in pinned.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def distinct_message_stream(messages: DataFrame) -> DataFrame:
    """Each message key once, however late or out of order it or its copies arrive.

    The keys seen stay in the state store (RocksDB, a few bytes each), since a topic
    partition that was held up can deliver messages of any age.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


def start_dead_letter_job(messages: DataFrame, dead_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Route dead letters of each micro-batch to their own table."""
    dead = ingest.dead_letters(distinct_message_stream(messages), dedupe=False)
    writer = (dead.writeStream.outputMode("append")
            .foreachBatch(batch_writer(dead_path))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "0 seconds"})))
    return _start_with(writer, messages.sparkSession, ROCKSDB_STATE)


def start_raw_transaction_job(messages: DataFrame, raw_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Append every JSON-object message with the ten-field schema, partitioned by event date."""
    raw = ingest.raw_transactions(distinct_message_stream(messages), dedupe=False)
    writer = (raw.writeStream.outputMode("append")
            .foreachBatch(batch_writer(raw_path, partition_by=["event_date"]))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "0 seconds"})))
    return _start_with(writer, messages.sparkSession, ROCKSDB_STATE)
