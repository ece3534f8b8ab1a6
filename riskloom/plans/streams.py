"""Streaming jobs run over the stored tables read as streams.

Each run gets its own checkpoint and sink folders under the shared folder, is
started with an ``availableNow`` trigger so it reads everything present and
stops, and its sink table is returned.  The sinks are replay-safe, so a run
restarted from its checkpoint writes no row twice.

The feature stream first lands the stored topic as files in broker order and
then reads them in large micro-batches (:mod:`riskloom.streaming.windows`).
What it drops as late is also stated by one batch pass over the topic
(:mod:`riskloom.operators.lateness`).  :func:`run_feature_stream` runs the live
job, which cuts one micro-batch per broker minute, over any landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import lateness
from ..operators.ingest import transactions_for_features
from ..schemas import FEATURE_COLUMNS, FEATURE_STORE_SCHEMA
from ..session import fresh_path
from ..sources import landing, tables
from ..sources.sinks import read_batches, write_fresh
from ..streaming import log as log_jobs
from ..streaming import requests as request_jobs
from ..streaming import detection, sources, topic, windows
from . import ingest as ingest_plan
from . import monitoring as monitoring_plan
from .training import boosted_artifacts

AVAILABLE_NOW = {"availableNow": True}


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- the feature stream -------------------------------------------------------

def run_feature_stream(spark: SparkSession, landed_path: str, store_path: str, checkpoint: str,
                       files_per_batch: int | None = 1, stop_after_batches: int | None = None) -> DataFrame:
    """Run the feature stream over landed message files and return the feature store.

    With ``stop_after_batches`` the run stops at that batch boundary; calling
    again with the same checkpoint resumes offsets and window state.
    """
    msgs = sources.landed_messages(spark, landed_path, files_per_batch)
    if stop_after_batches is None:
        _finish(topic.start_feature_job(msgs, store_path, checkpoint, AVAILABLE_NOW))
    else:
        q = topic.start_feature_job(msgs, store_path, checkpoint, {"processingTime": "0 seconds"})
        while q.isActive:
            q.awaitTermination(0.2)
            progress = q.lastProgress
            if progress is not None and progress["batchId"] + 1 >= stop_after_batches:
                break
        q.stop()
        if q.exception() is not None:
            raise q.exception()
    return read_batches(spark, store_path, schema=FEATURE_STORE_SCHEMA)


def _distinct_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions_for_features(tables.messages(spark, data_dir))


def _land(msgs: DataFrame, run: str, spans: list[tuple[int, int]]) -> DataFrame:
    """Land the messages of ``spans`` under ``run`` and return what landed there as a stream."""
    at_once = landing.files_per_batch(spans)
    landing.land(msgs, f"{run}/topic", spans, at_once)
    return sources.landed_messages(msgs.sparkSession, f"{run}/topic", at_once)


def _run_windows(spark: SparkSession, msgs: DataFrame, run: str) -> DataFrame:
    """Read what has landed under ``run`` since the last run and return the feature store."""
    _finish(windows.start_window_job(msgs, run, f"{run}/checkpoint", AVAILABLE_NOW))
    return read_batches(spark, f"{run}/features", schema=FEATURE_STORE_SCHEMA)


def stream_features(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """The feature store that the stream appends while it reads the whole topic."""
    msgs, run = tables.messages(spark, data_dir), fresh_path(spark, "stream_features")
    return _run_windows(spark, _land(msgs, run, landing.broker_spans(msgs, files)), run)


def stream_features_restart(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """The feature store after the stream stopped half way and was restarted from its checkpoint.

    Windows open at the stop are completed by the second run; the store equals that of
    one uninterrupted run.
    """
    msgs, run = tables.messages(spark, data_dir), fresh_path(spark, "stream_features_restart")
    spans = landing.broker_spans(msgs, files)
    half = (len(spans) + 1) // 2
    _run_windows(spark, _land(msgs, run, spans[:half]), run)
    return _run_windows(spark, _land(msgs, run, spans[half:]), run)


def detect_fraud_stream(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Windows of the transaction topic scored with the saved model as the stream closes them.

    Windows that break the rules for scoring requests go to a reject table instead.
    """
    model, version, _ = boosted_artifacts(spark, data_dir)
    msgs, run = tables.messages(spark, data_dir), fresh_path(spark, "detect_fraud_stream")
    stream = _land(msgs, run, landing.broker_spans(msgs, files))
    _finish(detection.start_detection_job(stream, model, version, run, f"{run}/checkpoint", AVAILABLE_NOW))
    return read_batches(spark, f"{run}/decisions").select(
        "customer_id", "window_start", "window_end", *FEATURE_COLUMNS, "fraud_probability", "is_fraud", "model_version")


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the feature stream dropped because their window had closed."""
    return lateness.late_rows(_distinct_txns(spark, data_dir))


def late_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the feature stream: input rows, rows dropped as late, watermark."""
    return lateness.late_drops(_distinct_txns(spark, data_dir))


def repair_late_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows that lost late messages, recomputed; the repaired feature store is written too."""
    txns = _distinct_txns(spark, data_dir)
    repaired = write_fresh(lateness.repaired_features(txns), "repaired_windows")
    write_fresh(lateness.replace_windows(lateness.streamed_features(txns), repaired), "repaired_feature_store")
    return repaired


# --- topic side sinks -----------------------------------------------------------

def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters routed while the topic is read as a stream."""
    run = fresh_path(spark, "stream_dead_letters")
    msgs = sources.landed_messages(spark, tables.table_path(data_dir, "txn_messages"))
    _finish(topic.start_dead_letter_job(msgs, f"{run}/dead", f"{run}/checkpoint", AVAILABLE_NOW))
    return read_batches(spark, f"{run}/dead").select(
        "msg_partition", "msg_offset", "broker_ts", "payload", "reason")


def stream_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ten-field transaction table written from the message stream."""
    run = fresh_path(spark, "stream_raw_transactions")
    msgs = sources.landed_messages(spark, tables.table_path(data_dir, "txn_messages"))
    _finish(topic.start_raw_transaction_job(msgs, f"{run}/raw", f"{run}/checkpoint", AVAILABLE_NOW))
    return read_batches(spark, f"{run}/raw").select(
        "msg_partition", "msg_offset", "transaction_id", "customer_id", "merchant_id", "amount",
        "currency", "card_last_4", "is_fraud", "country", "device_type", "event_time", "event_date")


# --- requests -------------------------------------------------------------------

def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests validated as they stream in; rejects are written with their reasons."""
    run = fresh_path(spark, "stream_validate")
    reqs = sources.request_stream(spark, tables.table_path(data_dir, "score_requests"))
    _finish(request_jobs.start_validation_job(reqs, run, f"{run}/checkpoint", AVAILABLE_NOW))
    return read_batches(spark, f"{run}/validated").select(
        "request_id", "received_ts", "valid", "errors", "transaction_count_1m", "avg_amount_1m",
        "max_amount_1m", "fraud_count_1m")


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored per micro-batch with the saved model and appended to the log."""
    model, version, _ = boosted_artifacts(spark, data_dir)
    run = fresh_path(spark, "score_stream")
    reqs = sources.request_stream(spark, tables.table_path(data_dir, "score_requests"))
    _finish(request_jobs.start_scoring_job(reqs, model, version, run, f"{run}/prediction_log",
                                           f"{run}/checkpoint", AVAILABLE_NOW))
    return read_batches(spark, f"{run}/scored").select(
        "request_id", "received_ts", "transaction_count_1m", "avg_amount_1m", "max_amount_1m",
        "fraud_count_1m", "fraud_probability", "is_fraud", "model_version")


def stream_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute request rates, each minute emitted once it can no longer change."""
    run = fresh_path(spark, "stream_request_rates")
    reqs = sources.request_stream(spark, tables.table_path(data_dir, "score_requests"))
    _finish(request_jobs.start_request_rate_job(reqs, f"{run}/rates", f"{run}/checkpoint", AVAILABLE_NOW))
    return read_batches(spark, f"{run}/rates").select("window_start", "requests", "requests_per_second")


# --- the prediction log -----------------------------------------------------------

def stream_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction counter maintained while the log streams in."""
    run = fresh_path(spark, "stream_prediction_counts")
    log = sources.log_stream(spark, tables.table_path(data_dir, "prediction_log"))
    _finish(log_jobs.start_prediction_counter(log, f"{run}/counts", f"{run}/checkpoint", AVAILABLE_NOW))
    return log_jobs.latest_counts(spark, f"{run}/counts").select("model_version", "result", "predictions")


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift score kept current over the streamed log, refreshed per micro-batch."""
    run = fresh_path(spark, "stream_drift")
    log = sources.log_stream(spark, tables.table_path(data_dir, "prediction_log"))
    _finish(log_jobs.start_drift_stream(log, run, f"{run}/checkpoint", AVAILABLE_NOW))
    return log_jobs.latest_score(spark, run).select(
        "baseline_rows", "recent_rows", "baseline_mean", "recent_mean", "drift_score")


def drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift over all rows of the growing log at each refresh, published as the gauge table."""
    run = fresh_path(spark, "drift_monitor")
    log = sources.log_stream(spark, tables.table_path(data_dir, "prediction_log"))
    _finish(log_jobs.start_drift_monitor(log, run, f"{run}/checkpoint", AVAILABLE_NOW))
    gauge = read_batches(spark, f"{run}/gauge", keep_batch_id=True)
    return gauge.orderBy(F.col("batch_id").desc()).limit(1).select(
        "baseline_mean", "recent_mean", "data_drift_score")



# DuckDB SQL over the same tables stating what each query returns; the tests compare with it.

_LATE_FLAGS_SQL = f"""
WITH p AS ({ingest_plan.PARSED_MESSAGES_SQL}),
bm AS (SELECT date_trunc('minute', broker_ts) AS batch_minute, count(*) AS input_rows, max(event_time) AS mx
       FROM p GROUP BY 1),
wm AS (SELECT batch_minute, input_rows,
              max(mx) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 2 MINUTE AS watermark FROM bm),
f AS (SELECT p.*, wm.batch_minute, wm.watermark, wm.input_rows,
             to_timestamp((epoch_us(event_time) // 60000000) * 60) AS window_start,
             coalesce(event_time IS NOT NULL AND wm.watermark IS NOT NULL
                      AND to_timestamp((epoch_us(event_time) // 60000000) * 60 + 60) <= wm.watermark, false) AS late
      FROM p JOIN wm ON date_trunc('minute', p.broker_ts) = wm.batch_minute)
"""

LATE_ROWS_SQL = _LATE_FLAGS_SQL + """
SELECT msg_partition, msg_offset, customer_id, event_time, window_start, batch_minute, watermark
FROM f WHERE late
"""

LATE_DROPS_SQL = _LATE_FLAGS_SQL + """
SELECT batch_minute, CAST(input_rows AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS dropped_rows, watermark
FROM f GROUP BY batch_minute, input_rows, watermark
"""

STREAM_FEATURES_SQL = _LATE_FLAGS_SQL + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS transaction_count_1m, avg(amount) AS avg_amount_1m,
       max(amount) AS max_amount_1m, CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_count_1m,
       window_start, window_start + INTERVAL 60 SECOND AS window_end
FROM f
WHERE NOT late AND event_time IS NOT NULL
GROUP BY customer_id, window_start
HAVING window_start + INTERVAL 60 SECOND <= (SELECT max(event_time) FROM p) - INTERVAL 2 MINUTE
"""

REPAIR_LATE_FEATURES_SQL = _LATE_FLAGS_SQL + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS transaction_count_1m, avg(amount) AS avg_amount_1m,
       max(amount) AS max_amount_1m, CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_count_1m,
       window_start, window_start + INTERVAL 60 SECOND AS window_end,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_messages,
       count(*) FILTER (WHERE NOT late) > 0 AS was_stored
FROM f WHERE event_time IS NOT NULL
GROUP BY customer_id, window_start
HAVING count(*) FILTER (WHERE late) > 0
"""

STREAM_REQUEST_RATES_SQL = f"""
SELECT * FROM ({monitoring_plan.REQUEST_RATES_SQL}) r
WHERE r.window_start + INTERVAL 60 SECOND <= (SELECT max(received_ts) FROM score_requests) - INTERVAL 2 MINUTE
"""

STREAM_DRIFT_SQL = monitoring_plan.DRIFT_SCORE_SQL

DRIFT_MONITOR_SQL = f"""
SELECT baseline_mean, recent_mean, drift_score AS data_drift_score FROM ({monitoring_plan.DRIFT_SCORE_SQL}) d
"""
