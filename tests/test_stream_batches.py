"""Streams over many micro-batches: results equal the batch jobs whatever the boundaries,
resume from their checkpoints, and a replayed batch id writes nothing twice."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators import ingest, monitoring, validation
from riskloom.schemas import PREDICTION_LOG_SCHEMA
from riskloom.sources.sinks import batch_writer, read_batches
from riskloom.streaming import log as log_jobs
from riskloom.streaming import requests as request_jobs
from riskloom.streaming import sources, topic

AVAILABLE_NOW = {"availableNow": True}


def _land_in_chunks(df, order_cols, root, chunks, only=None):
    """Write ``df`` as ``chunks`` files in ``order_cols`` order, one folder per chunk.

    ``only`` limits the write to those chunk numbers (1-based), for landing in phases.
    """
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(*order_cols)))
    for i in (only or range(1, chunks + 1)):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1) \
              .write.parquet(os.path.join(root, f"chunk={i:04d}"))
        time.sleep(0.02)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in df.select(*cols).collect()), key=str)


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="riskloom-stream-")


def test_drift_over_many_batches_equals_batch(spark, sf0001, root):
    log = spark.read.parquet(f"{sf0001}/prediction_log.parquet")
    _land_in_chunks(log, ["ts", "id"], f"{root}/log", 7)
    q = log_jobs.start_drift_stream(sources.log_stream(spark, f"{root}/log", files_per_batch=1),
                                    f"{root}/out", f"{root}/ck", AVAILABLE_NOW)
    q.awaitTermination()
    assert len(q.recentProgress) >= 7
    got = log_jobs.latest_score(spark, f"{root}/out")
    want = monitoring.drift_score(monitoring.drift_samples(log))
    assert _rows(got, want.columns) == _rows(want)


def test_counter_over_many_batches_and_a_restart(spark, sf0001, root):
    log = spark.read.parquet(f"{sf0001}/prediction_log.parquet")
    stream_dir = f"{root}/log"

    def run():
        log_jobs.start_prediction_counter(sources.log_stream(spark, stream_dir, files_per_batch=1),
                                          f"{root}/out", f"{root}/ck", AVAILABLE_NOW).awaitTermination()

    _land_in_chunks(log, ["ts", "id"], stream_dir, 6, only=[1, 2, 3])
    run()
    _land_in_chunks(log, ["ts", "id"], stream_dir, 6, only=[4, 5, 6])
    run()
    got = log_jobs.latest_counts(spark, f"{root}/out")
    assert _rows(got, ["model_version", "result", "predictions"]) == \
        _rows(monitoring.prediction_counts(log), ["model_version", "result", "predictions"])


def test_validation_over_many_batches_equals_batch(spark, sf0001, root):
    reqs = spark.read.parquet(f"{sf0001}/score_requests.parquet")
    _land_in_chunks(reqs, ["received_ts", "request_id"], f"{root}/reqs", 5)
    q = request_jobs.start_validation_job(sources.request_stream(spark, f"{root}/reqs", files_per_batch=1),
                                          f"{root}/out", f"{root}/ck", AVAILABLE_NOW)
    q.awaitTermination()
    got = read_batches(spark, f"{root}/out/validated")
    want = validation.validate_requests(reqs)
    cols = ["request_id", "received_ts", "valid", "transaction_count_1m", "avg_amount_1m"]
    assert _rows(got, cols) == _rows(want, cols)


def test_dead_letters_resume_without_double_appends(spark, sf0001, root):
    msgs = spark.read.parquet(f"{sf0001}/txn_messages.parquet")
    order = ["broker_ts", "msg_partition", "msg_offset"]
    stream_dir = f"{root}/topic"
    _land_in_chunks(msgs, order, stream_dir, 4, only=[1, 2])

    def run():
        topic.start_dead_letter_job(sources.landed_messages(spark, stream_dir, files_per_batch=1),
                                    f"{root}/dead", f"{root}/ck", AVAILABLE_NOW).awaitTermination()

    run()
    _land_in_chunks(msgs, order, stream_dir, 4, only=[3, 4])
    run()
    run()  # nothing new: writes nothing
    got = read_batches(spark, f"{root}/dead")
    assert _rows(got) == _rows(ingest.dead_letters(msgs))


def test_replayed_batch_id_replaces_its_rows(spark, root):
    write = batch_writer(f"{root}/sink")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write(batch, 0)
    write(spark.createDataFrame([(3, "c")], "k int, v string"), 1)
    write(batch, 0)  # the same batch again after a failure before its commit
    assert _rows(read_batches(spark, f"{root}/sink")) == [(1, "a"), (2, "b"), (3, "c")]


def test_scoring_over_many_batches_equals_batch_scoring(spark, sf0001, root):
    from riskloom.plans import scoring, training
    model, version, _ = training.boosted_artifacts(spark, sf0001)
    reqs = spark.read.parquet(f"{sf0001}/score_requests.parquet")
    _land_in_chunks(reqs, ["received_ts", "request_id"], f"{root}/reqs", 4)
    q = request_jobs.start_scoring_job(sources.request_stream(spark, f"{root}/reqs", files_per_batch=1),
                                       model, version, f"{root}/out", f"{root}/log", f"{root}/ck", AVAILABLE_NOW)
    q.awaitTermination()
    got = read_batches(spark, f"{root}/out/scored")
    want = scoring.score_requests_batch(spark, sf0001)
    assert _rows(got, want.columns) == _rows(want)
    log = read_batches(spark, f"{root}/log", keep_batch_id=True)
    assert log.select("batch_id").distinct().count() == 4
    assert log.select("id").distinct().count() == log.count() == got.count()


def test_drift_monitor_resumes_from_the_samples_of_the_batch_before(spark, root, monkeypatch):
    # Made-up log: repeated rows and missing amounts, more rows than both samples hold.
    rows = spark.range(4000).select(
        F.expr("id - id % 5 % 2").alias("id"), F.expr("timestamp_seconds(1700000000 + id DIV 3)").alias("ts"),
        F.expr("if(id % 11 = 0, null, id % 97 + id / 100)").alias("avg_amount_1m"))
    log = spark.createDataFrame([], PREDICTION_LOG_SCHEMA).unionByName(rows, allowMissingColumns=True)
    log.write.parquet(f"{root}/whole")
    log = spark.read.parquet(f"{root}/whole")
    monkeypatch.setattr(log_jobs, "read_batches", None)  # a refresh lists no older batches

    def run():
        log_jobs.start_drift_monitor(sources.log_stream(spark, f"{root}/log", files_per_batch=1),
                                     f"{root}/out", f"{root}/ck", AVAILABLE_NOW).awaitTermination()

    _land_in_chunks(log, ["ts", "id"], f"{root}/log", 5, only=[1, 2])
    run()
    _land_in_chunks(log, ["ts", "id"], f"{root}/log", 5, only=[3, 4, 5])
    run()
    got = spark.read.parquet(f"{root}/out/gauge/batch_id=4")
    want = monitoring.drift_score(monitoring.drift_samples(log)).select(
        "baseline_mean", "recent_mean", F.col("drift_score").alias("data_drift_score"))
    assert _rows(got, want.columns) == _rows(want)
