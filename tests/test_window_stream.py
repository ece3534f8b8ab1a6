"""The feature stream over large micro-batches: the same windows however the topic is cut."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import assert_same, spark_rows
from riskloom.operators import ingest, lateness
from riskloom.plans import streams
from riskloom.schemas import MESSAGE_SCHEMA
from riskloom.sources import landing
from riskloom.sources.sinks import read_batches
from riskloom.streaming import sources, windows
from test_streaming import _sorted, _topic_rows


@pytest.fixture(scope="module")
def topic(spark):
    return spark.createDataFrame(_topic_rows(minutes=60, seed=9), MESSAGE_SCHEMA).cache()


@pytest.mark.parametrize("files", [1, 7, 50])
def test_any_cut_gives_the_windows_of_one_pass(spark, topic, files):
    root = tempfile.mkdtemp(prefix="riskloom-windows-")
    spans = landing.broker_spans(topic, files)
    assert len(spans) > 0.6 * files
    landing.land(topic, f"{root}/topic", spans)
    stream = sources.landed_messages(spark, f"{root}/topic", files_per_batch=1)
    windows.start_window_job(stream, root, f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    expected = _sorted(lateness.streamed_features(ingest.transactions_for_features(topic)))
    assert _sorted(read_batches(spark, f"{root}/features")) == expected and len(expected) > 50


def test_a_batch_of_several_files_gives_the_same_windows(spark, topic):
    # Several tasks can parse a batch only if it comes as several files.
    root = tempfile.mkdtemp(prefix="riskloom-windows-")
    spans = landing.broker_spans(topic, 24)
    at_once = landing.files_per_batch(spans)
    assert at_once >= 4
    landing.land(topic, f"{root}/topic", spans, at_once)
    stream = sources.landed_messages(spark, f"{root}/topic", at_once)
    job = windows.start_window_job(stream, root, f"{root}/checkpoint", {"availableNow": True})
    job.awaitTermination()
    assert len(spark.read.parquet(f"{root}/topic").inputFiles()) == len(spans)
    assert spark.read.parquet(f"{root}/latest").count() == -(-len(spans) // at_once)
    expected = _sorted(lateness.streamed_features(ingest.transactions_for_features(topic)))
    assert _sorted(read_batches(spark, f"{root}/features")) == expected


def test_replayed_batch_and_late_copies_change_nothing(spark, topic):
    root = tempfile.mkdtemp(prefix="riskloom-windows-")
    spans = landing.broker_spans(topic, 4)
    landing.land(topic, f"{root}/topic", spans)
    parts = [spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/topic/from={start}") for start, _ in spans]
    for number, part in enumerate(parts):
        # The files overlap: each brings the one before again, and every batch runs twice.
        batch = part if number == 0 else part.unionByName(parts[number - 1])
        for _ in range(2):
            windows.close_windows(batch, number, root)
    expected = _sorted(lateness.streamed_features(ingest.transactions_for_features(topic)))
    assert _sorted(read_batches(spark, f"{root}/features")) == expected


def test_missing_state_is_an_error(spark, topic):
    with pytest.raises(RuntimeError, match="batch 4 is missing"):
        windows.close_windows(topic, 5, tempfile.mkdtemp(prefix="riskloom-windows-"))


def test_stored_topic_with_and_without_a_restart(spark, sf0001):
    whole = streams.stream_features(spark, sf0001)
    assert_same(whole, streams.STREAM_FEATURES_SQL, sf0001)
    assert_same(streams.stream_features_restart(spark, sf0001, files=5), streams.STREAM_FEATURES_SQL, sf0001)
    assert len(spark_rows(whole)) > 100


def test_empty_topic(spark):
    root = tempfile.mkdtemp(prefix="riskloom-windows-")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(os.path.join(root, "txn_messages.parquet"))
    assert streams.stream_features(spark, root).count() == 0
