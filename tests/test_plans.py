"""Physical-plan properties: no row-at-a-time Python, top-k instead of sorts, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from riskloom.plans import dataset, features, ingest, monitoring, streams


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


QUERIES = [
    features.features_1m, features.features_1d, ingest.parse_transactions, ingest.dead_letters,
    dataset.percentile_labels, dataset.training_join, dataset.preprocess,
    monitoring.validate_requests, monitoring.labelled_log, monitoring.roc_auc, monitoring.drift_score,
    monitoring.latency_percentiles, monitoring.latency_quantiles, streams.late_rows,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_the_plan(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_drift_samples_are_top_k(spark, sf0001):
    tree = _plan(monitoring.drift_samples(spark, sf0001)).split("\n\n")[0]
    assert tree.count("TakeOrderedAndProject") == 2
    assert "Sort (" not in tree


def test_lookback_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(dataset.lookback(spark, sf0001))
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan


def test_feature_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(monitoring.prediction_counts(spark, sf0001))
    assert "ReadSchema: struct<is_fraud:boolean,model_version:string>" in plan


def test_message_scan_skips_unused_columns(spark, sf0001):
    plan = _plan(features.features_1m(spark, sf0001))
    assert "ReadSchema: struct<msg_offset:bigint,msg_partition:int,broker_ts:timestamp,payload:string>" in plan \
        or "ReadSchema: struct<msg_offset:bigint,msg_partition:int,payload:string>" in plan
