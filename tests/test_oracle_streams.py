"""Stream results against DuckDB SQL stating the same results."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from riskloom.operators import features, lateness
from riskloom.operators import ingest as ingest_ops
from riskloom.plans import ingest, monitoring, streams
from riskloom.sources.sinks import write_fresh

CASES = [
    ("late_rows", streams.late_rows, streams.LATE_ROWS_SQL),
    ("late_drops", streams.late_drops, streams.LATE_DROPS_SQL),
    ("repair_late_features", streams.repair_late_features, streams.REPAIR_LATE_FEATURES_SQL),
    ("stream_features", streams.stream_features, streams.STREAM_FEATURES_SQL),
    ("stream_dead_letters", streams.stream_dead_letters, ingest.DEAD_LETTERS_SQL),
    ("stream_validate", streams.stream_validate, monitoring.VALIDATE_REQUESTS_SQL),
    ("stream_prediction_counts", streams.stream_prediction_counts, monitoring.PREDICTION_COUNTS_SQL),
    ("stream_request_rates", streams.stream_request_rates, streams.STREAM_REQUEST_RATES_SQL),
    ("stream_drift", streams.stream_drift, streams.STREAM_DRIFT_SQL),
    ("drift_monitor", streams.drift_monitor, streams.DRIFT_MONITOR_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder, name, query, sql):
    d = request.getfixturevalue(folder)
    assert_same(query(spark, d), sql, d)


def test_repaired_store_holds_every_closed_window(spark, sf0001):
    txns = ingest_ops.transactions_for_features(spark.read.parquet(f"{sf0001}/txn_messages.parquet"))
    repaired = write_fresh(lateness.repaired_features(txns), "repaired")
    store = write_fresh(lateness.replace_windows(lateness.streamed_features(txns), repaired), "store")
    last = txns.agg(F.max("event_time") - F.expr("INTERVAL 2 MINUTES")).first()[0]
    want = write_fresh(features.features_1m(txns).where(F.col("window_end") <= F.lit(last)), "closed")
    exact = lambda df: df.withColumn("avg_amount_1m", F.round("avg_amount_1m", 6))
    assert repaired.count() > 0 and store.count() == want.count()
    assert exact(store).exceptAll(exact(want)).count() == 0
    again = lateness.replace_windows(store, repaired)
    assert exact(again).exceptAll(exact(store)).count() == 0 and again.count() == store.count()
