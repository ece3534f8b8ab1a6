"""Feature-store and training-set queries against DuckDB SQL stating the same results."""

import pytest

from compare import assert_same
from riskloom.plans import dataset as ds
from riskloom.plans import ingest, streams

CASES = [
    ("feature_store_dedup", ds.feature_store_dedup, ds.FEATURE_STORE_DEDUP_SQL),
    ("lookback", ds.lookback, ds.LOOKBACK_SQL),
    ("percentile_labels", ds.percentile_labels, ds.PERCENTILE_LABELS_SQL),
    ("class_weights", ds.class_weights, ds.CLASS_WEIGHTS_SQL),
    ("impute_features", ds.impute_features, ds.IMPUTE_FEATURES_SQL),
    ("scale_features", ds.scale_features, ds.SCALE_FEATURES_SQL),
    ("preprocess", ds.preprocess, ds.PREPROCESS_SQL),
    ("training_join", ds.training_join, ds.TRAINING_JOIN_SQL),
    ("training_features", ds.training_features, ds.TRAINING_FEATURES_SQL),
    ("raw_transactions", ingest.raw_transactions, ingest.RAW_TRANSACTIONS_SQL),
    ("stream_raw_transactions", streams.stream_raw_transactions, ingest.RAW_TRANSACTIONS_SQL),
    ("encode_categories", ds.encode_categories, ds.ENCODE_CATEGORIES_SQL),
    ("features_to_labels", ds.features_to_labels, ds.FEATURES_TO_LABELS_SQL),
    ("report_delays", ds.report_delays, ds.REPORT_DELAYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder, name, query, sql):
    d = request.getfixturevalue(folder)
    assert_same(query(spark, d), sql, d)
