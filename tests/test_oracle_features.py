"""Topic parsing and window features against DuckDB SQL stating the same results."""

import pytest

from compare import assert_same
from riskloom.plans import features, ingest


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_1m(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(features.features_1m(spark, d), features.FEATURES_1M_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_1d(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(features.features_1d(spark, d), features.FEATURES_1D_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_stddev(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(features.features_stddev(spark, d), features.FEATURES_STDDEV_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_transactions(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(ingest.parse_transactions(spark, d), ingest.PARSE_TRANSACTIONS_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dead_letters(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(ingest.dead_letters(spark, d), ingest.DEAD_LETTERS_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_error_summary(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(ingest.parse_error_summary(spark, d), ingest.PARSE_ERROR_SUMMARY_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rolling_features(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(features.rolling_features(spark, d), features.ROLLING_FEATURES_SQL, d)
