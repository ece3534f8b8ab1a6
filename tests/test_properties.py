"""Properties checked on generated inputs: exact statistics against brute force, partition independence."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskloom.operators import monitoring, ranking
from riskloom.plans import features

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(-3, 12).map(lambda v: v / 8.0)),
                min_size=1, max_size=60))
def test_exact_auc_equals_pair_count(spark, pairs):
    df = spark.createDataFrame(pairs, "label int, score double")
    row = ranking.exact_auc(df, "label", "score", bits=2).first()
    expected = _brute_auc(pairs)
    if expected is None:
        assert row["auc"] is None
    else:
        assert row["auc"] == pytest.approx(expected, abs=1e-12)


@SETTINGS
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False), min_size=1, max_size=80),
       st.sampled_from([0.0, 0.25, 0.5, 0.95, 1.0]))
def test_exact_quantile_equals_numpy(spark, values, q):
    values = values + values[: len(values) // 3]  # made-up repeats
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = ranking.exact_quantiles(df, "v", [q], bits=3).first()["value"]
    assert got == pytest.approx(float(np.quantile(np.array(values), q)), rel=1e-9, abs=1e-9)


def test_features_do_not_depend_on_partitioning(spark, sf0001):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = features.features_1m(spark, sf0001).collect()
            # Means may differ in the last bits with the order of summation.
            results.append(sorted(str(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
                                  for r in rows))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_histogram_counts_never_decrease(spark, sf001):
    log = spark.read.parquet(f"{sf001}/prediction_log.parquet")
    counts = [r["bucket_count"] for r in monitoring.latency_histogram(log).orderBy("le").collect()]
    assert counts == sorted(counts)


def test_population_stability_matches_numpy(spark):
    rng = np.random.default_rng(5)
    expected = rng.normal(10, 3, 3000).round(2)
    actual = np.concatenate([rng.normal(11, 3, 1500).round(2), [np.nan] * 5])
    e_df = spark.createDataFrame([(float(v),) for v in expected], "x double")
    a_df = spark.createDataFrame([(float(v),) for v in actual], "x double")
    got = monitoring.population_stability(e_df, a_df, features=["x"]).first()
    edges = np.quantile(expected, [i / 10 for i in range(1, 10)])
    a_clean = actual[~np.isnan(actual)]
    e_bins = np.bincount(np.searchsorted(edges, expected, side="right"), minlength=10) / len(expected)
    a_bins = np.bincount(np.searchsorted(edges, a_clean, side="right"), minlength=10) / len(a_clean)
    e_bins, a_bins = np.maximum(e_bins, 1e-4), np.maximum(a_bins, 1e-4)
    assert got["psi"] == pytest.approx(float(np.sum((a_bins - e_bins) * np.log(a_bins / e_bins))), rel=1e-9)
    assert (got["expected_rows"], got["actual_rows"]) == (3000, 1500)
