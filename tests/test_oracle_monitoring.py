"""Log, evaluation and request queries against DuckDB SQL stating the same results."""

import pytest

from compare import assert_same
from riskloom.plans import monitoring as m

CASES = [
    ("threshold_decisions", m.threshold_decisions, m.THRESHOLD_DECISIONS_SQL),
    ("prediction_counts", m.prediction_counts, m.PREDICTION_COUNTS_SQL),
    ("latency_histogram", m.latency_histogram, m.LATENCY_HISTOGRAM_SQL),
    ("latency_quantiles", m.latency_quantiles, m.LATENCY_QUANTILES_SQL),
    ("latency_percentiles", m.latency_percentiles, m.LATENCY_PERCENTILES_SQL),
    ("drift_samples", m.drift_samples, m.DRIFT_SAMPLES_SQL),
    ("drift_score", m.drift_score, m.DRIFT_SCORE_SQL),
    ("drift_by_feature", m.drift_by_feature, m.DRIFT_BY_FEATURE_SQL),
    ("monitoring_snapshot", m.monitoring_snapshot, m.MONITORING_SNAPSHOT_SQL),
    ("request_rates", m.request_rates, m.REQUEST_RATES_SQL),
    ("validate_requests", m.validate_requests, m.VALIDATE_REQUESTS_SQL),
    ("error_rates", m.error_rates, m.ERROR_RATES_SQL),
    ("labelled_log", m.labelled_log, m.LABELLED_LOG_SQL),
    ("roc_auc", m.roc_auc, m.ROC_AUC_SQL),
    ("confusion_matrix", m.confusion_matrix, m.CONFUSION_MATRIX_SQL),
    ("classification_report", m.classification_report, m.CLASSIFICATION_REPORT_SQL),
    ("auc_degradation", m.auc_degradation, m.AUC_DEGRADATION_SQL),
    ("model_comparison", m.model_comparison, m.MODEL_COMPARISON_SQL),
    ("label_maturity_auc", m.label_maturity_auc, m.LABEL_MATURITY_AUC_SQL),
    ("retrain_decision", m.retrain_decision, m.RETRAIN_DECISION_SQL),
    ("feature_drift_psi", m.feature_drift_psi, m.FEATURE_DRIFT_PSI_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder, name, query, sql):
    d = request.getfixturevalue(folder)
    assert_same(query(spark, d), sql, d)


def test_approx_auc_within_bound(spark, sf001):
    exact = m.roc_auc(spark, sf001).first()
    approx = m.approx_roc_auc(spark, sf001).first()
    assert abs(exact["auc"] - approx["auc"]) <= 0.002
    assert (exact["positives"], exact["negatives"]) == (approx["positives"], approx["negatives"])
