"""Model jobs: invariants that hold whatever the fitted trees look like."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import labels, ranking
from riskloom.plans import dataset, scoring, streams, training


@pytest.fixture(scope="module")
def boosted(spark, sf0001):
    report = training.train_boosted(spark, sf0001).first()
    return report


def test_train_boosted_report(spark, sf0001, boosted):
    feats = spark.read.parquet(f"{sf0001}/txn_features.parquet")
    complete = labels.complete_rows(feats, ["transaction_count_1m", "avg_amount_1m",
                                            "max_amount_1m", "fraud_count_1m"]).count()
    assert boosted["train_rows"] + boosted["test_rows"] == complete
    assert boosted["test_rows"] == math.ceil(0.2 * complete)
    assert boosted["auc"] >= 0.99 and boosted["accuracy"] >= 0.98
    assert boosted["threshold"] == pytest.approx(labels.exact_threshold(feats))


def test_boosting_curve(spark, sf0001, boosted):
    curve = training.boosting_curve(spark, sf0001).orderBy("round").collect()
    assert [r["round"] for r in curve] == list(range(1, 101))
    assert all(0.0 <= r["test_auc"] <= 1.0 for r in curve)
    assert curve[-1]["test_auc"] == pytest.approx(boosted["auc"], abs=1e-9)


def test_model_roundtrip(spark, sf0001, boosted):
    row = training.model_roundtrip(spark, sf0001).first()
    assert row["max_abs_diff"] == 0.0 and row["model_version"] == "v1"
    assert row["rows"] == boosted["test_rows"]


def test_feature_importance(spark, sf0001, boosted):
    rows = training.feature_importance(spark, sf0001).collect()
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert {r["feature"]: r["rank"] for r in rows}["max_amount_1m"] == 1
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4]


def test_score_batch(spark, sf0001, boosted):
    scored = training.score_batch(spark, sf0001)
    bad = scored.where((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)
                       | (F.col("prediction") != (F.col("fraud_probability") >= 0.5).cast("int")))
    assert bad.count() == 0
    threshold = labels.exact_threshold(spark.read.parquet(f"{sf0001}/txn_features.parquet"))
    lab = scored.withColumn("label", labels.label_at(F.col("max_amount_1m"), threshold))
    assert ranking.exact_auc(lab, "label", "fraud_probability").first()["auc"] >= 0.99


def test_train_forest(spark, sf0001):
    rep = {r["entry"]: r for r in training.train_forest(spark, sf0001).collect()}
    assert set(rep) == {"0", "1", "macro avg", "weighted avg"}
    assert rep["1"]["recall"] >= 0.95 and rep["1"]["f1"] >= 0.95


def test_batch_and_stream_scoring_agree(spark, sf0001, boosted):
    batch = scoring.score_requests_batch(spark, sf0001)
    stream = streams.score_stream(spark, sf0001)
    cols = batch.columns
    a = sorted(tuple(r) for r in batch.select(*cols).collect())
    b = sorted(tuple(r) for r in stream.select(*cols).collect())
    assert a == b
    assert all(0.0 <= r["fraud_probability"] <= 1.0 for r in batch.collect())


def test_log_is_replay_safe(spark, sf0001, boosted):
    first = scoring.log_predictions(spark, sf0001)
    n = first.count()
    again = scoring.log_predictions(spark, sf0001)
    assert again.count() == n
    assert again.select("id").distinct().count() == n
    assert again.where(F.col("latency_ms") < 0).count() == 0


def test_cross_validation_picks_the_best_setting(spark, sf0001, boosted):
    rows = training.cross_validate(spark, sf0001, folds=2, max_iter=2).collect()
    assert {(r["max_depth"], r["step_size"]) for r in rows} == {(3, 0.1), (3, 0.3), (6, 0.1), (6, 0.3)}
    assert [r["mean_auc"] for r in rows if r["best"]] == [max(r["mean_auc"] for r in rows)]
    assert all(0.9 <= r["mean_auc"] <= 1 for r in rows)


def test_empty_feature_table_fails(spark, sf0001, scratch):
    empty = spark.read.parquet(f"{sf0001}/txn_features.parquet").limit(0)
    with pytest.raises(labels.EmptyTrainingSetError):
        training.train_boosted_on(spark, empty, scratch)


def test_split_and_weights_match_quotas(spark, sf0001):
    parts = dataset.stratified_split(spark, sf0001)
    n = parts.count()
    assert parts.where("split = 'test'").count() == math.ceil(0.2 * n)
    weights = {r["label"]: r for r in dataset.class_weights(spark, sf0001).collect()}
    train = sum(r["train_rows"] for r in weights.values())
    assert weights[1]["weight"] == pytest.approx(train / (2 * weights[1]["train_rows"]))


def test_scored_rows_are_the_valid_requests(spark, sf0001, boosted):
    from compare import duck, normalise
    from riskloom.plans import monitoring
    cols = ["request_id", "received_ts", "transaction_count_1m", "avg_amount_1m", "max_amount_1m",
            "fraud_count_1m"]
    _, want = duck(f"SELECT {', '.join(cols)} FROM ({monitoring.VALIDATE_REQUESTS_SQL}) v WHERE valid", sf0001)
    got = scoring.score_requests_batch(spark, sf0001).select(*cols).collect()
    assert normalise([tuple(r) for r in got]) == normalise(want)
