"""Log ids over replays and gaps, AUC of crowded scores, and the retraining decision."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import ranking, scoring
from riskloom.plans import monitoring
from riskloom.schemas import FEATURE_COLUMNS
from riskloom.sources.sinks import read_batches


def scored_rows(spark, n: int, start: int = 0):
    return spark.range(start, start + n).select(
        F.concat(F.lit("r"), F.col("id") % (start + n - 2)).alias("request_id"),  # two requests are sent twice
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 7).alias("received_ts"),
        F.lit(1).cast("long").alias("transaction_count_1m"), F.lit(2.0).alias("avg_amount_1m"),
        F.lit(3.0).alias("max_amount_1m"), F.lit(0).cast("long").alias("fraud_count_1m"),
        (F.col("id") / 1000).alias("fraud_probability"), F.lit(False).alias("is_fraud"),
        F.lit("v1").alias("model_version"))


def test_log_ids_are_unique_over_batches(spark, scratch):
    log = f"{scratch}/log"
    for batch_id in (0, 1, 8_388_608, 8_388_609):
        scoring.append_to_log(scored_rows(spark, 50), 1.0, log, batch_id)
    ids = [r["id"] for r in read_batches(spark, log).collect()]
    assert sorted(ids) == list(range(200))


def test_replay_gives_the_same_ids(spark, scratch):
    log, rows = f"{scratch}/log", scored_rows(spark, 300)
    scoring.append_to_log(scored_rows(spark, 10), 1.0, log, 0)
    seen = []
    for parts in (1, 7):
        scoring.append_to_log(rows.repartition(parts, "fraud_probability"), 1.0, log, 1)
        seen.append({r["id"]: r["fraud_probability"] for r in read_batches(spark, log).where("id >= 10").collect()})
    assert len(seen[0]) == 300 and seen[0] == seen[1]


def test_log_after_a_batch_without_valid_rows(spark, scratch):
    log = f"{scratch}/log"
    scoring.append_to_log(scored_rows(spark, 5), 1.0, log, 0)
    scoring.append_to_log(scored_rows(spark, 5).where("false"), 1.0, log, 1)
    scoring.append_to_log(scored_rows(spark, 5), 1.0, log, 2)
    assert sorted(r["id"] for r in read_batches(spark, log).collect()) == list(range(10))


@pytest.mark.parametrize("low, high", [(0, 1e-5), (0.9999, 1), (0.3, 0.3000001), (0, 1)])
def test_approximate_auc_keeps_its_bound(spark, low, high):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 4000)
    scores = low + (high - low) * np.clip(rng.random(4000) * 0.7 + 0.3 * labels, 0, 1)
    df = spark.createDataFrame(list(zip(labels.tolist(), scores.tolist())), "label int, score double")
    exact = ranking.exact_auc(df, "label", "score").first()["auc"]
    wins = (scores[labels == 1][:, None] > scores[labels == 0]).mean()
    ties = (scores[labels == 1][:, None] == scores[labels == 0]).mean()
    assert exact == pytest.approx(wins + ties / 2, abs=1e-12)
    assert ranking.approx_auc(df, "label", "score").first()["auc"] == pytest.approx(exact, abs=0.002)


def test_scores_near_one_are_ranked_in_small_groups(spark):
    rows = spark.range(100_000).select((1 - 1e-4 * (F.col("id") + 1) / 100_001).alias("s"))
    largest = rows.groupBy(ranking.score_key(F.col("s"))).count().agg(F.max("count")).first()[0]
    assert largest < 100


def test_score_key_never_decreases(spark):
    values = [0.0, 1e-300, 1e-9, 0.4999999, 0.5, 0.5000001, 0.9, 1 - 2 ** -53, 1.0, 1.5, 1e300, float("inf")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([-2.0, -1e-9, *values])], "i int, v double")
    keys = [r["k"] for r in df.select("i", ranking.score_key(F.col("v")).alias("k")).orderBy("i").collect()]
    assert keys == sorted(keys)


def test_validated_requests_are_written_apart(spark, odd):
    requests = spark.read.parquet(f"{odd}/score_requests.parquet")
    checked, rejects, valid = monitoring.write_validated(requests)
    assert rejects.count() + valid.count() == checked.count() == requests.count()
    assert rejects.where(F.size("errors") == 0).count() == 0 == valid.where("NOT valid").count()


def _log_and_reports(spark, good_model: bool, newest_days: float = 0):
    """40 predictions of which every second is reported as fraud two days later (made up for the test)."""
    day, rows, reports = datetime(2024, 3, 1), [], []
    for i in range(40):
        fraud, at = i % 2, day + timedelta(days=newest_days, minutes=i)
        score = 0.9 if fraud == good_model else 0.1
        rows.append((i, at, i, f"t{i}", 1, 10.0, 10.0, 0, score > 0.5, score, "v1", 5.0))
        if fraud:
            reports.append((f"p{i}", f"t{i}", i, at, at + timedelta(days=2), 1))
    reports.append(("late", "none", 99, day + timedelta(days=5), day + timedelta(days=7), 1))
    log = spark.createDataFrame(rows, "id long, ts timestamp, customer_id int, transaction_id string, " + ", ".join(
        f"{c} {'double' if 'amount' in c else 'long'}" for c in FEATURE_COLUMNS)
        + ", is_fraud boolean, fraud_probability double, model_version string, latency_ms double")
    return log, spark.createDataFrame(reports, "report_id string, transaction_id string, customer_id int, "
                                               "txn_ts timestamp, reported_ts timestamp, is_fraud int")


def test_retraining_follows_the_auc_drop(spark):
    good = monitoring.decide_retraining(*_log_and_reports(spark, True)).first()
    bad = monitoring.decide_retraining(*_log_and_reports(spark, False)).first()
    assert (good["auc"], good["retrain"], good["rows"]) == (1.0, False, 40)
    assert (bad["auc"], bad["retrain"], bad["positives"]) == (0.0, True, 20)


def test_unripe_labels_do_not_trigger_retraining(spark):
    log, reports = _log_and_reports(spark, False, newest_days=10)
    row = monitoring.decide_retraining(log, reports.where("report_id = 'late'")).first()
    assert (row["rows"], row["auc"], row["retrain"]) == (0, None, False)
    empty = monitoring.decide_retraining(log, reports.where("false")).first()
    assert (empty["rows"], empty["label_cutoff"], empty["retrain"]) == (0, None, False)
