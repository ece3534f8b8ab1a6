"""Tables written as a single row group are worked on by all cores."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.operators import split
from riskloom.plans import scoring, training


def test_requests_of_one_row_group_are_scored_in_many_tasks(spark, sf0001, scratch, monkeypatch):
    # Requests made up for this test.
    body = '{"transaction_count_1m": 2, "avg_amount_1m": 5.5, "max_amount_1m": 8, "fraud_count_1m": 0}'
    (spark.range(100_000, numPartitions=1)
     .select(F.sha2(F.col("id").cast("string"), 256).alias("request_id"),
             F.timestamp_seconds("id").alias("received_ts"), F.lit(body).alias("body"))
     .write.parquet(f"{scratch}/score_requests.parquet"))
    served = training.boosted_artifacts(spark, sf0001)
    monkeypatch.setattr(scoring, "boosted_artifacts", lambda *_: served)
    scored = scoring.score_requests_batch(spark, scratch)
    assert scored.count() == 100_000
    assert len(scored.inputFiles()) >= 4


def test_rows_of_one_task_are_split_in_many(spark):
    rows = spark.range(400_000, numPartitions=1).select("id", F.rand(1).alias("x"), (F.col("id") % 10 == 0).cast("int").alias("label"))
    parts = split.stratified_split(rows)
    assert {(r.label, r.split): r["count"] for r in parts.groupBy("label", "split").count().collect()} == {
        (0, "train"): 288_000, (0, "test"): 72_000, (1, "train"): 32_000, (1, "test"): 8_000}
    assert len(parts.inputFiles()) >= 4
