"""Laws for queries whose exact output is open: approximations, round trips, splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators import ingest as ingest_ops
from riskloom.plans import dataset, ingest


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_percentile_rank_bound(spark, request, folder):
    d = request.getfixturevalue(folder)
    out = dataset.approx_percentile_labels(spark, d)
    t = out.select("threshold").distinct().collect()
    assert len(t) == 1
    t = t[0]["threshold"]
    usable = out.where(F.col("max_amount_1m").isNotNull() & ~F.isnan("max_amount_1m"))
    n = usable.count()
    below = usable.where(F.col("max_amount_1m") < t).count() / n
    at_or_below = usable.where(F.col("max_amount_1m") <= t).count() / n
    assert below <= 0.951 and at_or_below >= 0.949
    disagree = out.where(F.col("label") != F.when(
        F.col("max_amount_1m").isNotNull() & ~F.isnan("max_amount_1m") & (F.col("max_amount_1m") >= t), 1)
        .otherwise(0))
    assert disagree.count() == 0
    assert out.count() == spark.read.parquet(f"{d}/txn_features.parquet").count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_encoded_messages_parse_back(spark, request, folder):
    d = request.getfixturevalue(folder)
    encoded = ingest.encode_transactions(spark, d)
    back = ingest_ops.parse_transactions(
        encoded.select("msg_offset", "msg_partition", F.current_timestamp().alias("broker_ts"),
                       F.col("value").alias("payload")), dedupe=False)
    original = ingest_ops.encodable(ingest.parse_transactions(spark, d))
    cols = ["msg_partition", "msg_offset", "transaction_id", "customer_id", "merchant_id", "is_fraud",
            "event_time", "malformed"]
    assert sorted(map(tuple, original.select(*cols).collect()), key=str) == \
        sorted(map(tuple, back.select(*cols).collect()), key=str)
    amounts = original.select("msg_partition", "msg_offset", F.col("amount").alias("a")).join(
        back.select("msg_partition", "msg_offset", F.col("amount").alias("b")), ["msg_partition", "msg_offset"])
    assert amounts.where(~F.equal_null(F.col("a"), F.col("b"))).count() == 0
    assert encoded.count() == original.count()


def test_split_is_complete_and_disjoint(spark, sf001):
    labelled = dataset.percentile_labels(spark, sf001)
    parts = dataset.stratified_split(spark, sf001)
    assert parts.count() == labelled.count()
    key = ["customer_id", "window_start", "max_amount_1m", "label"]
    assert labelled.select(*key).exceptAll(parts.select(*key)).count() == 0
    again = dataset.stratified_split(spark, sf001)
    assert parts.exceptAll(again).count() == 0


def test_every_message_is_good_or_dead(spark, sf001):
    from riskloom.sources import tables
    dead = ingest.dead_letters(spark, sf001)
    good_path = dead.inputFiles()[0].split("/dead/")[0] + "/good"
    good = spark.read.parquet(good_path)
    distinct = tables.messages(spark, sf001).select("msg_partition", "msg_offset").distinct().count()
    assert dead.count() + good.count() == distinct
    assert good.join(dead, ["msg_partition", "msg_offset"]).count() == 0
    assert good.where("malformed").count() == 0
