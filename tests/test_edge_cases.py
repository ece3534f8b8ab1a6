"""Operators on small rows built here, with known answers and odd inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from riskloom.operators import (evaluation, features, ingest, labels, monitoring, outcomes,
                                preprocessing, ranking, split, validation)
from riskloom.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _messages(spark, payloads):
    rows = [(i, 0, T0 + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _txn(cust, ts, amount, flag, tid=1):
    return json.dumps({"transaction_id": tid, "customer_id": cust, "merchant_id": 7, "amount": amount,
                       "timestamp": ts, "is_fraud": flag})


# --- parsing ---------------------------------------------------------------------

def test_parse_marks_wrong_types_and_keeps_other_fields(spark):
    # Payloads made up for the test, several deliberately broken.
    payloads = [
        _txn(1, "2024-01-01T00:00:10Z", 10.0, 0),
        '{"transaction_id": 1, "customer_id": "7", "amount": 5.5, "timestamp": "2024-01-01T00:00:10Z"}',
        '{"customer_id": 3000000000, "amount": 1.0}',
        '{"customer_id": 1.0, "is_fraud": true}',
        '[{"customer_id": 5}]',
        '{"customer_id": 5',
        "plain text",
        "",
        None,
        '{"customer_id": 5, "amount": NaN, "extra": {"x": [1, 2]}}',
        '{"Customer_ID": 5}',
    ]
    rows = ingest.parse_transactions(_messages(spark, payloads)).orderBy("msg_offset").collect()
    got = [(r["customer_id"], r["amount"], r["malformed"]) for r in rows]
    assert got[0] == (1, 10.0, False)
    assert got[1][0] is None and got[1][1] == 5.5 and got[1][2] is True
    assert got[2] == (None, 1.0, True)
    assert got[3] == (None, None, True)
    assert got[4] == (None, None, True)
    assert got[5] == (None, None, True)
    assert got[6] == (None, None, True)
    assert got[7] == (None, None, False)
    assert got[8] == (None, None, False)
    assert got[9][0] == 5 and got[9][1] != got[9][1] and got[9][2] is False
    assert got[10] == (None, None, False)


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01T02:00:05+02:00", dt.datetime(2024, 1, 1, 0, 0, 5)),
    ("2024-01-01 00:00:05", dt.datetime(2024, 1, 1, 0, 0, 5)),
    ("2024-01-01T00:00:05.123Z", dt.datetime(2024, 1, 1, 0, 0, 5, 123000)),
    ("2024-01-01T00:00:05Z", dt.datetime(2024, 1, 1, 0, 0, 5)),
    ("junk", None),
    ("yesterday", None),
    ("1704067205", None),
    ("2024-01-01", None),
    ("2024-02-30T00:00:00Z", None),
    ("", None),
])
def test_event_time_rules(spark, text, expected):
    row = ingest.parse_transactions(_messages(spark, [_txn(1, text, 1.0, 0)])).first()
    assert row["event_time"] == expected


def test_dead_letters_reasons_and_dedupe(spark):
    # Made-up payloads; the last two are deliberately corrupted.
    payloads = [_txn(1, "2024-01-01T00:00:10Z", 1.0, 0), "", None, "{broken", '{"customer_id": "x"}']
    msgs = _messages(spark, payloads)
    doubled = msgs.unionByName(msgs)  # landed files overlap: every message twice
    dead = {r["msg_offset"]: r["reason"] for r in ingest.dead_letters(doubled).collect()}
    assert dead == {1: "empty", 2: "empty", 3: "malformed", 4: "malformed"}
    good, routed = ingest.route_dead_letters(doubled)
    assert good.count() == 1 and routed.count() == 4


def test_encode_round_trip(spark):
    payloads = [_txn(1, "2024-01-01T00:00:10.5Z", 12.5, 1, tid=11),
                json.dumps({"transaction_id": 12, "customer_id": 2, "amount": None,
                            "timestamp": "2024-01-01 00:00:10", "is_fraud": None}),
                '{"transaction_id": 13, "customer_id": 3, "amount": NaN, "timestamp": "2024-01-01T03:00:00+03:00"}']
    parsed = ingest.parse_transactions(_messages(spark, payloads))
    encoded = ingest.encode_transactions(ingest.encodable(parsed))
    back = ingest.parse_transactions(
        encoded.select("msg_offset", "msg_partition", F.lit(T0).alias("broker_ts"),
                       F.col("value").alias("payload")))
    cols = ["msg_offset", "transaction_id", "customer_id", "merchant_id", "is_fraud", "event_time", "malformed"]
    a = sorted(tuple(r) for r in parsed.select(*cols).collect())
    b = sorted(tuple(r) for r in back.select(*cols).collect())
    assert a == b
    amounts = {r["msg_offset"]: r["amount"] for r in back.collect()}
    assert amounts[0] == 12.5 and amounts[1] is None and amounts[2] != amounts[2]
    assert '"timestamp":"2024-01-01T00:00:10.500000Z"' in encoded.orderBy("msg_offset").first()["value"]


def test_raw_transactions_keeps_text_and_objects_only(spark):
    # Made-up payloads, including a wrongly typed field and a non-object.
    payloads = [
        json.dumps({"transaction_id": "a1b2", "customer_id": 4, "amount": 3.0, "currency": "EUR",
                    "timestamp": "2024-01-02T00:00:00Z", "card_last_4": 1234, "country": " de ",
                    "device_type": "ios", "merchant_name": "Café"}),
        '{"customer_id": "7"}',
        "[1, 2]",
        "",
    ]
    rows = ingest.raw_transactions(_messages(spark, payloads)).orderBy("msg_offset").collect()
    assert [r["msg_offset"] for r in rows] == [0, 1]
    assert rows[0]["transaction_id"] == "a1b2" and rows[0]["card_last_4"] == "1234"
    assert rows[0]["country"] == " de " and rows[0]["event_date"] == dt.date(2024, 1, 2)
    assert rows[1]["customer_id"] is None


# --- window features -------------------------------------------------------------------

def test_window_features_rules(spark):
    # Made-up transactions, one with junk time text.
    payloads = [
        _txn(1, "2024-01-01T00:00:10Z", 10.0, 0),
        _txn(1, "2024-01-01T00:00:59.999999Z", 30.0, 1),
        _txn(1, "2024-01-01T00:01:00Z", 50.0, 2),
        json.dumps({"customer_id": 1, "amount": None, "timestamp": "2024-01-01T00:01:30Z", "is_fraud": None}),
        json.dumps({"customer_id": None, "amount": 5.0, "timestamp": "2024-01-01T00:00:30Z", "is_fraud": 1}),
        _txn(2, "junk", 99.0, 1),
    ]
    txns = ingest.transactions_for_features(_messages(spark, payloads))
    rows = {(r["customer_id"], r["window_start"].minute): r for r in features.features_1m(txns).collect()}
    assert set(rows) == {(1, 0), (1, 1), (None, 0)}
    w0 = rows[(1, 0)]
    assert (w0["transaction_count_1m"], w0["avg_amount_1m"], w0["max_amount_1m"], w0["fraud_count_1m"]) == (2, 20.0, 30.0, 1)
    w1 = rows[(1, 1)]
    assert (w1["transaction_count_1m"], w1["avg_amount_1m"], w1["max_amount_1m"], w1["fraud_count_1m"]) == (2, 50.0, 50.0, 0)
    std = features.window_features(txns, with_stddev=True).where("customer_id = 1").orderBy("window_start").collect()
    assert std[0]["amount_std"] == pytest.approx(14.142135623730951)
    assert std[1]["amount_std"] is None


# --- labels, split and weights -------------------------------------------------------------

@pytest.mark.parametrize("values,threshold,positives", [
    ([float(x) for x in range(10, 201, 10)], 190.5, 1),
    ([1.0] * 18 + [50.0] * 3, 50.0, 3),
    ([7.0] * 5, 7.0, 5),
    ([10.0, 20.0, None], 19.5, 1),
    ([10.0, 20.0, float("nan")], 19.5, 1),
])
def test_percentile_label(spark, values, threshold, positives):
    df = spark.createDataFrame([(v,) for v in values], "max_amount_1m double")
    t = labels.exact_threshold(df)
    assert t == pytest.approx(threshold)
    assert labels.percentile_labels(df, t).where("label = 1").count() == positives


def test_percentile_label_needs_values(spark):
    df = spark.createDataFrame([(None,)], "max_amount_1m double")
    with pytest.raises(labels.EmptyTrainingSetError):
        labels.exact_threshold(df)


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(3, 1.5, 3000), np.full(500, 42.0), -rng.random(200), [0.0] * 10])
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(values)], "v double, g int")
    qs = [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]
    got = {(r["g"], r["quantile"]): r["value"] for r in ranking.exact_quantiles(df, "v", qs, ["g"]).collect()}
    for g in range(3):
        sub = values[np.arange(len(values)) % 3 == g]
        for q in qs:
            assert got[(g, q)] == pytest.approx(float(np.quantile(sub, q)), rel=1e-12)


def test_stratified_split_counts_and_weights(spark):
    rows = [(i, 0) for i in range(18)] + [(100 + i, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "id int, label int")
    parts = split.stratified_split(df, seed=42)
    counts = {(r["label"], r["split"]): r["count"] for r in parts.groupBy("label", "split").count().collect()}
    assert counts == {(0, "train"): 14, (1, "train"): 2, (0, "test"): 4, (1, "test"): 1}
    again = split.stratified_split(df, seed=42)
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, again.collect()))
    w = {r["label"]: r["weight"] for r in split.class_weights(parts.where("split = 'train'")).collect()}
    assert w[0] == pytest.approx(4 / 7) and w[1] == pytest.approx(4.0)


def test_split_keeps_repeated_rows_apart(spark):
    rows = [(1, 0)] * 40 + [(2, 1)] * 10
    parts = split.stratified_split(spark.createDataFrame(rows, "id int, label int"))
    counts = {(r["label"], r["split"]): r["count"] for r in parts.groupBy("label", "split").count().collect()}
    assert counts == {(0, "train"): 32, (0, "test"): 8, (1, "train"): 8, (1, "test"): 2}


def test_split_rejects_single_row_class(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "id int, label int")
    with pytest.raises(split.SplitError):
        split.stratified_split(df)


# --- evaluation -----------------------------------------------------------------------------

SCORES = [(0, 0.1), (0, 0.2), (0, 0.4), (1, 0.4), (0, 0.5), (1, 0.5), (0, 0.7), (1, 0.9)]


def test_auc_with_ties(spark):
    df = spark.createDataFrame(SCORES, "label int, score double")
    row = ranking.exact_auc(df, "label", "score").first()
    assert row["auc"] == pytest.approx(11 / 15)
    assert (row["positives"], row["negatives"]) == (3, 5)
    assert ranking.approx_auc(df, "label", "score").first()["auc"] == pytest.approx(11 / 15)


def test_auc_needs_both_classes(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    row = ranking.exact_auc(df, "label", "score").first()
    assert row["auc"] is None and row["positives"] == 2 and row["negatives"] == 0


def test_classification_report_example(spark):
    df = spark.createDataFrame(SCORES, "label int, score double").withColumn(
        "prediction", evaluation.decide(F.col("score")))
    rep = {r["entry"]: r for r in evaluation.classification_report(df).collect()}
    assert rep["0"]["precision"] == pytest.approx(0.75) and rep["0"]["recall"] == pytest.approx(0.6)
    assert rep["1"]["precision"] == pytest.approx(0.5) and rep["1"]["recall"] == pytest.approx(2 / 3)
    assert rep["accuracy"]["f1"] == pytest.approx(0.625) and rep["accuracy"]["support"] == 8
    assert rep["macro avg"]["f1"] == pytest.approx(0.619048, abs=1e-6)
    assert rep["weighted avg"]["precision"] == pytest.approx(0.65625)
    cm = {(r["label"], r["prediction"]): r["rows"] for r in evaluation.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 3, (0, 1): 2, (1, 0): 1, (1, 1): 2}


# --- requests ---------------------------------------------------------------------------------

# Request bodies made up for the test.
@pytest.mark.parametrize("body,errors", [
    ({"transaction_count_1m": 0, "avg_amount_1m": 0, "max_amount_1m": 0.01, "fraud_count_1m": 0}, []),
    ({"transaction_count_1m": 1, "avg_amount_1m": 5, "max_amount_1m": 0, "fraud_count_1m": 0}, ["max_amount_1m"]),
    ({"transaction_count_1m": -1, "avg_amount_1m": 5, "max_amount_1m": 5, "fraud_count_1m": 0}, ["transaction_count_1m"]),
    ({"transaction_count_1m": 1, "avg_amount_1m": None, "max_amount_1m": 5, "fraud_count_1m": 0}, ["avg_amount_1m"]),
    ({"transaction_count_1m": 3.5, "avg_amount_1m": 5, "max_amount_1m": 5, "fraud_count_1m": 0}, ["transaction_count_1m"]),
    ({"transaction_count_1m": "3", "avg_amount_1m": "2.5", "max_amount_1m": 5, "fraud_count_1m": "3.0"}, []),
    ({"transaction_count_1m": 1, "avg_amount_1m": 90, "max_amount_1m": 5, "fraud_count_1m": 4, "country": " de "}, []),
    ({"transaction_count_1m": "", "avg_amount_1m": "two", "max_amount_1m": True, "fraud_count_1m": 0},
     ["transaction_count_1m", "avg_amount_1m", "max_amount_1m"]),
    ({"avg_amount_1m": 1, "max_amount_1m": 1, "fraud_count_1m": 0, "client": {"v": 1}}, ["transaction_count_1m"]),
])
def test_validation_rules(spark, body, errors):
    df = spark.createDataFrame([("r1", T0, json.dumps(body))], REQUEST_SCHEMA)
    row = validation.validate_requests(df).first()
    assert row["errors"] == errors and row["valid"] == (errors == [])
    if not errors:
        assert row["transaction_count_1m"] is not None


# Deliberately broken request bodies, made up for the test.
@pytest.mark.parametrize("raw,errors", [
    ('{"transaction_count_1m": 1, "avg_amount_1m": 1, "max_amount_1m": NaN, "fraud_count_1m": 0}', ["max_amount_1m"]),
    ('{"transaction_count_1m": 1, "avg_amount_1m": 1, "max_amount_1m": Infinity, "fraud_count_1m": 0}', []),
    ('{"transaction_count_1m": 1, "avg_amount_1m"', ["body"]),
    ("", ["body"]),
    (None, ["body"]),
    ("[1]", ["body"]),
])
def test_validation_of_broken_bodies(spark, raw, errors):
    df = spark.createDataFrame([("r1", T0, raw)], REQUEST_SCHEMA)
    assert validation.validate_requests(df).first()["errors"] == errors


# --- drift and latency ---------------------------------------------------------------------------

def _log(spark, values):
    rows = [(i, T0 + dt.timedelta(seconds=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id long, ts timestamp, avg_amount_1m double")


@pytest.mark.parametrize("base,recent,score", [(100, 120, 0.2), (100, 80, 0.2), (100, 350, 1.0), (0, 50, 0.0)])
def test_drift_rule(spark, base, recent, score):
    log = _log(spark, [base] * 1000 + [recent] * 500)
    row = monitoring.drift_score(monitoring.drift_samples(log)).first()
    assert row["drift_score"] == pytest.approx(score)


def test_drift_overlapping_samples_and_empty_log(spark):
    log = _log(spark, [100] * 1000 + [200] * 200)
    row = monitoring.drift_score(monitoring.drift_samples(log)).first()
    assert (row["baseline_mean"], row["recent_mean"]) == (pytest.approx(100.0), pytest.approx(140.0))
    assert row["drift_score"] == pytest.approx(0.4)
    empty = monitoring.drift_score(monitoring.drift_samples(_log(spark, []))).first()
    assert empty["drift_score"] == 0.0 and empty["baseline_rows"] == 0


def test_latency_histogram_and_quantiles(spark):
    secs = [0.005, 0.01, 0.02, 0.03, 0.04, 0.05, 0.2, 2.0]
    log = spark.createDataFrame([(s * 1000.0,) for s in secs] + [(None,)], "latency_ms double")
    hist = monitoring.latency_histogram(log)
    counts = [r["bucket_count"] for r in hist.orderBy("le").collect()]
    assert counts == [2, 3, 6, 6, 7, 7, 8]
    assert hist.first()["sum_seconds"] == pytest.approx(2.355)
    q = {r["quantile"]: r["seconds"] for r in monitoring.latency_quantiles(hist).collect()}
    assert q[0.5] == pytest.approx(0.0333333, abs=1e-6) and q[0.95] == pytest.approx(1.0)


# --- reports -------------------------------------------------------------------------------------

def test_latest_report_decides_and_windows_match(spark):
    # Made-up fraud reports: a reversal, an exact copy and one without transaction id.
    reports = spark.createDataFrame([
        (1, 500, 9, T0 + dt.timedelta(seconds=30), T0 + dt.timedelta(days=2), 1, "chargeback"),
        (2, 500, 9, T0 + dt.timedelta(seconds=30), T0 + dt.timedelta(days=3), 0, " Manual_Review"),
        (2, 500, 9, T0 + dt.timedelta(seconds=30), T0 + dt.timedelta(days=3), 0, " Manual_Review"),
        (3, None, 9, T0 + dt.timedelta(seconds=70), T0 + dt.timedelta(days=3), 1, "issuer_alert"),
        (4, 501, 8, T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(days=1), 1, "customer_call"),
    ], "report_id long, transaction_id long, customer_id int, txn_ts timestamp, reported_ts timestamp, "
       "is_fraud int, channel string")
    feats = spark.createDataFrame([
        (9, T0, T0 + dt.timedelta(minutes=1)),
        (9, T0, T0 + dt.timedelta(minutes=1)),
        (9, T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(minutes=2)),
        (None, T0, T0 + dt.timedelta(minutes=1)),
        (8, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=6)),
    ], "customer_id int, window_start timestamp, window_end timestamp")
    out = sorted((r["customer_id"] or -1, r["window_start"].minute, r["reports"], r["label"])
                 for r in outcomes.window_labels(feats, reports).collect())
    assert out == [(-1, 0, 0, 0), (8, 5, 0, 0), (9, 0, 1, 0), (9, 0, 1, 0), (9, 1, 1, 1)]


def test_category_index_order(spark):
    df = spark.createDataFrame([("EUR",), ("usd",), ("EUR",), ("USD",), (None,), ("usd",)], "currency string")
    rows = {r["category"]: r["index"] for r in preprocessing.category_index(df, ["currency"]).collect()}
    assert rows == {"EUR": 0, "usd": 1, "USD": 2}


def test_category_index_applied_to_rows(spark):
    from pyspark.ml.feature import OneHotEncoder
    df = spark.createDataFrame([("EUR",), ("usd",), ("EUR",), (None,)], "currency string")
    index = preprocessing.category_index(df, ["currency"])
    out = preprocessing.apply_category_index(df, index, ["currency"])
    got = sorted((r["currency"] or "", r["currency_index"] if r["currency_index"] is not None else -1)
                 for r in out.collect())
    assert got == [("", -1), ("EUR", 0), ("EUR", 0), ("usd", 1)]
    enc = OneHotEncoder(inputCols=["currency_index"], outputCols=["currency_vec"], dropLast=False)
    vecs = enc.fit(out.where("currency_index IS NOT NULL")).transform(out.where("currency_index IS NOT NULL"))
    assert {len(r["currency_vec"]) for r in vecs.collect()} == {2}
    assert preprocessing.category_sizes(index).first()["categories"] == 2


def test_category_index_matches_brute_force(spark):
    import random
    from collections import Counter
    rnd = random.Random(11)
    # Made-up category values: short codes, unicode, long texts and shared prefixes.
    pool = ["EUR", "usd", "USD", " eur", "Ünïcode", "日本", "abc", "abd", "ab", "a", "",
            "x" * 300, "x" * 299 + "y"] + [f"junk-{i}" for i in range(60)]
    values = [rnd.choice(pool) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "device_type string")
    got = {r["category"]: (r["rows"], r["index"]) for r in
           preprocessing.category_index(df, ["device_type"]).collect()}
    counts = Counter(values)
    order = sorted(counts, key=lambda c: (-counts[c], c))
    assert got == {c: (counts[c], i) for i, c in enumerate(order)}


def test_split_with_a_hot_group_of_copies(spark):
    # Made-up rows: one row copied 600 times among 1,000 distinct ones, two classes.
    rows = [(7, 0, 1.5)] * 600 + [(i, i % 5 == 0 and 1 or 0, float(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, label int, v double")
    counts = {}
    results = []
    for parts in (3, 11):
        out = split.stratified_split(df.repartition(parts), seed=42)
        got = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
        counts[parts] = got
        results.append(sorted(tuple(r) for r in out.collect()))
    n0, n1 = 600 + 800, 200
    q = split.train_quotas({0: n0, 1: n1})
    assert counts[3] == {(0, "train"): q[0], (0, "test"): n0 - q[0], (1, "train"): q[1], (1, "test"): n1 - q[1]}
    assert results[0] == results[1]


def test_results_do_not_depend_on_the_session_time_zone(spark):
    # Made-up transactions, one without and one with a UTC offset.
    payloads = [_txn(1, "2024-01-01 23:30:00", 1.0, 0), _txn(2, "2024-01-01T23:30:00+02:00", 2.0, 1)]
    msgs = _messages(spark, payloads)

    def run():
        parsed = ingest.parse_transactions(msgs)
        raw = ingest.raw_transactions(msgs)
        enc = ingest.encode_transactions(ingest.encodable(parsed))
        summary = ingest.parse_error_summary(ingest.parse_with_empty_flag(msgs))
        return (sorted(str(r["event_date"]) for r in raw.collect()),
                sorted(r["value"] for r in enc.collect()),
                sorted(str(r["broker_date"]) for r in summary.collect()))

    def micros():
        return sorted(r[0] for r in ingest.parse_transactions(msgs).select(F.unix_micros("event_time")).collect())

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        base_micros, base = micros(), run()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert micros() == base_micros
        assert run() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert base[0] == ["2024-01-01", "2024-01-01"]
    assert any('"timestamp":"2024-01-01T23:30:00.000000Z"' in v for v in base[1])


@pytest.mark.parametrize("counts,train", [
    ({0: 18, 1: 3}, {0: 14, 1: 2}),
    ({0: 30, 1: 5}, {0: 24, 1: 4}),
    ({0: 50, 1: 50}, {0: 40, 1: 40}),
])
def test_train_quotas_exact(counts, train):
    assert split.train_quotas(counts) == train


def test_one_off_categories_with_a_shared_prefix_are_spread(spark):
    df = spark.range(20000).select(F.format_string("customer-%07d", "id").alias("device_type"))
    index = preprocessing.category_index(df, ["device_type"])
    assert index.where(F.col("index") != F.substring("category", 10, 7).cast("int")).count() == 0
    assert index.count() == index.select("index").distinct().count() == 20000


def test_weighted_auc_equals_repeated_rows(spark):
    rows = [(1, 0.9, 2), (0, 0.9, 1), (0, 0.2, 3), (1, 0.1, 1)]
    repeated = spark.createDataFrame([(y, s) for y, s, n in rows for _ in range(n)], "y int, s double")
    weighted = ranking.exact_auc(spark.createDataFrame(rows, "y int, s double, n int"), "y", "s", weight_col="n")
    assert weighted.first() == ranking.exact_auc(repeated, "y", "s").first()
