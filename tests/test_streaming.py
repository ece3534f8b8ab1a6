"""The Structured Streaming feature job on landed files, one file per broker minute.

The stream's output is compared with the batch late-row audit over the same
rows, and a run stopped at a batch boundary and resumed from its checkpoint
must store the same windows as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import time

import pytest

from riskloom.operators import ingest, lateness
from riskloom.plans import streams
from riskloom.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 3, 4, 12, 0, tzinfo=dt.timezone.utc)


def _topic_rows(minutes: int = 14, seed: int = 3):
    """Made-up topic traffic: a hot customer, late and early clocks, copies and junk payloads."""
    rnd = random.Random(seed)
    rows, offset = [], 0
    for m in range(minutes):
        for _ in range(rnd.randint(2, 7)):
            broker = T0 + dt.timedelta(minutes=m, seconds=rnd.randint(0, 59))
            lag = rnd.choice([2, 5, 20, 45, 200, 400, -90])
            event = broker - dt.timedelta(seconds=lag)
            cust = rnd.choice([4242, 4242, 4242, 7, 8, None])
            payload = json.dumps({"transaction_id": offset, "customer_id": cust, "merchant_id": 1,
                                  "amount": round(rnd.uniform(1, 300), 2),
                                  "timestamp": event.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
                                  "is_fraud": rnd.choice([0, 0, 1, 2])})
            if rnd.random() < 0.1:
                payload = rnd.choice(["", None, "{broken", '{"customer_id": "x"}'])
            rows.append((offset, rnd.randint(0, 2), broker, payload))
            offset += 1
            if rnd.random() < 0.15:
                rows.append(rows[-1])  # landed files overlap: the same message again
    return rows


def _land(spark, rows, root):
    """One Parquet file per broker minute, written in broker order."""
    by_minute = {}
    for r in rows:
        by_minute.setdefault(r[2].replace(second=0, microsecond=0), []).append(r)
    for i, minute in enumerate(sorted(by_minute)):
        spark.createDataFrame(by_minute[minute], MESSAGE_SCHEMA).coalesce(1) \
             .write.parquet(os.path.join(root, f"minute={i:05d}"))
        time.sleep(0.02)
    return len(by_minute)


def _sorted(df):
    """Rows keyed by window, with the mean rounded past float summation-order noise."""
    cols = ["customer_id", "window_start", "transaction_count_1m", "avg_amount_1m",
            "max_amount_1m", "fraud_count_1m", "window_end"]
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r)
            for r in df.select(*cols).collect()]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def landed(spark):
    import tempfile
    root = tempfile.mkdtemp(prefix="riskloom-landed-")
    rows = _topic_rows()
    batches = _land(spark, rows, os.path.join(root, "topic"))
    expected = lateness.streamed_features(
        ingest.transactions_for_features(spark.createDataFrame(rows, MESSAGE_SCHEMA)))
    return root, batches, _sorted(expected), rows


def test_stream_equals_batch_audit(spark, landed):
    root, _, expected, _ = landed
    run = os.path.join(root, "run-full")
    got = streams.run_feature_stream(spark, os.path.join(root, "topic"), f"{run}/store", f"{run}/checkpoint")
    assert _sorted(got) == expected
    assert len(expected) > 0


def test_stream_restart_from_checkpoint(spark, landed):
    root, batches, expected, _ = landed
    run = os.path.join(root, "run-restart")
    topic = os.path.join(root, "topic")
    streams.run_feature_stream(spark, topic, f"{run}/store", f"{run}/checkpoint",
                               stop_after_batches=batches // 2)
    got = streams.run_feature_stream(spark, topic, f"{run}/store", f"{run}/checkpoint")
    assert _sorted(got) == expected


def test_audit_drops_are_consistent(spark, landed):
    _, _, _, rows = landed
    txns = ingest.transactions_for_features(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    late = lateness.late_rows(txns)
    drops = lateness.late_drops(txns)
    assert late.count() == sum(r["dropped_rows"] for r in drops.collect())
    first = drops.orderBy("batch_minute").first()
    assert first["watermark"] is None and first["dropped_rows"] == 0


def test_late_data_scenario(spark):
    """Made-up micro-batches: a late row in a closed window is dropped, one behind the
    watermark in an open window is kept, and the last window is never emitted."""
    import tempfile
    day = "2024-01-01T"
    batches = [
        [(1, "00:00:10", 10, 0), (1, "00:00:59.999999", 30, 1), (1, "00:01:00", 50, 0), (2, "00:00:30", 5, 0)],
        [(2, "00:03:30", 7, 0)],
        [(2, "00:03:30", 9, 1)],
        [(1, "00:00:20", 999, 1), (1, "00:01:10", 70, 1)],
        [(3, "00:10:00", 1, 0)],
    ]
    rows, offset = [], 0
    for i, batch in enumerate(batches):
        for cust, ts, amount, flag in batch:
            payload = json.dumps({"transaction_id": offset, "customer_id": cust, "merchant_id": 1,
                                  "amount": amount, "timestamp": f"{day}{ts}Z", "is_fraud": flag})
            rows.append((offset, 0, dt.datetime(2024, 1, 1, 0, i, 30, tzinfo=dt.timezone.utc), payload))
            offset += 1
    root = tempfile.mkdtemp(prefix="riskloom-late-")
    _land(spark, rows, os.path.join(root, "topic"))
    got = streams.run_feature_stream(spark, os.path.join(root, "topic"), f"{root}/store", f"{root}/ck")
    expected = [
        (1, dt.datetime(2024, 1, 1, 0, 0), 2, 20.0, 30.0, 1, dt.datetime(2024, 1, 1, 0, 1)),
        (1, dt.datetime(2024, 1, 1, 0, 1), 2, 60.0, 70.0, 1, dt.datetime(2024, 1, 1, 0, 2)),
        (2, dt.datetime(2024, 1, 1, 0, 0), 1, 5.0, 5.0, 0, dt.datetime(2024, 1, 1, 0, 1)),
        (2, dt.datetime(2024, 1, 1, 0, 3), 2, 8.0, 9.0, 1, dt.datetime(2024, 1, 1, 0, 4)),
    ]
    assert _sorted(got) == sorted(expected, key=str)
    txns = ingest.transactions_for_features(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert _sorted(lateness.streamed_features(txns)) == sorted(expected, key=str)
    late = lateness.late_rows(txns).collect()
    assert [(r["customer_id"], r["event_time"].second) for r in late] == [(1, 20)]
