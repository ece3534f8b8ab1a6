"""As-of join against a nested loop, and the comparison of sent with computed features."""

from __future__ import annotations

import datetime as dt
import random

from compare import assert_same
from riskloom.operators.asof import latest_before
from riskloom.plans import scoring

T0 = dt.datetime(2024, 3, 4, 12, 0)


def test_latest_before_equals_a_nested_loop(spark):
    draw = random.Random(4)
    customer = lambda: draw.choice([4242, 4242, 4242, 7, 8, None])
    asked = [(i, customer(), T0 + dt.timedelta(seconds=draw.choice([0, 60, draw.randint(-600, 90000)]))) for i in range(400)]
    asked += asked[:5]
    known = {(customer(), T0 + dt.timedelta(minutes=draw.randint(0, 1200))) for _ in range(150)}
    known = [(c, at, draw.choice([None, draw.random()])) for c, at in known]
    left = spark.createDataFrame(asked, "id int, customer int, at timestamp").repartition(4)
    right = spark.createDataFrame(known, "customer int, at timestamp, value double")
    got = latest_before(left, right, "customer", "at", "at", prefix="known_")
    assert got.columns == ["id", "customer", "at", "known_at", "known_value"]
    expected = []
    for i, c, at in asked:
        found = max(((t, v) for k, t, v in known if c is not None and k == c and t <= at), key=lambda row: row[0], default=(None, None))
        expected.append((i, c, at, *found))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_serving_skew(spark, sf0001, odd):
    for data in (sf0001, odd):
        assert_same(scoring.serving_skew(spark, data), scoring.SERVING_SKEW_SQL, data)
