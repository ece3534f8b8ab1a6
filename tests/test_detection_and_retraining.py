"""Live detection and retraining, with models of a few rounds on small copies of the tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from riskloom.plans import retraining
from riskloom.sources import  tables
from riskloom.streaming import detection


def auc_of_pairs(scored):
    """The share of (positive, negative) pairs in the right order; ties count half."""
    high, low = [p for p, y in scored if y == 1], [p for p, y in scored if y == 0]
    return sum((a > b) + (a == b) / 2 for a in high for b in low) / (len(high) * len(low))


def test_window_rules(spark):
    nan = float("nan")
    rows = [(1, 5.0, 9.0, 0), (1, None, None, 0), (1, nan, nan, 0), (1, -5.0, -5.0, 0), (1, 0.0, 0.0, 0), (1, float("inf"), float("inf"), 0)]
    found = detection.check_windows(spark.createDataFrame(rows, "transaction_count_1m bigint, avg_amount_1m double, "
                                                                "max_amount_1m double, fraud_count_1m bigint"))
    both = ["avg_amount_1m", "max_amount_1m"]
    assert [r.errors for r in found.collect()] == [[], both, both, both, ["max_amount_1m"], []]
