"""Payloads and bodies that are not exactly one well-typed JSON object."""

from __future__ import annotations

import math

import pytest

from riskloom.operators import ingest, validation
from riskloom.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA

# Deliberately broken payloads, made up for the test: what is an object, and what is well typed.
PAYLOADS = [
    ('{"transaction_id": 1, "customer_id": 5, "amount": 2.5}', True, True),
    ('{"customer_id": 5, "amount": NaN}', True, True),
    ('{"customer_id": 5, "amount": "NaN"}', True, False),
    ('{"customer_id": 5, "amount": "Infinity"}', True, False),
    ('{"customer_id": 5} and more', False, False),
    ('{"customer_id": 5}}', False, False),
    ('{"customer_id": 5}, {"customer_id": 6}', False, False),
    ("{'customer_id': 5}", False, False),
    ('[{"customer_id": 5}]', False, False),
    ("null", False, False),
    ('{"customer_id": "5"}', True, False),
    (' {"customer_id": 5} ', True, True),
    ("{}", True, True),
]


@pytest.fixture(scope="module")
def messages(spark):
    return spark.createDataFrame([(i, 0, None, p) for i, (p, _, _) in enumerate(PAYLOADS)], MESSAGE_SCHEMA)


def test_broken_payloads(messages):
    parsed = {r.msg_offset: r for r in ingest.parse_transactions(messages).collect()}
    dead = {r.msg_offset: r for r in ingest.dead_letters(messages).collect()}
    raw = {r.msg_offset for r in ingest.raw_transactions(messages).collect()}
    for i, (payload, is_object, is_typed) in enumerate(PAYLOADS):
        assert parsed[i].malformed is not is_typed, payload
        assert (i in dead) is not is_typed and (i in raw) is is_object, payload
        assert is_typed or (dead[i].payload, dead[i].reason) == (payload, "malformed")
        assert is_object or parsed[i].customer_id is None
    assert math.isnan(parsed[1].amount) and parsed[2].amount is None and parsed[2].customer_id == 5


@pytest.mark.parametrize("job", [ingest.parse_transactions, ingest.dead_letters, ingest.raw_transactions,
                                 ingest.transactions_for_features, ingest.parse_with_empty_flag])
def test_each_payload_is_parsed_once(messages, job):
    plan = job(messages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


def test_bodies(spark):
    body = '{"transaction_count_1m": %s, "avg_amount_1m": 1, "max_amount_1m": 2, "fraud_count_1m": 0}'
    counts = {"9007199254740993": 9007199254740993, '"9007199254740993"': 9007199254740993, "3.0": 3, "3e2": 300,
              '" 7 "': 7, "30.00": 30, "100": 100}
    rows = [(n, None, body % n) for n in counts] + [("tail", None, body % 1 + " x"), ("quotes", None, (body % 1).replace('"', "'"))]
    checked = {r.request_id: r for r in validation.validate_requests(spark.createDataFrame(rows, REQUEST_SCHEMA)).collect()}
    assert {n: checked[n].transaction_count_1m for n in counts} == counts
    assert checked["tail"].errors == checked["quotes"].errors == ["body"]
