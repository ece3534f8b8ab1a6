"""Topic ingestion jobs: parse, route dead letters, store raw transactions, re-encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ingest
from ..session import fresh_path
from ..sources import tables
from ..sources.sinks import publish_messages, write_table


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed message parsed with the fixed six-field schema, with event time."""
    return ingest.parse_transactions(tables.messages(spark, data_dir))


def dead_letters(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Route messages: dead letters to ``<output>/dead``, good parsed messages to ``<output>/good``.

    The good table is the feature job's input; the dead-letter table is returned.
    """
    path = output or fresh_path(spark, "dead_letters")
    routed = ingest.route_messages(tables.messages(spark, data_dir)).persist()
    try:
        good, dead = ingest.split_routed(routed)
        write_table(good, f"{path}/good", mode="append")
        return write_table(dead, f"{path}/dead", mode="append")
    finally:
        routed.unpersist()


def raw_transactions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Append every JSON-object message, with the ten-field schema, to a date-partitioned table."""
    raw = ingest.raw_transactions(tables.messages(spark, data_dir))
    path = output or fresh_path(spark, "raw_transactions")
    return write_table(raw, path, partition_by=["event_date"], mode="append")


def parse_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker day: messages received, empty, malformed, and missing time, customer or amount."""
    return ingest.parse_error_summary(ingest.parse_with_empty_flag(tables.messages(spark, data_dir)))


def encode_transactions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Re-encode well-formed transactions as JSON topic messages and publish them.

    The keyed messages are written once; the message values are then published
    from that table as text lines under ``<output>/published`` (pass the result
    to :func:`riskloom.sources.sinks.publish_messages` with ``fmt="kafka"`` to
    send them to a topic instead).
    """
    parsed = ingest.parse_transactions(tables.messages(spark, data_dir))
    encoded = ingest.encode_transactions(ingest.encodable(parsed))
    path = output or fresh_path(spark, "encoded_transactions")
    written = write_table(encoded, f"{path}/messages", mode="append")
    publish_messages(written, f"{path}/published")
    return written


# DuckDB SQL over the same tables stating what each query returns; the tests compare with it.

# Distinct messages parsed with the fixed six-field schema: a field of the wrong
# JSON type is null and marks the row malformed; a payload that is not a JSON
# object gives null fields (malformed unless empty).
PARSED_MESSAGES_SQL = r"""
WITH msg AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, broker_ts, payload
  FROM txn_messages
), obj AS (
  SELECT *, (payload IS NULL OR payload = '') AS empty,
         CASE WHEN payload IS NULL OR payload = '' THEN NULL
              WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS o
  FROM msg
), typed AS (
  SELECT *,
    json_type(o, '$.transaction_id') AS t_tid, json_type(o, '$.customer_id') AS t_cid,
    json_type(o, '$.merchant_id') AS t_mid, json_type(o, '$.amount') AS t_amt,
    json_type(o, '$.timestamp') AS t_ts, json_type(o, '$.is_fraud') AS t_fr
  FROM obj
), vals AS (
  SELECT *,
    CASE WHEN t_tid IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, '$.transaction_id') AS BIGINT) END AS transaction_id,
    CASE WHEN t_cid IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, '$.customer_id') AS INTEGER) END AS customer_id,
    CASE WHEN t_mid IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, '$.merchant_id') AS INTEGER) END AS merchant_id,
    CASE WHEN t_amt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(o, '$.amount') AS DOUBLE)
         WHEN t_amt = 'VARCHAR' AND json_extract_string(o, '$.amount') IN ('NaN', 'Infinity', '+Infinity', '-Infinity', '+INF', '-INF')
           THEN TRY_CAST(replace(replace(json_extract_string(o, '$.amount'), 'INF', 'Infinity'), '+', '') AS DOUBLE) END AS amount,
    CASE WHEN t_ts = 'VARCHAR' THEN json_extract_string(o, '$.timestamp')
         WHEN t_ts IS NULL OR t_ts = 'NULL' THEN NULL
         ELSE CAST(json_extract(o, '$.timestamp') AS VARCHAR) END AS "timestamp",
    CASE WHEN t_fr IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, '$.is_fraud') AS INTEGER) END AS is_fraud
  FROM typed
)
SELECT msg_partition, msg_offset, broker_ts, transaction_id, customer_id, merchant_id, amount, "timestamp", is_fraud,
  CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?')
       THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) END AS event_time,
  (NOT empty) AND (o IS NULL
     OR (t_tid IS NOT NULL AND t_tid <> 'NULL' AND transaction_id IS NULL)
     OR (t_cid IS NOT NULL AND t_cid <> 'NULL' AND customer_id IS NULL)
     OR (t_mid IS NOT NULL AND t_mid <> 'NULL' AND merchant_id IS NULL)
     OR (t_amt IS NOT NULL AND t_amt <> 'NULL' AND amount IS NULL)
     OR (t_fr IS NOT NULL AND t_fr <> 'NULL' AND is_fraud IS NULL)) AS malformed,
  empty, payload
FROM vals
"""

PARSE_TRANSACTIONS_SQL = f"""
SELECT msg_partition, msg_offset, broker_ts, transaction_id, customer_id, merchant_id, amount,
       "timestamp", is_fraud, event_time, malformed
FROM ({PARSED_MESSAGES_SQL}) p
"""

DEAD_LETTERS_SQL = f"""
SELECT msg_partition, msg_offset, broker_ts, payload,
       CASE WHEN empty THEN 'empty' ELSE 'malformed' END AS reason
FROM ({PARSED_MESSAGES_SQL}) p
WHERE empty OR malformed
"""

PARSE_ERROR_SUMMARY_SQL = f"""
SELECT CAST(broker_ts AS DATE) AS broker_date,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE empty) AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE malformed) AS BIGINT) AS malformed,
       CAST(count(*) FILTER (WHERE event_time IS NULL) AS BIGINT) AS null_event_time,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer,
       CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_amount
FROM ({PARSED_MESSAGES_SQL}) p
GROUP BY 1
"""

# The wider ten-field schema: text fields keep JSON strings as they are and
# render any other JSON value as its JSON text; number fields follow the
# six-field rules.  Only payloads that are JSON objects give a row.
_WIDE_TEXT = ["transaction_id", "currency", "card_last_4", "country", "device_type", "timestamp"]
_WIDE_INT = ["customer_id", "merchant_id", "is_fraud"]


def _text_field(f: str) -> str:
    return (f"CASE WHEN json_type(o, '$.{f}') = 'VARCHAR' THEN json_extract_string(o, '$.{f}') "
            f"WHEN json_type(o, '$.{f}') IS NULL OR json_type(o, '$.{f}') = 'NULL' THEN NULL "
            f"ELSE CAST(json_extract(o, '$.{f}') AS VARCHAR) END AS \"{f}\"")


def _int_field(f: str) -> str:
    return (f"CASE WHEN json_type(o, '$.{f}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(o, '$.{f}') AS INTEGER) END AS {f}")


RAW_TRANSACTIONS_SQL = rf"""
WITH msg AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, payload FROM txn_messages
), obj AS (
  SELECT msg_partition, msg_offset,
         CASE WHEN payload IS NULL OR payload = '' THEN NULL
              WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS o
  FROM msg
), vals AS (
  SELECT msg_partition, msg_offset, {', '.join(_text_field(f) for f in _WIDE_TEXT)},
         {', '.join(_int_field(f) for f in _WIDE_INT)},
         CASE WHEN json_type(o, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(o, '$.amount') AS DOUBLE)
              WHEN json_type(o, '$.amount') = 'VARCHAR' AND json_extract_string(o, '$.amount') IN ('NaN', 'Infinity', '-Infinity')
                THEN TRY_CAST(json_extract_string(o, '$.amount') AS DOUBLE) END AS amount
  FROM obj WHERE o IS NOT NULL
), timed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?(Z|[+-]\d{{2}}(:?\d{{2}})?)?')
                 THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) END AS event_time
  FROM vals
)
SELECT msg_partition, msg_offset, transaction_id, customer_id, merchant_id, amount, currency, card_last_4,
       is_fraud, country, device_type, event_time, CAST(event_time AS DATE) AS event_date
FROM timed
"""
