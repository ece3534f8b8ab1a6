"""Feature jobs over the whole message topic read as a table.

The topic is parsed, deduplicated by message key and bucketed into
epoch-aligned event-time windows per customer.  No watermark applies: every
row with an event time counts, however late it landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import features, ingest as ingest_ops
from ..sources import tables
from . import ingest


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct topic messages parsed to customer, amount, flag and event time."""
    return ingest_ops.transactions_for_features(tables.messages(spark, data_dir))


def features_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and one-minute window: count, mean and max amount, flagged-fraud count."""
    return features.features_1m(transactions(spark, data_dir))


def features_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same features over one-day UTC windows, the coarse view of customer activity."""
    return features.window_features(transactions(spark, data_dir), duration="1 day", suffix="")


def features_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute features plus the sample standard deviation of the amounts."""
    return features.window_features(transactions(spark, data_dir), with_stddev=True)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, at each active minute: 5-minute and 1-hour rolling counts, mean, max, fraud."""
    return features.rolling_features(transactions(spark, data_dir))


# DuckDB SQL over the same tables stating what each query returns; the tests compare with it.

def _window_features_sql(seconds: int, suffix: str, with_std: bool = False) -> str:
    std = "stddev_samp(amount) AS amount_std," if with_std else ""
    return f"""
SELECT customer_id,
       CAST(count(*) AS BIGINT) AS transaction_count{suffix},
       avg(amount) AS avg_amount{suffix},
       max(amount) AS max_amount{suffix},
       {std}
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_count{suffix},
       to_timestamp((epoch_us(event_time) // {seconds * 1_000_000}) * {seconds}) AS window_start,
       to_timestamp((epoch_us(event_time) // {seconds * 1_000_000}) * {seconds} + {seconds}) AS window_end
FROM ({ingest.PARSED_MESSAGES_SQL}) p
WHERE event_time IS NOT NULL
GROUP BY customer_id, window_start, window_end
"""


FEATURES_1M_SQL = _window_features_sql(60, "_1m")
FEATURES_1D_SQL = _window_features_sql(86400, "")
FEATURES_STDDEV_SQL = _window_features_sql(60, "_1m", with_std=True)


def _rolling_sql(spans=(5, 60)) -> str:
    cols = []
    for m in spans:
        frame = f"OVER (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN {(m - 1) * 60} PRECEDING AND CURRENT ROW)"
        cols += [f"CAST(sum(n) {frame} AS BIGINT) AS transaction_count_{m}m",
                 f"CASE WHEN sum(na) {frame} > 0 THEN sum(s) {frame} / sum(na) {frame} END AS avg_amount_{m}m",
                 f"max(mx) {frame} AS max_amount_{m}m",
                 f"CAST(sum(fr) {frame} AS BIGINT) AS fraud_count_{m}m"]
    return f"""
WITH p AS ({ingest.PARSED_MESSAGES_SQL}),
m AS (SELECT customer_id, date_trunc('minute', event_time) AS minute, count(*) AS n, count(amount) AS na,
             sum(amount) AS s, max(amount) AS mx, count(*) FILTER (WHERE is_fraud = 1) AS fr,
             epoch(date_trunc('minute', event_time)) AS sec
      FROM p WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, minute AS window_end_minute, {', '.join(cols)} FROM m
"""


ROLLING_FEATURES_SQL = _rolling_sql()
