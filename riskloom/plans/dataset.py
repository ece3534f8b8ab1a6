"""Training-set jobs over the stored feature windows and fraud reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feature_ops
from ..operators import ingest, labels, outcomes, preprocessing, split
from ..schemas import FEATURE_COLUMNS, FEATURE_STORE_COLUMNS
from ..session import source_key, work_path
from ..sources import tables
from ..sources.sinks import write_fresh
from . import features as features_plan
from . import ingest as ingest_plan

# Documented training window: the 30 days before this as-of time.
AS_OF = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
LOOKBACK_DAYS = 30

LABEL_COLUMNS = ["customer_id", "window_start", *FEATURE_COLUMNS, "threshold", "label"]


def artifact_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Fixed location of a job's outputs for one source folder."""
    return work_path(spark, "artifacts", source_key(data_dir), *parts)


def feature_store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the feature store without the rows at-least-once appends wrote twice."""
    deduped = preprocessing.feature_store_dedup(tables.feature_store(spark, data_dir))
    return write_fresh(deduped.select(*FEATURE_STORE_COLUMNS), "feature_store_dedup")


def lookback(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
             days: int = LOOKBACK_DAYS) -> DataFrame:
    """Stored feature windows of the ``days`` before ``as_of``."""
    return preprocessing.lookback(tables.feature_store(spark, data_dir), as_of, days)


def percentile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored window labelled fraud when its max amount reaches the exact global p95."""
    feats = tables.feature_store(spark, data_dir)
    threshold = labels.exact_threshold(feats)
    return labels.percentile_labels(feats, threshold).select(*LABEL_COLUMNS)


def approx_percentile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored windows labelled against a sketch-based p95 (rank error at most 0.05% of n)."""
    feats = tables.feature_store(spark, data_dir)
    threshold = labels.approx_threshold(feats)
    return labels.percentile_labels(feats, threshold).select(
        "customer_id", "window_start", "max_amount_1m", "threshold", "label")


def _persisted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = percentile_labels(spark, data_dir)
    parts = split.stratified_split(labelled)
    return write_fresh(parts, "percentile_split", partition_by=["split"])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile-labelled windows split 80/20 with class shares kept (seed 42), persisted."""
    return _persisted_split(spark, data_dir).select(
        "customer_id", "window_start", "max_amount_1m", "label", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights from the training rows of the stratified split."""
    train = _persisted_split(spark, data_dir).where(F.col("split") == "train")
    return split.class_weights(train)


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing mean and max amounts filled with the column means."""
    out = preprocessing.impute_means(tables.feature_store(spark, data_dir))
    return out.select("customer_id", "window_start", *FEATURE_COLUMNS)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete windows with the four inputs standardised (sample deviation)."""
    rows = labels.complete_rows(tables.feature_store(spark, data_dir), FEATURE_COLUMNS)
    return preprocessing.standardize(rows).select("customer_id", "window_start", *FEATURE_COLUMNS)


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts with column means, then standardise all four inputs."""
    imputed = preprocessing.impute_means(tables.feature_store(spark, data_dir))
    return preprocessing.standardize(imputed).select("customer_id", "window_start", *FEATURE_COLUMNS)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered category index of currency, country and device type of raw transactions."""
    raw = ingest.raw_transactions(tables.messages(spark, data_dir))
    return preprocessing.category_index(raw, ["currency", "country", "device_type"])


def training_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored windows labelled by the decided fraud reports on the customer's transactions in them."""
    return outcomes.window_labels(tables.feature_store(spark, data_dir),
                                  tables.fraud_reports(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                      days: int = LOOKBACK_DAYS) -> DataFrame:
    """The documented training table: the lookback period joined with report labels, written."""
    recent = preprocessing.lookback(tables.feature_store(spark, data_dir), as_of, days)
    joined = outcomes.window_labels(recent, tables.fraud_reports(spark, data_dir))
    return write_fresh(joined, "training_features")


def features_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute features from raw messages with the percentile fraud label attached."""
    feats = feature_ops.features_1m(features_plan.transactions(spark, data_dir))
    feats = write_fresh(feats, "features_from_messages")
    threshold = labels.exact_threshold(feats)
    return labels.percentile_labels(feats, threshold).select(*LABEL_COLUMNS)


def report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report channel: reports, fraud share, median and p95 days from transaction to report."""
    return outcomes.report_delays(tables.fraud_reports(spark, data_dir))


# DuckDB SQL over the same tables stating what each query returns; the tests compare with it.

FEATURE_STORE_DEDUP_SQL = "SELECT DISTINCT * FROM txn_features"

LOOKBACK_SQL = """
SELECT * FROM txn_features
WHERE window_start >= TIMESTAMPTZ '2024-02-03 00:00:00+00' AND window_start < TIMESTAMPTZ '2024-03-04 00:00:00+00'
"""

_USABLE_MAX = "max_amount_1m IS NOT NULL AND NOT isnan(max_amount_1m)"

PERCENTILE_LABELS_SQL = f"""
WITH t AS (SELECT quantile_cont(max_amount_1m, 0.95) AS threshold FROM txn_features WHERE {_USABLE_MAX})
SELECT customer_id, window_start, transaction_count_1m, avg_amount_1m, max_amount_1m, fraud_count_1m,
       t.threshold, CASE WHEN {_USABLE_MAX} AND max_amount_1m >= t.threshold THEN 1 ELSE 0 END AS label
FROM txn_features, t
"""

CLASS_WEIGHTS_SQL = f"""
WITH lab AS ({PERCENTILE_LABELS_SQL}),
c AS (SELECT label, count(*) AS nc FROM lab GROUP BY label),
t AS (SELECT sum(nc) AS n FROM c),
q AS (SELECT label, nc, n, n - ceil(0.2 * n) AS m FROM c, t),
f AS (SELECT *, floor(m * nc / n) AS fl, m * nc / n - floor(m * nc / n) AS rem FROM q),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk, m - sum(fl) OVER () AS leftover FROM f),
k AS (SELECT label, m, fl + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS train_rows FROM r)
SELECT CAST(label AS INTEGER) AS label, CAST(train_rows AS BIGINT) AS train_rows,
       m / (2.0 * train_rows) AS weight
FROM k
"""


def _usable(c: str) -> str:
    return f"{c} IS NOT NULL AND NOT isnan({c})"


IMPUTE_FEATURES_SQL = """
WITH m AS (SELECT avg(avg_amount_1m) FILTER (WHERE avg_amount_1m IS NOT NULL AND NOT isnan(avg_amount_1m)) AS ma,
                  avg(max_amount_1m) FILTER (WHERE max_amount_1m IS NOT NULL AND NOT isnan(max_amount_1m)) AS mm
           FROM txn_features)
SELECT customer_id, window_start, transaction_count_1m,
       CASE WHEN avg_amount_1m IS NOT NULL AND NOT isnan(avg_amount_1m) THEN avg_amount_1m ELSE m.ma END AS avg_amount_1m,
       CASE WHEN max_amount_1m IS NOT NULL AND NOT isnan(max_amount_1m) THEN max_amount_1m ELSE m.mm END AS max_amount_1m,
       fraud_count_1m
FROM txn_features, m
"""


def _standardize_sql(rows: str) -> str:
    stats = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_samp(CAST({c} AS DOUBLE)) AS s_{c}"
                      for c in FEATURE_COLUMNS)
    cols = ", ".join(f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS {c}"
                     for c in FEATURE_COLUMNS)
    return f"""
WITH r AS ({rows}), s AS (SELECT {stats} FROM r)
SELECT customer_id, window_start, {cols} FROM r, s
"""


SCALE_FEATURES_SQL = _standardize_sql(
    "SELECT * FROM txn_features WHERE " + " AND ".join(_usable(c) for c in FEATURE_COLUMNS))

PREPROCESS_SQL = _standardize_sql(IMPUTE_FEATURES_SQL)

_DECIDED_REPORTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM fraud_reports)
SELECT customer_id, txn_ts, is_fraud FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, transaction_id ORDER BY reported_ts DESC, report_id DESC) AS rn
  FROM r WHERE transaction_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT customer_id, txn_ts, is_fraud FROM r WHERE transaction_id IS NULL
"""


def _window_labels_sql(features: str) -> str:
    return f"""
WITH dk AS ({_DECIDED_REPORTS_SQL}),
f AS (SELECT *, row_number() OVER () AS rid FROM ({features}) x),
m AS (SELECT f.rid, count(*) AS reports, max(CASE WHEN dk.is_fraud = 1 THEN 1 ELSE 0 END) AS label
      FROM f JOIN dk ON f.customer_id = dk.customer_id AND f.window_start <= dk.txn_ts AND dk.txn_ts < f.window_end
      GROUP BY f.rid)
SELECT f.customer_id, f.transaction_count_1m, f.avg_amount_1m, f.max_amount_1m, f.fraud_count_1m,
       f.window_start, f.window_end, CAST(coalesce(m.reports, 0) AS BIGINT) AS reports,
       CAST(coalesce(m.label, 0) AS INTEGER) AS label
FROM f LEFT JOIN m ON f.rid = m.rid
"""


TRAINING_JOIN_SQL = _window_labels_sql("SELECT * FROM txn_features")
TRAINING_FEATURES_SQL = _window_labels_sql(LOOKBACK_SQL)



def _category_sql(column: str) -> str:
    return (f"SELECT '{column}' AS column_name, {column} AS category, CAST(count(*) AS BIGINT) AS rows "
            f"FROM raw WHERE {column} IS NOT NULL GROUP BY {column}")


ENCODE_CATEGORIES_SQL = f"""
WITH raw AS ({ingest_plan.RAW_TRANSACTIONS_SQL}),
c AS ({' UNION ALL '.join(_category_sql(c) for c in ('currency', 'country', 'device_type'))})
SELECT column_name, category, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, category) - 1 AS INTEGER) AS index
FROM c
"""

FEATURES_TO_LABELS_SQL = f"""
WITH f AS ({features_plan.FEATURES_1M_SQL}),
t AS (SELECT quantile_cont(max_amount_1m, 0.95) AS threshold FROM f WHERE {_USABLE_MAX})
SELECT customer_id, window_start, transaction_count_1m, avg_amount_1m, max_amount_1m, fraud_count_1m,
       t.threshold, CASE WHEN {_USABLE_MAX} AND max_amount_1m >= t.threshold THEN 1 ELSE 0 END AS label
FROM f, t
"""


REPORT_DELAYS_SQL = """
WITH r AS (SELECT DISTINCT * FROM fraud_reports),
d AS (SELECT lower(trim(channel)) AS channel, is_fraud,
             (epoch_us(reported_ts) - epoch_us(txn_ts)) / 86400000000.0 AS delay_days FROM r)
SELECT channel, CAST(count(*) AS BIGINT) AS reports, avg(CASE WHEN is_fraud = 1 THEN 1.0 ELSE 0.0 END) AS fraud_share,
       quantile_cont(delay_days, 0.5) AS p50_delay_days, quantile_cont(delay_days, 0.95) AS p95_delay_days
FROM d GROUP BY channel
"""
