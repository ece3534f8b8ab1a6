"""Monitoring jobs over the prediction log and the request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import evaluation, monitoring, outcomes, validation
from ..operators.ranking import approx_auc, exact_auc, exact_quantiles
from ..schemas import FEATURE_COLUMNS
from ..sources import tables
from ..sources.sinks import write_fresh


def threshold_decisions(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Each logged probability turned into a decision at ``threshold``."""
    return evaluation.threshold_decisions(tables.prediction_log(spark, data_dir), threshold)


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction counter by model version and result, rebuilt from the log."""
    return monitoring.prediction_counts(tables.prediction_log(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative latency histogram with the service's bucket bounds."""
    return monitoring.latency_histogram(tables.prediction_log(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """p50, p95 and p99 latency in seconds, interpolated inside histogram buckets."""
    return monitoring.latency_quantiles(monitoring.latency_histogram(tables.prediction_log(spark, data_dir)))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50, p95 and p99 latency per model version."""
    return monitoring.latency_percentiles(tables.prediction_log(spark, data_dir))


def drift_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 earliest and 500 latest log rows by (ts, id)."""
    return monitoring.drift_samples(tables.prediction_log(spark, data_dir))


def drift_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped relative shift of mean avg_amount_1m between the recent and baseline samples."""
    return monitoring.drift_score(drift_samples(spark, data_dir))


def drift_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-shift drift of each of the four logged features."""
    samples = monitoring.drift_samples(tables.prediction_log(spark, data_dir), columns=FEATURE_COLUMNS)
    return monitoring.drift_by_feature(samples)


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-stability index of each model input: stored training windows against the log."""
    from ..operators.labels import complete_rows
    store = complete_rows(tables.feature_store(spark, data_dir), FEATURE_COLUMNS)
    return monitoring.population_stability(store, tables.prediction_log(spark, data_dir))


def monitoring_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving version, last latency, drift score and total requests from the log."""
    log = tables.prediction_log(spark, data_dir)
    return monitoring.monitoring_snapshot(log, monitoring.drift_score(monitoring.drift_samples(log)))


def request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests per epoch minute, retries and repeats included."""
    return monitoring.request_rates(tables.score_requests(spark, data_dir))


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requests rejected by validation per five minutes."""
    validated = validation.validate_requests(tables.spread(tables.score_requests(spark, data_dir)))
    return monitoring.error_rates(validated)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request checked for presence, type and range of the four features.

    Rejected requests are written with their errors, and valid ones for scoring, to
    folders of their own beside the checked rows.
    """
    checked, _, _ = write_validated(tables.spread(tables.score_requests(spark, data_dir)))
    return checked


def write_validated(requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The written checked rows, rejects and valid requests; bodies are parsed once."""
    checked = write_fresh(validation.validate_requests(requests), "validated_requests")
    return (checked, write_fresh(validation.rejected_rows(checked), "rejected_requests"),
            write_fresh(validation.valid_rows(checked), "valid_requests"))


# --- served-model quality against confirmed outcomes ---------------------------

def labelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions with the confirmed outcome from fraud reports."""
    return outcomes.labelled_log(tables.prediction_log(spark, data_dir),
                                 tables.fraud_reports(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the served probability over the labelled log."""
    return exact_auc(labelled_log(spark, data_dir), "label", "fraud_probability")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC over a fine probability grid: one aggregate, for very large logs."""
    return approx_auc(labelled_log(spark, data_dir), "label", "fraud_probability")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served decisions against outcomes, four cells."""
    return evaluation.confusion_matrix(labelled_log(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    return evaluation.classification_report(labelled_log(spark, data_dir))


def label_cutoff(reports: DataFrame, q: float = 0.95) -> DataFrame:
    """One row ``_cutoff``: the ``q`` quantile of report delays before the latest report; null without reports."""
    delays = reports.distinct().select(
        ((F.unix_micros("reported_ts") - F.unix_micros("txn_ts")) / F.lit(1_000_000.0)).alias("delay_s"))
    return (exact_quantiles(delays, "delay_s", [q]).select(F.col("value").alias("_delay"))
            .crossJoin(reports.agg(F.max("reported_ts").alias("_last")))
            .agg(F.max(F.col("_last") - F.make_interval(secs=F.col("_delay"))).alias("_cutoff")))


def label_maturity_auc(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Served-model AUC on all labelled rows and on rows whose labels have had time to arrive.

    A prediction counts as matured when its ``ts`` lies at least the ``q``
    quantile of report delays (days from transaction to report, exact) before
    the latest report time; newer rows may still get a report.
    """
    cutoff = label_cutoff(tables.fraud_reports(spark, data_dir), q)
    # The AUC reads its rows more than once, so the joined log is written first.
    matured = F.coalesce(F.col("ts") <= F.col("_cutoff"), F.lit(False))
    rows = write_fresh(labelled_log(spark, data_dir).crossJoin(F.broadcast(cutoff))
                       .select("label", "fraud_probability", matured.alias("matured")), "labelled_log")
    subsets = F.when(F.col("matured"), F.array(F.lit("all"), F.lit("matured"))).otherwise(F.array(F.lit("all")))
    both = rows.select("label", "fraud_probability", F.explode(subsets).alias("subset"))
    auc = exact_auc(both, "label", "fraud_probability", group_cols=["subset"])
    return auc.select("subset", (F.col("positives") + F.col("negatives")).alias("rows"), "positives", "auc")


def auc_degradation(spark: SparkSession, data_dir: str, baseline_auc: float = 0.95,
                    days: int = 30, max_drop_pct: float = 5.0) -> DataFrame:
    """AUC per model version over the last ``days`` of the log, and the retraining flag."""
    log = tables.prediction_log(spark, data_dir)
    as_of = log.agg(F.max("ts").alias("_as_of"))
    rows = (labelled_log(spark, data_dir).where(F.col("model_version").isNotNull())
            .crossJoin(F.broadcast(as_of))
            .where((F.col("ts") >= F.col("_as_of") - F.expr(f"INTERVAL {days} DAYS"))
                   & (F.col("ts") <= F.col("_as_of"))))
    auc = exact_auc(rows, "label", "fraud_probability", group_cols=["model_version"])
    drop = (F.lit(baseline_auc) - F.col("auc")) / F.lit(baseline_auc) * 100.0
    return auc.select(
        "model_version", (F.col("positives") + F.col("negatives")).alias("rows"), "positives", "auc",
        drop.alias("degradation_pct"),
        F.coalesce(drop > F.lit(max_drop_pct), F.lit(False)).alias("retrain"))


def decide_retraining(log: DataFrame, reports: DataFrame, served: str = "v1", baseline_auc: float = 0.95,
                      days: int = 30, max_drop_pct: float = 5.0) -> DataFrame:
    """One row: the served model's AUC on matured labels of the last ``days``, and whether to retrain.

    Rows newer than the label cutoff may still get a report and are left out.  Retraining
    is due when the AUC has dropped by more than ``max_drop_pct`` percent of the baseline;
    without both classes it is not.  The drift score is there to read and decides nothing.
    """
    # Two one-row tables.  They and the joined log are read more than once, so they are written first.
    bounds = write_fresh(log.agg(F.max("ts").alias("as_of")).crossJoin(
        label_cutoff(reports).select(F.date_trunc("second", "_cutoff").alias("label_cutoff"))), "retraining_bounds")
    rows = write_fresh(
        outcomes.labelled_log(log, reports).where(F.col("model_version") == served)
        .crossJoin(F.broadcast(bounds))
        .where((F.col("ts") >= F.col("as_of") - F.expr(f"INTERVAL {days} DAYS"))
               & (F.col("ts") <= F.col("as_of")) & (F.col("ts") <= F.col("label_cutoff")))
        .select("label", "fraud_probability"), "matured_log")
    drop = (F.lit(baseline_auc) - F.col("auc")) / F.lit(baseline_auc) * 100.0
    drift = monitoring.drift_score(monitoring.drift_samples(log)).select("drift_score")
    return bounds.crossJoin(exact_auc(rows, "label", "fraud_probability")).crossJoin(drift).select(
        "as_of", "label_cutoff", (F.col("positives") + F.col("negatives")).alias("rows"), "positives", "auc",
        drop.alias("degradation_pct"), "drift_score",
        F.coalesce(drop > F.lit(max_drop_pct), F.lit(False)).alias("retrain"))


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily retraining decision for the served model, from the log and the fraud reports."""
    return decide_retraining(tables.prediction_log(spark, data_dir), tables.fraud_reports(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str, champion: str = "v1",
                     challenger: str = "v2") -> DataFrame:
    """Champion against challenger on the period both served; promote only on a higher AUC."""
    log = tables.prediction_log(spark, data_dir)
    start = log.where(F.col("model_version") == challenger).agg(F.min("ts").alias("_start"))
    rows = (labelled_log(spark, data_dir)
            .where(F.col("model_version").isin(champion, challenger))
            .crossJoin(F.broadcast(start))
            .where(F.col("ts") >= F.col("_start")))
    auc = exact_auc(rows, "label", "fraud_probability", group_cols=["model_version"])
    roles = spark.createDataFrame([(champion, "champion"), (challenger, "challenger")],
                                  "model_version string, role string")
    both = roles.join(auc, on="model_version", how="left")
    # Two rows: the champion's AUC is read beside the challenger's.
    champ_auc = F.max(F.when(F.col("role") == "champion", F.col("auc"))).over(Window.partitionBy())
    promote = ((F.col("role") == "challenger") & F.col("auc").isNotNull() & champ_auc.isNotNull()
               & (F.col("auc") > champ_auc))
    return both.select(
        "model_version", "role",
        F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        "auc", F.coalesce(promote, F.lit(False)).alias("promote"))


# DuckDB SQL over the same tables stating what each query returns; the tests compare with it.

THRESHOLD_DECISIONS_SQL = """
SELECT id, fraud_probability, CAST(fraud_probability >= 0.5 AS INTEGER) AS decision,
       CAST(fraud_probability >= 0.5 AS INTEGER) = CAST(is_fraud AS INTEGER) AS agrees
FROM prediction_log
"""

PREDICTION_COUNTS_SQL = """
SELECT model_version, CASE WHEN is_fraud THEN '1' ELSE '0' END AS result,
       CAST(count(*) AS BIGINT) AS predictions
FROM prediction_log GROUP BY 1, 2
"""

LATENCY_HISTOGRAM_SQL = """
WITH s AS (SELECT latency_ms / 1000.0 AS sec FROM prediction_log WHERE latency_ms IS NOT NULL),
b(le) AS (VALUES (0.01::DOUBLE), (0.025::DOUBLE), (0.05::DOUBLE), (0.1::DOUBLE), (0.5::DOUBLE),
                 (1.0::DOUBLE), ('inf'::DOUBLE))
SELECT b.le, CAST((SELECT count(*) FROM s WHERE sec <= b.le) AS BIGINT) AS bucket_count,
       CAST((SELECT count(*) FROM s) AS BIGINT) AS total,
       (SELECT coalesce(sum(sec), 0.0) FROM s) AS sum_seconds
FROM b
"""

LATENCY_QUANTILES_SQL = f"""
WITH h AS ({LATENCY_HISTOGRAM_SQL}),
w AS (SELECT le, bucket_count, total,
             coalesce(lag(le) OVER (ORDER BY le), 0.0) AS lower,
             coalesce(lag(bucket_count) OVER (ORDER BY le), 0) AS below FROM h),
q(quantile) AS (VALUES (0.5::DOUBLE), (0.95::DOUBLE), (0.99::DOUBLE)),
c AS (SELECT q.quantile, w.*, q.quantile * w.total AS rnk,
             row_number() OVER (PARTITION BY q.quantile ORDER BY w.le) AS rn
      FROM q, w WHERE w.bucket_count >= q.quantile * w.total)
SELECT q.quantile,
       CASE WHEN c.total = 0 THEN NULL
            WHEN c.le = 'inf'::DOUBLE THEN (SELECT max(le) FROM h WHERE le < 'inf'::DOUBLE)
            WHEN c.bucket_count - c.below = 0 THEN c.le
            ELSE c.lower + (c.le - c.lower) * (c.rnk - c.below) / (c.bucket_count - c.below) END AS seconds
FROM q LEFT JOIN c ON c.quantile = q.quantile AND c.rn = 1
"""

LATENCY_PERCENTILES_SQL = "\nUNION ALL\n".join(f"""
SELECT model_version, {q}::DOUBLE AS quantile, quantile_cont(latency_ms, {q}) AS latency_ms,
       CAST(count(*) AS BIGINT) AS rows
FROM prediction_log WHERE latency_ms IS NOT NULL AND model_version IS NOT NULL GROUP BY model_version
""" for q in (0.5, 0.95, 0.99))


def _samples_sql(columns: str) -> str:
    return f"""
(SELECT 'baseline' AS sample, id, ts, {columns} FROM prediction_log ORDER BY ts, id LIMIT 1000)
UNION ALL
(SELECT 'recent' AS sample, id, ts, {columns} FROM prediction_log ORDER BY ts DESC, id DESC LIMIT 500)
"""


DRIFT_SAMPLES_SQL = _samples_sql("avg_amount_1m")


def _drift_rule(nb: str, nr: str, b: str, r: str) -> str:
    return (f"CASE WHEN {nb} = 0 OR {nr} = 0 THEN 0.0 WHEN {b} = 0 THEN 0.0 "
            f"ELSE least(abs({r} - {b}) / {b}, 1.0) END")


DRIFT_SCORE_SQL = f"""
WITH s AS ({DRIFT_SAMPLES_SQL}),
a AS (SELECT CAST(count(*) FILTER (WHERE sample = 'baseline') AS BIGINT) AS baseline_rows,
             CAST(count(*) FILTER (WHERE sample = 'recent') AS BIGINT) AS recent_rows,
             avg(avg_amount_1m) FILTER (WHERE sample = 'baseline') AS baseline_mean,
             avg(avg_amount_1m) FILTER (WHERE sample = 'recent') AS recent_mean FROM s)
SELECT baseline_rows, recent_rows, baseline_mean, recent_mean,
       {_drift_rule('baseline_rows', 'recent_rows', 'baseline_mean', 'recent_mean')} AS drift_score
FROM a
"""

DRIFT_BY_FEATURE_SQL = f"""
WITH s AS ({_samples_sql(', '.join(FEATURE_COLUMNS))})
""" + "\nUNION ALL\n".join(f"""
SELECT '{f}' AS feature, b AS baseline_mean, r AS recent_mean, {_drift_rule('nb', 'nr', 'b', 'r')} AS drift_score
FROM (SELECT count(*) FILTER (WHERE sample = 'baseline') AS nb, count(*) FILTER (WHERE sample = 'recent') AS nr,
             avg(CAST({f} AS DOUBLE)) FILTER (WHERE sample = 'baseline') AS b,
             avg(CAST({f} AS DOUBLE)) FILTER (WHERE sample = 'recent') AS r FROM s)
""" for f in FEATURE_COLUMNS)

MONITORING_SNAPSHOT_SQL = f"""
WITH last AS (SELECT model_version, latency_ms FROM prediction_log ORDER BY ts DESC, id DESC LIMIT 1),
tot AS (SELECT CAST(count(*) AS BIGINT) AS total_requests FROM prediction_log),
d AS ({DRIFT_SCORE_SQL})
SELECT last.model_version, last.latency_ms AS last_latency_ms, d.drift_score AS data_drift_score,
       tot.total_requests
FROM last, tot, d
"""

REQUEST_RATES_SQL = """
SELECT to_timestamp((epoch_us(received_ts) // 60000000) * 60) AS window_start,
       CAST(count(*) AS BIGINT) AS requests, count(*) / 60.0 AS requests_per_second
FROM score_requests GROUP BY 1
"""

_NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$|^[+-]?(NaN|Infinity)$"


def _field_value(f: str) -> str:
    return (f"CASE WHEN json_type(o, '$.{f}') = 'VARCHAR' THEN CASE WHEN regexp_matches("
            f"json_extract_string(o, '$.{f}'), '{_NUMBER_TEXT}') "
            f"THEN TRY_CAST(trim(json_extract_string(o, '$.{f}')) AS DOUBLE) END "
            f"WHEN json_type(o, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract(o, '$.{f}') AS DOUBLE) END AS v_{f}")


def _field_ok(f: str) -> str:
    v = f"v_{f}"
    if f in ("transaction_count_1m", "fraud_count_1m"):
        return f"coalesce({v} IS NOT NULL AND isfinite({v}) AND {v} = floor({v}) AND {v} >= 0 AND {v} < 9.2e18, false)"
    if f == "avg_amount_1m":
        return f"coalesce({v} IS NOT NULL AND NOT isnan({v}) AND {v} >= 0, false)"
    return f"coalesce({v} IS NOT NULL AND NOT isnan({v}) AND {v} > 0, false)"


_CASTS = {"transaction_count_1m": "BIGINT", "fraud_count_1m": "BIGINT",
          "avg_amount_1m": "DOUBLE", "max_amount_1m": "DOUBLE"}

VALIDATE_REQUESTS_SQL = f"""
WITH b0 AS (SELECT request_id, received_ts, body,
                  coalesce(body IS NOT NULL AND body <> '' AND json_valid(body), false) AS valid_json
           FROM score_requests),
b2 AS (SELECT request_id, received_ts, body,
              coalesce(valid_json AND json_type(CASE WHEN valid_json THEN body END) = 'OBJECT', false) AS obj
           FROM b0),
o AS (SELECT *, CASE WHEN obj THEN body END AS o FROM b2),
v AS (SELECT *, {', '.join(_field_value(f) for f in FEATURE_COLUMNS)} FROM o),
e AS (SELECT *, CASE WHEN NOT obj THEN ['body'] ELSE list_filter([
        {', '.join(f"CASE WHEN NOT {_field_ok(f)} THEN '{f}' END" for f in FEATURE_COLUMNS)}
      ], lambda x: x IS NOT NULL) END AS errors FROM v)
SELECT request_id, received_ts, len(errors) = 0 AS valid, errors,
       {', '.join(f"CASE WHEN len(errors) = 0 THEN CAST(v_{f} AS {_CASTS[f]}) END AS {f}" for f in FEATURE_COLUMNS)}
FROM e
"""

ERROR_RATES_SQL = f"""
SELECT to_timestamp((epoch_us(received_ts) // 300000000) * 300) AS window_start,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS errors,
       count(*) FILTER (WHERE NOT valid) / count(*) AS error_rate
FROM ({VALIDATE_REQUESTS_SQL}) v GROUP BY 1
"""

LABELLED_LOG_SQL = """
WITH r AS (SELECT DISTINCT * FROM fraud_reports),
d AS (SELECT customer_id, transaction_id, is_fraud FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, transaction_id
                                     ORDER BY reported_ts DESC, report_id DESC) AS rn
        FROM r WHERE transaction_id IS NOT NULL) WHERE rn = 1)
SELECT l.id, l.ts, l.model_version, l.fraud_probability, CAST(l.is_fraud AS INTEGER) AS prediction,
       CAST(coalesce(d.is_fraud, 0) AS INTEGER) AS label, d.customer_id IS NOT NULL AS reported
FROM prediction_log l LEFT JOIN d ON l.customer_id = d.customer_id AND l.transaction_id = d.transaction_id
WHERE l.transaction_id IS NOT NULL AND l.customer_id IS NOT NULL
"""


def _auc_sql(rows: str, group: str = "") -> str:
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    return f"""
WITH g AS (SELECT {g}fraud_probability AS s, count(*) FILTER (WHERE label = 1) AS p,
                  count(*) FILTER (WHERE label = 0) AS m FROM ({rows}) x GROUP BY {g}fraud_probability),
c AS (SELECT *, coalesce(sum(m) OVER ({part}ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g)
SELECT {g}CASE WHEN sum(p) > 0 AND sum(m) > 0
            THEN sum(p * (below + 0.5 * m)) / (CAST(sum(p) AS DOUBLE) * CAST(sum(m) AS DOUBLE)) END AS auc,
       CAST(coalesce(sum(p), 0) AS BIGINT) AS positives, CAST(coalesce(sum(m), 0) AS BIGINT) AS negatives
FROM c {'GROUP BY ' + group if group else ''}
"""


ROC_AUC_SQL = _auc_sql(LABELLED_LOG_SQL)

CONFUSION_MATRIX_SQL = f"""
WITH ll AS ({LABELLED_LOG_SQL}), cells(label, prediction) AS (VALUES (0, 0), (0, 1), (1, 0), (1, 1))
SELECT CAST(cells.label AS INTEGER) AS label, CAST(cells.prediction AS INTEGER) AS prediction,
       CAST((SELECT count(*) FROM ll WHERE ll.label = cells.label AND ll.prediction = cells.prediction) AS BIGINT) AS rows
FROM cells
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH ll AS ({LABELLED_LOG_SQL}),
c AS (SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM ll),
k AS (SELECT *, tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS n,
             CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
             CASE WHEN fn + tp = 0 THEN 0.0 ELSE tp / (fn + tp) END AS r1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
                CASE WHEN n = 0 THEN 0.0 ELSE (tn + tp) / n END AS acc,
                CASE WHEN n = 0 THEN 0.0 ELSE s0 / n END AS w0,
                CASE WHEN n = 0 THEN 0.0 ELSE s1 / n END AS w1 FROM k)
SELECT '0' AS entry, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, CAST(n AS BIGINT) FROM f
"""

AUC_DEGRADATION_SQL = f"""
WITH rows AS (
  SELECT ll.* FROM ({LABELLED_LOG_SQL}) ll, (SELECT max(ts) AS as_of FROM prediction_log) a
  WHERE ll.model_version IS NOT NULL AND ll.ts >= a.as_of - INTERVAL 30 DAY AND ll.ts <= a.as_of),
auc AS ({_auc_sql('SELECT * FROM rows', 'model_version')})
SELECT model_version, positives + negatives AS rows, positives, auc,
       (0.95 - auc) / 0.95 * 100.0 AS degradation_pct, coalesce((0.95 - auc) / 0.95 * 100.0 > 5, false) AS retrain
FROM auc
"""

RETRAIN_DECISION_SQL = f"""
WITH a AS (SELECT max(ts) AS as_of FROM prediction_log),
c AS (SELECT date_trunc('second', max(reported_ts) - to_seconds(quantile_cont(
               (epoch_us(reported_ts) - epoch_us(txn_ts)) / 1000000.0, 0.95))) AS label_cutoff
      FROM (SELECT DISTINCT * FROM fraud_reports)),
matured AS (SELECT ll.* FROM ({LABELLED_LOG_SQL}) ll, a, c
            WHERE ll.model_version = 'v1' AND ll.ts >= a.as_of - INTERVAL 30 DAY AND ll.ts <= a.as_of
              AND ll.ts <= c.label_cutoff),
auc AS ({_auc_sql('SELECT * FROM matured')}),
d AS ({DRIFT_SCORE_SQL})
SELECT a.as_of, c.label_cutoff, auc.positives + auc.negatives AS rows, auc.positives, auc.auc,
       (0.95 - auc.auc) / 0.95 * 100.0 AS degradation_pct, d.drift_score,
       coalesce((0.95 - auc.auc) / 0.95 * 100.0 > 5, false) AS retrain
FROM a, c, auc, d
"""

MODEL_COMPARISON_SQL = f"""
WITH rows AS (
  SELECT ll.* FROM ({LABELLED_LOG_SQL}) ll,
       (SELECT min(ts) AS start FROM prediction_log WHERE model_version = 'v2') s
  WHERE ll.model_version IN ('v1', 'v2') AND ll.ts >= s.start),
auc AS ({_auc_sql('SELECT * FROM rows', 'model_version')}),
roles(model_version, role) AS (VALUES ('v1', 'champion'), ('v2', 'challenger')),
j AS (SELECT roles.model_version, roles.role, auc.auc, auc.positives, auc.negatives
      FROM roles LEFT JOIN auc ON roles.model_version = auc.model_version)
SELECT model_version, role, CAST(coalesce(positives + negatives, 0) AS BIGINT) AS rows,
       CAST(coalesce(positives, 0) AS BIGINT) AS positives, auc,
       coalesce(role = 'challenger' AND auc IS NOT NULL
                AND (SELECT auc FROM j WHERE role = 'champion') IS NOT NULL
                AND auc > (SELECT auc FROM j WHERE role = 'champion'), false) AS promote
FROM j
"""

LABEL_MATURITY_AUC_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM fraud_reports),
c AS (SELECT max(reported_ts) - to_seconds(quantile_cont((epoch_us(reported_ts) - epoch_us(txn_ts)) / 1000000.0, 0.95))
             AS cutoff FROM r),
ll AS ({LABELLED_LOG_SQL}),
subsets AS (SELECT 'all' AS subset, label, fraud_probability FROM ll
            UNION ALL SELECT 'matured', label, fraud_probability FROM ll, c WHERE ll.ts <= c.cutoff),
auc AS ({_auc_sql('SELECT * FROM subsets', 'subset')})
SELECT subset, positives + negatives AS rows, positives, auc FROM auc
"""


def _psi_sql(feature: str) -> str:
    edges = ", ".join(f"quantile_cont(v, {i / 10})" for i in range(1, 10))
    return f"""
SELECT '{feature}' AS feature, psi, expected_rows, actual_rows FROM (
  WITH e AS (SELECT CAST({feature} AS DOUBLE) AS v FROM txn_features
             WHERE transaction_count_1m IS NOT NULL AND avg_amount_1m IS NOT NULL AND NOT isnan(avg_amount_1m)
               AND max_amount_1m IS NOT NULL AND NOT isnan(max_amount_1m) AND fraud_count_1m IS NOT NULL),
  a AS (SELECT CAST({feature} AS DOUBLE) AS v FROM prediction_log WHERE {feature} IS NOT NULL AND NOT isnan({feature})),
  q AS (SELECT [{edges}] AS edges FROM e),
  eb AS (SELECT len(list_filter(q.edges, lambda x: x <= e.v)) AS bin FROM e, q),
  ab AS (SELECT len(list_filter(q.edges, lambda x: x <= a.v)) AS bin FROM a, q),
  bins AS (SELECT range AS bin FROM range(10)),
  shares AS (
    SELECT greatest(coalesce((SELECT count(*) FROM eb WHERE eb.bin = bins.bin), 0) / (SELECT count(*) FROM eb), 1e-4) AS es,
           greatest(coalesce((SELECT count(*) FROM ab WHERE ab.bin = bins.bin), 0) / (SELECT count(*) FROM ab), 1e-4) AS as_
    FROM bins)
  SELECT sum((as_ - es) * ln(as_ / es)) AS psi, (SELECT CAST(count(*) AS BIGINT) FROM e) AS expected_rows,
         (SELECT CAST(count(*) AS BIGINT) FROM a) AS actual_rows FROM shares)
"""


FEATURE_DRIFT_PSI_SQL = "\nUNION ALL\n".join(_psi_sql(f) for f in FEATURE_COLUMNS)
