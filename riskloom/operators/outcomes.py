"""Confirmed fraud outcomes from late-arriving reports, attached to logs and feature windows.

Several reports may concern one transaction, a later one reversing an earlier
one: for each ``(customer_id, transaction_id)`` the report with the latest
``reported_ts``, then the largest ``report_id``, decides.  Copies of a report
share its ``report_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decided_reports(reports: DataFrame) -> DataFrame:
    """One deciding report per transaction; a report without transaction id stands alone.

    Returns ``customer_id, transaction_id, txn_ts, is_fraud``.
    """
    latest = F.struct("reported_ts", "report_id")
    keyed = (reports.where(F.col("transaction_id").isNotNull())
             .groupBy("customer_id", "transaction_id")
             .agg(F.max_by(F.struct("txn_ts", "is_fraud"), latest).alias("_d"))
             .select("customer_id", "transaction_id", "_d.txn_ts", "_d.is_fraud"))
    # Reports sharing a report_id are exact copies, so whole-row distinct keeps one
    # of each (a hash aggregate, where keeping the first row per id would sort).
    loose = (reports.where(F.col("transaction_id").isNull())
             .distinct()
             .select("customer_id", "transaction_id", "txn_ts", "is_fraud"))
    return keyed.unionByName(loose)


def labelled_log(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Logged predictions with the confirmed outcome.

    Log rows need both ids; ``label`` is the deciding report's flag, or 0 when
    no report matches; ``reported`` tells whether one matched.
    """
    decided = (decided_reports(reports).where(F.col("transaction_id").isNotNull())
               .select("customer_id", "transaction_id", F.col("is_fraud").alias("_outcome"),
                       F.lit(True).alias("_matched")))
    kept = log.where(F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull())
    joined = kept.join(decided, on=["customer_id", "transaction_id"], how="left")
    return joined.select(
        "id", "ts", "model_version", "fraud_probability",
        F.col("is_fraud").cast("int").alias("prediction"),
        F.coalesce(F.col("_outcome"), F.lit(0)).cast("int").alias("label"),
        F.coalesce(F.col("_matched"), F.lit(False)).alias("reported"),
    )


def window_labels(features: DataFrame, reports: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Label feature windows by the decided reports that fall inside them.

    A decided report matches a window of the same customer when
    ``window_start <= txn_ts < window_end``.  ``reports`` counts the matches and
    ``label`` is 1 when any match confirms fraud.  Every feature row is kept,
    repeats included; null customers match nothing.

    The range condition is evaluated as an equi-join on (customer, minute
    bucket): each distinct window is expanded to the buckets it covers (one for
    a one-minute window) and each report falls in exactly one bucket.
    """
    decided = decided_reports(reports).select(
        "customer_id", "txn_ts", "is_fraud",
        F.date_trunc("minute", "txn_ts").alias("_bucket"))
    windows = (features.select("customer_id", "window_start", "window_end")
               .where(F.col("customer_id").isNotNull())
               .distinct())
    expanded = windows.withColumn("_bucket", F.explode(F.sequence(
        F.date_trunc("minute", "window_start"),
        F.date_trunc("minute", F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")),
        F.expr(f"INTERVAL {bucket}"))))
    matched = (expanded.join(decided, on=["customer_id", "_bucket"], how="inner")
               .where((F.col("window_start") <= F.col("txn_ts")) & (F.col("txn_ts") < F.col("window_end")))
               .groupBy("customer_id", "window_start", "window_end")
               .agg(F.count(F.lit(1)).alias("reports"),
                    F.max((F.col("is_fraud") == 1).cast("int")).alias("label")))
    out = features.join(matched, on=["customer_id", "window_start", "window_end"], how="left")
    return out.select(
        *features.columns,
        F.coalesce(F.col("reports"), F.lit(0)).cast("long").alias("reports"),
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label"),
    )


def report_delays(reports: DataFrame, quantiles=(0.5, 0.95)) -> DataFrame:
    """Per report channel: distinct reports, share confirming fraud, and delay quantiles in days.

    Channel text is compared after trimming and lower-casing; the delay is
    ``reported_ts - txn_ts``.  Quantiles are exact with linear interpolation
    (grouped two-level ranking, so a busy channel is not ranked in one task).
    """
    from .ranking import exact_quantiles
    distinct = reports.distinct().select(
        F.lower(F.trim("channel")).alias("channel"), "is_fraud",
        ((F.unix_micros("reported_ts") - F.unix_micros("txn_ts")) / F.lit(86_400_000_000.0)).alias("delay_days"))
    counts = distinct.groupBy("channel").agg(F.count(F.lit(1)).alias("reports"),
                                             F.avg((F.col("is_fraud") == 1).cast("double")).alias("fraud_share"))
    q = exact_quantiles(distinct, "delay_days", quantiles, group_cols=["channel"])
    wide = q.groupBy("channel").agg(*[F.max(F.when(F.col("quantile") == F.lit(x), F.col("value")))
                                      .alias(f"p{int(round(x * 100))}_delay_days") for x in quantiles])
    return counts.join(wide, on="channel", how="left")
