"""Quality of served or held-out decisions against outcomes.

Counts are taken in one pass over the scored rows; the per-class report is
then computed from four numbers, so nothing but a single row ever reaches a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decide(probability: Column, threshold: float = 0.5) -> Column:
    """Fraud (1) when the probability is at or above the threshold, else 0."""
    return (probability >= F.lit(threshold)).cast("int")


def threshold_decisions(log: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Decision per logged probability, and whether it agrees with the logged decision."""
    decision = decide(F.col("fraud_probability"), threshold)
    return log.select(
        "id", "fraud_probability", decision.alias("decision"),
        (decision == F.col("is_fraud").cast("int")).alias("agrees"),
    )


def confusion_counts(scored: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction", weight_col: str | None = None) -> DataFrame:
    """One row: tn, fp, fn, tp.  A row stands for as many as ``weight_col`` says."""
    y, p = F.col(label_col), F.col(prediction_col)
    weight = F.col(weight_col) if weight_col else F.lit(1)

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, weight)), F.lit(0)).cast("long")

    return scored.agg(
        rows((y == 0) & (p == 0)).alias("tn"),
        rows((y == 0) & (p == 1)).alias("fp"),
        rows((y == 1) & (p == 0)).alias("fn"),
        rows((y == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """Exactly four rows, one per (label, prediction) in {0, 1} x {0, 1}."""
    counts = confusion_counts(scored, label_col, prediction_col)
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("rows")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("rows")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("rows")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("rows")),
    )
    return counts.select(F.inline(cells))


def _ratio(num: Column, den: Column) -> Column:
    """num / den, with 0 for an empty denominator."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def classification_report(scored: DataFrame, label_col: str = "label",
                          prediction_col: str = "prediction",
                          include_accuracy: bool = True, weight_col: str | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages."""
    c = confusion_counts(scored, label_col, prediction_col, weight_col)
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    total = tn + fp + fn + tp
    s0, s1 = tn + fp, fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, s0)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, s1)
    stats = c.select(p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                     s0.alias("s0"), s1.alias("s1"), total.alias("n"),
                     _ratio(tn + tp, total).alias("acc"))
    stats = stats.withColumn("f0", _f1(F.col("p0"), F.col("r0"))) \
                 .withColumn("f1_", _f1(F.col("p1"), F.col("r1")))

    def entry(name, p, r, f, s):
        return F.struct(F.lit(name).alias("entry"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    P0, R0, F0, S0 = F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")
    P1, R1, F1, S1 = F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")
    N = F.col("n")
    rows = [entry("0", P0, R0, F0, S0), entry("1", P1, R1, F1, S1)]
    if include_accuracy:
        rows.append(entry("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), N))
    rows.append(entry("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1) / 2, N))
    w0, w1 = _ratio(S0, N), _ratio(S1, N)
    rows.append(entry("weighted avg", P0 * w0 + P1 * w1, R0 * w0 + R1 * w1, F0 * w0 + F1 * w1, N))
    return stats.select(F.inline(F.array(*rows)))


def accuracy(label_col: str = "label", prediction_col: str = "prediction", weight_col: str | None = None) -> Column:
    """Share of rows whose prediction equals the label (as an aggregate expression)."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    return F.sum((F.col(label_col) == F.col(prediction_col)).cast("long") * weight) / F.sum(weight)
