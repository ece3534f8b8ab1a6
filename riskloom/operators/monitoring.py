"""Service metrics rebuilt as aggregates over the prediction log and request table.

Because every metric is an aggregate over stored rows, totals are global
across serving processes and survive restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import FEATURE_COLUMNS
from .ranking import exact_quantiles

# Upper bounds, in seconds, of the service's latency histogram buckets.
LATENCY_BUCKETS = (0.01, 0.025, 0.05, 0.1, 0.5, 1.0, float("inf"))

BASELINE_SIZE = 1000
RECENT_SIZE = 500


# --- drift -----------------------------------------------------------------

def drift_samples(log: DataFrame, baseline_size: int = BASELINE_SIZE,
                  recent_size: int = RECENT_SIZE, columns: Sequence[str] = ("avg_amount_1m",)) -> DataFrame:
    """The baseline (earliest rows by ``(ts, id)``) and recent (latest) samples.

    Each sample is a top-k: every partition keeps its own k rows and only those
    are merged, so no sort of the whole log happens.  A row in both samples
    appears twice.
    """
    cols = ["id", "ts", *columns]
    base = log.select(*cols).orderBy(F.col("ts").asc(), F.col("id").asc()).limit(baseline_size)
    recent = log.select(*cols).orderBy(F.col("ts").desc(), F.col("id").desc()).limit(recent_size)
    return (base.select(F.lit("baseline").alias("sample"), *cols)
            .unionByName(recent.select(F.lit("recent").alias("sample"), *cols)))


def drift_rule(baseline_rows: Column, recent_rows: Column,
               baseline_mean: Column, recent_mean: Column) -> Column:
    """0 when a sample is empty or the baseline mean is 0, else min(|r - b| / b, 1)."""
    return (F.when((baseline_rows == 0) | (recent_rows == 0), F.lit(0.0))
             .when(baseline_mean == 0, F.lit(0.0))
             .otherwise(F.least(F.abs(recent_mean - baseline_mean) / baseline_mean, F.lit(1.0))))


def drift_score(samples: DataFrame, column: str = "avg_amount_1m") -> DataFrame:
    """One row: sample sizes, sample means of ``column`` and the capped relative shift."""
    is_base = F.col("sample") == "baseline"
    is_recent = F.col("sample") == "recent"
    agg = samples.agg(
        F.count_if(is_base).alias("baseline_rows"),
        F.count_if(is_recent).alias("recent_rows"),
        F.avg(F.when(is_base, F.col(column))).alias("baseline_mean"),
        F.avg(F.when(is_recent, F.col(column))).alias("recent_mean"),
    )
    return agg.withColumn("drift_score", drift_rule(F.col("baseline_rows"), F.col("recent_rows"),
                                                    F.col("baseline_mean"), F.col("recent_mean")))


def drift_by_feature(samples: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Drift of each feature column, one row per feature."""
    is_base = F.col("sample") == "baseline"
    is_recent = F.col("sample") == "recent"
    aggs = [F.count_if(is_base).alias("_nb"), F.count_if(is_recent).alias("_nr")]
    for f in features:
        aggs.append(F.avg(F.when(is_base, F.col(f).cast("double"))).alias(f"_b_{f}"))
        aggs.append(F.avg(F.when(is_recent, F.col(f).cast("double"))).alias(f"_r_{f}"))
    wide = samples.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"_b_{f}").alias("baseline_mean"),
                 F.col(f"_r_{f}").alias("recent_mean"),
                 drift_rule(F.col("_nb"), F.col("_nr"), F.col(f"_b_{f}"), F.col(f"_r_{f}"))
                 .alias("drift_score"))
        for f in features])
    return wide.select(F.inline(rows))


# --- counters and snapshot -------------------------------------------------

def prediction_counts(log: DataFrame) -> DataFrame:
    """Predictions per (model_version, result); result is '1' for fraud, else '0'."""
    result = F.when(F.col("is_fraud"), F.lit("1")).otherwise(F.lit("0"))
    return (log.groupBy(F.col("model_version"), result.alias("result"))
            .agg(F.count(F.lit(1)).alias("predictions")))


def monitoring_snapshot(log: DataFrame, drift: DataFrame) -> DataFrame:
    """Serving version and last latency of the latest row by (ts, id), drift and total requests."""
    latest = log.agg(
        F.max_by(F.struct("model_version", "latency_ms"), F.struct("ts", "id")).alias("_last"),
        F.count(F.lit(1)).alias("total_requests"),
    )
    return latest.crossJoin(drift.select(F.col("drift_score").alias("data_drift_score"))).select(
        F.col("_last.model_version").alias("model_version"),
        F.col("_last.latency_ms").alias("last_latency_ms"),
        "data_drift_score", "total_requests",
    )


# --- latency ---------------------------------------------------------------

def latency_histogram(log: DataFrame, bounds: Sequence[float] = LATENCY_BUCKETS) -> DataFrame:
    """Cumulative latency buckets in seconds, with total count and sum, in one pass."""
    seconds = F.col("latency_ms") / 1000.0
    rows = log.where(F.col("latency_ms").isNotNull()).select(seconds.alias("_s"))
    aggs = [F.count_if(F.col("_s") <= F.lit(b)).alias(f"_b{i}") for i, b in enumerate(bounds)]
    wide = rows.agg(*aggs, F.count(F.lit(1)).alias("total"),
                    F.coalesce(F.sum("_s"), F.lit(0.0)).alias("sum_seconds"))
    cells = F.array(*[F.struct(F.lit(float(b)).alias("le"), F.col(f"_b{i}").alias("bucket_count"))
                      for i, b in enumerate(bounds)])
    return wide.select(F.inline(cells), "total", "sum_seconds")


def latency_quantiles(histogram: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Quantiles estimated from cumulative buckets by linear interpolation.

    The bucket holding rank ``q * total`` is the first whose cumulative count
    reaches it; inside it the value is interpolated from its lower to its upper
    bound.  The open last bucket reports the last finite bound.  The histogram
    has one row per bound, so this works on a handful of rows.
    """
    w = Window.orderBy("le")
    h = (histogram
         .withColumn("_lower", F.coalesce(F.lag("le").over(w), F.lit(0.0)))
         .withColumn("_below", F.coalesce(F.lag("bucket_count").over(w), F.lit(0)))
         .withColumn("_last_finite", F.max(F.when(F.col("le") < float("inf"), F.col("le"))).over(
             Window.partitionBy())))
    qs = histogram.sparkSession.createDataFrame([(float(q),) for q in quantiles], "quantile double")
    cand = (qs.crossJoin(h)
            .withColumn("_rank", F.col("quantile") * F.col("total"))
            .where(F.col("bucket_count") >= F.col("_rank")))
    first = cand.groupBy("quantile").agg(F.min_by(F.struct(*[c for c in cand.columns if c != "quantile"]),
                                                  F.col("le")).alias("b"))

    def b(c: str) -> Column:
        return F.col(f"b.{c}")

    own = b("bucket_count") - b("_below")
    seconds = (F.when(b("total") == 0, F.lit(None).cast("double"))
                .when(b("le") == float("inf"), b("_last_finite"))
                .when(own == 0, b("le"))
                .otherwise(b("_lower") + (b("le") - b("_lower")) * (b("_rank") - b("_below")) / own))
    out = qs.join(first.select("quantile", seconds.alias("seconds")), on="quantile", how="left")
    return out


def latency_percentiles(log: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Exact latency quantiles per model version, with the row count."""
    rows = log.where(F.col("latency_ms").isNotNull() & F.col("model_version").isNotNull())
    q = exact_quantiles(rows, "latency_ms", quantiles, group_cols=["model_version"])
    return q.select("model_version", "quantile", F.col("value").alias("latency_ms"),
                    F.col("n").cast("long").alias("rows"))


# --- request rates ---------------------------------------------------------

def request_rates(requests: DataFrame, duration: str = "60 seconds", seconds: int = 60) -> DataFrame:
    """Requests per epoch-aligned window of ``received_ts`` and the per-second rate."""
    return (requests.groupBy(F.window("received_ts", duration).alias("_w"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("_w.start").alias("window_start"), "requests",
                    (F.col("requests") / float(seconds)).alias("requests_per_second")))


def error_rates(validated: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Share of rejected requests per epoch-aligned window of ``received_ts``."""
    return (validated.groupBy(F.window("received_ts", duration).alias("_w"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("valid")).alias("errors"))
            .select(F.col("_w.start").alias("window_start"), "requests", "errors",
                    (F.col("errors") / F.col("requests")).alias("error_rate")))


def population_stability(expected: DataFrame, actual: DataFrame,
                         features: Sequence[str] = FEATURE_COLUMNS, bins: int = 10,
                         floor: float = 1e-4) -> DataFrame:
    """Population-stability index of each feature between two tables.

    Bin edges are the exact ``1/bins .. (bins-1)/bins`` quantiles of the
    feature in ``expected`` (a handful of numbers per feature, the only values
    that reach the driver); both tables are binned with them (a value equal to
    an edge goes to the upper bin) and counted in one aggregate each.  With
    bin shares ``e`` and ``a`` (each at least ``floor``),
    ``psi = sum((a - e) * ln(a / e))``.  Null and NaN values are left out.
    """
    qs = [i / bins for i in range(1, bins)]
    stacked = expected.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
        .alias("_p")).select("_p.*")
    edges = {f: [] for f in features}
    # One grouped quantile job for all features; (bins - 1) numbers per feature come back.
    for r in exact_quantiles(stacked, "value", qs, group_cols=["feature"]).orderBy("feature", "quantile").collect():
        edges[r["feature"]].append(float(r["value"]))

    def binned(df: DataFrame, side: str) -> DataFrame:
        """Feature, bin and side of every value, from one scan."""
        def place(f: str) -> Column:
            value = F.col(f).cast("double")
            above = sum(((value >= F.lit(e)).cast("int") for e in edges[f]), F.lit(0))
            return F.struct(F.lit(f).alias("feature"), F.when(value.isNotNull() & ~F.isnan(value), above).alias("bin"))
        return (df.select(F.explode(F.array(*[place(f) for f in features])).alias("_p"))
                .select("_p.*", F.lit(side).alias("_side")).where("bin IS NOT NULL"))

    counts = binned(expected, "e").unionByName(binned(actual, "a")).groupBy("feature", "bin").agg(
        *[F.count_if(F.col("_side") == side).alias(f"_{side}") for side in ("e", "a")])
    grid = expected.sparkSession.createDataFrame(
        [(f, b) for f in features for b in range(bins)], "feature string, bin int")
    of_feature = Window.partitionBy("feature")  # one row per bin
    both = grid.join(counts, ["feature", "bin"], "left").select(
        "*", *[F.nullif(F.sum(f"_{side}").over(of_feature), F.lit(0)).alias(f"_{side}_n") for side in ("e", "a")])
    es = F.greatest(F.coalesce(F.col("_e"), F.lit(0)) / F.col("_e_n"), F.lit(floor))
    as_ = F.greatest(F.coalesce(F.col("_a"), F.lit(0)) / F.col("_a_n"), F.lit(floor))
    return (both.groupBy("feature")
            .agg(F.sum((as_ - es) * F.log(as_ / es)).alias("psi"),
                 F.max("_e_n").cast("long").alias("expected_rows"),
                 F.max("_a_n").cast("long").alias("actual_rows")))
