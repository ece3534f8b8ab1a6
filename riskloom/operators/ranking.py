"""Exact rank statistics that stay distributed: quantiles and ROC AUC.

Both need, for a value, how many rows lie below it.  A single window ordered
by value would send every distinct value of a group to one task.  Instead the
values are first collapsed to (value, count), then placed in monotone buckets
(a few thousand per octave of magnitude); cumulative counts are taken over the
small bucket table and, only where needed, over the values inside a bucket.
Ties collapse into one (value, count) row, so a hot value costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INF = float("inf")


def order_key(v: Column, bits: int = 12) -> Column:
    """A bigint bucket key that never decreases as ``v`` increases.

    Positive values are bucketed by ``floor(log2(v) * 2**bits)``, so each bucket
    spans a relative width of about ``2**-bits``; negatives mirror that; zero
    and infinities get buckets of their own.  NaN is not expected here.
    """
    scale = float(1 << bits)
    return (F.when(v == _INF, F.lit(3_000_000_000))
             .when(v == -_INF, F.lit(-3_000_000_000))
             .when(v > 0, F.lit(2_000_000_000) + F.floor(F.log2(v) * scale))
             .when(v == 0, F.lit(0))
             .otherwise(F.lit(-2_000_000_000) - F.floor(F.log2(-v) * scale))
             .cast("long"))


def score_key(v: Column, bits: int = 12) -> Column:
    """Like :func:`order_key`, but as fine just below 1 as just above 0.

    Scores of a confident model crowd at both ends; ``1 - v`` is exact from a half on.
    """
    scale = float(1 << bits)
    return (F.when((v > 0.5) & (v < 1), F.lit(2_000_000_000) - F.floor(F.log2(1 - v) * scale))
             .when(v >= 1, order_key(v, bits) + 1_000_000)
             .otherwise(order_key(v, bits)).cast("long"))


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner equi-join on ``keys``; without keys every left row meets every right row."""
    return left.join(right, on=keys, how="inner") if keys else left.crossJoin(right)


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def exact_quantiles(df: DataFrame, value_col: str, quantiles: Sequence[float],
                    group_cols: Sequence[str] = (), bits: int = 12) -> DataFrame:
    """Exact quantiles with linear interpolation, per group.

    For ``n`` usable (non-null, non-NaN) values sorted ascending, the ``q``
    quantile is the value at position ``q * (n - 1)`` counted from 0,
    interpolated between its neighbours.  Returns ``group_cols..., quantile,
    value, n``; groups without usable values give no rows.
    """
    g = list(group_cols)
    v = F.col(value_col)
    counts = (df.select(*g, v.cast("double").alias("_v"))
                .where(_usable(F.col("_v")))
                .groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))
                .withColumn("_k", order_key(F.col("_v"), bits)))
    buckets = counts.groupBy(*g, "_k").agg(F.sum("_c").alias("_bc"))
    wg = Window.partitionBy(*g) if g else Window.partitionBy()
    buckets = (buckets
               .withColumn("_n", F.sum("_bc").over(wg))
               .withColumn("_before", F.coalesce(
                   F.sum("_bc").over(wg.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    # One target per (group, quantile, side): the ranks just below and above the position.
    targets = (buckets.select(*g, "_n").distinct()
               .withColumn("_q", F.explode(qs))
               .withColumn("_pos", F.col("_q") * (F.col("_n") - 1))
               .withColumn("_side", F.explode(F.array(F.lit(0), F.lit(1))))
               .withColumn("_rank", F.when(F.col("_side") == 0, F.floor("_pos"))
                           .otherwise(F.ceil("_pos")).cast("long")))
    # ``targets`` has two rows per (group, quantile).
    hit = _join(F.broadcast(targets) if not g else targets,
                buckets.select(*g, "_k", "_bc", "_before"), g) \
                 .where((F.col("_before") <= F.col("_rank"))
                        & (F.col("_rank") < F.col("_before") + F.col("_bc")))
    # Only the buckets that hold a target rank are ranked value by value.
    wanted = hit.select(*g, "_k").distinct()
    inside = counts.join(wanted, on=[*g, "_k"], how="left_semi")
    wk = Window.partitionBy(*g, "_k").orderBy("_v")
    inside = inside.withColumn("_vbefore", F.coalesce(
        F.sum("_c").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    located = (hit.join(inside, on=[*g, "_k"], how="inner")
               .where((F.col("_before") + F.col("_vbefore") <= F.col("_rank"))
                      & (F.col("_rank") < F.col("_before") + F.col("_vbefore") + F.col("_c"))))
    picked = (located.groupBy(*g, "_q", "_n", "_pos")
              .agg(F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_lo"),
                   F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_hi")))
    frac = F.col("_pos") - F.floor("_pos")
    value = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")) \
             .otherwise(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac)
    return picked.select(*g, F.col("_q").alias("quantile"), value.alias("value"),
                         F.col("_n").alias("n"))


def exact_auc(df: DataFrame, label_col: str, score_col: str,
              group_cols: Sequence[str] = (), bits: int = 12, weight_col: str | None = None) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked correctly.

    Tied scores count one half.  A row stands for as many as ``weight_col`` says.  Returns ``group_cols..., auc, positives,
    negatives``; ``auc`` is null when a class is missing.
    """
    g = list(group_cols)
    lab = F.col(label_col)
    weight = F.col(weight_col) if weight_col else F.lit(1)
    per_score = (df.select(*g, lab.alias("_y"), F.col(score_col).cast("double").alias("_s"), weight.cast("bigint").alias("_w"))
                 .groupBy(*g, "_s")
                 .agg(F.sum(F.when(F.col("_y") == 1, F.col("_w")).otherwise(0)).alias("_p"),
                      F.sum(F.when(F.col("_y") == 0, F.col("_w")).otherwise(0)).alias("_m"))
                 .withColumn("_k", score_key(F.col("_s"), bits)))
    buckets = per_score.groupBy(*g, "_k").agg(F.sum("_m").alias("_bm"))
    wg = Window.partitionBy(*g) if g else Window.partitionBy()
    buckets = buckets.withColumn("_mbefore", F.coalesce(
        F.sum("_bm").over(wg.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    wk = Window.partitionBy(*g, "_k").orderBy("_s")
    ranked = (per_score
              .withColumn("_min", F.coalesce(
                  F.sum("_m").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .join(buckets.select(*g, "_k", "_mbefore"), on=[*g, "_k"], how="inner"))
    wins = F.col("_p") * (F.col("_mbefore") + F.col("_min") + F.col("_m") * 0.5)
    agg = ranked.groupBy(*g).agg(F.sum(wins).alias("_wins"),
                                 F.sum("_p").alias("positives"),
                                 F.sum("_m").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*g, auc.alias("auc"),
                      F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
                      F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"))


def approx_auc(df: DataFrame, label_col: str, score_col: str,
               group_cols: Sequence[str] = ()) -> DataFrame:
    """ROC AUC over cells that each hold about a thousandth of the negative rows, per group.

    Cell edges are approximate quantiles of the negatives' scores, and a score equal to
    an edge has a cell of its own.  Scores in the same cell count as ties, which moves the
    result by at most half the largest share of negatives inside a cell: below 0.001 for
    any spread of scores.  Class counts are exact.
    """
    g = list(group_cols)
    rows = df.select(*g, F.col(label_col).alias("_y"), F.col(score_col).cast("double").alias("_s"))
    edges = rows.groupBy(*g).agg(F.percentile_approx(
        F.when(F.col("_y") == 0, F.col("_s")), [i / 1024 for i in range(1, 1024)], 10_000).alias("_edges"))
    # Binary search for the number of edges below the score.
    below = F.aggregate(F.array(*[F.lit(1 << i) for i in range(9, -1, -1)]), F.lit(0), lambda at, step: at + F.when(
        F.get(F.col("_edges"), at + step - 1) < F.col("_s"), step).otherwise(0))
    on_edge = F.coalesce(F.get(F.col("_edges"), F.col("_below")) == F.col("_s"), F.lit(False)).cast("int")
    # One row per group.
    joined = rows.join(F.broadcast(edges), on=g) if g else rows.crossJoin(F.broadcast(edges))
    per_cell = (joined.withColumn("_below", below)
                .select(*g, "_y", F.when(F.col("_s").isNotNull(), 2 * F.col("_below") + on_edge).alias("_cell"))
                .groupBy(*g, "_cell")
                .agg(F.count_if(F.col("_y") == 1).alias("_p"),
                     F.count_if(F.col("_y") == 0).alias("_m")))
    wg = Window.partitionBy(*g) if g else Window.partitionBy()
    ranked = per_cell.withColumn("_mbefore", F.coalesce(
        F.sum("_m").over(wg.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    wins = F.col("_p") * (F.col("_mbefore") + F.col("_m") * 0.5)
    agg = ranked.groupBy(*g).agg(F.sum(wins).alias("_wins"),
                                 F.sum("_p").alias("positives"),
                                 F.sum("_m").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*g, auc.alias("auc"),
                      F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
                      F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"))
