"""As-of join: each row with the latest earlier row of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  prefix: str = "") -> DataFrame:
    """Every row of ``left`` with the columns of the latest ``right`` row at or before its time.

    ``right_time`` holds whole minutes, so only the minute of a ``left`` row matters: each
    minute of a key is looked up once, and a busy key is as long as its span of time rather
    than its traffic.  The rows then meet their minute's answer in an equality join, which
    spreads a busy key by minutes.  ``right`` has one row per key and time; null keys
    match nothing.  Columns of ``right`` other than the key get ``prefix``.
    """
    values = [c for c in right.columns if c != key]
    asked = left.where(F.col(key).isNotNull()).select(key, F.date_trunc("minute", left_time).alias("_minute")).distinct()
    known = right.where(F.col(key).isNotNull()).select(key, F.col(right_time).alias("_minute"), F.struct(*values).alias("_found"))
    # At equal times the known row comes first.
    timeline = Window.partitionBy(key).orderBy("_minute", F.col("_found").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    answers = (known.withColumn("_asked", F.lit(False))
               .unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
               .withColumn("_found", F.last("_found", ignorenulls=True).over(timeline))
               .where("_asked").select(key, "_minute", "_found"))
    return (left.withColumn("_minute", F.date_trunc("minute", left_time)).join(answers, [key, "_minute"], "left")
            .select(*[F.col(c) for c in left.columns], *[F.col(f"_found.{c}").alias(f"{prefix}{c}") for c in values]))
