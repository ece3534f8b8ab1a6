"""Scoring of validated requests and the rows appended to the prediction log."""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import FEATURE_COLUMNS
from ..sources.sinks import read_batch, read_batches, write_batch
from . import validation
from .modeling import fraud_probability

SCORED_COLUMNS = ["request_id", "received_ts", *FEATURE_COLUMNS,
                  "fraud_probability", "is_fraud", "model_version"]

LOG_COLUMNS = ["id", "ts", *FEATURE_COLUMNS, "is_fraud", "fraud_probability", "model_version",
               "latency_ms"]

# Groups, by hash of the request, that log ids are counted in.
ID_GROUPS = 4096


def score_valid(model: PipelineModel, version: str, valid: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability of fraud, the boolean decision at ``threshold`` and the model's version tag."""
    scored = fraud_probability(model, valid, threshold,
                               keep=["request_id", "received_ts", *FEATURE_COLUMNS])
    return scored.select("request_id", "received_ts", *FEATURE_COLUMNS, "fraud_probability",
                         (F.col("prediction") == 1).alias("is_fraud"),
                         F.lit(version).alias("model_version"))


def log_rows(scored: DataFrame, latency_ms: float, first_id: int = 0) -> DataFrame:
    """Prediction-log rows for one batch of scored requests, with ids from ``first_id`` on.

    Only the content of the rows decides their order, so a replayed batch gives every
    request the same id however its files or partitions lie.  ``ts`` is the arrival time.
    """
    content = ["request_id", "received_ts", *FEATURE_COLUMNS, "fraud_probability", "is_fraud", "model_version"]
    grouped = scored.withColumn("_group", F.pmod(F.xxhash64("request_id", "received_ts"), F.lit(ID_GROUPS)))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("_n")).select(
        "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_group").orderBy(*content)) - 1
    numbered = grouped.withColumn("_within", within)
    # At most ID_GROUPS rows.
    return numbered.join(F.broadcast(starts), on="_group").select(
        (F.lit(first_id).cast("long") + F.col("_start") + F.col("_within")).alias("id"),
        F.col("received_ts").alias("ts"), *FEATURE_COLUMNS,
        "is_fraud", "fraud_probability", "model_version",
        F.lit(float(max(latency_ms, 0.0))).alias("latency_ms"))


_NEXT_ID = "next_id bigint"


def first_log_id(spark: SparkSession, log_path: str, batch_id: int) -> int:
    """The id after the last one of the batch before; 0 for the first batch of a log.

    Every batch leaves its next free id beside the log, so only the batch before is
    read.  Where batch numbers have gaps, all earlier batches are looked up.
    """
    ends = f"{log_path}_next_ids"
    row = read_batch(spark, ends, batch_id - 1, _NEXT_ID).first()
    if row is None and batch_id > 0:
        earlier = read_batches(spark, ends, StructType.fromDDL(f"{_NEXT_ID}, batch_id bigint"), keep_batch_id=True)
        row = earlier.where(F.col("batch_id") < batch_id).agg(F.max("next_id").alias("next_id")).first()
    return (row["next_id"] or 0) if row else 0


def append_to_log(scored: DataFrame, latency_ms: float, log_path: str, batch_id: int) -> None:
    """Append one batch of scored requests to the log, replacing an earlier write of the same batch."""
    spark = scored.sparkSession
    first_id = first_log_id(spark, log_path, batch_id)
    write_batch(log_rows(scored, latency_ms, first_id), log_path, batch_id)
    write_batch(scored.agg((F.count(F.lit(1)) + first_id).alias("next_id")), f"{log_path}_next_ids", batch_id)


def score_and_log(spark: SparkSession, requests: DataFrame, model: PipelineModel,
                  version: str, out_root: str, batch_id: int, log_path: str) -> DataFrame:
    """Validate, score, write rejects and scored rows, and append the batch to the log.

    Returns the written scored rows.  Used for whole tables and for micro-batches.
    """
    # Checked once, used by both the reject and the scored output.
    validated = validation.validate_requests(requests).persist()
    write_batch(validation.rejected_rows(validated), f"{out_root}/rejects", batch_id)
    scored = score_valid(model, version, validation.valid_rows(validated))
    started = time.perf_counter()
    write_batch(scored, f"{out_root}/scored", batch_id)
    latency_ms = (time.perf_counter() - started) * 1000.0
    validated.unpersist()
    this_batch = read_batch(spark, f"{out_root}/scored", batch_id, scored.schema)
    append_to_log(this_batch, latency_ms, log_path, batch_id)
    return this_batch.select(*SCORED_COLUMNS)
