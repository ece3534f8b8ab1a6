"""Live fraud detection: every window that the feature stream closes is scored and logged."""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.requests import field_ok
from ..operators.modeling import fraud_probability
from ..operators.scoring import append_to_log
from ..schemas import FEATURE_COLUMNS, FEATURE_STORE_COLUMNS
from ..sources.sinks import read_batch, write_batch
from .windows import start_window_job


def check_windows(windows: DataFrame) -> DataFrame:
    """``windows`` with the names of features that break the rules for scoring requests, as ``errors``."""
    bad = [F.when(~F.coalesce(field_ok(f, F.col(f).cast("double")), F.lit(False)), F.lit(f)) for f in FEATURE_COLUMNS]
    return windows.withColumn("errors", F.array_compact(F.array(*bad)))


def score_windows(windows: DataFrame, batch_id: int, model: PipelineModel, version: str, root: str) -> None:
    """Write one batch's decisions, its rejected windows, and its rows of the prediction log.

    A batch that runs again replaces its own rows in all three.
    """
    checked = check_windows(windows)
    write_batch(checked.where(F.size("errors") > 0), f"{root}/rejects", batch_id)
    scored = (fraud_probability(model, checked.where(F.size("errors") == 0), keep=FEATURE_STORE_COLUMNS)
              .withColumn("is_fraud", F.col("prediction") == 1).drop("prediction")
              .withColumn("model_version", F.lit(version)))
    started = time.perf_counter()
    write_batch(scored, f"{root}/decisions", batch_id)
    latency_ms = (time.perf_counter() - started) * 1000
    written = read_batch(windows.sparkSession, f"{root}/decisions", batch_id, scored.schema)
    # A window is known by its customer and start, and complete at its end.
    window_id = F.concat_ws(":", F.coalesce(F.col("customer_id").cast("string"), F.lit("none")), F.unix_seconds("window_start"))
    append_to_log(written.withColumn("request_id", window_id).withColumn("received_ts", F.col("window_end")),
                  latency_ms, f"{root}/prediction_log", batch_id)


def start_detection_job(messages: DataFrame, model: PipelineModel, version: str, root: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Close windows of the transaction topic and decide on each as soon as it is complete."""
    return start_window_job(messages, root, checkpoint, trigger,
                            then=lambda windows, batch_id: score_windows(windows, batch_id, model, version, root))
