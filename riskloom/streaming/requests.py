"""Streaming jobs over scoring requests: validation, scoring and the request rate."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..operators import monitoring, scoring, validation
from ..sources.sinks import batch_writer, write_batch

RATE_DELAY = "2 minutes"


def start_validation_job(requests: DataFrame, out_root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Validate every request; write all checked rows and, separately, the rejects."""
    validated = validation.validate_requests(requests)

    def _write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, f"{out_root}/validated", batch_id)
        write_batch(validation.rejected_rows(batch), f"{out_root}/rejects", batch_id)
        batch.unpersist()

    return (validated.writeStream.outputMode("append").foreachBatch(_write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def start_scoring_job(requests: DataFrame, model: PipelineModel, version: str, out_root: str,
                      log_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Validate, score and log each micro-batch; a replayed batch replaces its own output."""
    def _score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        scoring.score_and_log(batch.sparkSession, batch, model, version, out_root, batch_id, log_path)
        batch.unpersist()

    return (requests.writeStream.outputMode("append").foreachBatch(_score)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def request_rate_stream(requests: DataFrame, delay: str = RATE_DELAY) -> DataFrame:
    """Requests per minute, each minute emitted once the watermark passes its end."""
    return monitoring.request_rates(requests.withWatermark("received_ts", delay))


def start_request_rate_job(requests: DataFrame, out_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    return (request_rate_stream(requests).writeStream.outputMode("append")
            .foreachBatch(batch_writer(out_path))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())
