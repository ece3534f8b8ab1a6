"""Stream sources: the transaction topic, scoring requests and the prediction log.

The topic comes from Kafka in production; landed Parquet files with the same
columns serve replays and tests.  File sources read files in modification
order, ``files_per_batch`` bounding how many go into one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import MESSAGE_SCHEMA, PREDICTION_LOG_SCHEMA, REQUEST_SCHEMA


def _files(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def landed_messages(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed topic files (msg_offset, msg_partition, broker_ts, payload) as a stream."""
    return _files(spark, path, MESSAGE_SCHEMA, files_per_batch)


def kafka_messages(spark: SparkSession, servers: str, topic: str,
                   starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """The topic read from Kafka, with the landed-file column names.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .options(**(options or {}))
           .load())
    return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                      F.col("timestamp").alias("broker_ts"),
                      F.col("value").cast("string").alias("payload"))


def request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return _files(spark, path, REQUEST_SCHEMA, files_per_batch)


def log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return _files(spark, path, PREDICTION_LOG_SCHEMA, files_per_batch)
