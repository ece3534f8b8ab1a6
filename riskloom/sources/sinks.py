"""Table sinks for batch jobs and replay-safe sinks for streams.

A streaming sink written with ``foreachBatch`` can see the same batch id twice
after a failure between the write and the checkpoint commit.  The stream sinks
here write each micro-batch into its own ``batch_id`` partition and overwrite
only that partition, so a replayed batch replaces its earlier output instead of
appending it again.  A sink folder belongs to one checkpoint, because batch ids
start over with a new checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    The default refuses to write over an existing folder; pass ``mode="append"``
    to add to a table.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    # Partition columns come back last; restore the producer's column order.
    return out.select(*df.columns)


def write_fresh(df: DataFrame, kind: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder of its own under the shared folder and return it.

    Each run gets its own folder, so a later run never overwrites files that a
    DataFrame returned by an earlier run still reads.
    """
    from ..session import fresh_path
    return write_table(df, fresh_path(df.sparkSession, kind), partition_by=partition_by)


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch, replacing any earlier write of the same batch id."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*(partition_by or []), BATCH_COLUMN)
       .parquet(path))


def batch_writer(path: str, partition_by: list[str] | None = None,
                 transform: Callable[[DataFrame, int], DataFrame] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch replay-safely to ``path``."""
    def _write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        write_batch(out, path, batch_id, partition_by)
    return _write


def read_batches(spark, path: str, schema=None, keep_batch_id: bool = False) -> DataFrame:
    """Read a table written by :func:`write_batch`; an unwritten table reads as empty."""
    try:
        out = spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    if not keep_batch_id:
        out = out.drop(BATCH_COLUMN)
    if schema is not None:
        out = out.select(*[f.name for f in schema.fields if f.name in out.columns])
    return out


def read_batch(spark, path: str, batch_id: int, schema) -> DataFrame:
    """One batch written by :func:`write_batch`, without listing the others; empty if it holds no rows."""
    try:
        return spark.read.schema(schema).parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish_messages(df: DataFrame, target: str, fmt: str = "text",
                     kafka_options: dict | None = None) -> None:
    """Publish a ``value`` column: as text lines at ``target``, or to Kafka topic ``target``."""
    if fmt == "kafka":
        (df.selectExpr("CAST(value AS STRING) AS value").write.format("kafka")
           .options(**(kafka_options or {})).option("topic", target).save())
    else:
        df.select("value").write.mode("append").text(target)
