"""Model registry: saved versions, what each training run measured, and which version is served.

A registry is a folder.  Every version has a model folder and a run record of its own;
the decisions which version to serve are appended, and the latest one holds.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from .sinks import read_batches

RUN = ("version_number int, model_version string, parameters map<string,string>, metrics map<string,double>, "
       "feature_importance map<string,double>, confusion_matrix array<struct<label: int, prediction: int, rows: bigint>>")
SERVED = "decided_at timestamp, model_version string, model_path string"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_batches(spark, path, spark.createDataFrame([], schema).schema)


def runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per recorded training run."""
    return _table(spark, f"{root}/runs", RUN)


def record_run(spark: SparkSession, root: str, number: int, version: str, parameters: dict, metrics: dict,
               importance: dict, confusion: list[tuple[int, int, int]]) -> None:
    """Record a run's parameters, metrics, feature importance and confusion matrix."""
    row = (number, version, {k: str(v) for k, v in parameters.items()}, metrics, importance, confusion)
    spark.createDataFrame([row], RUN).coalesce(1).write.mode("append").parquet(f"{root}/runs")


def serve(spark: SparkSession, root: str, version: str, model_path: str) -> None:
    """Record that ``version`` is to be served from now on."""
    (spark.createDataFrame([(version, model_path)], "model_version string, model_path string").coalesce(1)
     .select(F.current_timestamp().alias("decided_at"), "*").write.mode("append").parquet(f"{root}/served"))
