"""Batch scoring of the request table with the saved boosted model.

Requests are validated; rejects are written with their reasons; valid rows are
scored, written, and appended to the prediction log.  The log append for one
input batch replaces any earlier append of the same batch, so rerunning the
job does not log a request twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import read_objects
from ..operators import asof, features, ingest, scoring, validation
from ..schemas import FEATURE_COLUMNS
from ..sources import tables
from ..sources.sinks import read_batches, write_fresh
from .dataset import artifact_path
from .features import FEATURES_1M_SQL
from .monitoring import VALIDATE_REQUESTS_SQL
from .training import boosted_artifacts


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score the request table, write rejects, append scored rows to the log."""
    model, version, _ = boosted_artifacts(spark, data_dir)
    root = artifact_path(spark, data_dir, "scoring")
    # Checked requests are cached, and cached partitions are never merged, so there is one for each core.
    requests = tables.score_requests(spark, data_dir).repartition(spark.sparkContext.defaultParallelism)
    return scoring.score_and_log(spark, requests, model, version, root, 0, f"{root}/prediction_log")


def log_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request table into the prediction log and read the log back."""
    score_requests_batch(spark, data_dir)
    root = artifact_path(spark, data_dir, "scoring")
    log = read_batches(spark, f"{root}/prediction_log")
    return log.select(*scoring.LOG_COLUMNS)


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reject output of the last batch scoring run, with reasons."""
    root = artifact_path(spark, data_dir, "scoring")
    return read_batches(spark, f"{root}/rejects")


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features that clients sent for scoring beside those the topic gives at that time.

    Every valid request meets its customer's latest complete one-minute window, however
    old.  Requests without a customer, or with one the topic does not know, keep nulls.
    """
    customer = T.StructType([T.StructField("customer_id", T.IntegerType())])
    requests = (read_objects(tables.spread(tables.score_requests(spark, data_dir)), "body", customer)
                .select("request_id", "received_ts", "body", "json.customer_id"))
    # Both sides of the join read the valid requests, so they are checked once and written.
    valid = write_fresh(validation.valid_rows(validation.validate_requests(requests, keep=["customer_id"])), "valid_requests")
    windows = features.features_1m(ingest.transactions_for_features(tables.messages(spark, data_dir)))
    matched = asof.latest_before(valid, windows, "customer_id", "received_ts", "window_end", prefix="topic_")
    return matched.select("request_id", "received_ts", "customer_id", F.col("topic_window_start").alias("window_start"),
                          *[F.col(f).alias(f"sent_{f}") for f in FEATURE_COLUMNS], *[f"topic_{f}" for f in FEATURE_COLUMNS])


# DuckDB SQL over the same tables stating what the query returns; the tests compare with it.
_CUSTOMER_SQL = """CASE WHEN json_type(o, '$.customer_id') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract_string(o, '$.customer_id') AS INTEGER) END AS customer_id"""

SERVING_SKEW_SQL = f"""
WITH sent AS ({VALIDATE_REQUESTS_SQL.replace("AS valid, errors,", f"AS valid, errors, {_CUSTOMER_SQL},")}),
topic AS ({FEATURES_1M_SQL})
SELECT s.request_id, s.received_ts, s.customer_id, t.window_start,
       {', '.join(f"s.{f} AS sent_{f}" for f in FEATURE_COLUMNS)},
       {', '.join(f"t.{f} AS topic_{f}" for f in FEATURE_COLUMNS)}
FROM (SELECT * FROM sent WHERE valid) s
ASOF LEFT JOIN topic t ON s.customer_id = t.customer_id AND s.received_ts >= t.window_end
"""
