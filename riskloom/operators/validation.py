"""Validation of scoring requests into valid rows and rejects with reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import requests as rq
from ..functions.parsing import read_objects
from ..schemas import FEATURE_COLUMNS


def validate_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Check every request row on its own; repeats and retries are checked again.

    ``errors`` lists the failing fields in feature order, or is ``['body']`` when
    the body is not a JSON object.  Feature columns hold the converted values of
    valid rows and are null otherwise.  Columns named in ``keep`` are passed on last.
    """
    read = read_objects(requests, "body", rq.BODY_SCHEMA)
    staged = read.select("request_id", "received_ts", F.col("json_is_object").alias("_obj"), *keep,
                         *[F.col(f"json.{f}").alias(f"_t_{f}") for f in FEATURE_COLUMNS],
                         *[rq.as_number(F.col(f"json.{f}")).alias(f"_v_{f}") for f in FEATURE_COLUMNS])
    ok = {f: F.coalesce(rq.field_ok(f, F.col(f"_v_{f}")), F.lit(False)) for f in FEATURE_COLUMNS}
    # Plain conditional arrays (no lambda), so the whole check stays in generated code.
    none = F.array().cast("array<string>")
    field_errors = F.concat(*[F.when(ok[f], none).otherwise(F.array(F.lit(f))) for f in FEATURE_COLUMNS])
    all_ok = F.lit(True)
    for f in FEATURE_COLUMNS:
        all_ok = all_ok & ok[f]
    staged = staged.select(
        "request_id", "received_ts", *keep, *[f"_{kind}_{f}" for kind in "tv" for f in FEATURE_COLUMNS],
        (F.col("_obj") & all_ok).alias("valid"),
        F.when(F.col("_obj"), field_errors).otherwise(F.array(F.lit("body"))).alias("errors"))
    value = {f: rq.as_count(F.col(f"_t_{f}"), F.col(f"_v_{f}")) if f in rq.COUNT_FIELDS else F.col(f"_v_{f}") for f in FEATURE_COLUMNS}
    return staged.select(
        "request_id", "received_ts", "valid", "errors",
        *[F.when(F.col("valid"), value[f]).alias(f) for f in FEATURE_COLUMNS], *keep)


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("valid"))


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("valid")).select("request_id", "received_ts", "errors")
