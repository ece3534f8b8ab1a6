"""Schemas of the messages, features, requests and logs the jobs exchange."""

from __future__ import annotations

from pyspark.sql import types as T

# Fixed six-field transaction message, in producer order.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("merchant_id", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
])

# Wider ten-field message some producers send: a text transaction id plus
# currency, card suffix, country and device.
WIDE_TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("merchant_id", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("card_last_4", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("device_type", T.StringType()),
])

# Landed topic rows.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

MESSAGE_KEY = ["msg_partition", "msg_offset"]

# The four model inputs, in the order the model reads them.
FEATURE_COLUMNS = ["transaction_count_1m", "avg_amount_1m", "max_amount_1m", "fraud_count_1m"]

FEATURE_STORE_COLUMNS = ["customer_id", *FEATURE_COLUMNS, "window_start", "window_end"]

FEATURE_STORE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("transaction_count_1m", T.LongType()),
    T.StructField("avg_amount_1m", T.DoubleType()),
    T.StructField("max_amount_1m", T.DoubleType()),
    T.StructField("fraud_count_1m", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("transaction_count_1m", T.LongType()),
    T.StructField("avg_amount_1m", T.DoubleType()),
    T.StructField("max_amount_1m", T.DoubleType()),
    T.StructField("fraud_count_1m", T.LongType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("fraud_probability", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("transaction_id", T.LongType()),
])
