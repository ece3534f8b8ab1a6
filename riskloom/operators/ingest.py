"""Decoding of landed topic messages.

Every message is identified by ``(msg_partition, msg_offset)``; landed files
overlap, so the same message can appear more than once and is kept once.  A
payload repeated by a producer retry has a new offset and counts again.

Deduplication runs after the payload has been parsed and projected, so the
shuffle carries a handful of typed columns per message rather than raw text.
Copies of a message are identical, so parsing before or after deduplication
gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import parsing
from ..schemas import MESSAGE_KEY, TRANSACTION_SCHEMA, WIDE_TRANSACTION_SCHEMA

PARSED_COLUMNS = ["msg_partition", "msg_offset", "broker_ts",
                  *[f.name for f in TRANSACTION_SCHEMA.fields], "event_time", "malformed"]


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message key.  Copies are identical, so any survivor will do.

    With only fixed-width columns beside the key, rows are grouped by the key
    alone; with text columns, grouping by the whole row gives the same result
    (copies are identical) as a hash aggregate instead of a sort of every row.
    """
    fixed = (T.BooleanType, T.IntegerType, T.LongType, T.DoubleType, T.TimestampType, T.DateType)
    if all(isinstance(f.dataType, fixed) for f in df.schema.fields):
        return df.dropDuplicates(MESSAGE_KEY)
    return df.distinct()


def _parsed(messages: DataFrame) -> DataFrame:
    """Messages with their payload, its six fields, ``event_time``, and whether it is empty or malformed."""
    read = parsing.read_objects(messages, "payload", TRANSACTION_SCHEMA)
    empty = parsing.is_empty_payload(F.col("payload"))
    return read.select("msg_partition", "msg_offset", "broker_ts", "json.*",
                       parsing.event_time(F.col("json.timestamp")).alias("event_time"),
                       (~empty & ~F.col("json_is_typed")).alias("malformed"), empty.alias("empty"), "payload")


def parse_transactions(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Parse each message with the fixed six-field schema and derive ``event_time``.

    ``malformed`` is true for a non-empty payload that is not one JSON object or
    that holds a wrongly typed field; null and empty payloads give null fields
    and ``malformed = false``.
    """
    out = _parsed(messages).select(*PARSED_COLUMNS)
    return distinct_messages(out) if dedupe else out


# The fields the feature jobs read.  A wrongly typed field only nulls itself, so
# parsing just these gives the same values as the full schema, with less work.
FEATURE_FIELDS = T.StructType([f for f in TRANSACTION_SCHEMA.fields
                               if f.name in ("customer_id", "amount", "timestamp", "is_fraud")])


def transactions_for_features(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """The narrow projection the feature jobs need: key, customer, amount, flag and event time."""
    out = parsing.read_objects(messages, "payload", FEATURE_FIELDS).select(
        "msg_partition", "msg_offset", "broker_ts", "json.customer_id", "json.amount", "json.is_fraud",
        parsing.event_time(F.col("json.timestamp")).alias("event_time"))
    return distinct_messages(out) if dedupe else out


def route_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each distinct message parsed, with its dead-letter ``reason`` (null for a good message).

    Only dead letters keep their ``payload``.
    """
    reason = F.when(F.col("empty"), F.lit("empty")).when(F.col("malformed"), F.lit("malformed"))
    routed = (_parsed(messages).withColumn("reason", reason)
              .withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
              .select(*PARSED_COLUMNS, "payload", "reason"))
    return distinct_messages(routed) if dedupe else routed


def split_routed(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good parsed transactions, dead letters) from :func:`route_messages` output."""
    dead = routed.where(F.col("reason").isNotNull()).select("msg_partition", "msg_offset", "broker_ts", "payload", "reason")
    return routed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS), dead


def route_dead_letters(messages: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split messages into (good, dead letters).

    A dead letter is a message whose payload is null or empty (reason
    ``empty``) or malformed (reason ``malformed``).  Good rows are the parsed
    transactions, ready for the feature job.  Every message lands in exactly one
    of the two outputs.  Callers that use both outputs should persist the
    routed messages (see :func:`route_messages`; a micro-batch does this once).
    """
    return split_routed(route_messages(messages, dedupe))


def dead_letters(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that cannot be parsed or carry no payload, with the raw text and a reason."""
    # The reason is decided before deduplication so the shuffle only carries
    # rows that are dead letters.
    dead = split_routed(route_messages(messages, dedupe=False))[1]
    return distinct_messages(dead) if dedupe else dead


def raw_transactions(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every message whose payload is a JSON object, read with the wider ten-field schema.

    Text fields keep their text exactly; a JSON number in a text field becomes
    its JSON text.  ``event_date`` is the UTC date of ``event_time`` and is the
    partition column of the stored table.
    """
    out = (parsing.read_objects(messages, "payload", WIDE_TRANSACTION_SCHEMA)
           .where("json_is_object")
           .select("msg_partition", "msg_offset", "json.*")
           .withColumn("event_time", parsing.event_time(F.col("timestamp")))
           .withColumn("event_date", parsing.utc_date(F.col("event_time"))))
    out = out.select("msg_partition", "msg_offset", "transaction_id", "customer_id", "merchant_id",
                     "amount", "currency", "card_last_4", "is_fraud", "country", "device_type",
                     "event_time", "event_date")
    return distinct_messages(out) if dedupe else out


def parse_error_summary(parsed: DataFrame) -> DataFrame:
    """Per UTC broker day: messages, and how many were empty, malformed or lacked key fields.

    ``parsed`` is the output of :func:`parse_transactions` plus an ``empty``
    flag (see :func:`parse_with_empty_flag`).
    """
    return (parsed
            .groupBy(parsing.utc_date(F.col("broker_ts")).alias("broker_date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("empty")).alias("empty"),
                 F.count_if(F.col("malformed")).alias("malformed"),
                 F.count_if(F.col("event_time").isNull()).alias("null_event_time"),
                 F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
                 F.count_if(F.col("amount").isNull()).alias("null_amount")))


def parse_with_empty_flag(messages: DataFrame) -> DataFrame:
    """Parsed transactions with an ``empty`` flag for null or empty payloads."""
    return distinct_messages(_parsed(messages).select(
        "msg_partition", "msg_offset", "broker_ts", "empty", "malformed", "customer_id", "amount", "event_time"))


# Non-finite doubles Spark's JSON writer quotes; the topic carries them as bare tokens.
_QUOTED_NON_FINITE = r'"amount":"(NaN|Infinity|-Infinity)"'


def encode_transactions(parsed: DataFrame) -> DataFrame:
    """Encode parsed transactions as topic messages: one JSON object per row.

    Keys follow producer order, null fields are left out, the time is written in
    UTC with six fraction digits and a ``Z``, and a NaN amount is the bare token
    ``NaN``, so parsing the value gives back the same fields.
    """
    body = F.struct(
        F.col("transaction_id"), F.col("customer_id"), F.col("merchant_id"), F.col("amount"),
        parsing.utc_text(F.col("event_time"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        F.col("is_fraud"),
    )
    value = F.regexp_replace(F.to_json(body), _QUOTED_NON_FINITE, r'"amount":$1')
    return parsed.select("msg_partition", "msg_offset", value.alias("value"))


def encodable(parsed: DataFrame) -> DataFrame:
    """Rows that can be re-published: well formed, with id, customer and event time."""
    return parsed.where(~F.col("malformed") & F.col("transaction_id").isNotNull()
                        & F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
