"""Strict JSON objects from text columns, and event time from text.

A text counts as an object only if it holds exactly one JSON object and nothing else.  A
wrongly typed field becomes null on its own, extra fields are ignored, and field names
are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How Spark's reader spells non-finite numbers; only bare they are numbers.
NON_FINITE = ("NaN", "Infinity", "+Infinity", "-Infinity", "INF", "+INF", "-INF")

# ISO-8601 date-time: 'T' or a space between date and time, optional fraction,
# optional offset (Z, +HH:MM, +HHMM or +HH).  Anything else is not an event time.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?$"


def read_objects(df: DataFrame, text_col: str, schema: T.StructType, name: str = "json") -> DataFrame:
    """``df`` with three more columns read from the JSON text in ``text_col``.

    ``<name>`` holds the fields of ``schema``, all null when the text is no object;
    ``<name>_is_object`` tells whether it is one, and ``<name>_is_typed`` whether also every
    field has its type.

    The text is parsed as the only element of a list that another field must follow, so
    text after the object, or a second one, spoils it.  The parsed value comes out of a
    generator, which filters cannot cross: each text is parsed once, whatever follows.
    """
    wrapped = T.StructType([T.StructField("only", T.ArrayType(schema)), T.StructField("end", T.IntegerType()),
                            T.StructField("broken", T.StringType())])
    parsed = F.from_json(F.concat(F.lit('{"only":['), F.col(text_col), F.lit('],"end":1}')), wrapped,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"})
    out = df.select("*", F.inline(F.array(F.struct(parsed.alias("_parsed")))))
    only = F.get("_parsed.only", F.lit(0))
    is_object = F.coalesce((F.size("_parsed.only") == 1) & (F.col("_parsed.end") == 1) & only.isNotNull(), F.lit(False))
    quoted = {f.name: _quoted_non_finite(text_col, f.name, only[f.name])
              for f in schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    typed = F.col("_parsed.broken").isNull()
    for is_quoted in quoted.values():
        typed = typed & ~is_quoted
    fields = [F.when(is_object & ~quoted[f.name] if f.name in quoted else is_object, only[f.name]).alias(f.name)
              for f in schema.fields]
    return out.select(*df.columns, F.struct(*fields).alias(name), is_object.alias(f"{name}_is_object"),
                      (is_object & typed).alias(f"{name}_is_typed"))


def _quoted_non_finite(text_col: str, field: str, value: Column) -> Column:
    """Whether a non-finite ``value`` was a string such as ``"NaN"``, which the reader takes for a number."""
    non_finite = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    # A bare token makes this stricter parser give null.
    return F.when(F.coalesce(non_finite, F.lit(False)),
                  F.coalesce(F.get_json_object(text_col, f"$.{field}").isin(*NON_FINITE), F.lit(False))).otherwise(F.lit(False))


def is_empty_payload(text: Column) -> Column:
    """A null or zero-length payload."""
    return text.isNull() | (F.length(text) == 0)


_HAS_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def event_time(text: Column) -> Column:
    """Event time from ISO-8601 text; an offset is honoured, none means UTC, other text is null.

    Text without an offset gets ``Z`` appended, so the result does not depend
    on the session time zone.
    """
    explicit = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(explicit))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_text(ts: Column, fmt: str) -> Column:
    """A timestamp rendered as UTC wall-clock text with ``fmt``, whatever the session time zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")), fmt)
