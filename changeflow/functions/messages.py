"""JSON messages: wrap rows as one ``value`` string and parse them back.

A message is the compact JSON of the whole row followed by ``kafka_timestamp``
(publish time, one value per batch, millisecond precision) and
``kafka_topic``.  NULL fields are left out.  An input column that happens to be
called ``value`` stays inside the JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_FIELD = "kafka_topic"
TIME_FIELD = "kafka_timestamp"
DEFAULT_TOPIC = "input-topic"
# Times in messages are written and read as UTC, whatever the session time zone.
JSON_OPTIONS = {"timeZone": "UTC"}


def envelope_struct(df: DataFrame, topic: str, publish_time: Column | None = None) -> Column:
    """The row as a struct, followed by publish time and topic."""
    publish_time = publish_time if publish_time is not None else F.current_timestamp()
    return F.struct(
        *[F.col(c) for c in df.columns],
        publish_time.alias(TIME_FIELD),
        F.lit(topic).alias(TOPIC_FIELD),
    )


def to_message(df: DataFrame, topic: str = DEFAULT_TOPIC, publish_time: Column | None = None,
               keep: list[str] | None = None) -> DataFrame:
    """One ``value`` JSON string per row; ``keep`` columns are carried alongside."""
    value = F.to_json(envelope_struct(df, topic, publish_time), JSON_OPTIONS).alias("value")
    return df.select(*[F.col(c).alias(c) for c in (keep or [])], value)


def message_schema(row_schema: T.StructType) -> T.StructType:
    """Schema of a message's JSON object for rows of ``row_schema``."""
    return T.StructType(
        list(row_schema.fields)
        + [T.StructField(TIME_FIELD, T.TimestampType(), True), T.StructField(TOPIC_FIELD, T.StringType(), True)]
    )


def decode(messages: DataFrame, row_schema: T.StructType, value_col: str = "value") -> DataFrame:
    """Parse ``value`` back into typed columns; a missing field reads as NULL."""
    schema = message_schema(row_schema)
    parsed = messages.select(F.from_json(F.col(value_col), schema, JSON_OPTIONS).alias("_m"))
    return parsed.select("_m.*")
