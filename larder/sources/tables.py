"""Readers for the raw input tables, always with an explicit schema (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The order topic as delivered: one row per message.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("kafka_ts", T.TimestampNTZType()),
    ]
)

# Save log of user or restaurant documents.
DOC_LOG_SCHEMA = T.StructType(
    [
        T.StructField("doc_key", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
    ]
)

# The staging table: latest accepted enriched message per order.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("object_id", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("sent_dttm", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "order_messages": MESSAGE_SCHEMA,
    "user_docs": DOC_LOG_SCHEMA,
    "restaurant_docs": DOC_LOG_SCHEMA,
    "staged_orders": STAGING_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# Deal the messages to so many tasks before they are parsed. For topics in a few files of one row
# group each, which a scan can't split; leave it unset otherwise, since it shuffles all messages.
MESSAGE_TASKS = "spark.larder.messageTasks"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; the project tables use their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    tasks = spark.conf.get(MESSAGE_TASKS, None)
    return df.repartition(int(tasks)) if tasks and name == "order_messages" else df


def read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four inputs of the order warehouse."""
    return {name: read_table(spark, data_dir, name) for name in SCHEMAS}
