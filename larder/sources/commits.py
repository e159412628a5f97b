"""Committed attempts of a load, recorded with the rows themselves.

Every attempt adds one marker row to what it writes. The latest attempt of a load counts, even
if it has no other row, so an empty retry replaces an earlier attempt too.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_committed"


def write_attempt(rows: DataFrame, location: str, batch_id: int) -> None:
    """Write `rows` as a new attempt of load `batch_id`; it supersedes earlier attempts."""
    marker = rows.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema], F.lit(True).alias(MARKER))
    marked = rows.withColumn(MARKER, F.lit(False)).unionByName(marker)
    # names of later attempts sort after those of earlier ones
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    marked.write.parquet(f"{location}/batch_id={batch_id}/attempt={attempt}")


def _stored(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(MARKER, T.BooleanType()), T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])


def stream_attempts(spark: SparkSession, location: str, schema: T.StructType, max_attempts: int | None = None) -> DataFrame:
    """The rows of every attempt as a stream: each row at least once."""
    reader = spark.readStream.schema(_stored(schema))
    if max_attempts:
        # an attempt has a file for its marker and some for its rows
        reader = reader.option("maxFilesPerTrigger", 2 * max_attempts)
    return reader.parquet(location).where(~F.col(MARKER)).drop(MARKER, "batch_id", "attempt")


def read_attempts(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """The rows of each load's latest attempt, with its batch_id. No load yet: no rows.

    Only a missing path means that nothing was loaded; any other error is raised."""
    stored = _stored(schema)
    try:
        df = spark.read.schema(stored).option("basePath", location).parquet(f"{location}/batch_id=*/attempt=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], stored).drop(MARKER, "attempt")
    # One row per load. Dealt by load, all rows of a full load would meet in one task.
    latest = F.broadcast(df.where(MARKER).groupBy("batch_id").agg(F.max("attempt").alias("attempt")))
    return df.where(~F.col(MARKER)).join(latest, ["batch_id", "attempt"], "left_semi").drop(MARKER, "attempt")
