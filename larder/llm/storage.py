"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from larder.session import checkpoint_root


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write `df` once below the shared checkpoint folder and read it back.

    Later steps start from the stored rows, so a lost executor costs no recomputation of what
    came before. Each call writes a new folder; nothing is overwritten.
    `zstd` compression takes more time, and less space where rows repeat each other."""
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
