"""Intermediate tables on the cluster's shared checkpoint folder, and joins that
broadcast a side only after its size is known."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir

BROADCAST_ROWS = 200_000
#: Rows and bytes that go to a Python worker at once.
BATCH_ROWS, BATCH_BYTES = 1000, 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep Python workers' memory bounded however long the texts are: the session's
    usual ten thousand rows at once could hold gigabytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def new_folder(spark: SparkSession, label: str) -> str:
    """A new path under the shared checkpoint folder; nothing is created yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back: it is computed once,
    and survives the loss of any executor."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str,
                 limit: int = BROADCAST_ROWS) -> DataFrame:
    """Join a stored table of narrow rows.  It is counted first: up to ``limit``
    rows it is broadcast, beyond that both sides are shuffled."""
    few = right.limit(limit + 1).count() <= limit
    return left.join(F.broadcast(right) if few else right, on, how)
