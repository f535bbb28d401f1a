"""Read the three raw feeds with their fixed schemas.

Each feed is a Parquet table of text columns.  Reading with an explicit schema
means nothing is inferred, column pruning reaches the scan, and a missing
column fails at analysis time instead of producing silent nulls.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas


@dataclass(frozen=True)
class RawFeeds:
    customer_master: DataFrame
    product_master: DataFrame
    txn_feed: DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster can run.

    A Parquet row group cannot be split, so a feed delivered as one large row
    group is read by a single task, and everything up to the first shuffle
    (parsing, broadcast lookups) would run there.  Such a scan is spread
    round-robin over ``min_partitions`` (default: the default parallelism).
    A large input already arrives in many splits and is left alone, so this
    adds no shuffle at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, folder: str, name: str, schema=None,
               spread_small_scans: bool = True) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (file or folder), with a fixed schema
    when one is given."""
    path = os.path.join(folder, f"{name}.parquet")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return spread(df) if spread_small_scans else df


def read_feeds(spark: SparkSession, folder: str) -> RawFeeds:
    """The customer master, product master and transaction feed in ``folder``."""
    return RawFeeds(
        customer_master=read_table(spark, folder, "customer_master", schemas.CUSTOMER_MASTER),
        product_master=read_table(spark, folder, "product_master", schemas.PRODUCT_MASTER),
        txn_feed=read_table(spark, folder, "txn_feed", schemas.TXN_FEED),
    )
