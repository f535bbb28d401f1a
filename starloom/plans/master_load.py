"""The master job: validate the masters, then load the dimensions.

Order matters: both masters are validated before any dimension is written,
the invalid rows go to the quarantine table, and only then are the five
dimensions and the product lookup written.  Dimensions only ever gain keys
(``insert_if_absent``), so delivering masters again never changes a row that
reports may already have used, and a repeat delivery adds nothing.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators import dimensions as dims
from starloom.operators.quality import master_rejects
from starloom.plans.customer_slices import SLICE_ROWS, insert_customers
from starloom.plans.storage import (
    MASTER_LOG, StoredWarehouse, insert_if_absent, new_load_id,
)


class MasterDataError(ValueError):
    """Raised by a strict master load when a master row does not validate."""


def load_master_dimensions(wh: StoredWarehouse, customer_master: DataFrame,
                           product_master: DataFrame, on_error: str = "quarantine",
                           slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Validate both masters, quarantine bad rows, write the dimensions.

    Returns one row per dimension: table_name and its stored row count.
    ``on_error='fail'`` raises before anything is written when a master row
    does not validate.  More than ``slice_rows`` new customers are stored in slices
    by key, so that small batches read few of them.
    """
    spark = wh.spark
    load = new_load_id()
    rejects = master_rejects(customer_master, product_master)
    if on_error == "fail":
        first = rejects.limit(1).collect()
        if first:
            raise MasterDataError(f"{first[0]['source']} row {first[0]['row_no']}: "
                                  f"{first[0]['reason']}")
    seen = Observation("master_rejects")
    (rejects.withColumn("load", F.lit(load)).observe(seen, F.count(F.lit(1)).alias("n"))
     .write.mode("append").partitionBy("load").parquet(wh.path("master_rejects")))

    customer_rows = customer_master.count()
    built = {
        "customer_dim": dims.build_customer_dim(customer_master),
        "product_dim": dims.build_product_dim(product_master),
        "store_dim": dims.build_store_dim(product_master),
        "supplier_dim": dims.build_supplier_dim(product_master),
        "time_dim": dims.build_time_dim(spark, wh.calendar),
    }
    # The five writes are independent; submitted together they run as
    # concurrent Spark jobs and share the executors instead of queueing.
    def insert(item):
        name, rows = item
        if name == "customer_dim":
            return insert_customers(wh, rows, customer_rows, slice_rows)
        _, key = schemas.DIMENSIONS[name]
        return insert_if_absent(wh.dimension(name), rows, key, wh.path(name))

    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        list(pool.map(insert, built.items()))

    (dims.build_product_lookup(product_master).withColumn("load", F.lit(load))
     .write.mode("append").partitionBy("load").parquet(wh.path("product_lookup")))
    stats = spark.createDataFrame([(
        load, customer_rows, product_master.count(), int(seen.get.get("n", 0)),
        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
    )], MASTER_LOG)
    stats.write.mode("append").partitionBy("load").parquet(wh.path("master_log"))
    return dimension_counts(wh)


def dimension_counts(wh: StoredWarehouse) -> DataFrame:
    """Stored row count of each dimension table."""
    parts = [wh.dimension(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name in schemas.DIMENSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reload_store_supplier(wh: StoredWarehouse, product_master: DataFrame) -> DataFrame:
    """Deliver the product master into the store and supplier dimensions,
    inserting only ids not present yet; returns both dimensions as
    (dimension, id, name)."""
    insert_if_absent(wh.dimension("store_dim"), dims.build_store_dim(product_master),
                     "store_id", wh.path("store_dim"))
    insert_if_absent(wh.dimension("supplier_dim"), dims.build_supplier_dim(product_master),
                     "supplier_id", wh.path("supplier_dim"))
    return store_supplier_rows(wh)


def store_supplier_rows(wh: StoredWarehouse) -> DataFrame:
    stores = wh.dimension("store_dim").select(
        F.lit("store").alias("dimension"), F.col("store_id").alias("id"),
        F.col("store_name").alias("name"))
    suppliers = wh.dimension("supplier_dim").select(
        F.lit("supplier").alias("dimension"), F.col("supplier_id").alias("id"),
        F.col("supplier_name").alias("name"))
    return stores.unionByName(suppliers)


__all__ = ["load_master_dimensions", "dimension_counts", "reload_store_supplier",
           "store_supplier_rows", "MasterDataError"]
