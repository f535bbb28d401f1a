"""Large customer loads, stored in slices by a hash of the customer id.

A micro-batch names few customers.  With tens of millions in the dimension, finding them by
a join would read all of it for every batch.  So a master load that brings many customers
writes them to ``customer_slices/of=<n>/slice=<k>/``, and a batch reads only the slices that its
own ids fall into.  Smaller loads stay plain files in ``customer_dim``, which every batch
reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.parsing import parse_long_text
from starloom.plans.storage import StoredWarehouse, insert_if_absent, path_exists, subfolders

#: Customers in a slice, on average, at least.
SLICE_ROWS = 250_000
#: Numbers of slices are powers of two up to this one, so that it is a multiple of each.
MAX_SLICES = 4096


def _slice(customer_id: Column, slices: int) -> Column:
    return F.pmod(F.xxhash64(customer_id.cast("bigint")), F.lit(slices)).cast("int")


def insert_customers(wh: StoredWarehouse, rows: DataFrame, most: int, slice_rows: int = SLICE_ROWS) -> None:
    """Append the customers that the dimension doesn't hold yet.

    ``most`` is a number that ``rows`` can't exceed.  Above ``slice_rows`` new customers are counted, and
    if they really are that many they are stored in slices.
    """
    stored = wh.dimension("customer_dim")
    new = rows.join(stored.select("customer_id"), "customer_id", "left_anti")
    count = new.count() if most > slice_rows else 0
    if count <= slice_rows:
        insert_if_absent(stored, rows, "customer_id", wh.path("customer_dim"))
        return
    slices = min(MAX_SLICES, 1 << (count // slice_rows).bit_length() - 1)
    new.withColumn("slice", _slice(F.col("customer_id"), slices)).repartition(slices, "slice") \
        .write.mode("append").partitionBy("slice").parquet(wh.path("customer_slices", f"of={slices}"))


def customers_near(wh: StoredWarehouse, lines: DataFrame) -> DataFrame:
    """The part of the customer dimension that holds every known customer of ``lines``.

    Lines whose ``customer_id`` is no whole number need none.  At most ``MAX_SLICES`` numbers reach
    the driver, whatever the size of ``lines``.
    """
    if not path_exists(wh.spark, wh.path("customer_slices")):
        return wh.dimension("customer_dim")
    customer = parse_long_text("customer_id")
    places = [row[0] for row in lines.where(customer.isNotNull())
              .select(_slice(customer, MAX_SLICES)).distinct().collect()]
    folders = []
    for group in subfolders(wh.spark, wh.path("customer_slices")):
        slices = int(group.removeprefix("of="))
        wanted = {f"slice={place % slices}" for place in places}
        folders += [f"{group}/{name}" for name in subfolders(wh.spark, wh.path("customer_slices", group)) if name in wanted]
    return wh.customers(folders)
