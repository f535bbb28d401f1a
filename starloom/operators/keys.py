"""Surrogate keys for sales facts.

``sales_id`` numbers the facts of a load 1..N after the highest id already
committed, ascending by date, customer, product, order, quantity, store,
supplier and unit price.  A global numbering needs a global order, done here
the distributed way rather than with an unpartitioned window (which would pull
every fact into one task):

1. range-partition the facts on the sort key plus the line tag, so even a run
   of identical facts holding a large share of a load is split across tasks,
   and sort each partition;
2. record each row's partition and position inside it, and cut the lineage
   with a reliable checkpoint.  This is required, not an optimisation: the
   range partitioner samples its bounds with a seed taken from the RDD id, so
   a second evaluation of the same plan (the count below, or a task recomputed
   after an executor loss) may cut the ranges differently;
3. count rows per partition (one row per partition), turn the counts into
   starting offsets, and broadcast that table - its size is bounded by the
   partition count, not by the data - to compute ``start + offset + position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir

ID_ORDER = ["date_id", "customer_id", "product_id", "order_id", "quantity",
            "store_id", "supplier_id", "unit_price"]
_POSITION_MASK = (1 << 33) - 1


def assign_sales_id(facts: DataFrame, start: int = 0,
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``sales_id`` = start+1 .. start+N in ``ID_ORDER``.

    ``facts`` may carry a ``line_tag`` column that tells identical facts apart;
    it is used as the final sort key and dropped from the result.
    """
    spark = facts.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    payload = [c for c in facts.columns if c != "line_tag"]
    tie = F.col("line_tag") if "line_tag" in facts.columns else F.lit(0).cast("bigint")
    staged = facts.select(*payload, tie.alias("_tie"))
    order = [*ID_ORDER, "_tie"]
    positioned = (staged.repartitionByRange(n, *order)
                        .sortWithinPartitions(*order)
                        .select("*",
                                F.spark_partition_id().alias("_part"),
                                F.monotonically_increasing_id()
                                 .bitwiseAND(F.lit(_POSITION_MASK)).alias("_pos")))
    checkpoint_dir(spark)
    positioned = positioned.checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                       .alias("_offset")))
    return (positioned.join(F.broadcast(offsets), "_part")
            .select((F.lit(start) + F.col("_offset") + F.col("_pos") + 1)
                    .cast("bigint").alias("sales_id"), *payload))
