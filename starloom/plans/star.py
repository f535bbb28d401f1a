"""The reporting star: every fact with the attributes of its five dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.warehouse import Warehouse

FACT_FIELDS = ["date_id", "customer_id", "product_id", "store_id", "supplier_id",
               "order_id", "quantity", "unit_price", "total_sales_amount"]


DIMENSION_KEYS = {"customer_dim": "customer_id", "product_dim": "product_id",
                  "store_dim": "store_id", "supplier_dim": "supplier_id", "time_dim": "date_id"}
JOIN_HINTS = {"time_dim": "broadcast", "customer_dim": "shuffle_hash", "product_dim": "shuffle_hash"}


def star_join(wh: Warehouse, dims: list[str], facts: DataFrame | None = None) -> DataFrame:
    """Inner-join the facts to the chosen dimensions by their keys.

    Only the calendar is broadcast by hint (its size is bounded by its year
    range); customers and products are hashed by partition, so that no fact is
    sorted, and the planner decides for the others after measuring them.
    """
    out = wh.sales_fact if facts is None else facts
    for name in dims:
        dim = getattr(wh, name)
        if name in JOIN_HINTS:
            dim = dim.hint(JOIN_HINTS[name])
        out = out.join(dim, DIMENSION_KEYS[name])
    return out


def star_rows(wh: Warehouse) -> DataFrame:
    """One wide row per fact, joined by equality on its five keys.

    The calendar is broadcast (bounded by its year range).  Customers and products are
    hashed by partition, and the facts stream past them unsorted.  Stores and suppliers are
    left to the planner, which broadcasts a side only after measuring it.
    """
    time_cols = wh.time_dim.select("date_id", "full_date", "year", "month", "quarter",
                                   "season", "half_year", "is_weekday")
    return (wh.sales_fact.select(*FACT_FIELDS)
            .join(wh.customer_dim.hint("shuffle_hash"), "customer_id")
            .join(wh.product_dim.hint("shuffle_hash"), "product_id")
            .join(wh.store_dim, "store_id")
            .join(wh.supplier_dim, "supplier_id")
            .join(F.broadcast(time_cols), "date_id")
            .select(*FACT_FIELDS, "gender", "age", "occupation", "city_category",
                    "stay_in_current_city_years", "marital_status", "product_category",
                    "store_name", "supplier_name", "full_date", "year", "month", "quarter",
                    "season", "half_year", "is_weekday"))
