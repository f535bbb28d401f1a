"""Fixed schemas of the raw feeds and of the six warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, D = T.TimestampType(), T.DateType()
AMOUNT = T.DecimalType(10, 2)
PRICE = T.DecimalType(27, 15)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw feeds: every value column is the uncast source text.
CUSTOMER_MASTER = _struct(
    ("row_no", L), ("customer_id", S), ("gender", S), ("age", S), ("occupation", S),
    ("city_category", S), ("stay_in_current_city_years", S), ("marital_status", S),
    ("landed_at", TS))
PRODUCT_MASTER = _struct(
    ("row_no", L), ("product_id", S), ("product_category", S), ("price", S),
    ("store_id", S), ("store_name", S), ("supplier_id", S), ("supplier_name", S),
    ("landed_at", TS))
TXN_FEED = _struct(
    ("landed_at", TS), ("order_id", S), ("customer_id", S), ("product_id", S),
    ("quantity", S), ("sale_date", S))
FEED_FIELDS = [f.name for f in TXN_FEED.fields]

# Warehouse tables.
CUSTOMER_DIM = _struct(
    ("customer_id", L), ("gender", S), ("age", S), ("occupation", S),
    ("city_category", S), ("stay_in_current_city_years", I), ("marital_status", I))
PRODUCT_DIM = _struct(("product_id", S), ("product_category", S))
STORE_DIM = _struct(("store_id", I), ("store_name", S))
SUPPLIER_DIM = _struct(("supplier_id", I), ("supplier_name", S))
TIME_DIM = _struct(
    ("date_id", I), ("full_date", D), ("day", I), ("is_weekday", B), ("month", I),
    ("month_name", S), ("quarter", S), ("year", I), ("season", S), ("half_year", S))
PRODUCT_LOOKUP = _struct(
    ("product_id", S), ("price", PRICE), ("store_id", I), ("supplier_id", I))
FACT_COLUMNS = _struct(
    ("date_id", I), ("customer_id", L), ("product_id", S), ("store_id", I),
    ("supplier_id", I), ("order_id", L), ("quantity", I), ("unit_price", AMOUNT),
    ("total_sales_amount", AMOUNT))
SALES_FACT = T.StructType([T.StructField("sales_id", L, True)] + FACT_COLUMNS.fields)
REJECT_ROWS = T.StructType(TXN_FEED.fields + [T.StructField("reason", S, True)])
MASTER_REJECTS = _struct(("source", S), ("row_no", L), ("reason", S))

DIMENSIONS = {
    "customer_dim": (CUSTOMER_DIM, "customer_id"),
    "product_dim": (PRODUCT_DIM, "product_id"),
    "store_dim": (STORE_DIM, "store_id"),
    "supplier_dim": (SUPPLIER_DIM, "supplier_id"),
    "time_dim": (TIME_DIM, "date_id"),
}

# Declared column lengths of the schema (checked, never enforced by truncation).
LENGTH_LIMITS = [
    ("customer_dim", "gender", 10), ("customer_dim", "age", 20),
    ("customer_dim", "occupation", 50), ("customer_dim", "city_category", 5),
    ("product_dim", "product_id", 20), ("product_dim", "product_category", 50),
    ("store_dim", "store_name", 50), ("supplier_dim", "supplier_name", 50),
    ("time_dim", "month_name", 20), ("time_dim", "quarter", 10),
    ("time_dim", "season", 20), ("time_dim", "half_year", 2),
]
