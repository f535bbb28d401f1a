"""Build the five dimensions and the product lookup from the master feeds.

Rules (the source order is ``row_no``):

* customers: only valid rows count; the **first** valid row per parsed id wins;
* products, stores, suppliers and the lookup: the **last** row wins, and
  stores and suppliers read every product row, superseded ones too;
* the calendar is generated, one row per day of the configured years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import (
    Calendar, date_key, half_year, is_weekday, quarter_label, season,
)
from starloom.functions.parsing import (
    parse_decimal_text, parse_int_text, parse_long_text,
)
from starloom.operators.dedupe import dedupe_by_key

CUSTOMER_LABELS = ["gender", "age", "occupation", "city_category"]


def parsed_customer_master(raw: DataFrame) -> DataFrame:
    """Customer master rows with parsed id, stay years (every '+' removed) and
    marital status; unparseable values are null."""
    return raw.select(
        "row_no", "landed_at",
        F.col("customer_id").alias("customer_id_text"),
        parse_long_text("customer_id").alias("customer_id"),
        *CUSTOMER_LABELS,
        parse_int_text(F.regexp_replace("stay_in_current_city_years", r"\+", ""))
        .alias("stay_in_current_city_years"),
        parse_int_text("marital_status").alias("marital_status"),
    )


def valid_customers(raw: DataFrame) -> DataFrame:
    """Customer rows whose id, stay years and marital status all parse."""
    parsed = parsed_customer_master(raw)
    return parsed.where(F.col("customer_id").isNotNull()
                        & F.col("stay_in_current_city_years").isNotNull()
                        & F.col("marital_status").isNotNull())


def build_customer_dim(raw: DataFrame) -> DataFrame:
    """First valid row per customer id; labels kept as given."""
    return dedupe_by_key(
        valid_customers(raw), "customer_id", "row_no", keep="first",
        columns=CUSTOMER_LABELS + ["stay_in_current_city_years", "marital_status"])


def build_product_dim(raw: DataFrame) -> DataFrame:
    """Last row per exact product id text; category kept as given."""
    return dedupe_by_key(raw.where(F.col("product_id").isNotNull()),
                         "product_id", "row_no", keep="last",
                         columns=["product_category"])


def build_store_dim(raw: DataFrame) -> DataFrame:
    """Every product row with a parseable store id; the last name wins."""
    rows = raw.select("row_no", parse_int_text("store_id").alias("store_id"), "store_name")
    return dedupe_by_key(rows.where(F.col("store_id").isNotNull()),
                         "store_id", "row_no", keep="last", columns=["store_name"])


def build_supplier_dim(raw: DataFrame) -> DataFrame:
    """Every product row with a parseable supplier id; the last name wins."""
    rows = raw.select("row_no", parse_int_text("supplier_id").alias("supplier_id"),
                      "supplier_name")
    return dedupe_by_key(rows.where(F.col("supplier_id").isNotNull()),
                         "supplier_id", "row_no", keep="last", columns=["supplier_name"])


def build_product_lookup(raw: DataFrame) -> DataFrame:
    """Product id to price, store and supplier of its last master row.

    Values are taken from the last row first and parsed after, so a clean
    earlier row never fills in for a broken latest one: a value that does not
    parse stays null, and sales of that product are rejected as bad numbers.
    """
    last = dedupe_by_key(raw.where(F.col("product_id").isNotNull()),
                         "product_id", "row_no", keep="last",
                         columns=["price", "store_id", "supplier_id"])
    return last.select(
        "product_id",
        parse_decimal_text("price").alias("price"),
        parse_int_text("store_id").alias("store_id"),
        parse_int_text("supplier_id").alias("supplier_id"),
    )


def product_changes(raw: DataFrame) -> DataFrame:
    """Each master row that is its product's first, or whose price, store or supplier
    differs from the row before, with the values before it."""
    values = ["price", "store_id", "supplier_id"]
    in_order = Window.partitionBy("product_id").orderBy("row_no")
    rows = raw.where(F.col("product_id").isNotNull()).select(
        "product_id", "row_no", "landed_at", parse_decimal_text("price").alias("price"),
        parse_int_text("store_id").alias("store_id"), parse_int_text("supplier_id").alias("supplier_id"))
    rows = rows.select("*", *[F.lag(c).over(in_order).alias(f"previous_{c}") for c in values],
                       F.row_number().over(in_order).alias("n"))
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"previous_{c}"))
    return rows.where((F.col("n") == 1) | ~same).select(
        "product_id", F.row_number().over(in_order).alias("change_no"), "row_no", "landed_at", *values,
        *[f"previous_{c}" for c in values])


def build_time_dim(spark: SparkSession, calendar: Calendar = Calendar()) -> DataFrame:
    """One row per day of the calendar, both end years included."""
    days = spark.range(calendar.n_days, numPartitions=1).select(
        F.date_add(F.lit(calendar.first_day), F.col("id").cast("int")).alias("full_date"))
    month = F.month("full_date")
    return days.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        is_weekday("full_date").alias("is_weekday"),
        month.alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        quarter_label(month).alias("quarter"),
        F.year("full_date").alias("year"),
        season(month).alias("season"),
        half_year(month).alias("half_year"),
    )
