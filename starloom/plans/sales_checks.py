"""Questions about sales that look behind the booked figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import date_key
from starloom.functions.money import cents
from starloom.functions.parsing import parse_decimal_text, parse_int_text

FACT_FIELDS = ["date_id", "customer_id", "product_id", "store_id", "supplier_id",
               "order_id", "quantity", "unit_price", "total_sales_amount"]


def customer_retention(facts: DataFrame) -> DataFrame:
    """How many customers of each first month buy again in each later month.

    Only facts with a quantity above 0 are purchases.  Sales are first reduced to one row
    per customer and month, so a customer with a tenth of all sales weighs no more than others.
    """
    month = F.floor(F.col("date_id") / 100)
    months = facts.where(F.col("quantity") > 0).select(
        "customer_id", (F.floor(month / 100) * 12 + month % 100 - 1).cast("int").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = months.withColumn("cohort", first) \
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")) \
        .agg(F.count("*").alias("active_customers")) \
        .withColumn("cohort_customers", F.max(F.when(F.col("months_since") == 0, F.col("active_customers")))
                    .over(Window.partitionBy("cohort")))
    return active.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since", "active_customers", "cohort_customers",
        # Whole numbers, so that halves round away from zero exactly.
        (F.expr("(20000 * active_customers + cohort_customers) div (2 * cohort_customers)") / 100).alias("retention_percent"))


def implausible_quantities(facts: DataFrame, factor: int = 100) -> DataFrame:
    """Sales and returns of more than ``factor`` times the product's usual quantity.

    The usual quantity is the median size of the product's sales, the lower one of two.  It
    is found from how often each size occurs, so no product's sales meet in one task.
    """
    size = F.abs(F.col("quantity").cast("long"))
    sizes = facts.where(F.col("quantity") != 0).groupBy("product_id", size.alias("size")).agg(F.count("*").alias("n"))
    product = Window.partitionBy("product_id")
    upto = F.sum("n").over(product.orderBy("size"))
    usual = sizes.select("product_id", "size", (2 * upto >= F.sum("n").over(product)).alias("reached")) \
        .where("reached").groupBy("product_id").agg(F.min("size").alias("usual_quantity"))
    return facts.join(usual, "product_id").where(size > factor * F.col("usual_quantity")) \
        .select(*FACT_FIELDS, "usual_quantity")


def price_history(product_master: DataFrame) -> DataFrame:
    """Per product the master row valid from each day on which rows landed: the one with the
    highest number so far.  Before the first such day the row with the lowest number counts."""
    landed = date_key(F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int")))
    row = F.struct("row_no", parse_decimal_text("price").alias("price"), parse_int_text("store_id").alias("store_id"),
                   parse_int_text("supplier_id").alias("supplier_id"))
    rows = product_master.where(F.col("product_id").isNotNull()).select("product_id", landed.alias("from_day"), row.alias("row"))
    days = rows.groupBy("product_id", "from_day").agg(F.max_by("row", "row.row_no").alias("row"), F.min_by("row", "row.row_no").alias("low"))
    so_far = Window.partitionBy("product_id").orderBy("from_day")
    valid = days.select("product_id", "low", F.struct("from_day", F.max_by("row", "row.row_no").over(so_far).alias("row")).alias("entry"))
    return valid.groupBy("product_id").agg(
        F.array_sort(F.collect_list("entry")).alias("history"), F.min_by("low", "low.row_no").alias("first_row"))


def sales_at_historic_prices(facts: DataFrame, product_master: DataFrame) -> DataFrame:
    """Every sale with the price, store and supplier that were valid on its day.

    Each product's history travels as one row, so a sale meets its product once,
    however often the price has changed.
    """
    sold = F.filter("history", lambda h: h.from_day <= F.col("date_id"))
    valid = F.coalesce(F.try_element_at(sold, F.lit(-1))["row"], F.col("first_row"))
    return facts.join(price_history(product_master), "product_id").withColumn("valid", valid).select(
        "date_id", "customer_id", "product_id", "order_id", "quantity", F.col("total_sales_amount").alias("booked_amount"),
        F.col("valid.price").alias("valid_price"), F.col("valid.store_id").alias("valid_store_id"),
        F.col("valid.supplier_id").alias("valid_supplier_id"),
        cents(F.col("quantity").cast("decimal(10,0)") * F.col("valid.price")).cast("decimal(24,2)").alias("valid_amount"))
