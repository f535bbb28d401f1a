"""Turn transaction lines into priced sales facts or rejects.

Every feed line ends in exactly one of two places: the fact table, or the
reject table with the first reason that stopped it.  The checks run in this
order, and the first that applies wins:

1. ``bad_customer_id``  - the customer id is not 64-bit integer text;
2. ``unknown_customer`` - no customer in the customer dimension has that id;
3. ``unknown_product``  - no product lookup id equals the product id exactly;
4. ``bad_number``       - the order id or quantity is not integer text, or the
   product's price, store or supplier is unknown;
5. ``unknown_date``     - the sale date is not ``yyyy-M-d`` or is outside the
   calendar;
6. ``out_of_range``     - the unit price or the line total, rounded to cents,
   reaches 10^8 in absolute value.

Both lookups are left joins on the whole feed in one pass, so the facts and the
rejects come from the same classified frame.  Null keys (unparseable customer
ids, missing product ids) are spread over partitions by a second join column so
that a flood of bad lines does not pile into one task; a hot valid key is left
to adaptive execution, which splits skewed join partitions at run time.

Lines meet a lookup as a hash table of its keys in each partition.  They stream past it
unsorted, so a task's memory depends on its share of the lookup and not on its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import Calendar, date_key
from starloom.functions.money import AMOUNT, cents
from starloom.functions.parsing import parse_int_text, parse_long_text, parse_sale_date
from starloom.schemas import FEED_FIELDS

REASONS = ["bad_customer_id", "unknown_customer", "unknown_product",
           "bad_number", "unknown_date", "out_of_range"]
# Reasons that mean the line itself carries bad data (as opposed to master
# data that has not arrived); a strict load stops on these.
DATA_ERRORS = ["bad_number", "unknown_date", "out_of_range"]
AMOUNT_LIMIT = 10 ** 8
FACT_FIELDS = ["date_id", "customer_id", "product_id", "store_id", "supplier_id",
               "order_id", "quantity", "unit_price", "total_sales_amount"]


def tag_lines(feed: DataFrame) -> DataFrame:
    """Give each feed line a tag unique within the frame.

    Taken right at the scan, before any shuffle, so a recomputed task tags the
    same lines the same way.  It only separates identical lines; it is never
    written to the warehouse.
    """
    if "line_tag" in feed.columns:
        return feed
    return feed.select("*", F.monotonically_increasing_id().alias("line_tag"))


def _spread(key: Column, tag: Column) -> Column:
    """0 for rows with a key; a per-line value for rows without one, so that
    null keys hash to many partitions instead of one."""
    return F.when(key.isNull(), tag).otherwise(F.lit(0).cast("bigint"))


def match_customers(lines: DataFrame, customer_dim: DataFrame,
                    narrow: bool = False) -> DataFrame:
    """Add ``_known`` (true, or null when no customer has the parsed id
    ``_customer``).  A left join, so every line survives, duplicates too;
    null ids are spread by ``_cspread`` instead of piling into one task."""
    customers = customer_dim.select(
        F.col("customer_id").alias("_customer"),
        F.lit(0).cast("bigint").alias("_cspread"),
        F.lit(True).alias("_known"))
    if narrow:
        keys = lines.select("_customer").where(F.col("_customer").isNotNull()).distinct()
        customers = customers.join(keys, "_customer", "left_semi")
    else:
        customers = customers.hint("shuffle_hash")
    return lines.join(customers, ["_customer", "_cspread"], "left")


def join_customers(txns: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Transaction lines whose customer id names a customer of the dimension.

    It adds no customer attribute - a semi join on the parsed id - and keeps
    identical lines as they are.
    """
    parsed = txns.withColumn("_customer", parse_long_text("customer_id"))
    keys = customer_dim.select(F.col("customer_id").alias("_customer"))
    return parsed.join(keys, "_customer", "left_semi").drop("_customer")


def enrich_products(lines: DataFrame, product_lookup: DataFrame,
                    narrow: bool = False) -> DataFrame:
    """Add the price, store and supplier of each line's product, matched on
    the exact product id text, and ``_listed`` (null for unknown products).
    ``lines`` needs ``product_id`` and ``_pspread``."""
    products = product_lookup.select(
        F.col("product_id"),
        F.lit(0).cast("bigint").alias("_pspread"),
        F.col("price").alias("_price"),
        F.col("store_id").alias("_store"),
        F.col("supplier_id").alias("_supplier"),
        F.lit(True).alias("_listed"))
    if narrow:
        keys = lines.select("product_id").where(F.col("product_id").isNotNull()).distinct()
        products = products.join(keys, "product_id", "left_semi")
    else:
        products = products.hint("shuffle_hash")
    return lines.join(products, ["product_id", "_pspread"], "left")


def resolve_date_key(lines: DataFrame, day: str = "_day",
                     calendar: Calendar = Calendar()) -> DataFrame:
    """Add ``date_id``, the calendar key of ``day``; null when the day is
    missing or outside the calendar.  The key is computed from the date
    itself, which equals the time dimension's key for every calendar day and
    needs no join."""
    d = F.col(day)
    return lines.withColumn("date_id", F.when(calendar.contains(d), date_key(d)))


def classify_lines(feed: DataFrame, customer_dim: DataFrame, product_lookup: DataFrame,
                   calendar: Calendar = Calendar(), carry: list[str] | None = None,
                   narrow_lookups: bool = False) -> DataFrame:
    """Every feed line with its parsed fact columns and ``reason`` (null for a
    line that becomes a fact).  ``carry`` names extra input columns to keep.

    ``narrow_lookups`` semi-joins both lookups with the distinct keys of the
    lines first.  For a small micro-batch against large dimensions this
    replaces a shuffle of the whole dimension with a scan filtered by a
    distinct-key set the planner can broadcast once it has measured it.
    """
    carry = list(carry or [])
    lines = tag_lines(feed)
    parsed = lines.select(
        *FEED_FIELDS, "line_tag", *carry,
        parse_long_text("customer_id").alias("_customer"),
        parse_long_text("order_id").alias("_order"),
        parse_int_text("quantity").alias("_quantity"),
        parse_sale_date("sale_date").alias("_day"),
    ).withColumn("_cspread", _spread(F.col("_customer"), F.col("line_tag"))) \
     .withColumn("_pspread", _spread(F.col("product_id"), F.col("line_tag")))

    joined = resolve_date_key(
        enrich_products(match_customers(parsed, customer_dim, narrow_lookups),
                        product_lookup, narrow_lookups),
        "_day", calendar)

    price = F.col("_price")
    unit = cents(price)
    total = cents(F.col("_quantity").cast("decimal(10,0)") * price)
    reason = (
        F.when(F.col("_customer").isNull(), F.lit("bad_customer_id"))
        .when(F.col("_known").isNull(), F.lit("unknown_customer"))
        .when(F.col("_listed").isNull(), F.lit("unknown_product"))
        .when(F.col("_order").isNull() | F.col("_quantity").isNull() | price.isNull()
              | F.col("_store").isNull() | F.col("_supplier").isNull(), F.lit("bad_number"))
        .when(F.col("date_id").isNull(), F.lit("unknown_date"))
        .when((F.abs(unit) >= AMOUNT_LIMIT) | (F.abs(total) >= AMOUNT_LIMIT),
              F.lit("out_of_range"))
    )
    return joined.select(
        *FEED_FIELDS, "line_tag", *carry,
        reason.alias("reason"),
        F.col("date_id"),
        F.col("_customer").alias("customer_id_value"),
        F.col("_store").alias("store_id_value"),
        F.col("_supplier").alias("supplier_id_value"),
        F.col("_order").alias("order_id_value"),
        F.col("_quantity").alias("quantity_value"),
        unit.alias("unit_price"),
        total.alias("total_sales_amount"),
        F.year("_day").alias("sale_year"),
    )


def facts_of(classified: DataFrame, keep_tag: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """The fact columns of the lines that load, plus ``sale_year`` (the storage
    partition) and, on request, the line tag and other columns."""
    cols = [
        F.col("date_id"),
        F.col("customer_id_value").alias("customer_id"),
        F.col("product_id"),
        F.col("store_id_value").alias("store_id"),
        F.col("supplier_id_value").alias("supplier_id"),
        F.col("order_id_value").alias("order_id"),
        F.col("quantity_value").alias("quantity"),
        F.col("unit_price").try_cast(AMOUNT).alias("unit_price"),
        F.col("total_sales_amount").try_cast(AMOUNT).alias("total_sales_amount"),
        F.col("sale_year"),
        *carry,
    ]
    if keep_tag:
        cols.append(F.col("line_tag"))
    return classified.where(F.col("reason").isNull()).select(*cols)


def rejects_of(classified: DataFrame) -> DataFrame:
    """The feed fields, as given, of the lines that do not load, with reason."""
    return classified.where(F.col("reason").isNotNull()).select(*FEED_FIELDS, "reason")


def build_sales_fact(feed: DataFrame, customer_dim: DataFrame, product_lookup: DataFrame,
                     calendar: Calendar = Calendar()) -> DataFrame:
    """Sales facts of a feed (without surrogate key)."""
    return facts_of(classify_lines(feed, customer_dim, product_lookup, calendar))


def route_rejects(feed: DataFrame, customer_dim: DataFrame, product_lookup: DataFrame,
                  calendar: Calendar = Calendar()) -> DataFrame:
    """The lines of a feed that cannot become facts, with their reason."""
    return rejects_of(classify_lines(feed, customer_dim, product_lookup, calendar))
