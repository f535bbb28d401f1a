"""The twenty warehouse reports.

Each report takes a ``Warehouse`` and returns a sorted DataFrame.  Plans follow
one pattern chosen for large fact tables:

* the period filter is applied to the fact table first, on ``sale_year`` so a
  stored table is pruned to the needed partitions;
* the calendar (a few thousand generated rows, a bound that does not grow with
  the data) is the only table joined by an explicit broadcast;
* fact rows are aggregated on the fact's own keys *before* they meet a large
  dimension (eager aggregation), so the customer and product joins see one row
  per key and period instead of every sale; a hot customer or product is
  collapsed by the map-side partial aggregation and cannot skew the join;
* ranks, growth and averages run over those aggregated rows, partitioned by
  their group, so a window partition holds at most a year of days.

Sums are exact ``decimal(20,2)`` sums of ``total_sales_amount``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import day_type
from starloom.functions.money import TOTAL, mean_rounded
from starloom.operators import olap
from starloom.operators.affinity import product_pairs
from starloom.plans.warehouse import Warehouse

AMT = "total_sales_amount"


def _time(wh: Warehouse, *cols: str) -> DataFrame:
    """Calendar columns keyed by date_id, marked for broadcast: the calendar
    is generated from a fixed year range, so its size is bounded."""
    return F.broadcast(wh.time_dim.select("date_id", *cols))


def _day_types(wh: Warehouse) -> DataFrame:
    return F.broadcast(wh.time_dim.select(
        "date_id", "month", day_type(F.col("is_weekday")).alias("day_type")))


def _amount(alias: str = "amount") -> F.Column:
    return F.sum(AMT).alias(alias)


def _regroup(df: DataFrame, keys, source: str = "amount", alias: str = "total") -> DataFrame:
    """Re-aggregate partial sums into exact report totals."""
    return df.groupBy(*keys).agg(F.sum(source).cast(TOTAL).alias(alias))


# Top products by month and day type ----------------------------------------

def top_products_by_day_type(wh: Warehouse, year: int = 2020, n: int = 5) -> DataFrame:
    """Top ``n`` revenue products per month and day type (weekday or weekend)
    of one year, ties broken by product id."""
    facts = olap.filter_period(wh.sales_fact, year=year)
    per_product = (facts.join(_day_types(wh), "date_id")
                   .groupBy("product_id", "month", "day_type")
                   .agg(F.sum(AMT).cast(TOTAL).alias("total_revenue")))
    ranked = olap.top_n_per_group(per_product, ["month", "day_type"],
                                  F.col("total_revenue").desc(), n, [F.col("product_id").asc()])
    return (ranked.join(wh.product_dim, "product_id")
            .select("product_id", "product_category", "month", "day_type", "total_revenue")
            .orderBy("month", "day_type", F.desc("total_revenue"), "product_id"))


def top_products_monthly_drilldown(wh: Warehouse, year: int = 2020, n: int = 5) -> DataFrame:
    """The monthly weekday/weekend drill-down of top products; the same report
    as ``top_products_by_day_type``."""
    return top_products_by_day_type(wh, year=year, n=n)


# Demographics --------------------------------------------------------------

def sales_by_demographics(wh: Warehouse) -> DataFrame:
    """Total purchases by gender, age group and city category, all years."""
    per_customer = wh.sales_fact.groupBy("customer_id").agg(_amount())
    joined = per_customer.join(wh.customer_dim, "customer_id")
    return (_regroup(joined, ["gender", "age", "city_category"], alias="total_purchase")
            .orderBy("city_category", F.desc("total_purchase"), "gender", "age"))


# Customer attribute by product category ------------------------------------

def _by_customer_attr_and_category(wh: Warehouse, attr: str, alias: str) -> DataFrame:
    """Sums per (customer attribute, product category).

    Facts meet the customer dimension once (a shuffled join on customer_id,
    with skewed partitions split at run time), are reduced to one row per
    (attribute, product), and only then meet the product dimension.
    """
    with_attr = (wh.sales_fact.select("customer_id", "product_id", AMT)
                 .join(wh.customer_dim.select("customer_id", attr), "customer_id")
                 .groupBy(attr, "product_id").agg(_amount()))
    return _regroup(with_attr.join(wh.product_dim, "product_id"),
                    [attr, "product_category"], alias=alias)


def category_sales_by_occupation(wh: Warehouse) -> DataFrame:
    """Sales of each product category by occupation, all years."""
    out = _by_customer_attr_and_category(wh, "occupation", "total_sales")
    return (out.select("occupation", "product_category", "total_sales")
            .orderBy("occupation", F.desc("total_sales"), "product_category"))


def top_occupations_by_category(wh: Warehouse, n: int = 5) -> DataFrame:
    """The ``n`` occupations with the highest sales in each product category."""
    out = _by_customer_attr_and_category(wh, "occupation", "total_sales")
    ranked = olap.top_n_per_group(out, ["product_category"], F.col("total_sales").desc(), n,
                                  [F.col("occupation").asc()])
    return (ranked.select("product_category", "occupation", "total_sales")
            .orderBy("product_category", F.desc("total_sales"), "occupation"))


def top_cities_by_category(wh: Warehouse, n: int = 5) -> DataFrame:
    """The ``n`` city categories with the highest revenue per product category."""
    out = _by_customer_attr_and_category(wh, "city_category", "total_revenue")
    ranked = olap.top_n_per_group(out, ["product_category"], F.col("total_revenue").desc(), n,
                                  [F.col("city_category").asc()])
    return (ranked.select("product_category", "city_category", "total_revenue")
            .orderBy("product_category", F.desc("total_revenue"), "city_category"))


# Quarterly by gender and age -----------------------------------------------

def quarterly_sales_by_gender_age(wh: Warehouse, year: int = 2020) -> DataFrame:
    """Quarterly purchase totals by gender and age group for one year."""
    facts = olap.filter_period(wh.sales_fact, year=year)
    per_customer = (facts.join(_time(wh, "quarter"), "date_id")
                    .groupBy("customer_id", "quarter").agg(_amount()))
    joined = per_customer.join(wh.customer_dim, "customer_id")
    return (_regroup(joined, ["gender", "age", "quarter"], alias="total_purchase")
            .orderBy("quarter", "gender", F.desc("total_purchase"), "age"))


# Trailing months by city and marital status --------------------------------

def recent_sales_by_city_marital(wh: Warehouse, as_of: str = "2020-12-31",
                                 months: int = 6) -> DataFrame:
    """Monthly purchases by city category and marital status from ``as_of``
    minus ``months`` onward, with no upper bound."""
    facts = olap.filter_period(wh.sales_fact, as_of=as_of, months=months)
    per_customer = (facts.join(_time(wh, "month"), "date_id")
                    .groupBy("customer_id", "month").agg(_amount()))
    joined = per_customer.join(wh.customer_dim, "customer_id")
    return (_regroup(joined, ["city_category", "marital_status", "month"], alias="total_purchase")
            .orderBy("month", "city_category", F.desc("total_purchase"), "marital_status"))


# Average line amount -------------------------------------------------------

def avg_purchase_by_stay_gender(wh: Warehouse) -> DataFrame:
    """Average fact-line amount by years in the city and gender, all years."""
    per_customer = wh.sales_fact.groupBy("customer_id").agg(
        _amount(), F.count(F.lit(1)).alias("lines"))
    joined = per_customer.join(wh.customer_dim, "customer_id")
    out = joined.groupBy("stay_in_current_city_years", "gender").agg(
        F.sum("amount").alias("amount"), F.sum("lines").alias("lines"))
    return (out.select("stay_in_current_city_years", "gender",
                       mean_rounded(F.col("amount"), F.col("lines"), 6, 14).alias("avg_purchase"))
            .orderBy("stay_in_current_city_years", "gender"))


# Category month-over-month growth ------------------------------------------

def category_monthly_growth(wh: Warehouse, year: int = 2020) -> DataFrame:
    """Monthly sales and month-over-month growth per product category."""
    facts = olap.filter_period(wh.sales_fact, year=year)
    per_product = (facts.join(_time(wh, "month"), "date_id")
                   .groupBy("product_id", "month").agg(_amount()))
    monthly = _regroup(per_product.join(wh.product_dim, "product_id"),
                       ["product_category", "month"], alias="total_sales")
    return (olap.period_growth(monthly, ["product_category"], "month", "total_sales",
                               "mom_growth_percent")
            .select("product_category", "month", "total_sales", "mom_growth_percent")
            .orderBy("product_category", "month"))


# Weekday against weekend by age --------------------------------------------

def day_type_sales_by_age(wh: Warehouse, year: int = 2020) -> DataFrame:
    """Weekday against weekend sales by age group in one year, long form."""
    facts = olap.filter_period(wh.sales_fact, year=year)
    per_customer = (facts.join(_day_types(wh), "date_id")
                    .groupBy("customer_id", "day_type").agg(_amount()))
    joined = per_customer.join(wh.customer_dim, "customer_id")
    return (_regroup(joined, ["age", "day_type"], alias="total_sales")
            .orderBy("age", "day_type"))


# Store quarter-over-quarter growth -----------------------------------------

def store_quarterly_growth(wh: Warehouse, year: int = 2017) -> DataFrame:
    """Quarterly sales and quarter-over-quarter growth per store."""
    facts = olap.filter_period(wh.sales_fact, year=year)
    quarterly = (facts.join(_time(wh, "quarter"), "date_id")
                 .groupBy("store_id", "quarter").agg(F.sum(AMT).cast(TOTAL).alias("total_sales"))
                 .join(wh.store_dim.select("store_id"), "store_id"))
    return (olap.period_growth(quarterly, ["store_id"], "quarter", "total_sales",
                               "growth_rate_percent")
            .select("store_id", "quarter", "total_sales", "growth_rate_percent")
            .orderBy("store_id", "quarter"))


# Store, supplier name and category -----------------------------------------

def _per_store_supplier_product(facts: DataFrame, wh: Warehouse, *extra: str) -> DataFrame:
    """Facts reduced to (store, supplier, product[, extra]) and given the
    supplier's name and the product's category."""
    keys = ["store_id", "supplier_id", "product_id", *extra]
    reduced = facts.groupBy(*keys).agg(_amount())
    return (reduced.join(wh.store_dim.select("store_id"), "store_id")
            .join(wh.supplier_dim, "supplier_id")
            .join(wh.product_dim, "product_id"))


def supplier_sales_by_store(wh: Warehouse) -> DataFrame:
    """Sales by store, supplier name and product category, all years.
    Supplier ids sharing a name merge into one row."""
    joined = _per_store_supplier_product(wh.sales_fact, wh)
    return (_regroup(joined, ["store_id", "supplier_name", "product_category"],
                     alias="total_sales")
            .orderBy("store_id", "supplier_name", F.desc("total_sales"), "product_category"))


# Seasons -------------------------------------------------------------------

def seasonal_product_sales(wh: Warehouse) -> DataFrame:
    """Sales of each product per season, all years."""
    per_product = (wh.sales_fact.join(_time(wh, "season"), "date_id")
                   .groupBy("product_id", "season")
                   .agg(F.sum(AMT).cast(TOTAL).alias("total_sales")))
    return (per_product.join(wh.product_dim, "product_id")
            .select("product_id", "product_category", "season", "total_sales")
            .orderBy("product_id", "season"))


# Store and supplier volatility ---------------------------------------------

def store_supplier_volatility(wh: Warehouse, year: int = 2020) -> DataFrame:
    """Monthly sales and signed month-over-month change per store and
    supplier name."""
    facts = olap.filter_period(wh.sales_fact, year=year)
    reduced = (facts.join(_time(wh, "month"), "date_id")
               .groupBy("store_id", "supplier_id", "month").agg(_amount())
               .join(wh.store_dim.select("store_id"), "store_id")
               .join(wh.supplier_dim, "supplier_id"))
    monthly = _regroup(reduced, ["store_id", "supplier_name", "month"], alias="total_sales")
    return (olap.period_growth(monthly, ["store_id", "supplier_name"], "month", "total_sales",
                               "revenue_volatility_percent")
            .select("store_id", "supplier_name", "month", "total_sales",
                    "revenue_volatility_percent")
            .orderBy("store_id", "supplier_name", "month"))


# Product affinity ----------------------------------------------------------

def product_affinity(wh: Warehouse, n: int = 5) -> DataFrame:
    """The ``n`` product pairs bought together in the most orders."""
    return product_pairs(wh.sales_fact, n=n)


# Rollup --------------------------------------------------------------------

def revenue_rollup(wh: Warehouse, year: int = 2020) -> DataFrame:
    """Revenue of one year with prefix subtotals by store, supplier name,
    product and category, plus a grand total."""
    facts = olap.filter_period(wh.sales_fact, year=year)
    joined = _per_store_supplier_product(facts, wh)
    rolled = olap.rollup_totals(joined, ["store_id", "supplier_name", "product_id",
                                         "product_category"], "amount", "total_revenue")
    return (rolled.select("store_id", "supplier_name", "product_id", "product_category",
                          "total_revenue")
            .orderBy(F.asc_nulls_first("store_id"), F.asc_nulls_first("supplier_name"),
                     F.asc_nulls_first("product_id"), F.asc_nulls_first("product_category")))


# Half years ----------------------------------------------------------------

def half_year_product_sales(wh: Warehouse, year: int = 2020) -> DataFrame:
    """Revenue and units per product for each half and the whole year."""
    facts = olap.filter_period(wh.sales_fact, year=year).join(_time(wh, "half_year"), "date_id")
    sums = olap.pivot_sums(facts, ["product_id"], F.col("half_year"), ["H1", "H2"], {
        "revenue_h1": (AMT, "H1"), "revenue_h2": (AMT, "H2"), "revenue_year": (AMT, None),
        "quantity_h1": ("quantity", "H1"), "quantity_h2": ("quantity", "H2"),
        "quantity_year": ("quantity", None),
    })
    return (sums.join(wh.product_dim, "product_id")
            .select("product_id", "product_category",
                    *[F.col(c).cast(TOTAL).alias(c)
                      for c in ("revenue_h1", "revenue_h2", "revenue_year")],
                    *[F.col(c).cast("bigint").alias(c)
                      for c in ("quantity_h1", "quantity_h2", "quantity_year")])
            .orderBy("product_id"))


# Daily spikes --------------------------------------------------------------

def daily_sales_spikes(wh: Warehouse, year: int = 2020, factor: int = 2) -> DataFrame:
    """Daily sales per product in one year, flagged 'Spike' when above
    ``factor`` times the product's average day with sales."""
    facts = olap.filter_period(wh.sales_fact, year=year)
    daily = facts.groupBy("product_id", "date_id").agg(
        F.sum(AMT).cast(TOTAL).alias("daily_sales"))
    flagged = olap.flag_spikes(daily, ["product_id"], "daily_sales", factor)
    return (flagged.join(_time(wh, "full_date"), "date_id")
            .join(wh.product_dim, "product_id")
            .select("product_id", "product_category", "full_date", "daily_sales",
                    "daily_avg", "spike_flag")
            .orderBy("product_id", "full_date"))


# Store quarterly view ------------------------------------------------------

STORE_QUARTERLY_VIEW = "store_quarterly_sales"


def store_quarterly_sales(wh: Warehouse, register: bool = True) -> DataFrame:
    """Sales per store and calendar quarter with all years merged; also
    registered (or replaced) as the view ``store_quarterly_sales``."""
    per_store = (wh.sales_fact.join(_time(wh, "quarter"), "date_id")
                 .groupBy("store_id", "quarter")
                 .agg(F.sum(AMT).cast(TOTAL).alias("total_sales")))
    return store_quarter_rows(per_store, wh.store_dim, register)


def store_quarter_rows(per_store: DataFrame, store_dim: DataFrame, register: bool = True) -> DataFrame:
    """The report ``store_quarterly_sales`` from sums per store and quarter."""
    out = (per_store.join(store_dim, "store_id")
           .select("store_id", "store_name", "quarter", "total_sales")
           .orderBy("store_name", "quarter", "store_id"))
    if register:
        olap.register_view(out, STORE_QUARTERLY_VIEW)
    return out


REPORTS = {
    "top_products_by_day_type": top_products_by_day_type,
    "sales_by_demographics": sales_by_demographics,
    "category_sales_by_occupation": category_sales_by_occupation,
    "quarterly_sales_by_gender_age": quarterly_sales_by_gender_age,
    "top_occupations_by_category": top_occupations_by_category,
    "recent_sales_by_city_marital": recent_sales_by_city_marital,
    "avg_purchase_by_stay_gender": avg_purchase_by_stay_gender,
    "top_cities_by_category": top_cities_by_category,
    "category_monthly_growth": category_monthly_growth,
    "day_type_sales_by_age": day_type_sales_by_age,
    "top_products_monthly_drilldown": top_products_monthly_drilldown,
    "store_quarterly_growth": store_quarterly_growth,
    "supplier_sales_by_store": supplier_sales_by_store,
    "seasonal_product_sales": seasonal_product_sales,
    "store_supplier_volatility": store_supplier_volatility,
    "product_affinity": product_affinity,
    "revenue_rollup": revenue_rollup,
    "half_year_product_sales": half_year_product_sales,
    "daily_sales_spikes": daily_sales_spikes,
    "store_quarterly_sales": store_quarterly_sales,
}
