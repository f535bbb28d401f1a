"""Run one job against a folder holding the three raw feeds.

Every function here takes ``(spark, data_dir)``: it reads
``customer_master``, ``product_master`` and ``txn_feed`` from ``data_dir``,
runs the named job over all their rows and returns its result as a DataFrame.
Jobs that store a warehouse write it to a new folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import dimensions as dims
from starloom.operators.enrich import classify_lines
from starloom.operators.keys import assign_sales_id as _assign_ids
from starloom.operators.quality import check_constraints
from starloom.plans import analyses, jobs, sales_checks, upkeep
from starloom.plans.fact_load import DataLoadError, load_summary as _load_summary
from starloom.plans.master_load import (
    load_master_dimensions as _load_masters, reload_store_supplier,
)
from starloom.plans.storage import create_warehouse
from starloom.plans.warehouse import Warehouse, warehouse_from_feeds
from starloom.session import checkpoint_dir
from starloom.sources.feeds import read_feeds


def scratch_root(spark: SparkSession, label: str) -> str:
    """A new folder for a job's warehouse, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/starloom-runs/{label}-{uuid.uuid4().hex[:10]}"


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return warehouse_from_feeds(spark, read_feeds(spark, data_dir))


# -- dimensions and lookups --------------------------------------------------

def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.build_customer_dim(read_feeds(spark, data_dir).customer_master)


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.build_product_dim(read_feeds(spark, data_dir).product_master)


def store_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.build_store_dim(read_feeds(spark, data_dir).product_master)


def supplier_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.build_supplier_dim(read_feeds(spark, data_dir).product_master)


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.build_product_lookup(read_feeds(spark, data_dir).product_master)


def master_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the master job (validation first, quarantine before any dimension
    write) and return the quarantined rows as stored."""
    feeds = read_feeds(spark, data_dir)
    wh = create_warehouse(spark, scratch_root(spark, "quarantine"))
    _load_masters(wh, feeds.customer_master, feeds.product_master)
    return wh.master_rejects().select("source", "row_no", "reason")


# -- facts -------------------------------------------------------------------

def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).sales_fact.drop("sale_year")


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed as one batch and return the reject table stored
    beside the facts."""
    feeds = read_feeds(spark, data_dir)
    wh, _ = jobs.batch_fact_load(spark, feeds, scratch_root(spark, "rejects"))
    return wh.rejects().drop("loaded_by")


def assign_sales_id(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.operators.enrich import classify_lines, facts_of
    feeds = read_feeds(spark, data_dir)
    classified = classify_lines(feeds.txn_feed, dims.build_customer_dim(feeds.customer_master),
                                dims.build_product_lookup(feeds.product_master))
    return _assign_ids(facts_of(classified, keep_tag=True).drop("sale_year"), start=0)


def sales_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.plans.star import star_rows
    return star_rows(_wh(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    facts = _assign_ids(wh.sales_fact.drop("sale_year"), start=0)
    return check_constraints({
        "customer_dim": wh.customer_dim, "product_dim": wh.product_dim,
        "store_dim": wh.store_dim, "supplier_dim": wh.supplier_dim,
        "time_dim": wh.time_dim, "sales_fact": facts})


# -- stored-warehouse jobs ---------------------------------------------------

def load_master_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = read_feeds(spark, data_dir)
    wh = create_warehouse(spark, scratch_root(spark, "masters"))
    return _load_masters(wh, feeds.customer_master, feeds.product_master)


def reload_master_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_feeds(spark, data_dir).product_master
    wh = create_warehouse(spark, scratch_root(spark, "reload"))
    early = products.where(F.col("landed_at") < F.lit(dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)))
    reload_store_supplier(wh, early)
    reload_store_supplier(wh, products)
    return reload_store_supplier(wh, products)


def batch_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = read_feeds(spark, data_dir)
    wh, _ = jobs.batch_fact_load(spark, feeds, scratch_root(spark, "batch"))
    return jobs.stored_facts(wh)


def strict_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = read_feeds(spark, data_dir)
    root = scratch_root(spark, "strict")
    try:
        jobs.strict_fact_load(spark, feeds, root)
    except DataLoadError:
        pass
    return jobs.stored_facts(create_warehouse(spark, root))


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = read_feeds(spark, data_dir)
    wh = jobs.incremental_fact_load(spark, feeds, scratch_root(spark, "incremental"))
    return jobs.stored_facts(wh)


#: When the second and the third delivery begin.
DELIVERY_CUTS = [dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (2018, 2021)]


def _delivered(spark: SparkSession, data_dir: str):
    return jobs.load_deliveries(spark, read_feeds(spark, data_dir), scratch_root(spark, "deliveries"), DELIVERY_CUTS)


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three successive deliveries, cut at 2018 and 2021, into one warehouse."""
    return jobs.stored_facts(_delivered(spark, data_dir))


def retry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three deliveries, then try all rejected lines again with the complete masters."""
    return upkeep.retry_rejects(_delivered(spark, data_dir))


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three deliveries, rebuild the warehouse from all rows, and compare the years."""
    old = _delivered(spark, data_dir)
    return upkeep.compare_years(old, upkeep.rebuild_warehouse(spark, read_feeds(spark, data_dir), old.root))


def master_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product master rows that set or changed a price, store or supplier."""
    return dims.product_changes(read_feeds(spark, data_dir).product_master)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = read_feeds(spark, data_dir)
    wh, _ = jobs.batch_fact_load(spark, feeds, scratch_root(spark, "summary"))
    return _load_summary(wh)


# -- reports -------------------------------------------------------------------

def top_products_by_day_type(spark, data_dir):
    return analyses.top_products_by_day_type(_wh(spark, data_dir))


def sales_by_demographics(spark, data_dir):
    return analyses.sales_by_demographics(_wh(spark, data_dir))


def category_sales_by_occupation(spark, data_dir):
    return analyses.category_sales_by_occupation(_wh(spark, data_dir))


def quarterly_sales_by_gender_age(spark, data_dir):
    return analyses.quarterly_sales_by_gender_age(_wh(spark, data_dir))


def top_occupations_by_category(spark, data_dir):
    return analyses.top_occupations_by_category(_wh(spark, data_dir))


def recent_sales_by_city_marital(spark, data_dir):
    return analyses.recent_sales_by_city_marital(_wh(spark, data_dir))


def avg_purchase_by_stay_gender(spark, data_dir):
    return analyses.avg_purchase_by_stay_gender(_wh(spark, data_dir))


def top_cities_by_category(spark, data_dir):
    return analyses.top_cities_by_category(_wh(spark, data_dir))


def category_monthly_growth(spark, data_dir):
    return analyses.category_monthly_growth(_wh(spark, data_dir))


def day_type_sales_by_age(spark, data_dir):
    return analyses.day_type_sales_by_age(_wh(spark, data_dir))


def top_products_monthly_drilldown(spark, data_dir):
    return analyses.top_products_monthly_drilldown(_wh(spark, data_dir))


def store_quarterly_growth(spark, data_dir):
    return analyses.store_quarterly_growth(_wh(spark, data_dir))


def supplier_sales_by_store(spark, data_dir):
    return analyses.supplier_sales_by_store(_wh(spark, data_dir))


def seasonal_product_sales(spark, data_dir):
    return analyses.seasonal_product_sales(_wh(spark, data_dir))


def store_supplier_volatility(spark, data_dir):
    return analyses.store_supplier_volatility(_wh(spark, data_dir))


def product_affinity(spark, data_dir):
    return analyses.product_affinity(_wh(spark, data_dir))


def revenue_rollup(spark, data_dir):
    return analyses.revenue_rollup(_wh(spark, data_dir))


def half_year_product_sales(spark, data_dir):
    return analyses.half_year_product_sales(_wh(spark, data_dir))


def daily_sales_spikes(spark, data_dir):
    return analyses.daily_sales_spikes(_wh(spark, data_dir))


def store_quarterly_sales(spark, data_dir):
    return analyses.store_quarterly_sales(_wh(spark, data_dir))


def customer_retention(spark, data_dir):
    """How many customers of each first month buy again in later months."""
    return sales_checks.customer_retention(_wh(spark, data_dir).sales_fact)


def implausible_quantities(spark, data_dir):
    """Sales of far more units than the product usually sells."""
    return sales_checks.implausible_quantities(_wh(spark, data_dir).sales_fact)


def sales_at_historic_prices(spark, data_dir):
    """Every sale at the price, store and supplier valid on its day."""
    return sales_checks.sales_at_historic_prices(
        _wh(spark, data_dir).sales_fact, read_feeds(spark, data_dir).product_master)


# -- daily loads with late customers -------------------------------------------

def _daily_load(spark: SparkSession, data_dir: str):
    from starloom.streaming.daily_load import load_days
    return load_days(spark, read_feeds(spark, data_dir), scratch_root(spark, "daily"), max_retries=3)


def late_customer_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed lines that had to wait for their customer, and how their wait ended."""
    from starloom.streaming.late_customers import late_customer_retry as _retry
    return _retry(_daily_load(spark, data_dir).lines())


def daily_batch_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log of a daily load, one row per day."""
    return _daily_load(spark, data_dir).log().drop("span", "attempt")


def pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed lines that still wait for their customer after a daily load."""
    return _daily_load(spark, data_dir).pending()


# -- relational database exchange ----------------------------------------------

EMBEDDED_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
WAREHOUSE_TABLES = ["customer_dim", "product_dim", "store_dim", "supplier_dim", "time_dim",
                    "sales_fact"]


def embedded_database_url(label: str = "warehouse") -> str:
    """URL of a new in-memory Derby database living inside this JVM: no
    server and no port.  Executors in other JVMs cannot reach it, so it only
    serves single-JVM runs; clusters pass the URL of their own database."""
    return f"jdbc:derby:memory:starloom_{label}_{uuid.uuid4().hex[:10]};create=true"


def _export(spark: SparkSession, data_dir: str, url: str, driver: str | None) -> None:
    from starloom.sources.jdbc import publish_tables
    feeds = read_feeds(spark, data_dir)
    wh, _ = jobs.batch_fact_load(spark, feeds, scratch_root(spark, "export"))
    tables = {name: wh.dimension(name) for name in WAREHOUSE_TABLES[:-1]}
    tables["sales_fact"] = jobs.stored_facts(wh)
    publish_tables(tables, url, driver=driver)


def export_warehouse_jdbc(spark: SparkSession, data_dir: str, url: str | None = None,
                          driver: str | None = None) -> DataFrame:
    """Batch-load a warehouse, write its six tables over JDBC, and report the
    row counts the database holds afterwards."""
    from starloom.sources.jdbc import table_counts
    if url is None:
        url, driver = embedded_database_url("export"), EMBEDDED_DRIVER
    _export(spark, data_dir, url, driver)
    return table_counts(spark, url, WAREHOUSE_TABLES, driver)


def import_facts_jdbc(spark: SparkSession, data_dir: str, url: str | None = None,
                      driver: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Read the fact table back from the database in parallel sales_id ranges
    (the database is first written as by ``export_warehouse_jdbc``)."""
    from starloom.sources.jdbc import read_key_ranges
    if url is None:
        url, driver = embedded_database_url("import"), EMBEDDED_DRIVER
        _export(spark, data_dir, url, driver)
    return read_key_ranges(spark, url, "sales_fact", "sales_id", num_partitions, driver)


def run_analysis_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load a stored warehouse, then run all twenty reports on it,
    writing each one beside the warehouse."""
    from starloom.plans.suite import run_analysis_suite as _suite
    feeds = read_feeds(spark, data_dir)
    root = scratch_root(spark, "suite")
    wh, _ = jobs.batch_fact_load(spark, feeds, root)
    return _suite(spark, wh.warehouse(), out_dir=root + "-reports")


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines per landing month and reason."""
    from starloom.operators.quality import reject_summary as _summary
    return _summary(_wh(spark, data_dir).rejects)


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that the feed delivered more than once, and the revenue they may add twice."""
    from starloom.operators.quality import repeated_sales as _repeated, sale_partitions
    feeds = read_feeds(spark, data_dir)
    return _repeated(classify_lines(feeds.txn_feed, dims.build_customer_dim(feeds.customer_master),
                                    dims.build_product_lookup(feeds.product_master)),
                     sale_partitions(feeds.txn_feed))


# -- building blocks run over the whole feed ------------------------------------

def _parsed_feed(spark: SparkSession, data_dir: str):
    from starloom.functions.parsing import parse_long_text, parse_sale_date
    from starloom.operators.enrich import tag_lines
    from starloom.schemas import FEED_FIELDS
    feeds = read_feeds(spark, data_dir)
    tagged = tag_lines(feeds.txn_feed)
    spread_key = F.when(F.col("product_id").isNull(), F.col("line_tag")) \
        .otherwise(F.lit(0).cast("bigint"))
    parsed = tagged.select(*FEED_FIELDS, "line_tag",
                           parse_long_text("customer_id").alias("_customer"),
                           parse_sale_date("sale_date").alias("_day"),
                           spread_key.alias("_pspread"))
    return feeds, parsed


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines whose customer id names a customer of the dimension."""
    from starloom.operators.enrich import join_customers as _join
    feeds = read_feeds(spark, data_dir)
    return _join(feeds.txn_feed, dims.build_customer_dim(feeds.customer_master))


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line with its product's price, store and supplier (null for
    products not in the lookup)."""
    from starloom.operators.enrich import enrich_products as _enrich
    from starloom.schemas import FEED_FIELDS
    feeds, parsed = _parsed_feed(spark, data_dir)
    out = _enrich(parsed, dims.build_product_lookup(feeds.product_master))
    return out.select(*FEED_FIELDS, F.col("_price").alias("price"),
                      F.col("_store").alias("store_id"), F.col("_supplier").alias("supplier_id"))


def resolve_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line with the calendar key of its sale date (null when the
    date is malformed or outside the calendar)."""
    from starloom.operators.enrich import resolve_date_key as _resolve
    from starloom.schemas import FEED_FIELDS
    _, parsed = _parsed_feed(spark, data_dir)
    return _resolve(parsed, "_day").select(*FEED_FIELDS, "date_id")


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current product master: the last row of each product id."""
    from starloom.operators.dedupe import dedupe_by_key as _dedupe
    products = read_feeds(spark, data_dir).product_master
    cols = [c for c in products.columns if c != "product_id"]
    return _dedupe(products.where(F.col("product_id").isNotNull()), "product_id", "row_no",
                   keep="last", columns=cols).select("row_no", "product_id", *[
                       c for c in cols if c != "row_no"])


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales facts of 2020."""
    from starloom.operators.olap import filter_period as _filter
    return _filter(_wh(spark, data_dir).sales_fact, year=2020).drop("sale_year")
