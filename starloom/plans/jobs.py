"""Whole batch jobs: set up a warehouse, load masters, load the feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.calendar import Calendar
from starloom.plans.fact_load import BatchResult, commit_batch
from starloom.plans.master_load import load_master_dimensions
from starloom.plans.storage import StoredWarehouse, create_warehouse
from starloom.sources.csv_source import read_csv_feeds
from starloom.sources.feeds import RawFeeds

FACT_OUTPUT = ["sales_id", "date_id", "customer_id", "product_id", "store_id", "supplier_id",
               "order_id", "quantity", "unit_price", "total_sales_amount"]


def stored_facts(wh: StoredWarehouse) -> DataFrame:
    """The committed fact table as users see it."""
    return wh.sales_fact().select(*FACT_OUTPUT)


def setup_warehouse(spark: SparkSession, feeds: RawFeeds, root: str,
                    calendar: Calendar = Calendar(), on_error: str = "quarantine"
                    ) -> StoredWarehouse:
    """Create the warehouse and run the master job unless it already ran."""
    wh = create_warehouse(spark, root, calendar)
    if wh.master_log().isEmpty():
        load_master_dimensions(wh, feeds.customer_master, feeds.product_master, on_error)
    return wh


def batch_fact_load(spark: SparkSession, feeds: RawFeeds, root: str,
                    on_error: str = "quarantine", calendar: Calendar = Calendar(),
                    delivery: str = "batch") -> tuple[StoredWarehouse, BatchResult]:
    """Load one delivery: add its new master rows, then its whole feed as one batch.

    The first delivery creates the warehouse.  ``delivery`` names it: loading the same
    one again adds nothing, another one is added to what is stored.
    """
    wh = create_warehouse(spark, root, calendar)
    if wh.log.read().has_loaded(delivery, 0):
        return wh, BatchResult(0, skipped=True)
    load_master_dimensions(wh, feeds.customer_master, feeds.product_master)
    return wh, commit_batch(wh, feeds.txn_feed, batch_id=0, on_error=on_error, source=delivery)


def csv_fact_load(spark: SparkSession, folder: str, root: str) -> StoredWarehouse:
    """Load both masters and the transactions from CSV files with headers."""
    return batch_fact_load(spark, read_csv_feeds(spark, folder), root)[0]


def deliveries(feeds: RawFeeds, cuts: list[dt.datetime]) -> list[tuple[str, RawFeeds]]:
    """Cut the feeds into named deliveries at the given landing times.

    Each holds the lines landed since the last one and both masters as they were
    complete by then."""
    landed, parts = F.col("landed_at"), []
    for number, (start, end) in enumerate(zip([None, *cuts], [*cuts, None])):
        before = F.lit(True) if end is None else landed < F.lit(end)
        since = F.lit(True) if start is None else landed >= F.lit(start)
        parts.append((f"delivery {number}", RawFeeds(
            customer_master=feeds.customer_master.where(before),
            product_master=feeds.product_master.where(before), txn_feed=feeds.txn_feed.where(before & since))))
    return parts


def load_deliveries(spark: SparkSession, feeds: RawFeeds, root: str, cuts: list[dt.datetime]) -> StoredWarehouse:
    """Load the feeds as successive deliveries, cut at the given landing times."""
    for name, part in deliveries(feeds, cuts):
        wh, _ = batch_fact_load(spark, part, root, delivery=name)
    return wh


def strict_fact_load(spark: SparkSession, feeds: RawFeeds, root: str,
                     calendar: Calendar = Calendar()) -> tuple[StoredWarehouse, BatchResult]:
    """Batch load that raises ``DataLoadError`` on the first line with bad data
    and commits nothing of that batch."""
    return batch_fact_load(spark, feeds, root, on_error="fail", calendar=calendar)


def incremental_fact_load(spark: SparkSession, feeds: RawFeeds, root: str,
                          split_at: dt.datetime = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc),
                          calendar: Calendar = Calendar()) -> StoredWarehouse:
    """Two successive loads into one warehouse: lines landed before
    ``split_at``, then the rest.  The second load continues the key; calling
    the function again on the same root adds nothing, as both loads are
    already logged."""
    wh = setup_warehouse(spark, feeds, root, calendar)
    cut = F.lit(split_at)
    commit_batch(wh, feeds.txn_feed.where(F.col("landed_at") < cut), batch_id=0)
    commit_batch(wh, feeds.txn_feed.where(F.col("landed_at") >= cut), batch_id=1)
    return wh
