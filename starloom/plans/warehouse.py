"""The warehouse handle: five dimensions, the fact table and the lookup.

A ``Warehouse`` can be built straight from the raw feeds (nothing written) or
opened from a stored warehouse folder (see ``starloom.plans.storage``); the
reports in ``starloom.plans.analyses`` accept either.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.calendar import Calendar
from starloom.operators import dimensions as dims
from starloom.operators.enrich import classify_lines, facts_of, rejects_of
from starloom.sources.feeds import RawFeeds, read_feeds


@dataclass(frozen=True)
class Warehouse:
    """Handles to the star schema.

    ``sales_fact`` carries the nine fact columns, ``sale_year`` (the storage
    partition, used for pruning) and optionally ``sales_id``.
    """

    customer_dim: DataFrame
    product_dim: DataFrame
    store_dim: DataFrame
    supplier_dim: DataFrame
    time_dim: DataFrame
    sales_fact: DataFrame
    product_lookup: DataFrame | None = None
    rejects: DataFrame | None = None
    calendar: Calendar = Calendar()

    def with_facts(self, facts: DataFrame) -> "Warehouse":
        return replace(self, sales_fact=facts)


def warehouse_from_feeds(spark: SparkSession, feeds: RawFeeds,
                         calendar: Calendar = Calendar()) -> Warehouse:
    """Build every table of the warehouse from the raw feeds, in memory."""
    customer_dim = dims.build_customer_dim(feeds.customer_master)
    lookup = dims.build_product_lookup(feeds.product_master)
    classified = classify_lines(feeds.txn_feed, customer_dim, lookup, calendar)
    return Warehouse(
        customer_dim=customer_dim,
        product_dim=dims.build_product_dim(feeds.product_master),
        store_dim=dims.build_store_dim(feeds.product_master),
        supplier_dim=dims.build_supplier_dim(feeds.product_master),
        time_dim=dims.build_time_dim(spark, calendar),
        sales_fact=facts_of(classified),
        product_lookup=lookup,
        rejects=rejects_of(classified),
        calendar=calendar,
    )


def warehouse_from_folder(spark: SparkSession, folder: str,
                          calendar: Calendar = Calendar()) -> Warehouse:
    """Read the raw feeds in ``folder`` and build the warehouse in memory."""
    return warehouse_from_feeds(spark, read_feeds(spark, folder), calendar)
