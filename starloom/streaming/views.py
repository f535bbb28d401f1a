"""Keep reporting views current while a streaming load runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.plans.analyses import STORE_QUARTERLY_VIEW, store_quarter_rows
from starloom.plans.fact_load import BatchResult
from starloom.plans.storage import StoredWarehouse


def refresh_store_quarterly_view(wh: StoredWarehouse) -> DataFrame:
    """Re-register ``store_quarterly_sales`` over the loads committed so far.

    Every load stores its own sums per store and quarter, and the view adds them up: it
    reads no fact, however many there are.
    """
    return store_quarter_rows(wh.store_sums(), wh.dimension("store_dim"))


def view_refresher(wh: StoredWarehouse) -> Callable[[BatchResult], None]:
    """An ``after_commit`` hook that refreshes the view after every batch."""
    def refresh(_: BatchResult) -> None:
        refresh_store_quarterly_view(wh)
    return refresh


def current_view(wh: StoredWarehouse) -> DataFrame:
    """The rows the view shows now."""
    return wh.spark.table(STORE_QUARTERLY_VIEW)
