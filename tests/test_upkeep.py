"""Overlapping loads, and jobs that change a stored warehouse.  All rows are made up."""

import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starloom import entrypoints
from starloom.plans import jobs
from starloom.plans.analyses import store_quarterly_sales
from starloom.plans.fact_load import commit_batch, load_summary
from starloom.streaming.views import refresh_store_quarterly_view
from tests.builders import customers, simple_feeds
from tests.conftest import data_dir
from tests.helpers import as_multiset

LINES = [("1", "1", "P1", "1", "2020-01-01"), ("2", "2", "P2", "3", "2020-02-01"), ("3", "9", "P1", "1", "2021-01-01"),
         ("4", "1", "P1", "two", "2020-01-01"), ("5", "3", "P2", "1", "2021-02-01")]


def _facts(wh):
    return sorted(map(tuple, jobs.stored_facts(wh).collect()))


def _orders(wh):
    return sorted(r.order_id for r in jobs.stored_facts(wh).collect())


def _view(wh):
    """The store quarterly view, which must not read facts."""
    view = refresh_store_quarterly_view(wh)
    assert view.inputFiles() and not any("sales_fact" in name for name in view.inputFiles())
    return view.collect()


def _report(wh):
    return store_quarterly_sales(wh.warehouse(), register=False).collect()


def test_overlapping_loads_lose_nothing(spark, scratch):
    feeds = simple_feeds(spark, LINES)
    wh = jobs.setup_warehouse(spark, feeds, scratch)
    ready, results, seen = threading.Barrier(3), [], []

    def load(name):
        results.append(commit_batch(wh, feeds.txn_feed, 0, source=name, before_log=lambda _: ready.wait(100)))
        seen.append(jobs.stored_facts(wh).count())

    loads = [threading.Thread(target=load, args=(f"load {k}",)) for k in range(3)]
    [t.start() for t in loads]
    [t.join() for t in loads]
    assert [(r.skipped, r.facts_loaded) for r in results] == [(False, 3)] * 3 and max(seen) == 9
    assert sorted(r[0] for r in _facts(wh)) == list(range(1, 10))
    assert wh.rejects().count() == 6 and wh.load_log().count() == 3
    assert sorted(r.last_sales_id for r in wh.load_log().collect()) == [3, 6, 9]


def test_the_same_batch_twice_at_once_loads_once(spark, scratch):
    feeds = simple_feeds(spark, LINES)
    wh = jobs.setup_warehouse(spark, feeds, scratch)
    twin = lambda _: commit_batch(wh, feeds.txn_feed, 0)
    assert commit_batch(wh, feeds.txn_feed, 0, before_log=twin).skipped
    assert len(_facts(wh)) == 3


def test_retried_and_rebuilt_deliveries_equal_one_load(spark):
    folder = data_dir("odd")
    tried = entrypoints.retry_rejects(spark, folder).collect()
    rejects = entrypoints.reject_rows(spark, folder).collect()
    still = [tuple(r[:6]) + (r.reason,) for r in tried if r.reason]
    assert as_multiset(still) == as_multiset(rejects) and len(tried) > len(still)
    years = entrypoints.rebuild_warehouse(spark, folder).collect()
    facts = entrypoints.sales_fact(spark, folder)
    assert sum(r.facts_after for r in years) == facts.count()
    assert sum(r.amount_after for r in years) == facts.agg(F.sum("total_sales_amount")).first()[0]
