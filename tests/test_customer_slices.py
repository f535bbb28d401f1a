"""Large customer loads are stored in slices, of which small batches read few."""

from starloom.operators.dimensions import build_customer_dim
from starloom.plans.customer_slices import customers_near
from starloom.plans.fact_load import commit_batch
from starloom.plans.jobs import stored_facts
from starloom.plans.master_load import load_master_dimensions
from starloom.plans.storage import create_warehouse
from tests.builders import customers, feed, simple_feeds
from tests.helpers import as_multiset

# Made-up customers; the ids of the later delivery overlap with those of the first.
PEOPLE = [(i, str(i), "F", "26-35", "7", "A", "2", "0") for i in range(1, 1201)]


def _loaded(spark, scratch, **options):
    feeds = simple_feeds(spark, [("1", "1", "P1", "1", "2020-01-01")])
    wh = create_warehouse(spark, scratch)
    load_master_dimensions(wh, customers(spark, PEOPLE[:900]), feeds.product_master, **options)
    return wh, feeds


def test_slices_hold_each_customer_once(spark, scratch):
    wh, feeds = _loaded(spark, scratch, slice_rows=10)
    assert len(wh.dimension("customer_dim").inputFiles()) > 60
    for people in (PEOPLE[:903], PEOPLE, PEOPLE):  # three new ones, 297 more, then none
        load_master_dimensions(wh, customers(spark, people), feeds.product_master, slice_rows=10)
    stored = wh.dimension("customer_dim")
    expected = build_customer_dim(customers(spark, PEOPLE)).select(*stored.columns)
    assert as_multiset(stored.collect()) == as_multiset(expected.collect())


def test_a_small_batch_reads_few_slices_and_loads_the_same(spark, scratch):
    # An id with leading zeros, an unknown one, one that is no number, and none at all.
    lines = feed(spark, [("1", "17", "P1", "1", "2020-01-01"), ("2", "0017", "P1", "1", "2020-01-01"),
                         ("3", "899", "P2", "2", "2020-01-02"), ("4", "5000", "P2", "2", "2020-01-02"),
                         ("5", "x", "P2", "2", "2020-01-02"), ("6", None, "P2", "2", "2020-01-02")])
    sliced, _ = _loaded(spark, scratch + "/sliced", slice_rows=10)
    plain, _ = _loaded(spark, scratch + "/plain")
    everything = len(sliced.dimension("customer_dim").inputFiles())
    assert len(customers_near(sliced, lines).inputFiles()) < everything / 10
    assert customers_near(sliced, lines.limit(0)).count() == 0
    results = [commit_batch(wh, lines, 0, narrow_lookups=True) for wh in (sliced, plain)]
    assert results[0] == results[1] and results[0].facts_loaded == 3
    assert as_multiset(stored_facts(sliced).collect()) == as_multiset(stored_facts(plain).collect())
