"""Atomic batches, idempotent reloads and constraint checks on a stored
warehouse."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.quality import check_constraints, constraint_rules
from starloom.plans import jobs
from starloom.plans.fact_load import DataLoadError, commit_batch, load_summary
from starloom.plans.master_load import load_master_dimensions, reload_store_supplier
from starloom.plans.storage import create_warehouse
from tests.builders import products, simple_feeds

GOOD = [("1", "1", "P1", "1", "2020-01-01"), ("2", "2", "P2", "3", "2020-02-01"),
        ("3", "9", "P1", "1", "2020-01-01")]
BAD = [("4", "1", "P1", "two", "2020-01-01")]


class Crash(RuntimeError):
    pass


def _crash(_batch_id):
    raise Crash("made-up failure before the log row")


def test_rerun_adds_nothing_and_summary_law(spark, scratch):
    feeds = simple_feeds(spark, GOOD + BAD)
    wh, first = jobs.batch_fact_load(spark, feeds, scratch)
    _, second = jobs.batch_fact_load(spark, feeds, scratch)
    assert not first.skipped and second.skipped
    assert jobs.stored_facts(wh).count() == 2
    s = load_summary(wh).first()
    assert (s.lines_read, s.facts_loaded, s.lines_rejected, s.lines_pending) == (4, 2, 2, 0)
    assert sorted(r.reason for r in wh.rejects().collect()) == ["bad_number", "unknown_customer"]


def test_failed_attempt_is_invisible_and_rerun_commits_once(spark, scratch):
    feeds = simple_feeds(spark, GOOD)
    wh = jobs.setup_warehouse(spark, feeds, scratch)
    commit_batch(wh, feeds.txn_feed.limit(1), batch_id=0)
    with pytest.raises(Crash):
        commit_batch(wh, feeds.txn_feed, batch_id=1, before_log=_crash)
    assert jobs.stored_facts(wh).count() == 1
    assert wh.rejects().count() == 0
    commit_batch(wh, feeds.txn_feed, batch_id=1)
    assert commit_batch(wh, feeds.txn_feed, batch_id=1).skipped
    ids = sorted(r.sales_id for r in jobs.stored_facts(wh).collect())
    assert ids == [1, 2, 3]


def test_strict_load_commits_nothing_of_the_failing_batch(spark, scratch):
    feeds = simple_feeds(spark, GOOD + BAD)
    wh = jobs.setup_warehouse(spark, feeds, scratch)
    commit_batch(wh, simple_feeds(spark, GOOD[:1]).txn_feed, batch_id=0)
    with pytest.raises(DataLoadError, match="bad_number"):
        commit_batch(wh, feeds.txn_feed, batch_id=1, on_error="fail")
    assert jobs.stored_facts(wh).count() == 1
    assert wh.load_log().count() == 1


def test_master_reload_only_adds_new_keys(spark, scratch):
    wh = create_warehouse(spark, scratch)
    first = products(spark, [(1, "P1", "Snacks", "1.00", "1", "Store One", "1", "Sup")])
    again = products(spark, [(1, "P1", "Snacks", "1.00", "1", "Store Renamed", "1", "Sup"),
                             (2, "P2", "Snacks", "1.00", "2", "Store Two", "1", "Sup")])
    reload_store_supplier(wh, first)
    rows = sorted(tuple(r) for r in reload_store_supplier(wh, again).collect())
    assert rows == [("store", 1, "Store One"), ("store", 2, "Store Two"), ("supplier", 1, "Sup")]
    assert sorted(tuple(r) for r in reload_store_supplier(wh, again).collect()) == rows


def test_master_job_quarantines_before_writing(spark, scratch):
    feeds = simple_feeds(spark, GOOD, customer_rows=[
        (1, "1", "F", "26-35", "7", "A", "2", "0"), (2, "x", "M", "18-25", "3", "B", "4", "1")])
    wh = create_warehouse(spark, scratch)
    counts = {r.table_name: r.row_count for r in load_master_dimensions(
        wh, feeds.customer_master, feeds.product_master).collect()}
    assert counts["customer_dim"] == 1 and counts["time_dim"] == 4383
    assert [(r.source, r.row_no, r.reason) for r in wh.master_rejects().collect()] == [
        ("customer_master", 2, "bad_customer_id")]
    log = wh.master_log().first()
    assert (log.customer_rows, log.product_rows, log.rejected_rows) == (2, 6, 1)


def test_constraint_check_counts_planted_violations(spark, scratch):
    feeds = simple_feeds(spark, GOOD)
    wh, _ = jobs.batch_fact_load(spark, feeds, scratch)
    facts = jobs.stored_facts(wh)
    orphan = facts.limit(1).withColumn("customer_id", F.lit(777).cast("bigint")) \
        .withColumn("sales_id", F.lit(1000).cast("bigint"))
    tables = {name: wh.dimension(name) for name in
              ["customer_dim", "product_dim", "store_dim", "supplier_dim", "time_dim"]}
    tables["store_dim"] = tables["store_dim"].unionByName(tables["store_dim"].limit(1))
    tables["sales_fact"] = facts.unionByName(orphan)
    got = {r.rule: r.violations for r in check_constraints(tables).collect()}
    assert set(got) == set(constraint_rules()) and len(got) == 29
    assert got["pk:store_dim"] == 2
    assert got["fk:sales_fact.customer_id"] == 1
    assert sum(got.values()) == 3


def test_narrowed_lookups_give_the_same_batch(spark, scratch):
    feeds = simple_feeds(spark, GOOD + BAD + [("5", "3", "P4", "2", "2020-03-01")])
    plain, _ = jobs.batch_fact_load(spark, feeds, scratch + "/plain")
    narrowed = jobs.setup_warehouse(spark, feeds, scratch + "/narrowed")
    commit_batch(narrowed, feeds.txn_feed, batch_id=0, narrow_lookups=True)
    assert sorted(tuple(r) for r in jobs.stored_facts(narrowed).collect()) == \
        sorted(tuple(r) for r in jobs.stored_facts(plain).collect())
    assert sorted(tuple(r) for r in narrowed.rejects().collect())[0][:6] == \
        sorted(tuple(r) for r in plain.rejects().collect())[0][:6]


def test_append_facts_continues_the_key(spark, scratch):
    from starloom.plans.fact_load import append_facts
    feeds = simple_feeds(spark, GOOD)
    wh, _ = jobs.batch_fact_load(spark, feeds, scratch)
    more = jobs.stored_facts(wh).drop("sales_id").withColumn("sale_year", F.lit(2020))
    result = append_facts(wh, more, batch_id=1)
    assert (result.facts_loaded, append_facts(wh, more, batch_id=1).skipped) == (2, True)
    assert sorted(r.sales_id for r in jobs.stored_facts(wh).collect()) == [1, 2, 3, 4]
    assert wh.rejects().count() == 1


def test_incremental_loads_continue_the_key_and_repeat_adds_nothing(spark, scratch):
    import datetime as dt
    early = ("1", "1", "P1", "1", "2019-12-30", dt.datetime(2019, 12, 31, 10, 0))
    late = ("2", "2", "P2", "2", "2020-01-02", dt.datetime(2020, 1, 2, 10, 0))
    feeds = simple_feeds(spark, [late, early])
    wh = jobs.incremental_fact_load(spark, feeds, scratch)
    jobs.incremental_fact_load(spark, feeds, scratch)
    got = sorted((r.sales_id, r.order_id) for r in jobs.stored_facts(wh).collect())
    assert got == [(1, 1), (2, 2)]
    assert wh.load_log().count() == 2


def test_loads_of_one_warehouse_keep_their_own_batch_numbers(spark, scratch):
    feeds = simple_feeds(spark, GOOD)
    wh, _ = jobs.batch_fact_load(spark, feeds, scratch)
    for _ in range(2):  # the repeat adds nothing
        commit_batch(wh, feeds.txn_feed, batch_id=0, source="stream a")
    _, second = jobs.batch_fact_load(spark, feeds, scratch, delivery="second")
    assert not second.skipped
    facts = jobs.stored_facts(wh)
    assert facts.count() == facts.select("sales_id").distinct().count() == 6
    assert sorted(r.source for r in wh.load_log().collect()) == ["batch", "second", "stream a"]
