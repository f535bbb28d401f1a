"""Plan shape: no Python in the hot path, no cartesian products, pruned scans
and bounded broadcasts."""

import pytest

from starloom.plans import analyses
from starloom.plans.star import star_join, star_rows
from starloom.plans.warehouse import warehouse_from_folder
from tests.builders import simple_feeds
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(analyses.REPORTS))
def test_reports_have_no_python_or_cartesian_steps(spark, name):
    wh = warehouse_from_folder(spark, data_dir("sf0.001"))
    df = analyses.REPORTS[name](wh) if name != "product_affinity" else \
        analyses.product_affinity(wh)
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_feed_scan_is_pruned(spark):
    wh = warehouse_from_folder(spark, data_dir("sf0.001"))
    plan = _plan(analyses.sales_by_demographics(wh))
    feed_scans = [line for line in plan.splitlines() if "txn_feed" in line]
    assert feed_scans
    for line in feed_scans:
        assert "landed_at" not in line.split("ReadSchema")[-1]


def test_year_reports_prune_stored_fact_partitions(spark, scratch):
    from starloom.plans import jobs
    from starloom.sources.feeds import read_feeds
    wh, _ = jobs.batch_fact_load(spark, read_feeds(spark, data_dir("sf0.001")), scratch)
    stored = wh.warehouse()
    for report in (analyses.category_monthly_growth, analyses.daily_sales_spikes,
                   analyses.revenue_rollup):
        df = report(stored)
        df.write.format("noop").mode("overwrite").save()
        fact_scans = [line for line in _plan(df).splitlines()
                      if "sales_fact" in line and "FileScan" in line]
        assert fact_scans and all("sale_year" in line and "= 2020" in line.split(
            "PartitionFilters")[1] for line in fact_scans)


def test_lines_and_facts_meet_large_dimensions_unsorted(spark):
    wh = warehouse_from_folder(spark, data_dir("sf0.001"))
    for df in (wh.rejects, star_rows(wh), star_join(wh, ["customer_dim", "product_dim"])):
        plan = _plan(df)
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_staged_lines_are_written_unsorted(spark, scratch):
    from starloom.plans import jobs
    from starloom.plans.storage import subfolders
    from starloom.sources.feeds import read_feeds
    wh, _ = jobs.batch_fact_load(spark, read_feeds(spark, data_dir("sf0.001")), scratch)
    (part,) = subfolders(spark, wh.path("staged_lines"))
    # A folder per outcome would make the writer sort all lines of a task.
    assert subfolders(spark, wh.path("staged_lines", part)) == []
    assert subfolders(spark, wh.path("lines", part)) == ["outcome=reject"]


def test_staged_facts_leave_their_raw_texts_behind(spark, scratch):
    from starloom.plans import jobs
    from starloom.plans.storage import LINES
    lines = [("1", "1", "P1", "2", "2020-01-05"), ("2", "9", "P1", "1", "2020-01-05"), ("3", "2", "P2", "x", "2020-01-06")]
    wh, _ = jobs.batch_fact_load(spark, simple_feeds(spark, lines), scratch)
    staged = wh.read_table("staged_lines", LINES).select("outcome", "order_id", "customer_id", "quantity", "sale_date")
    # Rejected lines keep them.
    assert sorted(map(tuple, staged.collect())) == [
        ("fact", None, None, None, None), ("reject", "2", "9", "1", "2020-01-05"), ("reject", "3", "2", "x", "2020-01-06")]
    assert wh.rejects().where("landed_at is not null").count() == 2


def test_repeated_sales_are_dealt_over_more_tasks_as_the_feed_grows(spark):
    from starloom.operators.quality import repeated_sales, sale_partitions
    # Sales made up for this test: every order is delivered twice, the first hundred three times.
    lines = spark.range(2100).selectExpr(
        "id % 1000 as order_id_value", "1L as customer_id_value", "'P1' as product_id", "20200101 as date_id",
        "1 as quantity_value", "timestamp_seconds(id) as landed_at", "cast(2 as decimal(26,2)) as total_sales_amount",
        "cast(null as string) as reason")
    parts = sale_partitions(lines, lines_per_task=100)
    assert parts == 21
    dealt = repeated_sales(lines, parts)
    assert "REPARTITION_BY_NUM" in _plan(dealt) and f", {parts})" in _plan(dealt)
    assert sorted(dealt.collect()) == sorted(repeated_sales(lines).collect())
    assert dealt.where("times_loaded = 3 and surplus_amount = 4").count() == 100
