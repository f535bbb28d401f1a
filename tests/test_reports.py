"""Hand-built cases for the reports' tie-breaks, gaps, thresholds and totals."""

from decimal import Decimal

from starloom.plans import analyses
from starloom.plans.warehouse import warehouse_from_feeds
from tests.builders import simple_feeds

FIVE = [(i, f"P{i}", "Snacks", "5.00", "1", "Store 1", "1", "Sup A") for i in range(1, 7)]


def _wh(spark, feed_rows, **kw):
    return warehouse_from_feeds(spark, simple_feeds(spark, feed_rows, **kw))


def test_top_n_ties_keep_lowest_product_ids(spark):
    rows = [(str(i), "1", f"P{i}", "2", "2020-01-06") for i in range(1, 7)]
    out = analyses.top_products_by_day_type(_wh(spark, rows, product_rows=FIVE)).collect()
    assert [r.product_id for r in out] == ["P1", "P2", "P3", "P4", "P5"]
    assert {(r.month, r.day_type) for r in out} == {(1, "Weekday")}


def test_growth_skips_gaps_and_zero_base(spark):
    rows = [("1", "1", "P1", "10", "2020-01-15"), ("2", "1", "P1", "15", "2020-03-15"),
            ("3", "1", "P1", "0", "2020-04-15"), ("4", "1", "P1", "1", "2020-05-15"),
            ("5", "1", "P1", "3", "2019-12-15")]
    out = analyses.category_monthly_growth(_wh(spark, rows)).collect()
    assert [(r.month, r.total_sales, r.mom_growth_percent) for r in out] == [
        (1, Decimal("100.00"), None), (3, Decimal("150.00"), 50.0),
        (4, Decimal("0.00"), -100.0), (5, Decimal("10.00"), None)]


def test_spike_threshold_is_strict(spark):
    rows = [("1", "1", "P1", "1", "2020-02-03"), ("2", "1", "P1", "1", "2020-02-04"),
            ("3", "1", "P1", "4", "2020-02-05"),
            ("4", "1", "P6", "10", "2020-02-03"), ("5", "1", "P6", "10", "2020-02-04"),
            ("6", "1", "P6", "41", "2020-02-05")]
    out = analyses.daily_sales_spikes(_wh(spark, rows)).collect()
    flags = {(r.product_id, r.daily_sales): (r.spike_flag, r.daily_avg) for r in out}
    assert flags[("P1", Decimal("40.00"))] == ("Normal", Decimal("20.000000"))
    assert flags[("P6", Decimal("41.00"))] == ("Spike", Decimal("20.333333"))


def test_rollup_levels_and_empty_year(spark):
    wh = _wh(spark, [("1", "1", "P1", "1", "2020-03-03")])
    out = analyses.revenue_rollup(wh).collect()
    assert len(out) == 5
    assert out[0].store_id is None and out[0].total_revenue == Decimal("10.00")
    assert analyses.revenue_rollup(wh, year=2019).count() == 0


def test_half_year_zero_when_unsold(spark):
    out = analyses.half_year_product_sales(
        _wh(spark, [("1", "1", "P1", "2", "2020-03-03")])).collect()
    r = out[0]
    assert (r.revenue_h1, r.revenue_h2, r.revenue_year) == (
        Decimal("20.00"), Decimal("0.00"), Decimal("20.00"))
    assert (r.quantity_h1, r.quantity_h2, r.quantity_year) == (2, 0, 2)


def test_affinity_counts_orders_not_lines(spark):
    rows = [("1", "1", "P1", "1", "2020-03-03"), ("1", "1", "P1", "1", "2020-03-03"),
            ("1", "1", "P2", "1", "2020-03-03"), ("2", "1", "P1", "1", "2020-03-03"),
            ("2", "1", "P2", "1", "2020-03-03"), ("2", "1", "P3", "1", "2020-03-03")]
    out = [tuple(r) for r in analyses.product_affinity(_wh(spark, rows)).collect()]
    assert out == [("P1", "P2", 2), ("P1", "P3", 1), ("P2", "P3", 1)]


def test_namesake_suppliers_merge(spark):
    products = [(1, "P1", "Snacks", "1.00", "1", "S1", "1", "Same Name"),
                (2, "P2", "Snacks", "1.00", "1", "S1", "2", "Same Name"),
                (3, "P3", "Snacks", "1.00", "1", "S1", "3", "SAME NAME")]
    rows = [("1", "1", "P1", "1", "2020-03-03"), ("2", "1", "P2", "2", "2020-03-03"),
            ("3", "1", "P3", "4", "2020-03-03")]
    out = analyses.supplier_sales_by_store(_wh(spark, rows, product_rows=products)).collect()
    assert sorted((r.supplier_name, r.total_sales) for r in out) == [
        ("SAME NAME", Decimal("4.00")), ("Same Name", Decimal("3.00"))]


def test_trailing_window_has_no_upper_bound(spark):
    rows = [("1", "1", "P1", "1", "2020-06-29"), ("2", "1", "P1", "1", "2020-06-30"),
            ("3", "1", "P1", "2", "2021-06-15")]
    out = analyses.recent_sales_by_city_marital(_wh(spark, rows)).collect()
    assert [(r.month, r.total_purchase) for r in out] == [(6, Decimal("30.00"))]


def test_store_quarterly_view_is_registered_and_replaced(spark):
    wh = _wh(spark, [("1", "1", "P1", "1", "2017-03-03"), ("2", "1", "P1", "1", "2020-02-03")])
    analyses.store_quarterly_sales(wh)
    assert [tuple(r) for r in spark.table("store_quarterly_sales").collect()] == [
        (1, "Store 1", "Q1", Decimal("20.00"))]
    analyses.store_quarterly_sales(_wh(spark, [("1", "1", "P4", "1", "2017-07-03")]))
    assert spark.table("store_quarterly_sales").first().store_id == 2


def test_average_is_per_line(spark):
    rows = [("1", "1", "P1", "1", "2020-03-03"), ("1", "1", "P1", "2", "2020-03-03"),
            ("2", "3", "P2", "1", "2020-03-03")]
    out = {(r.stay_in_current_city_years, r.gender): r.avg_purchase
           for r in analyses.avg_purchase_by_stay_gender(_wh(spark, rows)).collect()}
    assert out[(2, "F")] == Decimal("15.000000")
    assert out[(1, "F")] == Decimal("2.500000")


def test_star_join_keeps_every_fact(spark):
    from starloom.plans.star import star_join
    wh = _wh(spark, [("1", "1", "P1", "1", "2020-03-03"), ("1", "1", "P1", "1", "2020-03-03")])
    out = star_join(wh, ["customer_dim", "product_dim", "time_dim"]).collect()
    assert len(out) == 2 and {r.gender for r in out} == {"F"}
