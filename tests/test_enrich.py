from decimal import Decimal

from pyspark.sql import functions as F

from starloom.operators import dimensions as dims
from starloom.operators.enrich import classify_lines, facts_of, rejects_of
from starloom.operators.keys import assign_sales_id
from tests.builders import simple_feeds


def _classify(spark, feed_rows, **kw):
    feeds = simple_feeds(spark, feed_rows, **kw)
    return classify_lines(feeds.txn_feed, dims.build_customer_dim(feeds.customer_master),
                          dims.build_product_lookup(feeds.product_master))


def test_first_reason_wins_in_order(spark):
    rows = [
        ("10", "x", "nope", "two", "2099-01-01"),          # bad_customer_id first
        ("11", "99", "nope", "1", "2020-01-01"),           # unknown_customer
        ("12", "1", "p1", "1", "2020-01-01"),              # unknown_product (case matters)
        ("13", "1", "P1", "2.0", "2020-01-01"),            # bad_number
        ("", "1", "P1", "1", "2020-01-01"),                # bad_number (order id)
        ("14", "1", "P1", "1", "2030-01-01"),              # unknown_date (outside calendar)
        ("15", "1", "P1", "1", "2020/01/01"),              # unknown_date (format)
        ("16", "1", "P1", "99999999", "2020-01-01"),       # out_of_range
        ("17", "1", "P1", "0", "2020-01-01"),              # loads (zero quantity)
        ("18", "1", "P1", "-2", "2020-01-01"),             # loads (return)
    ]
    classified = _classify(spark, rows)
    got = {r.order_id: r.reason for r in classified.select("order_id", "reason").collect()}
    assert got == {"10": "bad_customer_id", "11": "unknown_customer", "12": "unknown_product",
                   "13": "bad_number", "": "bad_number", "14": "unknown_date",
                   "15": "unknown_date", "16": "out_of_range", "17": None, "18": None}
    assert rejects_of(classified).count() + facts_of(classified).count() == len(rows)


def test_rounding_of_price_and_total(spark):
    rows = [("1", "1", "P3", "3", "2020-01-01"), ("2", "1", "P1", "-2", "2020-01-01")]
    facts = facts_of(_classify(spark, rows)).orderBy("order_id").collect()
    assert [(f.unit_price, f.total_sales_amount) for f in facts] == [
        (Decimal("1.01"), Decimal("3.02")), (Decimal("10.00"), Decimal("-20.00"))]


def test_identical_lines_become_two_facts_with_distinct_ids(spark):
    rows = [("7", "1", "P1", "1", "2020-01-01")] * 2 + [("8", "2", "P2", "1", "2019-05-01")]
    facts = facts_of(_classify(spark, rows), keep_tag=True).drop("sale_year")
    ids = assign_sales_id(facts, start=0).orderBy("sales_id").collect()
    assert [r.sales_id for r in ids] == [1, 2, 3]
    assert [r.order_id for r in ids] == [8, 7, 7]


def test_missing_price_store_or_supplier_is_bad_number(spark):
    rows = [("1", "1", "PX", "1", "2020-01-01")]
    classified = _classify(spark, rows, product_rows=[
        (1, "PX", "Snacks", "N/A", "1", "S", "1", "Sup")])
    assert classified.select("reason").first()[0] == "bad_number"
    assert classified.where(F.col("reason").isNull()).count() == 0
