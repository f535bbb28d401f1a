import datetime as dt
from decimal import Decimal

from starloom.functions.calendar import Calendar
from starloom.operators import dimensions as dims
from tests.builders import customers, products


def test_first_valid_customer_row_wins(spark):
    raw = customers(spark, [
        (1, " 001 ", "F", "26-35", "7", "A", "4+", "0"),
        (2, "1", "M", "18-25", "3", "B", "2", "1"),
        (3, "2", "M", "18-25", "3", "B", "four", "1"),   # invalid stay: left out
        (4, "2", "", "55+", "1", "C", "4++", "0"),
        (5, "C3", "F", "0-17", "1", "A", "1", "0"),      # invalid id
    ])
    rows = sorted(tuple(r) for r in dims.build_customer_dim(raw).collect())
    assert rows == [(1, "F", "26-35", "7", "A", 4, 0), (2, "", "55+", "1", "C", 4, 0)]


def test_last_product_row_wins_and_stores_keep_every_row(spark):
    raw = products(spark, [
        (1, "P1", "Snacks", "10.00", "1", "Store One", "5", "Sup"),
        (2, "P1", "Snacks", "12.00", "2", "Store Two", "5", "Sup"),
        (3, "p1", "Toys", "$3", "S3", "Store Three", "6", "SUP"),
    ])
    lookup = sorted(tuple(r) for r in dims.build_product_lookup(raw).collect())
    assert lookup == [("P1", Decimal("12.000000"), 2, 5), ("p1", None, None, 6)]
    stores = sorted(tuple(r) for r in dims.build_store_dim(raw).collect())
    assert stores == [(1, "Store One"), (2, "Store Two")]
    assert sorted(tuple(r) for r in dims.build_product_dim(raw).collect()) == [
        ("P1", "Snacks"), ("p1", "Toys")]


def test_calendar(spark):
    cal = dims.build_time_dim(spark, Calendar())
    assert cal.count() == 4383
    assert cal.where("is_weekday").count() == 3131
    leap = cal.where("full_date = date'2020-02-29'").first()
    assert (leap.is_weekday, leap.quarter, leap.season, leap.half_year, leap.date_id,
            leap.month_name) == (False, "Q1", "Winter", "H1", 20200229, "February")
    dec = cal.where("full_date = date'2020-12-01'").first()
    assert (dec.is_weekday, dec.quarter, dec.season, dec.half_year) == (True, "Q4", "Fall", "H2")
    assert cal.agg({"full_date": "max"}).first()[0] == dt.date(2026, 12, 31)
