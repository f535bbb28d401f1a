import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.parsing import (
    parse_decimal_text, parse_int_text, parse_long_text, parse_sale_date,
)


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {type_}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integer_text(spark):
    values = [" 12 ", "+12", "-0", "0020001427", "12.0", "１２", "C12", "", None, "\t12",
              "1 1", "3x", "99999999999", "2147483648"]
    assert _one(spark, parse_int_text, values) == [
        12, 12, 0, 20001427, None, None, None, None, None, None, None, None, None, None]
    assert _one(spark, parse_long_text, values)[-2:] == [99999999999, 2147483648]


def test_decimal_text(spark):
    values = ["17.02", "4.125", " 5. ", ".5", "$85.35", "N/A", "", "1e3", "-3.1", "."]
    assert _one(spark, parse_decimal_text, values) == [
        Decimal("17.020000"), Decimal("4.125000"), Decimal("5.000000"), Decimal("0.500000"),
        None, None, None, None, Decimal("-3.100000"), None]


def test_sale_dates(spark):
    values = ["2020-3-5", "2020-03-05", "2020-02-29", "2021-02-29", "2020/03/05", "03/05/2020",
              "2020-003-05", " 2020-03-05", "", None, "20200305"]
    assert _one(spark, parse_sale_date, values) == [
        dt.date(2020, 3, 5), dt.date(2020, 3, 5), dt.date(2020, 2, 29),
        None, None, None, None, None, None, None, None]
