"""The strict parsers agree with a plain-Python statement of their rules on
random text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.parsing import parse_decimal_text, parse_int_text, parse_sale_date

ALPHABET = "0123456789 +-.$eE/xN\t\n１"


def int_rule(text):
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    value = int(text.strip(" "))
    return value if -2**31 <= value < 2**31 else None


def decimal_rule(text):
    if text is None or not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text):
        return None
    try:
        value = Decimal(text.strip(" ")).quantize(Decimal(1).scaleb(-15), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 12 else None


def date_rule(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _eval(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


texts = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=14)), min_size=30, max_size=60)
dates = st.lists(st.builds(lambda y, m, d, pad: f"{y:04d}-{m:0{pad}d}-{d:0{pad}d}",
                           st.integers(1990, 2040), st.integers(0, 13), st.integers(0, 32),
                           st.integers(1, 2)), min_size=30, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(texts)
def test_integer_text_rule(spark, values):
    assert _eval(spark, parse_int_text, values) == [int_rule(v) for v in values]


@SETTINGS
@given(texts)
def test_decimal_text_rule(spark, values):
    assert _eval(spark, parse_decimal_text, values) == [decimal_rule(v) for v in values]


@SETTINGS
@given(dates)
def test_sale_date_rule(spark, values):
    assert _eval(spark, parse_sale_date, values) == [date_rule(v) for v in values]


def test_decimal_rounding_beyond_fifteen_places(spark):
    values = ["0.1234567", "0.0000000000000005", "-0.0000000000000005"]
    assert _eval(spark, parse_decimal_text, values) == [decimal_rule(v) for v in values] == [
        Decimal("0.1234567"), Decimal("0.000000000000001"), Decimal("-0.000000000000001")]


def test_line_breaks_never_parse(spark):
    for parse, text in ((parse_int_text, "12"), (parse_decimal_text, "1.5"), (parse_sale_date, "2020-01-02")):
        assert _eval(spark, parse, [text + "\n", "\n" + text, text + "\r\n"]) == [None] * 3
