"""A daily load in spans stores the same outcomes whatever the length of its spans."""

import datetime as dt

from starloom.sources.feeds import RawFeeds
from starloom.streaming.daily_load import load_days
from tests.builders import customers, feed, products


def _feeds(spark, last_day):
    day = lambda n: dt.datetime(2020, 1, n, 12)
    people = customers(spark, [(1, "1", "F", "26-35", "7", "A", "2", "0", day(1)),
                               (2, "2", "M", "18-25", "3", "B", "1", "1", day(4)),
                               (3, "3", "M", "18-25", "3", "B", "1", "1", day(9))])
    goods = products(spark, [(1, "P1", "Snacks", "10.00", "1", "Store 1", "1", "Sup A")])
    lines = [("1", "1", "P1", "1", "2020-01-01", day(1)), ("2", "2", "P1", "1", "2020-01-02", day(2)),
             ("3", "3", "P1", "1", "2020-01-03", day(3)), ("4", "x", "P1", "1", "2020-01-03", day(3)),
             ("5", "9", "P1", "1", "2020-01-08", day(8)), ("5", "9", "P1", "1", "2020-01-08", day(8)),
             ("6", "3", "P1", "1", "2020-01-08", day(8)), ("7", "1", "P1", "1", "2020-01-09", day(9))]
    return RawFeeds(people, goods, feed(spark, [line for line in lines if line[5] <= day(last_day)]))


def _state(load):
    lines = sorted((r.order_id, r.outcome, r.reason, r.retries) for r in load.lines().collect())
    return lines, sorted(tuple(r) for r in load.log().drop("span", "attempt").collect())


def test_spans_do_not_change_outcomes(spark, tmp_path):
    whole = _state(load_days(spark, _feeds(spark, 9), str(tmp_path / "whole")))
    assert whole[0] == [
        ("1", "fact", None, None), ("2", "fact", None, 2), ("3", "reject", "unknown_customer", 3),
        ("4", "reject", "bad_customer_id", None), ("5", "pending", None, 1), ("5", "pending", None, 1),
        ("6", "fact", None, 1), ("7", "fact", None, None)]
    assert whole[1][-1] == (dt.date(2020, 1, 9), 1, 2, 0, 2)
    assert _state(load_days(spark, _feeds(spark, 9), str(tmp_path / "short"), span_days=2)) == whole


def test_goes_on_after_the_last_logged_day(spark, tmp_path):
    root = str(tmp_path / "grown")
    load_days(spark, _feeds(spark, 3), root, span_days=2)
    grown = _state(load_days(spark, _feeds(spark, 9), root))
    assert grown == _state(load_days(spark, _feeds(spark, 9), str(tmp_path / "once")))
    assert _state(load_days(spark, _feeds(spark, 9), root)) == grown
