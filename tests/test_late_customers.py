"""Late customers: the one-pass daily outcome agrees with a day-by-day
simulation, and with the incremental pending-table mechanism."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.operators import dimensions as dims
from starloom.operators.enrich import classify_lines
from starloom.plans import jobs
from starloom.plans.fact_load import commit_batch
from starloom.sources.feeds import RawFeeds, read_feeds
from starloom.streaming.late_customers import (
    customer_known_day, daily_batch_load_log, daily_outcomes, feed_day_range,
    late_customer_retry,
)
from tests.builders import customers, feed, products
from tests.conftest import data_dir

MAX_RETRIES = 3


def simulate(lines, first, last, max_retries=MAX_RETRIES):
    """Day loop over plain Python rows: (key, landed_day, parsed_ok, known_day, reason)."""
    by_day, waiting, log, fates = {}, {}, {}, {}
    for line in lines:
        by_day.setdefault(line[1], []).append(line)
    day = first
    while day <= last:
        read = facts = rejects = 0
        retried = list(waiting.items())
        for key, (line, tries) in retried:
            tries += 1
            if line[3] is not None and line[3] <= day:
                del waiting[key]
                fates[key] = ("matched", tries)
                facts += line[4] is None
                rejects += line[4] is not None
            elif tries == max_retries:
                del waiting[key]
                fates[key] = ("expired", tries)
                rejects += 1
            else:
                waiting[key] = (line, tries)
        for line in by_day.get(day, []):
            read += 1
            key, _, parsed_ok, known, reason = line
            if not parsed_ok:
                rejects += 1
            elif known is not None and known <= day:
                facts += reason is None
                rejects += reason is not None
            else:
                waiting[key] = (line, 0)
        log[day] = (read, facts, rejects, len(waiting))
        day += dt.timedelta(days=1)
    for key, (_, tries) in waiting.items():
        fates[key] = ("pending", tries)
    return log, fates


def test_one_pass_matches_day_by_day(spark):
    feeds = read_feeds(spark, data_dir("sf0.001"))
    cdim = dims.build_customer_dim(feeds.customer_master)
    lookup = dims.build_product_lookup(feeds.product_master)
    known = customer_known_day(feeds.customer_master).select(
        F.col("customer_id").alias("customer_id_value"), "known_day")
    rows = (classify_lines(feeds.txn_feed, cdim, lookup).join(known, "customer_id_value", "left")
            .select("line_tag", F.to_date("landed_at").alias("d"),
                    F.col("customer_id_value").isNotNull().alias("ok"), "known_day", "reason",
                    *[F.col(c) for c in ["landed_at", "order_id", "customer_id", "product_id",
                                         "quantity", "sale_date"]])
            .collect())
    first, last = feed_day_range(feeds.txn_feed)
    log, fates = simulate([(r.line_tag, r.d, r.ok, r.known_day, r.reason) for r in rows],
                          first, last)

    outcomes = daily_outcomes(feeds.txn_feed, cdim, feeds.customer_master, lookup, MAX_RETRIES)
    got_log = {r.batch_day: (r.lines_read, r.facts_loaded, r.lines_rejected, r.lines_pending)
               for r in daily_batch_load_log(spark, outcomes, first, last).collect()}
    assert got_log == log

    fields = {r.line_tag: (r.landed_at, r.order_id, r.customer_id, r.product_id, r.quantity,
                           r.sale_date) for r in rows}
    expected = sorted((fields[k] + v for k, v in fates.items()), key=repr)
    got = sorted((tuple(r) for r in late_customer_retry(outcomes).collect()), key=repr)
    assert got == expected
    assert {v[0] for v in fates.values()} >= {"matched", "expired"}


def test_pending_table_mechanism_matches_one_pass(spark, scratch):
    day0 = dt.datetime(2020, 3, 1, 9, 0)

    def at(days, hour=9):
        return day0 + dt.timedelta(days=days, hours=hour - 9)

    # Made-up customers: 1 known from the start, 2 lands on day 2, 3 never.
    cust = customers(spark, [(1, "1", "F", "26-35", "7", "A", "2", "0", at(0, 1)),
                             (2, "2", "M", "18-25", "3", "B", "1", "1", at(2, 15))])
    prod = products(spark, [(1, "P1", "Snacks", "2.00", "1", "Store 1", "1", "Sup A", at(0, 1))])
    lines = feed(spark, [
        ("1", "1", "P1", "1", "2020-03-01", at(0)), ("2", "2", "P1", "1", "2020-03-01", at(0)),
        ("3", "3", "P1", "1", "2020-03-01", at(0)), ("4", "x", "P1", "1", "2020-03-01", at(0)),
        ("5", "3", "P1", "1", "2020-03-02", at(1)), ("6", "2", "P9", "1", "2020-03-02", at(1)),
        ("7", "1", "P1", "1", "2020-03-05", at(4)), ("8", "3", "P1", "1", "2020-03-05", at(4)),
    ])
    feeds = RawFeeds(cust, prod, lines)
    wh = jobs.setup_warehouse(spark, feeds, scratch)
    first, last = feed_day_range(lines)
    day = first
    while day <= last:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        known = dims.build_customer_dim(cust.where(F.col("landed_at") < F.lit(end)))
        todays = lines.where(F.to_date("landed_at") == F.lit(day))
        commit_batch(wh, todays, batch_id=(day - first).days, max_retries=MAX_RETRIES,
                     batch_day=day, customer_dim=known)
        day += dt.timedelta(days=1)
    incremental = {r.batch_day: (r.lines_read, r.facts_loaded, r.lines_rejected,
                                 r.lines_pending) for r in wh.load_log().collect()}
    outcomes = daily_outcomes(lines, dims.build_customer_dim(cust), cust,
                              dims.build_product_lookup(prod), MAX_RETRIES)
    one_pass = {r.batch_day: (r.lines_read, r.facts_loaded, r.lines_rejected, r.lines_pending)
                for r in daily_batch_load_log(spark, outcomes, first, last).collect()}
    assert incremental == one_pass
    assert one_pass[last] == (2, 1, 1, 1)
    fates = sorted((r.order_id, r.outcome, r.retries)
                   for r in late_customer_retry(outcomes).collect())
    assert fates == [("2", "matched", 2), ("3", "expired", 3), ("5", "expired", 3),
                     ("6", "matched", 1), ("8", "pending", 0)]


def test_retry_pending_splits_known_and_waiting(spark):
    from starloom.streaming.late_customers import retry_pending
    cust = customers(spark, [(1, "1", "F", "26-35", "7", "A", "2", "0")])
    new = feed(spark, [("1", "1", "P1", "1", "2020-03-01"), ("2", "2", "P1", "1", "2020-03-01"),
                       ("3", "x", "P1", "1", "2020-03-01")])
    waiting = feed(spark, [("4", "1", "P1", "1", "2020-02-28")]).withColumn("retries", F.lit(1))
    matched, still = retry_pending(new, waiting, dims.build_customer_dim(cust))
    assert sorted((r.order_id, r.retries) for r in matched.collect()) == [("1", 0), ("4", 2)]
    assert [(r.order_id, r.retries) for r in still.collect()] == [("2", 0)]


def test_days_do_not_depend_on_the_session_time_zone(spark):
    feeds = read_feeds(spark, data_dir("sf0.001"))
    cdim = dims.build_customer_dim(feeds.customer_master)
    lookup = dims.build_product_lookup(feeds.product_master)

    def log():
        outcomes = daily_outcomes(feeds.txn_feed, cdim, feeds.customer_master, lookup)
        first, last = feed_day_range(feeds.txn_feed)
        return [tuple(r) for r in daily_batch_load_log(spark, outcomes, first, last).collect()]

    in_utc = log()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert log() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
