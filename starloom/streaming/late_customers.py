"""Transaction lines whose customer has not arrived yet.

A daily load knows the customers landed before its day ends.  A line naming a
well-formed customer id that its day does not know waits; it is retried at the
end of each following day and matches at the first retry that knows the
customer, or expires (an ``unknown_customer`` reject) after ``max_retries``
failed retries.  If the feed ends first, it stays pending.

``daily_load`` stores the waiting lines between commits of several days, and
``commit_batch(..., max_retries=n)`` between single batches.  For the days of one
commit this module computes the day-by-day outcome in one pass: since
a line's fate depends only on its landing day and the day its customer is
first known, a join with each customer's first-known day replaces the
day-by-day loop, and per-day counts become aggregates and a running sum over
the days of the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import Calendar, utc_day
from starloom.operators.dimensions import valid_customers
from starloom.functions.parsing import parse_long_text
from starloom.operators.enrich import classify_lines
from starloom.schemas import FEED_FIELDS

_NEVER = 10 ** 9


def retry_pending(txns: DataFrame, pending: DataFrame, customer_dim: DataFrame
                  ) -> tuple[DataFrame, DataFrame]:
    """One retry of the waiting lines together with a batch's new lines.

    ``txns`` are the new feed lines (``retries`` 0), ``pending`` the lines
    waiting after the previous batch (their ``retries`` go up by one), and
    ``customer_dim`` the customers known now, read afresh.  Returns the lines
    whose customer is known (they go on to the other checks) and those still
    waiting; unparseable customer ids are neither (they are rejects).
    """
    new = txns.select(*FEED_FIELDS, F.lit(0).alias("retries"))
    old = pending.select(*FEED_FIELDS, (F.col("retries") + 1).cast("int").alias("retries"))
    lines = new.unionByName(old).withColumn("_customer", parse_long_text("customer_id"))
    known = customer_dim.select(F.col("customer_id").alias("_customer"),
                                F.lit(True).alias("_known"))
    matched = lines.join(known, "_customer", "left")
    well_formed = matched.where(F.col("_customer").isNotNull())
    return (well_formed.where(F.col("_known").isNotNull()).drop("_customer", "_known"),
            well_formed.where(F.col("_known").isNull()).drop("_customer", "_known"))


def customer_known_day(customer_master: DataFrame) -> DataFrame:
    """Each valid customer id with the UTC day of its earliest valid row."""
    return (valid_customers(customer_master)
            .groupBy("customer_id")
            .agg(utc_day(F.min("landed_at")).alias("known_day")))


def feed_day_range(feed: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last UTC landing day of the feed (two scalars)."""
    row = feed.agg(utc_day(F.min("landed_at")), utc_day(F.max("landed_at"))).first()
    return row[0], row[1]


def daily_outcomes(feed: DataFrame, customer_dim: DataFrame, customer_master: DataFrame,
                   product_lookup: DataFrame, max_retries: int = 3,
                   calendar: Calendar = Calendar(), last_day: dt.date | None = None) -> DataFrame:
    """Every feed line with its daily-load fate by the end of ``last_day`` (default:
    the feed's last day).

    Columns: the six feed fields, ``landed_day``, ``waited`` (the line had to
    wait), ``outcome`` ('fact', 'reject' or 'pending'), ``reason`` (of a
    reject), ``resolved_day`` (the batch day that loaded or rejected it) and
    ``retries`` (retries made; waiting lines only).
    """
    last_day = last_day or feed_day_range(feed)[1]
    classified = classify_lines(feed, customer_dim, product_lookup, calendar)
    # Lines without a parsed customer id get a per-line second join key, so
    # they spread over partitions instead of meeting in one.
    known = customer_known_day(customer_master).select(
        F.col("customer_id").alias("customer_id_value"), "known_day",
        F.lit(0).cast("bigint").alias("_kspread"))
    landed = utc_day("landed_at")
    last = F.lit(last_day)
    spread_key = F.when(F.col("customer_id_value").isNull(), F.col("line_tag")) \
        .otherwise(F.lit(0).cast("bigint"))
    lines = (classified.withColumn("_kspread", spread_key)
             .join(known, ["customer_id_value", "_kspread"], "left")
             .withColumn("landed_day", landed))
    need = F.datediff(F.col("known_day"), F.col("landed_day"))
    waited = (F.col("reason").isNull() | (F.col("reason") != F.lit("bad_customer_id"))) & \
        (F.col("known_day").isNull() | (F.col("known_day") > F.col("landed_day")))
    matches = F.col("known_day").isNotNull() & (need <= max_retries) & \
        (F.date_add(F.col("landed_day"), need) <= last)
    expires = ~matches & (F.date_add(F.col("landed_day"), F.lit(max_retries)) <= last)
    resolved = (F.when(~waited, F.col("landed_day"))
                .when(matches, F.col("known_day"))
                .when(expires, F.date_add(F.col("landed_day"), F.lit(max_retries))))
    outcome = (F.when(waited & ~matches & ~expires, F.lit("pending"))
               .when(waited & expires, F.lit("reject"))
               .when(F.col("reason").isNull(), F.lit("fact"))
               .otherwise(F.lit("reject")))
    reason = (F.when(waited & ~matches & expires, F.lit("unknown_customer"))
              .when(outcome == "reject", F.col("reason")))
    retries = (F.when(~waited, F.lit(None).cast("int"))
               .when(matches, need.cast("int"))
               .when(expires, F.lit(max_retries))
               .otherwise(F.datediff(last, F.col("landed_day")).cast("int")))
    return lines.select(*FEED_FIELDS, "landed_day", waited.alias("waited"),
                        outcome.alias("outcome"), reason.alias("reason"),
                        resolved.alias("resolved_day"), retries.alias("retries"))


def late_customer_retry(outcomes: DataFrame) -> DataFrame:
    """One row per line that waited: feed fields, 'matched' / 'expired' /
    'pending' and the retries made."""
    waited = outcomes.where(F.col("waited"))
    label = (F.when(F.col("outcome") == "pending", F.lit("pending"))
             .when(F.col("reason") == F.lit("unknown_customer"), F.lit("expired"))
             .otherwise(F.lit("matched")))
    return waited.select(*FEED_FIELDS, label.alias("outcome"), F.col("retries"))


def daily_batch_load_log(spark: SparkSession, outcomes: DataFrame, first_day: dt.date,
                         last_day: dt.date, waiting: int = 0) -> DataFrame:
    """One row per batch day from ``first_day`` to ``last_day``: lines read,
    facts loaded, lines rejected and lines waiting after the batch.  ``waiting``
    lines among the outcomes had landed before ``first_day``.

    Each line becomes at most two events - landing and resolution - that are
    counted per day in a single aggregation; the waiting count is the running
    sum of lines starting and ending their wait, over the days of the feed
    (one row per day, not per line).
    """
    one, zero = F.lit(1), F.lit(0)
    waited = F.col("waited").cast("int")
    landing = F.struct(F.col("landed_day").alias("day"), one.alias("read"), zero.alias("fact"),
                       zero.alias("reject"), waited.alias("delta"))
    resolution = F.struct(
        F.col("resolved_day").alias("day"), zero.alias("read"),
        (F.col("outcome") == "fact").cast("int").alias("fact"),
        (F.col("outcome") == "reject").cast("int").alias("reject"),
        (-waited).alias("delta"))
    events = (outcomes.select(F.explode(F.array(landing, resolution)).alias("e"))
              .select("e.*").where(F.col("day").isNotNull()))
    per_day = events.groupBy(F.col("day").alias("batch_day")).agg(
        F.sum("read").alias("lines_read"), F.sum("fact").alias("facts_loaded"),
        F.sum("reject").alias("lines_rejected"), F.sum("delta").alias("_delta"))
    n_days = (last_day - first_day).days + 1
    days = spark.range(n_days, numPartitions=1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("batch_day"))
    running = Window.orderBy("batch_day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(per_day, "batch_day", "left")
            .fillna(0, ["lines_read", "facts_loaded", "lines_rejected", "_delta"])
            .withColumn("lines_pending", F.sum("_delta").over(running) + F.lit(waiting))
            .select("batch_day",
                    *[F.col(c).cast("bigint").alias(c)
                      for c in ("lines_read", "facts_loaded", "lines_rejected", "lines_pending")])
            .orderBy("batch_day"))
