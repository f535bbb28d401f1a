"""Daily loads that hold the lines of unknown customers in a pending table.

The days of a feed are committed in spans, since one commit per day would spend its
time on scheduling.  Inside a span every line meets the customers known on its own
day; lines still waiting at the end are stored as pending, and the next span takes
them up again with the customers that have landed by then.  Layout::

    <root>/daily_lines/span=<n>/attempt=<a>/outcome=fact|reject|pending/
    <root>/daily_log/span=<n>/          (one row per day, written last)

A span counts once its log is there, so a load that stopped goes on after the last
logged day, and repeating a finished one adds nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas
from starloom.operators.dimensions import build_customer_dim, build_product_lookup
from starloom.plans.storage import make_dirs, new_attempt
from starloom.sources.feeds import RawFeeds
from starloom.streaming.late_customers import daily_batch_load_log, daily_outcomes, feed_day_range

_COMMIT = [T.StructField("attempt", T.StringType()), T.StructField("span", T.IntegerType())]
DAILY_LINES = T.StructType([
    *schemas.TXN_FEED.fields, T.StructField("landed_day", T.DateType()), T.StructField("waited", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("resolved_day", T.DateType()),
    T.StructField("retries", T.IntegerType()), T.StructField("outcome", T.StringType())])
DAILY_LOG = T.StructType([
    T.StructField("batch_day", T.DateType()),
    *[T.StructField(name, T.LongType()) for name in ("lines_read", "facts_loaded", "lines_rejected", "lines_pending")]])
ONE_DAY = dt.timedelta(days=1)


@dataclass(frozen=True)
class DailyLoad:
    """The stored lines and log of a daily load."""

    spark: SparkSession
    root: str

    def log(self) -> DataFrame:
        """One row per loaded day, with the span that committed it."""
        schema = T.StructType([*DAILY_LOG.fields, *_COMMIT])
        return self.spark.read.schema(schema).parquet(f"{self.root}/daily_log")

    def lines(self) -> DataFrame:
        """Every line read so far, once, with its present outcome."""
        last = self.log().agg(F.max("span")).first()[0]
        rows = self.spark.read.schema(T.StructType([*DAILY_LINES.fields, *_COMMIT])).parquet(f"{self.root}/daily_lines")
        return rows.where((F.col("outcome") != "pending") | (F.col("span") == F.lit(last))) \
            .join(self.log().select("span", "attempt").distinct(), ["span", "attempt"], "left_semi")

    def pending(self) -> DataFrame:
        """The lines that still wait for their customer, with the retries made."""
        return self.lines().where("outcome = 'pending'").select(*schemas.FEED_FIELDS, "landed_day", "retries")


def load_days(spark: SparkSession, feeds: RawFeeds, root: str, max_retries: int = 3,
              span_days: int = 1000) -> DailyLoad:
    """Load all days of the feed that aren't logged under ``root`` yet.

    ``span_days`` is the number of days in one commit; it doesn't change any outcome.
    """
    load = DailyLoad(spark, root)
    for table in ("daily_lines", "daily_log"):
        make_dirs(spark, f"{root}/{table}")
    first, last = feed_day_range(feeds.txn_feed)
    logged_day, logged_span = load.log().agg(F.max("batch_day"), F.max("span")).first()
    start = first if logged_day is None else logged_day + ONE_DAY
    span = 0 if logged_span is None else logged_span + 1
    while last is not None and start <= last:
        end = min(last, start + (span_days - 1) * ONE_DAY)
        _commit_days(load, feeds, span, start, end, max_retries)
        start, span = end + ONE_DAY, span + 1
    return load


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def _commit_days(load: DailyLoad, feeds: RawFeeds, span: int, start: dt.date, end: dt.date, max_retries: int) -> None:
    spark, attempt = load.spark, new_attempt()
    before_end = F.col("landed_at") < F.lit(_midnight(end + ONE_DAY))
    landed = feeds.txn_feed.where((F.col("landed_at") >= F.lit(_midnight(start))) & before_end)
    waiting = load.pending().select(*schemas.FEED_FIELDS)
    customers = feeds.customer_master.where(before_end)
    outcomes = daily_outcomes(landed.select(*schemas.FEED_FIELDS).unionByName(waiting), build_customer_dim(customers),
                              customers, build_product_lookup(feeds.product_master), max_retries, last_day=end)
    path = f"{load.root}/daily_lines/span={span}/attempt={attempt}"
    outcomes.write.partitionBy("outcome").parquet(path)
    written = spark.read.schema(DAILY_LINES).parquet(path)
    daily_batch_load_log(spark, written, start, end, waiting=waiting.count()) \
        .withColumn("attempt", F.lit(attempt)).coalesce(1).write.mode("append").parquet(f"{load.root}/daily_log/span={span}")
