"""General reporting operators: periods, grouped sums, ranks, growth, spikes.

All of them work on any DataFrame.  Windows here always run over rows that
were aggregated first (one row per group and period), so a partition holds at
most a bounded number of periods, never raw fact rows.
"""

from __future__ import annotations

import calendar as _cal
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import TOTAL, growth_percent, mean_rounded


def months_back(day: dt.date, months: int) -> dt.date:
    """``day`` moved back ``months`` calendar months, clamped to the target
    month's last day (2020-12-31 minus 6 months is 2020-06-30)."""
    index = day.year * 12 + day.month - 1 - months
    year, month = divmod(index, 12)
    month += 1
    return dt.date(year, month, min(day.day, _cal.monthrange(year, month)[1]))


def filter_period(facts: DataFrame, year: int | None = None, as_of: str | dt.date | None = None,
                  months: int | None = None) -> DataFrame:
    """Keep one calendar year, or the days from ``as_of`` minus ``months`` on.

    The predicate is stated on ``sale_year`` as well as on ``date_id``, so a
    fact table stored partitioned by sale year reads only the needed folders.
    """
    if year is not None:
        return facts.where(F.col("sale_year") == F.lit(year))
    if as_of is not None:
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        start = months_back(as_of, months or 0)
        start_key = start.year * 10000 + start.month * 100 + start.day
        return facts.where((F.col("sale_year") >= F.lit(start.year))
                           & (F.col("date_id") >= F.lit(start_key)))
    return facts


def aggregate_by(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Grouped aggregation: ``measures`` maps output name to an aggregate."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def sum_amount(col: str = "total_sales_amount", alias: str | None = None) -> Column:
    """Exact sum of an amount column as ``decimal(20,2)``."""
    out = F.sum(col).cast(TOTAL)
    return out.alias(alias) if alias else out


def pivot_sums(df: DataFrame, keys: Sequence[str], bucket: Column,
               values: Sequence[str], measures: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Conditional sums per bucket value in one pass; an empty bucket is 0.

    ``measures`` maps output name to (source column, bucket value or None for
    the total over all buckets).
    """
    aggs = []
    for name, (source, value) in measures.items():
        if value is None:
            expr = F.sum(F.col(source))
        else:
            expr = F.sum(F.when(bucket == F.lit(value), F.col(source)).otherwise(F.lit(0)))
        aggs.append(F.coalesce(expr, F.lit(0)).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def rollup_totals(df: DataFrame, keys: Sequence[str], measure: str, alias: str) -> DataFrame:
    """Prefix subtotals and a grand total, with ``grouping_id`` telling a
    subtotal row apart from a group whose key is null."""
    return df.rollup(*keys).agg(F.sum(measure).cast(TOTAL).alias(alias),
                                F.grouping_id().alias("grouping_id"))


def top_n_per_group(df: DataFrame, group: Sequence[str], measure: Column, n: int,
                    tiebreak: Sequence[Column]) -> DataFrame:
    """At most ``n`` rows per group by ``measure`` (an ordering column such as
    ``F.col('x').desc()``), ties broken by ``tiebreak``.  Spark plans the rank
    filter as a group limit, trimming each group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(measure, *tiebreak)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def period_growth(df: DataFrame, group: Sequence[str], period: str, measure: str,
                  alias: str) -> DataFrame:
    """Signed percent change from the previous row of the same group, in period
    order; gaps are skipped, not filled."""
    w = Window.partitionBy(*group).orderBy(period)
    return df.withColumn(alias, growth_percent(F.col(measure), F.lag(measure).over(w)))


def flag_spikes(df: DataFrame, group: Sequence[str], measure: str, factor: float = 2,
                avg_alias: str = "daily_avg", flag_alias: str = "spike_flag") -> DataFrame:
    """Group average of ``measure`` (rounded to 6 places) and 'Spike' when the
    row is strictly above ``factor`` times the exact average, else 'Normal'.

    The comparison is made without division: measure * count > factor * total.
    """
    w = Window.partitionBy(*group)
    total, count = F.sum(measure).over(w), F.count(F.lit(1)).over(w)
    factor_lit = F.lit(factor).cast("decimal(20,6)") if not isinstance(factor, int) \
        else F.lit(factor)
    return (df.withColumn("_total", total.cast(TOTAL))
              .withColumn("_count", count)
              .withColumn(avg_alias, mean_rounded(F.col("_total"), F.col("_count"), 6, 24))
              .withColumn(flag_alias,
                          F.when(F.col(measure) * F.col("_count") > factor_lit * F.col("_total"),
                                 F.lit("Spike")).otherwise(F.lit("Normal")))
              .drop("_total", "_count"))


def sort_report(df: DataFrame, *keys) -> DataFrame:
    """Final report order (ascending keys put nulls first)."""
    return df.orderBy(*keys)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register (or replace) ``df`` as a temporary view readable by SQL."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)

