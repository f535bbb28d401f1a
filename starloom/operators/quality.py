"""Data quality: master validation and warehouse constraint checks.

Parquet tables enforce no keys, so the schema's rules are checked by queries:
each rule becomes one aggregate or anti join, and every rule reports a count,
zero included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import utc_day
from starloom.functions.parsing import parse_decimal_text, parse_int_text
from starloom.operators.dimensions import parsed_customer_master
from starloom.schemas import LENGTH_LIMITS

FACT_KEYS = [("date_id", "time_dim"), ("customer_id", "customer_dim"),
             ("product_id", "product_dim"), ("store_id", "store_dim"),
             ("supplier_id", "supplier_dim")]
PRIMARY_KEYS = [("customer_dim", "customer_id"), ("product_dim", "product_id"),
                ("store_dim", "store_id"), ("supplier_dim", "supplier_id"),
                ("time_dim", "date_id"), ("sales_fact", "sales_id")]


def master_rejects(customer_master: DataFrame, product_master: DataFrame) -> DataFrame:
    """Every master row with an unparseable field and the first failing check.

    Customer rows: bad_customer_id, bad_stay_years, bad_marital_status.
    Product rows: bad_product_id (null), bad_price, bad_store_id,
    bad_supplier_id.  Nothing is truncated or coerced.
    """
    c = parsed_customer_master(customer_master)
    customer_reason = (F.when(F.col("customer_id").isNull(), F.lit("bad_customer_id"))
                       .when(F.col("stay_in_current_city_years").isNull(), F.lit("bad_stay_years"))
                       .when(F.col("marital_status").isNull(), F.lit("bad_marital_status")))
    customers = c.select(F.lit("customer_master").alias("source"), "row_no",
                         customer_reason.alias("reason"))
    product_reason = (F.when(F.col("product_id").isNull(), F.lit("bad_product_id"))
                      .when(parse_decimal_text("price").isNull(), F.lit("bad_price"))
                      .when(parse_int_text("store_id").isNull(), F.lit("bad_store_id"))
                      .when(parse_int_text("supplier_id").isNull(), F.lit("bad_supplier_id")))
    products = product_master.select(F.lit("product_master").alias("source"), "row_no",
                                     product_reason.alias("reason"))
    return customers.unionByName(products).where(F.col("reason").isNotNull())


def _rules_row(df: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    """Several counting rules over one table in a single aggregation, one
    output row per rule."""
    counts = df.agg(*[F.count_if(cond).cast("bigint").alias(f"r{i}")
                      for i, cond in enumerate(rules.values())])
    pairs = ", ".join(f"'{name}', r{i}" for i, name in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)")


def _key_violations(df: DataFrame, rule: str, key: str) -> DataFrame:
    """Rows whose key is null or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = per_key.where(F.col(key).isNull() | (F.col("_n") > 1))
    return bad.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")) \
              .select(F.lit(rule).alias("rule"), "violations")


def _orphans(facts: DataFrame, dim: DataFrame, col: str) -> DataFrame:
    """Fact rows whose non-null key is absent from the dimension.  Fact keys
    are counted first, so the anti join sees one row per distinct key."""
    per_key = facts.where(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias("_n"))
    missing = per_key.join(dim.select(col).where(F.col(col).isNotNull()), col, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")) \
                  .select(F.lit(f"fk:sales_fact.{col}").alias("rule"), "violations")


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule with its violation count.

    ``tables`` maps the six table names to DataFrames.  Rules:
    ``pk:T`` for each table, ``unique:time_dim.full_date``,
    ``not_null:sales_fact.C`` and ``fk:sales_fact.C`` for the five fact keys,
    and ``length:T.C`` for every declared string length.  Rules over the same
    table and of the same kind share one aggregation.
    """
    checks: list[DataFrame] = [_key_violations(tables[t], f"pk:{t}", k)
                               for t, k in PRIMARY_KEYS]
    checks.append(_key_violations(tables["time_dim"], "unique:time_dim.full_date", "full_date"))
    facts = tables["sales_fact"]
    checks.append(_rules_row(facts, {f"not_null:sales_fact.{c}": F.col(c).isNull()
                                     for c, _ in FACT_KEYS}))
    checks += [_orphans(facts, tables[dim], col) for col, dim in FACT_KEYS]
    by_table: dict[str, dict[str, F.Column]] = {}
    for table, col, limit in LENGTH_LIMITS:
        by_table.setdefault(table, {})[f"length:{table}.{col}"] = \
            F.char_length(F.col(col)) > limit
    checks += [_rules_row(tables[t], rules) for t, rules in by_table.items()]
    return reduce(DataFrame.unionByName, checks)


def constraint_rules() -> list[str]:
    """Names of all rules, in report order."""
    rules = [f"pk:{t}" for t, _ in PRIMARY_KEYS] + ["unique:time_dim.full_date"]
    rules += [f"not_null:sales_fact.{c}" for c, _ in FACT_KEYS]
    rules += [f"fk:sales_fact.{c}" for c, _ in FACT_KEYS]
    rules += [f"length:{t}.{c}" for t, c, _ in LENGTH_LIMITS]
    return rules




def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected feed lines per landing month (UTC, ``yyyy-MM``) and reason,
    to watch the quality of the feed over time."""
    return (rejects.groupBy(F.date_format(utc_day("landed_at"), "yyyy-MM").alias("landing_month"),
                            "reason")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
            .orderBy("landing_month", "reason"))


def sale_partitions(feed: DataFrame, lines_per_task: int = 500_000) -> int:
    """Over how many tasks to deal the sales of a feed, so that none gets more as the feed grows."""
    return max(feed.sparkSession.sparkContext.defaultParallelism, -(-feed.count() // lines_per_task))


def repeated_sales(classified: DataFrame, partitions: int | None = None) -> DataFrame:
    """Sales that two or more feed lines report, from classified lines.

    Lines are the same sale if order, customer, product, day and quantity agree once
    parsed.  ``surplus_amount`` is what all but one of them add to the revenue; nothing
    is removed, as a repeat may be a real second line of the order.

    A task holds each of its sales in memory until it has seen all lines.  ``partitions`` deals
    them out over that many tasks; see ``sale_partitions``.
    """
    sale = {"order_id_value": "order_id", "customer_id_value": "customer_id", "product_id": "product_id",
            "date_id": "date_id", "quantity_value": "quantity"}
    sales = classified.where(F.col("reason").isNull()).select(*sale, "landed_at", "total_sales_amount")
    if partitions:
        sales = sales.repartition(partitions, *sale)
    return (sales.groupBy(*[F.col(value).alias(f"sale_{name}") for value, name in sale.items()])
            .agg(F.count(F.lit(1)).alias("times_loaded"), F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"), F.max("total_sales_amount").alias("amount"))
            .where("times_loaded > 1")
            .select(*[F.col(f"sale_{name}").alias(name) for name in sale.values()],
                    "times_loaded", "first_landed_at", "last_landed_at",
                    (F.col("amount").cast("decimal(10,2)") * (F.col("times_loaded") - 1).cast("decimal(10,0)"))
                    .cast("decimal(20,2)").alias("surplus_amount")))


__all__ = ["master_rejects", "check_constraints", "constraint_rules", "reject_summary", "repeated_sales", "sale_partitions"]
