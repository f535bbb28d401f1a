"""Fact loads: classify a batch of feed lines and commit it atomically.

``commit_batch`` is the single code path behind batch loads, incremental
loads and every streaming micro-batch:

1. skip the batch if the commit log already holds it (replays change nothing);
2. read the customer dimension and the product lookup afresh, so customers
   added since the last batch are found;
3. add the lines still waiting for a customer (late-customer retries), then
   classify every line once and write the result with its outcome (fact, reject,
   pending) into the load's own ``staged_lines`` folder: that frozen copy feeds the
   facts, the reject and pending tables and the batch statistics, and cuts the
   lineage so nothing changes if a task is recomputed;
4. under ``on_error='fail'`` raise before the commit when a line carries bad
   data (bad_number, unknown_date, out_of_range), so nothing becomes visible;
5. number the facts and write them, partitioned by sale year, into the load's fact folder;
6. add an entry to the commit log; it is what makes the load visible.

Loads may overlap.  If another one commits first, the facts continue after its
``sales_id``; no data is written again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import quarter_label
from starloom.operators.enrich import DATA_ERRORS, FACT_FIELDS, classify_lines, facts_of, tag_lines
from starloom.operators.keys import assign_sales_id
from starloom.plans.commit_log import CommitConflict, Snapshot
from starloom.plans.customer_slices import customers_near
from starloom.plans.storage import (
    LINES, StoredWarehouse, folder_bytes, move_folder, new_attempt, subfolders,
)
from starloom.schemas import FEED_FIELDS


# Feed fields that a fact holds as parsed values only, or not at all.
PARSED_TEXTS = [name for name in FEED_FIELDS if name != "product_id"]

# In-memory size of shuffled facts relative to their compressed Parquet size.
_EXPANSION = 8


def range_partitions(spark, parquet_bytes: int) -> int:
    """Number of ranges for sorting data of that size: about one advisory
    shuffle partition each, at least one."""
    advisory = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    target = _bytes(advisory)
    return max(1, -(-parquet_bytes * _EXPANSION // target))


def _bytes(text: str) -> int:
    text = str(text).strip().lower().rstrip("b")
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


class DataLoadError(ValueError):
    """Raised by a strict load when a line carries bad data."""


@dataclass(frozen=True)
class BatchResult:
    batch_id: int
    skipped: bool
    lines_read: int = 0
    facts_loaded: int = 0
    lines_rejected: int = 0
    lines_pending: int = 0


@dataclass
class StagedLoad:
    """The folders of a load that isn't committed yet."""

    wh: StoredWarehouse
    part: str = field(default_factory=new_attempt)
    after_id: int = 0

    @property
    def staged_folder(self) -> str:
        return f"staged_lines/part={self.part}"

    @property
    def lines_folder(self) -> str:
        return f"lines/part={self.part}"

    @property
    def facts_folder(self) -> str:
        return f"sales_fact/part={self.part}/after_id={self.after_id}"

    @property
    def sums_folder(self) -> str:
        return f"store_sums/part={self.part}"

    def stage_lines(self, lines: DataFrame, customers: DataFrame, lookup: DataFrame, max_retries: int = 0,
                    narrow_lookups: bool = False) -> DataFrame:
        """Classify every line once, write the result and read it back.

        The outcome is a column here: a folder for each would have every task sort its lines.
        A line that becomes a fact at its first try leaves the texts behind that its values were
        parsed from; nothing reads them any more, and they are most of what would be written.
        """
        classified = classify_lines(lines, customers, lookup, self.wh.calendar, narrow_lookups=narrow_lookups,
                                    carry=["retries", "is_new", "loaded_by", "first_reason"])
        held = (F.col("reason") == F.lit("unknown_customer")) & (F.col("retries") < max_retries)
        outcome = (F.when(F.col("reason").isNull(), F.lit("fact"))
                   .when(held, F.lit("pending")).otherwise(F.lit("reject")))
        done = F.col("reason").isNull() & F.col("first_reason").isNull()
        path = self.wh.path(self.staged_folder)
        classified.withColumn("outcome", outcome) \
            .withColumns({name: F.when(~done, F.col(name)) for name in PARSED_TEXTS}) \
            .write.mode("errorifexists").parquet(path)
        return self.wh.spark.read.schema(LINES).parquet(path)

    def write_lines(self, staged: DataFrame, outcome: str) -> None:
        """Write the staged lines that become rejects or go on waiting."""
        staged.where(F.col("outcome") == outcome).drop("outcome").write.mode("errorifexists") \
            .parquet(self.wh.path(self.lines_folder, f"outcome={outcome}"))

    def write_facts(self, facts: DataFrame, staged_bytes: int) -> None:
        """Number the facts from 1 and write them, partitioned by sale year."""
        numbered = assign_sales_id(facts, num_partitions=range_partitions(self.wh.spark, staged_bytes))
        numbered.withColumnRenamed("sales_id", "place").write.mode("errorifexists") \
            .partitionBy("sale_year").parquet(self.wh.path(self.facts_folder))

    def write_sums(self, facts: DataFrame) -> None:
        """Write what the facts add to the store quarterly view."""
        quarter = quarter_label(F.floor(F.col("date_id") / 100) % 100)
        facts.groupBy("store_id", quarter.alias("quarter"), "loaded_by") \
            .agg(F.sum("total_sales_amount").cast("decimal(20,2)").alias("total_sales")) \
            .coalesce(1).write.mode("errorifexists").parquet(self.wh.path(self.sums_folder))

    def facts_and_counts(self, staged: DataFrame):
        """Write the facts, rejects and waiting lines among the staged lines, and count all of them meanwhile."""
        is_fact = F.col("outcome") == "fact"
        summary = staged.agg(
            F.count_if(F.col("is_new")).cast("bigint").alias("lines_read"),
            F.count_if(is_fact).cast("bigint").alias("facts_loaded"),
            F.count_if(F.col("outcome") == "reject").cast("bigint").alias("lines_rejected"),
            F.count_if(F.col("outcome") == "pending").cast("bigint").alias("lines_pending"),
            F.coalesce(F.sum(F.when(is_fact, F.col("quantity_value"))), F.lit(0)).cast("bigint").alias("total_quantity"),
            F.coalesce(F.sum(F.when(is_fact, F.col("total_sales_amount"))), F.lit(0)).cast("decimal(20,2)").alias("total_amount"))
        facts = facts_of(staged.where(is_fact), keep_tag=True, carry=("loaded_by",))
        # All read only the frozen staged lines, so they run as concurrent jobs;
        # any that fails raises here, before the commit.
        with ThreadPoolExecutor(max_workers=3) as pool:
            summed = pool.submit(self.write_sums, facts)
            written = pool.submit(self.write_facts, facts,
                                  folder_bytes(self.wh.spark, self.wh.path(self.staged_folder)))
            stats = pool.submit(summary.first).result().asDict()
            for outcome, lines in (("reject", "lines_rejected"), ("pending", "lines_pending")):
                if stats[lines]:
                    self.write_lines(staged, outcome)
            written.result()
            summed.result()
            return stats

    def entry(self, state: Snapshot, stats: dict, source: str, number: int, batch_day: dt.date | None = None) -> dict:
        """The log entry that makes the load's rows visible after those of ``state``."""
        if self.after_id != state.last_sales_id:
            old = self.facts_folder
            self.after_id = state.last_sales_id
            move_folder(self.wh.spark, self.wh.path(old), self.wh.path(self.facts_folder))
        facts = int(stats["facts_loaded"])
        add = {"sales_fact": [f"{self.facts_folder}/{year}" for year in subfolders(self.wh.spark, self.wh.path(self.facts_folder))]}
        if facts:
            add["store_sums"] = [self.sums_folder]
        if stats["lines_rejected"]:
            add["rejects"] = [f"{self.lines_folder}/outcome=reject"]
        if stats["lines_pending"]:
            add["pending"] = [f"{self.lines_folder}/outcome=pending"]
        return {"add": add, "row": stats | {
            "total_amount": str(stats["total_amount"]), "first_sales_id": self.after_id + 1 if facts else None,
            "last_sales_id": self.after_id + facts, "batch_day": batch_day and batch_day.isoformat(),
            "committed_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(),
            "source": source, "source_batch": number, "part": self.part}}


def new_lines(lines: DataFrame, part: str) -> DataFrame:
    """Lines of a feed as a load takes them in."""
    tags = ["line_tag"] if "line_tag" in lines.columns else []
    return tag_lines(lines.select(*FEED_FIELDS, *tags)).select(
        "*", F.lit(0).alias("retries"), F.lit(True).alias("is_new"), F.lit(part).alias("loaded_by"),
        F.lit(None).cast("string").alias("first_reason"))


def stop_at_bad_data(staged: DataFrame, source: str, number: int) -> None:
    bad = staged.where(F.col("reason").isin(DATA_ERRORS)).select("reason").limit(1).collect()
    if bad:
        raise DataLoadError(f"batch {number} of {source}: a line would be rejected as {bad[0][0]}")


def commit_batch(wh: StoredWarehouse, lines: DataFrame, batch_id: int,
                 on_error: str = "quarantine", max_retries: int = 0,
                 batch_day: dt.date | None = None,
                 customer_dim: DataFrame | None = None,
                 before_log: Callable[[int], None] | None = None,
                 narrow_lookups: bool = False, source: str = "batch",
                 product_lookup: DataFrame | None = None, replace: bool = False) -> BatchResult:
    """Load one batch of feed lines as facts, rejects and waiting lines.

    ``source`` names the load that the batch belongs to, and ``batch_id`` is its
    number there: only the same batch of the same load counts as loaded before.  Any number
    of loads may run at the same time.

    ``max_retries`` > 0 holds lines of unknown customers for that many later
    batches before they are rejected as unknown_customer.  ``customer_dim`` and
    ``product_lookup`` override the stored ones (used when what is known to a batch
    depends on its day).  ``before_log`` is called after the data writes and
    before the commit, the one point where a failure leaves an invisible,
    re-runnable attempt behind.  ``narrow_lookups`` first cuts the customer
    dimension and the lookup down to the keys of the batch, and reads only the
    slices of the customer dimension that they fall into (worth it when a
    small micro-batch meets large dimensions).  With ``replace``, the facts and rejects of all
    earlier batches of ``source`` go as these come.
    """
    state = wh.log.read()
    if state.has_loaded(source, batch_id):
        return BatchResult(batch_id, skipped=True)
    load = StagedLoad(wh, after_id=state.last_sales_id)
    taken = state.folders.get("pending", []) if max_retries > 0 else []
    fresh = new_lines(lines, load.part)
    if taken:
        fresh = fresh.unionByName(wh.stored_rows("pending", LINES, state).select(
            *FEED_FIELDS, "line_tag", (F.col("retries") + 1).alias("retries"), F.lit(False).alias("is_new"),
            "loaded_by", "first_reason"))
    customers = customer_dim
    if customers is None:
        customers = customers_near(wh, fresh) if narrow_lookups else wh.dimension("customer_dim")
    staged = load.stage_lines(fresh, customers,
                              wh.product_lookup() if product_lookup is None else product_lookup, max_retries, narrow_lookups)
    if on_error == "fail":
        stop_at_bad_data(staged, source, batch_id)
    stats = load.facts_and_counts(staged)
    if before_log is not None:
        before_log(batch_id)

    def entry(now: Snapshot) -> dict | None:
        if now.has_loaded(source, batch_id):
            return None
        if not set(taken) <= set(now.folders.get("pending", [])):
            raise CommitConflict("another load has taken up the waiting lines")
        old = [row["part"] for row in now.rows if row["source"] == source] if replace else []
        return load.entry(now, stats, source, batch_id, batch_day) | {"drop": taken, "withdraw": old}

    try:
        committed = wh.log.commit(entry)
    except CommitConflict:
        return commit_batch(wh, lines, batch_id, on_error, max_retries, batch_day, customer_dim, before_log,
                            narrow_lookups, source, product_lookup, replace)
    if committed is None:
        return BatchResult(batch_id, skipped=True)
    return BatchResult(batch_id, False, *[int(stats[k]) for k in ("lines_read", "facts_loaded", "lines_rejected", "lines_pending")])


def append_facts(wh: StoredWarehouse, facts: DataFrame, batch_id: int,
                 before_log: Callable[[int], None] | None = None,
                 source: str = "append") -> BatchResult:
    """Append already-built facts (the nine fact columns and ``sale_year``)
    as one all-or-nothing batch, numbering them after the highest committed
    ``sales_id``.  A batch of the same ``source`` already in the log is skipped."""
    state = wh.log.read()
    if state.has_loaded(source, batch_id):
        return BatchResult(batch_id, skipped=True)
    load = StagedLoad(wh, after_id=state.last_sales_id)
    staged_path = wh.path(f"fact_staging/part={load.part}")
    facts.withColumn("loaded_by", F.lit(load.part)).write.mode("errorifexists").parquet(staged_path)
    staged = wh.spark.read.parquet(staged_path)
    load.write_facts(staged.select(*FACT_FIELDS, "sale_year", "loaded_by"), folder_bytes(wh.spark, staged_path))
    load.write_sums(staged)
    stats = staged.agg(
        F.count(F.lit(1)).alias("lines_read"), F.count(F.lit(1)).alias("facts_loaded"),
        F.lit(0).alias("lines_rejected"), F.lit(0).alias("lines_pending"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum("total_sales_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount")).first().asDict()
    if before_log is not None:
        before_log(batch_id)
    done = wh.log.commit(lambda now: None if now.has_loaded(source, batch_id) else load.entry(now, stats, source, batch_id))
    return BatchResult(batch_id, done is None, *([stats["facts_loaded"]] * 2 if done else []))


def load_summary(wh: StoredWarehouse) -> DataFrame:
    """Lines read, facts loaded, lines rejected and lines still pending over
    all committed loads that weren't replaced, with the loaded quantity and amount."""
    return wh.load_log().where("not replaced").agg(
        F.coalesce(F.sum("lines_read"), F.lit(0)).cast("bigint").alias("lines_read"),
        F.coalesce(F.sum("facts_loaded"), F.lit(0)).cast("bigint").alias("facts_loaded"),
        F.coalesce(F.sum("lines_rejected"), F.lit(0)).cast("bigint").alias("lines_rejected"),
        F.lit(wh.pending().count()).cast("bigint").alias("lines_pending"),
        F.coalesce(F.sum("total_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"))
