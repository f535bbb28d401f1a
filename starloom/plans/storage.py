"""A stored warehouse: Parquet tables under one root folder.

Layout::

    <root>/customer_dim  product_dim  store_dim  supplier_dim  time_dim
    <root>/customer_slices/of=<n>/slice=<k>/    (large customer loads; see ``customer_slices``)
    <root>/product_lookup/load=<id>/            (rebuilt by every master load)
    <root>/master_rejects/load=<id>/            (quarantined master rows)
    <root>/master_log/load=<id>/                (one row per committed master load)
    <root>/sales_fact/part=<p>/after_id=<n>/sale_year=<y>/
    <root>/staged_lines/part=<p>/
    <root>/lines/part=<p>/outcome=reject|pending/
    <root>/store_sums/part=<p>/                 (each load's sales per store and quarter)
    <root>/commits/                             (what readers see; see ``commit_log``)

``staged_lines`` holds every classified line of a batch once, facts without their raw texts.  The ``reject`` and ``pending`` folders
of ``lines`` are the reject table and the lines waiting for a customer.
A load writes into folders of its own, and only its entry in the commit log makes them
visible, all at once.  The leftovers of a failed load are never read, a rerun writes new
ones, and a batch already in the log is skipped.

Facts are stored with their ``place`` in the batch.  ``sales_id`` is that place after the
highest id committed before, which the folder's name tells: when another load commits
first, only that name changes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas
from starloom.functions.calendar import Calendar
from starloom.plans.commit_log import CommitLog, Snapshot, hadoop_path
from starloom.plans.warehouse import Warehouse

DIMENSION_TABLES = ["customer_dim", "product_dim", "store_dim", "supplier_dim", "time_dim"]
BATCH_TABLES = ["sales_fact", "staged_lines", "lines", "store_sums", "commits"]

LOAD_LOG = T.StructType([
    T.StructField("lines_read", T.LongType()),
    T.StructField("facts_loaded", T.LongType()),
    T.StructField("lines_rejected", T.LongType()),
    T.StructField("lines_pending", T.LongType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_amount", T.DecimalType(20, 2)),
    T.StructField("first_sales_id", T.LongType()),
    T.StructField("last_sales_id", T.LongType()),
    T.StructField("batch_day", T.DateType()),
    T.StructField("committed_at", T.TimestampType()),
    # Which load a batch belongs to, and its number there.
    T.StructField("source", T.StringType()),
    T.StructField("source_batch", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    # The folder that the load wrote, which also marks its rows.
    T.StructField("part", T.StringType()),
    # A replaced load counts no more.
    T.StructField("replaced", T.BooleanType()),
])
# Classified lines of a batch attempt.
LINES = T.StructType(schemas.TXN_FEED.fields + [
    T.StructField("line_tag", T.LongType()),
    T.StructField("retries", T.IntegerType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("customer_id_value", T.LongType()),
    T.StructField("store_id_value", T.IntegerType()),
    T.StructField("supplier_id_value", T.IntegerType()),
    T.StructField("order_id_value", T.LongType()),
    T.StructField("quantity_value", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(26, 2)),
    T.StructField("total_sales_amount", T.DecimalType(26, 2)),
    T.StructField("sale_year", T.IntegerType()),
    # Why a line that is tried again was rejected at first.
    T.StructField("first_reason", T.StringType()),
    T.StructField("loaded_by", T.StringType()),
    T.StructField("outcome", T.StringType()),
])
# Facts as stored: the load that brought each, and its place there instead of its id.
STORED_FACTS = T.StructType([
    *[f for f in schemas.SALES_FACT.fields if f.name != "sales_id"],
    T.StructField("place", T.LongType()), T.StructField("loaded_by", T.StringType()),
    T.StructField("after_id", T.LongType()), T.StructField("sale_year", T.IntegerType())])
# Sums that each load brings to the store quarterly view.
STORE_SUMS = T.StructType([
    T.StructField("store_id", T.IntegerType()), T.StructField("quarter", T.StringType()),
    T.StructField("loaded_by", T.StringType()), T.StructField("total_sales", T.DecimalType(20, 2))])
MASTER_LOG = T.StructType([
    T.StructField("load", T.StringType()),
    T.StructField("customer_rows", T.LongType()),
    T.StructField("product_rows", T.LongType()),
    T.StructField("rejected_rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (0 when it does not exist)."""
    p, fs = hadoop_path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the partition folders in a written table."""
    p, fs = hadoop_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory() and "=" in f.getPath().getName())


def move_folder(spark: SparkSession, path: str, to: str) -> None:
    """Rename a folder that this process has written and nobody reads yet."""
    p, fs = hadoop_path(spark, path)
    if not fs.rename(p, hadoop_path(spark, to)[0]):
        raise OSError(f"cannot rename {path} to {to}")


def make_dirs(spark: SparkSession, path: str) -> None:
    p, fs = hadoop_path(spark, path)
    fs.mkdirs(p)


@dataclass(frozen=True)
class StoredWarehouse:
    """A warehouse root folder and the session that reads and writes it."""

    spark: SparkSession
    root: str
    calendar: Calendar = Calendar()

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def home(self) -> str:
        """The folder under which the warehouse was first created."""
        return self.root.rstrip("/").split("/rebuilt/")[0]

    # -- plain tables -------------------------------------------------------

    def read_table(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def dimension(self, name: str) -> DataFrame:
        if name == "customer_dim" and path_exists(self.spark, self.path("customer_slices")):
            return self.customers(subfolders(self.spark, self.path("customer_slices")))
        schema, _ = schemas.DIMENSIONS[name]
        return self.read_table(name, schema)

    def customers(self, sliced: list[str]) -> DataFrame:
        """The customers stored as plain files, and those in the given folders of ``customer_slices``."""
        rows = self.read_table("customer_dim", schemas.CUSTOMER_DIM)
        if not sliced:
            return rows
        more = self.spark.read.schema(schemas.CUSTOMER_DIM).option("basePath", self.path("customer_slices")) \
            .parquet(*[self.path("customer_slices", folder) for folder in sliced])
        return rows.unionByName(more.select(*rows.columns))

    def master_rejects(self) -> DataFrame:
        """Master rows that the latest committed master load has quarantined."""
        rows = self.spark.read.schema(T.StructType(
            schemas.MASTER_REJECTS.fields + [T.StructField("load", T.StringType())])
        ).parquet(self.path("master_rejects"))
        return self._of_latest_load(rows)

    def master_log(self) -> DataFrame:
        """One row per committed master load."""
        return self.spark.read.schema(MASTER_LOG).parquet(self.path("master_log"))

    def product_lookup(self) -> DataFrame:
        """The lookup written by the latest committed master load."""
        rows = self.spark.read.schema(T.StructType(
            schemas.PRODUCT_LOOKUP.fields + [T.StructField("load", T.StringType())])
        ).parquet(self.path("product_lookup"))
        return self._of_latest_load(rows).drop("load")

    def _of_latest_load(self, rows: DataFrame) -> DataFrame:
        # A single row: the id of the latest master load.
        latest = self.master_log().agg(F.max("load").alias("load"))
        return rows.join(F.broadcast(latest), "load", "left_semi")

    # -- batch tables -------------------------------------------------------

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, self.path("commits"))

    def stored_rows(self, table: str, schema: T.StructType, state: Snapshot | None = None) -> DataFrame:
        """The rows that readers see of a table, as stored."""
        state = state or self.log.read()
        folders = state.folders.get(table, [])
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = self.path(folders[0].split("/")[0])
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*[self.path(f) for f in folders])
        return rows.where(~F.col("loaded_by").isin(state.withdrawn)) if state.withdrawn else rows

    def load_log(self) -> DataFrame:
        """One row per committed load."""
        state = self.log.read()
        gone = set(state.withdrawn)
        rows = [tuple(_from_json(f, row.get(f.name)) for f in LOAD_LOG.fields[:-1]) + (row["part"] in gone,)
                for row in state.rows]
        return self.spark.createDataFrame(rows, LOAD_LOG)

    def sales_fact(self, state: Snapshot | None = None) -> DataFrame:
        """Committed facts with ``sales_id``, ``sale_year`` and the load that brought them."""
        rows = self.stored_rows("sales_fact", STORED_FACTS, state)
        return rows.select((F.col("after_id") + F.col("place")).alias("sales_id"),
                           *[c for c in rows.columns if c not in ("after_id", "place")])

    def store_sums(self) -> DataFrame:
        """Sales per store and calendar quarter, from the sums that each load has stored."""
        return self.stored_rows("store_sums", STORE_SUMS).groupBy("store_id", "quarter") \
            .agg(F.sum("total_sales").cast("decimal(20,2)").alias("total_sales"))

    def rejects(self) -> DataFrame:
        """Committed rejected lines: the six feed fields and the reason."""
        return self.stored_rows("rejects", LINES).select(*schemas.FEED_FIELDS, "reason", "loaded_by")

    def pending(self) -> DataFrame:
        """Lines that still wait for their customer."""
        return self.stored_rows("pending", LINES).select(*schemas.FEED_FIELDS, "retries", "line_tag", "loaded_by")

    def last_batch(self) -> tuple[int, int]:
        """(number of the last committed load or -1, highest committed sales_id or 0)."""
        state = self.log.read()
        return max([row["batch_id"] for row in state.rows], default=-1), state.last_sales_id

    def warehouse(self) -> Warehouse:
        """The stored tables as a ``Warehouse`` handle for the reports."""
        return Warehouse(
            customer_dim=self.dimension("customer_dim"),
            product_dim=self.dimension("product_dim"),
            store_dim=self.dimension("store_dim"),
            supplier_dim=self.dimension("supplier_dim"),
            time_dim=self.dimension("time_dim"),
            sales_fact=self.sales_fact().drop("loaded_by"),
            product_lookup=self.product_lookup(),
            rejects=self.rejects().drop("loaded_by"),
            calendar=self.calendar,
        )


def _from_json(field: T.StructField, value):
    """A value of the commit log as the load log's column wants it."""
    if value is None:
        return None
    if isinstance(field.dataType, T.DecimalType):
        return Decimal(value)
    if isinstance(field.dataType, T.DateType):
        return dt.date.fromisoformat(value)
    return dt.datetime.fromisoformat(value) if isinstance(field.dataType, T.TimestampType) else value


def new_attempt() -> str:
    return uuid.uuid4().hex[:12]


def new_load_id() -> str:
    """Sortable id of a master load: UTC time, then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:6]


def create_warehouse(spark: SparkSession, root: str,
                     calendar: Calendar = Calendar()) -> StoredWarehouse:
    """Create the warehouse tables under ``root`` if they are missing, and open them.

    Existing tables are kept as they are, so running it again is harmless and
    a stopped load resumes where it was.  A warehouse that was rebuilt is opened where it
    lies now; see ``upkeep.rebuild_warehouse``.
    """
    wh = StoredWarehouse(spark, root, calendar)
    for name in DIMENSION_TABLES:
        if not path_exists(spark, wh.path(name)):
            schema = schemas.DIMENSIONS[name][0]
            spark.createDataFrame([], schema).write.mode("ignore").parquet(wh.path(name))
    for name in BATCH_TABLES + ["master_rejects", "master_log", "product_lookup"]:
        make_dirs(spark, wh.path(name))
    while moved_to := wh.log.read().moved_to:
        wh = StoredWarehouse(spark, moved_to, calendar)
    return wh


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str, path: str) -> int:
    """Append the rows of ``rows`` whose ``key`` is not in ``target`` yet.

    Existing rows never change, so delivering the same data again adds
    nothing.  Returns the number of rows appended (counted while writing).
    """
    new_rows = rows.join(target.select(key), key, "left_anti")
    seen = Observation("inserted")
    new_rows.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(path)
    return int(seen.get.get("n", 0))
