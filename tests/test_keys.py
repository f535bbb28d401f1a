import random

from pyspark.sql import functions as F

from starloom.operators.keys import ID_ORDER, assign_sales_id


def test_ids_follow_key_order_across_partitions(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        day = 20200101 + rnd.randint(0, 5)
        rows.append((day, rnd.randint(1, 40), f"P{rnd.randint(1, 9)}", 1, 1,
                     rnd.randint(1, 30), rnd.randint(-2, 5), None, i))
    rows += [rows[0]] * 500   # a large group of identical facts
    df = spark.createDataFrame(rows, "date_id int, customer_id bigint, product_id string, "
                                     "store_id int, supplier_id int, order_id bigint, "
                                     "quantity int, unit_price decimal(10,2), line_tag bigint")
    out = assign_sales_id(df, start=100, num_partitions=7).collect()
    ids = sorted(r.sales_id for r in out)
    assert ids == list(range(101, 101 + len(rows)))
    by_id = sorted(out, key=lambda r: r.sales_id)
    keys = [tuple(getattr(r, c) for c in ID_ORDER if c != "unit_price") for r in by_id]
    assert keys == sorted(keys)


def test_ids_unique_when_written_partitioned(spark, scratch):
    rows = [(20200101 + i % 40, i % 97, f"P{i % 13}", 1, 1, i % 31, 1, None, i) for i in range(4000)]
    df = spark.createDataFrame(rows, "date_id int, customer_id bigint, product_id string, "
                                     "store_id int, supplier_id int, order_id bigint, "
                                     "quantity int, unit_price decimal(10,2), line_tag bigint")
    df.write.parquet(scratch + "/in")
    staged = spark.read.parquet(scratch + "/in").withColumn("sale_year", F.lit(2020))
    assign_sales_id(staged, start=0, num_partitions=8).write.partitionBy("sale_year") \
        .parquet(scratch + "/out")
    ids = [r[0] for r in spark.read.parquet(scratch + "/out").select("sales_id").collect()]
    assert sorted(ids) == list(range(1, 4001))
