"""Small raw feeds built by the tests.  All ids, names and amounts here are
made up for the tests."""

from __future__ import annotations

import datetime as dt

from starloom import schemas
from starloom.sources.feeds import RawFeeds

T0 = dt.datetime(2015, 12, 31, 1, 0, 0)


def customers(spark, rows):
    """rows: (row_no, customer_id, gender, age, occupation, city, stay, marital[, landed_at])"""
    full = [tuple(r) + ((T0,) if len(r) == 8 else ()) for r in rows]
    return spark.createDataFrame(full, schemas.CUSTOMER_MASTER)


def products(spark, rows):
    """rows: (row_no, product_id, category, price, store_id, store_name, supplier_id,
    supplier_name[, landed_at])"""
    full = [tuple(r) + ((T0,) if len(r) == 8 else ()) for r in rows]
    return spark.createDataFrame(full, schemas.PRODUCT_MASTER)


def feed(spark, rows):
    """rows: (order_id, customer_id, product_id, quantity, sale_date[, landed_at])"""
    full = []
    for r in rows:
        landed = r[5] if len(r) > 5 else dt.datetime(2020, 1, 1, 12, 0, 0)
        full.append((landed,) + tuple(r[:5]))
    return spark.createDataFrame(full, schemas.TXN_FEED)


def simple_feeds(spark, feed_rows, customer_rows=None, product_rows=None) -> RawFeeds:
    customer_rows = customer_rows or [
        (1, "1", "F", "26-35", "7", "A", "2", "0"),
        (2, "2", "M", "18-25", "3", "B", "4+", "1"),
        (3, "3", "F", "36-45", "7", "C", "1", "1"),
    ]
    product_rows = product_rows or [
        (1, "P1", "Snacks", "10.00", "1", "Store 1", "1", "Sup A"),
        (2, "P2", "Toys", "2.50", "1", "Store 1", "2", "Sup B"),
        (3, "P3", "Toys", "1.005", "2", "Store 2", "2", "Sup B"),
        (4, "P4", "Garden", "4.00", "2", "Store 2", "3", "Sup A"),
        (5, "P5", "Garden", "3.00", "1", "Store 1", "1", "Sup A"),
        (6, "P6", "Snacks", "1.00", "1", "Store 1", "1", "Sup A"),
    ]
    return RawFeeds(customers(spark, customer_rows), products(spark, product_rows),
                    feed(spark, feed_rows))
