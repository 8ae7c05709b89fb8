"""Eleven hand-made orders whose answers were worked out by hand.

All ids, people and amounts are made up for the test. The snapshot is the canceled
order o06 at 2018-10-17 12:00:00, so the 180-day cutoff is 2018-04-20 12:00:00:
o04 sits exactly on it (active) and o05 one second before it (churned).
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from lapse.sources.schemas import RAW
from lapse.sources.tables import Tables

# order, person, state, status, purchased, item lines (price, freight), payment types,
# review scores
ORDERS = [
    ("o01", "u1", "SP", "delivered", "2018-01-31 23:00:00", [(100, 10), (50, 5)],
     ["credit_card", "voucher"], [5, 3]),
    ("o02", "u1", "SP", "delivered", "2018-02-01 01:00:00", [(20, 2)], ["credit_card"], [2]),
    ("o03", "u1", "RJ", "delivered", "2018-08-10 09:00:00", [(30, 3)], ["boleto"], []),
    ("o04", "u2", "SP", "delivered", "2018-04-20 12:00:00", [(40, 4)], ["credit_card"], [5]),
    ("o05", "u3", "MG", "delivered", "2018-04-20 11:59:59", [(40, 4)], ["boleto"], [1]),
    ("o06", "u4", "MG", "canceled", "2018-10-17 12:00:00", [(999, 1)], ["credit_card"], [1]),
    ("o07", "u5", "RJ", "delivered", "2018-01-15 08:00:00", [(60, 6)],
     ["voucher", "voucher"], [4]),
    ("o08", "u5", "RJ", "delivered", "2018-09-01 08:00:00", [], ["credit_card"], [5]),
    ("o09", "u6", "SP", "delivered", "2018-01-10 10:00:00", [(10, 1)], ["debit_card"], []),
    ("o10", "u6", "SP", "delivered", "2018-01-10 10:00:00", [(10, 1)], ["debit_card"], []),
    ("o11", "u7", "MG", "delivered", "2018-02-05 10:00:00", [], [], []),
]


def _ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def hand_tables(spark) -> Tables:
    customers, orders, items, payments, reviews = [], [], [], [], []
    for oid, person, state, status, when, lines, pays, scores in ORDERS:
        cid = f"c-{oid}"
        customers.append((cid, person, 1000, "city", state))
        orders.append((oid, cid, status, _ts(when), None, None, None, None))
        for n, (price, freight) in enumerate(lines, 1):
            items.append((oid, n, f"p{n}", "s1", None, Decimal(price), Decimal(freight)))
        for n, kind in enumerate(pays, 1):
            payments.append((oid, n, kind, 1, Decimal(10)))
        for n, score in enumerate(scores, 1):
            reviews.append((f"r-{oid}-{n}", oid, score, None, None, None, None))
    frames = {
        "customers": spark.createDataFrame(customers, RAW["customers"]),
        "shop_orders": spark.createDataFrame(orders, RAW["shop_orders"]),
        "order_items": spark.createDataFrame(items, RAW["order_items"]),
        "order_payments": spark.createDataFrame(payments, RAW["order_payments"]),
        "order_reviews": spark.createDataFrame(reviews, RAW["order_reviews"]),
    }
    return Tables.of(spark, **frames)
