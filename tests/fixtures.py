"""Small hand-made order lines in the order-line schema (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketlens.sources.tables import ORDER_LINES_SCHEMA

D = dt.date
LOADED = dt.datetime(2024, 1, 1, 12, 0, 0)


def line(row_id, customer_id, order_id, order_date, sales="10", quantity=1, discount="0", profit="1", product_id=1,
         ship_date=None, ship_mode="Standard", category="Paper", sub_category="Copy", product_name="P",
         segment="Consumer", region="Central", country="C1", state="S1", city="X", name="Acme", loaded_at=LOADED):
    return (
        row_id, order_id, order_date, ship_date, ship_mode, customer_id, name, segment, city, state, country, region,
        None, product_id, category, sub_category, product_name, Decimal(sales), quantity, Decimal(discount),
        Decimal(profit), loaded_at,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
