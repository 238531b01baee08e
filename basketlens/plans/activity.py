"""What the customer profile needs of the order lines, in a form that shuffles little.

Counting a customer's orders by region, category and so on would shuffle every order for each
of them. Here all rows of a customer are brought together once, and ``marked`` numbers one row
of each order and choice with 1, so that every later count of orders is a plain sum, which is
reduced before it is shuffled. The profile marks the lines themselves.

For profiles that are kept current, two tables hold sums of the lines: ``orders``, one row per
order, day, place, ship mode, name and segment, and ``baskets``, one row per order and product.

All measures are sums, and ``lines`` counts the lines behind a row. So the tables of new
lines can be added to those of old ones, and a corrected line is taken out by its old values
with a minus sign and added with its new ones: a profile is kept current without reading the
lines again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import round_half_even, trim_blanks
from basketlens.operators.selection import attach_total
from basketlens.plans import customers, preferences, scores
from basketlens.plans.customers import CUSTOMER, order_mark
from basketlens.sources.tables import written

ORDER_KEYS = [CUSTOMER, "order_id", "order_date", "customer_name", "segment", "ship_mode", "region", "country", "state", "city"]
PLACES = [["ship_mode"], ["region"], ["country"], ["state"], ["city"]]
PAIR = ["category", "sub_category"]
BASKET_KEYS = [CUSTOMER, "order_id", "product_id", "product_name", "category", "sub_category"]


def _measures() -> dict[str, dict[str, Column]]:
    discounted, full = F.col("discount") > 0, F.col("discount") == 0
    sums = {"lines": F.lit(1), "sales": F.col("sales"), "profit": F.col("profit"), "quantity": F.col("quantity")}
    return {
        "orders": sums
        | {
            "disc_qty": F.when(discounted, F.col("quantity")).otherwise(0),
            "undisc_qty": F.when(full, F.col("quantity")).otherwise(0),
            "disc_sales": F.when(discounted, F.col("sales")).otherwise(F.lit(0).cast("decimal(18,4)")),
            "undisc_sales": F.when(full, F.col("sales")).otherwise(F.lit(0).cast("decimal(18,4)")),
            "ship_days": F.date_diff("ship_date", "order_date"),
            "shipped": F.when(F.col("ship_date").isNotNull() & F.col("order_date").isNotNull(), 1).otherwise(0),
        },
        "baskets": sums,
    }


def _spread(rows: DataFrame) -> DataFrame:
    """``rows`` with all of a customer in one task, but those of the largest ones (each with a
    thousandth of all rows or more) dealt out by order. ``_deal`` is -1 for the others."""
    counts = rows.groupBy(CUSTOMER).agg(F.count(F.lit(1)).alias("_n"))
    # The total adds up the same counts, and nothing is filtered below them, so ``rows`` are read once for both.
    large = attach_total(counts, counts.agg(F.sum("_n").alias("_all"))).where(F.col("_n") * 1000 >= F.greatest("_all", F.lit(100_000)))
    ids = [row[0] for row in large.select(CUSTOMER).collect() if row[0] is not None]
    dealt = F.col(CUSTOMER).isNull() | F.col(CUSTOMER).isin(ids)
    return rows.withColumn("_deal", F.when(dealt, F.pmod(F.xxhash64("order_id"), F.lit(256))).otherwise(-1)).repartition(CUSTOMER, "_deal")


def _marked(rows: DataFrame, choices: list[list[str]]) -> DataFrame:
    """Add a column for each of the ``choices`` (see ``order_mark``): 1 on one row of each order
    and value, 0 on the others. ``rows`` come from ``_spread``, so nothing is shuffled."""
    order = [CUSTOMER, "_deal", "order_id"]
    for keys in choices:
        inside = Window.partitionBy(*order, *keys).orderBy(*order, *keys)
        rows = rows.withColumn(order_mark(keys), F.when(F.row_number().over(inside) == 1, 1).otherwise(0))
    return rows


def _with_orders(rows: DataFrame) -> DataFrame:
    """Mark one row of each order, and give it the order's last day."""
    order = [CUSTOMER, "_deal", "order_id"]
    first = F.row_number().over(Window.partitionBy(*order).orderBy(*order)) == 1
    day = F.max("order_date").over(Window.partitionBy(*order))
    return rows.withColumn(order_mark([]), F.when(first, 1).otherwise(0)).withColumn("order_day", day)


def _with_products(rows: DataFrame) -> DataFrame:
    """On one row of each order, the number of its different products; null on the others."""
    order = [CUSTOMER, "_deal", "order_id"]
    mark = order_mark(["product_id"])
    known = mark in rows.columns
    rows = rows if known else _marked(rows, [["product_id"]])
    first = F.row_number().over(Window.partitionBy(*order).orderBy(*order)) == 1
    rows = rows.withColumn("order_products", F.when(first, F.sum(mark).over(Window.partitionBy(*order))))
    return rows if known else rows.drop(mark)


def _with_product_facts(rows: DataFrame) -> DataFrame:
    """On one row of each customer that is in one task, the number of its different product names
    and its mean unit profit (see ``scores.customer_profitability``); null on the others. Nearly
    every line is another product, so they would not shrink before a shuffle. ``dealt`` is true
    for the customers that are not in one task."""
    customer = [CUSTOMER, "_deal"]
    whole = F.col("_deal") < 0

    def first(*keys: str) -> Column:
        return F.row_number().over(Window.partitionBy(*customer, *keys).orderBy(*customer, *keys)) == 1

    of_product, of_customer = Window.partitionBy(*customer, "product_id"), Window.partitionBy(*customer)
    rows = rows.withColumn("_first", first("product_id")).withColumn("_p", F.sum("profit").over(of_product))
    rows = rows.withColumn("_q", F.sum("quantity").over(of_product))
    rows = rows.withColumn("_unit", F.when(F.col("_first") & (F.col("_q") != 0), F.col("_p") / F.col("_q")))
    rows = rows.withColumn("_name", F.when(first("product_name"), F.col("product_name"))).withColumn("_one", whole & first())
    facts = {"product_names": F.count("_name"), "unit_profit": F.avg("_unit")}
    rows = rows.withColumns({name: F.when(F.col("_one"), fact.over(of_customer)) for name, fact in facts.items()})
    return rows.withColumn("dealt", ~whole).drop("_first", "_p", "_q", "_unit", "_name", "_one")


def _summed(rows: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Sums by ``keys``; money keeps the type that it has in the lines."""
    found = []
    for name, measure in measures.items():
        money = name.endswith(("sales", "profit"))
        found.append(F.sum(measure).cast("decimal(18,4)" if money else "long").alias(name))
    return rows.groupBy(*keys).agg(*found)


@dataclass
class Activity:
    orders: DataFrame
    baskets: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> Activity:
        """Of distinct order lines."""
        measures = _measures()
        return cls(_summed(lines, ORDER_KEYS, measures["orders"]), _summed(lines, BASKET_KEYS, measures["baskets"]))

    @classmethod
    def marked_lines(cls, raw: DataFrame, job: str, more: Sequence[list[str]] = ()) -> Activity:
        """Of order lines of which some may be copies. They are shuffled and written once; both
        tables are the distinct lines with marks, for the profile's choices and ``more``."""
        choices = [*PLACES, PAIR, *[keys for keys in more if keys not in PLACES]]
        lines = _spread(raw).distinct()
        lines = written(_with_orders(_with_products(_marked(_with_product_facts(lines), choices))).drop("_deal"), job)
        measured = lines.select("*", *[m.alias(name) for name, m in _measures()["orders"].items() if name not in lines.columns])
        return cls(measured, measured)

    def negative(self) -> Activity:
        """What takes these lines out again when both are added up."""

        def signed(rows: DataFrame, keys: list[str]) -> DataFrame:
            return rows.select(*[F.col(f.name) if f.name in keys else (-F.col(f.name)).cast(f.dataType).alias(f.name) for f in rows.schema])

        return Activity(signed(self.orders, ORDER_KEYS), signed(self.baskets, BASKET_KEYS))

    def with_rows_of(self, other: Activity) -> Activity:
        return Activity(self.orders.unionByName(other.orders), self.baskets.unionByName(other.baskets))

    def marked(self, job: str) -> Activity:
        """One row for each key again, with marks, and written. Rows that no line is left behind
        are dropped."""

        def once(rows: DataFrame, keys: list[str]) -> DataFrame:
            measures = {c: F.col(c) for c in rows.columns if c not in keys}
            return _summed(_spread(rows), [*keys, "_deal"], measures).where("lines > 0")

        orders = _with_orders(_marked(once(self.orders, ORDER_KEYS), PLACES)).drop("_deal")
        baskets = _with_products(_marked(_with_product_facts(once(self.baskets, BASKET_KEYS)), [PAIR])).drop("_deal")
        return Activity(written(orders, f"{job}_orders"), written(baskets, f"{job}_baskets"))


def basic_metrics(activity: Activity, as_of: dt.date) -> DataFrame:
    """``customers.customer_basic_metrics`` of the lines behind ``activity``."""
    named = activity.orders.withColumn("_name", trim_blanks("customer_name"))
    keys = customers.counted_keys(named, ["_name", "segment"], F.sum("lines"))
    dealt = activity.baskets.where("dealt").select(CUSTOMER, "product_name").distinct()
    products = activity.baskets.where("product_names IS NOT NULL").select(CUSTOMER, F.col("product_names").alias("_names"))
    products = products.unionByName(dealt.groupBy(CUSTOMER).agg(F.count("product_name").alias("_names")))
    return customers.basic_metrics(customers.customer_totals(activity.orders), keys.join(products, CUSTOMER, "left"), as_of)


def _sums_per_customer(activity: Activity) -> DataFrame:
    """Shopper type and mean shipping time, from one aggregate."""
    names = ["disc_qty", "undisc_qty", "disc_sales", "undisc_sales", "ship_days", "shipped"]
    sums = activity.orders.groupBy(CUSTOMER).agg(*[F.sum(c).alias(c) for c in names])
    hours = F.when(F.col("shipped") > 0, F.col("ship_days") * 24.0 / F.col("shipped"))
    return sums.withColumn("_hours", hours).select(
        CUSTOMER,
        customers.shopper_label("disc_qty", "undisc_qty", "disc_sales", "undisc_sales").alias("shopper_type"),
        round_half_even("_hours", 0).cast("double").alias("avg_shipping_hours"),
    )


def customer_facts(activity: Activity, as_of: dt.date) -> DataFrame:
    """The profile columns that follow from a customer's own lines: all but the scores."""
    orders, baskets = activity.orders, activity.baskets
    parts = [
        customers.median_days_between_orders(orders),
        _sums_per_customer(activity),
        preferences.top_spend_category(baskets),
        preferences.favorite_category(baskets, ties=False),
        preferences.favorite_ship_mode(orders),
        preferences.base_region(orders),
        preferences.base_country(orders, ties=False),
        preferences.base_state(orders, ties=False),
        preferences.base_city(orders, ties=False),
        customers.multi_product_order_pct(baskets),
        customers.customer_sales_growth(orders),
    ]
    profile = basic_metrics(activity, as_of)
    for part in parts:
        profile = profile.join(part, CUSTOMER, "left")
    return profile


def score_inputs(activity: Activity) -> DataFrame:
    """``scores.score_inputs`` of the lines behind ``activity``."""
    return scores.score_inputs(activity.orders, activity.baskets)
