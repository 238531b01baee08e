"""Marked order lines: sums of the marks are the distinct counts, on lines made up here."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from basketlens.plans import activity, customers, preferences, profile360, scores, shares
from basketlens.plans.activity import Activity
from basketlens.sources.tables import ORDER_LINES_SCHEMA


def _lines(spark):
    """Orders with lines in several places; customer 1 is large enough to be dealt out."""
    rng, rows = random.Random(7), []
    for i in range(900):
        customer = 1 if i < 400 else rng.randrange(2, 30)
        known = {
            "row_id": i, "customer_id": customer, "order_id": f"A-{rng.randrange(60)}", "order_date": dt.date(2024, 1, rng.randrange(1, 29)),
            "customer_name": "Ann", "segment": rng.choice(["Home", "Office"]), "ship_mode": rng.choice(["Air", None]),
            "region": rng.choice("NS"), "country": rng.choice("XYZ"), "state": rng.choice("abc"), "city": rng.choice("pqrs"),
            "product_id": rng.randrange(9), "product_name": rng.choice(["Pen", "Ink"]), "category": rng.choice("KL"),
            "sub_category": rng.choice("mn"), "sales": Decimal(i), "quantity": 1, "discount": Decimal(0), "profit": Decimal(1),
        }
        rows += [tuple(known.get(f.name) for f in ORDER_LINES_SCHEMA)] * (1 + (i % 9 == 0))
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA).select(*profile360.PROFILE_LINE_COLUMNS).repartition(3)


def test_marks_add_up_to_distinct_orders(spark):
    raw = _lines(spark)
    marked = Activity.marked_lines(raw, "marks", shares.REPORTED_MARKS).orders
    plain = raw.distinct()
    assert marked.count() == plain.count() == 900
    for keys, counted in ((["region"], None), (["ship_mode"], None), (["country"], {"state": "states", "city": "cities"}), (["category", "sub_category"], None)):
        found, expected = (sorted(map(str, preferences.choice_activity(rows, keys, counted).collect())) for rows in (marked, plain))
        assert found == expected
    for measure in (customers.order_counts, customers.multi_product_order_pct, customers.median_gap_days):
        assert sorted(map(str, measure(marked).collect())) == sorted(map(str, measure(plain).collect()))
    found, expected = shares.OrderCounts.of(marked), shares.OrderCounts.of(plain)
    for group in (*shares.REPORTED, []):
        assert sorted(map(str, found.by(group).collect())) == sorted(map(str, expected.by(group).collect()))
    orders = defaultdict(set)
    for r in plain.collect():
        orders[r.product_name].add((r.customer_id, r.order_id))
    counts = shares.distinct_count_by(marked, ["product_name"], shares.ORDER_KEY, "orders")
    assert {r.product_name: r.orders for r in counts.collect()} == {name: len(of) for name, of in orders.items()}


def test_profile_shuffles_no_orders_again(spark):
    """Counting a customer's orders by a choice moves sums only, never the orders themselves."""
    marked = Activity.marked_lines(_lines(spark), "shuffles").orders
    for part in (preferences.base_region(marked), preferences.base_country(marked), customers.order_counts(marked)):
        assert "order_id" not in part._jdf.queryExecution().executedPlan().toString()
    assert marked.where(F.col("first") == 1).count() == marked.select("customer_id", "order_id").distinct().count()


def test_products_of_a_customer_are_counted_before_the_shuffle(spark):
    """Only the lines of the largest customers are grouped by product again."""
    raw = _lines(spark)
    customer = F.when(F.col("row_id") % 50 == 0, F.lit(None)).otherwise(F.col("customer_id"))
    raw = raw.withColumns({"customer_id": customer, "quantity": F.col("row_id").cast("int") % 3 - 1, "product_name": F.nullif("product_name", F.lit("Ink"))})
    marked, plain = Activity.marked_lines(raw, "products"), raw.distinct()
    assert marked.orders.where("product_names IS NOT NULL").count() == marked.orders.where("NOT dealt").select("customer_id").distinct().count() > 0
    found, expected = (sorted(map(str, scores.customer_profitability(rows).collect())) for rows in (marked.orders, plain))
    assert found == expected
    as_of = dt.date(2024, 2, 1)
    found, expected = (sorted(map(str, rows.collect())) for rows in (activity.basic_metrics(marked, as_of), customers.customer_basic_metrics(plain, as_of)))
    assert found == expected


def test_large_customers_are_found_in_one_pass(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    customers_of = [1] * 150 + [None] * 120 + list(range(2, 32))
    rows = spark.sparkContext.parallelize([(c, f"O{i}") for i, c in enumerate(customers_of)], 3).map(seen)
    dealt = activity._spread(spark.createDataFrame(rows, "customer_id long, order_id string"))
    assert read.value == 300
    found = {r["customer_id"]: r["own"] for r in dealt.groupBy("customer_id").agg(F.min("_deal").alias("own")).collect()}
    assert found[None] >= 0 and found[1] >= 0 and {found[c] for c in range(2, 32)} == {-1}
