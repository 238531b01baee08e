"""Customer metrics on hand-made lines with the answers worked out by hand."""

import datetime as dt

from basketlens.plans import customers, preferences, reports, scores
from basketlens.sources.tables import distinct_lines

from .fixtures import D, frame, line


def by_id(df, col):
    return {r["customer_id"]: r[col] for r in df.collect()}


def test_median_gap_half_even_and_single_order(spark):
    rows = [
        # customer 1: gaps 2 and 3 -> median 2.5 -> 2
        line(1, 1, "A", D(2024, 1, 1)), line(2, 1, "B", D(2024, 1, 3)), line(3, 1, "C", D(2024, 1, 6)),
        # customer 2: gaps 3 and 4 -> 3.5 -> 4
        line(4, 2, "D", D(2024, 1, 1)), line(5, 2, "E", D(2024, 1, 4)), line(6, 2, "F", D(2024, 1, 8)),
        # customer 3: one order with two lines -> null
        line(7, 3, "G", D(2024, 1, 1)), line(8, 3, "G", D(2024, 1, 1)),
        # customer 4: two orders on one day and one later: gaps 0 and 10 -> 5
        line(9, 4, "H", D(2024, 2, 1)), line(10, 4, "I", D(2024, 2, 1)), line(11, 4, "J", D(2024, 2, 11)),
    ]
    lines = frame(spark, rows)
    rounded = by_id(customers.median_days_between_orders(lines), "median_days_bw_transaction")
    raw = by_id(customers.median_days_between_orders_unrounded(lines), "median_days")
    assert rounded == {1: 2.0, 2: 4.0, 3: None, 4: 5.0}
    assert raw == {1: 2.5, 2: 3.5, 3: None, 4: 5.0}


def test_growth_against_previous_active_year(spark):
    rows = [
        line(1, 1, "A", D(1997, 5, 1), sales="100"), line(2, 1, "B", D(2000, 5, 1), sales="150"),
        line(3, 2, "C", D(2001, 1, 1), sales="50"),
    ]
    got = {r["customer_id"]: (r["year"], r["growth_rate"]) for r in customers.customer_sales_growth(frame(spark, rows)).collect()}
    assert got == {1: (2000, 50.0), 2: (2001, None)}


def test_shared_order_number_and_zero_quantity(spark):
    rows = [
        line(1, 1, "SHARED", D(2024, 1, 1), sales="10", quantity=0),
        line(2, 2, "SHARED", D(2024, 1, 1), sales="20", quantity=2),
        line(3, 2, "OTHER", D(2024, 1, 2), sales="30", quantity=3),
    ]
    m = {r["customer_id"]: r for r in customers.customer_basic_metrics(frame(spark, rows), dt.date(2024, 1, 31)).collect()}
    assert m[1]["total_transactions"] == 1 and m[2]["total_transactions"] == 2
    assert m[1]["average_revenue_per_product"] is None
    assert m[2]["average_revenue_per_product"] == 10.0
    assert m[2]["days_last_transaction"] == 29


def test_shopper_type_edges(spark):
    rows = [
        # customer 1: discounted sales exactly twice undiscounted -> promotional
        line(1, 1, "A", D(2024, 1, 1), sales="20", discount="0.10", quantity=1),
        line(2, 1, "B", D(2024, 1, 1), sales="10", discount="0", quantity=5),
        # customer 2: nothing discounted -> regular
        line(3, 2, "C", D(2024, 1, 1), sales="10", discount="0"),
        # customer 3: only a negative discount -> neither side, 0 >= 0 -> promotional
        line(4, 3, "D", D(2024, 1, 1), sales="10", discount="-0.10"),
    ]
    got = by_id(customers.shopper_type(frame(spark, rows)), "shopper_type")
    assert got == {1: "promotional_shopper", 2: "Regular_shopper", 3: "promotional_shopper"}


def test_top_spend_category_label_and_split(spark):
    rows = [
        # best pair Paper/Copy (50) but best category Ink (30 + 30 = 60) of 110 -> 55%
        line(1, 1, "A", D(2024, 1, 1), sales="50", category="Paper", sub_category="Copy"),
        line(2, 1, "A", D(2024, 1, 1), sales="30", category="Ink", sub_category="Black"),
        line(3, 1, "A", D(2024, 1, 1), sales="30", category="Ink", sub_category="Color"),
    ]
    r = preferences.top_spend_category(frame(spark, rows)).collect()[0]
    assert (r["sales_category"], r["sales_sub_category"]) == ("55% Paper", "Copy")


def test_ties_kept_in_base_city(spark):
    rows = [
        line(1, 1, "A", D(2024, 1, 1), city="Bravo", sales="10"),
        line(2, 1, "B", D(2024, 1, 2), city="Alpha", sales="10"),
    ]
    lines = frame(spark, rows)
    assert sorted(r["city"] for r in preferences.base_city(lines).collect()) == ["Alpha", "Bravo"]
    assert [r["city"] for r in preferences.base_city(lines, ties=False).collect()] == ["Alpha"]


def test_ncrr_source_form_and_strict(spark):
    rows = [
        line(1, 1, "A", D(2023, 3, 1), sales="100"), line(2, 1, "B", D(2024, 3, 1), sales="120"),  # new in 2023, back
        line(3, 2, "C", D(2023, 3, 1), sales="50"),  # new in 2023, lost
        line(4, 3, "D", D(2022, 3, 1), sales="10"), line(5, 3, "E", D(2023, 3, 1), sales="40"),
        line(6, 3, "F", D(2024, 3, 1), sales="60"),  # older customer
    ]
    lines = frame(spark, rows)
    n = reports.ncrr(lines, 2023, 2024).collect()[0]
    assert (n["revenue_y0"], n["revenue_y1"], n["revenue_lost"]) == (140.0, 180.0, 0.0)
    s = reports.ncrr_strict(lines, 2023, 2024).collect()[0]
    assert (s["new_customers"], s["revenue_y0"], s["revenue_lost"], s["revenue_y1"]) == (2, 150.0, 50.0, 120.0)
    assert abs(s["ncrr"] - 70 * 100 / 150) < 1e-9


def test_copies_count_once(spark):
    rows = [line(1, 1, "A", D(2024, 1, 1), sales="10"), line(1, 1, "A", D(2024, 1, 1), sales="10")]
    lines = distinct_lines(frame(spark, rows), ["row_id", "customer_id", "order_id", "order_date", "sales"])
    assert scores.customer_revenue(lines).collect()[0]["_revenue"] == 10
