"""Per-customer preferences: top spending category, favourite category and ship mode,
home region, country, state and city.

Each first aggregates to one row per (customer, choice) -- bounded per customer by the
number of categories, modes or places -- then keeps the best rows with
``operators.selection.argmax_cascade``. Distinct order counts are computed by grouping
on (customer, choice, order) first, which also carries the unit and sales sums, so one
shuffle keyed by the order feeds the whole cascade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import exact_round_percent
from basketlens.operators.selection import argmax_cascade
from basketlens.plans.customers import CUSTOMER, order_mark


def choice_activity(lines: DataFrame, keys: list[str], counted: dict[str, str] | None = None) -> DataFrame:
    """Per (customer, keys): distinct orders, units and sales (exact decimal sum), and for each
    ``{column: out}`` of ``counted`` the number of distinct non-null values.

    Everything that is counted is a grouping set of one aggregate, so the lines are read once
    and reduced before they are shuffled. In marked lines (see ``order_mark``) orders are summed.
    """
    counted = counted or {}
    sums = [F.sum("quantity").alias("_u"), F.sum("sales").alias("_s")]
    if order_mark(keys) in lines.columns:
        sums = [F.sum(order_mark(keys)).alias("_o"), *sums]
        if not counted:
            return lines.groupBy(CUSTOMER, *keys).agg(*sums).withColumnsRenamed({"_o": "orders", "_u": "units", "_s": "sales"})
        groups = lines.groupingSets([[CUSTOMER, *keys, c] for c in counted], CUSTOMER, *keys, *counted)
        groups = groups.agg(*sums, *[F.grouping(c).alias(f"_g_{c}") for c in counted])
        of_first = F.col(f"_g_{next(iter(counted))}") == 0
        return groups.groupBy(CUSTOMER, *keys).agg(
            *[F.sum(F.when(of_first, F.col(c))).alias(out) for c, out in (("_o", "orders"), ("_u", "units"), ("_s", "sales"))],
            *[F.count_if((F.col(f"_g_{c}") == 0) & F.col(c).isNotNull()).alias(out) for c, out in counted.items()],
        )
    if counted:
        columns = ["order_id", *counted]
        groups = lines.groupingSets([[CUSTOMER, *keys, c] for c in columns], CUSTOMER, *keys, *columns)
        groups = groups.agg(*sums, *[F.grouping(c).alias(f"_g_{c}") for c in columns])
    else:
        groups = lines.groupBy(CUSTOMER, *keys, "order_id").agg(*sums, F.lit(0).alias("_g_order_id"))
    of_order = F.col("_g_order_id") == 0
    return groups.groupBy(CUSTOMER, *keys).agg(
        F.count_if(of_order).alias("orders"),
        F.sum(F.when(of_order, F.col("_u"))).alias("units"),
        F.sum(F.when(of_order, F.col("_s"))).alias("sales"),
        *[F.count_if((F.col(f"_g_{c}") == 0) & F.col(c).isNotNull()).alias(out) for c, out in counted.items()],
    )


def top_spend_category(lines: DataFrame) -> DataFrame:
    """Best (category, sub_category) by sales, labelled with the share of the customer's
    spending in its top category, e.g. ``'45% Stationery'``.

    The labelled category is the best pair's; the percentage is that of the customer's
    best *category*, which may be another one. Ties go to the smallest category, then
    sub-category; the percentage is rounded half to even in exact arithmetic.
    """
    pairs = lines.groupBy(CUSTOMER, "category", "sub_category").agg(F.sum("sales").alias("pair_sales"))
    best = argmax_cascade(pairs, [CUSTOMER], ["category", "sub_category"], [("pair_sales", "desc")], ties=False)
    categories = pairs.groupBy(CUSTOMER, "category").agg(F.sum("pair_sales").alias("_cat"))
    shares = categories.groupBy(CUSTOMER).agg(F.max("_cat").alias("_top"), F.sum("_cat").alias("_all"))
    pct = exact_round_percent(F.col("_top"), F.col("_all"), half_even=True)
    return best.join(shares, CUSTOMER).select(
        CUSTOMER,
        F.concat(pct.cast("string"), F.lit("% "), F.col("category")).alias("sales_category"),
        F.col("sub_category").alias("sales_sub_category"),
    )


def top_spend_category_sql(lines: DataFrame) -> DataFrame:
    """The warehouse-SQL form: every pair tied for most spending, with the largest
    single line's share of that pair's category, rounded half away from zero."""
    pairs = lines.groupBy(CUSTOMER, "category", "sub_category").agg(F.sum("sales").alias("pair_sales"))
    best = argmax_cascade(pairs, [CUSTOMER], ["category", "sub_category"], [("pair_sales", "desc")], ties=True)
    categories = lines.groupBy(CUSTOMER, "category").agg(
        F.max("sales").alias("_line"), F.sum("sales").alias("_cat")
    )
    pct = exact_round_percent(F.col("_line"), F.col("_cat"), half_even=False)
    return best.join(categories, [CUSTOMER, "category"]).select(
        CUSTOMER, "category", "sub_category", F.concat(pct.cast("string"), F.lit("%")).alias("percent_text")
    )


def favorite_category(lines: DataFrame, ties: bool = True) -> DataFrame:
    """Pair bought most often: most orders, then most units, then most sales."""
    activity = choice_activity(lines, ["category", "sub_category"])
    best = argmax_cascade(
        activity,
        [CUSTOMER],
        ["category", "sub_category"],
        [("orders", "desc"), ("units", "desc"), ("sales", "desc")],
        ties=ties,
    )
    return best.select(
        CUSTOMER,
        F.col("category").alias("most_frequently_purchased_category"),
        F.col("sub_category").alias("most_frequently_purchased_sub_category"),
    )


def favorite_ship_mode(lines: DataFrame) -> DataFrame:
    """Ship mode on most orders, then most units; one per customer."""
    activity = choice_activity(lines, ["ship_mode"])
    best = argmax_cascade(activity, [CUSTOMER], ["ship_mode"], [("orders", "desc"), ("units", "desc")], ties=False)
    return best.select(CUSTOMER, "ship_mode")


def base_region(lines: DataFrame) -> DataFrame:
    """Region with most orders, then most units; one per customer."""
    activity = choice_activity(lines, ["region"])
    best = argmax_cascade(activity, [CUSTOMER], ["region"], [("orders", "desc"), ("units", "desc")], ties=False)
    return best.select(CUSTOMER, "region")


def base_country(lines: DataFrame, ties: bool = True) -> DataFrame:
    """Home country: most orders, most units, fewest states, fewest cities, most sales."""
    activity = choice_activity(lines, ["country"], {"state": "states", "city": "cities"})
    best = argmax_cascade(
        activity,
        [CUSTOMER],
        ["country"],
        [("orders", "desc"), ("units", "desc"), ("states", "asc"), ("cities", "asc"), ("sales", "desc")],
        ties=ties,
    )
    return best.select(CUSTOMER, "country")


def base_state(lines: DataFrame, ties: bool = True) -> DataFrame:
    """Home state (by state text): most orders, most units, fewest cities, most sales."""
    activity = choice_activity(lines, ["state"], {"city": "cities"})
    best = argmax_cascade(
        activity,
        [CUSTOMER],
        ["state"],
        [("orders", "desc"), ("units", "desc"), ("cities", "asc"), ("sales", "desc")],
        ties=ties,
    )
    return best.select(CUSTOMER, "state")


def base_city(lines: DataFrame, ties: bool = True) -> DataFrame:
    """Home city (by city text): most orders, most units, most sales."""
    activity = choice_activity(lines, ["city"])
    best = argmax_cascade(
        activity, [CUSTOMER], ["city"], [("orders", "desc"), ("units", "desc"), ("sales", "desc")], ties=ties
    )
    return best.select(CUSTOMER, "city")


LOCATION_KEYS = ["state", "city", "country", "region", "ship_mode"]


def base_location_sql(lines: DataFrame) -> DataFrame:
    """The warehouse-SQL location block: one (state, city, country, region, ship mode)
    per customer, *fewest* orders first (as the source sorts), then most units, then
    the smallest key values."""
    activity = choice_activity(lines, LOCATION_KEYS)
    best = argmax_cascade(activity, [CUSTOMER], LOCATION_KEYS, [("orders", "asc"), ("units", "desc")], ties=False)
    return best.select(CUSTOMER, *LOCATION_KEYS)
