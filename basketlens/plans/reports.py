"""Store-wide business reports: growth, churn, revenue retention, lifetime value,
discount use, margin, high-priced orders, and their breakdowns by segment, region,
cohort, category and month.

All inputs are distinct order lines. Store-wide figures are one-row aggregates;
per-customer inputs are built with partial aggregation, never by collecting rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import as_double, days_between, percent, ratio
from basketlens.operators.ranking import global_running_total
from basketlens.operators.selection import attach_total
from basketlens.plans.customers import CUSTOMER, customer_segment, shopper_type_columns
from basketlens.sources.months import in_dates


def _in_years(lines: DataFrame, first: int, last: int) -> DataFrame:
    """The lines ordered in the calendar years ``first`` to ``last``; the range reaches the scan."""
    return in_dates(lines, dt.date(first, 1, 1), dt.date(last, 12, 31))


def _growth_columns(by_year: str, year: str) -> list[Column]:
    """Sales of ``year`` and of the year before from the map ``by_year``, and their growth."""
    sales, previous = (
        F.coalesce(as_double(F.try_element_at(by_year, y)), F.lit(0.0)) for y in (F.col(year), F.col(year) - 1)
    )
    return [
        F.col(year).cast("int").alias("year"),
        sales.alias("sales"),
        previous.alias("previous_sales"),
        percent(sales - previous, previous).alias("growth_pct"),
    ]


def _sales_by_year(yearly: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` with a map from year to sales (one entry per calendar year)."""
    entry = F.when(F.col("year").isNotNull(), F.struct("year", "_sales"))
    return yearly.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("_by_year"))


def yearly_sales_growth(lines: DataFrame, years: Sequence[int]) -> DataFrame:
    """Sales of each year against the calendar year before, in percent."""
    wanted = _in_years(lines, min(years) - 1, max(years))
    yearly = wanted.groupBy(F.year("order_date").alias("year")).agg(F.sum("sales").alias("_sales"))
    asked = F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("_year")
    return _sales_by_year(yearly, []).select("_by_year", asked).select(*_growth_columns("_by_year", "_year"))


def sales_growth_by_region(lines: DataFrame, years: Sequence[int]) -> DataFrame:
    """Per region present and requested year: sales against the calendar year before."""
    yearly = lines.groupBy("region", F.year("order_date").alias("year")).agg(F.sum("sales").alias("_sales"))
    asked = F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("_year")
    by_region = _sales_by_year(yearly, ["region"]).select("region", "_by_year", asked)
    return by_region.select("region", *_growth_columns("_by_year", "_year"))


def _last_purchase(lines: DataFrame) -> DataFrame:
    return lines.groupBy(CUSTOMER).agg(F.max("order_date").alias("_last"))


def churn_rate(lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """Share of customers whose last purchase is before ``cutoff``."""
    churned = F.col("_last") < F.lit(cutoff)
    return (
        _last_purchase(lines)
        .agg(F.count(F.lit(1)).alias("customers"), F.sum(F.when(churned, 1).otherwise(0)).alias("churned"))
        .select(
            F.col("customers").cast("long").alias("customers"),
            F.col("churned").cast("long").alias("churned"),
            percent("churned", "customers").alias("churn_rate"),
        )
    )


def churn_by_segment(lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """Churn rate within each customer segment (the segment on most of its lines)."""
    churned = F.col("_last") < F.lit(cutoff)
    return (
        _last_purchase(lines)
        .join(customer_segment(lines), CUSTOMER)
        .groupBy("customer_segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum(F.when(churned, 1).otherwise(0)).alias("churned"))
        .select(
            "customer_segment",
            F.col("customers").cast("long").alias("customers"),
            F.col("churned").cast("long").alias("churned"),
            percent("churned", "customers").alias("churn_rate"),
        )
    )


def _year_sums(lines: DataFrame, y0: int, y1: int) -> DataFrame:
    year = F.year("order_date")
    zero = F.lit(0).cast("decimal(18,4)")
    return lines.groupBy(CUSTOMER).agg(
        F.sum(F.when(year == y0, F.col("sales")).otherwise(zero)).alias("_s0"),
        F.sum(F.when(year == y1, F.col("sales")).otherwise(zero)).alias("_s1"),
        F.sum(F.when(year == y1, 1).otherwise(0)).alias("_n1"),
        F.min("order_date").alias("_first"),
    )


def ncrr(lines: DataFrame, y0: int, y1: int) -> DataFrame:
    """Net revenue retention as the source computes it: customers with sales in both
    years; revenue lost is 0 by construction (every kept customer has y1 sales)."""
    kept = _year_sums(_in_years(lines, y0, y1), y0, y1).where((F.col("_s0") > 0) & (F.col("_s1") > 0))
    sums = kept.agg(F.sum("_s0").alias("_r0"), F.sum("_s1").alias("_r1"))
    r0 = F.coalesce(as_double("_r0"), F.lit(0.0))
    r1 = F.coalesce(as_double("_r1"), F.lit(0.0))
    return sums.select(
        r0.alias("revenue_y0"),
        F.lit(0.0).alias("revenue_lost"),
        r1.alias("revenue_y1"),
        percent(r1 - F.lit(0.0), r0).alias("ncrr"),
    )


def ncrr_strict(lines: DataFrame, y0: int, y1: int) -> DataFrame:
    """Net revenue retention of customers first seen in ``y0``: their ``y1`` sales less
    the ``y0`` sales of those who did not come back, against their ``y0`` sales."""
    until = lines.where(F.col("order_date") <= F.lit(dt.date(y1, 12, 31)))
    new = _year_sums(until, y0, y1).where(F.year("_first") == y0)
    zero = F.lit(0).cast("decimal(18,4)")
    sums = new.agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.sum("_s0").alias("_r0"),
        F.sum("_s1").alias("_r1"),
        F.sum(F.when(F.col("_n1") == 0, F.col("_s0")).otherwise(zero)).alias("_lost"),
    )
    r0 = F.coalesce(as_double("_r0"), F.lit(0.0))
    r1 = F.coalesce(as_double("_r1"), F.lit(0.0))
    lost = F.coalesce(as_double("_lost"), F.lit(0.0))
    return sums.select(
        F.col("new_customers").cast("long").alias("new_customers"),
        r0.alias("revenue_y0"),
        lost.alias("revenue_lost"),
        r1.alias("revenue_y1"),
        percent(r1 - lost, r0).alias("ncrr"),
    )


def customer_lifetime_inputs(lines: DataFrame) -> DataFrame:
    """Per customer: transactions (orders), aov, lifespan days and mean orders per
    active calendar year."""
    totals = lines.groupBy(CUSTOMER).agg(
        F.sum("sales").alias("_sales"), F.min("order_date").alias("_first"), F.max("order_date").alias("_last")
    )
    orders = lines.select(CUSTOMER, "order_id").distinct().groupBy(CUSTOMER).agg(F.count(F.lit(1)).alias("transactions"))
    return (
        totals.join(orders, CUSTOMER)
        .join(_orders_per_active_year(lines), CUSTOMER)
        .select(
            CUSTOMER,
            "transactions",
            ratio("_sales", "transactions").alias("aov"),
            days_between("_first", "_last").alias("lifespan"),
            "opy",
        )
    )


def _orders_per_active_year(lines: DataFrame) -> DataFrame:
    return (
        lines.select(CUSTOMER, F.year("order_date").alias("_y"), "order_id")
        .distinct()
        .groupBy(CUSTOMER, "_y")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(CUSTOMER)
        .agg(F.avg("_n").alias("opy"))
    )


def _clv_columns() -> list[Column]:
    return [
        F.avg("transactions").alias("_t"),
        F.avg("aov").alias("_aov"),
        F.avg("lifespan").alias("_life"),
        F.avg("opy").alias("avg_order_per_year"),
        F.count(F.lit(1)).alias("customers"),
    ]


def _clv_select(keys: list[str]) -> list[Column]:
    cv = F.col("_t") * F.col("_aov")
    cls = F.col("_life") / F.lit(365.0)
    return [
        *[F.col(k) for k in keys],
        cv.alias("cv"),
        cls.alias("cls"),
        F.col("avg_order_per_year").cast("double").alias("avg_order_per_year"),
        (cv * cls * F.col("avg_order_per_year")).cast("long").alias("clv"),
    ]


def clv(lines: DataFrame) -> DataFrame:
    """Lifetime value: mean orders x mean order value x mean lifespan in years x mean
    orders per active year, truncated toward zero."""
    return customer_lifetime_inputs(lines).agg(*_clv_columns()).select(*_clv_select([]))


def clv_of_profile(profile: DataFrame, lines: DataFrame) -> DataFrame:
    """Lifetime value from the written customer profile; only the orders per active year
    come from the lines."""
    inputs = profile.select(
        CUSTOMER,
        F.col("total_transactions").alias("transactions"),
        F.col("average_order_value").alias("aov"),
        days_between("date_first_transaction", "date_last_transaction").alias("lifespan"),
    ).join(_orders_per_active_year(lines), CUSTOMER)
    return inputs.agg(*_clv_columns()).select(*_clv_select([]))


def clv_by_segment(lines: DataFrame) -> DataFrame:
    """Lifetime value computed within each customer segment."""
    inputs = customer_lifetime_inputs(lines).join(customer_segment(lines), CUSTOMER)
    out = inputs.groupBy("customer_segment").agg(*_clv_columns())
    sel = _clv_select(["customer_segment"])
    return out.select(sel[0], F.col("customers").cast("long").alias("customers"), *sel[1:])


def avg_orders_per_year(lines: DataFrame) -> DataFrame:
    """Mean over customers of each customer's mean orders per active year."""
    return customer_lifetime_inputs(lines).agg(F.avg("opy").cast("double").alias("avg_order_per_year"))


def _priced_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("quantity") != 0).select(
        CUSTOMER, "order_id", (F.col("sales") / F.col("quantity")).alias("unit_price")
    )


def _high_priced_result(lines: DataFrame, threshold: DataFrame) -> DataFrame:
    """Orders with a line priced above the one-row ``threshold`` (all priced lines when
    it is null), against all orders."""
    priced = attach_total(_priced_lines(lines), threshold)
    top = priced.where(F.col("_threshold").isNull() | (F.col("unit_price") > F.col("_threshold")))
    high = top.select(CUSTOMER, "order_id").distinct().agg(F.count(F.lit(1)).alias("high_orders"))
    every = lines.select(CUSTOMER, "order_id").distinct().agg(F.count(F.lit(1)).alias("all_orders"))
    share = percent("high_orders", "all_orders")
    return attach_total(high, every).select(
        F.col("high_orders").cast("long").alias("high_orders"),
        F.col("all_orders").cast("long").alias("all_orders"),
        share.alias("high_percentage"),
        (F.lit(100.0) - share).alias("remaining_percentage"),
    )


def _top_cut(priced: DataFrame, lines_per_group: int) -> tuple[int, int, int]:
    """(rank of the cut, priced lines, lines at the highest price).

    With ``g = max(1, n div lines_per_group)`` groups over ``n`` lines, cut ``j`` is the price
    of the line at rank ``j * n / g``, rounded up. It is below the highest price as long as
    that rank is not among the lines at that price, which gives the last such ``j`` from two
    counts. The rank is 0 if there is none.
    """
    top_price = priced.agg(F.max("unit_price").alias("mx"))
    at_top = F.count_if(F.col("unit_price") == top_price.scalar())
    n, n_max = priced.agg(F.count(F.lit(1)), at_top).first()
    g = max(1, n // lines_per_group)
    j = min(g - 1, g * (n - n_max) // max(n, 1))
    return -(-j * n // g), n, n_max


def _no_threshold(priced: DataFrame) -> DataFrame:
    return priced.sparkSession.range(1).select(F.lit(None).cast("double").alias("_threshold"))


def _top_group_threshold(priced: DataFrame, lines_per_group: int, accuracy: int = 10_000) -> DataFrame:
    """One row: the price above which lines are in the top group, null if all are.

    An approximate percentile gives a price surely below the cut; only the distinct prices
    from there on are ranked, exactly.
    """
    rank, n, _ = _top_cut(priced, lines_per_group)
    if rank == 0:
        return _no_threshold(priced)
    price = as_double("unit_price")
    safe = max(0.0, rank / n - 2 / accuracy)
    bound = priced.agg(F.percentile_approx(price, safe, accuracy)).first()[0]
    below = priced.where(price < bound).count()
    near_top = priced.where(price >= bound).groupBy("unit_price").agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_running_total(near_top, ["unit_price"], "_n", "_to_here")
    return ranked.where(F.col("_to_here") + below >= rank).agg(F.min("unit_price").alias("_threshold"))


def high_priced_order_pct(lines: DataFrame, lines_per_group: int = 150) -> DataFrame:
    """Share of orders with a line in the top unit-price quantile group.

    The priced lines (quantity 0 left out) form groups of about ``lines_per_group``; the top
    one holds the lines priced above the largest cut below the maximum price. Reads
    ``lines`` several times, so give it a written table.
    """
    return _high_priced_result(lines, _top_group_threshold(_priced_lines(lines), lines_per_group))


def high_priced_band(lines: DataFrame, lines_per_group: int = 150) -> DataFrame:
    """Lowest and highest unit price of the group that ``high_priced_order_pct`` counts, and
    its number of lines. Without a priced line both prices are null."""
    priced = _priced_lines(lines)
    top = attach_total(priced, _top_group_threshold(priced, lines_per_group)).where(
        F.col("_threshold").isNull() | (F.col("unit_price") > F.col("_threshold"))
    )
    return top.agg(
        as_double(F.min("unit_price")).alias("lowest_price"),
        as_double(F.max("unit_price")).alias("highest_price"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_high_priced_order_pct(lines: DataFrame, lines_per_group: int = 150, accuracy: int = 100_000) -> DataFrame:
    """The high-priced share with an approximate cut from ``percentile_approx``.

    That pass sees only the lines below the maximum: an estimate can then never land on the
    maximum itself, above which there is no line.
    """
    priced = _priced_lines(lines)
    rank, n, n_max = _top_cut(priced, lines_per_group)
    if rank == 0:
        threshold = _no_threshold(priced)
    else:
        top_price = priced.agg(F.max("unit_price").alias("mx"))
        threshold = priced.where(F.col("unit_price") < top_price.scalar()).agg(
            F.percentile_approx(as_double("unit_price"), min(1.0, rank / (n - n_max)), accuracy).alias("_threshold")
        )
    return _high_priced_result(lines, threshold).select("high_percentage", "remaining_percentage")


def shopper_type_share(lines: DataFrame) -> DataFrame:
    return shopper_type_share_of(shopper_type_columns(lines))


def shopper_type_share_of(types: DataFrame) -> DataFrame:
    """Customers per ``shopper_type`` of a table with one row per customer."""
    counts = types.groupBy("shopper_type").agg(F.count(F.lit(1)).alias("customers"))
    total = types.agg(F.count(F.lit(1)).alias("_all"))
    return attach_total(counts, total).select(
        "shopper_type", F.col("customers").cast("long").alias("customers"), percent("customers", "_all").alias("percentage")
    )


def shopper_type_by_segment(lines: DataFrame) -> DataFrame:
    types = shopper_type_columns(lines).join(customer_segment(lines), CUSTOMER)
    counts = types.groupBy("customer_segment", "shopper_type").agg(F.count(F.lit(1)).alias("customers"))
    segment_size = Window.partitionBy("customer_segment")
    return counts.select(
        "customer_segment",
        "shopper_type",
        F.col("customers").cast("long").alias("customers"),
        percent("customers", F.sum("customers").over(segment_size)).alias("share"),
    )


def avg_discount_per_order(lines: DataFrame) -> DataFrame:
    """Mean over customers of (mean over the customer's orders of the summed line
    discounts) x 100, and 100 minus it."""
    per_order = lines.groupBy(CUSTOMER, "order_id").agg(F.sum("discount").alias("_d"))
    per_customer = per_order.groupBy(CUSTOMER).agg(F.avg(as_double("_d")).alias("_cd"))
    mean = per_customer.agg(F.avg("_cd").alias("_m"))
    pct = as_double("_m") * F.lit(100.0)
    return mean.select(pct.alias("discount_shopping_percentage"), (F.lit(100.0) - pct).alias("regular_shopping_percentage"))


def profit_margin(lines: DataFrame) -> DataFrame:
    sums = lines.agg(F.sum("profit").alias("_p"), F.sum("sales").alias("_s"))
    return sums.select(
        as_double("_p").alias("total_profit"), as_double("_s").alias("total_sales"), percent("_p", "_s").alias("profit_margin")
    )


def first_year_cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by the year of their first order; per later year, how many buy again
    and what they spend."""
    per_year = lines.groupBy(CUSTOMER, F.year("order_date").alias("year")).agg(F.sum("sales").alias("_sales"))
    cohorts = per_year.groupBy(CUSTOMER).agg(F.min("year").alias("cohort"))
    last_year = per_year.agg(F.max("year").alias("_last"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    # one row per (cohort, year): bounded by the number of calendar years squared
    grid = attach_total(sizes, last_year).select(
        "cohort", "cohort_size", F.explode(F.sequence(F.col("cohort"), F.col("_last"))).alias("year")
    )
    activity = (
        per_year.join(cohorts, CUSTOMER)
        .groupBy("cohort", "year")
        .agg(F.count(F.lit(1)).alias("_active"), F.sum("_sales").alias("_s"))
    )
    joined = grid.join(activity, ["cohort", "year"], "left")
    active = F.coalesce(F.col("_active"), F.lit(0)).cast("long")
    return joined.select(
        F.col("cohort").cast("int").alias("cohort"),
        F.col("year").cast("int").alias("year"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        active.alias("active"),
        percent(active, "cohort_size").alias("retention_pct"),
        F.coalesce(as_double("_s"), F.lit(0.0)).alias("sales"),
    )


def discount_margin_by_subcategory(lines: DataFrame) -> DataFrame:
    out = lines.groupBy("category", "sub_category", (F.col("discount") > 0).alias("discounted")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("_s"), F.sum("profit").alias("_p")
    )
    return out.select(
        "category",
        "sub_category",
        "discounted",
        F.col("lines").cast("long").alias("lines"),
        as_double("_s").alias("sales"),
        as_double("_p").alias("profit"),
        percent("_p", "_s").alias("margin_pct"),
    )


def monthly_sales_by_category(lines: DataFrame) -> DataFrame:
    month = F.trunc("order_date", "month").alias("month")
    per_order = lines.groupBy(month, "category", CUSTOMER, "order_id").agg(
        F.sum("sales").alias("_s"), F.sum("quantity").alias("_q"), F.sum("profit").alias("_p")
    )
    out = per_order.groupBy("month", "category").agg(
        F.sum("_s").alias("sales"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_q").alias("quantity"),
        F.sum("_p").alias("profit"),
    )
    return out.select(
        "month",
        "category",
        F.col("sales").cast("decimal(28,4)").alias("sales"),
        F.col("orders").cast("long").alias("orders"),
        F.col("quantity").cast("long").alias("quantity"),
        F.col("profit").cast("decimal(28,4)").alias("profit"),
    )


def report_metrics(frames: dict[str, DataFrame], label_columns: tuple[str, ...] = ("year",)) -> DataFrame:
    """Stack one-row and small report frames into one long table
    ``(report, item, metric, value)`` with every measure as a double.

    ``item`` names what the value belongs to: the text columns of a report and those of
    ``label_columns``, which are numbers but label the row.
    """
    parts = []
    for report, df in frames.items():
        numeric = [
            f.name for f in df.schema.fields
            if f.dataType.typeName() in ("double", "long", "integer", "decimal") and f.name not in label_columns
        ]
        labels = [f.name for f in df.schema.fields if f.name not in numeric]
        item = F.concat_ws(" | ", *[F.col(c).cast("string") for c in labels]) if labels else F.lit("")
        stacked = df.select(
            F.lit(report).alias("report"),
            item.alias("item"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), as_double(c).alias("value")) for c in numeric])).alias("_m"),
        )
        parts.append(stacked.select("report", "item", "_m.metric", "_m.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

