"""Per-customer metrics over distinct order lines.

Every function takes order lines with re-delivered copies already removed (see
``sources.tables.distinct_lines``) and returns one row per ``customer_id``. An order
is the ``(order_id, customer_id)`` pair, since an order number may be shared by two
customers.

Skew: one account may own a large share of all lines. Nothing here gathers a
customer's lines in one task. Sums use partial aggregation; distinct counts are two
aggregations whose first shuffle is keyed by the fine grain (customer and order, or
customer and product); windows run only over per-customer rows bounded by the
calendar (days, years) or by a dimension (ship modes, categories, places).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import days_between, percent, ratio, round_half_even, round_half_up, trim_blanks
from basketlens.operators.selection import most_frequent

CUSTOMER = "customer_id"


def order_mark(keys: list[str]) -> str:
    """The column that is 1 on one row of each order and value of ``keys`` and 0 elsewhere, if
    the lines have it (see ``plans.activity``)."""
    return "_".join(["first", *keys])


def order_counts(lines: DataFrame, out: str = "orders") -> DataFrame:
    """Distinct orders per customer (two aggregations, keyed by order first)."""
    if order_mark([]) in lines.columns:
        return lines.groupBy(CUSTOMER).agg(F.sum(order_mark([])).alias(out))
    return lines.select(CUSTOMER, "order_id").distinct().groupBy(CUSTOMER).agg(F.count(F.lit(1)).alias(out))


def customer_segment(lines: DataFrame, out: str = "customer_segment") -> DataFrame:
    """The segment on most of a customer's lines, ties to the smallest."""
    return most_frequent(lines, [CUSTOMER], "segment", out)


def _most_frequent_in_set(flag: str, value: str, out: str) -> F.Column:
    """The non-null ``value`` counted most often among the rows of one grouping set
    (``flag`` = 0 on its rows), ties to the smallest; null when there is none."""
    best = F.min(
        F.when(
            (F.col(flag) == 0) & F.col(value).isNotNull(),
            F.struct((-F.col("_n")).alias("neg_n"), F.col(value).alias("v")),
        )
    )
    return best.getField("v").alias(out)


def counted_keys(rows: DataFrame, keys: list[str], weight: F.Column) -> DataFrame:
    """Per customer, from one shuffle: the most frequent trimmed name (``_name``) and segment and,
    if ``keys`` has them, distinct orders (``total_transactions``) and the number of distinct
    non-null product names (``_names``).

    One grouping-sets aggregate counts the customer's rows (their ``weight``) for each of the
    ``keys`` by itself; a second aggregate per customer reads each set by its grouping flag.
    Both aggregate partially before they shuffle, so a customer with a large share of the
    orders is reduced map-side.
    """
    counts = rows.groupingSets([[CUSTOMER, key] for key in keys], CUSTOMER, *keys).agg(
        weight.alias("_n"), *[F.grouping(key).alias(f"_g_{key}") for key in keys]
    )
    names = F.count(F.when((F.col("_g_product_name") == 0) & F.col("product_name").isNotNull(), F.lit(1))).alias("_names")
    orders = F.count(F.when(F.col("_g_order_id") == 0, F.lit(1))).alias("total_transactions")
    return counts.groupBy(CUSTOMER).agg(
        _most_frequent_in_set("_g__name", "_name", "customer_name"),
        _most_frequent_in_set("_g_segment", "segment", "customer_segment"),
        *([orders] if "order_id" in keys else []),
        *([names] if "product_name" in keys else []),
    )


def customer_totals(lines: DataFrame) -> DataFrame:
    """Per customer: sums of sales, profit and units, the first and last order date and, if the
    lines are marked, the number of orders (``total_transactions``)."""
    orders = [F.sum(order_mark([])).alias("total_transactions")] if order_mark([]) in lines.columns else []
    return lines.groupBy(CUSTOMER).agg(
        F.sum("sales").alias("_revenue"),
        F.sum("profit").alias("_profit"),
        F.sum("quantity").alias("_units"),
        F.min("order_date").alias("date_first_transaction"),
        F.max("order_date").alias("date_last_transaction"),
        *orders,
    )


def basic_metrics(totals: DataFrame, keys: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue, profit, orders, order and unit averages, first/last order dates and days since
    the last order, from ``customer_totals`` and ``counted_keys``."""
    joined = totals.join(keys, CUSTOMER)
    revenue = F.col("_revenue").cast("double")
    profit = F.col("_profit").cast("double")
    return joined.select(
        CUSTOMER,
        "customer_name",
        "customer_segment",
        revenue.alias("total_revenue"),
        profit.alias("total_profit"),
        F.col("total_transactions").cast("long").alias("total_transactions"),
        ratio(revenue, "total_transactions").alias("average_order_value"),
        ratio(profit, "total_transactions").alias("average_order_profit"),
        ratio(F.coalesce(F.col("_names"), F.lit(0)), "total_transactions").alias(
            "average_products_purchased_per_order"
        ),
        ratio(revenue, "_units").alias("average_revenue_per_product"),
        ratio(profit, "_units").alias("average_profit_per_product"),
        "date_first_transaction",
        "date_last_transaction",
        days_between("date_last_transaction", F.lit(as_of)).alias("days_last_transaction"),
    )


def customer_basic_metrics(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """``basic_metrics`` of distinct order lines."""
    named = lines.withColumn("_name", trim_blanks("customer_name"))
    keys = counted_keys(named, ["order_id", "product_name", "_name", "segment"], F.count(F.lit(1)))
    return basic_metrics(customer_totals(lines), keys, as_of)


def customer_dimension(lines: DataFrame) -> DataFrame:
    """One clean row per customer: most used name and segment, name variants, first
    and last order dates. Names, trimmed names and segments are counted in one
    grouping-sets aggregate, read per set by the second aggregate."""
    totals = lines.groupBy(CUSTOMER).agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    keyed = lines.select(CUSTOMER, "customer_name", trim_blanks("customer_name").alias("_name"), "segment")
    sets = [[CUSTOMER, "customer_name"], [CUSTOMER, "_name"], [CUSTOMER, "segment"]]
    counts = keyed.groupingSets(sets, CUSTOMER, "customer_name", "_name", "segment").agg(
        F.count(F.lit(1)).alias("_n"),
        F.grouping("customer_name").alias("_g_raw"),
        F.grouping("_name").alias("_g_name"),
        F.grouping("segment").alias("_g_segment"),
    )
    names = counts.groupBy(CUSTOMER).agg(
        F.count(F.when((F.col("_g_raw") == 0) & F.col("customer_name").isNotNull(), F.lit(1))).alias("name_variants"),
        _most_frequent_in_set("_g_name", "_name", "customer_name"),
        _most_frequent_in_set("_g_segment", "segment", "customer_segment"),
    )
    return (
        totals.join(names, CUSTOMER)
        .select(
            CUSTOMER,
            "customer_name",
            F.col("name_variants").cast("long").alias("name_variants"),
            "customer_segment",
            "first_order_date",
            "last_order_date",
        )
    )


def _order_dates(lines: DataFrame) -> DataFrame:
    """One row per order dated by the latest order_date of its lines."""
    if order_mark([]) in lines.columns:
        return lines.where(F.col(order_mark([])) == 1).select(CUSTOMER, F.col("order_day").alias("_order_day"))
    return lines.groupBy(CUSTOMER, "order_id").agg(F.max("order_date").alias("_order_day"))


def median_gap_days(lines: DataFrame) -> DataFrame:
    """Per customer, the exact median of the day gaps between consecutive orders.

    Sorting a customer's orders by date gives ``m - 1`` gaps. Orders on the same day
    give gaps of 0 and consecutive distinct days give one gap each, so the gap multiset
    is ``(m - D)`` zeros plus the ``D - 1`` gaps between the customer's ``D`` distinct
    days. The median is read from that multiset with cumulative weights, so the
    per-customer windows hold at most one row per calendar day, however many orders a
    customer has. Customers with one order get null.
    """
    days = _order_dates(lines).groupBy(CUSTOMER, "_order_day").agg(F.count(F.lit(1)).alias("_k"))
    by_day = Window.partitionBy(CUSTOMER).orderBy("_order_day")
    days = days.withColumn("_gap", F.date_diff("_order_day", F.lag("_order_day").over(by_day)))
    gap_weights = days.select(
        CUSTOMER,
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("gap"), (F.col("_k") - 1).cast("long").alias("w")),
                F.struct(
                    F.col("_gap").alias("gap"),
                    F.when(F.col("_gap").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("w"),
                ),
            )
        ).alias("_g"),
    ).select(CUSTOMER, F.col("_g.gap").alias("gap"), F.col("_g.w").alias("w"))
    # zero-weight rows are kept so every customer has a row; they never hold a median
    weights = gap_weights.groupBy(CUSTOMER, "gap").agg(F.sum("w").alias("w"))
    running = Window.partitionBy(CUSTOMER).orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weights = weights.withColumn("_cum", F.sum("w").over(running)).withColumn(
        "_total", F.sum("w").over(Window.partitionBy(CUSTOMER))
    )
    # 0-based positions of the two middle gaps among _total sorted gaps
    lo_pos = F.floor((F.col("_total") - 1) / 2)
    hi_pos = F.floor(F.col("_total") / 2)
    weighted = F.col("w") > 0
    medians = weights.groupBy(CUSTOMER).agg(
        F.min(F.when(weighted & (F.col("_cum") > lo_pos), F.col("gap"))).alias("_lo"),
        F.min(F.when(weighted & (F.col("_cum") > hi_pos), F.col("gap"))).alias("_hi"),
    )
    return medians.select(CUSTOMER, ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias("median_gap"))


def median_days_between_orders(lines: DataFrame) -> DataFrame:
    """Median days between consecutive orders, rounded half to even."""
    return median_gap_days(lines).select(
        CUSTOMER, round_half_even("median_gap", 0).cast("double").alias("median_days_bw_transaction")
    )


def median_days_between_orders_unrounded(lines: DataFrame) -> DataFrame:
    """The same median gap, left unrounded (the warehouse-SQL form)."""
    return median_gap_days(lines).select(CUSTOMER, F.col("median_gap").cast("double").alias("median_days"))


def _mean_shipping_hours(lines: DataFrame) -> DataFrame:
    hours = F.date_diff("ship_date", "order_date") * F.lit(24)
    return lines.groupBy(CUSTOMER).agg(F.avg(hours).alias("_hours"))


def avg_shipping_hours(lines: DataFrame) -> DataFrame:
    """Line-weighted mean of ship minus order time in hours, rounded half to even.
    Lines without a ship date are skipped; negative times are kept."""
    return _mean_shipping_hours(lines).select(
        CUSTOMER, round_half_even("_hours", 0).cast("double").alias("avg_shipping_hours")
    )


def avg_shipping_hours_two_decimals(lines: DataFrame) -> DataFrame:
    """The warehouse-SQL form: the same mean rounded to 2 decimals, halves away from 0."""
    return _mean_shipping_hours(lines).select(
        CUSTOMER, round_half_up("_hours", 2).cast("double").alias("avg_shipping_hours")
    )


def multi_product_order_pct(lines: DataFrame) -> DataFrame:
    """Percentage of a customer's orders carrying two or more distinct products."""
    if "order_products" in lines.columns:
        products = lines.where(F.col("order_products").isNotNull()).select(CUSTOMER, F.col("order_products").alias("_products"))
    else:
        products = lines.select(CUSTOMER, "order_id", "product_id").distinct().groupBy(CUSTOMER, "order_id").agg(
            F.count(F.lit(1)).alias("_products")
        )
    per_customer = products.groupBy(CUSTOMER).agg(
        F.sum(F.when(F.col("_products") > 1, 1).otherwise(0)).alias("_multi"),
        F.count(F.lit(1)).alias("_orders"),
    )
    return per_customer.select(
        CUSTOMER, percent("_multi", "_orders").alias("multiple_products_per_order_percentage")
    )


def yearly_customer_sales(lines: DataFrame) -> DataFrame:
    """Sales per customer and calendar year with lines."""
    return lines.groupBy(CUSTOMER, F.year("order_date").alias("year")).agg(F.sum("sales").alias("year_sales"))


def customer_sales_growth(lines: DataFrame) -> DataFrame:
    """Growth of the customer's last active year against its previous active year
    (which need not be the calendar year before); null with one active year or a zero
    previous sum."""
    yearly = yearly_customer_sales(lines)
    by_year = Window.partitionBy(CUSTOMER).orderBy("year")
    yearly = yearly.withColumn("_prev", F.lag("year_sales").over(by_year)).withColumn(
        "_last", F.row_number().over(Window.partitionBy(CUSTOMER).orderBy(F.col("year").desc()))
    )
    growth = (ratio("year_sales", "_prev") - F.lit(1.0)) * F.lit(100.0)
    return yearly.where(F.col("_last") == 1).select(
        CUSTOMER, F.col("year").cast("int").alias("year"), growth.alias("growth_rate")
    )


def shopper_label(disc_qty: str, undisc_qty: str, disc_sales: str, undisc_sales: str) -> F.Column:
    """``promotional_shopper`` if more units and more sales, or at least twice the sales, are
    on discount; ``Regular_shopper`` otherwise."""
    more = (F.col(disc_qty) > F.col(undisc_qty)) & (F.col(disc_sales) > F.col(undisc_sales))
    promotional = more | (F.col(disc_sales) >= F.col(undisc_sales) * 2)
    return F.when(promotional, F.lit("promotional_shopper")).otherwise(F.lit("Regular_shopper"))


def shopper_type_columns(lines: DataFrame, discount_threshold: float = 0) -> DataFrame:
    """Discounted and undiscounted quantity and sales per customer with the label.

    Undiscounted lines have a discount from 0 to ``discount_threshold``, discounted ones a
    larger one; negative discounts count in neither. See ``shopper_label`` for the label.
    """
    threshold = F.lit(Decimal(str(discount_threshold)))
    disc = F.col("discount") > threshold
    undisc = F.col("discount").between(F.lit(0), threshold)
    sums = lines.groupBy(CUSTOMER).agg(
        F.sum(F.when(disc, F.col("quantity")).otherwise(0)).cast("long").alias("disc_qty"),
        F.sum(F.when(undisc, F.col("quantity")).otherwise(0)).cast("long").alias("undisc_qty"),
        F.sum(F.when(disc, F.col("sales")).otherwise(F.lit(0).cast("decimal(18,4)"))).alias("_disc_sales"),
        F.sum(F.when(undisc, F.col("sales")).otherwise(F.lit(0).cast("decimal(18,4)"))).alias("_undisc_sales"),
    )
    return sums.select(
        CUSTOMER,
        "disc_qty",
        "undisc_qty",
        F.col("_disc_sales").cast("double").alias("disc_sales"),
        F.col("_undisc_sales").cast("double").alias("undisc_sales"),
        shopper_label("disc_qty", "undisc_qty", "_disc_sales", "_undisc_sales").alias("shopper_type"),
    )


def shopper_type(lines: DataFrame, discount_threshold: float = 0) -> DataFrame:
    return shopper_type_columns(lines, discount_threshold)
