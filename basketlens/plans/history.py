"""Sales over time: the yearly bridge, every customer's months, and the monthly close.

A customer's years and months are few, so the windows below stay small whatever the number of
its lines; these are summed up before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.selection import attach_total
from basketlens.plans.customers import CUSTOMER

MONEY = "decimal(28,4)"
CLOSING_DAY = 8  # of the next month, at midnight UTC


def _money(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast(MONEY)


def yearly_sales_bridge(lines: DataFrame) -> DataFrame:
    """What turned the sales of a year into those of the next one: sales of new and of returning
    customers, increases and decreases of those active in both years, and the sales of the
    customers that were lost. One row per year from the second one on, also without lines."""
    yearly = lines.where("order_date IS NOT NULL").groupBy(CUSTOMER, F.year("order_date").alias("year"))
    by_year = Window.partitionBy(CUSTOMER).orderBy("year")
    years = yearly.agg(_money(F.sum("sales")).alias("sales")).select(
        "year",
        "sales",
        F.lag("year").over(by_year).alias("before"),
        F.lag("sales").over(by_year).alias("sales_before"),
        F.lead("year").over(by_year).alias("after"),
    )
    stayed = F.col("before") == F.col("year") - 1
    change = F.when(stayed, F.col("sales") - F.col("sales_before"))
    zero = F.lit(0).cast(MONEY)
    own = {
        "previous_sales": zero,
        "new_sales": F.when(F.col("before").isNull(), F.col("sales")),
        "returning_sales": F.when(F.col("before") < F.col("year") - 1, F.col("sales")),
        "growth_sales": F.when(change > 0, change),
        "decline_sales": F.when(change < 0, -change),
        "lost_sales": zero,
        "sales": F.col("sales"),
    }
    left = F.col("after").isNull() | (F.col("after") > F.col("year") + 1)
    following = dict.fromkeys(own, zero) | {"previous_sales": F.col("sales"), "lost_sales": F.when(left, F.col("sales"))}

    def part(year: Column, values: dict[str, Column]) -> Column:
        return F.struct(year.alias("year"), *[_money(value).alias(name) for name, value in values.items()])

    parts = years.select(F.inline(F.array(part(F.col("year"), own), part(F.col("year") + 1, following))))
    summed = parts.groupBy("year").agg(*[_money(F.sum(name)).alias(name) for name in own])
    span = lines.agg(F.min(F.year("order_date")).alias("first"), F.max(F.year("order_date")).alias("last"))
    listed = span.where(F.col("last") > F.col("first")).select(F.explode(F.sequence(F.col("first") + 1, "last")).alias("year"))
    return listed.join(summed, "year", "left").select("year", *[_money(F.col(name)).alias(name) for name in own])


def customer_month_history(lines: DataFrame) -> DataFrame:
    """Orders, sales and profit of every customer in every month from its first order to the
    last month of the table, with its sales of twelve months and the days since it last ordered.
    Months without a line have zeros."""
    dated = lines.where("order_date IS NOT NULL").withColumn("month", F.trunc("order_date", "month"))
    per_order = dated.groupBy(CUSTOMER, "month", "order_id").agg(
        F.sum("sales").alias("_s"), F.sum("profit").alias("_p"), F.max("order_date").alias("_last")
    )
    active = per_order.groupBy(CUSTOMER, "month").agg(
        F.count("order_id").alias("orders"), _money(F.sum("_s")).alias("sales"), _money(F.sum("_p")).alias("profit"), F.max("_last").alias("_last")
    )
    by_month = Window.partitionBy(CUSTOMER).orderBy("month")
    active = attach_total(active, lines.agg(F.trunc(F.max("order_date"), "month").alias("_end")))
    # Each active month also stands for the empty ones that follow it.
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("_end"))
    months = active.withColumn("_until", until).withColumn("_month", F.explode(F.expr("sequence(month, _until, interval 1 month)")))
    own = F.col("_month") == F.col("month")
    filled = months.select(
        CUSTOMER,
        F.col("_month").alias("month"),
        F.when(own, F.col("orders")).otherwise(0).alias("orders"),
        *[_money(F.when(own, F.col(c))).alias(c) for c in ("sales", "profit")],
        F.date_diff(F.last_day("_month"), "_last").cast("int").alias("days_since_last_order"),
    )
    year = by_month.rowsBetween(-11, Window.currentRow)
    return filled.select(
        CUSTOMER, "month", "orders", "sales", "profit", _money(F.sum("sales").over(year)).alias("sales_12m"), "days_since_last_order"
    )


def closing_time(order_date: str | Column) -> Column:
    """When the month of an order closes."""
    return F.date_add(F.add_months(F.trunc(order_date, "month"), 1), CLOSING_DAY - 1).cast("timestamp")


def month_end_close(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """Sales of each order month as they stood when it closed, and what late lines, corrections
    and deletions have changed since.

    A line's corrections are summed up twice, with those made by the close and with all; only
    row ids with corrections hold more than one row, so no group is large.
    """
    made = revisions.select("row_id", "revised_at", "revision_id", "change", F.col("sales").alias("_new")).distinct()
    dated = lines.where("order_date IS NOT NULL").groupBy("row_id", "order_date", "loaded_at", "sales").agg(F.count(F.lit(1)).alias("_lines"))
    dated = dated.withColumn("_close", closing_time("order_date"))
    joined = dated.join(made, "row_id", "left")
    update = F.struct("revised_at", "revision_id", F.coalesce("_new", F.lit(0)).cast(MONEY).alias("sales"))
    found = []
    for name, counts in (("then", F.col("revised_at") < F.col("_close")), ("now", F.lit(True))):
        found.append(F.coalesce(F.max(counts & (F.col("change") == "delete")), F.lit(False)).alias(f"deleted_{name}"))
        found.append(F.max(F.when(counts & (F.col("change") == "update"), update))["sales"].alias(f"new_{name}"))
    states = joined.groupBy("row_id", "order_date", "loaded_at", "sales", "_lines", "_close").agg(*found)
    in_time = F.coalesce(F.col("loaded_at") < F.col("_close"), F.lit(False))
    sales = {name: (F.coalesce(f"new_{name}", "sales", F.lit(0)) * F.col("_lines")).cast(MONEY) for name in ("then", "now")}
    reported = F.when(in_time & ~F.col("deleted_then"), sales["then"])
    current = F.when(~F.col("deleted_now"), sales["now"])
    valued = states.select(F.trunc("order_date", "month").alias("month"), in_time.alias("in_time"), reported.alias("then"), current.alias("now"))
    return valued.groupBy("month").agg(
        _money(F.sum("then")).alias("reported_sales"),
        _money(F.sum(F.when(~F.col("in_time"), F.col("now")))).alias("late_sales"),
        _money(F.sum(F.col("now") - F.col("then"))).alias("corrected_sales"),
        _money(F.sum(F.when(F.col("now").isNull(), F.col("then")))).alias("removed_sales"),
        _money(F.sum("now")).alias("current_sales"),
    )


def closings_to_write(figures: DataFrame, written: DataFrame, now: dt.datetime) -> DataFrame:
    """The closing figures of ``figures`` that are due by ``now`` and not yet ``written``."""
    due = figures.where(closing_time("month") <= F.lit(now))
    return due.join(written, "month", "left_anti").select("month", "reported_sales")


def with_closings(figures: DataFrame, written: DataFrame) -> DataFrame:
    """``figures`` with the written closing figure of each month that has one."""
    kept = written.withColumnRenamed("reported_sales", "_written")
    return figures.join(kept, "month", "left").withColumn("reported_sales", F.coalesce("_written", "reported_sales")).drop("_written")
