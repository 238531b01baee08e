"""Customer scores: RFM quantile groups and segments, equal-count tiles, profitability.

Two families:
* quantile groups that keep equal values together (``operators.ranking.quantile_group``):
  fewer groups than asked may occur when values tie at a cut;
* equal-count tiles over all customers (``operators.ranking.ntile_global``), ties split
  by customer id, as SQL ``NTILE`` over the whole table would deal them.

Both rank all customers globally without moving them into one partition. Measures are
ranked on their exact decimal sums so equal values really are equal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import days_between, percent
from basketlens.operators.ranking import ntile_global, ntiles_global, quantile_group, quantile_groups
from basketlens.operators.selection import attach_total
from basketlens.plans.customers import CUSTOMER, order_counts

PROFITABILITY_LABELS = ["Very Low", "Low", "Moderate", "High", "Very High"]
# Recency-tile labels of the warehouse-SQL segment, tile 5 (most recent) first.
NTILE_RECENCY_SEGMENTS = {
    5: "Champions",
    4: "Loyal Customers",
    3: "Potential Loyalists",
    2: "Recent Customers",
    1: "Promising",
}


def _rfm_totals(lines: DataFrame) -> DataFrame:
    """Per customer: last order date, orders and the exact revenue sum."""
    totals = lines.groupBy(CUSTOMER).agg(
        F.max("order_date").alias("_last"),
        F.sum("sales").alias("_monetary"),
    )
    return totals.join(order_counts(lines, "frequency"), CUSTOMER)


def rfm_measures(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer: recency_days (days from the last order to ``as_of``), frequency
    (orders) and the exact revenue sum ``_monetary``."""
    return _rfm_totals(lines).select(
        CUSTOMER,
        days_between("_last", F.lit(as_of)).alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        "_monetary",
    )


def rfm_scores(lines: DataFrame, as_of: dt.date, groups: int = 5) -> DataFrame:
    """Recency, frequency and revenue scores 1..groups by tie-aware quantile groups;
    recency reversed so recent customers score high; ``rfm_score = 100R + 10F + M``."""
    scored = quantile_groups(
        rfm_measures(lines, as_of),
        [
            ("recency_days", groups, "recency_score", True),
            ("frequency", groups, "frequency_score", False),
            ("_monetary", groups, "revenue_score", False),
        ],
    )
    return scored.select(
        CUSTOMER,
        "recency_days",
        "frequency",
        F.col("_monetary").cast("double").alias("monetary"),
        "recency_score",
        "frequency_score",
        "revenue_score",
        (F.col("recency_score") * 100 + F.col("frequency_score") * 10 + F.col("revenue_score"))
        .cast("int")
        .alias("rfm_score"),
    )


def rfm_segment(scores: DataFrame, code_segments: DataFrame) -> DataFrame:
    """Look the ``rfm_score`` up in the code table (``rfm_code`` -> ``rfm_segment``).

    The code table has one row per possible code (125 for scores 1..5). No broadcast
    is forced: Spark broadcasts it by its measured size and shuffles it otherwise.
    """
    codes = code_segments.select(F.col("rfm_code").cast("int").alias("rfm_score"), "rfm_segment")
    return scores.join(codes, "rfm_score", "left")


def rfm_segment_changes(lines: DataFrame, code_segments: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """Customers whose segment name differs between two dates.

    Each date scores the customers that had ordered by then, on their orders up to it.
    Customers without a segment at one of the dates are left out.
    """

    def at(day: dt.date, suffix: str) -> DataFrame:
        known = rfm_segment(rfm_scores(lines.where(F.col("order_date") <= F.lit(day)), day), code_segments)
        return known.select(CUSTOMER, *[F.col(c).alias(f"{c}_{suffix}") for c in ("rfm_score", "rfm_segment")])

    both = at(before, "before").join(at(after, "after"), CUSTOMER)
    return both.where(F.col("rfm_segment_before") != F.col("rfm_segment_after"))


def rfm_scores_ntile(lines: DataFrame, as_of: dt.date, tiles: int = 5) -> DataFrame:
    """Equal-count tiles per measure over all customers, ties by customer id.

    ``signed_days`` runs from ``as_of`` to the last order (zero or negative), so the most
    recent customers land in the top recency tile.
    """
    m = rfm_measures(lines, as_of).select(
        CUSTOMER,
        (-F.col("recency_days")).alias("signed_days"),
        F.col("frequency").alias("orders"),
        "_monetary",
    )
    m = ntiles_global(m, CUSTOMER, {"signed_days": "recency_tile", "orders": "frequency_tile", "_monetary": "revenue_tile"}, tiles)
    return m.select(
        CUSTOMER,
        "signed_days",
        "orders",
        F.col("_monetary").cast("double").alias("revenue"),
        "recency_tile",
        "frequency_tile",
        "revenue_tile",
        (F.col("recency_tile") * 100 + F.col("frequency_tile") * 10 + F.col("revenue_tile"))
        .cast("int")
        .alias("rfm_code"),
    )


def _label(tile_col: str, labels: dict[int, str]) -> F.Column:
    expr = None
    for tile, name in labels.items():
        expr = F.when(F.col(tile_col) == tile, F.lit(name)) if expr is None else expr.when(F.col(tile_col) == tile, F.lit(name))
    return expr


def ntile_segment(recency_tile: str) -> Column:
    """The warehouse-SQL segment name of a recency tile."""
    return _label(recency_tile, NTILE_RECENCY_SEGMENTS)


def rfm_segment_ntile(lines: DataFrame, as_of: dt.date, tiles: int = 5) -> DataFrame:
    """The warehouse-SQL segment, decided by the recency tile alone."""
    last = lines.groupBy(CUSTOMER).agg((-days_between(F.max("order_date"), F.lit(as_of))).alias("signed_days"))
    ranked = ntile_global(last, ["signed_days", CUSTOMER], tiles, "recency_tile")
    return ranked.select(CUSTOMER, "recency_tile", ntile_segment("recency_tile").alias("segment"))


def _profitability_labels(group_col: str) -> F.Column:
    return _label(group_col, {i + 1: name for i, name in enumerate(PROFITABILITY_LABELS)})


def customer_profitability(lines: DataFrame) -> DataFrame:
    """Mean over a customer's products of per-unit profit (profit sum / quantity sum,
    skipped when the quantity sum is 0), in exact decimal arithmetic. Marked lines (see
    ``plans.activity``) have it already for all but the largest customers."""
    if "unit_profit" in lines.columns:
        known = lines.where("product_names IS NOT NULL").select(CUSTOMER, F.col("unit_profit").alias("_profitability"))
        return known.unionByName(customer_profitability(lines.where("dealt").drop("unit_profit")))
    per_product = lines.groupBy(CUSTOMER, "product_id").agg(
        F.sum("profit").alias("_p"), F.sum("quantity").alias("_q")
    )
    unit = F.when(F.col("_q") != 0, F.col("_p") / F.col("_q"))
    return per_product.groupBy(CUSTOMER).agg(F.avg(unit).alias("_profitability"))


def profitability_group(lines: DataFrame, groups: int = 5) -> DataFrame:
    """Five profitability levels by tie-aware quantile groups of mean per-unit profit."""
    grouped = quantile_group(customer_profitability(lines), "_profitability", groups, "_group")
    return grouped.select(
        CUSTOMER,
        F.col("_profitability").cast("double").alias("profitability"),
        _profitability_labels("_group").alias("profitability_group"),
    )


def score_inputs(lines: DataFrame, baskets: DataFrame | None = None) -> DataFrame:
    """Per customer, what its scores are ranked on: last order date, orders, exact revenue
    and per-unit profit. None of it depends on the report date or on other customers.

    The RFM and profitability tables are combined with a null-safe full join on the
    customer, so each measure covers the same customers as on its own. Profit and units by
    product come from ``baskets`` if given.
    """
    rfm = _rfm_totals(lines)
    profit = customer_profitability(lines if baskets is None else baskets).withColumnRenamed(CUSTOMER, "_pc")
    return rfm.join(profit, rfm[CUSTOMER].eqNullSafe(profit["_pc"]), "full").select(
        F.coalesce(F.col(CUSTOMER), F.col("_pc")).alias(CUSTOMER), "_last", "frequency", "_monetary", "_profitability"
    )


def customer_scores(lines: DataFrame, code_segments: DataFrame, as_of: dt.date, groups: int = 5) -> DataFrame:
    """RFM scores and segment together with the profitability group."""
    return score_customers(score_inputs(lines), code_segments, as_of, groups)


def score_customers(inputs: DataFrame, code_segments: DataFrame, as_of: dt.date, groups: int = 5) -> DataFrame:
    """Scores of all customers from their ``score_inputs``, ranked in one pass.

    The four measures go through one ``quantile_groups`` call, so a job needing both
    runs one distributed ranking instead of two. A measure's missing values get no group.
    """
    scored = quantile_groups(
        inputs.withColumn("recency_days", days_between("_last", F.lit(as_of))),
        [
            ("recency_days", groups, "recency_score", True),
            ("frequency", groups, "frequency_score", False),
            ("_monetary", groups, "revenue_score", False),
            ("_profitability", groups, "_profit_group", False),
        ],
    )
    scored = scored.select(
        CUSTOMER,
        "recency_score",
        "frequency_score",
        "revenue_score",
        (F.col("recency_score") * 100 + F.col("frequency_score") * 10 + F.col("revenue_score"))
        .cast("int")
        .alias("rfm_score"),
        _profitability_labels("_profit_group").alias("profitability_group"),
    )
    return rfm_segment(scored, code_segments).select(
        CUSTOMER, "recency_score", "frequency_score", "revenue_score", "rfm_score", "rfm_segment", "profitability_group"
    )


def profitability_group_ntile(lines: DataFrame, tiles: int = 5) -> DataFrame:
    """The warehouse-SQL level: mean line profit per customer in equal-count tiles."""
    avg_profit = lines.groupBy(CUSTOMER).agg(F.avg("profit").alias("_avg"))
    tiled = ntile_global(avg_profit, ["_avg", CUSTOMER], tiles, "tile")
    return tiled.select(
        CUSTOMER,
        F.col("_avg").cast("double").alias("avg_line_profit"),
        "tile",
        _profitability_labels("tile").alias("profitability_group"),
    )


def customer_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy(CUSTOMER).agg(F.sum("sales").alias("_revenue"))


def revenue_quantile_groups(lines: DataFrame, groups: int = 10) -> DataFrame:
    grouped = quantile_group(customer_revenue(lines), "_revenue", groups, "revenue_group")
    return grouped.select(CUSTOMER, F.col("_revenue").cast("double").alias("revenue"), "revenue_group")


def revenue_ntile_global(lines: DataFrame, tiles: int = 100) -> DataFrame:
    tiled = ntile_global(customer_revenue(lines), ["_revenue", CUSTOMER], tiles, "tile", rank_out="rank")
    return tiled.select(CUSTOMER, F.col("_revenue").cast("double").alias("revenue"), "rank", "tile")


def rfm_segment_summary(lines: DataFrame, code_segments: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers, share, revenue and mean recency and frequency per RFM segment."""
    segmented = rfm_segment(rfm_scores(lines, as_of), code_segments)
    per_segment = segmented.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("_revenue_double"),
        F.avg("recency_days").alias("mean_recency_days"),
        F.avg("frequency").alias("mean_frequency"),
    )
    total = segmented.agg(F.count(F.lit(1)).alias("_all"))
    return attach_total(per_segment, total).select(
        "rfm_segment",
        F.col("customers").cast("long").alias("customers"),
        percent("customers", "_all").alias("share"),
        F.col("_revenue_double").cast("double").alias("revenue"),
        F.col("mean_recency_days").cast("double").alias("mean_recency_days"),
        F.col("mean_frequency").cast("double").alias("mean_frequency"),
    )
