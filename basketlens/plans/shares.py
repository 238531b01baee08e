"""Order, sales and unit shares by ship mode, segment, place, category and product,
with top-n and drill-down within a parent level.

Distinct counts (orders, product-orders) are two aggregations: the first shuffle is
keyed by the dimension *and* the order, so no dimension value -- however hot -- is
gathered in one task before the counts are reduced. Store-wide totals are one-row
aggregates broadcast to the groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import as_double, exact_round_percent, percent
from basketlens.operators.ranking import materialize
from basketlens.operators.selection import argmax_cascade, attach_total, top_n
from basketlens.plans.customers import CUSTOMER, order_mark

ORDER_KEY = ["customer_id", "order_id"]
PRODUCT_ORDER_KEY = ["product_id", "customer_id", "order_id"]


def _mark(dims: list[str], key: list[str]) -> str:
    return order_mark([*dims, *[c for c in key if c not in ORDER_KEY]])


def distinct_count_by(lines: DataFrame, dims: list[str], key: list[str], out: str) -> DataFrame:
    """Number of distinct ``key`` tuples per ``dims`` group: a sum, if the lines are marked."""
    mark = _mark(dims, key)
    if mark in lines.columns:
        return lines.groupBy(*dims).agg(F.sum(mark).cast("long").alias(out))
    return lines.select(*dims, *key).distinct().groupBy(*dims).agg(F.count(F.lit(1)).cast("long").alias(out))


def distinct_total(lines: DataFrame, key: list[str], out: str) -> DataFrame:
    """One-row frame: number of distinct ``key`` tuples."""
    if _mark([], key) in lines.columns:
        return lines.agg(F.coalesce(F.sum(_mark([], key)), F.lit(0)).cast("long").alias(out))
    return lines.select(*key).distinct().agg(F.count(F.lit(1)).cast("long").alias(out))


#: The groups that the business report counts orders by.
REPORTED = (["ship_mode"], ["segment"], ["region"], ["country"], ["country", "state"], ["state", "city"], ["city"])
#: What the report counts by order, for ``plans.activity`` to mark.
REPORTED_MARKS = [*REPORTED, ["product_name"], ["product_id"], ["category", "product_id"], ["category", "sub_category", "product_id"]]


def _grouping(dims: list[str], group: list[str]) -> int:
    """The grouping id of ``group`` among ``dims`` and the columns of an order."""
    return int("".join("0" if d in group else "1" for d in dims) + "0" * len(ORDER_KEY), 2)


@dataclass(frozen=True)
class OrderCounts:
    """Distinct orders, sales and units for several groupings, from one pass over the lines.

    Takes the place of the lines in every share of orders below.
    """

    counts: DataFrame
    groups: tuple[list[str], ...]

    @classmethod
    def of(cls, lines: DataFrame, groups: tuple[list[str], ...] = REPORTED) -> OrderCounts:
        """Counts and writes the groups, and the store as a whole. One aggregate covers all
        groupings by order and one counts the orders, so no group is gathered in a task."""
        dims = list(dict.fromkeys(d for group in groups for d in group))
        if all(order_mark(group) in lines.columns for group in (*groups, [])):
            return cls(materialize(cls._of_marked(lines, groups, dims)), groups)
        # Most lines of an order agree in all of these.
        orders = lines.groupBy(*ORDER_KEY, *dims).agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"))
        sets = [[*group, *ORDER_KEY] for group in (*groups, [])]
        per_order = orders.groupingSets(sets, *dims, *ORDER_KEY).agg(
            F.grouping_id(*dims, *ORDER_KEY).alias("grouping"), F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity")
        )
        counts = per_order.groupBy("grouping", *dims).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity")
        )
        return cls(materialize(counts), groups)

    @staticmethod
    def _of_marked(lines: DataFrame, groups: tuple[list[str], ...], dims: list[str]) -> DataFrame:
        """The same counts as sums of the marks, which are reduced before they are shuffled."""
        sets = [*groups, []]
        marks = [F.sum(order_mark(group)).alias(f"_{i}") for i, group in enumerate(sets)]
        sums = lines.groupingSets(sets, *dims).agg(
            # As if the order's columns were grouped by as well.
            (F.grouping_id(*dims) * 2 ** len(ORDER_KEY)).alias("grouping"), *marks, F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity")
        )
        orders = F.coalesce(*[F.when(F.col("grouping") == _grouping(dims, group), F.col(f"_{i}")) for i, group in enumerate(sets)])
        return sums.select("grouping", *dims, orders.alias("orders"), "sales", "quantity")

    def by(self, group: list[str]) -> DataFrame:
        """The ``group``'s columns with orders, sales and quantity; one row for no columns."""
        dims = [c for c in self.counts.columns if c not in ("grouping", "orders", "sales", "quantity")]
        return self.counts.where(F.col("grouping") == _grouping(dims, group)).select(*group, "orders", "sales", "quantity")


def _orders_by(lines: DataFrame | OrderCounts, dims: list[str]) -> DataFrame:
    if isinstance(lines, OrderCounts):
        return lines.by(dims).select(*dims, "orders")
    return distinct_count_by(lines, dims, ORDER_KEY, "orders")


def _all_orders(lines: DataFrame | OrderCounts) -> DataFrame:
    """One row: the store's number of orders, as ``_all``."""
    if isinstance(lines, OrderCounts):
        return lines.by([]).agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("_all"))
    return distinct_total(lines, ORDER_KEY, "_all")


def _rounded_share(measure: str, total: str) -> Column:
    return exact_round_percent(F.col(measure), F.col(total), half_even=True).cast("double")


def order_share(lines: DataFrame, dim: str) -> DataFrame:
    """Orders per ``dim`` value and their percentage of all orders, rounded half to even."""
    out = attach_total(_orders_by(lines, [dim]), _all_orders(lines))
    return out.select(dim, "orders", _rounded_share("orders", "_all").alias("percentage"))


def measure_share(lines: DataFrame, dim: str, measure: str, out_type: str) -> DataFrame:
    """Sum of ``measure`` per ``dim`` value and its percentage of the total, rounded
    half to even in exact arithmetic."""
    sums = lines.groupBy(dim).agg(F.sum(measure).alias("_m"))
    out = attach_total(sums, lines.agg(F.sum(measure).alias("_all")))
    return out.select(
        dim, F.col("_m").cast(out_type).alias(measure), _rounded_share("_m", "_all").alias("percentage")
    )


def ship_mode_order_share(lines: DataFrame) -> DataFrame:
    return order_share(lines, "ship_mode")


def segment_order_share(lines: DataFrame) -> DataFrame:
    return order_share(lines, "segment")


def segment_sales_share(lines: DataFrame) -> DataFrame:
    return measure_share(lines, "segment", "sales", "double")


def segment_quantity_share(lines: DataFrame) -> DataFrame:
    return measure_share(lines, "segment", "quantity", "long")


def top_by_orders(lines: DataFrame, dims: list[str], n: int, within: list[str] | None = None) -> DataFrame:
    """Top ``n`` ``dims`` groups by distinct orders (within each ``within`` group when
    given), ties to the smallest name; percentage of all orders of the store."""
    leaf = [d for d in dims if d not in (within or [])]
    kept = top_n(_orders_by(lines, dims), n, [("orders", "desc")], leaf, within=within)
    out = attach_total(kept, _all_orders(lines))
    return out.select(*dims, "orders", percent("orders", "_all").alias("percentage"))


def top_regions_by_orders(lines: DataFrame, n: int = 5) -> DataFrame:
    return top_by_orders(lines, ["region"], n)


def top_countries_by_orders(lines: DataFrame, n: int = 3) -> DataFrame:
    return top_by_orders(lines, ["country"], n)


def top_states_in_country(lines: DataFrame, n: int = 3) -> DataFrame:
    return top_by_orders(lines, ["country", "state"], n, within=["country"])


def top_city_in_state(lines: DataFrame) -> DataFrame:
    return top_by_orders(lines, ["state", "city"], 1, within=["state"])


def top_cities_by_orders(lines: DataFrame, n: int = 5) -> DataFrame:
    return top_by_orders(lines, ["city"], n)


def top_by_product_orders(lines: DataFrame, dims: list[str], n: int, within: list[str] | None = None) -> DataFrame:
    """Top ``n`` groups by distinct product-orders, percentage of all product-orders."""
    counts = distinct_count_by(lines, dims, PRODUCT_ORDER_KEY, "product_orders")
    leaf = [d for d in dims if d not in (within or [])]
    kept = top_n(counts, n, [("product_orders", "desc")], leaf, within=within)
    out = attach_total(kept, distinct_total(lines, PRODUCT_ORDER_KEY, "_all"))
    return out.select(*dims, "product_orders", percent("product_orders", "_all").alias("percentage"))


def top_categories_by_orders(lines: DataFrame, n: int = 5) -> DataFrame:
    return top_by_product_orders(lines, ["category"], n)


def top_subcategories_in_category(lines: DataFrame, n: int = 3) -> DataFrame:
    return top_by_product_orders(lines, ["category", "sub_category"], n, within=["category"])


def top_products_by_orders(lines: DataFrame, n: int = 5) -> DataFrame:
    """Top product names by distinct orders, against all product-orders (mixed units,
    kept as the business report defines it)."""
    counts = distinct_count_by(lines, ["product_name"], ORDER_KEY, "orders")
    kept = top_n(counts, n, [("orders", "desc")], ["product_name"])
    out = attach_total(kept, distinct_total(lines, PRODUCT_ORDER_KEY, "_all"))
    return out.select("product_name", "orders", percent("orders", "_all").alias("percentage"))


def top_products_by_sales(lines: DataFrame, n: int = 5) -> DataFrame:
    sums = lines.groupBy("product_name").agg(F.sum("sales").alias("_s"))
    kept = top_n(sums, n, [("_s", "desc")], ["product_name"])
    out = attach_total(kept, lines.agg(F.sum("sales").alias("_all")))
    return out.select("product_name", as_double("_s").alias("sales"), percent("_s", "_all").alias("percentage"))


def top_products_on_discount(lines: DataFrame, n: int = 5) -> DataFrame:
    discounted = lines.where(F.col("discount") > 0)
    sums = discounted.groupBy("product_name").agg(F.sum("sales").alias("_s"))
    kept = top_n(sums, n, [("_s", "desc")], ["product_name"])
    out = attach_total(kept, discounted.agg(F.sum("sales").alias("_all")))
    return out.select(
        "product_name", as_double("_s").alias("discounted_sales"), percent("_s", "_all").alias("percentage")
    )


def top_product_per_country(lines: DataFrame) -> DataFrame:
    """Best-selling product name per country and its share of the country's sales."""
    sums = lines.groupBy("country", "product_name").agg(F.sum("sales").alias("_s"))
    best = argmax_cascade(sums, ["country"], ["product_name"], [("_s", "desc")], ties=False)
    country_sales = sums.groupBy("country").agg(F.sum("_s").alias("_c"))
    return best.join(country_sales, "country").select(
        "country", "product_name", as_double("_s").alias("sales"), percent("_s", "_c").alias("share")
    )


GEO_LEVELS = ["region", "country", "state", "city"]


def geo_drilldown_order_share(lines: DataFrame) -> DataFrame:
    """Orders at every level of region > country > state > city, with shares of all
    orders and of the parent group; columns below a level are null."""
    places = lines.select(*GEO_LEVELS, *ORDER_KEY).distinct()
    total = distinct_total(lines, ORDER_KEY, "_all")
    levels = []
    for depth, level in enumerate(GEO_LEVELS):
        dims = GEO_LEVELS[: depth + 1]
        counts = places.select(*dims, *ORDER_KEY).distinct().groupBy(*dims).agg(F.count(F.lit(1)).alias("orders"))
        levels.append((level, dims, counts))
    frames = []
    for depth, (level, dims, counts) in enumerate(levels):
        if depth == 0:
            withparent = attach_total(counts, total).withColumn("_parent", F.col("_all"))
        else:
            parent_dims, parent_counts = levels[depth - 1][1], levels[depth - 1][2]
            withparent = attach_total(
                counts.join(parent_counts.withColumnRenamed("orders", "_parent"), parent_dims), total
            )
        frames.append(
            withparent.select(
                F.lit(level).alias("level"),
                *[(F.col(c) if c in dims else F.lit(None).cast("string")).alias(c) for c in GEO_LEVELS],
                F.col("orders").cast("long").alias("orders"),
                percent("orders", "_all").alias("share_of_all"),
                percent("orders", "_parent").alias("share_of_parent"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def category_affinity(lines: DataFrame) -> DataFrame:
    """Sub-categories bought in the same order: orders with both, support and lift.

    Orders with the same set of sub-categories are counted together first, so pairs are
    formed once for each different set and not for each order.
    """
    baskets = lines.groupBy(CUSTOMER, "order_id").agg(F.array_sort(F.collect_set("sub_category")).alias("items"))
    kinds = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("_orders"))
    # Each item with itself and the later ones; the pair of two nulls counts all orders.
    pairs = F.flatten(
        F.transform("items", lambda a: F.transform(F.filter("items", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    every = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counted = kinds.select(F.explode(F.concat(pairs, every)).alias("_pair"), "_orders")
    # One row per pair of sub-categories, read four times below.
    counts = materialize(counted.groupBy("_pair.a", "_pair.b").agg(F.sum("_orders").alias("_n")))
    alone = counts.where("a = b")
    joined = (
        counts.where("a < b")
        .join(alone.select("a", F.col("_n").alias("_with_a")), "a")
        .join(alone.select("b", F.col("_n").alias("_with_b")), "b")
    )
    all_orders = as_double("_all")
    return attach_total(joined, counts.where("a IS NULL").agg(F.max("_n").alias("_all"))).select(
        F.col("a").alias("sub_category_a"),
        F.col("b").alias("sub_category_b"),
        F.col("_n").cast("long").alias("pair_orders"),
        (F.col("_n") / all_orders).alias("support"),
        (F.col("_n") * all_orders / (as_double("_with_a") * as_double("_with_b"))).alias("lift"),
    )
