"""Star schema of the sales reports: current order lines as facts, with keys of the
customer, product and place tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import order_uid

PLACE = ["region", "country", "state", "city"]
# Fact column and the column it refers to, by dimension table.
KEYS = {
    "customers": ("customer_id", "customer_id"),
    "products": ("product_key", "product_id"),
    "places": ("place_key", "geo_id"),
}


def sales_facts(current: DataFrame, catalog: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """One row per current line. A product or place that its table lacks gives a null key;
    of several rows for one place the smallest id counts."""
    products = catalog.select("product_id", F.col("product_id").alias("product_key")).distinct()
    places = geo_areas.groupBy(*PLACE).agg(F.min("geo_id").alias("place_key"))
    return (
        current.join(products, "product_id", "left")
        .join(places, PLACE, "left")
        .select(
            "row_id", order_uid().alias("order_uid"), "customer_id", "product_key", "place_key", "order_date",
            "ship_date", "ship_mode", "quantity", "discount", "sales", "profit",
        )
    )


def unmatched_keys(facts: DataFrame, dimension: DataFrame, fact_key: str, key: str) -> DataFrame:
    """The keys of ``facts`` that do not occur exactly once in ``dimension``."""
    once = dimension.groupBy(F.col(key).alias(fact_key)).count().where("count = 1")
    used = facts.select(fact_key).where(F.col(fact_key).isNotNull()).distinct()
    return used.join(once, fact_key, "left_anti")


def unknown_counts(facts: DataFrame) -> DataFrame:
    """One row: facts, and how many of them have no known product or place."""
    return facts.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("product_key").isNull()).alias("without_product"),
        F.count_if(F.col("place_key").isNull()).alias("without_place"),
    )
