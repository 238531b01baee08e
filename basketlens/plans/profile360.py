"""The customer profile: one row per customer joining every customer metric.

All components are aggregates keyed by ``customer_id``; they are combined with left
joins from the basic metrics (every customer with lines). Components that keep ties
(favourite category, home country, state, city) contribute one row per customer here:
the tied value smallest in binary order.

The components derive from marked lines (``plans.activity``), which are shuffled and written
once; each component reads its own columns of them and shuffles sums per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.columns import ratio
from basketlens.plans import activity, customers, preferences, scores
from basketlens.plans.customers import CUSTOMER

PROFILE_COLUMNS = [
    "customer_id", "customer_name", "customer_segment", "total_profit", "total_revenue", "total_transactions",
    "average_order_value", "average_order_profit", "average_products_purchased_per_order",
    "average_revenue_per_product", "average_profit_per_product", "date_first_transaction",
    "date_last_transaction", "days_last_transaction", "median_days_bw_transaction", "recency_score",
    "frequency_score", "revenue_score", "rfm_score", "rfm_segment", "profitability_group", "shopper_type",
    "sales_category", "sales_sub_category", "most_frequently_purchased_category",
    "most_frequently_purchased_sub_category", "ship_mode", "region", "country", "state", "city",
    "avg_shipping_hours", "multiple_products_per_order_percentage", "growth_rate", "year",
]

# Columns of the order lines the profile reads.
PROFILE_LINE_COLUMNS = [
    "row_id", "customer_id", "customer_name", "segment", "order_id", "order_date", "ship_date", "ship_mode",
    "region", "country", "state", "city", "product_id", "product_name", "category", "sub_category",
    "sales", "quantity", "discount", "profit",
]

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("total_profit", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("average_order_value", T.DoubleType()),
        T.StructField("average_order_profit", T.DoubleType()),
        T.StructField("average_products_purchased_per_order", T.DoubleType()),
        T.StructField("average_revenue_per_product", T.DoubleType()),
        T.StructField("average_profit_per_product", T.DoubleType()),
        T.StructField("date_first_transaction", T.DateType()),
        T.StructField("date_last_transaction", T.DateType()),
        T.StructField("days_last_transaction", T.LongType()),
        T.StructField("median_days_bw_transaction", T.DoubleType()),
        T.StructField("recency_score", T.IntegerType()),
        T.StructField("frequency_score", T.IntegerType()),
        T.StructField("revenue_score", T.IntegerType()),
        T.StructField("rfm_score", T.IntegerType()),
        T.StructField("rfm_segment", T.StringType()),
        T.StructField("profitability_group", T.StringType()),
        T.StructField("shopper_type", T.StringType()),
        T.StructField("sales_category", T.StringType()),
        T.StructField("sales_sub_category", T.StringType()),
        T.StructField("most_frequently_purchased_category", T.StringType()),
        T.StructField("most_frequently_purchased_sub_category", T.StringType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("avg_shipping_hours", T.DoubleType()),
        T.StructField("multiple_products_per_order_percentage", T.DoubleType()),
        T.StructField("growth_rate", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)


def customer_360(lines: DataFrame, code_segments: DataFrame, as_of: dt.date) -> DataFrame:
    """The one-row-per-customer profile of order lines, copies counted once."""
    return profile_of(activity.Activity.marked_lines(lines, "customer_360"), code_segments, as_of)


def profile_of(summed: activity.Activity, code_segments: DataFrame, as_of: dt.date) -> DataFrame:
    scored = scores.score_customers(activity.score_inputs(summed), code_segments, as_of)
    return activity.customer_facts(summed, as_of).join(scored, CUSTOMER, "left").select(*PROFILE_COLUMNS)


def customer_360_sql(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """The warehouse-SQL composition of the profile: inner joins of the SQL-form blocks
    (NTILE scores and groups, fewest-orders location block, all tied top-spend pairs),
    so a customer with tied top-spend pairs has several rows."""
    summed = activity.Activity.marked_lines(lines, "customer_360_sql")
    lines = summed.orders
    basic = activity.basic_metrics(summed, as_of).select(
        CUSTOMER, "customer_name", "customer_segment", "total_profit", "total_revenue", "total_transactions",
        "average_order_value", "average_order_profit", "average_products_purchased_per_order",
        "average_revenue_per_product", "average_profit_per_product", "date_first_transaction",
        "date_last_transaction", "days_last_transaction",
    )
    rfm = scores.rfm_scores_ntile(summed.orders, as_of).select(
        CUSTOMER, "recency_tile", "frequency_tile", "revenue_tile", "rfm_code",
        scores.ntile_segment("recency_tile").alias("rfm_segment"),
    )
    profit = scores.profitability_group_ntile(lines).select(CUSTOMER, "profitability_group")
    blocks = [
        preferences.base_location_sql(summed.orders),
        customers.avg_shipping_hours_two_decimals(lines),
        customers.multi_product_order_pct(summed.baskets),
        preferences.top_spend_category_sql(lines).select(
            CUSTOMER, F.col("category").alias("sales_category"), F.col("sub_category").alias("sales_sub_category"),
            "percent_text",
        ),
        customers.shopper_type(lines).select(CUSTOMER, "shopper_type"),
        customers.median_days_between_orders_unrounded(summed.orders),
        basic,
        customers.customer_sales_growth(summed.orders),
        rfm,
        profit,
    ]
    out = blocks[0]
    for b in blocks[1:]:
        out = out.join(b, CUSTOMER, "inner")
    return out


def filter_customers(profile: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Restrict the profile to the listed customers (a semi join: repeated ids count
    once, unknown ids give no row; a long list is shuffled, not collected)."""
    ids = customer_ids.select(F.col(customer_ids.columns[0]).cast("long").alias(CUSTOMER))
    return profile.join(ids, CUSTOMER, "left_semi")


CSV_OPTIONS = {
    "header": "true", "dateFormat": "M/d/yyyy", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# Stands for a quoted empty text while reading, which Spark would else take for a null.
EMPTY_TEXT = "\u0001"


def write_profile_csv(profile: DataFrame, path: str) -> None:
    """Write the profile as header CSV text with month/day/year dates (no leading zeros)."""
    writer = profile.select(*PROFILE_COLUMNS).write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported profile back with its declared schema. Blanks around a text and
    the difference between an empty text and a missing one are kept."""
    reader = spark.read.schema(PROFILE_SCHEMA).option("mode", "FAILFAST").option("emptyValue", EMPTY_TEXT)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    texts = {f.name for f in PROFILE_SCHEMA if isinstance(f.dataType, T.StringType)}
    return reader.csv(path).select(
        *[F.when(F.col(c) == EMPTY_TEXT, F.lit("")).otherwise(F.col(c)).alias(c) if c in texts else F.col(c) for c in PROFILE_COLUMNS]
    )


DASHBOARD_FILTERS = ["customer_segment", "rfm_segment", "profitability_group", "shopper_type"]


def dashboard_cube(profile: DataFrame) -> DataFrame:
    """Totals of the profile for every combination of the dashboard's filters.

    ``grouped_by`` names the filters that are set (empty for the store total), so a null in
    one of them is a value of the profile and a null elsewhere an unused filter.
    """
    used = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DASHBOARD_FILTERS])
    totals = profile.cube(*DASHBOARD_FILTERS).agg(
        used.alias("grouped_by"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_profit").alias("total_profit"),
        F.sum("total_transactions").alias("total_transactions"),
    )
    return totals.select(
        "grouped_by", *DASHBOARD_FILTERS, "customers", "total_revenue", "total_profit", "total_transactions",
        ratio("total_revenue", "total_transactions").alias("average_order_value"),
    )
