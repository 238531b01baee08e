"""One function per named job: ``job(spark, tables_dir, **parameters) -> DataFrame``.

Each reads the input tables from ``tables_dir`` (Parquet files named after the
tables), removes re-delivered line copies and runs a plan from ``basketlens.plans``.
Parameters default to the values the business report uses; pass others to re-run for
another period. Jobs that write tables return the written table read back. Given an
``output`` folder they replace the table of an earlier run there (see
``basketlens.sources.versions``); without one they use a fresh folder below the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketlens.plans import churn, customers, history, preferences, profile360, quality, reports, revisions, scores, shares, star
from basketlens.plans.activity import Activity
from basketlens.session import new_output_dir
from basketlens.sources import months
from basketlens.sources.tables import distinct_lines, read_line_revisions, read_order_lines, read_table, written
from basketlens.sources.versions import read_current, read_or_empty, replace_table

AS_OF = dt.date(2025, 1, 31)
CHURN_CUTOFF = dt.date(2024, 1, 1)
GROWTH_YEARS = (2022, 2023, 2024)
RETENTION_YEARS = (2023, 2024)
SEGMENT_DATES = (dt.date(2024, 1, 31), AS_OF)


def lines_of(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct order lines (re-delivered copies once), projected to ``columns``."""
    return distinct_lines(read_order_lines(spark, tables_dir), list(columns) if columns else None)


def written_lines(spark: SparkSession, tables_dir: str, columns: Sequence[str], job: str) -> DataFrame:
    """Distinct order lines written once as Parquet to a fresh folder below the shared
    folder, and read back.

    For jobs that derive many aggregates from the same lines: each aggregate then
    reads only its columns of one deduplicated columnar table, instead of each
    re-reading the raw export and re-shuffling it for the dedupe. The write also cuts
    the lineage, so a lost executor re-reads the table rather than re-running the dedupe.
    """
    return written(lines_of(spark, tables_dir, columns), f"{job}_lines")


BASIC = ["customer_id", "customer_name", "segment", "order_id", "order_date", "product_name", "sales", "profit", "quantity"]
ORDER = ["customer_id", "order_id", "order_date"]


# ---------------------------------------------------------------- customer metrics


def customer_basic_metrics(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return customers.customer_basic_metrics(lines_of(spark, tables_dir, BASIC), as_of)


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_dimension(lines_of(spark, tables_dir, ["customer_id", "customer_name", "segment", "order_id", "order_date"]))


def median_days_between_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.median_days_between_orders(lines_of(spark, tables_dir, ORDER))


def median_days_between_orders_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.median_days_between_orders_unrounded(lines_of(spark, tables_dir, ORDER))


def avg_shipping_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.avg_shipping_hours(lines_of(spark, tables_dir, ["customer_id", "order_date", "ship_date"]))


def avg_shipping_hours_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.avg_shipping_hours_two_decimals(lines_of(spark, tables_dir, ["customer_id", "order_date", "ship_date"]))


def multi_product_order_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.multi_product_order_pct(lines_of(spark, tables_dir, ["customer_id", "order_id", "product_id"]))


def customer_sales_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_sales_growth(lines_of(spark, tables_dir, ["customer_id", "order_date", "sales"]))


def shopper_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.shopper_type(lines_of(spark, tables_dir, ["customer_id", "discount", "quantity", "sales"]))


# ---------------------------------------------------------------- scores

RFM = ["customer_id", "order_id", "order_date", "sales"]


def rfm_scores(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return scores.rfm_scores(lines_of(spark, tables_dir, RFM), as_of)


def rfm_segment(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    segmented = scores.rfm_segment(
        scores.rfm_scores(lines_of(spark, tables_dir, RFM), as_of), read_table(spark, tables_dir, "rfm_code_segments")
    )
    return segmented.select("customer_id", "recency_score", "frequency_score", "revenue_score", "rfm_score", "rfm_segment")


def rfm_segment_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return scores.rfm_segment_summary(
        lines_of(spark, tables_dir, RFM), read_table(spark, tables_dir, "rfm_code_segments"), as_of
    )


def rfm_segment_changes(spark: SparkSession, tables_dir: str, dates: Sequence[dt.date] = SEGMENT_DATES) -> DataFrame:
    """Customers whose RFM segment differs between the two ``dates``."""
    lines = written_lines(spark, tables_dir, RFM, "rfm_segment_changes")
    return scores.rfm_segment_changes(lines, read_table(spark, tables_dir, "rfm_code_segments"), *dates)


def rfm_scores_ntile(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return scores.rfm_scores_ntile(lines_of(spark, tables_dir, RFM), as_of)


def rfm_segment_ntile(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return scores.rfm_segment_ntile(lines_of(spark, tables_dir, ["customer_id", "order_date"]), as_of)


def profitability_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.profitability_group(lines_of(spark, tables_dir, ["customer_id", "product_id", "profit", "quantity"]))


def profitability_group_ntile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.profitability_group_ntile(lines_of(spark, tables_dir, ["customer_id", "profit"]))


def revenue_quantile_groups(spark: SparkSession, tables_dir: str, groups: int = 10) -> DataFrame:
    return scores.revenue_quantile_groups(lines_of(spark, tables_dir, ["customer_id", "sales"]), groups)


def revenue_ntile_global(spark: SparkSession, tables_dir: str, tiles: int = 100) -> DataFrame:
    return scores.revenue_ntile_global(lines_of(spark, tables_dir, ["customer_id", "sales"]), tiles)


# ---------------------------------------------------------------- preferences

SPEND = ["customer_id", "category", "sub_category", "sales"]
ACTIVITY = ["customer_id", "order_id", "quantity", "sales"]


def top_spend_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferences.top_spend_category(lines_of(spark, tables_dir, SPEND))


def top_spend_category_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferences.top_spend_category_sql(lines_of(spark, tables_dir, SPEND))


def favorite_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferences.favorite_category(lines_of(spark, tables_dir, [*ACTIVITY, "category", "sub_category"]))


def favorite_ship_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferences.favorite_ship_mode(lines_of(spark, tables_dir, [*ACTIVITY, "ship_mode"]))


def base_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferences.base_region(lines_of(spark, tables_dir, [*ACTIVITY, "region"]))


def base_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferences.base_country(lines_of(spark, tables_dir, [*ACTIVITY, "country", "state", "city"]))


def base_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferences.base_state(lines_of(spark, tables_dir, [*ACTIVITY, "state", "city"]))


def base_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferences.base_city(lines_of(spark, tables_dir, [*ACTIVITY, "city"]))


def base_location_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferences.base_location_sql(lines_of(spark, tables_dir, [*ACTIVITY, *preferences.LOCATION_KEYS]))


# ---------------------------------------------------------------- customer profile


def build_customer_360(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The profile as a plan over the written distinct lines (the profile itself is
    not written)."""
    lines = read_order_lines(spark, tables_dir).select(*profile360.PROFILE_LINE_COLUMNS)
    return profile360.customer_360(lines, read_table(spark, tables_dir, "rfm_code_segments"), as_of)


def customer_360(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, output: str | None = None) -> DataFrame:
    """Build the profile, write it (replacing the earlier version of the table
    ``output``) and return the written table. Read it later with
    ``versions.read_current``."""
    return replace_table(build_customer_360(spark, tables_dir, as_of), output or new_output_dir(spark, "customer_360"))


def customer_360_sql(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    lines = read_order_lines(spark, tables_dir).select(*profile360.PROFILE_LINE_COLUMNS)
    return profile360.customer_360_sql(lines, as_of)


def customer_360_csv_export(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, output: str | None = None) -> DataFrame:
    """Export the profile as header CSV with M/d/yyyy dates and read it back with its
    declared schema, returning the columns the report consumes."""
    path = output or new_output_dir(spark, "customer_360_csv")
    profile360.write_profile_csv(build_customer_360(spark, tables_dir, as_of), path)
    return profile360.read_profile_csv(spark, path).select(
        "customer_id", "total_transactions", "average_order_value", "date_first_transaction",
        "date_last_transaction", "shopper_type",
    )


def customer_dashboard_cube(
    spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, profile_table: str | None = None, output: str | None = None
) -> DataFrame:
    """Write the dashboard's totals for every combination of its filters, taken from the
    written customer profile ``profile_table`` (built first when none is named)."""
    profile = read_current(spark, profile_table) if profile_table else customer_360(spark, tables_dir, as_of)
    return replace_table(profile360.dashboard_cube(profile), output or new_output_dir(spark, "customer_dashboard"))


def filter_customers_360(profile: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """The rows of the written profile for the listed customers (``customer_ids``: one
    column of ids)."""
    return profile360.filter_customers(profile, customer_ids).select("customer_id", "total_revenue", "total_transactions", "rfm_segment", "shopper_type")


# ---------------------------------------------------------------- reports


def yearly_sales_growth(
    spark: SparkSession, tables_dir: str, years: Sequence[int] = GROWTH_YEARS, by_month: str | None = None
) -> DataFrame:
    """``by_month`` names a table of ``load_order_months`` to read instead of the raw export."""
    lines = months.read_months(spark, by_month) if by_month else lines_of(spark, tables_dir, ["order_date", "sales"])
    return reports.yearly_sales_growth(lines, years)


def sales_growth_by_region(spark: SparkSession, tables_dir: str, years: Sequence[int] = GROWTH_YEARS) -> DataFrame:
    return reports.sales_growth_by_region(lines_of(spark, tables_dir, ["region", "order_date", "sales"]), years)


def yearly_sales_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.yearly_sales_bridge(lines_of(spark, tables_dir, ["customer_id", "order_date", "sales"]))


def customer_month_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write every customer's months, replacing the table of an earlier run in ``output``."""
    lines = lines_of(spark, tables_dir, ["customer_id", "order_id", "order_date", "sales", "profit"])
    return replace_table(history.customer_month_history(lines), output or new_output_dir(spark, "customer_months"))


CLOSINGS = T.StructType([T.StructField("month", T.DateType()), T.StructField("reported_sales", T.DecimalType(28, 4))])


def month_end_close(spark: SparkSession, tables_dir: str, output: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Write the closing figure of each month that is closed by ``now`` (the present time if not
    given) to ``closings`` below ``output``, and compare the figures with today's lines. Figures
    that are written already are kept, whatever the lines say now."""
    closings = f"{output or new_output_dir(spark, 'month_end_close')}/closings"
    figures = written(history.month_end_close(lines_of(spark, tables_dir), read_line_revisions(spark, tables_dir)), "month_end_figures")
    due = history.closings_to_write(figures, read_or_empty(spark, closings, CLOSINGS), now or dt.datetime.now(dt.timezone.utc))
    due.write.mode("append").parquet(closings)
    return history.with_closings(figures, read_or_empty(spark, closings, CLOSINGS))


def churn_rate(spark: SparkSession, tables_dir: str, cutoff: dt.date = CHURN_CUTOFF) -> DataFrame:
    return reports.churn_rate(lines_of(spark, tables_dir, ["customer_id", "order_date"]), cutoff)


def churn_risk_scores(
    spark: SparkSession, tables_dir: str, cutoff: dt.date = CHURN_CUTOFF, output: str | None = None
) -> DataFrame:
    """Train on the years before ``cutoff`` and score every customer known by then.

    Writes the model (``model/``, a new folder per run; none if the history is too short to
    train one), the scores and their quality
    figures below ``output``; returns the scores.
    """
    base = output or new_output_dir(spark, "churn_risk")
    lines = written_lines(spark, tables_dir, ["customer_id", "order_date"], "churn_risk")
    model = churn.train_churn_model(lines, cutoff)
    if not isinstance(model, float):
        model.save(f"{base}/model/{uuid.uuid4().hex}")
    found = replace_table(churn.score_churn(lines, model, cutoff), f"{base}/scores")
    replace_table(churn.churn_quality(found), f"{base}/quality")
    return found


def churn_by_segment(spark: SparkSession, tables_dir: str, cutoff: dt.date = CHURN_CUTOFF) -> DataFrame:
    return reports.churn_by_segment(lines_of(spark, tables_dir, ["customer_id", "order_date", "segment"]), cutoff)


def ncrr(
    spark: SparkSession, tables_dir: str, years: Sequence[int] = RETENTION_YEARS, by_month: str | None = None
) -> DataFrame:
    """``by_month`` names a table of ``load_order_months`` to read instead of the raw export."""
    lines = months.read_months(spark, by_month) if by_month else lines_of(spark, tables_dir, ["customer_id", "order_date", "sales"])
    return reports.ncrr(lines, years[0], years[1])


def ncrr_strict(spark: SparkSession, tables_dir: str, years: Sequence[int] = RETENTION_YEARS) -> DataFrame:
    return reports.ncrr_strict(lines_of(spark, tables_dir, ["customer_id", "order_date", "sales"]), years[0], years[1])


CLV = ["customer_id", "order_id", "order_date", "sales"]


def clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clv(lines_of(spark, tables_dir, CLV))


def clv_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clv_by_segment(lines_of(spark, tables_dir, [*CLV, "segment"]))


def avg_orders_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.avg_orders_per_year(lines_of(spark, tables_dir, CLV))


PRICED = ["customer_id", "order_id", "sales", "quantity"]


def high_priced_order_pct(spark: SparkSession, tables_dir: str, lines_per_group: int = 150) -> DataFrame:
    return reports.high_priced_order_pct(written_lines(spark, tables_dir, PRICED, "high_priced"), lines_per_group)


def high_priced_band(spark: SparkSession, tables_dir: str, lines_per_group: int = 150) -> DataFrame:
    return reports.high_priced_band(written_lines(spark, tables_dir, PRICED, "high_priced"), lines_per_group)


def approx_high_priced_order_pct(spark: SparkSession, tables_dir: str, lines_per_group: int = 150) -> DataFrame:
    return reports.approx_high_priced_order_pct(lines_of(spark, tables_dir, PRICED), lines_per_group)


def shopper_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shopper_type_share(lines_of(spark, tables_dir, ["customer_id", "discount", "quantity", "sales"]))


def shopper_type_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shopper_type_by_segment(lines_of(spark, tables_dir, ["customer_id", "discount", "quantity", "sales", "segment"]))


def avg_discount_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.avg_discount_per_order(lines_of(spark, tables_dir, ["customer_id", "order_id", "discount"]))


def profit_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.profit_margin(lines_of(spark, tables_dir, ["sales", "profit"]))


def first_year_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.first_year_cohort_retention(lines_of(spark, tables_dir, ["customer_id", "order_date", "sales"]))


def discount_margin_by_subcategory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.discount_margin_by_subcategory(
        lines_of(spark, tables_dir, ["category", "sub_category", "discount", "sales", "profit"])
    )


def monthly_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_sales_by_category(
        lines_of(spark, tables_dir, ["customer_id", "order_id", "order_date", "category", "sales", "quantity", "profit"])
    )


def database_report_run(
    spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, profile_table: str | None = None
) -> DataFrame:
    """The whole business report as one long table ``(report, item, metric, value)``.

    Lifetime value and shopper types come from the written customer profile
    ``profile_table`` (built as of ``as_of`` when none is named); growth, churn,
    retention, margin, discount use, high-priced orders and the order shares from the
    distinct lines.
    """
    raw = read_order_lines(spark, tables_dir).select(*profile360.PROFILE_LINE_COLUMNS)
    marked = Activity.marked_lines(raw, "database_report", shares.REPORTED_MARKS)
    lines = marked.orders
    if profile_table:
        profile = read_current(spark, profile_table)
    else:
        codes = read_table(spark, tables_dir, "rfm_code_segments")
        profile = replace_table(profile360.profile_of(marked, codes, as_of), new_output_dir(spark, "customer_360"))
    orders = shares.OrderCounts.of(lines)
    frames = {
        "yearly_sales_growth": reports.yearly_sales_growth(lines, GROWTH_YEARS),
        "churn_rate": reports.churn_rate(lines, CHURN_CUTOFF),
        "ncrr": reports.ncrr(lines, *RETENTION_YEARS),
        "ncrr_strict": reports.ncrr_strict(lines, *RETENTION_YEARS),
        "clv": reports.clv_of_profile(profile, lines),
        "profit_margin": reports.profit_margin(lines),
        "avg_discount_per_order": reports.avg_discount_per_order(lines),
        "high_priced_order_pct": reports.high_priced_order_pct(lines),
        "high_priced_band": reports.high_priced_band(lines),
        "shopper_type_share": reports.shopper_type_share_of(profile),
        "ship_mode_order_share": shares.ship_mode_order_share(orders),
        "segment_order_share": shares.segment_order_share(orders),
        "segment_sales_share": shares.segment_sales_share(orders.by(["segment"])),
        "segment_quantity_share": shares.segment_quantity_share(orders.by(["segment"])),
        "top_regions_by_orders": shares.top_regions_by_orders(orders),
        "top_countries_by_orders": shares.top_countries_by_orders(orders),
        "top_states_in_country": shares.top_states_in_country(orders),
        "top_city_in_state": shares.top_city_in_state(orders),
        "top_cities_by_orders": shares.top_cities_by_orders(orders),
        "top_categories_by_orders": shares.top_categories_by_orders(lines),
        "top_subcategories_in_category": shares.top_subcategories_in_category(lines),
        "top_products_by_orders": shares.top_products_by_orders(lines),
        "top_products_by_sales": shares.top_products_by_sales(lines),
        "top_products_on_discount": shares.top_products_on_discount(lines),
    }
    return reports.report_metrics(frames)


# ---------------------------------------------------------------- shares

ORDERS_BY = ["customer_id", "order_id"]


def ship_mode_order_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.ship_mode_order_share(lines_of(spark, tables_dir, [*ORDERS_BY, "ship_mode"]))


def segment_order_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.segment_order_share(lines_of(spark, tables_dir, [*ORDERS_BY, "segment"]))


def segment_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.segment_sales_share(lines_of(spark, tables_dir, ["segment", "sales"]))


def segment_quantity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.segment_quantity_share(lines_of(spark, tables_dir, ["segment", "quantity"]))


def top_regions_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.top_regions_by_orders(lines_of(spark, tables_dir, [*ORDERS_BY, "region"]))


def top_countries_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.top_countries_by_orders(lines_of(spark, tables_dir, [*ORDERS_BY, "country"]))


def top_states_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.top_states_in_country(lines_of(spark, tables_dir, [*ORDERS_BY, "country", "state"]))


def top_city_in_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.top_city_in_state(lines_of(spark, tables_dir, [*ORDERS_BY, "state", "city"]))


def top_cities_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.top_cities_by_orders(lines_of(spark, tables_dir, [*ORDERS_BY, "city"]))


PRODUCT_ORDERS = ["customer_id", "order_id", "product_id"]


def top_categories_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.top_categories_by_orders(lines_of(spark, tables_dir, [*PRODUCT_ORDERS, "category"]))


def top_subcategories_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.top_subcategories_in_category(lines_of(spark, tables_dir, [*PRODUCT_ORDERS, "category", "sub_category"]))


def top_products_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.top_products_by_orders(lines_of(spark, tables_dir, [*PRODUCT_ORDERS, "product_name"]))


def top_products_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.top_products_by_sales(lines_of(spark, tables_dir, ["product_name", "sales"]))


def top_products_on_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.top_products_on_discount(lines_of(spark, tables_dir, ["product_name", "sales", "discount"]))


def category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.category_affinity(lines_of(spark, tables_dir, [*ORDERS_BY, "sub_category"]))


def top_product_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.top_product_per_country(lines_of(spark, tables_dir, ["country", "product_name", "sales"]))


def geo_drilldown_order_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.geo_drilldown_order_share(lines_of(spark, tables_dir, [*ORDERS_BY, *shares.GEO_LEVELS]))


# ---------------------------------------------------------------- ingestion and quality


def ingest_order_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the clean line table (and the quarantine table beside it); return the
    clean table read back."""
    base = output or new_output_dir(spark, "ingest")
    return quality.ingest(lines_of(spark, tables_dir), f"{base}/order_lines_clean", f"{base}/order_lines_quarantine")[0]


def load_order_months(
    spark: SparkSession, tables_dir: str, table: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Write the clean lines to ``table``, partitioned by order month, and return all of it.

    With ``first`` and ``last`` (the first and the last day of months) only these months are
    read from the export and replaced, as when late lines have come in for them.
    """
    raw = read_order_lines(spark, tables_dir)
    if first or last:
        raw = months.in_dates(raw, first or dt.date.min, last or dt.date.max)
    months.replace_months(quality.clean_lines(distinct_lines(raw)), table)
    return months.read_months(spark, table)


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Run the ingestion and return the quarantine table it wrote."""
    base = output or new_output_dir(spark, "ingest")
    return quality.ingest(lines_of(spark, tables_dir), f"{base}/order_lines_clean", f"{base}/order_lines_quarantine")[1]


def profile_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.profile_columns(read_order_lines(spark, tables_dir))


def approx_profile_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_profile_columns(read_order_lines(spark, tables_dir))


def approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_customers_by_country(read_order_lines(spark, tables_dir).select("country", "customer_id"))


def approx_order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_order_value_percentiles(lines_of(spark, tables_dir, ["customer_id", "order_id", "sales"]))


def validate_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_geography(
        lines_of(spark, tables_dir, ["region", "country", "state", "city"]), read_table(spark, tables_dir, "geo_areas")
    )


def validate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_catalog(
        lines_of(spark, tables_dir, ["product_id", "category", "sub_category", "product_name"]),
        read_table(spark, tables_dir, "product_catalog"),
    )


def shared_order_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_order_numbers(lines_of(spark, tables_dir, ["order_id", "customer_id", "order_date"]))


def late_arrivals_by_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals_by_load_day(lines_of(spark, tables_dir, ["loaded_at", "order_date"]))


# ---------------------------------------------------------------- corrections


def lines_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct full order lines, hash-partitioned by ``row_id``.

    The dedupe runs on that partitioning (copies share their row_id), so a later join
    on ``row_id`` reuses it instead of shuffling the lines a second time. Row ids are
    unique but for copies, so the partitions stay even whatever the customer skew.
    """
    return distinct_lines(read_order_lines(spark, tables_dir).repartition("row_id"))


def current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.apply_line_revisions(lines_by_row(spark, tables_dir), read_line_revisions(spark, tables_dir))


def apply_line_revisions(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the current line table and the count of revisions naming unknown lines
    (side output) next to it; return the current lines read back."""
    base = output or new_output_dir(spark, "revisions")
    revs = read_line_revisions(spark, tables_dir)
    # Copies of a line don't matter here, so only the row ids of the export are read again.
    row_ids = read_order_lines(spark, tables_dir).select("row_id")
    replace_table(revisions.unknown_revisions(row_ids, revs), f"{base}/unknown_revisions")
    return replace_table(revisions.apply_line_revisions(lines_by_row(spark, tables_dir), revs), f"{base}/order_lines_current")


def customer_totals_after_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.customer_totals(current_lines(spark, tables_dir))


def sales_star_schema(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the star schema of the sales reports and return its facts.

    The tables ``customers``, ``products``, ``places``, ``facts`` and ``unknown`` (facts without
    a known product or place) below ``output`` replace those of an earlier run. Stops before
    the facts are replaced if a key does not occur exactly once in its table.
    """
    base = output or new_output_dir(spark, "sales_star")
    catalog, areas = (read_table(spark, tables_dir, name) for name in ("product_catalog", "geo_areas"))
    dimensions = {
        "customers": replace_table(customer_dimension(spark, tables_dir), f"{base}/customers"),
        "products": replace_table(catalog, f"{base}/products"),
        "places": replace_table(areas, f"{base}/places"),
    }
    path = new_output_dir(spark, "sales_facts")
    star.sales_facts(current_lines(spark, tables_dir), catalog, areas).write.parquet(path)
    facts = spark.read.parquet(path)
    for name, keys in star.KEYS.items():
        if not star.unmatched_keys(facts, dimensions[name], *keys).isEmpty():
            raise ValueError(f"{keys[0]} of a fact does not occur exactly once in {name}")
    replace_table(star.unknown_counts(facts), f"{base}/unknown")
    return replace_table(facts, f"{base}/facts")
