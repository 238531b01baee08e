"""Ingestion and data quality of the raw line export.

* ingestion: drop re-delivered copies, set invalid lines aside with their reasons,
  add the order key, write the clean line table;
* checks: unknown places, product text disagreeing with the catalog, order numbers
  shared by customers, late arrivals;
* profiles: exact and estimated per-column counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import is_late, order_uid, utc_day
from basketlens.sources.versions import replace_table

def invalid_rules() -> list[tuple[str, F.Column]]:
    """Validation rules of a line: (reason, condition that breaks it)."""
    return [
        ("bad_quantity", F.col("quantity") <= 0),
        ("bad_discount", (F.col("discount") < 0) | (F.col("discount") > 1)),
    ]

CLEAN_LINE_COLUMNS = [
    "row_id", "order_id", "order_uid", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "city", "state", "country", "region", "postal_code", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit", "loaded_at",
]


def _broken(rule) -> F.Column:
    return F.coalesce(rule, F.lit(False))


def is_invalid() -> F.Column:
    cond = F.lit(False)
    for _, rule in invalid_rules():
        cond = cond | _broken(rule)
    return cond


def clean_lines(lines: DataFrame) -> DataFrame:
    """Valid distinct lines with the order key ``order_uid`` added; all columns copied
    unchanged."""
    return lines.where(~is_invalid()).withColumn("order_uid", order_uid()).select(*CLEAN_LINE_COLUMNS)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """One row per (line, broken rule) with the reason and the offending values."""
    reasons = F.filter(
        F.array(*[F.when(_broken(rule), F.lit(reason)) for reason, rule in invalid_rules()]),
        lambda r: r.isNotNull(),
    )
    return (
        lines.where(is_invalid())
        .select("row_id", F.explode(reasons).alias("reason"), "quantity", "discount")
    )


def ingest(lines: DataFrame, clean_table: str, quarantine_table: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean line table and the quarantine table and return both.

    Rerunning over the same input replaces both with identical content; a run that fails
    leaves the earlier tables readable.
    """
    return replace_table(clean_lines(lines), clean_table), replace_table(quarantine_lines(lines), quarantine_table)


def validate_geography(lines: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Lines whose (region, country, state, city) is not a known place.

    ``geo_areas`` is a reference table (a few hundred places); it is deduplicated on
    the four columns and anti-joined. No broadcast is forced: Spark broadcasts it when
    its measured size is under the broadcast threshold and shuffles both sides if not.
    """
    places = ["region", "country", "state", "city"]
    known = geo_areas.select(*places).distinct()
    return lines.join(known, places, "left_anti").select("row_id", *places)


def validate_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per line: a row for an unknown product, else one row per text field (category,
    sub_category, product_name) that differs from the catalog."""
    fields = ["category", "sub_category", "product_name"]
    cat = catalog.select("product_id", *[F.col(f).alias(f"_cat_{f}") for f in fields], F.lit(True).alias("_known"))
    joined = lines.select("row_id", "product_id", *fields).join(cat, "product_id", "left")
    entries = [
        F.when(
            F.col("_known").isNull(),
            F.struct(F.lit("missing_product").alias("field"), F.lit(None).cast("string").alias("line_value"),
                     F.lit(None).cast("string").alias("catalog_value")),
        )
    ]
    for f in fields:
        entries.append(
            F.when(
                F.col("_known").isNotNull() & ~F.col(f).eqNullSafe(F.col(f"_cat_{f}")),
                F.struct(F.lit(f).alias("field"), F.col(f).alias("line_value"), F.col(f"_cat_{f}").alias("catalog_value")),
            )
        )
    found = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return joined.select("row_id", "product_id", F.explode(found).alias("_e")).select(
        "row_id", "product_id", "_e.field", "_e.line_value", "_e.catalog_value"
    )


def shared_order_numbers(lines: DataFrame) -> DataFrame:
    """Order numbers whose lines carry two or more customers."""
    per_customer = lines.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("order_date").alias("_first"), F.max("order_date").alias("_last")
    )
    per_order = per_customer.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_lines").alias("lines"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
    )
    return per_order.where(F.col("customers") > 1).select(
        "order_id",
        F.col("customers").cast("long").alias("customers"),
        F.col("lines").cast("long").alias("lines"),
        "first_order_date",
        "last_order_date",
    )


def late_arrivals_by_load_day(lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Lines loaded per UTC day and how many of them arrived late."""
    late = is_late("loaded_at", "order_date", late_after_days)
    return lines.groupBy(utc_day("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_lines"),
        F.min(F.when(late, F.col("order_date"))).alias("oldest_late_order_date"),
    )


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as text (so distinct values of all columns can be stacked)."""
    return df.select(*[F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields])


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per column: Spark type name, row count, non-null count and exact distinct count.

    Distinct counts of all columns come from one stacked ``(column, value)`` table:
    its first shuffle is keyed by column *and* value, so low-cardinality columns are
    reduced map-side and wide ones spread over all tasks.
    """
    names = raw.columns
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_nn_{c}") for c in names])
    stacked = _as_text(raw).select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names])).alias("_s")
    ).select("_s.column_name", "_s.value")
    distinct = (
        stacked.where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    meta = raw.sparkSession.createDataFrame(
        [(c, types[c]) for c in names], "column_name string, spark_type string"
    )
    non_null = counts.select(
        F.col("_rows").alias("row_count"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn_{c}").alias("non_null")) for c in names])).alias("_n"),
    ).select("row_count", "_n.column_name", "_n.non_null")
    return (
        meta.join(non_null, "column_name")
        .join(distinct, "column_name", "left")
        .select(
            "column_name",
            "spark_type",
            F.col("row_count").cast("long").alias("row_count"),
            F.col("non_null").cast("long").alias("non_null"),
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        )
    )


def approx_profile_columns(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The same profile with HyperLogLog++ distinct estimates.

    Values are stacked as ``(column, value)`` and estimated per column in one grouped
    aggregation: each task folds its rows into one small sketch per column and only
    the sketches are shuffled, never the values.
    """
    names = raw.columns
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_nn_{c}") for c in names])
    stacked = _as_text(raw).select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names])).alias("_s")
    ).select("_s.column_name", "_s.value")
    estimates = stacked.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("distinct_estimate"))
    meta = raw.sparkSession.createDataFrame(
        [(c, types[c]) for c in names], "column_name string, spark_type string"
    )
    non_null = counts.select(
        F.col("_rows").alias("row_count"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn_{c}").alias("non_null")) for c in names])).alias("_n"),
    ).select("row_count", "_n.column_name", "_n.non_null")
    return (
        meta.join(non_null, "column_name")
        .join(estimates, "column_name", "left")
        .select(
            "column_name",
            "spark_type",
            F.col("row_count").cast("long").alias("row_count"),
            F.col("non_null").cast("long").alias("non_null"),
            F.coalesce(F.col("distinct_estimate"), F.lit(0)).cast("double").alias("distinct_estimate"),
        )
    )


def approx_distinct_customers_by_country(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    return lines.groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


def approx_order_value_percentiles(lines: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Percentiles 1..99 of order value (sum of sales per order) from one
    ``percentile_approx`` pass over the orders (rank error about 1/accuracy)."""
    orders = lines.groupBy("customer_id", "order_id").agg(F.sum("sales").cast("double").alias("_v"))
    ps = [p / 100 for p in range(1, 100)]
    values = orders.agg(F.percentile_approx("_v", ps, accuracy).alias("_vals"))
    return values.select(F.posexplode("_vals").alias("_i", "value")).select(
        (F.col("_i") + 1).cast("int").alias("p"), F.col("value").cast("double").alias("value")
    )
