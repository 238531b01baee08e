"""Estimates within their stated error of the exact answers, and plan properties that
matter at scale: no single-partition exchange of customer rows, no Python UDF, column
pruning into the Parquet scan."""

import pytest
from pyspark.sql import functions as F

from basketlens import jobs
from basketlens.plans import reports

from .fixtures import D, frame, line


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_customers_within_five_percent(spark, sf):
    est = {r["country"]: r["customers_estimate"] for r in jobs.approx_distinct_customers_by_country(spark, sf).collect()}
    lines = jobs.lines_of(spark, sf, ["country", "customer_id"])
    exact = {r["country"]: r["n"] for r in lines.groupBy("country").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_approx_profile_within_five_percent(spark, sf):
    est = {r["column_name"]: r for r in jobs.approx_profile_order_lines(spark, sf).collect()}
    exact = {r["column_name"]: r for r in jobs.profile_order_lines(spark, sf).collect()}
    assert set(est) == set(exact)
    for c, e in exact.items():
        assert (est[c]["spark_type"], est[c]["row_count"], est[c]["non_null"]) == (e["spark_type"], e["row_count"], e["non_null"])
        assert abs(est[c]["distinct_estimate"] - e["distinct_values"]) <= 0.05 * e["distinct_values"]


def test_approx_order_value_percentiles_rank_error(spark, sf):
    got = {r["p"]: r["value"] for r in jobs.approx_order_value_percentiles(spark, sf).collect()}
    lines = jobs.lines_of(spark, sf, ["customer_id", "order_id", "sales"])
    values = sorted(float(r["v"]) for r in lines.groupBy("customer_id", "order_id").agg(F.sum("sales").alias("v")).collect())
    n = len(values)
    assert sorted(got) == list(range(1, 100))
    for p, v in got.items():
        below = sum(1 for x in values if x <= v)
        assert abs(below - p * n / 100) <= n / 100 + 1
    assert [got[p] for p in range(1, 100)] == sorted(got.values())


def test_approx_high_priced_within_one_point(spark, sf):
    est = jobs.approx_high_priced_order_pct(spark, sf).collect()[0]
    exact = jobs.high_priced_order_pct(spark, sf).collect()[0]
    assert abs(est["high_percentage"] - exact["high_percentage"]) <= 1.0
    assert abs(est["high_percentage"] + est["remaining_percentage"] - 100.0) < 1e-9


def test_approx_high_priced_with_many_lines_at_the_top_price(spark):
    # made-up lines: 600 of 1000 share the highest price
    rows = [line(i, i, f"O{i}", D(2024, 1, 1), sales="99" if i < 600 else str(1 + i % 50)) for i in range(1000)]
    lines = frame(spark, rows)
    est = reports.approx_high_priced_order_pct(lines).first()
    exact = reports.high_priced_order_pct(lines).first()
    assert est["high_percentage"] >= 60 and abs(est["high_percentage"] - exact["high_percentage"]) <= 1.0


def test_approx_high_priced_without_prices(spark):
    unpriced = frame(spark, [line(1, 1, "A", D(2024, 1, 1), quantity=0)])
    assert reports.approx_high_priced_order_pct(unpriced).columns == ["high_percentage", "remaining_percentage"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tiles_do_not_gather_customers_in_one_partition(spark, sf):
    plan = _plan(jobs.revenue_ntile_global(spark, sf)).split("\n")
    single = [i for i, text in enumerate(plan) if "Exchange SinglePartition" in text]
    # the only single-partition exchange carries the per-slice totals (one row per slice)
    assert single and all("_rt_slice_total" in plan[i + 1] for i in single)
    assert not any("PythonUDF" in t or "ArrowEvalPython" in t for t in plan)


def test_scan_reads_only_needed_columns(spark, sf):
    df = jobs.top_regions_by_orders(spark, sf)
    scan = [line for line in df._jdf.queryExecution().toString().split("\n") if "FileScan parquet" in line]
    assert scan and all("product_name" not in s and "loaded_at" not in s for s in scan)
