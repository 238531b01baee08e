"""Star schema, dashboard totals, segment changes, churn risk and the high-priced group,
with answers worked out by hand on small made-up lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens import jobs
from basketlens.plans import churn, profile360, reports, scores, shares, star

from .fixtures import D, frame, line


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame([(r * 100 + f * 10 + m, f"R{r}") for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)],
                                 "rfm_code int, rfm_segment string")


def test_segment_changes_between_two_dates(spark, codes):
    # Customer 1 buys last before the first date and is overtaken by 2 afterwards; 3 is new.
    rows = [line(1, 1, "A", D(2023, 12, 1)), line(2, 2, "B", D(2023, 6, 1)), line(3, 2, "C", D(2024, 12, 1)), line(4, 3, "E", D(2024, 11, 1))]
    days = dt.date(2024, 1, 31), dt.date(2025, 1, 31)
    lines = frame(spark, rows)
    got = {r["customer_id"]: (r["rfm_segment_before"], r["rfm_segment_after"]) for r in scores.rfm_segment_changes(lines, codes, *days).collect()}
    assert set(got) <= {1, 2} and got[1] == ("R2", "R1") and got[2] == ("R1", "R3")
    back = {r["customer_id"]: (r["rfm_segment_after"], r["rfm_segment_before"]) for r in scores.rfm_segment_changes(lines, codes, *days[::-1]).collect()}
    assert back == got


def test_high_priced_group_with_many_lines_at_the_top_price(spark):
    # 10 groups of 10 lines; prices 1 to 40 once each and 60 lines at 99. The cut at rank 40
    # is the last one below 99, so the group is the 60 lines.
    rows = [line(i, i, f"O{i}", D(2024, 1, 1), sales=str(i + 1) if i < 40 else "99") for i in range(100)]
    lines = frame(spark, [*rows, line(200, 1, "Z", D(2024, 1, 1), quantity=0)])
    assert tuple(reports.high_priced_band(lines, 10).first()) == (99.0, 99.0, 60)
    assert tuple(reports.high_priced_order_pct(lines, 10).first())[:2] == (60, 101)
    # one price only: no cut below it, all lines are in the group
    assert tuple(reports.high_priced_band(frame(spark, rows[40:]), 10).first()) == (99.0, 99.0, 60)
    assert tuple(reports.high_priced_band(frame(spark, [rows[0]]).where("false")).first()) == (None, None, 0)


def test_affinity_counts_an_order_once(spark):
    rows = [
        line(1, 1, "A", D(2024, 1, 1), sub_category="x"), line(2, 1, "A", D(2024, 1, 1), sub_category="y"),
        line(3, 1, "A", D(2024, 1, 1), sub_category="y"), line(4, 2, "A", D(2024, 1, 1), sub_category="x"),
        line(5, 2, "B", D(2024, 1, 1), sub_category=None), line(6, 3, "C", D(2024, 1, 1), sub_category="z"),
    ]
    (row,) = shares.category_affinity(frame(spark, rows)).collect()
    # 4 orders: one has x and y, two have x, one has y
    assert tuple(row) == ("x", "y", 1, 0.25, pytest.approx(0.25 / (0.5 * 0.25)))


def test_dashboard_cube_tells_nulls_from_unused_filters(spark):
    rows = [("A", "s", None, "t", 10.0, 1.0, 2), ("A", "s", "High", "t", 5.0, 1.0, 1), ("B", "s", None, "t", 1.0, 0.0, 1)]
    columns = ", ".join(f"{c} string" for c in profile360.DASHBOARD_FILTERS)
    profile = spark.createDataFrame(rows, f"{columns}, total_revenue double, total_profit double, total_transactions long")
    cube = profile360.dashboard_cube(profile)
    total = cube.where("grouped_by = ''").collect()
    assert [(r["customers"], r["total_revenue"], r["average_order_value"]) for r in total] == [(3, 16.0, 4.0)]
    groups = {r["profitability_group"]: r["customers"] for r in cube.where("grouped_by = 'profitability_group'").collect()}
    assert groups == {None: 2, "High": 1}
    assert cube.select("grouped_by").distinct().count() == 16
    assert cube.groupBy("grouped_by").agg(F.sum("customers").alias("n")).where("n <> 3").isEmpty()


def test_star_schema_keys(spark):
    rows = [line(1, 1, "A", D(2024, 1, 1), product_id=7), line(2, 2, "A", D(2024, 1, 1), product_id=8, city="x")]
    current = frame(spark, rows)
    catalog = spark.createDataFrame([(7,), (9,)], "product_id long")
    places = spark.createDataFrame([(5, "Central", "C1", "S1", "X"), (4, "Central", "C1", "S1", "X")],
                                   "geo_id int, region string, country string, state string, city string")
    facts = star.sales_facts(current, catalog, places)
    got = {r["row_id"]: (r["order_uid"], r["product_key"], r["place_key"]) for r in facts.collect()}
    assert got == {1: ("A_1", 7, 4), 2: ("A_2", None, None)}
    assert tuple(star.unknown_counts(facts).first()) == (2, 1, 1)
    assert star.unmatched_keys(facts, catalog, "product_key", "product_id").isEmpty()
    assert star.unmatched_keys(facts, catalog.union(catalog), "product_key", "product_id").count() == 1


def test_star_schema_is_replaced_by_a_rerun(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    first = jobs.sales_star_schema(spark, sf, output=str(tmp_path)).collect()
    assert sorted(first) == sorted(jobs.sales_star_schema(spark, sf, output=str(tmp_path)).collect())
    assert len(first) == jobs.current_lines(spark, sf).count()


def test_churn_risk_learns_from_the_past_only(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.01"
    found = jobs.churn_risk_scores(spark, sf, output=str(tmp_path))
    rate = jobs.churn_rate(spark, sf).first()
    assert found.where("churned").count() == rate["churned"]
    quality = churn.churn_quality(found).first()
    assert quality["ranked_rightly"] >= 0.85 and quality["squared_error"] <= 0.8 * quality["squared_error_of_share"]
    past = jobs.lines_of(spark, sf, ["customer_id", "order_date"]).where(F.col("order_date") < F.lit(jobs.CHURN_CUTOFF))
    again = churn.score_churn(past, churn.train_churn_model(past, jobs.CHURN_CUTOFF), jobs.CHURN_CUTOFF)
    known = {r["customer_id"]: r["churn_probability"] for r in found.collect()}
    assert {r["customer_id"]: r["churn_probability"] for r in again.collect()} == pytest.approx(known, abs=1e-6)


@pytest.mark.parametrize("days", [[D(2023, 11, 5), D(2024, 2, 1)], [D(2021, 5, 1), D(2023, 12, 1)], [D(2024, 5, 1)]])
def test_churn_risk_of_short_or_uniform_histories(spark, days):
    # The first store opened two months before the cutoff; no customer of the second one
    # stopped; the third one has no customer yet.
    lines = frame(spark, [line(10 * c + i, c, f"O{c}{i}", day) for c in range(4) for i, day in enumerate(days)])
    cutoff = D(2024, 1, 1)
    found = churn.score_churn(lines, churn.train_churn_model(lines, cutoff), cutoff).collect()
    assert len(found) == (4 if days[0] < cutoff else 0)
    assert all(0 < r["churn_probability"] < 1 for r in found)


def test_year_reports_read_only_their_years(spark, data_root):
    for job in (jobs.yearly_sales_growth, jobs.ncrr):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        scans = [text for text in plan.split("\n") if "FileScan parquet" in text]
        assert len(scans) == 1 and "GreaterThanOrEqual(order_date" in scans[0]
