"""The customer profile: one row per customer, every column equal to its component
query, and the CSV export reads back the same values."""

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from basketlens import jobs
from basketlens.plans import customers, preferences, profile360, scores
from basketlens.sources.tables import read_table

from .fixtures import D, frame, line


def test_profile_one_row_and_components(spark, data_root):
    sf = f"{data_root}/sf0.001"
    lines = jobs.lines_of(spark, sf, profile360.PROFILE_LINE_COLUMNS)
    profile = jobs.build_customer_360(spark, sf).cache()
    assert profile.count() == profile.select("customer_id").distinct().count()
    assert profile.count() == lines.select("customer_id").distinct().count()
    parts = [
        customers.customer_basic_metrics(lines, jobs.AS_OF),
        customers.median_days_between_orders(lines),
        scores.rfm_segment(scores.rfm_scores(lines, jobs.AS_OF), read_table(spark, sf, "rfm_code_segments")),
        scores.profitability_group(lines),
        customers.shopper_type(lines),
        preferences.top_spend_category(lines),
        customers.avg_shipping_hours(lines),
        customers.customer_sales_growth(lines),
    ]
    for part in parts:
        cols = [c for c in part.columns if c in profile.columns]
        assert profile.select(*cols).exceptAll(part.select(*cols)).count() == 0
    ties = preferences.base_city(lines).groupBy("customer_id").agg(F.min("city").alias("city"))
    assert profile.select("customer_id", "city").exceptAll(ties).count() == 0
    profile.unpersist()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_scores_in_one_pass_equal_separate_scores(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    lines = jobs.lines_of(spark, tables, profile360.PROFILE_LINE_COLUMNS)
    codes = read_table(spark, tables, "rfm_code_segments")
    together = scores.customer_scores(lines, codes, jobs.AS_OF)
    rfm = scores.rfm_segment(scores.rfm_scores(lines, jobs.AS_OF), codes).select(
        "customer_id", "recency_score", "frequency_score", "revenue_score", "rfm_score", "rfm_segment"
    )
    separate = rfm.join(scores.profitability_group(lines).select("customer_id", "profitability_group"), "customer_id", "full")
    cols = together.columns
    assert together.count() == separate.count()
    assert together.exceptAll(separate.select(*cols)).count() == 0
    assert separate.select(*cols).exceptAll(together).count() == 0


def test_csv_round_trip_keeps_awkward_names(spark):
    # made-up names with a comma, quotes and non-ASCII letters
    rows = [
        line(1, 1, "A", D(2024, 3, 7), name='Smith, "Jr" & Søn'),
        line(2, 2, "B", D(2023, 11, 25), name="Łukasz Ñandú"),
        line(3, 2, "C", D(2024, 1, 2), name="Łukasz Ñandú"),
        line(4, 3, "D", D(2024, 1, 2), city=" X ", state=""),
    ]
    codes = spark.createDataFrame([(c, "Seg") for c in range(111, 556)], "rfm_code int, rfm_segment string")
    profile = profile360.customer_360(frame(spark, rows), codes, dt.date(2025, 1, 31))
    path = tempfile.mkdtemp(prefix="profile-csv-") + "/out"
    profile360.write_profile_csv(profile, path)
    text = "".join(open(p).read() for p in glob.glob(path + "/*.csv"))
    assert "3/7/2024" in text and "11/25/2023" in text
    back = profile360.read_profile_csv(spark, path)
    assert sorted(back.collect()) == sorted(profile.collect())


def test_report_labels_years_and_reads_the_profile(spark, data_root):
    sf = f"{data_root}/sf0.001"
    rows = jobs.database_report_run(spark, sf).collect()
    growth = {r["item"]: r["value"] for r in rows if r["report"] == "yearly_sales_growth" and r["metric"] == "growth_pct"}
    assert growth == {str(r["year"]): r["growth_pct"] for r in jobs.yearly_sales_growth(spark, sf).collect()}
    clv = {r["metric"]: r["value"] for r in rows if r["report"] == "clv"}
    assert clv["clv"] == pytest.approx(jobs.clv(spark, sf).first()["clv"], abs=1)
    shares = {r["item"]: r["value"] for r in rows if r["report"] == "shopper_type_share" and r["metric"] == "customers"}
    assert shares == {r["shopper_type"]: r["customers"] for r in jobs.shopper_type_share(spark, sf).collect()}


def test_sql_profile_keeps_tied_top_spend_pairs(spark):
    # Customer 1 spends 10 on each of two sub-categories; customer 2 bought later, once in X
    # and twice in Y, so the block that sorts the fewest orders first names X.
    rows = [
        line(1, 1, "A", D(2023, 1, 1), sub_category="Copy"), line(2, 1, "B", D(2024, 1, 5), sub_category="Note"),
        line(3, 2, "C", D(2023, 3, 1), city="X"), line(4, 2, "D", D(2024, 3, 3), city="Y"), line(5, 2, "E", D(2024, 3, 9), city="Y"),
    ]
    out = profile360.customer_360_sql(frame(spark, rows), dt.date(2025, 1, 31)).collect()
    assert sorted((r["customer_id"], r["sales_sub_category"]) for r in out) == [(1, "Copy"), (1, "Note"), (2, "Copy")]
    first, second = ([r for r in out if r["customer_id"] == c][0] for c in (1, 2))
    # two customers over five tiles: the earlier one gets tile 1, the later one tile 2
    assert (first["recency_tile"], first["rfm_segment"]) == (1, "Promising")
    assert (second["recency_tile"], second["rfm_segment"], second["city"]) == (2, "Recent Customers", "X")
    assert (second["total_revenue"], second["total_transactions"], second["median_days"]) == (30.0, 3, 187.0)
