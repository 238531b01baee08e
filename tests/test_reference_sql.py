"""Every job with a reference SQL statement returns the same rows as DuckDB running
that statement over the same tables, on a regular data set and on the dirty one
(nulls, repeated rows, repeated keys)."""

import pytest

from basketlens import jobs
from basketlens.plans.sql import reference_sql, reference_sql_names

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

# number of leading output columns that identify a row
KEY_LEN = {
    "favorite_category": 3, "base_country": 2, "base_state": 2, "base_city": 2, "top_spend_category_sql": 3,
    "top_states_in_country": 2, "top_subcategories_in_category": 2, "geo_drilldown_order_share": 5,
    "validate_catalog": 3, "quarantine_invalid_lines": 2, "discount_margin_by_subcategory": 3,
    "monthly_sales_by_category": 2, "sales_growth_by_region": 2, "first_year_cohort_retention": 2,
    "shopper_type_by_segment": 2, "category_affinity": 2, "customer_month_history": 2,
}
DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    df = getattr(jobs, name)(spark, path)
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, reference_sql(name), columns)
    assert_same_rows(got, want, KEY_LEN.get(name, 1), f"{name} on {path}")
