"""The line table by month, two writers of one table, and counts that several reports share."""

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from basketlens import jobs
from basketlens.plans import shares
from basketlens.sources import versions
from basketlens.sources.versions import TableChanged, latest_version, read_current, replace_table


def _partitions_read(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)


def test_reports_read_only_their_months(spark, data_root, tmp_path):
    sf, table = f"{data_root}/sf0.01", str(tmp_path / "lines")
    everything = jobs.load_order_months(spark, sf, table)
    assert everything.count() == jobs.ingest_order_lines(spark, sf).count()
    valid = jobs.ingest_order_lines(spark, sf)
    for job, plan in ((jobs.yearly_sales_growth, jobs.reports.yearly_sales_growth), (jobs.ncrr, jobs.reports.ncrr)):
        found = job(spark, sf, by_month=table)
        want = plan(valid, jobs.GROWTH_YEARS) if job is jobs.yearly_sales_growth else plan(valid, *jobs.RETENTION_YEARS)
        assert found.collect() == want.collect()
        filters = _partitions_read(found)
        assert filters and all("order_month" in f and "2024-12" in f for f in filters)


def test_a_month_is_replaced_alone(spark, data_root, tmp_path):
    sf, table = f"{data_root}/sf0.001", str(tmp_path / "lines")
    before = jobs.load_order_months(spark, sf, table).groupBy("order_month").count().collect()
    written = {str(p): p.stat().st_mtime_ns for p in (tmp_path / "lines").rglob("*.parquet")}
    after = jobs.load_order_months(spark, sf, table, dt.date(2023, 5, 1), dt.date(2023, 5, 31))
    assert sorted(after.groupBy("order_month").count().collect()) == sorted(before)
    left = {str(p): p.stat().st_mtime_ns for p in (tmp_path / "lines").rglob("*.parquet")}
    assert {p for p in written if left.get(p) != written[p]} == {p for p in written if "order_month=2023-05" in p}


def test_two_writers_at_once_write_two_versions(spark, tmp_path):
    table = str(tmp_path / "table")
    with ThreadPoolExecutor(4) as pool:
        written = list(pool.map(lambda n: replace_table(spark.range(n), table).count(), range(1, 5)))
    assert written == [1, 2, 3, 4]
    assert latest_version(spark, table) == 4 and read_current(spark, table).count() in written


def test_only_one_of_many_writers_gets_a_version(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for version in range(1, 41):
            assert sum(pool.map(lambda _: versions._claimed(spark, str(tmp_path), version), range(8))) == 1


def test_a_change_made_meanwhile_is_not_undone(spark, tmp_path):
    table = str(tmp_path / "table")
    replace_table(spark.range(3), table)
    seen = latest_version(spark, table)
    mine = read_current(spark, table).where("id > 0")
    replace_table(spark.range(9), table)
    with pytest.raises(TableChanged):
        replace_table(mine, table, read_version=seen)
    assert read_current(spark, table).count() == 9
    assert replace_table(mine, table, read_version=latest_version(spark, table)).count() == 2


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_shared_order_counts_give_the_same_shares(spark, data_root, dataset):
    lines = jobs.lines_of(spark, f"{data_root}/{dataset}").cache()
    orders = shares.OrderCounts.of(lines)
    for share in (shares.ship_mode_order_share, shares.segment_order_share, shares.top_regions_by_orders, shares.top_countries_by_orders,
                  shares.top_states_in_country, shares.top_city_in_state, shares.top_cities_by_orders):
        assert sorted(share(orders).collect(), key=str) == sorted(share(lines).collect(), key=str)
    for share in (shares.segment_sales_share, shares.segment_quantity_share):
        assert sorted(share(orders.by(["segment"])).collect(), key=str) == sorted(share(lines).collect(), key=str)
    lines.unpersist()
