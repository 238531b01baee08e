"""Streams count every line once whatever the order of its files; written tables survive a
failed replacement; the incremental profile follows its date and never forgets progress.
All order lines are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from basketlens.sources.versions import read_current, replace_table
from basketlens.streaming import streams

from .fixtures import D, frame, line

T0 = dt.datetime(2024, 3, 10, 12)


def _landed(spark, landing, name, rows):
    frame(spark, rows).coalesce(1).write.parquet(f"{landing}/{name}")


def _line(row_id, days_before, **values):
    return line(row_id, row_id % 2, f"O{row_id}", D(2024, 3, 1), loaded_at=T0 - dt.timedelta(days=days_before), **values)


def test_late_files_and_old_copies_are_counted_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    starts = {
        "totals": lambda: streams.start_customer_totals(
            spark, f"{landing}/*", str(tmp_path / "totals"), str(tmp_path / "c1"), max_files_per_trigger=1),
        "ingest": lambda: streams.start_ingest(
            spark, f"{landing}/*", str(tmp_path / "clean"), str(tmp_path / "bad"), str(tmp_path / "c2"), max_files_per_trigger=1),
        "daily": lambda: streams.start_daily_sales(
            spark, f"{landing}/*", str(tmp_path / "daily"), str(tmp_path / "late"), str(tmp_path / "c3"),
            late_after_days=30, max_files_per_trigger=1),
    }
    _landed(spark, landing, "a", [_line(1, 0), _line(2, 0), _line(3, 0), _line(3, 0)])
    for start in starts.values():
        start().awaitTermination()
    _landed(spark, landing, "b", [_line(4, 5), _line(5, 5), _line(6, 5)])
    _landed(spark, landing, "c", [_line(1, 0), _line(4, 5), _line(7, 8)])
    for start in starts.values():
        start().awaitTermination()
    assert streams.customer_totals(spark, str(tmp_path / "totals")).agg(F.sum("lines")).first()[0] == 7
    clean = streams.read_batches(spark, str(tmp_path / "clean"))
    assert sorted(r["row_id"] for r in clean.collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert streams.daily_sales(spark, str(tmp_path / "daily")).agg(F.sum("lines")).first()[0] == 7


def test_totals_read_only_the_columns_that_they_sum(spark, tmp_path, capsys):
    landing = str(tmp_path / "landing")
    twice = [line(1, 7, "A", D(2024, 3, 1), loaded_at=T0), line(1, 7, "A", D(2024, 3, 1), loaded_at=None)] * 2
    _landed(spark, landing, "a", [*twice, line(2, None, None, None, loaded_at=T0)])
    run = streams.start_customer_totals(spark, f"{landing}/*", str(tmp_path / "totals"), str(tmp_path / "c"))
    run.awaitTermination()
    run.explain()
    plan = capsys.readouterr().out
    assert "customer_id" in plan and "product_name" not in plan
    totals = streams.customer_totals(spark, str(tmp_path / "totals")).collect()
    assert {r["customer_id"]: (r["lines"], r["orders"], int(r["revenue"])) for r in totals} == {7: (2, 1, 20), None: (1, 1, 10)}


def test_replayed_batch_accepts_its_lines_again(spark, tmp_path):
    accepted = str(tmp_path / "accepted")
    seen = []
    handle = streams.with_new_lines(lambda lines, _: seen.append(sorted(r["row_id"] for r in lines.collect())), accepted)
    handle(frame(spark, [_line(1, 0), _line(2, 0)]), 0)
    handle(frame(spark, [_line(2, 0), _line(3, 0)]), 1)
    handle(frame(spark, [_line(2, 0), _line(3, 0)]), 1)
    assert seen == [[1, 2], [3], [3]]


def test_failed_replacement_keeps_the_earlier_table(spark, tmp_path):
    table = str(tmp_path / "table")
    replace_table(spark.range(3), table)
    with pytest.raises(Exception):
        replace_table(spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), table)
    assert read_current(spark, table).count() == 3
    replace_table(read_current(spark, table).where("id > 0"), table)
    assert sorted(r["id"] for r in read_current(spark, table).collect()) == [1, 2]
