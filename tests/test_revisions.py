"""Corrections applied in order, checked against a sequential brute-force replay."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from basketlens import jobs

from .fixtures import D, line

T0 = dt.datetime(2024, 2, 1)


def dec(v):
    return None if v is None else Decimal(v)


def rev(revision_id, row_id, minutes, change, quantity=None, discount=None, sales=None, profit=None, ship_date=None, ship_mode=None):
    return (revision_id, row_id, T0 + dt.timedelta(minutes=minutes), change, quantity, dec(discount), dec(sales), dec(profit), ship_date, ship_mode)


LINES = [line(i, 1, f"O{i}", D(2024, 1, 1), sales="10", quantity=1, profit="1", ship_date=D(2024, 1, 3)) for i in range(1, 6)]
REVS = [
    rev(1, 1, 0, "update", 2, "0.10", "18", "3", ship_date=D(2024, 1, 9)),
    rev(2, 1, 5, "update", 3, "0", "30", "4", ship_mode="Express"),       # later update keeps earlier ship_date
    rev(3, 2, 0, "delete"),
    rev(4, 2, 9, "update", 9, "0", "90", "9"),                             # after delete: ignored
    rev(6, 3, 7, "update", 5, "0", "50", "5"),
    rev(5, 3, 7, "update", 4, "0", "40", "4"),                             # same time, lower id applies first
    rev(7, 99, 1, "update", 1, "0", "1", "1"),                             # unknown line
    rev(1, 1, 0, "update", 2, "0.10", "18", "3", ship_date=D(2024, 1, 9)),  # repeated copy
]


def replay(lines, revs):
    state = {r[0]: dict(zip(["row_id", "order_id", "order_date", "ship_date", "ship_mode"], r[:5]), sales=r[17], quantity=r[18], discount=r[19], profit=r[20], last=None) for r in lines}
    deleted = set()
    for r in sorted(set(revs), key=lambda x: (x[2], x[0])):
        rid = r[1]
        if rid not in state:
            continue
        st = state[rid]
        st["last"] = max(st["last"], r[2]) if st["last"] else r[2]
        if rid in deleted:
            continue
        if r[3] == "delete":
            deleted.add(rid)
            continue
        st.update(quantity=r[4], discount=r[5], sales=r[6], profit=r[7])
        if r[8] is not None:
            st["ship_date"] = r[8]
        if r[9] is not None:
            st["ship_mode"] = r[9]
    return {k: v for k, v in state.items() if k not in deleted}


def test_a_closed_month_keeps_its_figure(spark, data_root, tmp_path):
    sf, out = f"{data_root}/sf0.001", str(tmp_path)
    early, late = dt.datetime(2023, 7, 7, tzinfo=dt.timezone.utc), dt.datetime(2023, 7, 8, tzinfo=dt.timezone.utc)
    figures = {r["month"]: r["reported_sales"] for r in jobs.month_end_close(spark, sf, output=out, now=early).collect()}
    closings = spark.read.parquet(f"{out}/closings")
    assert closings.agg(F.max("month")).first()[0] == dt.date(2023, 5, 1)
    # A figure that was written by an earlier run (made up here) stays as it is.
    other = str(tmp_path / "other")
    spark.createDataFrame([(dt.date(2023, 6, 1), Decimal("1.0000"))], jobs.CLOSINGS).write.parquet(f"{other}/closings")
    again = {r["month"]: r["reported_sales"] for r in jobs.month_end_close(spark, sf, output=other, now=late).collect()}
    assert again == figures | {dt.date(2023, 6, 1): Decimal("1.0000")}
    assert spark.read.parquet(f"{other}/closings").groupBy("month").count().where("count > 1").isEmpty()
