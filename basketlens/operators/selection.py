"""Arg-max style selections: cascaded best-of, most frequent value, top-n."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measures: list[tuple[str, str]]) -> list[Column]:
    out = []
    for name, direction in measures:
        if direction not in ("asc", "desc"):
            raise ValueError(f"direction must be 'asc' or 'desc', got {direction!r}")
        out.append(F.col(name).desc_nulls_last() if direction == "desc" else F.col(name).asc_nulls_last())
    return out


def argmax_cascade(
    df: DataFrame,
    by: list[str],
    keys: list[str],
    measures: list[tuple[str, str]],
    ties: bool,
) -> DataFrame:
    """Per ``by`` group keep the rows best on ``measures`` compared in order.

    ``df`` has one row per (by, keys) with the measure columns. Each measure is
    ``(column, 'desc')`` (larger wins) or ``(column, 'asc')`` (smaller wins); a later
    measure only decides among rows tied on all earlier ones, which is one
    lexicographic ranking. With ``ties`` every row still tied on all measures is kept;
    otherwise one row is kept and remaining ties go to the smallest ``keys``.

    The filter on rank 1 lets Spark insert a partial window group limit before the
    shuffle, so only candidate rows move.
    """
    order = _order(measures)
    if ties:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = df.withColumn("_am_rank", F.rank().over(w))
    else:
        w = Window.partitionBy(*by).orderBy(*order, *[F.col(k).asc_nulls_last() for k in keys])
        ranked = df.withColumn("_am_rank", F.row_number().over(w))
    return ranked.where(F.col("_am_rank") == 1).drop("_am_rank")


def most_frequent(df: DataFrame, by: list[str], value: str | Column, out: str) -> DataFrame:
    """Per ``by`` group, the non-null value occurring on most rows; ties go to the
    smallest value in binary order. Groups with only null values are left out.

    Two aggregations with partial (map-side) combining; the second keeps the best
    (count, value) pair with ``min(struct(-count, value))``, so no group is ever
    gathered in one place and a hot key is reduced before it is shuffled. Nulls are
    dropped only after counting, so no filter is pushed below a shared input and
    Spark can reuse that input's exchange across the metrics of a job.
    """
    v = value if isinstance(value, Column) else F.col(value)
    counts = df.groupBy(*by, v.alias("_mf_value")).agg(F.count(F.lit(1)).alias("_mf_n"))
    best = F.min(
        F.when(
            F.col("_mf_value").isNotNull(),
            F.struct((-F.col("_mf_n")).alias("neg_n"), F.col("_mf_value").alias("v")),
        )
    )
    return counts.groupBy(*by).agg(best.getField("v").alias(out)).where(F.col(out).isNotNull())


def top_n(df: DataFrame, n: int, order: list[tuple[str, str]], tie_keys: list[str], within: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (ties to the smallest ``tie_keys``), over the
    whole frame or within each ``within`` group.

    Ungrouped, Spark plans a take-ordered: each task keeps its own best ``n`` and only
    those are merged. Grouped, a ``row_number`` filter with a partial group limit.
    """
    full = _order(order) + [F.col(k).asc_nulls_last() for k in tie_keys]
    if not within:
        return df.orderBy(*full).limit(n)
    w = Window.partitionBy(*within).orderBy(*full)
    return df.withColumn("_tn", F.row_number().over(w)).where(F.col("_tn") <= n).drop("_tn")


def attach_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (for example a store-wide total) to
    every row.

    ``totals`` must be an ungrouped aggregate: exactly one row. Each column becomes a
    scalar subquery; Spark merges the subqueries over the same plan, runs the aggregate
    once and hands every task its values, so nothing is joined or shuffled for it.
    """
    return df.select("*", *[totals.select(c).scalar().alias(c) for c in totals.columns])
