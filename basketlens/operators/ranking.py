"""Exact global ranking without a single-partition window.

An ``ORDER BY`` window with no ``PARTITION BY`` moves every row into one task. These
operators get the same exact answers with the work spread over all tasks:

1. range-partition the rows on the sort key (Spark samples the key to pick balanced
   bounds), so partition ``i`` holds a contiguous slice of the global order;
2. inside each slice, a window partitioned by the slice id gives the local running sum;
3. the per-slice totals (one row per slice, at most ``spark.sql.shuffle.partitions``
   rows) give each slice its offset, broadcast back to the rows.

The sampled bounds only balance the work; the result is exact for any bounds. The
slice id is read from the partition a row lands in, so the ranked slices are written
with a reliable ``checkpoint`` (to the shared folder of ``spark.checkpoint.dir``)
before both the offsets and the rows read them: each ranking then runs its input
once, survives lost executors, and chained rankings do not re-run their inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.selection import attach_total
from basketlens.session import shared_root, shuffle_partitions

_BUCKET = "_rt_bucket"
_WEIGHT = "_rt_weight"
_LOCAL = "_rt_local"
_OFFSET = "_rt_offset"
_TOTAL = "_rt_total"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once with a reliable checkpoint (in the shared folder of
    ``spark.checkpoint.dir``) and return the written copy, so later branches read it
    instead of re-running its plan. Persisted first, so the plan runs only once."""
    shared_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = kept.checkpoint(eager=True)
    kept.unpersist()
    return written


def global_running_total(
    df: DataFrame,
    order_cols: list[str],
    weight: str | None = None,
    out: str = "running_total",
    total_out: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add the inclusive running sum of ``weight`` (1 per row if None) in the global
    ascending order of ``order_cols``.

    ``order_cols`` must identify a row (add a key column to break ties), otherwise rows
    that tie get an arbitrary order among themselves. ``weight`` must be non-negative.
    ``total_out`` optionally names a column holding the grand total.
    """
    spark = df.sparkSession
    weight_col = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    in_slice = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source = df.withColumn(_WEIGHT, weight_col).persist(StorageLevel.MEMORY_AND_DISK)
    ranged = source.repartitionByRange(buckets or shuffle_partitions(spark), *order).withColumn(_BUCKET, F.spark_partition_id())
    local = materialize(ranged.withColumn(_LOCAL, F.sum(_WEIGHT).over(in_slice)))
    source.unpersist()
    # One row per slice: bounded by the number of range partitions, so a single
    # ordered window and a broadcast are both safe here.
    slice_totals = local.groupBy(_BUCKET).agg(F.sum(_WEIGHT).alias("_rt_slice_total"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        _BUCKET,
        F.coalesce(F.sum("_rt_slice_total").over(before), F.lit(0)).alias(_OFFSET),
        F.sum("_rt_slice_total").over(Window.partitionBy()).alias(_TOTAL),
    )
    result = local.join(F.broadcast(offsets), _BUCKET).withColumn(out, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long"))
    if total_out:
        result = result.withColumn(total_out, F.col(_TOTAL).cast("long"))
    return result.drop(_BUCKET, _WEIGHT, _LOCAL, _OFFSET, _TOTAL)


def _idiv(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs (exact, no floating point)."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def _tile(position: Column, rows: Column, k: int) -> Column:
    """The equal-count tile (1 to ``k``) of a position from 1 to ``rows``."""
    small, larger = _idiv(rows, F.lit(k)), F.pmod(rows, F.lit(k))
    in_larger = larger * (small + 1)
    tile = F.when(position <= in_larger, _idiv(position - 1, small + 1) + 1).otherwise(
        larger + _idiv(position - in_larger - 1, F.greatest(small, F.lit(1))) + 1
    )
    return tile.cast("int")


def ntile_global(
    df: DataFrame,
    order_cols: list[str],
    k: int,
    tile_out: str = "tile",
    rank_out: str | None = None,
) -> DataFrame:
    """Deal all rows into ``k`` equal-count tiles of consecutive positions in the
    ascending order of ``order_cols`` (which must identify a row).

    With ``n`` rows, ``q = n div k`` and ``m = n mod k``: the first ``m`` tiles hold
    ``q + 1`` rows, the others ``q``; when ``n < k`` the first ``n`` tiles hold one row.
    Equals SQL ``NTILE(k) OVER (ORDER BY order_cols)`` without the single partition.
    """
    ranked = global_running_total(df, order_cols, None, "_nt_rank", total_out="_nt_n")
    result = ranked.withColumn(tile_out, _tile(F.col("_nt_rank"), F.col("_nt_n"), k))
    if rank_out:
        result = result.withColumn(rank_out, F.col("_nt_rank"))
    return result.drop("_nt_rank", "_nt_n")


def _stacked(df: DataFrame, columns: list[str], kept: list[str]) -> tuple[DataFrame, list[str]]:
    """A row for each row of ``df`` and measure: its number ``_qm``, its value in a column of
    its own (which keeps its exact type) and the ``kept`` columns. One scan feeds them all."""
    values = [f"_qv{i}" for i in range(len(columns))]
    types = [df.schema[c].dataType for c in columns]

    def only(i: int) -> Column:
        own = [(F.col(c) if i == j else F.lit(None).cast(types[j])).alias(values[j]) for j, c in enumerate(columns)]
        return F.struct(F.lit(i).alias("_qm"), *own)

    return df.select(*kept, F.inline(F.array(*map(only, range(len(columns)))))), values


def ntiles_global(df: DataFrame, tie_key: str, measures: dict[str, str], k: int) -> DataFrame:
    """``ntile_global`` for several measures (``{column: tile column}``) from one ranking.

    Rows tied on a measure are dealt in the order of ``tie_key``, which must identify a row.
    """
    columns = list(measures)
    stacked, values = _stacked(df, columns, df.columns)
    ranked = global_running_total(stacked, ["_qm", *values, tie_key], None, "_nt_rank", total_out="_nt_n")
    # Every measure ranks all rows, so the positions of one follow those of the one before.
    rows = _idiv(F.col("_nt_n"), F.lit(len(columns)))
    tile = _tile(F.col("_nt_rank") - F.col("_qm") * rows, rows, k)
    tiles = [F.max(F.when(F.col("_qm") == i, tile)).alias(measures[c]) for i, c in enumerate(columns)]
    return ranked.groupBy(*df.columns).agg(*tiles)


def quantile_group(
    df: DataFrame,
    value_col: str,
    groups: int,
    out: str,
    reverse: bool = False,
) -> DataFrame:
    """Tie-aware quantile groups: ``out = 1 + number of distinct cut values < value``.

    Over the ``n`` non-null values, cut ``j`` (1 to ``groups - 1``) is the smallest value
    with at least ``j * n / groups`` values up to it.
    Equal values always share a group, and fewer than ``groups`` groups may occur when
    cut values coincide. With ``reverse`` the order is flipped against the largest group
    present: ``max_group + 1 - group``. Null values get a null group.
    """
    return quantile_groups(df, [(value_col, groups, out, reverse)])


def quantile_groups(df: DataFrame, specs: list[tuple[str, int, str, bool]]) -> DataFrame:
    """Several tie-aware quantile groupings, ``(value_col, groups, out, reverse)`` each,
    computed in one ranking pass.

    The distinct values of every measure are stacked as ``(measure, value)`` rows and ranked
    once in that order. Running counts restart per measure by subtracting the counts of the
    measures before it (a table with one row per measure). The cuts, at most ``groups - 1``
    values a measure, are then held against each row's own value, so no table is joined back.
    """
    df = materialize(df)
    columns = [column for column, _, _, _ in specs]
    stacked, values = _stacked(df, columns, [])
    present = reduce(Column.__or__, [F.col(v).isNotNull() for v in values])
    counted = stacked.where(present).groupBy("_qm", *values).agg(F.count(F.lit(1)).alias("_qc_count"))
    ranked = global_running_total(counted, ["_qm", *values], "_qc_count", "_qc_global")
    # One row per measure: bounded by len(specs).
    totals = ranked.groupBy("_qm").agg(F.sum("_qc_count").alias("_qc_n"))
    before = Window.orderBy("_qm").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_qm", "_qc_n", F.coalesce(F.sum("_qc_n").over(before), F.lit(0)).alias("_qc_before"))
    # Products of counts can pass the long range for large inputs, so the integer
    # arithmetic runs on decimal(38,0) with exact integral division.
    big = "decimal(38,0)"
    groups = F.element_at(F.array(*[F.lit(int(g)) for _, g, _, _ in specs]), F.col("_qm") + 1)
    placed = (
        ranked.join(F.broadcast(totals), "_qm")
        .withColumn("_qc_cum", F.col("_qc_global") - F.col("_qc_before"))
        .withColumn("_qc_a", (F.col("_qc_cum") - F.col("_qc_count")).cast(big) * groups.cast(big))
        .withColumn("_qc_b", F.col("_qc_cum").cast(big) * groups.cast(big))
        .withColumn("_qc_nn", F.col("_qc_n").cast(big))
    )
    # A value is a cut if a multiple j * n / groups, with j below groups, falls on it.
    is_cut = F.least(F.expr("_qc_b div _qc_nn"), groups - 1) >= F.expr("_qc_a div _qc_nn") + 1
    found = []
    for i, value in enumerate(values):
        own = F.col("_qm") == i
        found += [F.collect_set(F.when(own & is_cut, F.col(value))).alias(f"cuts{i}"), F.max(F.when(own, F.col(value))).alias(f"top{i}")]
    cuts = attach_total(df, placed.agg(*found).select(F.struct("*").alias("_cuts")))

    def group(i: int, value: Column) -> Column:
        return F.size(F.filter(F.col("_cuts")[f"cuts{i}"], lambda cut: cut < value)) + 1

    for i, (column, _, out, reverse) in enumerate(specs):
        own = group(i, F.col(column))
        own = group(i, F.col("_cuts")[f"top{i}"]) + 1 - own if reverse else own
        cuts = cuts.withColumn(out, F.when(F.col(column).isNotNull(), own).cast("int"))
    return cuts.drop("_cuts")
