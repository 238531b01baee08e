"""Structured Streaming jobs over the line export and the correction feed.

Sources are folders of Parquet files that land over time (read with the declared
schema). Each job:

* drops re-delivered copies across micro-batches, however late they land: the keys of
  accepted lines are kept by load day, and a batch is compared with the load days it
  contains (a copy carries the same ``loaded_at`` as its original);
* writes each micro-batch with ``foreachBatch`` into its own ``batch=<id>`` folder,
  overwriting that folder. A batch replayed after a restart (same id, same rows)
  replaces its own output, so the sinks are exactly-once together with the
  checkpoint, which records progress in the shared folder.

Aggregating sinks keep *partial aggregates* per batch (merge-on-read): totals are
sums and distinct counts over keys that every batch partial carries, so folding the
partials at read time is exact and the stream never rewrites old output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.columns import is_late
from basketlens.operators.selection import attach_total
from basketlens.plans import quality, revisions
from basketlens.sources.tables import LINE_REVISIONS_SCHEMA, ORDER_LINES_SCHEMA
from basketlens.sources.versions import read_or_empty

BATCH = "batch"
NO_LOAD_DAY = dt.date(1970, 1, 1)

ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("load_day", T.DateType()),
        T.StructField(BATCH, T.LongType()),
    ]
)


def read_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ORDER_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def read_revision_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_REVISIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def new_lines(batch: DataFrame, batch_id: int, accepted_path: str) -> DataFrame:
    """The lines of a micro-batch that no earlier batch had, each once.

    Exact for files that land in any order: there is no watermark behind which a line
    would be lost. Only the load days found in the batch are read from the accepted keys
    (their number is bounded by the calendar). Keys of this batch's own earlier attempt
    are left out, so a replay accepts the same lines again. Lines without a load time
    share one day of their own.
    """
    keyed = batch.dropDuplicates(["row_id", "loaded_at"]).withColumn(
        "load_day", F.coalesce(F.to_date("loaded_at"), F.lit(NO_LOAD_DAY))
    )
    days = [r["load_day"] for r in keyed.select("load_day").distinct().collect()]
    earlier = read_or_empty(batch.sparkSession, accepted_path, ACCEPTED_SCHEMA).where(
        F.col("load_day").isin(days) & (F.col(BATCH) < batch_id)
    )
    same_line = keyed["row_id"].eqNullSafe(earlier["row_id"]) & keyed["loaded_at"].eqNullSafe(earlier["loaded_at"])
    return keyed.join(earlier, same_line, "left_anti")


def with_new_lines(handler: Callable[[DataFrame, int], None], accepted_path: str) -> Callable[[DataFrame, int], None]:
    """Call ``handler`` with the new lines of each micro-batch, then record their keys."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = new_lines(batch, batch_id, accepted_path).persist()
        try:
            handler(lines.drop("load_day"), batch_id)
            keys = lines.select("row_id", "loaded_at", "load_day").hint("rebalance", "load_day")
            keys.write.mode("overwrite").partitionBy("load_day").parquet(f"{accepted_path}/{BATCH}={batch_id}")
        finally:
            lines.unpersist()

    return handle


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` on every micro-batch; with ``available_now`` process what has
    landed and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_on_new_lines(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """``run`` with re-delivered copies dropped. The accepted keys live in the checkpoint
    folder: like the stream's progress they are only valid together with it."""
    return run(stream, with_new_lines(handler, f"{checkpoint}/accepted_lines"), checkpoint, available_now)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batch folders of a sink as one table (without the batch column)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path).drop(BATCH)


# ---------------------------------------------------------------- ingestion


def start_ingest(
    spark: SparkSession,
    landing: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Continuous ingestion: distinct lines, invalid ones quarantined with reasons,
    clean ones (with ``order_uid``) appended to the clean line table."""
    lines = read_line_stream(spark, landing, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(quality.clean_lines(batch), clean_path, batch_id)
        write_batch(quality.quarantine_lines(batch), quarantine_path, batch_id)

    return run_on_new_lines(lines, handle, checkpoint, available_now)


# ---------------------------------------------------------------- corrections


def start_revisions(
    spark: SparkSession,
    lines: DataFrame,
    landing: str,
    summary_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Fold each micro-batch of corrections into the revision summary of the line
    table (merge-on-read: ``current_lines`` applies the folded summary).

    Revisions of unknown lines are ignored. The summary is idempotent under replays,
    so a batch re-run after a restart changes nothing.
    """
    known = lines.select("row_id").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.distinct().join(known, "row_id", "left_semi")
        write_batch(revisions.summarize_revisions(kept), summary_path, batch_id)

    return run(read_revision_stream(spark, landing, max_files_per_trigger), handle, checkpoint, available_now)


def current_lines(spark: SparkSession, lines: DataFrame, summary_path: str) -> DataFrame:
    """The line table with every folded correction applied."""
    folded = revisions.fold_summaries(read_batches(spark, summary_path))
    return revisions.apply_summary(lines, folded)


# ---------------------------------------------------------------- customer totals


def start_customer_totals(
    spark: SparkSession,
    landing: str,
    partials_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running per-customer totals: each micro-batch adds its per-(customer, order)
    partial sums; late lines count in full. A micro-batch reads whatever columns its stream
    has, so the stream is cut to those that are summed or tell copies."""
    lines = read_line_stream(spark, landing, max_files_per_trigger).select(
        "row_id", "loaded_at", "customer_id", "order_id", "order_date", "sales", "profit"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("customer_id", "order_id").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales").alias("sales"),
            F.sum("profit").alias("profit"),
            F.max("order_date").alias("last_order_date"),
        )
        write_batch(partial, partials_path, batch_id)

    return run_on_new_lines(lines, handle, checkpoint, available_now)


def customer_totals(spark: SparkSession, partials_path: str) -> DataFrame:
    """Fold the batch partials into one row per customer."""
    per_order = read_batches(spark, partials_path).groupBy("customer_id", "order_id").agg(
        F.sum("lines").alias("_l"), F.sum("sales").alias("_s"), F.sum("profit").alias("_p"),
        F.max("last_order_date").alias("_d"),
    )
    return per_order.groupBy("customer_id").agg(
        F.sum("_l").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("_s").cast("decimal(28,4)").alias("revenue"),
        F.sum("_p").cast("decimal(28,4)").alias("profit"),
        F.max("_d").alias("last_order_date"),
    )


# ---------------------------------------------------------------- daily sales by region


def start_daily_sales(
    spark: SparkSession,
    landing: str,
    partials_path: str,
    late_path: str,
    checkpoint: str,
    late_after_days: int = 7,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily sales per region from the line stream. A line loaded more than
    ``late_after_days`` days after 00:00 UTC of its order day is late: it goes to the
    side table and never into the day's figures. On-time lines add per-(day, region,
    order) partials, so distinct orders stay exact across batches."""
    lines = read_line_stream(spark, landing, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        late = is_late("loaded_at", "order_date", late_after_days)
        write_batch(batch.where(late), late_path, batch_id)
        partial = batch.where(~late).groupBy("order_date", "region", "customer_id", "order_id").agg(
            F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines"), F.max("loaded_at").alias("loaded_at")
        )
        write_batch(partial, partials_path, batch_id)

    return run_on_new_lines(lines, handle, checkpoint, available_now)


def daily_sales(spark: SparkSession, partials_path: str, late_after_days: int = 7, closed_only: bool = False) -> DataFrame:
    """Fold the partials into one row per (order_date, region). With ``closed_only``
    keep the days already closed: ``late_after_days`` days after the day began, by the
    latest load time seen."""
    partials = read_batches(spark, partials_path)
    per_order = partials.groupBy("order_date", "region", "customer_id", "order_id").agg(
        F.sum("sales").alias("_s"), F.sum("lines").alias("_l")
    )
    out = per_order.groupBy("order_date", "region").agg(
        F.sum("_s").cast("decimal(28,4)").alias("sales"),
        F.sum("_l").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("orders"),
    )
    if closed_only:
        seen = partials.agg(F.max("loaded_at").alias("_seen"))
        out = attach_total(out, seen).where(is_late("_seen", "order_date", late_after_days)).drop("_seen")
    return out
