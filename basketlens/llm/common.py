"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import shared_root

# A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
# carriage return. ``bytes.split()`` cuts at exactly these, ``str.split()`` does not.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"

_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder of ``spark.checkpoint.dir`` and read back: later
    steps neither run its plan again nor depend on the executors that ran it."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes; null is empty."""
    return [t or b"" for t in batch.column(column).cast(pa.large_binary()).to_pylist()]


class WordNumbers(dict):
    """Numbers of words, from 0, in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def map_documents(df: DataFrame, function, schema: str) -> DataFrame:
    """Run ``function(batch) -> dict of columns`` over the Arrow batches of ``df``."""
    types = {name: _TYPES[kind] for name, kind in (field.split() for field in schema.split(", "))}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = function(batch)
                arrays = [c if isinstance(c := columns[name], pa.Array) else pa.array(c, kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays(arrays, list(types))

    return df.mapInArrow(run, schema)


def number_within(df: DataFrame, key: str, part: Column, order: list[str], out: str) -> DataFrame:
    """Add the position (from 0, without gaps) of each row among the rows of its ``key``.

    ``part`` splits a key's rows into parts that are numbered side by side, so a key with a
    third of all rows keeps many tasks busy. Positions follow (part, order); ``order`` must
    tell the rows of a part apart. ``df`` is read twice, so it should be a written table.
    """
    parted = df.withColumn("_part", part)
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parted.groupBy(F.col(key).alias("_key"), "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_key", F.col("_part").alias("_of"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(key, "_part").orderBy(*order)
    return (
        parted.withColumn("_place", F.row_number().over(inside))
        .join(offsets, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_of")))
        .withColumn(out, (F.col("_before") + F.col("_place") - 1).cast("long"))
        .drop("_key", "_of", "_before", "_place", "_part")
    )


def first_per_class(rows: DataFrame, label: str, most: int, slices: int = 64) -> DataFrame:
    """At most ``most`` rows of each ``label``, those with the smallest hash of doc_id.

    One label may hold most rows, so each is first cut to ``most`` rows within slices of it,
    which share the sorting; the last cut sees at most ``slices * most`` rows of a label.
    """
    turn = [F.xxhash64("doc_id"), F.col("doc_id")]
    rows = rows.withColumn("slice", F.pmod(F.hash("doc_id"), F.lit(slices)))
    for keys in ([label, "slice"], [label]):
        rows = rows.withColumn("turn", F.row_number().over(Window.partitionBy(*keys).orderBy(*turn)))
        rows = rows.where(F.col("turn") <= most).drop("turn")
    return rows.drop("slice")
