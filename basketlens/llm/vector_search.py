"""Approximate nearest neighbours by cross-polytope hashing with several probes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import written_once

_FOUND = "query_id long, vec_id long, score double"
_HASHED = "table int, axis int, band int, asks boolean, vec_id long, vector binary"


def rotate(vectors: np.ndarray, table: int, seed: int) -> np.ndarray:
    """Pseudo-random rotation of the rows: three times random signs, then a fast Hadamard
    transform. The width must be a power of two."""
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, vectors.shape[1]))
    for flip in signs:
        vectors = vectors * flip
        half = 1
        while half < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            vectors = vectors.reshape(len(vectors), -1)
            half *= 2
    return vectors


def nearest_axes(rotated: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each row, nearest first: 2 * dimension, plus 1 if
    the axis is a negative one."""
    signed = np.stack([rotated, -rotated], axis=2).reshape(len(rotated), -1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :count]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda v: v != 0)


def _hash(vectors: DataFrame, longest: dict[int, float], width: int, tables: int, probes: int, seed: int) -> DataFrame:
    """A row for each table and vector that is stored, and for each table, query and probe.
    ``longest`` has the greatest length in each band; queries belong to no band."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                given = [np.array(v, np.float64) for v in part.column("embedding").to_pylist()]
                stored, asks = (np.array(part.column(c).to_pylist(), bool) for c in ("stored", "asks"))
                ids = np.array(part.column("vec_id").to_pylist(), np.int64)
                points = np.zeros((len(given), width))
                for row, vector in zip(points, given):
                    row[: len(vector)] = vector
                norms = np.linalg.norm(points, axis=1)
                # One more coordinate lifts the stored vectors of a band to equal length, so that
                # the smallest angle to a query belongs to the largest inner product.
                bands = np.array(part.column("band").to_pylist(), np.int32)
                lifted = points.copy()
                lifted[:, -1] = np.sqrt(np.maximum(np.array([longest[b] for b in bands.tolist()]) ** 2 - norms**2, 0))
                binary = [v.tobytes() for v in given]
                for table in range(tables):
                    near, sought = (nearest_axes(rotate(x, table, seed), n) for x, n in ((lifted, 1), (points, probes)))
                    at = np.concatenate([np.flatnonzero(stored), np.repeat(np.flatnonzero(asks), probes)])
                    axes = np.concatenate([near[stored, 0], sought[asks].ravel()]).astype(np.int32)
                    asked = np.arange(len(at)) >= stored.sum()
                    band = pa.array(bands[at], mask=asked)
                    columns = [np.full(len(at), table, np.int32), axes, band, asked, ids[at], [binary[i] for i in at]]
                    names = ["table", "axis", "band", "asks", "vec_id", "vector"]
                    yield pa.RecordBatch.from_arrays([pa.array(c) if c is not band else c for c in columns], names)

    return vectors.mapInArrow(run, _HASHED)


def _best_in_block(k: int):
    """Exact inner products of a block's queries and vectors; the k best of each query."""

    def run(block: pa.Table) -> pa.Table:
        asks = np.array(block.column("asks").to_pylist(), bool)
        ids = np.array(block.column("vec_id").to_pylist(), np.int64)
        data = [np.frombuffer(v) for v in block.column("vector").to_pylist()]
        points = np.zeros((len(data), max(map(len, data))))
        for row, vector in zip(points, data):
            row[: len(vector)] = vector
        stored, names = points[~asks], ids[~asks]
        found = []
        for query, query_id in zip(points[asks], ids[asks]):
            scores = stored @ query
            scores[names == query_id] = -np.inf
            # Rounding may part equal vectors here, so take all near the k-th and rank these
            # by products that are summed in one order.
            least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) & (scores > -np.inf)) if np.isfinite(least) else np.flatnonzero(scores > -np.inf)
            exact = (stored[near] * query).sum(axis=1)
            best = np.lexsort([names[near], -exact])[:k]
            found.append((np.full(len(best), query_id), names[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _against_all(queries: DataFrame, stored: DataFrame, n_queries: int, n_stored: int, k: int, block_rows: int) -> DataFrame:
    """The k best of all ``stored`` vectors for each query, every block of queries with every
    block of vectors."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v, np.float64).tobytes() for v in batch.column("embedding").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(vectors, pa.binary())], ["vec_id", "vector"])

    def dealt(rows: DataFrame, asks: bool, own: str, own_rows: int, other: str, other_rows: int) -> DataFrame:
        own_blocks, other_blocks = (-(-n // block_rows) for n in (own_rows, other_rows))
        packed = rows.select("vec_id", "embedding").mapInArrow(pack, "vec_id long, vector binary")
        return packed.select(
            F.lit(asks).alias("asks"),
            "vec_id",
            "vector",
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
        )

    asking = dealt(queries, True, "query_block", n_queries, "vector_block", n_stored)
    asked = dealt(stored, False, "vector_block", n_stored, "query_block", n_queries)
    blocks = asking.unionByName(asked).groupBy("query_block", "vector_block")
    return _ranked(blocks.applyInArrow(_best_in_block(k), _FOUND), k)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    tables: int = 10,
    probes: int = 16,
    block_rows: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` vectors with the largest inner products found for each query row: query_id,
    rank (from 1), vec_id and score, ties to the smaller vec_id. A row is no candidate for
    itself.

    ``vectors`` has vec_id and embedding. In each of ``tables`` tables a vector is stored at
    its nearest signed axis after a random rotation, and a query looks at its ``probes``
    nearest axes. All that it meets there is ranked by exact inner products. Vectors of
    similar length form a band with buckets of its own, so that a few long ones do not crowd
    the others into the same buckets. Buckets are worked on in blocks of about ``block_rows``
    vectors and as many queries. A query that meets fewer than ``k`` vectors is compared with
    all of them, so it gets fewer only if there are no more.
    More than k + 1 copies of one vector are never among the best, so only those with the
    smallest ids are stored.
    Vectors that are null, empty, zero or hold null or non-finite numbers take no part; a
    shorter vector counts as filled up with zeros. An empty table gives no rows.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")).where(
        _usable(F.col("embedding"))
    )
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, v: total + v * v))
    # Rounded, so that vectors of length one share a band in spite of small errors.
    usable = usable.withColumn("band", F.round(F.log2(length) * 4).cast("int"))
    bands = usable.groupBy("band").agg(F.max(F.size("embedding")).alias("size"), F.max(length).alias("longest"), F.count(F.lit(1)).alias("rows")).collect()
    width = 1 << max((b["size"] for b in bands), default=1).bit_length()
    total = sum(b["rows"] for b in bands)
    kept = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    both = kept.select("vec_id", "embedding", "band", F.lit(False).alias("asks"), F.lit(True).alias("stored")).union(
        usable.where("asks").select("vec_id", "embedding", "band", F.lit(True), F.lit(False))
    )
    hashed = _hash(both, {b["band"]: b["longest"] for b in bands}, width, tables, probes, seed)
    # One row for each table, axis and band; queries look at all bands of an axis.
    on_axis = Window.partitionBy("table", "axis")
    buckets = (
        hashed.groupBy("table", "axis", "band")
        .agg(F.count_if("asks").alias("queries"), F.count_if(~F.col("asks")).alias("vectors"))
        .withColumn("query_blocks", F.ceil(F.sum("queries").over(on_axis) / block_rows))
        .where("band IS NOT NULL AND query_blocks > 0")
        .select("table", "axis", F.col("band").alias("held"), "query_blocks", F.ceil(F.col("vectors") / block_rows).alias("vector_blocks"))
    )
    own = F.when(F.col("asks"), F.col("query_blocks")).otherwise(F.col("vector_blocks"))
    others = F.when(F.col("asks"), F.col("vector_blocks")).otherwise(F.col("query_blocks"))
    blocks = (
        hashed.join(F.broadcast(buckets), ["table", "axis"])
        .where(F.col("asks") | (F.col("band") == F.col("held")))
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), own))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
        .withColumn("query_block", F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")))
        .withColumn("vector_block", F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")))
    )
    found = blocks.groupBy("table", "axis", "held", "query_block", "vector_block").applyInArrow(_best_in_block(k), _FOUND)
    best = written_once(_ranked(found, k))
    full = best.where(F.col("rank") == min(k, total - 1)).select(F.col("query_id").alias("vec_id"))
    short = usable.where("asks").join(full, "vec_id", "left_anti")
    n_short = short.count() if total > 1 else 0
    if not n_short:
        return best
    return best.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").union(
        _against_all(short, kept, n_short, total, k, block_rows)
    )
