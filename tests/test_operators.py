"""Distributed operators against brute-force versions on small hand-made rows."""

import random

from pyspark.sql import functions as F

from basketlens.functions.columns import exact_round_percent
from basketlens.operators.ranking import global_running_total, ntile_global, ntiles_global, quantile_group, quantile_groups
from basketlens.operators.selection import argmax_cascade, most_frequent


def brute_groups(values, g):
    vals = [v for v in values if v is not None]
    n = len(vals)
    s = sorted(vals)
    cuts = set()
    for j in range(1, g):
        cuts.add(min(v for v in s if sum(1 for x in s if x <= v) * g >= j * n))
    return {v: 1 + sum(1 for c in cuts if c < v) for v in set(vals)}


def brute_ntile(keys, k):
    order = sorted(keys)
    n = len(order)
    q, m = divmod(n, k)
    out, pos = {}, 0
    for t in range(1, k + 1):
        size = q + 1 if t <= m else q
        for key in order[pos:pos + size]:
            out[key] = t
        pos += size
    return out


def test_quantile_group_keeps_ties_and_collapses(spark):
    # 100 customers, 70 share one value: fewer than five groups, ties together
    rows = [(i, 5.0 if i < 70 else float(i)) for i in range(100)] + [(100, None)]
    df = spark.createDataFrame(rows, "id long, x double")
    got = {r["id"]: r["g"] for r in quantile_group(df, "x", 5, "g").collect()}
    want = brute_groups([x for _, x in rows], 5)
    for i, x in rows:
        assert got[i] == (want[x] if x is not None else None)
    assert len({got[i] for i in range(70)}) == 1
    assert max(v for v in got.values() if v is not None) < 5


def test_quantile_group_random_against_brute_force(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 30)) for i in range(257)]
    df = spark.createDataFrame(rows, "id long, x long")
    for g in (3, 5, 10):
        got = {r["id"]: r["g"] for r in quantile_group(df, "x", g, "g").collect()}
        want = brute_groups([x for _, x in rows], g)
        assert all(got[i] == want[x] for i, x in rows)
        rev = {r["id"]: r["g"] for r in quantile_group(df, "x", g, "g", reverse=True).collect()}
        top = max(want.values())
        assert all(rev[i] == top + 1 - want[x] for i, x in rows)


def test_ntile_remainder_and_ties_by_id(spark):
    rows = [(i, i % 3) for i in range(13)]
    df = spark.createDataFrame(rows, "id long, x long")
    got = {r["id"]: (r["t"], r["r"]) for r in ntile_global(df, ["x", "id"], 5, "t", rank_out="r").collect()}
    want = brute_ntile([(x, i) for i, x in rows], 5)
    assert all(got[i][0] == want[(x, i)] for i, x in rows)
    sizes = sorted([sum(1 for v in got.values() if v[0] == t) for t in range(1, 6)], reverse=True)
    assert sizes == [3, 3, 3, 2, 2]
    assert sorted(v[1] for v in got.values()) == list(range(1, 14))


def test_ntile_fewer_rows_than_tiles(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(4)], "id long, x double")
    got = sorted(r["t"] for r in ntile_global(df, ["x", "id"], 10, "t").collect())
    assert got == [1, 2, 3, 4]


def test_running_total_with_weights(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 1000), rnd.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, x long, w long")
    got = {r["id"]: (r["c"], r["n"]) for r in global_running_total(df, ["x", "id"], "w", "c", total_out="n").collect()}
    total = sum(w for _, _, w in rows)
    run = 0
    for i, x, w in sorted(rows, key=lambda r: (r[1], r[0])):
        run += w
        assert got[i] == (run, total)


def test_exact_round_percent(spark):
    # (numerator, denominator, half-even, half-away)
    cases = [(1, 8, 12, 13), (3, 8, 38, 38), (5, 8, 62, 63), (1, 3, 33, 33), (2, 3, 67, 67), (-1, 8, -12, -13), (1, 0, None, None)]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in cases], "a long, b long")
    out = df.select(
        exact_round_percent(F.col("a"), F.col("b"), True).alias("e"),
        exact_round_percent(F.col("a"), F.col("b"), False).alias("u"),
    ).collect()
    assert [(r["e"], r["u"]) for r in out] == [(e, u) for _, _, e, u in cases]


def test_argmax_cascade_ties_and_single(spark):
    rows = [(1, "b", 3, 5), (1, "a", 3, 5), (1, "c", 3, 4), (2, "z", 1, 1), (2, "y", 2, 0)]
    df = spark.createDataFrame(rows, "c long, k string, o long, u long")
    tied = sorted((r["c"], r["k"]) for r in argmax_cascade(df, ["c"], ["k"], [("o", "desc"), ("u", "desc")], ties=True).collect())
    assert tied == [(1, "a"), (1, "b"), (2, "y")]
    one = sorted((r["c"], r["k"]) for r in argmax_cascade(df, ["c"], ["k"], [("o", "desc"), ("u", "desc")], ties=False).collect())
    assert one == [(1, "a"), (2, "y")]
    fewest = sorted((r["c"], r["k"]) for r in argmax_cascade(df, ["c"], ["k"], [("o", "asc"), ("u", "desc")], ties=False).collect())
    assert fewest == [(1, "a"), (2, "z")]


def test_most_frequent_ties_to_smallest(spark):
    rows = [(1, "B"), (1, "A"), (1, "B"), (1, "A"), (2, None), (3, None), (3, "x")]
    df = spark.createDataFrame(rows, "c long, v string")
    got = {r["c"]: r["m"] for r in most_frequent(df, ["c"], "v", "m").collect()}
    assert got == {1: "A", 3: "x"}


def test_ntiles_of_several_measures_equal_single_ones(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 9), None if i % 11 == 0 else rnd.random()) for i in range(103)] + [(None, 3, 0.5)]
    df = spark.createDataFrame(rows, "id long, x long, y double")
    got = ntiles_global(df, "id", {"x": "tx", "y": "ty"}, 7).collect()
    for column, tile in (("x", "tx"), ("y", "ty")):
        single = {r["id"]: r["t"] for r in ntile_global(df, [column, "id"], 7, "t").collect()}
        assert {r["id"]: r[tile] for r in got} == single


def test_quantile_groups_of_several_measures(spark):
    rnd = random.Random(6)
    rows = [(i, rnd.randint(0, 40), None if i % 9 == 0 else rnd.random(), None) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, x long, y double, z date")
    got = {r["id"]: r for r in quantile_groups(df, [("x", 4, "gx", False), ("y", 6, "gy", True), ("z", 3, "gz", True)]).collect()}
    of_x, of_y = brute_groups([r[1] for r in rows], 4), brute_groups([r[2] for r in rows], 6)
    top = max(of_y.values())
    for i, x, y, _ in rows:
        assert (got[i]["gx"], got[i]["gy"], got[i]["gz"]) == (of_x[x], None if y is None else top + 1 - of_y[y], None)
    assert not quantile_groups(df.limit(0), [("x", 4, "gx", False)]).collect()
