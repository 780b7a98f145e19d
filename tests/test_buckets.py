"""The distributed position buckets equal a brute-force NTILE, also for a hot group with ties."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitalstar.operators.buckets import bucket_of_position, position_buckets, ranked_positions


def brute_ntile(values, n):
    """NTILE(n) by position: the first N mod n buckets hold one extra row."""
    size = len(values)
    q, r = divmod(size, n)
    out, pos = [], 0
    for b in range(1, n + 1):
        take = q + 1 if b <= r else q
        out.extend([b] * take)
        pos += take
    return out


def test_bucket_formula_matches_brute_force(spark):
    rows = [(total, pos) for total in range(1, 40) for pos in range(1, total + 1)]
    df = spark.createDataFrame(rows, "total long, pos long")
    for n in (2, 4, 7):
        got = {(r.total, r.pos): r.b for r in df.select("total", "pos", bucket_of_position(F.col("pos"), F.col("total"), n).alias("b")).collect()}
        for total in range(1, 40):
            expect = brute_ntile(list(range(total)), n)
            assert [got[(total, p)] for p in range(1, total + 1)] == expect


def test_sizes_of_ten_and_three(spark):
    df = spark.createDataFrame([("a", float(i), f"k{i:02d}") for i in range(10)] +
                               [("b", 1.0, f"k{i}") for i in range(3)], "g string, v double, k string")
    out = position_buckets(df, "g", "v", "k", 4).collect()
    sizes = {}
    for r in out:
        sizes.setdefault(r.g, {}).setdefault(r.bucket, 0)
        sizes[r.g][r.bucket] += 1
    assert sizes["a"] == {1: 3, 2: 3, 3: 2, 4: 2}
    assert sorted(r.bucket for r in out if r.g == "b") == [1, 2, 3]


def test_hot_group_with_ties_matches_window(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        v = float(rnd.choice([0, 0, 0, 1, 2, 3])) if g == "hot" else rnd.random()
        rows.append((g, v, f"f{i:05d}"))
    df = spark.createDataFrame(rows, "g string, v double, k string").repartition(5)
    ours = position_buckets(df, "g", "v", "k", 4, partitions=9)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k").asc())
    ref = df.select("g", "v", "k", F.row_number().over(w).alias("position"), F.ntile(4).over(w).alias("bucket"))
    def key(r):
        return (r[0] is None, r[0] or "", r[2])
    a = sorted((tuple(r) for r in ours.select("g", "v", "k", "position", "bucket").collect()), key=key)
    b = sorted((tuple(r) for r in ref.collect()), key=key)
    assert a == b


def test_few_groups_leave_numbered_rows_in_place(spark, capsys):
    rows = spark.range(1000).select((F.col("id") % 3).cast("string").alias("g"), F.col("id").cast("double").alias("v"), F.col("id").alias("k"))
    ranked = ranked_positions(rows, "g", "v", "k")
    capsys.readouterr()
    ranked.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert {r.k: r.position for r in ranked.where("g = '0'").collect()} == {k: n + 1 for n, k in enumerate(range(999, -1, -3))}
