"""Exact position buckets (SQL ``NTILE``) per group, computed without one task per group.

A window ``PARTITION BY group ORDER BY ...`` sends each group to a single task,
so a measure holding a tenth of all rows would be one straggler. Here the rows are
range-partitioned on the full sort key (group, value descending, key), which
splits even a single hot group with many equal values across tasks. Each task
numbers its rows in order; a small table of per-(group, partition) counts, whose
size is bounded by partitions + groups, turns local numbers into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstar.session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id() keeps the row index in the low 33 bits


def bucket_of_position(position: Column, total: Column, n: int) -> Column:
    """NTILE(n) bucket of a 1-based position among ``total`` rows.

    With q = total div n and r = total mod n, the first r buckets hold q+1 rows
    and the others q.
    """
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    first = F.floor((position - 1) / (q + 1)) + 1
    rest = r + F.floor((position - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")


def ranked_positions(df: DataFrame, group: str, value: str, key: str, partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1-based, by value descending then key ascending) and ``group_rows`` per group.

    The numbered rows are stored in the shared work folder, so the counts and the
    rows they are joined back to come from one fixed assignment of rows to
    partitions, and a lost executor does not force a re-sort.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(group).asc_nulls_first(), F.col(value).desc_nulls_last(), F.col(key).asc_nulls_first()]
    numbered = stored(
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id()), "positions")
    numbered = numbered.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    per_part = numbered.groupBy(group, "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first_mid")
    )
    by_group = Window.partitionBy(group).orderBy("_part")
    offsets = per_part.select(
        F.col(group).alias("_g"),
        F.col("_part").alias("_p"),
        "_first_mid",
        F.coalesce(F.sum("_rows").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("group_rows"),
    )
    # At most (partitions + groups - 1) rows: each range partition holds one contiguous
    # key range. They are stored, so that the planner knows whether they are few enough for a
    # broadcast, which leaves the rows where they are.
    offsets = stored(offsets, "offsets")
    cond = numbered[group].eqNullSafe(offsets["_g"]) & (numbered["_part"] == offsets["_p"])
    joined = numbered.join(offsets, cond, "inner")
    position = F.col("_before") + (F.col("_mid") - F.col("_first_mid")) + 1
    return joined.withColumn("position", position.cast("long")).drop("_mid", "_part", "_p", "_g", "_first_mid", "_before")


def position_buckets(df: DataFrame, group: str, value: str, key: str, n: int, partitions: int | None = None) -> DataFrame:
    """Rows of ``df`` with ``position`` and ``bucket`` = NTILE(n) within each group.

    Rows with a null value should be removed by the caller; they would sort last.
    """
    if n < 1:
        raise ValueError("the number of buckets must be at least 1")
    ranked = ranked_positions(df, group, value, key, partitions)
    return ranked.withColumn("bucket", bucket_of_position(F.col("position"), F.col("group_rows"), n)).drop("group_rows")
