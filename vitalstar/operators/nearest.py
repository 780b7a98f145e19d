"""The nearest partner of each row within its group, without forming pairs.

A window over a whole group would sort it in one task. Here all rows are range-partitioned
by group and position; each task finds the nearest partner to both sides among its own
rows, and a small table of the outermost partners of each task fills in the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstar.session import checkpoint_root


def nearest_partners(rows: DataFrame, groups: list[str], position: str, key: str, is_partner: str, partitions: int | None = None) -> DataFrame:
    """``<groups>, <position>, partner_position, partner`` for each place of a row that isn't a partner.

    ``partner`` is the key of the partner at the nearest position of the same group; of
    equally near ones, it is the smallest key. Places of groups without a partner are left
    out. Groups, positions and keys must not be null.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    # Rows at one place share their nearest partner, so each place is one row.
    places = rows.groupBy(*groups, position).agg(
        F.min(F.when(F.col(is_partner), F.col(key))).alias("here"), F.bool_or(~F.col(is_partner)).alias("asks"))
    order = [*groups, position]
    placed = (places.repartitionByRange(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
              .withColumn("part", F.spark_partition_id()).checkpoint(eager=True))
    found = F.when(F.col("here").isNotNull(), F.struct(F.col(position).alias("position"), F.col("here").alias("partner")))
    placed = placed.withColumn("found", found)

    own = Window.partitionBy(*groups, "part").orderBy(position)
    ends = placed.groupBy(*groups, "part").agg(F.max("found").alias("last"), F.min("found").alias("first"))
    parts = Window.partitionBy(*groups).orderBy("part")  # one row for each group and task
    around = ends.select(*groups, "part",
                         F.last("last", ignorenulls=True).over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                         F.first("first", ignorenulls=True).over(parts.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    sides = placed.select("*", F.last("found", ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, 0)).alias("below"),
                          F.first("found", ignorenulls=True).over(own.rowsBetween(0, Window.unboundedFollowing)).alias("above"))

    def candidate(inner: str, outer: str):
        c = F.coalesce(F.col(inner), F.col(outer))
        return F.when(c.isNotNull(), F.struct(F.abs(c["position"] - F.col(position)).alias("distance"), c["partner"].alias("partner"),
                                              c["position"].alias("position")))
    nearest = F.least(candidate("below", "before"), candidate("above", "after"))
    return (sides.where("asks").join(around, [*groups, "part"]).withColumn("nearest", nearest).where("nearest is not null")
            .select(*groups, position, F.col("nearest.position").alias("partner_position"), F.col("nearest.partner").alias("partner")))
