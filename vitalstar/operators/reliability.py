"""Which source to trust where several describe the same thing differently.

Sources and values weigh each other: the value backed by the most weight is picked, and a
source weighs as much as the share of its claims that were picked, in turns until nothing
changes. Which sources agree on a subject is all that a turn depends on, so subjects are
counted once by that pattern of agreement. Every turn then reads those few counts,
however many subjects there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weights are whole millionths, so sums don't depend on the order of adding.
FULL_WEIGHT = 1_000_000
MAX_TURNS = 20


def _winner(weights: dict[tuple[str, str], int]) -> Column:
    """The sources behind the picked value: most weight, then the highest rank among its sources."""
    lookup = F.map_from_entries(F.array(*[
        F.struct(F.struct(F.lit(a).alias("attribute"), F.lit(s).alias("source")), F.lit(w).cast("long")) for (a, s), w in weights.items()]))

    def backed(sources: Column) -> Column:
        weight = F.aggregate(sources, F.lit(0).cast("long"), lambda total, s: total + F.coalesce(
            F.try_element_at(lookup, F.struct(F.col("attribute"), s["source"].alias("source"))), F.lit(0).cast("long")))
        return F.struct(weight.alias("weight"), F.array_max(sources).alias("first"), sources.alias("sources"))
    return F.array_max(F.transform("camps", backed))["sources"]


def settle_claims(claims: DataFrame, folder: str, max_turns: int = MAX_TURNS) -> DataFrame:
    """``(attribute, source, claims, confirmed, reliability)`` for each attribute on its own.

    ``claims`` has ``attribute, subject, source, rank, value`` without nulls, at most one
    row for a source, subject and attribute. Subjects with one claim are left out. The picked value of
    every other one is written to ``<folder>/picked``, with the sources that claim it.
    ``folder`` must be new.
    """
    spark = claims.sparkSession
    camps = claims.groupBy("attribute", "subject", "value").agg(F.array_sort(F.collect_list(F.struct("rank", "source"))).alias("sources"))
    subjects = camps.groupBy("attribute", "subject").agg(
        F.array_sort(F.collect_list("sources")).alias("camps"), F.collect_list(F.struct("sources", "value")).alias("values"))
    subjects.where(F.aggregate("camps", F.lit(0), lambda n, c: n + F.size(c)) > 1).write.parquet(f"{folder}/subjects")
    subjects = spark.read.parquet(f"{folder}/subjects")
    subjects.groupBy("attribute", "camps").agg(F.count("*").alias("n")).write.parquet(f"{folder}/patterns")
    patterns = spark.read.parquet(f"{folder}/patterns")

    def count(weights: dict[tuple[str, str], int]) -> list:
        each = patterns.withColumn("winner", _winner(weights)).select("attribute", "n", "winner", F.explode(F.flatten("camps")).alias("by"))
        return (each.groupBy("attribute", F.col("by.source").alias("source"))
                .agg(F.sum("n").alias("claims"), F.sum(F.when(F.array_contains("winner", F.col("by")), F.col("n")).otherwise(0)).alias("confirmed"))
                .collect())

    weights = {(r["attribute"], r["source"]): FULL_WEIGHT for r in
               patterns.select("attribute", F.explode(F.flatten("camps")).alias("by")).select("attribute", "by.source").distinct().collect()}
    found = []
    for _ in range(max_turns if weights else 0):
        used, found = weights, count(weights)
        # The share in millionths, half up.
        weights = {(r["attribute"], r["source"]): (2 * FULL_WEIGHT * r["confirmed"] + r["claims"]) // (2 * r["claims"]) for r in found}
        if weights == used:
            break
    if found:
        picked = subjects.withColumn("winner", _winner(used))
        value = F.filter("values", lambda v: v["sources"] == F.col("winner"))[0]["value"]
        picked.select("attribute", "subject", value.alias("value"), F.col("winner.source").alias("sources")).write.parquet(f"{folder}/picked")
    rows = [(r["attribute"], r["source"], r["claims"], r["confirmed"], r["confirmed"] / r["claims"]) for r in found]
    return spark.createDataFrame(rows, "attribute string, source string, claims long, confirmed long, reliability double")
