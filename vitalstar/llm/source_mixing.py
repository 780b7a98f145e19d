"""Mixing sources to target weights by Poisson replication.

To make a source's share of the mix equal its target weight, its documents are repeated
``rate`` times on average. Each document gets a whole number of copies from a Poisson
distribution with that mean. The number is the inverse of the distribution at a uniform
value taken from a hash of the document's ID, so it does not depend on how rows are
partitioned and is the same in a rerun after lost executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.scratch import Scratch

#: Terms added up of the distribution for one draw; larger means are drawn as sums of several.
MEAN_PER_DRAW = 8.0
_TERMS = 60


def _uniform(*parts: Column) -> Column:
    """A value in (0, 1) from a hash."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12).cast("double") + 0.5) / float(2**52)


def poisson(mean: Column, *key: Column) -> Column:
    """A Poisson-distributed number with the given mean, fixed by the key.

    A mean above ``MEAN_PER_DRAW`` is split into equal smaller ones whose draws add up.
    """
    draws = F.greatest(F.lit(1), F.ceil(mean / MEAN_PER_DRAW)).cast("int")

    def draw(k: Column) -> Column:
        share, u = mean / draws, _uniform(*key, k)
        start = F.struct(F.exp(-share).alias("p"), F.exp(-share).alias("sum"), F.lit(0).alias("n"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, lambda s, i: F.when(u <= s["sum"], s).otherwise(
            F.struct((s["p"] * share / i).alias("p"), (s["sum"] + s["p"] * share / i).alias("sum"),
                     i.cast("int").alias("n"))))["n"]

    return F.aggregate(F.transform(F.sequence(F.lit(1), draws), draw), F.lit(0), lambda a, b: a + b)


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source",
                     text: str = "text", most: float | None = None) -> DataFrame:
    """``(source, n_docs, n_chars, weight, rate, meets_target)``: how often each source's documents are repeated on average.

    ``weights`` are target shares of the characters in the mix and need not add up to
    one; a source without an entry gets none. Without ``weights``, each source is
    weighted by the square root of its size, which lifts small sources and tames a
    dominant one. The mix is as large as the input as far as the weighted sources go.
    Null is a source of its own, named by the key None.

    ``most`` limits the rate, since a small source may else be repeated thousands of times. A source
    held back by it, or without any text to repeat, doesn't meet its target.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.count("*").alias("n_docs"), F.coalesce(F.sum(F.length(text)), F.lit(0)).cast("double").alias("n_chars"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.sqrt("n_chars"))
    else:
        named = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        sizes = (sizes.join(named, F.col("source").cast("string").eqNullSafe(F.col("name")), "left").drop("name")
                 .fillna(0.0, ["weight"]))
    sizes = Scratch(docs.sparkSession, "source-sizes").save(sizes, "sizes")
    all_chars, all_weight = sizes.agg(F.sum("n_chars"), F.sum(F.when(F.col("n_chars") > 0, F.col("weight")))).first()
    scale = (all_chars or 0.0) / (all_weight or 1.0)
    rate = F.when((F.col("weight") > 0) & (F.col("n_chars") > 0), F.col("weight") / F.col("n_chars") * scale).otherwise(0.0)
    held = F.lit(False) if most is None else rate > most
    meets = (F.col("weight") <= 0) | ((F.col("n_chars") > 0) & ~held)
    return sizes.withColumns({"meets_target": meets, "rate": F.when(held, most).otherwise(rate)}).select(*sizes.columns, "rate", "meets_target")


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 0, id_column: str = "doc_id",
                source: str = "source", text: str = "text", most: float | None = None) -> DataFrame:
    """``docs`` with each row repeated by its source's rate, in a random global order.

    Adds ``copy``, counted from 1; an input column of that name is replaced. Rows with
    one ID get the same number of copies. Sources without any text are left out, as no
    number of copies gives them a share. The order is by a hash of ID and copy, range
    partitioned, so that even a source with most rows is spread over all partitions. ``most`` limits the
    average number of copies, see :func:`repetition_rates`.
    """
    rates = repetition_rates(docs, weights, source, text, most).select(F.col("source").alias("rate of"), F.col("rate").alias("mean copies"))
    columns = [c for c in docs.columns if c != "copy"]
    copies = poisson(F.col("mean copies"), F.lit(seed), F.col(id_column))
    return (docs.select(*columns).join(rates, F.col(source).eqNullSafe(F.col("rate of")))
            .withColumn("number of copies", copies).where("`number of copies` > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), F.col("number of copies"))).alias("copy"))
            .orderBy(F.xxhash64(F.lit(seed + 1), F.col(id_column), F.col("copy")), id_column, "copy"))

