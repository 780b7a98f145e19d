"""Best matches between names by the weight of their common words.

A rare word says more than a common one: a word found in n of N names weighs ln(N / n). The
similarity of two names is the weight of the words in both over the weight of the words in either.

All pairs that share a word would be far too many, since most names have one such as
HOSPITAL. The search takes each name's rarest word first. The best match found with it gives a
limit, and further words are only looked up while the weight of the words from there
on could still beat it. Names with the same words count as one on either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstar.functions.text import round_half_up
from vitalstar.session import checkpoint_root

#: Tasks over which the names on the searching side that have one word in common are dealt.
SALTS = 16


def name_words(name: Column) -> Column:
    """The distinct runs of letters and digits of a name, in capitals."""
    return F.array_distinct(F.transform(F.regexp_extract_all(name, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.upper))


def weighted_names(names: DataFrame) -> DataFrame:
    """``names`` with their ``words``, structs of weight and word from the rarest on, and the ``weight`` of them all."""
    n = names.count()
    each = names.select("id", F.explode(name_words(F.col("name"))).alias("word"))
    weights = each.groupBy("word").agg(F.log(F.lit(n) / F.count("*")).alias("weight"))
    words = each.join(weights, "word").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False).alias("words"))
    weight = F.aggregate("words", F.lit(0.0), lambda total, w: total + w.weight)
    return names.join(words, "id").withColumn("weight", weight)


def _scored(pairs: DataFrame) -> DataFrame:
    both = F.aggregate(F.array_intersect("words", "other_words"), F.lit(0.0), lambda total, w: total + w.weight)
    pairs = pairs.withColumn("both", both)
    return pairs.withColumn("similarity", F.coalesce(round_half_up(F.try_divide("both", F.col("weight") + F.col("other_weight") - F.col("both")), 6), F.lit(0.0)))


def best_matches(names: DataFrame) -> DataFrame:
    """``(id, name, match_id, match_name, similarity)`` for every name of the searching side that has a match above 0.

    ``names`` has ``(id, name, block, side)`` with unique IDs: ``side`` 0 searches, 1 is searched, and any other
    only counts for the weights. Only names of one block match. Of equally similar names the smallest ID wins;
    similarities are rounded to 6 places.
    """
    checkpoint_root(names.sparkSession)
    weighted = weighted_names(names.checkpoint()).where("side in (0, 1)").checkpoint()
    sets = weighted.groupBy("side", "block", "words", "weight").agg(F.min("id").alias("id"))
    others = sets.where("side = 1").select("block", F.col("id").alias("match_id"), F.col("words").alias("other_words"), F.col("weight").alias("other_weight"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    held = others.select("*", F.explode("other_words.word").alias("word"))
    known = held.select("block", "word").distinct()

    # Words that no name on the other side has can't match; ``left`` is the weight of those from a word on.
    own = sets.where("side = 0").select("block", "id", "words", "weight", F.posexplode("words").alias("place", "w"))
    own = own.select("block", "id", "words", "weight", "place", F.col("w.word").alias("word"), F.col("w.weight").alias("word_weight")).join(known, ["block", "word"], "left_semi")
    onwards = Window.partitionBy("id").orderBy("place")
    own = (own.withColumn("at", F.row_number().over(onwards))
           .withColumn("left", F.sum("word_weight").over(onwards.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
           .withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS))).checkpoint())
    postings = held.select("*", salts)
    first = _best(_scored(own.where("at = 1").join(postings, ["block", "word", "salt"])))
    limits = first.select("id", F.col("similarity").alias("limit"))
    open_ = own.where("at > 1").join(limits, "id").where(F.col("left") >= (F.col("limit") - 1e-6) * F.col("weight"))
    near = (F.least("weight", "other_weight") >= (F.col("limit") - 1e-6) * F.greatest("weight", "other_weight"))
    further = _best(_scored(open_.join(postings, ["block", "word", "salt"]).where(near)))
    found = _best(first.unionByName(further)).where("similarity > 0")

    keys = sets.where("side = 0").select("block", "words", F.col("id").alias("set_id"))
    members = weighted.where("side = 0").join(keys, ["block", "words"])
    names_of = weighted.where("side = 1").select(F.col("id").alias("match_id"), F.col("name").alias("match_name"))
    return (members.join(found.withColumnRenamed("id", "set_id"), "set_id").join(names_of, "match_id")
            .select("id", "name", "match_id", "match_name", "similarity"))


def _best(scored: DataFrame) -> DataFrame:
    """The most similar match of each ID, of equal ones the smallest."""
    top = scored.groupBy("id").agg(F.min(F.struct((-F.col("similarity")).alias("far"), "match_id")).alias("best"))
    return top.select("id", "best.match_id", (-F.col("best.far")).alias("similarity"))
