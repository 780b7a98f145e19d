"""Groups of near-duplicate documents by MinHash with tensored banding.

Texts are compared as sets of five-word shingles. Each set gets two small
collections of hash values, every value made of ``ROWS`` minima. A table key is a
pair with one value from each, so ``TABLES`` x ``TABLES`` tables cost only
``2 * TABLES * ROWS`` minima. Two sets of similarity s share a key with probability
``(1 - (1 - s**ROWS)**TABLES)**2``: 0.9998 at 0.85, below 0.002 at 0.2.

Sharing a key makes documents candidates; links are confirmed on the full sets, without
pairing all members of a key with each other (see ``links``).
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.links import bucket_hubs, confirmed_links, grouped_documents
from vitalstar.llm.scratch import Scratch
from vitalstar.llm.words import Words, mix, with_text_columns

SHINGLE_WORDS = 5
TABLES = 10
ROWS = 3

_RANDOM = np.random.Generator(np.random.PCG64(4711))
_FACTORS = _RANDOM.integers(1, 2**63, (2 * TABLES, ROWS), dtype=np.uint64) | np.uint64(1)
_TERMS = _RANDOM.integers(1, 2**63, (2 * TABLES, ROWS), dtype=np.uint64)


def _sets(texts: list[bytes | None]) -> tuple[list[np.ndarray], np.ndarray]:
    values, first = Words(texts).shingles(SHINGLE_WORDS)
    sets = [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return sets, np.fromiter(map(len, sets), np.int64, len(sets))


def _signatures():
    def score(texts):
        sets, sizes = _sets(texts)
        filled = np.flatnonzero(sizes)
        halves = np.zeros((len(sets), 2 * TABLES), dtype=np.uint64)
        if len(filled):
            values = np.concatenate([sets[k] for k in filled])
            starts = np.concatenate(([0], np.cumsum(sizes[filled])[:-1]))
            for t in range(2 * TABLES):
                for r in range(ROWS):
                    least = np.minimum.reduceat(values * _FACTORS[t, r] + _TERMS[t, r], starts)
                    halves[filled, t] = mix(halves[filled, t] + least)
        return {"n_shingles": sizes, "set_key": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "halves": list(halves.view(np.int64))}
    return score


def _shingle_sets():
    return lambda texts: {"shingles": [s.view(np.int64) for s in _sets(texts)[0]]}


def _bucket_members(classes: DataFrame, scratch: Scratch) -> DataFrame:
    """``(bucket, node, n)``: the table keys that at least two nodes share.

    A key can only be shared if both of its values are, so the values are counted
    first, and keys are formed from the shared ones alone.
    """
    values = scratch.save(classes.select("node", F.posexplode("halves").alias("t", "value")), "values")
    shared = values.groupBy("t", "value").count().where("count > 1")
    left = F.col("t") < TABLES
    pair = F.struct("t", "value")
    live = (values.join(shared, ["t", "value"], "left_semi").groupBy("node")
            .agg(F.collect_list(F.when(left, pair)).alias("x"), F.collect_list(F.when(~left, pair)).alias("y")))
    keys = (live.select("node", "y", F.explode("x").alias("x")).select("node", "x", F.explode("y").alias("y"))
            .select("node", F.xxhash64("x", "y").alias("bucket")))
    keys = scratch.save(keys, "keys")
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return scratch.save(keys.join(sizes, "bucket"), "members")


def near_duplicate_groups(docs: DataFrame, threshold: int = 85, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``<id>, n_shingles, component_id, kept``.

    Documents are linked if their shingle sets have a Jaccard similarity of at least
    ``threshold`` percent. ``component_id`` is the smallest ID that links lead to, and
    only that document is ``kept``. Null, empty and blank texts have no shingles, are
    linked with nothing and are kept. Rows repeated in full count once; of rows that
    share an ID but not a text, each text is linked by itself and the ID's row has the
    smallest component. Rows without an ID are left out. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).alias("node"), F.col(text).alias("text")).where("node is not null")
    signed = scratch.save(with_text_columns(
        texts, "n_shingles long, set_key binary, halves array<long>", _signatures), "signatures")
    classes = (signed.where("n_shingles > 0").groupBy("set_key")
               .agg(F.min("node").alias("node"), F.first("halves").alias("halves")))
    members = _bucket_members(classes, scratch)
    stars = scratch.save(bucket_hubs(members).where("hub <> node"), "hub-pairs")

    involved = stars.select("node").union(stars.select("hub")).distinct()
    sets = scratch.save(with_text_columns(texts.join(involved, "node", "left_semi"), "shingles array<long>",
                                          _shingle_sets), "sets")
    links = confirmed_links(stars, sets, threshold, scratch)
    scratch.drop("sets", "values", "keys", "members", "hub-pairs")
    grouped = grouped_documents(signed, links, scratch)
    return (grouped.select(F.col("node").alias(id_column), "n_shingles", "component_id")
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, threshold: int = 85, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each group of near duplicates, all columns kept.

    Of rows that share an ID one stays. Rows without an ID aren't compared and all stay.
    """
    kept = near_duplicate_groups(docs, threshold, id_column, text).where("kept").select(id_column)
    named = docs.join(kept, id_column, "left_semi").dropDuplicates([id_column]).select(*docs.columns)
    return named.unionByName(docs.where(F.col(id_column).isNull()))
