"""Set-similarity join of documents on word n-grams, filtered by prefixes under several token orders.

Sort the shingles of every document by one global order. Two sets of similarity t or more
have a shingle in common among the first ``1 - t`` of each, whatever the order is, and among
``x`` further ones they have about ``x`` more. So each order gives a filter of its own, and
candidates must pass them all: documents that share enough prefix shingles under the first order
form groups, the second order only counts what is shared within those groups, and so on. All orders
begin with rare shingles, so a passage that very many documents share makes no candidates;
among shingles that are about as rare, each order has its own random sequence.

Where few documents share a passage, which is the usual case, each pair must share enough by itself.
A bitmap of both sets then gives a least number of differences, so that full sets are only
made for pairs that may well be linked. Larger groups are compared through a common hub, without forming all pairs.

Rarity comes from a table of counters over all shingles of all documents, which has the
same size for any input. It only decides the order, and any order gives the same links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.links import central_members, confirmed_links, confirmed_pairs, grouped_documents
from vitalstar.llm.scratch import Scratch
from vitalstar.llm.words import Words, mix, pieces, with_text_columns

SHINGLE_WORDS = 4
#: One entry for each order: by how many percent of its set a document's prefix is longer than it must be.
#: The first order looks at all documents, the others only at what it leaves over.
SPARE = (5, 15, 15)
COUNTER_BITS = 18
#: Documents that share a passage are paired with each other up to this number, and compared through a hub beyond it.
MOST_PAIRED = 32
BITMAP_BITS = 2048
#: Slots of the filter that finds the rows of given documents without moving texts.
FILTER_BITS = 24

_RANDOM = np.random.Generator(np.random.PCG64(1303))
_FACTORS = _RANDOM.integers(1, 2**63, len(SPARE), dtype=np.uint64) | np.uint64(1)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count_shingles(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's counters: how many shingles fall into each slot."""
    total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for batch in batches:
        texts = batch.column(0).cast(pa.large_binary())
        for part in pieces([len(t or b"") for t in texts.to_pylist()]):
            values, _ = Words(texts.slice(part.start, part.stop - part.start).to_pylist()).shingles(words)
            total += np.bincount(_slots(values), minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["slot", "n"])


def shingle_commonness(texts: DataFrame, words: int = SHINGLE_WORDS) -> np.ndarray:
    """For each slot of the counters: 0 unless it stands out from chance, and 4 more for each doubling of its count."""
    counted = (texts.select(F.col("text").cast("string")).mapInArrow(partial(_count_shingles, words), "slot int, n long")
               .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    counts = np.ones(1 << COUNTER_BITS)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    usual = np.median(counts)
    return np.minimum(4 * np.log2(np.maximum(counts / (usual + 5 * np.sqrt(usual)), 1)), 63).astype(np.uint64)


def _sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    values, first = Words(texts).shingles(words)
    return [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _prefixes(sets: list[np.ndarray], order: int, commonness: np.ndarray, threshold: int) -> list[np.ndarray]:
    """The first shingles of each set; linked sets share as many of them as ``_least_shared`` says."""
    every = np.concatenate([*sets, np.zeros(0, np.uint64)])
    rank = (commonness[_slots(every)] << np.uint64(58)) | (mix(every * _FACTORS[order]) >> np.uint64(6))
    out, at = [], 0
    for s in sets:
        n = len(s)
        size = n - -(-threshold * n // 100) + max(1, SPARE[order] * n // 100) if n else 0
        own = rank[at:at + n]
        out.append((s[np.argpartition(own, size - 1)[:size]] if size < n else s).view(np.int64))
        at += n
    return out


def _bitmaps(sets: list[np.ndarray]) -> list[np.ndarray]:
    """A bitmap for each set. Every bit that only one of two sets has stands for at least one shingle that only it has."""
    bits = np.zeros((len(sets), BITMAP_BITS), dtype=np.uint8)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bits[row, (mix(np.concatenate([*sets, np.zeros(0, np.uint64)])) % np.uint64(BITMAP_BITS)).astype(np.int64)] = 1
    return list(np.packbits(bits, axis=1).view(np.int64))


def _signer(words: int, commonness: np.ndarray, threshold: int):
    def score(texts):
        sets = _sets(texts, words)
        return {"n_shingles": [len(s) for s in sets], "set_key": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "bitmap": _bitmaps(sets), "prefix": _prefixes(sets, 0, commonness, threshold)}
    return score


def _set_maker(words: int, commonness: np.ndarray, threshold: int):
    def score(texts):
        sets = _sets(texts, words)
        return {"shingles": [s.view(np.int64) for s in sets],
                "prefixes": [list(p) for p in zip(*(_prefixes(sets, k, commonness, threshold) for k in range(1, len(SPARE))), strict=True)]}
    return score


def _least_shared(n: Column, order: int, threshold: int) -> Column:
    """How many prefix shingles a set of ``n`` shares with any that it is linked with.

    The other set may be smaller, but has at least what both have in common.
    """
    return F.greatest(F.lit(1), F.floor(SPARE[order] * F.ceil(threshold * n / 100) / 100))


def _size_bands(n: Column, threshold: int) -> Column:
    """Two bands of set sizes for each size; sets whose sizes allow a link have one in common."""
    band = F.floor(F.log(n) / max(math.log(100 / threshold) * (1 + 1e-9), 1e-6))
    return F.array(band, band + 1)


def _joint(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` whose ``key`` several nodes have, with their number ``n`` and a ``bucket`` that is equal for keys of the same nodes.

    Near copies share dozens of shingles, which so become a few buckets.
    """
    held = (rows.groupBy(*key).agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("nodes"))
            .where("n > 1").select(*key, "n", F.xxhash64("n", "nodes").alias("bucket")))
    return rows.join(held, list(key))


def _shared_buckets(tokens: DataFrame) -> DataFrame:
    """``(token, node, shared)`` from ``tokens (node, token)``: tokens that nodes share, those of the same nodes as one."""
    return _joint(tokens.repartition("token"), "token").groupBy("node", F.col("bucket").alias("token")).agg(F.count("*").alias("shared"))


def _members(tokens: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``(group, bucket, node, n, shared, least)`` from ``tokens (group, node, token, shared, least)``: what nodes share within their group.

    A node needs ``least`` shared tokens within a group to stay there.
    """
    each = (_joint(tokens, "group", "token").groupBy("group", "node", F.xxhash64("group", "bucket").alias("bucket"), "n")
            .agg(F.sum("shared").alias("shared"), F.first("least").alias("least")))
    each = scratch.save(each, f"{name}-shared")
    enough = each.groupBy("group", "node").agg(F.sum("shared").alias("shared"), F.first("least").alias("least")).where("shared >= least")
    members = scratch.save(each.join(enough, ["group", "node"], "left_semi"), f"{name}-members")
    scratch.drop(f"{name}-shared")
    return members


def _groups(members: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``(group, hub, node)``: smaller groups of ``members`` that share tokens, each with a central one."""
    found = scratch.save(members.join(central_members(members), "bucket")
                         .select(F.xxhash64("group", "hub.node").alias("group"), F.col("hub.node").alias("hub"), "node").distinct(), f"{name}-found")
    # Of groups of the same nodes, one is enough.
    kept = (found.groupBy("group").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("nodes"))
            .where("n > 1").groupBy("n", "nodes").agg(F.min("group").alias("group")))
    groups = scratch.save(found.join(kept, "group", "left_semi"), name)
    scratch.drop(f"{name}-found")
    return groups


def _close_pairs(members: DataFrame, signed: DataFrame, threshold: int) -> DataFrame:
    """Pairs ``(a, b)`` that share enough tokens in buckets of few nodes and whose bitmaps allow a link."""
    x, y = members.alias("x"), members.alias("y")
    pairs = (x.join(y, F.expr("x.bucket = y.bucket and x.node < y.node"))
             .groupBy("x.group", F.col("x.node").alias("a"), F.col("y.node").alias("b"))
             .agg(F.sum("x.shared").alias("shared"), F.max(F.greatest("x.least", "y.least")).alias("least"))
             .where("shared >= least").select("a", "b").distinct())
    side = lambda c: signed.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("bitmap").alias(f"bitmap_{c}"))
    apart = F.aggregate(F.zip_with("bitmap_a", "bitmap_b", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n)
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .where((100 + threshold) * apart <= (100 - threshold) * (F.col("n_a") + F.col("n_b"))).select("a", "b").distinct())


def _rows_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose node is in ``nodes``, and perhaps a few others: tasks get a bitmap of fixed size, and no text is moved."""
    slot = F.shiftrightunsigned(F.xxhash64("node"), 64 - FILTER_BITS)
    used = nodes.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy().astype(np.uint64)
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    np.bitwise_or.at(bits, (used >> np.uint64(6)).astype(np.int64), np.uint64(1) << (used & np.uint64(63)))
    wanted = texts.sparkSession.createDataFrame(pa.table({"bits": pa.array([bits.view(np.int64)])}))
    found = F.getbit(F.get("bits", F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(63).cast("int")) == 1
    return texts.join(F.broadcast(wanted), found, "left_semi")


def linked_groups(docs: DataFrame, threshold: int = 85, words: int = SHINGLE_WORDS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``<id>, n_shingles, component_id``.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``threshold`` percent; ``component_id`` is the smallest ID that links lead to.
    A text of fewer words, but not none, has its whole sequence as its one shingle. Null, empty
    and blank texts have no shingles and are linked with nothing. Rows repeated in full count
    once; of rows that share an ID but not a text, each text is linked by itself and the ID's
    row has the smallest component. Rows without an ID are left out. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col(id_column).alias("node"), F.col(text).alias("text")).where("node is not null")
    given = (words, shingle_commonness(texts, words), threshold)
    signed = scratch.save(with_text_columns(
        texts, "n_shingles long, set_key binary, bitmap array<long>, prefix array<long>", partial(_signer, *given)), "signed")

    # Only shingles that different sets have in their prefixes matter; of equal sets, one stands for all.
    # Both uses of the tokens read the same shuffled rows.
    tokens = signed.select("node", F.explode("prefix").alias("token")).repartition("token")
    shared = tokens.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    first = signed.groupBy("set_key").agg(F.min("node").alias("node"))
    tokens = _shared_buckets(tokens.join(shared, "token", "left_semi").join(first, "node", "left_semi"))
    sizes = signed.select("node", _least_shared(F.col("n_shingles"), 0, threshold).alias("least"),
                          F.explode(_size_bands(F.col("n_shingles"), threshold)).alias("group")).distinct()
    tokens = scratch.save(tokens, "tokens")
    members = _members(tokens.join(sizes, "node"), scratch, "groups")
    pairs = scratch.save(_close_pairs(members.where(F.col("n") <= MOST_PAIRED), signed, threshold), "pairs")
    groups = _groups(members.where(F.col("n") > MOST_PAIRED), scratch, "groups")
    scratch.drop("tokens", "groups-members")

    involved = groups.select("node").union(pairs.select("a")).union(pairs.select("b"))
    sets = scratch.save(with_text_columns(_rows_of(texts, involved), "shingles array<long>, prefixes array<array<long>>",
                                          partial(_set_maker, *given)), "sets")
    for k in range(1, len(SPARE)):
        grouped = sets.join(groups.select("node").distinct(), "node", "left_semi")
        tokens = scratch.save(_shared_buckets(grouped.select("node", F.explode(F.col("prefixes")[k - 1]).alias("token"))), f"tokens-{k}")
        least = sets.select("node", _least_shared(F.size("shingles"), k, threshold).alias("least")).distinct()
        members = _members(tokens.join(groups.select("group", "node"), "node").join(least, "node"), scratch, f"groups-{k}")
        groups = _groups(members, scratch, f"groups-{k}")
        scratch.drop(f"tokens-{k}", f"groups-{k}-members")

    sets = sets.select("node", "shingles")
    links = (confirmed_links(groups.where("hub <> node").select("hub", "node").distinct(), sets, threshold, scratch)
             .union(scratch.save(confirmed_pairs(pairs, sets, threshold), "linked-pairs")))
    scratch.drop("sets")
    return grouped_documents(signed, links, scratch).withColumnRenamed("node", id_column)
