"""Finding benchmark passages in documents with the Wu-Manber multi-pattern search.

Every window of 13 consecutive words of a benchmark item is a test string. Text is
normalised to lower-case words with single spaces and read in blocks of a few bytes:
a shift table tells from the block under the end of the search window how far the
window can move without missing a test string. Where it can't move, the block's hash
selects the test strings that may stand there, and a direct comparison decides.
The search moves through many places of a batch of texts at once.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.words import ALPHANUMERIC, Words, with_text_columns

WINDOW_WORDS = 13
#: Benchmark text whose tables are sent to the executors at once; more is searched in several passes.
BLOCK_CHARS = 16_000_000
_TABLE_BITS = 18
_STRIDE = 2048

HITS = "n_words long, hit_spans array<struct<first: long, last: long>>, hit_items array<string>"


def _spaced(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words with one space before each and after the last, and where each word's space is."""
    keep = ALPHANUMERIC[words.data]
    keep[words.start - 1] = True
    at = np.cumsum(keep) - 1
    data = words.data[keep]
    spaces = at[words.start - 1]
    data[spaces] = 32
    return np.append(data, np.uint8(32)), spaces


class PatternTables:
    """Shift and bucket tables for test strings of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.length = min(map(len, patterns))
        total = sum(map(len, patterns))
        # Blocks are long enough for a chance block of text to be in few test strings.
        self.block = max(1, min(self.length, 8, 3 + int(np.log(max(total, 2)) / np.log(16))))
        most = self.length - self.block + 1
        self.shift = np.full(1 << _TABLE_BITS, most, dtype=np.int64)
        heads = np.frombuffer(b"".join(p[:self.length] for p in patterns), np.uint8).reshape(-1, self.length)
        for at in range(most):
            found = self.hash(heads, np.arange(len(heads)) * self.length + at)
            np.minimum.at(self.shift, found, most - 1 - at)
        ends = self.hash(heads, np.arange(len(heads)) * self.length + most - 1)
        order = np.argsort(ends, kind="stable")
        self.buckets = {int(ends[g[0]]): g.tolist() for g in np.split(order, np.flatnonzero(np.diff(ends[order])) + 1)}

    def hash(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        flat = data.reshape(-1)
        value = np.zeros(len(at), dtype=np.uint64)
        for k in range(self.block):
            value = (value << np.uint64(8)) | flat[at + k]
        return (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)

    def find(self, data: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """``(places, pattern)`` for each test string that occurs in ``data``."""
        last = len(data) - self.length
        if last < 0:
            return []
        place = np.arange(0, last + 1, _STRIDE)
        limit = np.minimum(place + _STRIDE, last + 1)
        stops, tail = [], self.length - self.block
        while len(place):
            jump = self.shift[self.hash(data, place + tail)]
            stops.append(place[jump == 0])
            place = place + np.maximum(jump, 1)
            ahead = place < limit
            place, limit = place[ahead], limit[ahead]
        stop = np.concatenate(stops)
        bucket = self.hash(data, stop + tail)
        order = np.argsort(bucket, kind="stable")
        stop, bucket = stop[order], bucket[order]
        found = []
        for group in np.split(np.arange(len(stop)), np.flatnonzero(np.diff(bucket)) + 1) if len(stop) else []:
            for k in self.buckets.get(int(bucket[group[0]]), ()):
                text = np.frombuffer(self.patterns[k], np.uint8)
                places = stop[group]
                places = places[places + len(text) <= len(data)]
                for begin in range(0, len(text), 16):  # most places differ early
                    part = text[begin:begin + 16]
                    places = places[(data[places[:, None] + begin + np.arange(len(part))] == part).all(axis=1)]
                if len(places):
                    found.append((places, k))
        return found


def build_tables(items: list[tuple[str, str | None]]) -> list[tuple[PatternTables, list[list[str]]]]:
    """Search tables for the windows of all items, by length, with the items of each window."""
    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        words = Words([(text or "").encode()], ALPHANUMERIC)
        parts = [words.data[a:b].tobytes() for a, b in zip(words.start, words.end, strict=True)]
        for k in range(max(len(parts) - WINDOW_WORDS + 1, min(len(parts), 1))):
            owners.setdefault(b" " + b" ".join(parts[k:k + WINDOW_WORDS]) + b" ", set()).add(item)
    by_length: dict[int, list[bytes]] = {}
    for p in owners:
        by_length.setdefault(min(len(p), 48).bit_length(), []).append(p)
    return [(PatternTables(group), [sorted(owners[p]) for p in group]) for group in by_length.values()]


def _search(tables):
    """A scorer that finds the hit words and items of texts; ``tables`` is a broadcast."""
    def score(texts):
        words = Words(texts, ALPHANUMERIC)
        data, spaces = _spaced(words)
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[set[str]] = [set() for _ in texts]
        for table, owners in tables.value:
            for places, k in table.find(data):
                first = np.searchsorted(spaces, places)
                size = table.patterns[k].count(b" ") - 1
                doc = np.searchsorted(words.first, first, side="right") - 1
                inside = first + size <= words.first[doc + 1]
                for d, w in zip(doc[inside].tolist(), (first - words.first[doc])[inside].tolist(), strict=True):
                    spans[d].append((w, w + size))
                    items[d].update(owners[k])
        return {"n_words": words.count, "hit_spans": [_union(s) for s in spans], "hit_items": [sorted(i) for i in items]}
    return score


def _union(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], b)
        else:
            out.append({"first": a, "last": b})
    return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with the benchmark windows that occur in each whole text.

    Adds ``n_words``, ``hit_spans`` (ranges of hit words, the end exclusive),
    ``hit_items`` (IDs as strings, sorted), ``n_hit`` and ``contaminated``: at least one
    hit word and at least a twentieth of all words. Null texts have no words. Items
    without an ID or words are ignored, repeated items count once, and an empty
    benchmark hits nothing. Input columns with these names are replaced.

    Search tables are built from the benchmark on the driver in blocks of
    ``BLOCK_CHARS``, so their size is bounded however large the benchmark is; each
    further block is one more pass over the texts.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text"))
    items = items.where("id is not null and text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // BLOCK_CHARS))
    out = docs
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).collect()
        tables = docs.sparkSession.sparkContext.broadcast(build_tables([tuple(r) for r in rows]))
        last = b == blocks - 1
        before = [F.col(c).alias(f"{c} so far") for c in ("hit_spans", "hit_items")] if b else []
        out = with_text_columns(out.select("*", *before), HITS, partial(_search, tables), text, keep_text or not last)
        if b:
            out = (out.withColumn("hit_spans", F.concat("hit_spans", "hit_spans so far"))
                   .withColumn("hit_items", F.array_sort(F.array_union("hit_items", "hit_items so far")))
                   .drop("hit_spans so far", "hit_items so far"))
    if blocks > 1:
        covered = F.flatten(F.transform("hit_spans", lambda s: F.sequence(s["first"], s["last"] - 1)))
        n_hit = F.size(F.array_distinct(covered)).cast("long")
    else:
        n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return out.withColumn("n_hit", n_hit).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def digest(items: list[str]) -> str:
    """The digest of a list of item IDs that ``contamination_report`` gives."""
    return hashlib.sha256(",".join(items).encode()).hexdigest()


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: how many words lie in benchmark passages, of how many items, and the verdict."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"), "contaminated", "hit_spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that benchmark passages make up a twentieth of or more; all columns stay as they are."""
    aside = {c: f"{c} of the input" for c in ("n_words", "hit_spans", "hit_items", "n_hit", "contaminated") if c in docs.columns}
    found = find_benchmark_passages(docs.withColumnsRenamed(aside), benchmark, keep_text=True).where(~F.col("contaminated"))
    return found.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])
