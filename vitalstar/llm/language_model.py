"""Log probabilities of whole documents by a recurrent language model.

The probability of a word is that of its class given all words before it, times that of
the word within its class. A gated recurrent network gives the first. The second comes
from counts over all training documents, so the vocabulary is open and complete. The most
frequent words are classes of their own; others are classed by how they end, which tells
much about language, inflection and junk.

The network starts from a few texts and then learns from all of them: they are dealt into
parts of bounded size, a copy of the network learns from each part by itself, and the
copies' weights are averaged, in several rounds that each take other texts.

The counts of frequent words go to every task, in a table of bounded size. Other words
are rare by definition: their counts are joined, and only those tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.recurrent import GatedNetwork
from vitalstar.llm.scratch import Scratch
from vitalstar.llm.words import Words, pieces, with_text_columns

#: Words whose counts are sent to every task: 16 bytes each.
FREQUENT = 400_000
OWN_CLASS = 31
ENDINGS = 64
#: Texts that the network starts from, before it learns from all.
FIRST_TEXTS = 2_000
ROUNDS = 4
#: Tokens that a copy of the network learns from between two averages.
PART_TOKENS = 1_000_000


def _endings(words: Words) -> np.ndarray:
    """The class of each word by its last two bytes."""
    last, first = words.data[words.end - 1].astype(np.int64), words.data[np.maximum(words.end - 2, words.start)]
    return 1 + OWN_CLASS + (last * 37 + first * 11) % ENDINGS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def flush():
        every = np.concatenate(held)
        codes, at, which = np.unique(every[:, 0], return_index=True, return_inverse=True)
        n = np.bincount(which, every[:, 1].astype(float)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(every[at, 2].astype(np.int32)), pa.array(n)], ["code", "class", "n"])

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for part in pieces([x or 0 for x in pa.compute.binary_length(texts).to_pylist()]):
            words = Words(texts.slice(part.start, part.stop - part.start).to_pylist())
            codes, at, n = np.unique(words.hashes(), return_index=True, return_counts=True)
            held.append(np.column_stack([codes, n.astype(np.uint64), _endings(words)[at].astype(np.uint64)]))
            size += len(codes)
            if size > 3_000_000:  # what a task holds stays bounded however much it reads
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


class Frequent:
    """Codes of frequent words in order, their counts, and the classes that the first of them have to themselves."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        own = np.zeros(len(codes), dtype=np.int64)
        own[:OWN_CLASS] = np.arange(1, 1 + OWN_CLASS)[:len(codes)]
        order = np.argsort(codes)
        self.codes, self.counts, self.own = codes[order], counts[order], own[order]

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts, 0 for others, and own classes, 0 for none."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        return np.where(known, self.counts[at], 0), np.where(known, self.own[at], 0)


def _classes(texts: list[bytes | None], frequent: Frequent) -> tuple[list[np.ndarray], list[tuple[np.ndarray, ...]]]:
    """The class sequence of each text with its end, and per text what its words' own probabilities need."""
    sequences, details = [], []
    for part in pieces([len(t or b"") for t in texts]):
        words = Words(texts[part])
        codes = words.hashes()
        counts, own = frequent.find(codes)
        classes = np.where(own > 0, own, _endings(words)).astype(np.uint8)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            sequences.append(np.append(classes[a:b], np.uint8(0)))
        details.append((words, codes, counts, own, classes))
    return sequences, details


def _word_scorer(frequent, class_mass: np.ndarray, all_mass: float, n_texts: int):
    """Everything about a text but the probability of its classes, which it also gives, a byte each."""
    def score(texts):
        sequences, details = _classes(texts, frequent.value)
        base, within, known, rare = [], [], [], []
        for words, codes, counts, own, classes in details:
            for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                seen = counts[a:b] > 0
                logs = np.log10(counts[a:b][seen] + 1.0)
                base.append(logs.sum() + np.log10(n_texts + 1.0) - (b - a + 1) * np.log10(all_mass))
                shared = own[a:b] == 0
                within.append(logs[shared[seen]].sum() - np.log10(class_mass[classes[a:b][shared]]).sum())
                known.append(int(seen.sum()) + (n_texts > 0))
                rare.append(codes[a:b][~seen].view(np.int64))
        return {"n_tokens": [len(s) for s in sequences], "n_frequent": known, "base": base, "rare": rare, "within": within,
                "classes": [s.tobytes() for s in sequences]}
    return score


def _class_scorer(network: GatedNetwork):
    return lambda classes: {"model": network.score([np.frombuffer(c, np.uint8) for c in classes]) / np.log(10)}


def _learner(network: GatedNetwork, rate: float):
    """Trains a copy of the network on the texts of one part."""
    def learn(part: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        copy = deepcopy(network)
        copy.train([np.frombuffer(c, np.uint8) for c in part.column("classes").to_pylist()], updates=None, rate=rate)
        weights = np.concatenate([w.ravel() for w in copy.p.values()]).astype(np.float32)
        n = sum(pa.compute.binary_length(part.column("classes")).to_pylist())
        return pa.table({"part": part.column("part")[:1], "n": pa.array([n], pa.int64()), "weights": pa.array([weights.tobytes()], pa.binary())})
    return learn


def train_network(texts: DataFrame, n_tokens: int, n_classes: int, scratch: Scratch) -> GatedNetwork:
    """A network that has learned from the ``classes`` of all texts; ``place`` deals them into parts."""
    network = GatedNetwork(n_classes)
    first = texts.orderBy("place").limit(FIRST_TEXTS).select("place", "classes").toPandas().sort_values(["place", "classes"])
    network.train([np.frombuffer(c, np.uint8) for c in first["classes"]])
    n_parts = max(1, -(-n_tokens // (ROUNDS * PART_TOKENS)))
    dealt = texts.select("place", "classes", F.pmod("place", F.lit(ROUNDS)).alias("round"),
                         F.pmod(F.xxhash64("place"), F.lit(n_parts)).cast("long").alias("part"))
    for k in range(ROUNDS if n_tokens else 0):
        learned = (dealt.where(F.col("round") == k).select("part", "place", "classes").groupBy("part")
                   .applyInArrow(_learner(network, 0.004 * (1 - k / ROUNDS)), "part long, n long, weights binary"))
        total, n = 0.0, 0
        # One part after the other, so that the driver never holds them all.
        for r in scratch.save(learned, f"weights-{k}").orderBy("part").toLocalIterator():
            total, n = total + r["n"] * np.frombuffer(r["weights"], np.float32).astype(float), n + r["n"]
        if n:
            ends = np.cumsum([w.size for w in network.p.values()])[:-1]
            network.p = {name: w.reshape(old.shape).astype(np.float32)
                         for (name, old), w in zip(network.p.items(), np.split(total / n, ends), strict=True)}
    return network


def score_documents(docs: DataFrame, usable: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``<id>, n_tokens, n_known, train_tokens, base_score, score`` for each row, as log10 probabilities.

    Learns from the rows that are ``usable``. Tokens are lower-case words and one end per
    text; a null or empty text is just its end. ``n_known`` tokens occur in training.
    ``base_score`` is that of single words with one added to every count, ``score`` the
    model's. Without any training text all words are unknown.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "language-model")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.coalesce(usable, F.lit(False)).alias("learn"))
    training = texts.where("learn")
    counted = training.where("text is not null").select("text").mapInArrow(_count_words, "code long, class int, n long")
    counts = scratch.save(counted.groupBy("code").agg(F.first("class").alias("class"), F.sum("n").alias("n")), "counts")
    n_texts = training.count()
    top = counts.orderBy(F.desc("n"), "code").limit(FREQUENT).select("code", "n").toArrow()
    codes, amounts = (top.column(c).to_numpy() for c in ("code", "n"))
    frequent = Frequent(codes.view(np.uint64), amounts)
    own = [int(c) for c in codes[:OWN_CLASS]]
    by_class = counts.where(~F.col("code").isin(own)).groupBy("class").agg((F.sum("n") + F.count("*")).alias("mass")).collect()
    class_mass = np.ones(1 + OWN_CLASS + ENDINGS)
    for r in by_class:
        class_mass[r["class"]] += r["mass"]
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens = n_words + n_texts
    all_mass = float(train_tokens + n_distinct + (n_texts > 0) + 1)

    sent = spark.sparkContext.broadcast(frequent)
    read = with_text_columns(
        texts, "n_tokens long, n_frequent long, base double, within double, rare array<long>, classes binary",
        partial(_word_scorer, sent, class_mass, all_mass, n_texts))
    read = scratch.save(read.withColumn("row", F.monotonically_increasing_id()), "read")
    learnable = read.where("learn").select("classes", F.xxhash64("id", "classes").alias("place"))
    network = train_network(learnable, train_tokens, len(class_mass), scratch)

    # Classes are ASCII codes, so they pass as text.
    scored = with_text_columns(read.drop("learn", "rare"), "model double", partial(_class_scorer, network), "classes", piece_bytes=3_000_000)
    scored = scored.withColumn("model", F.col("model") + F.col("within"))
    rare = (read.select("row", F.explode("rare").alias("code")).join(counts.select("code", "n"), "code")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"),
        (F.col("model") + more).alias("score"))


def language_model_report(docs: DataFrame) -> DataFrame:
    """Score every document with a model that has not seen the held-out seventh."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = score_documents(docs.select("doc_id", "text"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
