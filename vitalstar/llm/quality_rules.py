"""Quality rules: counts of what makes a text poor, and how far it is from the language it is in.

Each language has a reference made of all its documents: how its characters divide over
classes, and how often its most common words occur. A text is compared with every
reference by the Jensen-Shannon distance and judged by the nearest, so a wrong or missing
language label does no harm. Texts too short for a histogram are not judged by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstar.llm.scratch import Scratch
from vitalstar.llm.words import LINES, Words, pieces, repeated, sums, with_text_columns

COMMON_WORDS = 40
LEAST_WORDS = 50
#: A text further than this from every reference is not kept.
MOST_DISTANCE = 0.32

CLASSES = 9
_CLASS = np.zeros(256, dtype=np.int64)
for _n, _chars in enumerate(("\n\r\t\v\f ", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?!",
                             "'\"()-", "#*$%&|<>", "+/=@[\\]^_`{}~")):
    _CLASS[list(_chars.encode())] = _n
_CLASS[128:] = CLASSES - 1
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _class_counts(words: Words) -> np.ndarray:
    return np.column_stack([words.per_text(_CLASS[words.raw] == c) for c in range(CLASSES)])


def _count_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts ``(lang, is_word, code, n)`` of word hashes and character classes."""
    held: dict[str, list[np.ndarray]] = {}
    classes: dict[str, np.ndarray] = {}
    size = 0

    def flush():
        for lang, parts in held.items():
            every = np.concatenate(parts)
            codes, which = np.unique(every[:, 0], return_inverse=True)
            yield lang, True, codes.view(np.int64), np.bincount(which, every[:, 1].astype(float)).astype(np.int64)
        for lang, counts in classes.items():
            yield lang, False, np.arange(CLASSES), counts

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(rows[0], len(rows[2])).tolist(), pa.string()), pa.array([rows[1]] * len(rows[2]), pa.bool_()),
                                           pa.array(rows[2], pa.int64()), pa.array(rows[3], pa.int64())], ["lang", "is_word", "code", "n"])

    for batch in batches:
        langs, texts = np.array(batch.column("lang").to_pylist(), dtype=object), batch.column("text").cast(pa.binary())
        for part in pieces([x or 0 for x in pa.compute.binary_length(texts).to_pylist()]):
            words = Words(texts.slice(part.start, part.stop - part.start).to_pylist())
            hashes, counts = words.hashes(), _class_counts(words)
            of_text = np.repeat(langs[part], words.count)
            for lang in set(langs[part]):
                codes, n = np.unique(hashes[of_text == lang], return_counts=True)
                held.setdefault(lang, []).append(np.column_stack([codes, n.astype(np.uint64)]))
                classes[lang] = classes.get(lang, 0) + counts[langs[part] == lang].sum(axis=0)
                size += len(codes)
        if size > 3_000_000:  # what a task holds stays bounded however much it reads
            yield from map(batch_of, flush())
            held, classes, size = {}, {}, 0
    yield from map(batch_of, flush())


class References:
    """Per language: shares of character classes, hashes of common words and their shares."""

    def __init__(self, rows: list[tuple[str, bool, int, int, int]]):
        self.chars, self.words = [], []
        for lang in sorted({r[0] for r in rows}):
            chars = np.zeros(CLASSES)
            for name, is_word, code, n, _ in rows:
                if name == lang and not is_word:
                    chars[code] = n
            found = sorted((np.int64(code).view(np.uint64), n / total) for name, is_word, code, n, total in rows if name == lang and is_word)
            self.chars.append(chars / max(chars.sum(), 1))
            self.words.append((np.array([c for c, _ in found], np.uint64), np.array([n for _, n in found])))

    def distance(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """The mean of both Jensen-Shannon distances to the nearest reference; 0 without references."""
        chars, n = _class_counts(words), np.maximum(words.count, 1)[:, None]
        chars = chars / np.maximum(chars.sum(axis=1, keepdims=True), 1)
        text = np.repeat(np.arange(len(words.count)), words.count)
        best = np.full(len(words.count), np.inf if self.chars else 0.0)
        for reference, (codes, shares) in zip(self.chars, self.words, strict=True):
            at = np.minimum(np.searchsorted(codes, hashes), len(codes) - 1)
            known = codes[at] == hashes
            counts = np.bincount(text[known] * len(codes) + at[known], minlength=len(n) * len(codes)).reshape(len(n), -1) / n
            own = np.column_stack([counts, 1 - counts.sum(axis=1)])
            best = np.minimum(best, (js_distance(chars, reference) + js_distance(own, np.append(shares, 1 - shares.sum()))) / 2)
        return best


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``p`` to ``q``: 0 for equal, 1 for disjoint distributions."""
    middle = (p + q) / 2

    def part(x):
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(x > 0, x * np.log2(x / middle), 0.0).sum(axis=1)
    return np.sqrt(np.clip((part(p) + part(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def language_references(docs: DataFrame) -> References:
    """Count all documents that have a language; null texts add nothing."""
    counts = (docs.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(_count_corpus, "lang string, is_word boolean, code long, n long")
              .groupBy("lang", "is_word", "code").agg(F.sum("n").alias("n")))
    counts = Scratch(docs.sparkSession, "language-references").save(counts, "counts")
    totals = counts.where("is_word").groupBy("lang").agg(F.sum("n").alias("total"))
    place = F.row_number().over(Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "code"))
    top = counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).drop("place")
    return References([tuple(r) for r in top.join(totals, "lang").select("lang", "is_word", "code", "n", "total").collect()])


def _scorer(references: References, most: float):
    def score(texts):
        words, lines = Words(texts), Words(texts, LINES)
        exact = words.hashes(exact_case=True)
        letters = np.concatenate(([0], np.cumsum((words.raw & 0xC0) != 0x80)))
        filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
        triples, first = words.shingles(3, exact)
        begin = np.repeat(words.first[:-1] - first[:-1], np.diff(first)) + np.arange(len(triples))
        begin = begin[repeated(triples, first, False)]
        covered = np.zeros(len(exact) + 2, dtype=bool)
        for k in range(3):
            covered[begin + k] = True
        n_repeat = sums(covered[:len(exact)], words.first)
        failed = (words.count < LEAST_WORDS) | (100 * n_repeat > 50 * words.count)
        distance = references.distance(words, words.hashes())
        return {"n_words": words.count, "word_chars": sums(letters[words.end] - letters[words.start], words.first),
                "n_symbols": words.per_text(_SYMBOL[words.raw]),
                "n_dup_lines": sums(repeated(lines.hashes(exact_case=True), lines.first, True) & filled, lines.first),
                "n_repeat_words": n_repeat, "base_failed": failed, "kept": ~failed & (distance <= most), "distance": distance}
    return score


def quality_rules(docs: DataFrame, references: References | None = None, most: float = MOST_DISTANCE, keep_text: bool = False) -> DataFrame:
    """``docs`` with counts over each whole text, ``base_failed``, ``distance`` and ``kept``.

    Null and empty texts have no words and fail. Without ``references``, they are made from ``docs``.
    A column of ``docs`` that has the name of one of these is replaced by it.
    """
    columns = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, kept boolean, distance double")
    return with_text_columns(docs, columns, partial(_scorer, references or language_references(docs), most), keep_text=keep_text)


def quality_rules_report(docs: DataFrame) -> DataFrame:
    """The rules' counts and verdict for every document."""
    return quality_rules(docs.select("doc_id", "text"), language_references(docs))
