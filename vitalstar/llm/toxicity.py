"""Toxicity by a lexicon that also catches misspelled terms.

The lexicon is a trie. A word is matched by walking the trie with the word's Levenshtein
automaton, which accepts everything within one edit of the word, so only branches that
can still match are visited. The window of words around a match tells quotation or talk
about a term from abuse. A small additive model turns what was matched into a score.

Besides the given terms, the lexicon holds word stems learned from labelled documents,
which covers languages without a term list.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.quality_classifier import AdditiveModel, fit, held_out, training_sample
from vitalstar.llm.words import with_text_columns

#: Abusive English terms to start from.
TERMS = ("asshole bastard bitch clown cretin crap degenerate dickhead dimwit disgusting dumbass filth freak fuck idiot imbecile "
         "jerk loser lowlife moron motherfucker pathetic pervert prick scum shit stupid trash twat vermin wanker worthless").split()

#: Words that report a term rather than use it, and words that aim it at somebody.
REPORTING = frozenset("called calls quote quoted quotes said says term word words wrote insult insults slur".split())
AIMING = frozenset("you your youre u are all such these those total fucking".split())
WINDOW = 4

STEM_SIZES = range(4, 11)
MOST_STEMS = 200
LEAST_TOXIC_DOCUMENTS = 8
#: Stems of fewer letters must be spelled right: too many other words begin nearly like them.
LONG_STEM = 7

_WORD = re.compile(r"[^\W\d_]+")
#: Words that may have single digits or signs between letters, as in disguised terms.
_TOKEN = re.compile(r"[^\W\d_]+(?:[\d_$@!|*#+€£&%^~][^\W\d_]+)*")
_QUOTES = "\"'“”„«»‘’"


class Lexicon:
    """Tries of terms and of longer stems, found within one edit, and a table of all stems; stems begin a word."""

    def __init__(self, terms: dict[str, float], stems: dict[str, float]):
        long_stems = {t: w for t, w in stems.items() if len(t) >= LONG_STEM}
        self.root, self.stem_root = self._trie(terms), self._trie(long_stems)
        self.stem_heads = {t[:len(t) // 2] for t in long_stems}
        self.stem_tails = {t[len(t) // 2:] for t in long_stems}
        # Where in a word they can be: an edit before the second half moves it by one at most.
        self.stem_head_sizes = sorted({len(x) for x in self.stem_heads})
        self.stem_tail_places = sorted({(k, k + len(t) - len(t) // 2) for t in long_stems for k in range(len(t) // 2 - 1, len(t) // 2 + 2)})
        self.stems, self.stem_sizes = stems, sorted({len(s) for s in stems})
        # One edit leaves the first or the second half of a term as it is.
        self.heads = {t[:len(t) // 2] for t in terms}
        self.tails = {t[len(t) // 2:] for t in terms}
        self.head_sizes, self.tail_sizes = ({len(x) for x in parts} for parts in (self.heads, self.tails))
        self.longest = max(map(len, terms), default=0) + 1
        self.seen: set[str] = set()
        self.found: dict[str, tuple[float, str]] = {}

    @staticmethod
    def _trie(entries: dict[str, float]) -> dict:
        root: dict = {}
        for text, weight in entries.items():
            node = root
            for c in text:
                node = node.setdefault(c, {})
            node["term"] = (text, weight)
        return root

    def matches(self, words: set[str]) -> set[str]:
        """Those of the words that match an entry; ``found`` then has them."""
        for word in words - self.seen:
            if match := self.match(word):
                self.found[word] = match
        if len(self.seen) > 500_000:
            self.seen = set()
        self.seen |= words
        return words & self.found.keys()

    def match(self, word: str) -> tuple[float, str] | None:
        """The weight and text of the best entry for a word; a misspelled one counts a little less."""
        stems = [(self.stems[word[:n]], word[:n]) for n in self.stem_sizes if word[:n] in self.stems]
        if len(word) <= self.longest and (any(word[:n] in self.heads for n in self.head_sizes)
                                          or any(word[-n:] in self.tails for n in self.tail_sizes)):
            stems += filter(None, [self._walk(word, self.root)])
        if not stems and len(word) >= LONG_STEM - 1 and self._may_begin_with_stem(word):
            stems += filter(None, [self._walk(word[:max(STEM_SIZES) + 1], self.stem_root, beginning=True)])
        return max(stems, default=None)

    def _may_begin_with_stem(self, word: str) -> bool:
        for n in self.stem_head_sizes:
            if word[:n] in self.stem_heads:
                return True
        for a, b in self.stem_tail_places:
            if word[a:b] in self.stem_tails:
                return True
        return False

    def _walk(self, word: str, root: dict, beginning: bool = False) -> tuple[float, str] | None:
        # Bit i of a state means that i letters of the word are used up, with no edit or with at most one.
        masks: dict[str, int] = {}
        for i, c in enumerate(word):
            masks[c] = masks.get(c, 0) | 1 << i
        # A stem may end after any letter, but its own last letter must be there, or it would be a shorter stem.
        whole, best = 1 << len(word), None
        todo = [(root, 1, 3)]
        while todo:
            node, exact, edited = todo.pop()
            for c, below in node.items():
                if len(c) > 1:
                    text, weight = below
                    ended = edited & masks.get(text[-1], 0) << 1 if beginning else edited & whole
                    found = weight if exact & whole else 0.8 * weight if ended and len(text) >= 5 else 0.0
                    if found and (best is None or found > best[0]):
                        best = (found, text)
                    continue
                mask = masks.get(c, 0)
                same = (exact & mask) << 1
                near = (edited & mask) << 1 | exact << 1 | exact | same << 1 | same
                if near & (2 * whole - 1):
                    todo.append((below, same, near & (2 * whole - 1)))
        return best


def toxic_matches(text: str, lexicon: Lexicon) -> list[tuple[int, str, float, bool]]:
    """``(character, entry, weight, reported)`` for each matched word of a text."""
    lower = text.lower()
    tokens = set(_TOKEN.findall(lower))
    mixed = {t for t in tokens if not t.isalpha()}
    distinct = lexicon.matches(tokens.union(*map(_WORD.findall, mixed)))
    if not distinct:
        return []
    # A token that isn't a term as a whole counts as the words between its signs.
    spans = []
    for m in _TOKEN.finditer(lower):
        if m.group() in mixed and m.group() not in distinct:
            spans += [(part.start(), part.group()) for part in _WORD.finditer(lower, *m.span())]
        else:
            spans.append((m.start(), m.group()))
    out = []
    for k, (at, word) in enumerate(spans):
        if word in distinct:
            weight, entry = lexicon.found[word]
            near = {w for _, w in spans[max(0, k - WINDOW):k + WINDOW + 1]}
            quoted = lower[max(0, at - 1):at] in _QUOTES and at > 0 and lower[at + len(word):at + len(word) + 1] in _QUOTES
            out.append((at, entry, weight, quoted or bool(near & REPORTING) and not near & AIMING))
    return out


def _features(texts: list[bytes | None], lexicon: Lexicon) -> np.ndarray:
    out = np.zeros((len(texts), 6), dtype=np.float32)
    for k, t in enumerate(texts):
        n = len((t or b"").split()) or 1
        if t and (found := toxic_matches(t.decode(), lexicon)):
            abuse = sum(w * (0.2 if reported else 1.0) for _, _, w, reported in found)
            out[k] = (np.log1p(abuse), np.log1p(1000 * abuse / n), max(w for _, _, w, _ in found),
                      len({e for _, e, _, _ in found}), sum(r for *_, r in found) / len(found), np.log1p(n))
        else:
            out[k, 5] = np.log1p(n)
    return out


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a batch each stem begins a word."""
    for rows in batches:
        counts = Counter(), Counter()
        for label, text in zip(rows.column("label").to_pylist(), rows.column("text").to_pylist(), strict=True):
            words = set(_WORD.findall((text or "").lower()))
            counts[label == 1].update({w[:n] for w in words for n in STEM_SIZES if len(w) >= n})
        stems = [*counts[1], *(s for s in counts[0] if s not in counts[1])]
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts[::-1])],
                                         ["stem", "toxic", "other"])


def learn_stems(rows: DataFrame) -> dict[str, float]:
    """Word stems that are much more common in toxic texts, with their log odds.

    Of stems that continue each other only the one that tells most is taken.
    """
    n_toxic, n = rows.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    counts = (rows.mapInArrow(_stem_counts, "stem string, toxic long, other long").groupBy("stem")
              .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n - n_toxic + 1))
    telling = (counts.where(F.col("toxic") >= LEAST_TOXIC_DOCUMENTS).withColumn("odds", odds).where("odds > 1.5")
               .orderBy(F.desc(F.col("toxic") * F.col("odds")), F.length("stem").desc(), "stem").limit(20 * MOST_STEMS).collect())
    out: dict[str, float] = {}
    for r in telling:
        if len(out) < MOST_STEMS and not any(r.stem.startswith(s) or s.startswith(r.stem) for s in out):
            out[r.stem] = float(r.odds)
    return out


def _scorer(terms: dict[str, float], stems: dict[str, float], model: AdditiveModel | None):
    lexicon = Lexicon(terms, stems)
    if model is None:
        return lambda texts: {"features": list(_features(texts, lexicon))}
    return lambda texts: {"score": model.score(_features(texts, lexicon)).astype(float)}


def train_toxicity_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None, terms: list[str] = TERMS):
    """Learn stems and the final model from ``labels.toxic``; returns what ``score_toxicity`` needs."""
    rows = training_sample(docs, labels, "toxic", F.lit(True) if usable is None else usable)
    stems, weights = learn_stems(rows), dict.fromkeys(terms, 4.0)
    found = with_text_columns(rows, "features array<float>", partial(_scorer, weights, stems, None)).toPandas()
    x = np.array(found["features"].tolist(), dtype=np.float32).reshape(-1, 6)
    order = np.lexsort(np.column_stack([x, found["label"]]).T) if len(x) else np.zeros(0, int)
    return weights, stems, fit(x[order], found["label"].to_numpy(float)[order], n_pairs=4)


def score_toxicity(docs: DataFrame, model, keep_text: bool = False) -> DataFrame:
    """``docs`` with ``score``: how likely the whole text is toxic, 0 to 1. Null counts as empty."""
    return with_text_columns(docs, "score double", partial(_scorer, *model), keep_text=keep_text)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that hasn't seen the labels of the held-out third."""
    model = train_toxicity_model(docs, labels, ~held_out())
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))
