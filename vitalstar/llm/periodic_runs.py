"""Periodic runs: stretches of a text that repeat the same words again and again.

A run of period q holds two grid points q apart for any grid that is fine enough, and
how far the text agrees forwards and backwards from these two gives the whole run. The
grid gets coarser with q, so all periods of n words take about ``n log n`` comparisons.
Most end after a few words; the others are answered by sorted samples (``extensions``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.extensions import Extensions
from vitalstar.llm.words import with_text_columns

#: A run has at least so many words, and its period at least so often.
LEAST_WORDS = 24
LEAST_PERIODS = 3

PAIRS_AT_ONCE = 1_000_000


def _grid(n: int, periods: int, least_words: int, least_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(i, q)`` for all periods up to ``periods``, such that any run has an i with i and i + q inside it."""
    q = np.arange(1, periods + 1)
    step = np.maximum(least_words, least_periods * q) - q
    counts = np.maximum(0, -(-(n - q) // step))
    ends = np.cumsum(counts)
    begin = 0
    while begin < periods:
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + PAIRS_AT_ONCE, "right")))
        part = slice(begin, end)
        each = np.repeat(np.arange(begin, end), counts[part])
        place = np.arange(len(each)) - np.repeat(np.cumsum(counts[part]) - counts[part], counts[part])
        yield place * step[each], q[each]
        begin = end


def find_runs(words: np.ndarray, count: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows ``(text, start, length, period)`` of all runs, in this order, for texts that follow each other.

    ``words`` has a number from 0 for each word and ``count`` the words of each text.
    """
    none = np.zeros((0, 4), np.int64)
    if not len(words) or count.max() < max(least_words, least_periods):
        return none
    # Each text begins with a number of its own, and one more ends the last, so that no run crosses from text to text.
    text = np.repeat(np.arange(len(count)), count)
    first = np.cumsum(count + 1) - count
    n = len(words) + len(count) + 1
    unique = int(words.max()) + 1
    values, owner = np.full(n, unique + len(count)), np.full(n, -1)
    at = np.arange(len(words)) + text + 1
    values[at], owner[at] = words, text
    values[first - 1] = unique + np.arange(len(count))

    # A run agrees at this many places or more around its grid point, and at half of them on one side.
    near = (min(max(least_words, least_periods * q) - q for q in range(1, least_words + 1)) + 1) // 2
    padded = np.append(values, np.full(near, -1))
    pairs = []
    for i, q in _grid(n, int(count.max()) // least_periods, least_words, least_periods):
        same = (padded[i] == padded[i + q]) & (owner[i] == owner[i + q])
        i, q = i[same], q[same]
        ahead, behind = np.ones(len(i), dtype=bool), np.ones(len(i), dtype=bool)
        for k in range(near):
            ahead &= padded[np.minimum(i + q + k, n)] == padded[i + k]
            behind &= padded[i + q - 1 - k] == padded[i - 1 - k]
        pairs.append(np.column_stack([i, q])[ahead | behind])
    i, q = np.concatenate(pairs).T
    if not len(i):
        return none

    # Only texts with such a place are sorted.
    texts = np.unique(owner[i])
    kept = np.concatenate([np.arange(first[t] - 1, first[t] + count[t]) for t in texts])
    place = np.zeros(n, np.int64)
    place[kept] = np.arange(len(kept))
    part = np.append(values[kept], unique + len(count))
    i = place[i]
    j, m = i + q, len(part)
    begin = i - Extensions(part[::-1]).common(m - i, m - j)
    end = j + Extensions(part).common(i, j)
    runs = np.column_stack([begin, end, q])[end - begin >= np.maximum(least_words, least_periods * q)]
    # Multiples of a run's smallest period give the same stretch.
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    begin, end, q = runs.T
    begin_at = kept[begin]
    of = owner[begin_at]
    runs = np.column_stack([of, begin_at - first[of], end - begin, q])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _scorer(least_words: int, least_periods: int):
    def score(texts):
        split = [(t or b"").split() for t in texts]  # at ASCII white space
        numbers: dict[bytes, int] = {}
        words = np.array([numbers.setdefault(w, len(numbers)) for ws in split for w in ws], dtype=np.int64)
        count = np.array([len(ws) for ws in split])
        runs = find_runs(words, count, least_words, least_periods)
        repeats = np.zeros(len(words) + 1, dtype=np.int64)
        begin = (np.cumsum(count) - count)[runs[:, 0]] + runs[:, 1]
        np.add.at(repeats, begin + runs[:, 3], 1)
        np.add.at(repeats, begin + runs[:, 2], -1)
        kept = np.cumsum(repeats) == 0
        bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
        found, collapsed, at = [], [], 0
        for k, ws in enumerate(split):
            own = runs[bounds[k]:bounds[k + 1], 1:].tolist()
            found.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own])
            collapsed.append(b" ".join(compress(ws, kept[at:at + len(ws)].tolist()) if own else ws).decode())
            at += len(ws)
        return {"runs": found, "collapsed": collapsed}
    return score


def collapse_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``docs`` without the text, but with its ``runs`` and the text ``collapsed`` to one period of each run.

    A run is a stretch of at least ``least_words`` words with smallest period q, at least
    ``least_periods`` times as long as q, that no neighbouring word extends. Runs are numbered
    by words from 0 and come by start, then period. ``collapsed`` leaves out what any run
    has after its first q words, and puts one blank between words. Null and empty texts have
    no runs and an empty ``collapsed``. Each row is handled by itself, so repeated rows give
    repeated results; columns called ``runs`` or ``collapsed`` are replaced.
    """
    return with_text_columns(docs, "runs array<struct<start: long, length: long, period: long>>, collapsed string",
                             partial(_scorer, least_words, least_periods), text=text)


def runs_report(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the number of runs, the one that repeats most, and digests of all runs and of the collapsed text.

    The run that repeats most has the greatest length / period, then the smallest start and
    period; without runs its columns are null.
    """
    # Doubles tell quotients of whole numbers below 2**26 apart.
    most = F.array_max(F.transform("runs", lambda r: F.struct((r.length / r.period).alias("times"), (-r.start).alias("start"),
                                                             (-r.period).alias("period"), r.length.alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    found = collapse_runs(docs.select(id_column, text), text).withColumn("most", most)
    return found.select(
        id_column, F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), "most.length",
        (-F.col("most.period")).alias("period"), F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
