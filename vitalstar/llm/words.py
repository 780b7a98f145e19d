"""Vectorised word splitting for whole batches of texts.

A batch of texts is held as one byte buffer; words, their hashes and their shingles
are arrays over it, so no Python code runs per word. Texts are UTF-8, where every
byte of a non-ASCII letter is 0x80 or above and no ASCII byte occurs inside one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text handled at once; a longer text is handled alone, whole.
PIECE_BYTES = 500_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words are runs of anything but ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Lines: runs of anything but line feeds, so empty lines are left out.
LINES = np.ones(256, dtype=bool)
LINES[10] = False

#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_RANDOM = np.random.Generator(np.random.PCG64(20011))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POSITIONS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base, kept between batches up to the usual batch size."""
    known = _KNOWN_POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, PIECE_BYTES * 5 // 4), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= PIECE_BYTES * 5 // 4:
            _KNOWN_POWERS[int(base)] = known
    return known[:n]


_KNOWN_POWERS: dict[int, np.ndarray] = {}


class Words:
    """The words of some texts: byte spans over one buffer, in order, with the first word of each text."""

    def __init__(self, texts: Sequence[bytes | None], kept: np.ndarray = SPACED):
        parts = [t or b"" for t in texts]
        raw = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", dtype=np.uint8)
        #: The bytes as given, and with ASCII capitals made small.
        self.raw, self.data = raw, LOWER[raw]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        #: Byte range of each text in the buffer.
        self.text_start = 1 + np.concatenate(([0], np.cumsum(lengths + 1)))[:-1]
        self.text_end = self.text_start + lengths
        inside = kept[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.start, self.end = edges[0::2], edges[1::2]
        #: Text k has the words first[k] to first[k + 1].
        self.first = np.searchsorted(self.start, np.append(self.text_start, len(self.data)))
        self.count = np.diff(self.first)

    def hashes(self, exact_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes, equal in every process; ASCII case only counts with ``exact_case``."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        n = len(self.data)
        powers = _powers(_BASE, n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.raw if exact_case else self.data] * powers[:n], out=sums[1:])
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        return mix((sums[self.end] - sums[self.start]) * _powers(inverse, n + 1)[self.start])

    def shingles(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, and where each text's begin.

        A text of fewer words, but not none, has its whole sequence as its one shingle.
        """
        words = self.hashes() if hashes is None else hashes
        n = np.where(self.count >= size, self.count - size + 1, np.minimum(self.count, 1))
        first = np.concatenate(([0], np.cumsum(n)))
        begin = np.repeat(self.first[:-1] - first[:-1], n) + np.arange(first[-1])
        left = np.repeat(self.first[1:], n) - begin
        padded = np.append(words, np.zeros(size, np.uint64))
        total = np.zeros(len(begin), dtype=np.uint64)
        for k in range(size):
            total += np.where(left > k, padded[begin + k] * _POSITIONS[k], np.uint64(0))
        return mix(total), first


    def per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked in a mask over the buffer."""
        total = np.concatenate(([0], np.cumsum(marked)))
        return total[self.text_end] - total[self.text_start]


def repeated(values: np.ndarray, first: np.ndarray, earlier: bool) -> np.ndarray:
    """Which values occur twice in their text; with ``earlier``, which have occurred before in it."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = mix(values + mix(text + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = np.concatenate(([False], keys[order][1:] == keys[order][:-1], [False]))
    out = np.empty(len(keys), dtype=bool)
    out[order] = same[:-1] if earlier else same[:-1] | same[1:]
    return out


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the values of each text, where text k has those from first[k] to first[k + 1]."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]


def pieces(sizes: Sequence[int], most: int = PIECE_BYTES) -> Iterator[slice]:
    """Consecutive row ranges of at most ``most`` bytes, or of a single longer row."""
    begin = total = 0
    for k, size in enumerate(sizes):
        if k > begin and total + size > most:
            yield slice(begin, k)
            begin, total = k, 0
        total += size
    if begin < len(sizes):
        yield slice(begin, len(sizes))


Scorer = Callable[[list[bytes | None]], dict[str, object]]


def with_text_columns(docs: DataFrame, columns: str, scorer: Callable[[], Scorer], text: str = "text",
                      keep_text: bool = False, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``docs`` with columns computed from whole texts, in Arrow batches on the executors.

    ``scorer`` is called once per task and returns the function that maps a list of
    UTF-8 texts (None for null) to one array or list per output column, as declared in
    ``columns``. All other columns are kept; one that has the name of an output is replaced by it. Each row
    is handled by itself, so empty tables and repeated rows need no special care.
    """
    outputs = T.StructType.fromDDL(columns)
    names = set(outputs.fieldNames())
    kept = [f for f in docs.schema.fields if f.name not in names and (keep_text or f.name != text)]
    carried = [f.name for f in kept]
    schema = T.StructType([*kept, *outputs.fields])
    arrow = to_arrow_schema(schema)
    hidden = "text to score"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = None
        for batch in batches:
            score = score or scorer()
            column = batch.column(hidden)
            column = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
            sizes = [x or 0 for x in pa.compute.binary_length(column).to_pylist()]
            for part in pieces(sizes, piece_bytes):
                n = part.stop - part.start
                found = score(column.slice(part.start, n).to_pylist())
                made = [batch.column(c).slice(part.start, n) for c in carried]
                made += [pa.array(found[f.name], type=arrow.field(f.name).type) for f in outputs.fields]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) if c.type != f.type else c for c, f in zip(made, arrow, strict=True)], schema=arrow)

    given = docs.select(*[F.col(f"`{c}`") for c in carried], F.col(text).cast("string").alias(hidden))
    return given.mapInArrow(run, schema)
