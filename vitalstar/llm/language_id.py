"""Language identification by error-correcting output codes.

Every language gets a codeword, and a binary classifier over letter trigrams predicts each
of its bits. A text gets the language whose codeword fits the predictions with the least
loss, where an unsure bit weighs little, so some wrong bits do no harm. If the second best
codeword fits nearly as well, the text is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.quality_classifier import held_out
from vitalstar.llm.words import LOWER, with_text_columns

BUCKETS = 2048
UNKNOWN = "und"
#: Training texts of each language on average at most.
TEXTS_PER_LANGUAGE = 1500

_LETTERS = LOWER.copy()
_LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = 32


def trigram_profiles(texts: list[bytes | None]) -> np.ndarray:
    """Hashed shares of letter trigrams in each text, on a square root scale. Anything but letters is a space."""
    out = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for k, t in enumerate(texts):
        data = _LETTERS[np.frombuffer(b" " + (t or b"") + b" ", np.uint8)].astype(np.uint32)
        codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])
        codes = codes[(codes & 0xFFFF) != 0x2020]
        if len(codes):
            counts = np.bincount((codes * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS)
            out[k] = np.sqrt(counts / len(codes))
    return out


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1, each differing from all others in about half of the bits."""
    bits = 15 + 3 * int(np.ceil(np.log2(max(n, 2))))
    random, best = np.random.Generator(np.random.PCG64(7)), None
    for _ in range(200):
        words = random.choice([-1.0, 1.0], (n, bits))
        apart = min([bits, *((bits - words[i] @ words[:i].T).min() / 2 for i in range(1, n))])
        if best is None or apart > best[0]:
            best = apart, words
    return best[1]


@dataclass
class CodeModel:
    languages: list[str]
    words: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language, its share of belief, and whether another fits nearly as well."""
        bits = np.clip(profiles @ self.weights + self.bias, -1.5, 1.5)
        # The squared hinge loss of each codeword, where a prediction near 0 costs every word the same.
        loss = np.stack([(np.maximum(0, 1 - bits * w) ** 2).sum(axis=1) for w in self.words], axis=1)
        belief = np.exp(-(loss - loss.min(axis=1, keepdims=True)))
        belief /= belief.sum(axis=1, keepdims=True)
        return loss.argmin(axis=1), belief.max(axis=1), belief.max(axis=1) < 0.6


def fit_codes(profiles: list[bytes], languages: np.ndarray, smoothing: float = 1.0) -> CodeModel:
    """Fit all bit classifiers at once by regularised least squares; languages count alike.

    Profiles come as float32 bytes and are added up block by block, so they are held once.
    """
    names, index, counts = np.unique(languages.astype(str), return_inverse=True, return_counts=True)
    words = codewords(len(names))
    weight = (len(index) / len(names) / counts)[index][:, None]
    gram = smoothing * np.diag([*np.full(BUCKETS, 1.0), 1e-6])
    wanted = np.zeros((BUCKETS + 1, words.shape[1]))
    for k in range(0, len(profiles), 512):
        part = slice(k, k + 512)
        x = np.stack([np.frombuffer(p, np.float32) for p in profiles[part]])
        x = np.column_stack([x, np.ones(len(x))])
        gram += x.T @ (x * weight[part])
        wanted += x.T @ (words[index[part]] * weight[part])
    found = np.linalg.solve(gram, wanted)
    return CodeModel(names.tolist(), words, found[:-1].astype(np.float32), found[-1].astype(np.float32))


def train_language_model(docs: DataFrame, usable: Column | None = None, per_language: int = TEXTS_PER_LANGUAGE) -> CodeModel | None:
    """Learn from a sample of the texts with a language, chosen by a hash of the ID and bounded per language."""
    rows = docs.where((F.lit(True) if usable is None else usable) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = rows.groupBy("lang").count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000.0 * per_language) / F.col("count")
    sample = rows.select("doc_id", "lang", "text").join(sizes, "lang").where(share).select("lang", "text")
    found = with_text_columns(sample, "profile binary", lambda: lambda t: {"profile": [p.tobytes() for p in trigram_profiles(t)]}).toArrow()
    if not found.num_rows:
        return None
    return fit_codes(found.column("profile").to_pylist(), np.array(found.column("lang").to_pylist()))


def _has_letter(text: bytes | None) -> bool:
    return bool(text) and (text.lower() != text.upper() or any(c.isalpha() for c in text.decode()))


def _scorer(model: CodeModel | None):
    def score(texts):
        letters = [model is not None and _has_letter(t) for t in texts]
        if not any(letters):
            return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts)), "ambiguous": [True] * len(texts)}
        best, belief, unsure = model.predict(trigram_profiles(texts))
        return {"lang_pred": [model.languages[b] if a else UNKNOWN for a, b in zip(letters, best, strict=True)],
                "score": np.where(letters, belief, 0.0).astype(float), "ambiguous": unsure | ~np.array(letters)}
    return score


def identify_languages(docs: DataFrame, model: CodeModel | None, keep_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous`` from whole texts.

    Null texts and those without a letter get ``und`` and the score 0, and so does every
    text if there was nothing to learn from.
    """
    return with_text_columns(docs, "lang_pred string, score double, ambiguous boolean", partial(_scorer, model), keep_text=keep_text)


def language_report(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model that hasn't seen the held-out third."""
    return (identify_languages(docs.select("doc_id", "text"), train_language_model(docs, ~held_out()))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"))
