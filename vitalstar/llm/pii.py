"""Replacing personal data by surrogates of the same type and form.

A surrogate is made by a keyed permutation of all values of one form: digits become
other digits, small letters other small letters of their script, a woman's given name
another woman's. So equal values get equal surrogates wherever they occur, and two
different values never get the same one, without a table of what was seen. Where only
some values of a form are valid, such as card numbers with a right check digit, the
permutation is applied until it meets one that is equally valid, which keeps it one to one.

Letters and digits alone decide on the surrogate, not the signs between them, so a number
keeps its surrogate however it is grouped.

Where a text has somebody's full name or title and name, each part of it is replaced
wherever else it stands in that text, by the same part of the surrogate.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache, partial
from hashlib import blake2b

from pyspark.sql import DataFrame

from vitalstar.llm.words import with_text_columns

#: Common given names by gender; each is replaced by another of its list.
WOMEN = ("Aisha Alice Amelia Ananya Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Greta Hannah Helen Ingrid Isabel "
         "Jennifer Jessica Julia Karen Katarzyna Laura Leila Linda Lucia Maria Marie Mary Mei Monika Nancy Natalia Olivia Patricia Paula Petra "
         "Priya Sabine Sandra Sarah Sofia Sunita Susan Ursula Yuki").split()
MEN = ("Ahmed Alexander Andreas Antonio Carlos Charles Christopher Daniel David Diego Dmitri Edward Felix Francisco George Giovanni Hans Hiroshi "
       "Ibrahim James Javier Jean John Joseph Juan Klaus Liam Louis Manuel Mark Matthew Michael Miguel Mohammed Olaf Patrick Paul Peter Pierre "
       "Rajesh Richard Robert Sanjay Sergei Stefan Thomas Wei Wolfgang William").split()

#: Letters that stand for each other, by script and case; vowels stay vowels, so that names can still be read.
ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789",
             "àáâäãåèéêëìíîïòóôöõùúûü", "ÀÁÂÄÃÅÈÉÊËÌÍÎÏÒÓÔÖÕÙÚÛÜ", "çñßšžćčł", "ÇÑŠŽĆČŁ",
             "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
             "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ")
_PLACE = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}

_UPPER = "A-ZÀ-ÖØ-ÞА-ЯΑ-Ω"
_LETTER = r"[^\W\d_]"
_TITLES = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?)\.?"
#: A name with its parts, as in O'Brien.
_NAMED = rf"(?:[{_UPPER}]['’])?[{_UPPER}]{_LETTER}+"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d)",
    "account": r"(?<![\w.])(?:[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\w)",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    # In groups of three or four digits; in pairs, after an area code and at times a group of three; without separators.
    "phone": r"(?<![\w.])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)[ .-]?|\d{2,5}[ .-])\d{3,4}[ .-]?\d{3,4}"
             r"|(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d{1,3}|0\d{1,3}|[679]\d{1,2})[ .-]\d{3}(?:[ .-]\d{2}){2}"
             r"|(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d{1,3}|0\d)(?:[ .-]\d{2}){4}"
             r"|(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d{1,3}|0\d{2,3}|[679]\d{2})(?:[ .-]\d{2}){3}"
             r"|\+\d{1,3}[ .-]?\d{6,12}|0[1-9]\d{7,10}|1?[2-9]\d{2}[2-9]\d{6}|[679]\d{8})(?!\w|\.\d)",
    "secret": r"(?i:(?<=token)|(?<=secret)|(?<=password)|(?<=passwd)|(?<=api_key)|(?<=apikey)|(?<=access_key))"
              r"[\"']?\s*[:=]\s*[\"']?[\w/+-]{8,}",
    # After a title, after a common given name, or where somebody is introduced by full name.
    "name": rf"\b(?:{_TITLES} +(?:{_NAMED}[ -]){{0,2}}{_NAMED}|(?:{'|'.join(WOMEN + MEN)})(?: [{_UPPER}]\.)? {_NAMED}"
            rf"|(?:(?<=[Mm]y name is )|(?<=[Ii]ch heiße )|(?<=[Jj]e m'appelle )|(?<=[Mm]e llamo )){_NAMED}(?:[ -]{_NAMED}){{0,2}})\b",
}
_FIND = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items() if kind not in ("secret", "name")))
_FIND_SECRET = re.compile(f"(?P<secret>{PATTERNS['secret']})")
_FIND_NAME = re.compile(f"(?P<name>{PATTERNS['name']})")
_CAPITALISED = re.compile(rf"\b{_NAMED}\b")
#: Words of which a text must have one to hold a name, and characters without which it can't hold anything else.
_NAME_WORDS = frozenset(w.encode() for w in [*WOMEN, *MEN, *"Mr Mrs Ms Miss Dr Prof Herr Herrn Frau Monsieur Madame Mme Sr Sra".split()])
#: What comes before a name but has no such word.
_LEADS = tuple(w.encode() for w in ("Señor", "y name is ", "ch heiße ", "e m'appelle ", "e llamo "))
_NUMBER_OR_SIGN = re.compile(rb"[0-9@=:]")
#: All but ASCII letters separates words here, as quotes and dashes beyond ASCII do; a letter beyond it only lets more texts through.
_TO_SPACE = bytes(c if c < 128 and chr(c).isalpha() else 32 for c in range(256))
#: Country codes; what follows them is replaced.
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})")
_GIVEN = frozenset(WOMEN + MEN)
_HEX = re.compile(r"[0-9a-f]+")
_TITLE = re.compile(f"{_TITLES}$")


def _permute(places: Sequence[int], sizes: Sequence[int], key: bytes, kind: str) -> list[int]:
    """Another point of the space with the given sizes, by a keyed one-to-one map.

    Half of the positions are shifted by amounts that depend on the other half, in turn.
    Every such step can be undone, so no two points meet. Between doing and undoing them
    the point is counted up by one, so none stays where it is, and repeating the map
    leads through the whole space.
    """
    now, form = list(places), f"{kind} {list(sizes)}".encode()
    if len(now) == 1:
        shift = int.from_bytes(blake2b(form, key=key, digest_size=8).digest(), "big")
        return [(now[0] + 1 + shift % max(1, sizes[0] - 1)) % sizes[0]]

    def shift_half(turn: int, sign: int) -> None:
        fixed = repr((turn, now[1 - turn % 2::2])).encode() + form
        stream = b"".join(blake2b(fixed + k.to_bytes(4), key=key, digest_size=64).digest() for k in range(len(now) // 16 + 1))
        for n, at in enumerate(range(turn % 2, len(now), 2)):
            now[at] = (now[at] + sign * int.from_bytes(stream[8 * n:8 * n + 8], "big")) % sizes[at]

    for turn in range(4):
        shift_half(turn, 1)
    for at, size in enumerate(sizes):
        now[at] = (now[at] + 1) % size
        if now[at]:
            break
    for turn in reversed(range(4)):
        shift_half(turn, -1)
    return now


def _same_form(value: str, key: bytes, kind: str) -> str:
    """The value with every known letter and digit exchanged for one of the same alphabet."""
    at = [k for k, c in enumerate(value) if c in _PLACE]
    if not at:
        return value
    found = [_PLACE[value[k]] for k in at]
    out = list(value)
    for k, (alphabet, _), new in zip(at, found, _permute([p for _, p in found], [len(a) for a, _ in found], key, kind), strict=True):
        out[k] = alphabet[new]
    return "".join(out)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(int(c) for c in reversed(digits)))
    return total % 10 == 0


def _check_digits(country: str, rest: str) -> str:
    """The two digits that make an international account number valid."""
    digits = "".join(str(int(c, 36)) for c in re.sub(r"\W", "", rest) + country)
    return f"{98 - int(digits + '00') % 97:02d}"


def _account(value: str, key: bytes) -> str:
    """Numbers with right check digits stay right and others wrong, so that none of both meet."""
    if value[0].isalpha():
        country, rest = value[:2], value[4:]
        if value[2:4] == _check_digits(country, rest):
            rest = _same_form(rest, key, "account " + country)
            return country + _check_digits(country, rest) + rest
        while True:
            value = country + _same_form(value[2:], key, "wrong account " + country)
            if value[2:4] != _check_digits(country, value[4:]):
                return value
    valid = luhn(re.sub(r"\D", "", value))
    while True:
        value = _same_form(value, key, "account")
        if luhn(re.sub(r"\D", "", value)) == valid:
            return value


def _given(name: str, key: bytes) -> str | None:
    for names in (WOMEN, MEN):
        if name in names:
            return names[_permute([names.index(name)], [len(names)], key, names[0])[0]]
    return None


def _other_name(name: str, key: bytes) -> str:
    """A name of the same form that is neither a known given name nor a title, as those are the surrogates of others."""
    while True:
        name = _same_form(name, key, "name")
        if name not in _GIVEN and not _TITLE.match(name):
            return name


def _name(value: str, key: bytes) -> str:
    """Titles stay, known given names stay within their gender, other names keep their form."""
    return "".join(part if not part[:1].isalpha() or _TITLE.match(part) else _given(part, key) or _other_name(part, key)
                   for part in re.split(r"([ -]+)", value))


def _email(value: str, key: bytes) -> str:
    """The domain is replaced by itself, so addresses of one organisation still share theirs."""
    local, _, domain = value.rpartition("@")
    host, _, top = domain.rpartition(".")
    return f"{_same_form(local, key, 'local part')}@{_same_form(host, key, 'domain')}.{top}"


@lru_cache(100_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """What stands for a value of one of the kinds in ``PATTERNS``."""
    if kind == "email":
        return _email(value, key)
    if kind == "name":
        return _name(value, key)
    if kind == "account":
        return _account(value, key)
    if kind == "ip":
        return ".".join(map(str, _permute([int(x) for x in value.split(".")], [256] * 4, key, kind)))
    if kind == "secret":
        head = re.match(r"[\"']?\s*[:=]\s*[\"']?", value).end()
        if _HEX.fullmatch(value, head):
            new = _permute([int(c, 16) for c in value[head:]], [16] * (len(value) - head), key, "hex")
            return value[:head] + "".join(f"{x:x}" for x in new)
        return value[:head] + _same_form(value[head:], key, kind)
    if kind == "phone" and value[0] == "+":
        head = _COUNTRY.match(value).end()
        return value[:head] + _same_form(value[head:], key, kind + value[:head])
    return _same_form(value, key, kind)


def replace_entities(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with surrogates, and how many values of each kind it had."""
    counts: dict[str, int] = {}

    def swap(kind: str, value: str) -> str:
        counts[kind] = counts.get(kind, 0) + 1
        return surrogate(kind, value, key)

    found = [(m.start(), -m.end(), m.lastgroup, m.group()) for find in (_FIND_SECRET, _FIND, _FIND_NAME) for m in find.finditer(text)]
    parts = {p for *_, kind, value in found if kind == "name" for p in _CAPITALISED.findall(value) if not _TITLE.match(p)}
    if parts:
        found += [(m.start(), -m.end(), "name", m.group()) for m in _CAPITALISED.finditer(text) if m.group() in parts]

    # Of values that overlap, the one that begins first is replaced, and of those the longest.
    out, end = [], 0
    for start, less_end, kind, value in sorted(found, key=lambda s: s[:2]):
        if start >= end:
            out += text[end:start], swap(kind, value)
            end = -less_end
    return "".join(out) + text[end:], counts


def may_hold_entities(text: bytes) -> bool:
    """A cheap test that rules out most texts."""
    return bool(_NUMBER_OR_SIGN.search(text)) or any(w in text for w in _LEADS) or not _NAME_WORDS.isdisjoint(text.translate(_TO_SPACE).split())


def _replacer(key: bytes):
    def score(texts):
        found = [replace_entities(t.decode(), key) if t and may_hold_entities(t) else (t, {}) for t in texts]
        return {"new text": [t for t, _ in found], "pii_counts": [list(c.items()) for _, c in found],
                "n_entities": [sum(c.values()) for _, c in found]}
    return score


def replace_pii(docs: DataFrame, key: str, text: str = "text", report: bool = True) -> DataFrame:
    """``docs`` with surrogates in ``text``; adds ``pii_counts`` (by kind) and ``n_entities``.

    ``key`` is a secret of 1 to 64 bytes: with the same one, equal values get equal
    surrogates in every table. Null texts stay null. Input columns with the added names
    are replaced, all others and their order stay. Without ``report`` nothing is added
    and every other column stays as it is.
    """
    secret = key.encode()
    if not 1 <= len(secret) <= 64:
        raise ValueError("the key for surrogates must have 1 to 64 bytes")
    added = ("pii_counts", "n_entities")
    aside = {} if report else {c: f"{c} of the input" for c in added if c in docs.columns}
    out = with_text_columns(docs.withColumnsRenamed(aside), "`new text` string, pii_counts map<string, long>, n_entities long",
                            partial(_replacer, secret), text)
    if not report:
        return out.drop(*added).withColumnsRenamed({"new text": text, **{v: k for k, v in aside.items()}}).select(*docs.columns)
    return out.withColumnRenamed("new text", text).select(*[c for c in docs.columns if c not in added], *added)
