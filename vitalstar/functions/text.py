"""Column expressions that clean string-typed extract cells.

Every helper takes and returns a :class:`pyspark.sql.Column`, so the work stays
inside Spark's generated code; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that the scan turns into null. They are compared exactly, without trimming,
# so " N/A " survives the scan and is handled by the measure parser instead.
SCAN_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Texts that mean "no value" in a measure cell (after trimming); blank is one of them.
MEASURE_SENTINELS = ("Not Available", "Not Applicable", "N/A", "Too Few to Report", "")

# A measure cell is numeric only when its trimmed text matches this pattern.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# The same without the line break that "$" lets stand at the end.
BARE_NUMBER_PATTERN = NUMBER_PATTERN.removesuffix("$") + r"\z"

# Unicode white space as a string strip sees it: every code point below U+3001 for
# which str.isspace() holds (tab through carriage return, the file/group/record/unit
# separators, NEL, no-break space and the Unicode space separators).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
_RUN_WS = "[" + "".join(f"\\x{{{ord(ch):04x}}}" for ch in WHITESPACE) + "]+"


def null_scan_tokens(c: Column) -> Column:
    """Null when the cell is exactly one of the scan tokens, else the cell unchanged."""
    return F.when(~c.isin(*SCAN_NULL_TOKENS), c)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included (no regular expression)."""
    return F.btrim(c, F.lit(WHITESPACE))


def collapse_ws(c: Column) -> Column:
    """Turn every run of white space into one blank, then strip the edges."""
    return strip_ws(F.regexp_replace(c, _RUN_WS, " "))


def blank_to_null(c: Column, extra: tuple[str, ...] = ("nan",)) -> Column:
    """Strip the cell; an empty result or one of ``extra`` becomes null."""
    s = strip_ws(c)
    return F.when(~s.isin("", *extra), s)


def canonical_id(c: Column, width: int = 6) -> Column:
    """Facility ID in canonical form: stripped, left-padded with zeros, never truncated.

    A value that is blank after stripping becomes null, so it can be reported
    as a missing key instead of turning into a fake ID.
    """
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).when(
        F.length(s) >= width, s
    ).otherwise(F.lpad(s, width, "0"))


def parse_measure(c: Column) -> Column:
    """Measure cell as a double: the trimmed text when it is a plain number, else null.

    Sentinels, blanks, thousands separators, percent signs and words all become null;
    Spark's own cast would accept forms such as ``1d`` or ``0x1p3``, so the pattern
    guards the cast. Most cells are numbers as they stand, so only others are stripped.
    """
    s = strip_ws(c)
    return F.when(c.rlike(BARE_NUMBER_PATTERN), c.cast("double")).when(s.rlike(NUMBER_PATTERN), s.cast("double"))


def measure_cell_class(c: Column) -> Column:
    """Classify a measure cell as 'numeric', 'missing' or 'unparseable'."""
    s = strip_ws(c)
    return (
        F.when(c.isNull() | s.isin(*MEASURE_SENTINELS), F.lit("missing"))
        .when(s.rlike(NUMBER_PATTERN), F.lit("numeric"))
        .otherwise(F.lit("unparseable"))
    )


def slugify(c: Column) -> Column:
    """Runs of characters outside A-Za-z0-9 become one '_', edge '_' are removed, upper case.

    Most codes are words with one hyphen or underscore between them. Those are translated
    letter by letter, which costs a fraction of replacing by pattern.
    """
    plain = c.rlike(r"^[A-Za-z0-9]++(?:[_-][A-Za-z0-9]++)*+\z")
    any_text = F.btrim(F.regexp_replace(c, "[^A-Za-z0-9]+", "_"), F.lit("_"))
    return F.upper(F.when(plain, F.translate(c, "-", "_")).otherwise(any_text))


def slug_text(text: str) -> str:
    """The same rule as :func:`slugify` for names known when the plan is built."""
    import re

    return re.sub(r"^_+|_+$", "", re.sub(r"[^A-Za-z0-9]+", "_", text)).upper()


def yes_no_flag(c: Column) -> Column:
    """1 for exactly 'Yes', 0 for exactly 'No', else null."""
    return F.when(c == "Yes", F.lit(1)).when(c == "No", F.lit(0)).otherwise(F.lit(None).cast("int"))


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero on the decimal value of a double.

    The value is first taken to 9 decimals, which absorbs last-bit noise from
    summation order, so the rounded result does not depend on partitioning.
    Magnitudes beyond the decimal range fall back to Spark's ``round``.
    """
    dec = c.try_cast("decimal(38,9)")
    return F.when(dec.isNotNull(), F.round(dec, digits).cast("double")).otherwise(F.round(c, digits))


# Ownership spellings and their canonical labels; matching is exact after white space is collapsed.
OWNERSHIP_LABELS = {
    "Voluntary non-profit - Private": "Voluntary Non-Profit - Private",
    "Voluntary non-profit-Private": "Voluntary Non-Profit - Private",
    "Voluntary non-profit - Church": "Voluntary Non-Profit - Church",
    "Voluntary non-profit-Church": "Voluntary Non-Profit - Church",
    "Voluntary non-profit - Other": "Voluntary Non-Profit - Other",
    "Voluntary non-profit-Other": "Voluntary Non-Profit - Other",
    "Government - Hospital District or Authority": "Government - Hospital District or Authority",
    "Government-Hospital District or Authority": "Government - Hospital District or Authority",
    "Government - Local": "Government - Local",
    "Government-Local": "Government - Local",
    "Government - State": "Government - State",
    "Government-State": "Government - State",
    "Government - Federal": "Government - Federal",
    "Government-Federal": "Government - Federal",
    "Government Federal": "Government - Federal",
    "Proprietary": "Proprietary",
    "Physician": "Physician",
    "Tribal": "Tribal",
    "Department of Defense": "Department of Defense",
    "Veterans Health Administration": "Veterans Health Administration",
}


def canonical_category(c: Column, labels: dict[str, str] = OWNERSHIP_LABELS) -> Column:
    """Collapse white space, then map known spellings to labels; unknown values pass through.

    A blank cell is null. The lookup is a literal map expression, evaluated in
    generated code, so no join or Python call is involved.
    """
    s = collapse_ws(c)
    lookup = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.when(s != "", F.coalesce(F.try_element_at(lookup, s), s))


def ilike_ascii(c: Column, pattern: str) -> Column:
    """SQL LIKE where ASCII letters match without case and other characters exactly.

    Only ``%`` and ``_`` are special in a pattern; a backslash stands for itself.
    """
    # translate() maps only the 26 ASCII capitals, leaving other letters as they are.
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = "".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in pattern)
    return F.translate(c, upper, upper.lower()).like(lowered.replace("\\", "\\\\"))
