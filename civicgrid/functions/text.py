"""Text cleaning: numbers in free text, region names, name normal forms."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from civicgrid import rules

# A plain decimal number: optional sign, digits with an optional fraction.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim surrounding white space of any kind (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def clean_name(c: Column | str) -> Column:
    """Trimmed name; empty becomes null."""
    return F.nullif(strip_ws(c), F.lit(""))


def to_number(c: Column | str) -> Column:
    """Trimmed text read as a decimal number; dashes, words, NaN and empty give null."""
    t = strip_ws(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def extract_first(c: Column | str, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern``; null when nothing matches.

    Patterns run in Unicode mode so that white-space classes behave as in
    most scripting languages.
    """
    return F.nullif(F.regexp_extract(_col(c), "(?U)" + pattern, 1), F.lit(""))


def first_number(c: Column | str, pattern: str = rules.PATTERNS.area_number) -> Column:
    """First run of digits and dots, as a number (``1,234.5`` gives 1)."""
    return to_number(extract_first(c, pattern))


def is_valid_district(c: Column | str, pattern: str = rules.PATTERNS.valid_district) -> Column:
    """Trimmed value is 1-4 Hangul syllables followed by 구; null is false."""
    return F.coalesce(strip_ws(c).rlike(pattern), F.lit(False))


def romanised_key(c: Column | str) -> Column:
    """Normal form of a romanised name: no parenthesised parts, lower case, ASCII letters and digits only."""
    no_paren = F.regexp_replace(_col(c), r"\([^)]*\)", "")
    return F.regexp_replace(F.lower(no_paren), r"[^a-z0-9]", "")


def widen_code(code: Column | str) -> Column:
    """Legacy 8-digit unit codes gain their trailing ``00``; other codes are kept."""
    c = _col(code)
    return F.when(c.between(10_000_000, 99_999_999), c * 100).otherwise(c)


def code_prefix(code: Column | str, width: int = 5) -> Column:
    return F.substring(_col(code).cast("string"), 1, width)


def normalize_name(c: Column | str, replacements: list[tuple[str, str]] = ()) -> Column:
    """Space between a non-digit and a following digit, then ordered substring replacements.

    For romanised names from feeds that write ``Dapsipri1(il)-dong`` where a
    dictionary writes ``Dapsipri 1(il)-dong``; ``replacements`` are applied
    in the given order (caller-supplied, such as spelling fixes).
    """
    out = F.regexp_replace(_col(c), r"(\D)(\d)", "$1 $2")
    for old, new in replacements:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out
