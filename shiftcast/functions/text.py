"""Text cleaning and lenient parsing of exported values.

Exports carry numbers as text with padding, missing markers and junk. Spark's
own casts are too forgiving for them ('12d' casts to 12, '1e999' to Infinity),
so every parse is guarded by an explicit pattern and a finiteness check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text meaning "no value" in landed exports, compared after trimming and lower-casing.
MISSING_MARKERS = ("missingvalues", "missing", "na", "n/a", "null", "")

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent. No separators, suffixes, inf or nan.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _finite_number(t: Column) -> Column:
    parsed = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(parsed) != F.lit(_INF)), parsed)


def is_numeric_text(c: Column | str) -> Column:
    """True when the trimmed text is a finite decimal number (never null)."""
    return _finite_number(strip_ws(c)).isNotNull()


def parse_amount(c: Column | str) -> Column:
    """Parse exported numeric text to a finite double; markers and junk become null."""
    return _finite_number(strip_ws(c)).cast("double")


def parse_iso_date(c: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd`` text as a date; anything else (or an invalid day) is null."""
    t = strip_ws(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def city_key(c: Column | str) -> Column:
    """Join key for free-text city names: trimmed, lower-cased, null when empty."""
    k = F.lower(strip_ws(c))
    return F.when(k != "", k)


def clean_place_name(c: Column | str, lower: bool = False) -> Column:
    """Keep only ASCII letters, digits, white space and '-', then trim.

    Accented letters are removed rather than folded, which is how names are
    matched against the gazetteer.
    """
    cleaned = strip_ws(F.regexp_replace(_col(c), r"[^A-Za-z0-9\s\-]", ""))
    return F.lower(cleaned) if lower else cleaned


def city_slug(c: Column | str) -> Column:
    """File-name slug: lower-case, trimmed, spaces to '_', other runs outside [a-z0-9_] to '_'."""
    s = F.regexp_replace(F.lower(strip_ws(c)), " ", "_")
    return F.regexp_replace(s, r"[^a-z0-9_]+", "_")


def lenient_int(c: Column | str) -> Column:
    """Integer text, else the truncated value of decimal text, else null."""
    t = strip_ws(c)
    as_int = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
    return F.coalesce(as_int, _finite_number(t).try_cast("bigint"))


def leading_year(c: Column | str) -> Column:
    """The integer in the first four characters, else 0."""
    return F.coalesce(F.substring(_col(c), 1, 4).try_cast("int"), F.lit(0))
