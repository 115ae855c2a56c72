"""Text cleaning as Catalyst expressions.

Each function maps a Column to a Column and propagates NULL, so the cleaning
runs inside whole-stage code generation instead of a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a text value: every Unicode White_Space
# character (U+0009-000D, U+0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) plus the separators U+001C-001F, the same set
# Python's str.strip() removes.
STRIP_CHARACTERS = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A run of cased letters: lower, upper or title case (Java regex classes).
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"

# A private-use character, which text does not contain.
_MARK = "\ue000"


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.btrim(_col(col), F.lit(STRIP_CHARACTERS))


def title_text(col: Column | str) -> Column:
    """Title-case each run of cased letters and lower-case the rest of the run.

    ``initcap`` only starts a word after a space, so every run of cased letters
    is first given a leading mark and space, ``initcap`` is applied, and exactly
    these pairs are removed again: ``o'neil-smith 3m`` becomes ``O'Neil-Smith 3M``.
    """
    spaced = F.regexp_replace(_col(col), f"({_CASED}+)", f"{_MARK} $1")
    return F.replace(F.initcap(spaced), F.lit(f"{_MARK} "), F.lit(""))


def upper_text(col: Column | str) -> Column:
    """Upper-case a value."""
    return F.upper(_col(col))


def strip_title(col: Column | str) -> Column:
    return title_text(strip_text(col))


def strip_upper(col: Column | str) -> Column:
    return upper_text(strip_text(col))


def blank_to_null(col: Column | str) -> Column:
    """Turn the empty string into NULL."""
    return F.nullif(_col(col), F.lit(""))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
