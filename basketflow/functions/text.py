"""String expressions shared by the order and review jobs."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vietnamese vowels and tone marks from which the accented alphabet is generated.
_BASE_VOWELS = ["a", "ă", "â", "e", "ê", "i", "o", "ô", "ơ", "u", "ư", "y"]
_TONE_MARKS = ["", "\u0300", "\u0301", "\u0309", "\u0303", "\u0323"]  # none, grave, acute, hook, tilde, dot below


def _vietnamese_fold_table() -> tuple[str, str]:
    """Every accented Vietnamese letter (both cases) and its base Latin letter."""
    source, target = [], []
    for vowel in _BASE_VOWELS:
        for mark in _TONE_MARKS:
            for letter in (vowel, vowel.upper()):
                composed = unicodedata.normalize("NFC", letter + mark)
                if len(composed) != 1 or composed.isascii() or composed in source:
                    continue
                base = unicodedata.normalize("NFD", composed)[0]
                source.append(composed)
                target.append(base)
    source += ["đ", "Đ"]
    target += ["d", "D"]
    return "".join(source), "".join(target)


FOLD_FROM, FOLD_TO = _vietnamese_fold_table()


def fold_accents(col: Column | str) -> Column:
    """Replace each accented Vietnamese letter by its base letter, keeping case."""
    return F.translate(F.col(col) if isinstance(col, str) else col, FOLD_FROM, FOLD_TO)


def strip_outer_space(col: Column | str) -> Column:
    """Trim leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalise_channel(col: Column | str) -> Column:
    """Lower-case, trim, and turn inner spaces into underscores ('In Store' -> 'in_store')."""
    return F.regexp_replace(F.lower(strip_outer_space(col)), " ", "_")


def blank_to_null(col: Column | str) -> Column:
    c = strip_outer_space(col)
    return F.when(c == "", F.lit(None)).otherwise(c)
