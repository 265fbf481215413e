"""Loose text matching for codes and country names.

Feeds and dimension rows spell the same code or country with different case,
accents or trailing spaces.  Two texts match when their *match forms* are
equal: trailing spaces dropped, lower-cased, and every accented letter
replaced by its base letter.  Letters with a stroke (such as ø) have no
Unicode decomposition, so they are mapped explicitly.

The mapping is built once from the Unicode database and applied with
``translate``, which keeps the expression inside generated JVM code.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stroked letters and their base letters; Unicode gives them no decomposition.
STROKED_LETTERS = {"ø": "o", "đ": "d", "ħ": "h", "ł": "l", "ŧ": "t", "ƀ": "b", "ƶ": "z"}


def _accent_table() -> tuple[str, str]:
    """Every lower-case letter that Unicode decomposes, its base letter, then the marks.

    ``translate`` drops the characters that have no counterpart, here the combining
    marks of accents that a text spells as characters of their own.
    """
    letters, marks = dict(STROKED_LETTERS), []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)
        if unicodedata.category(ch) == "Mn" and cp < 0x0370:
            marks.append(ch)
        elif ch.lower() == ch and len(base) > 1 and base[0].isalpha() and all(map(unicodedata.combining, base[1:])):
            letters[ch] = letters.get(base[0], base[0])
    return "".join(letters) + "".join(marks), "".join(letters.values())


ACCENTED, BASE_LETTERS = _accent_table()


def strip_accents(c: Column) -> Column:
    return F.translate(c, ACCENTED, BASE_LETTERS)


def match_form(c) -> Column:
    """Trailing spaces dropped, lower-cased, accents removed; null stays null."""
    lowered = F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))
    # Text of one-byte letters has no accents, and looking for them takes far longer than this test.
    return F.when(F.length(lowered) == F.octet_length(lowered), lowered).otherwise(strip_accents(lowered))


def python_match_form(text: str | None) -> str | None:
    """The same rule in plain Python, for checks and small lookups."""
    if text is None:
        return None
    lowered = text.rstrip(" ").lower()
    return lowered.translate(str.maketrans(ACCENTED[:len(BASE_LETTERS)], BASE_LETTERS,
                                           ACCENTED[len(BASE_LETTERS):]))
