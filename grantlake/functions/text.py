"""Word-level text expressions: tokenizing and accent-insensitive matching.

Spark has no Unicode normalization function, so accent folding is done with
``translate`` over a table derived at import time from the Unicode database:
every character whose canonical decomposition is a base character plus
combining marks maps to that base character.  Combining marks already present
in the text are removed with a regular expression.  Both run in the JVM.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters or decimal digits.
WORD_PATTERN = "[\\p{L}\\p{Nd}]+"

# Code points searched for precomposed letters (the Basic Multilingual Plane
# above ASCII; surrogates are skipped).
_FOLD_RANGES = [(0x00C0, 0xD7FF), (0xE000, 0xFFFF)]


def _accent_folding_table() -> tuple[str, str]:
    src, dst = [], []
    for lo, hi in _FOLD_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            decomposed = unicodedata.normalize("NFD", ch)
            base = decomposed[0]
            if (
                len(decomposed) > 1
                and unicodedata.combining(base) == 0
                and all(unicodedata.combining(c) for c in decomposed[1:])
            ):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _accent_folding_table()


def fold_accents(text: Column) -> Column:
    """Remove accents (canonical decomposition, combining marks dropped)."""
    return F.regexp_replace(F.translate(text, _FOLD_FROM, _FOLD_TO), "\\p{M}+", "")


def fold_accents_py(text: str) -> str:
    """The same folding for a value held in Python (search terms)."""
    folded = text.translate(str.maketrans(_FOLD_FROM, _FOLD_TO))
    return "".join(c for c in folded if not unicodedata.category(c).startswith("M"))


def search_form(text: Column) -> Column:
    """Lower-case, accent-free text used for matching."""
    return F.lower(fold_accents(text))


def words(text: Column) -> Column:
    """The array of words of ``text`` in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def search_terms(terms: list[str]) -> list[str]:
    """Search words in the same lower-case, accent-free form as the text."""
    out = []
    for term in terms:
        folded = fold_accents_py(term).lower()
        out.extend(t for t in _split_words(folded) if t)
    return out


def _split_words(text: str) -> list[str]:
    word, out = [], []
    for ch in text:
        if ch.isalpha() or unicodedata.category(ch) == "Nd":
            word.append(ch)
        elif word:
            out.append("".join(word))
            word = []
    if word:
        out.append("".join(word))
    return out
