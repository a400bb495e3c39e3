"""Column expressions for tokenizing free text.

Everything here is a built-in Spark expression (``translate``,
``regexp_extract_all``, higher-order array functions), so tokenizing runs
inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of two or more letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Code-point ranges whose letters may carry accents: Latin-1 Supplement to
# Latin Extended-B, Greek, Cyrillic and Latin Extended Additional.
_ACCENT_RANGES = [(0x00C0, 0x0250), (0x0370, 0x0400), (0x0400, 0x0530), (0x1E00, 0x1F00)]
# Combining diacritical marks, dropped outright.
_MARK_RANGE = (0x0300, 0x0370)


def _accent_fold_tables() -> tuple[str, str]:
    """``(from, to)`` strings for ``translate``, derived from Unicode data.

    A character maps to the single base character left once its
    compatibility decomposition loses its combining marks; combining marks
    themselves are deleted (they come last in ``from`` with no partner).
    """
    src, dst = [], []
    for lo, hi in _ACCENT_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
            if base != ch and len(base) == 1:
                src.append(ch)
                dst.append(base)
    marks = [chr(cp) for cp in range(*_MARK_RANGE)]
    return "".join(src + marks), "".join(dst)


ACCENT_FROM, ACCENT_TO = _accent_fold_tables()


def fold_text(c) -> Column:
    """Lower case, then accents removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(F.lower(c), ACCENT_FROM, ACCENT_TO)


def tokens(c) -> Column:
    """Tokens of a text: folded, then runs of two or more word characters."""
    return F.regexp_extract_all(fold_text(c), F.lit(TOKEN_PATTERN), 0)


def drop_words(toks: Column, words: list[str]) -> Column:
    """Remove the listed words from a token array (before bigrams are formed)."""
    if not words:
        return toks
    return F.filter(toks, lambda t: ~t.isin(sorted(set(words))))


def bigrams(toks: Column) -> Column:
    """Consecutive token pairs joined by one space.

    ``toks`` should be a column reference: the lambda reads it once per
    element.
    """
    pairs = F.transform(toks, lambda t, i: F.when(
        i > 0, F.concat(F.element_at(toks, i), F.lit(" "), t)))
    return F.filter(pairs, lambda p: p.isNotNull())


def unigrams_and_bigrams(toks: Column) -> Column:
    return F.concat(toks, bigrams(toks))
