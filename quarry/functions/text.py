"""Text column expressions: tokenizing and word-length measures.

All of these are native Catalyst expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive normalization: ASCII lower-case letters and the space.
NOT_LETTER_OR_SPACE = "[^a-z ]"
LINE_BREAK = "[\r\n]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_tokens(text, join_lines: bool = False) -> Column:
    """Lower-case words of ``text`` as an array.

    Lower-cases, deletes every character other than ``a``-``z`` and the space
    (so ``it's`` becomes ``its`` and digits or accented letters vanish without
    splitting), splits on spaces and drops empty tokens. With ``join_lines``
    line breaks first become spaces, so words on different lines stay apart;
    without it they are deleted like any other character, which is right when
    each value is a single line.
    """
    c = F.lower(_col(text))
    if join_lines:
        c = F.regexp_replace(c, LINE_BREAK, " ")
    c = F.regexp_replace(c, NOT_LETTER_OR_SPACE, "")
    return F.array_remove(F.split(c, " ", -1), "")


def split_words(text, sep: str = " ") -> Column:
    """Split on a literal separator, keeping case, punctuation and empty words."""
    return F.split(_col(text), _literal_pattern(sep), -1)


def _literal_pattern(sep: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)


def word_lengths(text) -> Column:
    """Lengths of the pieces of ``text`` split on the single space character."""
    return F.transform(F.split(_col(text), " ", -1), lambda w: F.length(w))


def mean_word_length(text) -> Column:
    """Total piece length divided by the number of pieces (split on one space).

    Empty pieces count with length 0, line breaks stay inside pieces, empty
    text is one piece of length 0 and null text gives null.
    """
    c = _col(text)
    return (F.length(F.regexp_replace(c, " ", "")).cast("double")
            / F.size(F.split(c, " ", -1)))


def median_word_length(text) -> Column:
    """Exact median of the piece lengths; mean of the two middle ones when even."""
    c = _col(text)
    lens = F.array_sort(word_lengths(c))
    n = F.size(lens)
    half = F.floor(n / 2).cast("int")
    odd = F.get(lens, half).cast("double")
    even = (F.get(lens, half - 1) + F.get(lens, half)) / 2.0
    return F.when(c.isNull(), F.lit(None).cast("double")).when(n % 2 == 1, odd).otherwise(even)


def year_in_text(text, year: str) -> Column:
    """True when ``year`` occurs anywhere in ``text``; null text never matches."""
    return F.coalesce(_col(text).contains(year), F.lit(False))


def year_at_position(text, year: str) -> Column:
    """True when characters 7 to 10 (1-based) of ``text`` equal ``year``."""
    return F.coalesce(F.substring(_col(text), 7, 4) == F.lit(year), F.lit(False))
