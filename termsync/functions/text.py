"""Text normalisation used for codes, descriptions and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (tabs and no-break spaces included), as Java regex.
_WS = r"(?U)\s"
# The same white space as a character set: the Unicode White_Space characters.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes
    spaces)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_blank(col: Column) -> Column:
    """NULL, empty, or only white space."""
    return col.isNull() | (strip_ws(col) == F.lit(""))


def fold_text(col: Column) -> Column:
    """Trim the ends, turn every run of white space into one space, and lower-case each
    character by itself: ``lower`` would write a final sigma differently and turn a dotted
    capital I into two characters."""
    return F.lower(F.translate(F.regexp_replace(strip_ws(col), rf"{_WS}+", " "), "Σİ", "σi"))


def word_set(col: Column) -> Column:
    """The set of lower-cased words (maximal runs of non-white-space characters)."""
    words = F.split(F.lower(strip_ws(col)), rf"{_WS}+")
    return F.array_distinct(F.filter(words, lambda w: w != F.lit("")))
