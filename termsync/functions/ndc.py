"""National Drug Code layouts.

A drug code has three digit groups: labeler, product and package.  The canonical form
is 5-4-2 with eleven digits.  Ten-digit codes written with dashes are padded by putting
one zero in front of the short group, and the dashes are removed to get the match key:

    4-4-2  9999-9999-99  ->  09999-9999-99  (zero before the labeler)
    5-3-2  99999-999-99  ->  99999-0999-99  (zero before the product)
    5-4-1  99999-9999-9  ->  99999-9999-09  (zero before the package)

Codes already in 5-4-2 form are kept, eleven digits without dashes are split 5-4-2, and
anything else (including ten digits without dashes, where the place of the zero is
unknown) is invalid.  Only ASCII digits count; white space around the code is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsync.functions.text import strip_ws

INVALID = "invalid"

ELEVEN_DIGITS = "11-digit"

_PLAIN = "0" * 11
# Layout by the outline of the code, in which every digit is a 0.
_LAYOUTS = {
    _PLAIN: ELEVEN_DIGITS,
    "0000-0000-00": "4-4-2",
    "00000-000-00": "5-3-2",
    "00000-0000-0": "5-4-1",
    "00000-0000-00": "5-4-2",
}


def _outline(value: Column) -> Column:
    """``value`` with 0 for every ASCII digit, so that a plain comparison tells its layout."""
    return F.translate(value, "123456789", "0" * 9)


class _Parts:
    """Row-level pieces of a trimmed code ``value`` with the given ``outline``.

    Every output is a single flat ``CASE`` that cuts the code at fixed places.  Keeping it flat
    matters: filters such as ``ndc_key IS NOT NULL`` that Spark infers for joins are pushed
    below these projections, and nested ``CASE`` expressions would be expanded there branch by
    branch.
    """

    def __init__(self, value: Column, outline: Column):
        self.value = value
        self.outline = outline

    def _joined(self, dash: str) -> Column:
        """The code in its 5-4-2 form, with ``dash`` between the groups; NULL if it is invalid."""
        found = None
        for outline in _LAYOUTS:
            widths = [5, 4, 2] if outline == _PLAIN else [len(group) for group in outline.split("-")]
            gap = 0 if outline == _PLAIN else 1
            pieces, at = [], 1
            for i, (width, full) in enumerate(zip(widths, (5, 4, 2))):
                lead = (dash if i else "") + "0" * (full - width)
                pieces += [F.lit(lead)] * bool(lead) + [F.substring(self.value, at, width)]
                at += width + gap
            fits = self.outline == F.lit(outline)
            found = F.when(fits, F.concat(*pieces)) if found is None else found.when(fits, F.concat(*pieces))
        return found

    def layout(self) -> Column:
        found = F
        for outline, name in _LAYOUTS.items():
            found = found.when(self.outline == F.lit(outline), F.lit(name))
        return found.otherwise(F.lit(INVALID))

    def form_542(self) -> Column:
        return self._joined("-")

    def key(self) -> Column:
        return self._joined("")


def _parts_of(raw: Column) -> _Parts:
    value = strip_ws(raw)
    return _Parts(value, _outline(value))


def ndc_layout(raw: Column) -> Column:
    """Layout name of a raw drug code, ``'invalid'`` when it fits none."""
    return _parts_of(raw).layout()


def ndc_542(raw: Column) -> Column:
    """The 5-4-2 form with dashes, NULL for invalid codes."""
    return _parts_of(raw).form_542()


def ndc_key(ndc542: Column) -> Column:
    """The eleven-digit match key: the 5-4-2 form without dashes."""
    return F.regexp_replace(ndc542, "-", "")


def with_ndc_columns(df: DataFrame, raw_col: str = "drug_source_value") -> DataFrame:
    """Add ``ndc_layout``, ``ndc_542`` and ``ndc_key`` computed from ``raw_col``.

    The trimmed code and its outline are computed once, as columns, and shared by the three outputs.
    """
    parts = _Parts(F.col("_ndc_value"), F.col("_ndc_outline"))
    return (
        df.withColumn("_ndc_value", strip_ws(F.col(raw_col)))
        .withColumn("_ndc_outline", _outline(F.col("_ndc_value")))
        .withColumn("ndc_layout", parts.layout())
        .withColumn("ndc_542", parts.form_542())
        .withColumn("ndc_key", parts.key())
        .drop("_ndc_value", "_ndc_outline")
    )
