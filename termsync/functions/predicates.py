"""Predicates with the exact SQL semantics the sync relies on."""

from __future__ import annotations

import re

from pyspark.sql import Column


def matches_prefix(col: Column, prefix: str, literal: bool = False) -> Column:
    """``col LIKE prefix || '%'`` as SQL evaluates it, or a literal prefix test.

    Under ``LIKE`` an ``_`` in the prefix matches any one character, so the prefix
    ``CH_`` also matches ``CHEMO``.  A ``startswith`` on the part before the first
    wildcard is added because Parquet scans can push it down, while ``LIKE`` patterns
    with wildcards in the middle are not pushed.  NULL stays NULL (not a match).
    """
    if literal:
        return col.startswith(prefix)
    pattern = prefix + "%"
    fixed = re.split(r"[_%\\]", prefix, maxsplit=1)[0]
    cond = col.like(pattern)
    if fixed and fixed != prefix:
        cond = col.startswith(fixed) & cond
    return cond


def equal(a: Column, b: Column, null_safe: bool = False) -> Column:
    """SQL ``=`` (NULL never equal) or the NULL-safe ``<=>``."""
    return a.eqNullSafe(b) if null_safe else a == b


def differs(a: Column, b: Column, null_safe: bool = False) -> Column:
    """SQL ``<>`` (a NULL on either side never differs) or NULL-aware inequality."""
    return ~a.eqNullSafe(b) if null_safe else a != b
