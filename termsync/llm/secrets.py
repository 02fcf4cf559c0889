"""Find secrets in texts: by their usual form, and by high entropy.

Named assignments, access keys and long hexadecimal strings are found by pattern.  Other
keys look random: a window slides over every long string of letters and digits, and the
Shannon entropy of its characters is kept up to date from their counts, one character in
and one out.  A string is a secret if a window exceeds the limit of its character class.
UUIDs, dates and identifiers that read like words are left out of the entropy search, and
paths are judged part by part.

All steps are DataFrame operations on the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets in the order in which they are listed.  A value assigned to a secret's
#: name must have at least 12 characters; a match with a shorter one is dropped afterwards,
#: because it still uses up its text.
PATTERNS = {
    "assign": r"(?i:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))",
    "access": r"(AKIA[A-Z0-9]{14,})",
    "hex": r"([0-9a-f]{16,})",
}
LEAST_VALUE = 12
KINDS = [*PATTERNS, "entropy"]
WINDOW = 20
#: Bits per character that a window must exceed, by the characters of the string.  Twenty
#: characters reach at most 4.3 bits, and random digits or hexadecimal ones fewer.
ENTROPY_LIMITS = {"digits": 3.1, "hexadecimal": 3.2, "mixed": 3.7}
CANDIDATE = r"([A-Za-z0-9+/_-]{20,})"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T_-]?[0-9]{2}[_-]?[0-9]{2}([_-]?[0-9]{2}([_-]?[0-9]{3,9})?)?Z?([+-][0-9]{2}-?[0-9]{2})?"
_WORDS = r"([A-Za-z]|[a-z]*([A-Z]+[a-z]+)*[A-Z]*)"
#: Well-known harmless strings: UUIDs, dates and times.
ALLOWED = [
    r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z",
    rf"\A{_DATE}({_TIME})?\z",
]
#: Identifiers made of letters, perhaps after a date.  They are harmless if they read like words.
IDENTIFIER = rf"\A({_DATE}[_-])?{_WORDS}([_-]{_WORDS})*[_-]?[0-9]{{0,4}}\z"
#: Letters that often follow each letter within words of European languages.
FOLLOWERS = {
    "a": "bcdefghiklmnpqrstuvwxyz", "b": "abeijlorstuy", "c": "acehikloqrstuy", "d": "adegilmnorstuvwy",
    "e": "abcdefghiklmnopqrstuvwxyz", "f": "aefilorstuy", "g": "aeghilmnorstuy", "h": "aeilmnortuwy",
    "i": "abcdefgklmnopqrstuvxz", "j": "aeiou", "k": "aeiklnorstuy", "l": "abcdefgiklmnopstuvyz",
    "m": "abeilmnopstuy", "n": "acdefgijklnorstuvyz", "o": "abcdefgiklmnoprstuvwxyz", "p": "aefhiloprstuy",
    "q": "u", "r": "abcdefghiklmnopqrstuvwyz", "s": "aceghiklmnopqstuwyz", "t": "acehilmorstuvwyz",
    "u": "abcdefgiklmnoprstvxyz", "v": "aeioruy", "w": "aehilnorsuy", "x": "acehioptuy",
    "y": "aceilmnoprstuw", "z": "aeiltouwyz",
}
#: A letter before one that seldom follows it; a capital after a small letter begins a new word.
ODD_PAIR = "(?![a-z][A-Z])(?i:" + "|".join(f"{a}(?=[a-z])(?![{b}])" for a, b in FOLLOWERS.items()) + ")"
#: Words have fewer odd pairs than one in so many characters; random letters have about seven in 20.
ODD_EVERY = 10
#: A path in small letters is judged part by part, without the number that may end a part.
PATH = r"\A/?([a-z0-9.-]+/)+[a-z0-9.-]*\z"
PATH_NUMBER = r"-[0-9]{5,12}\z"


def _matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as ``start``, ``end`` (in code points, end exclusive).

    The text between the matches gives their places: what is left of a split, and the
    matches themselves, have known lengths."""
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    between = F.transform(F.split(text, pattern, -1), F.length)
    places = F.arrays_zip(between.alias("gap"), found.alias("size"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(
        places,
        start,
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + F.coalesce(x["size"], F.lit(0))).alias("at"),
            F.when(
                x["size"].isNotNull(),
                F.concat(
                    done["spans"],
                    F.array(F.struct((done["at"] + x["gap"]).alias("start"), (done["at"] + x["gap"] + x["size"]).alias("end"))),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )


def _long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, PATTERNS["assign"], 2)) >= LEAST_VALUE


def _spans(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column] | None) -> Column:
    """Spans ``(start, order, end, kind)`` of the matches whose text passes ``keep``."""
    order = KINDS.index(kind)
    spans = _matches(text, pattern)
    if keep:
        spans = F.filter(spans, lambda s: keep(F.substring(text, s["start"] + 1, s["end"] - s["start"])))
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def _weight(count: Column) -> Column:
    """``count * log2(count)``, with 0 for 0."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of ``window`` consecutive
    characters of ``value``; 0 if it is shorter.

    The counts of the characters in the window are kept in a map.  The entropy follows from
    the sum of ``n * log2(n)``, of which a step changes only the terms of two characters."""
    characters = F.split(value, "")
    moves = F.flatten(
        F.transform(
            characters,
            lambda character, i: F.array(
                F.struct(character.alias("character"), F.lit(1).alias("change"), (i == window - 1).alias("full")),
                F.struct(
                    F.get(characters, i - window).alias("character"), F.lit(-1).alias("change"), (i >= window).alias("full")
                ),
            ),
        )
    )
    moves = F.filter(moves, lambda move: move["character"].isNotNull())

    def count(state: Column, move: Column) -> Column:
        return F.coalesce(F.try_element_at(state["counts"], move["character"]), F.lit(0))

    def step(state: Column, move: Column) -> Column:
        before = count(state, move)
        total = state["total"] - _weight(before) + _weight(before + move["change"])
        others = F.map_filter(state["counts"], lambda key, _: key != move["character"])
        return F.struct(
            F.map_concat(others, F.create_map(move["character"], before + move["change"])).alias("counts"),
            total.alias("total"),
            F.when(move["full"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
        )

    most = window * math.log2(window)
    start = F.struct(
        F.create_map().cast("map<string,int>").alias("counts"), F.lit(0.0).alias("total"), F.lit(most).alias("least")
    )
    return F.aggregate(moves, start, step, lambda state: (F.lit(most) - state["least"]) / window)


def _random_looking(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    odd_pairs = F.regexp_count(value, F.lit(ODD_PAIR))
    allowed = allowed | (value.rlike(IDENTIFIER) & (odd_pairs * ODD_EVERY < F.length(value)))
    limit = (
        F.when(value.rlike(r"\A[0-9]+\z"), ENTROPY_LIMITS["digits"])
        .when(value.rlike(r"\A([0-9a-f]+|[0-9A-F]+)\z"), ENTROPY_LIMITS["hexadecimal"])
        .otherwise(ENTROPY_LIMITS["mixed"])
    )
    return F.when((F.length(value) < WINDOW) | allowed, F.lit(False)).otherwise(highest_entropy(value) > limit)


def _holds_random(value: Column) -> Column:
    parts = F.transform(F.split(value, "/"), lambda part: F.regexp_replace(part, PATH_NUMBER, ""))
    return F.exists(F.when(value.rlike(PATH), parts).otherwise(F.array(value)), _random_looking)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find the secrets of every text.

    Returns for each row of ``docs``: ``doc`` (a struct of all its columns) and ``spans``,
    an array of ``start``, ``order``, ``end`` and ``kind``, sorted by start and then by the
    order of :data:`KINDS`.  Places count code points, the end exclusive.  Matches of one
    kind don't overlap; those of different kinds may.  NULL and empty texts have no spans.
    """
    text = F.col("text")
    found = []
    for kind, pattern in PATTERNS.items():
        found.append(_spans(text, kind, pattern, _long_value if kind == "assign" else None))
    found.append(_spans(text, "entropy", CANDIDATE, _holds_random))
    return (
        docs.select(F.struct("*").alias("doc"))
        .withColumn("text", F.coalesce(F.col(f"doc.`{text_col}`"), F.lit("")))
        .select("doc", F.array_sort(F.concat(*found)).alias("spans"))
    )


def without_secrets(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every secret replaced by ``mark``; overlapping spans are replaced once."""
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda state, s: F.when(
            s["end"] > state["at"],
            F.struct(
                s["end"].alias("at"),
                F.when(
                    s["start"] >= state["at"],
                    F.concat(state["text"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark)),
                )
                .otherwise(state["text"])
                .alias("text"),
            ),
        ).otherwise(state),
        lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)
