"""Exact duplicates: a Bloom filter tells which texts may be repeated, and only those shuffle.

1. The first pass hashes every text to one 64-bit word of the filter and three bits in it.
   Only bits that at least two rows set are kept, so the filter knows what may be repeated.
2. The second pass looks every row up.  A row with a bit missing is the only one with its
   text and passes straight through.  The others are grouped by the SHA-256 of their text,
   which settles them exactly; groups are combined in each task before the shuffle.

The filter grows with the table, at 16 to 32 bits a row, up to ``most_words``.  Beyond that
more rows are grouped than necessary, which costs time but changes no result.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsync.sources.workspace import materialize

ROWS_PER_WORD = 4


def fold_ascii_case(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other letters as they are; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _filter_place(spread: Column, words: int) -> tuple[Column, list[Column]]:
    """Word of the filter that a hash belongs to, and its three bits there as masks."""
    bits = [F.shiftrightunsigned(spread, shift).bitwiseAND(F.lit(63)).cast("int") for shift in (46, 52, 58)]
    return spread.bitwiseAND(F.lit(words - 1)), [F.call_function("shiftleft", F.lit(1).cast("long"), bit) for bit in bits]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_words: int = 1 << 22) -> DataFrame:
    """Find rows whose texts are identical but for the case of A-Z.

    Returns for every row of ``docs``: ``doc`` (a struct of all its columns), ``keep_id`` (the
    largest id among the rows with this text), ``group_size`` (how many there are), ``kept``
    (true for the row with that id) and ``text_sha256`` (lowercase hex, of the text as compared).
    A NULL text counts as empty, and all empty texts are equal.  Rows that repeat both id and
    text get the same result.  Rows without an id are kept only if no equal text has one.
    """
    text = fold_ascii_case(F.col(text_col))
    words = 1 << max(0, math.ceil(math.log2(max(1, docs.count()) / ROWS_PER_WORD)))
    word, bits = _filter_place(F.col("spread"), min(words, most_words))
    set_bits = docs.select(F.xxhash64(text).alias("spread")).select(word.alias("word"), F.explode(F.array_distinct(F.array(*bits))).alias("bit"))
    repeated_bits = set_bits.groupBy("word", "bit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # at most most_words rows, whatever the size of the table
    bloom = materialize(repeated_bits.groupBy("word").agg(F.bit_or("bit").alias("repeated")), "repeated_bits")

    hashed = docs.select(
        F.struct("*").alias("doc"),
        F.col(id_col).alias("id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.xxhash64(text).alias("spread"),
    )
    wanted = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    packed = hashed.withColumns({"word": word, "wanted": wanted}).drop("spread").join(F.broadcast(bloom), "word", "left")
    may_repeat = F.coalesce(F.col("repeated").bitwiseAND(F.col("wanted")) == F.col("wanted"), F.lit(False))
    groups = (
        packed.where(may_repeat)
        .groupBy("text_sha256")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )
    passed = packed.where(~may_repeat).withColumns({"keep_id": F.lit(None), "group_size": F.lit(None)})
    checked = packed.where(may_repeat).join(materialize(groups, "repeated_texts"), "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return checked.unionByName(passed).select(
        "doc",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        "text_sha256",
    )
