"""Find and hash the words of whole text columns with numpy, on Arrow's own buffers.

A text column reaches a task as one buffer of UTF-8 bytes.  Word bounds come from a table
that tells word bytes from others, and hashes from prefix sums: with a fixed odd
multiplier ``m``, the sum of ``byte * m**position`` over a word, moved back to position 0,
depends only on its bytes.  The same sums over word hashes give the hash of any run of
words, so all windows of a text are hashed in a few passes over its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

BYTE_STEP = 0xD6E8FEB86659FD93
WORD_STEP = 0xA0761D6478BD642F

_powers: dict[int, np.ndarray] = {}


def _power_table(step: int, length: int) -> np.ndarray:
    """``step ** i`` modulo 2**64 for ``i`` below ``length``."""
    table = _powers.get(step)
    if table is None or len(table) < length:
        table = np.full(max(length, 1 << 16), step, np.uint64)
        table[0] = 1
        table = _powers[step] = np.cumprod(table, dtype=np.uint64)
    return table[:length]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RunHashes:
    """Hashes of any run of a sequence of numbers."""

    def __init__(self, values: np.ndarray, step: int):
        self.back = _power_table(pow(step, -1, 1 << 64), len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power_table(step, len(values)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        runs = (self.sums[end] - self.sums[start]) * self.back[start]
        return _mix(runs + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """Words of several texts, one after another; ``first[i]:first[i + 1]`` are those of text ``i``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


#: Word bytes of the two ways to cut a text, and what bytes count as when words are compared.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[0x41:0x5B] += 0x20


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, one after another, and the bounds of each; a NULL text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray, fold: np.ndarray) -> Words:
    """All words of all texts: longest runs of ``word_bytes``, hashed after ``fold``."""
    data, bounds = buffers(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = bounds[:-1][np.diff(bounds) > 0]  # a word never reaches over the start of a text
    begins[filled] = inside[1:-1][filled]
    last = filled[1:] - 1
    ends[last] = inside[1:-1][last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = RunHashes(fold[data].astype(np.uint64) + np.uint64(1), BYTE_STEP).of(start, end)
    return Words(np.searchsorted(start, bounds), start, end, hashes, data)


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, so that memory doesn't
    depend on how long texts are; a longer text is a batch of its own.  ``text`` names
    a column, or a field of a struct column as ``column.field``."""
    for batch in batches:
        _, bounds = buffers(text_column(batch, text))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + most_bytes, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def text_column(batch: pa.RecordBatch | pa.Table, text: str) -> pa.Array:
    column, _, field = text.partition(".")
    values = batch.column(column)
    if field:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        values = values.flatten()[values.type.get_field_index(field)]
    return values


def text_function(apply: Callable[[pa.RecordBatch], list[pa.Array]], returns: str, most_bytes: int = 1 << 20) -> Callable:
    """A function of a struct column with a field ``text``, which returns a struct.

    ``apply`` gets some rows at a time (see :func:`slices`) and returns the fields of the result.
    Only the struct goes through Python; all other columns of a row stay where they are.  Spark
    runs a function of this kind once per row, even if its result is used for a filter as well.
    """
    names = [field.split()[0] for field in returns.split(", ")]

    def run(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for struct in structs:
            rows = pa.RecordBatch.from_struct_array(struct)
            parts = slices([rows], "text", most_bytes) if rows.num_rows else [rows]
            yield pa.concat_arrays([pa.StructArray.from_arrays(apply(part), names) for part in parts])

    return F.arrow_udf(run, returns).asNondeterministic()
