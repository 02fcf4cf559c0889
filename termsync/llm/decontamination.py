"""Find benchmark passages in training documents with an FM-index per shard of documents.

The phrases to find are all runs of 10 consecutive words of a benchmark item (a shorter item
is one phrase).  A task takes its documents shard by shard.  Only stretches of words that
occur in phrases can hold one, so a shard's index covers those stretches, each long enough
for the shortest phrase.  All phrases are searched backwards at once, their occurrences are
located, and overlapping ones are merged into spans to remove.

The benchmark reaches the tasks in blocks of bounded size, each with a pass of its own, so
no broadcast grows with it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsync.llm.fm_index import FmIndex
from termsync.llm.words import ALPHANUMERIC, LOWER, find_words, slices, text_column

SHARD_BYTES = 1 << 20


class Phrases(NamedTuple):
    """Distinct phrases as rows of word numbers (from 1), and which items hold them."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    phrase: np.ndarray
    item: np.ndarray
    items: list[str | None]


def phrases_of(items: list[tuple[str | None, str | None]], size: int) -> Phrases:
    found = find_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, LOWER)
    vocabulary, numbers = np.unique(found.hash, return_inverse=True)
    counts = found.counts()
    phrases = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(items)), phrases)
    start = np.arange(len(item)) - np.repeat(np.cumsum(phrases) - phrases, phrases) + found.first[item]
    lengths = np.minimum(size, counts[item])
    at = start[:, None] + np.arange(size)
    words = np.where(np.arange(size) < lengths[:, None], np.append(numbers + 1, 0)[np.minimum(at, len(numbers))], 0)
    words, phrase = np.unique(words, axis=0, return_inverse=True)
    return Phrases(vocabulary, words, np.count_nonzero(words, 1), phrase.ravel(), item, [name for name, _ in items])


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, size: int, most_bytes: int) -> Iterator[Phrases]:
    """Phrases of the benchmark, in blocks of about ``most_bytes`` of text."""
    rows = benchmark.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("string"), F.col(text_col))
    block, held = [], 0
    for name, text in rows.toLocalIterator():
        block.append((name, text))
        held += len(text)
        if held >= most_bytes:
            yield phrases_of(block, size)
            block, held = [], 0
    if block:
        yield phrases_of(block, size)


def _runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs of true values."""
    steps = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def occurrences(word_hashes: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of every phrase in the texts of a shard: phrase and first word."""
    none = np.zeros(0, np.int64)
    if not len(phrases.vocabulary) or not len(word_hashes):
        return none, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, word_hashes), len(phrases.vocabulary) - 1)
    numbers = np.where(phrases.vocabulary[at] == word_hashes, at + 1, 0)
    # a zero after each text keeps stretches apart
    places = np.arange(len(numbers)) + np.repeat(np.arange(len(first) - 1), np.diff(first))
    spaced = np.zeros(len(numbers) + len(first), np.int64)
    spaced[places] = numbers
    word_at = np.zeros(len(spaced), np.int64)
    word_at[places] = np.arange(len(numbers))
    begin, end = _runs(spaced > 0)
    long = end - begin >= phrases.lengths.min()
    begin, sizes = begin[long], (end - begin)[long] + 1  # with the zero that follows
    if not len(begin):
        return none, none
    kept = np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
    index = FmIndex(spaced[kept], len(phrases.vocabulary) + 1)
    low, high = index.search(phrases.words, phrases.lengths)
    phrase = np.repeat(np.arange(len(low)), high - low)
    suffix = np.arange(len(phrase)) + np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low)
    return phrase, word_at[kept[index.locate(suffix)]]


def _search(batches: Iterator[pa.RecordBatch], text_col: str, phrases: Phrases) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, f"doc.{text_col}", SHARD_BYTES):
        words = find_words(text_column(batch, f"doc.{text_col}"), ALPHANUMERIC, LOWER)
        phrase, start = occurrences(words.hash, words.first, phrases)
        text = np.searchsorted(words.first, start, "right") - 1
        marks = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(marks, start, 1)
        np.add.at(marks, start + phrases.lengths[phrase], -1)
        # spans found for earlier blocks of the benchmark, as words counted from the text's start
        spans = batch.column("spans")
        owner = np.repeat(words.first[:-1], spans.value_lengths().to_numpy())
        earlier = spans.flatten()
        np.add.at(marks, owner + earlier.field("first_word").to_numpy(), 1)
        np.add.at(marks, owner + earlier.field("end_word").to_numpy(), -1)
        hit = np.cumsum(marks[:-1]) > 0
        spaced = np.insert(hit, words.first[1:], False)  # spans end with their text
        begin, end = _runs(spaced)
        owner = np.searchsorted(words.first[1:] + np.arange(len(words.first) - 1), begin)
        begin, end = begin - owner, end - owner
        characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        text_start = np.concatenate([[0], np.cumsum(_lengths(batch, text_col))])[:-1]
        merged = pa.StructArray.from_arrays(
            [
                pa.array(begin - words.first[owner]),
                pa.array(end - words.first[owner]),
                pa.array(characters[words.start[begin]] - characters[text_start[owner]]),
                pa.array(characters[words.end[end - 1]] - characters[text_start[owner]]),
            ],
            ["first_word", "end_word", "start", "end"],
        )
        bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc"),
                pa.array(words.counts().astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds), merged),
                _items(batch.column("items"), phrase, text, phrases),
            ],
            ["doc", "n_words", "spans", "items"],
        )


def _lengths(batch: pa.RecordBatch, text_col: str) -> np.ndarray:
    """Bytes of each text."""
    texts = text_column(batch, f"doc.{text_col}")
    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)


def _items(earlier: pa.Array, phrase: np.ndarray, text: np.ndarray, phrases: Phrases) -> pa.Array:
    """Items with an occurrence in each text, with those found for earlier blocks."""
    items = [set(names) for names in earlier.to_pylist()]
    pairs = np.unique(np.column_stack([text, phrase]), axis=0)
    order = np.argsort(phrases.phrase, kind="stable")
    bounds = np.searchsorted(phrases.phrase[order], np.arange(len(phrases.words) + 1))
    for own, number in pairs.tolist():
        items[own].update(phrases.items[i] for i in phrases.item[order[bounds[number] : bounds[number + 1]]])
    return pa.array([sorted(names - {None}) for names in items], pa.list_(pa.string()))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    phrase_words: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find every occurrence of every phrase of ``benchmark`` in every text of ``docs``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  Returns for each row of ``docs``: ``doc`` (a struct of all its columns),
    ``n_words``, ``spans`` (merged occurrences: ``first_word`` and ``end_word``, and
    ``start`` and ``end`` in code points, ends exclusive) and ``items`` (ids of the items
    with an occurrence, as sorted distinct strings).

    NULL or empty texts have no words and no spans.  Items without words have no phrases;
    items without an id are searched for but not named.  Without items nothing is found.
    """
    packed = docs.select(F.struct("*").alias("doc"))
    span = "array<struct<first_word:long,end_word:long,start:long,end:long>>"
    found = packed.select("doc", F.array().cast(span).alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = T.StructType([T.StructField(name, found.schema[name].dataType) for name in ("doc", "spans", "items")])
    schema = T.StructType([schema["doc"], T.StructField("n_words", T.LongType()), schema["spans"], schema["items"]])
    blocks = benchmark_blocks(benchmark, item_id_col, item_text_col, phrase_words, block_bytes)
    for phrases in itertools.chain([next(blocks, phrases_of([], phrase_words))], blocks):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)
        found = found.select("doc", "spans", "items").mapInArrow(
            lambda batches, own=shared: _search(batches, text_col, own.value), schema
        )
    return found
