"""Ranked search for the words of long queries, with the Best Position Algorithm.

1. One pass over the documents counts them, their words, and in how many each word occurs.
2. A second pass cuts the documents into shards of a few megabytes.  A shard keeps an *impact
   list* for each word: the documents that have it, most important first.
3. Every block of queries meets every shard.  All lists of a query are read from the top,
   some places at a time.  A document that turns up is looked up in the other lists at once,
   which marks its places there as seen too.  A list's *best position* is the last one before
   which nothing is unseen.  What is still unseen can't score more than the impacts just
   after the best positions add up to; once that is below the k-th best score, the search of
   the shard ends.
4. The best of all shards are ranked per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsync.llm.words import ALPHANUMERIC, LOWER, find_words, slices
from termsync.sources.workspace import materialize

#: Places read from every list before the next look at the bound.
STEP = 16


class Posting(NamedTuple):
    """Documents of a shard that have a word, by falling impact; and the same by number."""

    docs: np.ndarray
    impacts: np.ndarray
    by_number: np.ndarray
    place: np.ndarray


class Shard:
    """Impact lists of some documents."""

    def __init__(self, ids: bytes, terms: bytes, ends: bytes, docs: bytes, impacts: bytes):
        self.ids = np.frombuffer(ids, "<i8")
        self.terms = np.frombuffer(terms, "<i8")
        self.ends = np.frombuffer(ends, "<i8")
        self.docs = np.frombuffer(docs, "<i4")
        self.impacts = np.frombuffer(impacts, "<i4")
        self.read: dict[int, Posting] = {}

    def posting(self, at: int) -> Posting:
        if at not in self.read:
            own = slice(self.ends[at - 1] if at else 0, self.ends[at])
            docs = self.docs[own]
            place = np.argsort(docs)
            self.read[at] = Posting(docs, self.impacts[own].astype(np.int64), docs[place], place)
        return self.read[at]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents with a score above 0; ties go to the
        smaller id."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = np.flatnonzero((self.terms[at] == terms) & (weights > 0)) if len(self.terms) else []
        lists = [self.posting(at[i]) for i in known]
        weights = [int(weights[i]) for i in known]
        seen = [np.zeros(len(own.docs) + 1, bool) for own in lists]  # the last place is never seen
        best_position = [0] * len(lists)
        scores = np.full(len(self.ids), -1)
        found, depth, kth = np.zeros(0, np.int64), 0, 0
        while True:
            # with fewer than k documents found, or none left in any list, the bound is not below
            bound = sum(w * int(own.impacts[p]) for w, own, p in zip(weights, lists, best_position) if p < len(own.docs))
            if bound == 0 or bound < kth:
                break
            # a list is read on from its best position: what lies before it is known
            new = np.unique(np.concatenate([own.docs[p : p + STEP] for own, p in zip(lists, best_position)]))
            new = new[scores[new] < 0]
            scores[new] = 0
            for i, own in enumerate(lists):
                there = np.minimum(np.searchsorted(own.by_number, new), len(own.docs) - 1)
                has = own.by_number[there] == new
                place = own.place[there[has]]
                scores[new[has]] += weights[i] * own.impacts[place]
                seen[i][place] = True
                best_position[i] += int(np.argmin(seen[i][best_position[i] :]))
            found = np.concatenate([found, new])
            if len(found) >= k:
                kth = int(np.partition(scores[found], -k)[-k])
        order = np.lexsort((self.ids[found], -scores[found]))[:k]
        return self.ids[found[order]], scores[found[order]]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents have each word.  The row without a word tells how many documents
    have any, and how many words there are."""
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"), ALPHANUMERIC, LOWER)
        order = np.argsort(words.hash, kind="stable")
        hashes, text = words.hash[order].view(np.int64), words.text_of()[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        terms, docs = np.unique(hashes[new], return_counts=True)
        filled = int(np.count_nonzero(words.counts()))
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.array(terms), pa.nulls(1, pa.int64())]),
                pa.array(np.append(docs, filled)),
                pa.array(np.append(np.zeros(len(docs), np.int64), len(order))),
            ],
            ["term", "docs", "words"],
        )


def _index(batches: Iterator[pa.RecordBatch], n_docs: int, n_words: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Impact lists of a few megabytes of documents in each row."""

    def shard(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, counts, hashes = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        terms, docs = hashes[order], np.repeat(np.arange(len(ids)), counts)[order]
        new = np.ones(len(order), bool)
        new[1:] = (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])
        begin = np.flatnonzero(new)
        times = np.diff(begin, append=len(order))
        terms, docs = terms[begin], docs[begin]
        length = 75 + 25 * counts[docs] * n_docs // n_words
        impacts = 1_000_000_000 * times // (1000 * times + 12 * length)
        order = np.lexsort((-impacts, terms))
        ends = np.append(np.flatnonzero(np.diff(terms)) + 1, len(terms)) if len(terms) else np.zeros(0, np.int64)
        columns = ids.astype("<i8"), terms[ends - 1].astype("<i8"), ends.astype("<i8"), docs[order].astype("<i4"), impacts[order].astype("<i4")
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["ids", "terms", "ends", "docs", "impacts"])

    parts, size = [], 0
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"), ALPHANUMERIC, LOWER)
        parts.append((batch.column("id").to_numpy(), words.counts(), words.hash.view(np.int64)))
        size += len(words.data)
        if size >= shard_bytes:
            yield shard(parts)
            parts, size = [], 0
    if parts:
        yield shard(parts)


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"), ALPHANUMERIC, LOWER)
        owner = pa.array(words.text_of())
        columns = [batch.column("query").take(owner), batch.column("item").take(owner), pa.array(words.hash.view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "item", "term"])


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    shard_bytes: int = 8 << 20,
    block_words: int = 50_000,
) -> DataFrame:
    """For every row of ``items``, the ``k`` documents that match the words of its text best:
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Words are runs of letters and digits, with A-Z lower-cased and every character beyond
    ASCII counted as a letter.  A word that occurs ``tf`` times in a document of ``n`` words
    adds its weight, ``floor(1000 ln((2N + 2) / (2 df + 1)))``, times ``10**9 tf div
    (1000 tf + 12 (75 + 25 n N div L))``, where ``N`` documents with words have ``L`` words in
    all.  This is BM25 with k1 = 1.2 and b = 0.25, in integers.

    Documents with a score of 0 are left out, and equal scores go by id.  A NULL or empty text
    has no words: such items give no rows.  Documents without an id take no part; rows that
    repeat an id are documents of their own, and so are repeated items.

    Each task matches a shard of about ``shard_bytes`` of text with a block of items that have
    about ``block_words`` different words.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = rows.select("text").mapInArrow(_count_words, "term long, docs long, words long")
    counts = materialize(counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")), "word_counts")
    total = counts.where("term is null").first()
    n_docs, n_words = (total["docs"], max(1, total["words"])) if total else (0, 1)

    asked = items.select(F.monotonically_increasing_id().alias("query"), F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    terms = materialize(asked, "search_items").mapInArrow(_query_words, f"query long, item {asked.schema['item'].dataType.simpleString()}, term long")
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("docs") + 1)))
    weighted = materialize(
        terms.groupBy("query", "item", "term")
        .agg(F.count(F.lit(1)).alias("times"))
        .join(counts.drop("words"), "term")
        .select("query", "item", "term", (F.col("times") * weight).alias("weight")),
        "query_words",
    )
    blocks = F.pmod(F.xxhash64("query"), F.lit(weighted.count() // block_words + 1))
    queries = materialize(weighted.groupBy(blocks).agg(F.collect_list(F.struct(*weighted.columns)).alias("words")).select("words"), "query_blocks")
    shards = materialize(
        rows.mapInArrow(lambda batches: _index(batches, n_docs, n_words, shard_bytes), "ids binary, terms binary, ends binary, docs binary, impacts binary"),
        "impact_lists",
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard(*(batch.column(name)[i].as_py() for name in ("ids", "terms", "ends", "docs", "impacts")))
                words = pa.Table.from_struct_array(batch.column("words")[i].values).sort_by("query").combine_chunks()
                query, term, weight = (words[name].to_numpy() for name in ("query", "term", "weight"))
                begin = np.flatnonzero(np.diff(query, prepend=-1))
                best = [shard.best(term[a:b], weight[a:b], k) for a, b in zip(begin, np.append(begin[1:], len(query)))]
                owner = np.repeat(begin, [len(ids) for ids, _ in best])
                ids, scores = (np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*best))
                columns = [*(words[name].take(pa.array(owner)).combine_chunks() for name in ("query", "item")), pa.array(ids), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["query", "item", "id", "score"])

    item_type = weighted.schema["item"].dataType.simpleString()
    found = shards.crossJoin(queries).mapInArrow(search, f"query long, item {item_type}, id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select(
        F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score"
    )
