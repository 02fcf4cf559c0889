"""Exact top-k search by inner product, a block of vectors at a time.

Vectors are rounded to integers and kept in blocks of an id range.  Within a block, similar
vectors are put next to each other.  For each of its small ranges a block knows the largest and
smallest value of every component, which bounds the score that a query can reach there.  A query visits the ranges in order of their bounds,
scores whole ranges from the block's forward index, and stops when the next bound is below
its k-th best score so far.

Blocks of queries meet blocks of vectors, so the work is spread over tasks of equal size and
no task holds all vectors or all queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsync.sources.workspace import materialize

BLOCK_BITS = 13
RANGE = 128
QUERIES = 512
#: Components are held within this many units, so that scores of 64 components fit 64 bits.
LARGEST = 1 << 28
#: Up to this size, scores are exact in 64-bit floats and leave room for a place beside them.
SMALL_SCORE = 1 << (62 - BLOCK_BITS)
NEVER = np.iinfo(np.int64).min


def _blocks(size: int, scale: float):
    """Pack rows of ``row``, ``id``, ``vector`` into rows that hold up to ``size`` of them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, size):
                part = batch.slice(begin, size)
                vectors = part.column("vector")
                lengths = vectors.value_lengths().to_numpy()
                width = int(lengths.max(initial=0))
                dense = np.zeros((len(lengths), width))
                dense[np.arange(width) < lengths[:, None]] = vectors.flatten().cast(pa.float64()).to_numpy()
                units = np.clip(np.floor(dense * scale), -LARGEST, LARGEST).astype("<i4")
                columns = [part.column(name).to_numpy().astype("<i8").tobytes() for name in ("row", "id")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], pa.binary()) for x in (*columns, units.tobytes())], ["rows", "ids", "units"]
                )

    return pack


def _read_block(rows: bytes, ids: bytes, units: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.frombuffer(rows, "<i8")
    return rows, np.frombuffer(ids, "<i8"), np.frombuffer(units, "<i4").reshape(len(rows), -1)


def similar_order(vectors: np.ndarray) -> np.ndarray:
    """An order of the vectors in which those of one range are alike: they are halved by the
    component that varies most, again and again, down to ranges."""
    parts, done = [np.arange(len(vectors))], []
    while parts:
        own = parts.pop()
        if len(own) <= RANGE or not vectors.shape[1]:
            done.append(own)
            continue
        component = vectors[own, int(np.argmax(vectors[own].std(0)))]
        # the first half is a whole number of ranges, so no range has two halves in it
        half = -(-len(own) // (2 * RANGE)) * RANGE
        own = own[np.argsort(component, kind="stable")]
        parts += [own[half:], own[:half]]
    return np.concatenate(done) if done else np.zeros(0, np.int64)


def best_in_block(
    query_rows: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a block for each query: query number, vector number, score.

    Scores are kept together with the place of the vector in id order, lower places first
    among equals, in one integer; so the largest integers are the answer, ties included."""
    width = min(queries.shape[1], vectors.shape[1])  # missing components are 0
    queries, vectors = queries[:, :width].astype(np.int64), vectors[:, :width].astype(np.int64)
    by_id = np.argsort(ids, kind="stable")
    if width * int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) >= SMALL_SCORE:
        scores = queries @ vectors[by_id].T
        best = [np.lexsort((np.arange(len(by_id)), -own))[: k + 1] for own in scores]
        best = [own[rows[by_id[own]] != row][:k] for own, row in zip(best, query_rows)]
        query, place = np.repeat(np.arange(len(queries)), [len(own) for own in best]), np.concatenate([np.zeros(0, np.int64), *best])
        return query, by_id[place], scores[query, place]
    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    order = similar_order(vectors)
    places = np.empty(len(rows), np.int64)
    places[by_id] = (1 << BLOCK_BITS) - 1 - np.arange(len(rows))
    rows, vectors, places = rows[order], vectors[order], places[order]
    starts = np.arange(0, len(rows), RANGE)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = (np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T).astype(np.int64)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), NEVER)
    everyone = np.arange(len(queries))
    for turn in range(len(starts)):
        chosen = visits[:, turn]
        open_ = (bounds[everyone, chosen] + 1) << BLOCK_BITS > best.min(1)
        if not open_.any():
            break
        for part in np.unique(chosen[open_]):
            who = np.flatnonzero(open_ & (chosen == part))
            best[who] = _better(best[who], queries[who], query_rows[who], starts[part], rows, vectors, places)
    query, at = np.nonzero(best != NEVER)
    packed = best[query, at]
    place = (1 << BLOCK_BITS) - 1 - (packed & ((1 << BLOCK_BITS) - 1))
    return query, by_id[place], packed >> BLOCK_BITS


def _better(
    best: np.ndarray, queries: np.ndarray, query_rows: np.ndarray, start: int, rows: np.ndarray, vectors: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """The best scores so far together with those of the range that begins at ``start``."""
    span = slice(start, start + RANGE)
    scores = ((queries @ vectors[span].T).astype(np.int64) << BLOCK_BITS) + places[span]
    scores[query_rows[:, None] == rows[span]] = NEVER
    return np.partition(np.concatenate([best, scores], 1), -best.shape[1], axis=1)[:, -best.shape[1] :]


def top_k_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 64.0
) -> DataFrame:
    """For every row for which ``is_query`` is true, the ``k`` other rows with the highest
    inner product: ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the
    smaller id.

    A component x counts as ``floor(scale * x)``, held within 2**28.  Rows without an id,
    and vectors that are NULL or hold a NULL, infinite or NaN component, take no part.
    Shorter vectors count as filled up with zeros.  Rows that repeat an id are rows of
    their own: each is asked and found.
    """
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("id"),
        vector.alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asked"),
    )
    rows = materialize(rows, "search_vectors")
    kinds = "rows binary, ids binary, units binary"
    size = 1 << BLOCK_BITS
    parts = max(1, math.ceil(rows.count() / size))
    blocks = rows.repartitionByRange(parts, "id", "row").select("row", "id", "vector").mapInArrow(_blocks(size, scale), kinds)
    asked = rows.where("asked")
    query_parts = max(1, math.ceil(asked.count() / QUERIES))
    queries = asked.repartitionByRange(query_parts, "id", "row").select("row", "id", "vector").mapInArrow(_blocks(QUERIES, scale), kinds)
    queries = materialize(queries.select(*[F.col(c).alias(f"query_{c}") for c in ("rows", "ids", "units")]), "query_blocks")
    pairs = materialize(blocks, "vector_blocks").crossJoin(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                own, ids, units = _read_block(pair["rows"], pair["ids"], pair["units"])
                query_rows, query_ids, asked_units = _read_block(pair["query_rows"], pair["query_ids"], pair["query_units"])
                query, found, score = best_in_block(query_rows, asked_units, own, ids, units, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (query_rows[query], query_ids[query], own[found], ids[found], score)],
                    ["query_row", "query_id", "row", "id", "score"],
                )

    found = pairs.mapInArrow(search, "query_row long, query_id long, row long, id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "id", "row"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
