"""Near-duplicate documents: b-bit MinHash finds candidates, full shingle sets decide.

1. Every text becomes its set of word shingles.  512 minima are taken; groups of 8 make 64
   band keys, and one mixed bit of each minimum is packed into a 64-byte signature.  Two
   sets with similarity 0.8 share no band with a probability below one in 100,000.
2. Documents with equal sets are represented by one of them.
3. Representatives that share a band key, directly or through others, form a *cluster*.
   Only documents of one cluster can be similar.
4. A cluster is compared in blocks of at most 256 documents, each pair of blocks in one
   task.  Equal signature bits, corrected for the half that agree by chance, estimate the
   similarity; pairs that may reach the threshold are confirmed on their full sets.  A pair
   of documents that a block already connects is not compared again, so a block reports at
   most one link per document and never all pairs of a group.
5. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.llm.words import LOWER, NOT_BLANK, WORD_STEP, RunHashes, Words, find_words, text_function
from termsync.operators.components import connected_components
from termsync.sources.workspace import materialize

BANDS, ROWS_PER_BAND = 64, 8
BLOCK = 256
#: Standard errors by which an estimate may miss the true similarity.
MARGIN = 6

_random = np.random.default_rng(20240927)
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS_PER_BAND, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, BANDS * ROWS_PER_BAND, np.uint32)
_BAND_FACTORS = _random.integers(0, 1 << 62, (BANDS, ROWS_PER_BAND, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, one text after another, and the bounds
    of each.  A text of fewer words than ``size``, but not none, is one shingle."""
    counts = words.counts()
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), shingles)
    start = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.first[text]
    values = RunHashes(words.hash, WORD_STEP).of(start, np.minimum(start + size, words.first[text + 1]))
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _minima(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per hash function, one column per non-empty set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    base = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(_FACTORS), len(starts)), np.uint32)
    if len(starts):
        for row, factor, offset in zip(out, _FACTORS, _OFFSETS):
            np.minimum.reduceat(base * factor + offset, starts, out=row)
    return out


def _signatures(minima: np.ndarray) -> np.ndarray:
    """One bit of every minimum, packed: 64 bytes per set.

    The minima are mixed first.  Their lowest bits would be those of the least shingles
    times an odd factor, so all functions would tell the same two shingles apart or none."""
    mixed = minima ^ (minima >> np.uint32(16))
    mixed *= np.uint32(0x85EBCA6B)
    mixed ^= mixed >> np.uint32(13)
    mixed *= np.uint32(0xC2B2AE35)
    return np.packbits(mixed >= np.uint32(1 << 31), axis=0).T


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _sketch(batch: pa.RecordBatch, size: int) -> list[pa.Array]:
    """Number of shingles, hash of the whole set and band keys of each text."""
    values, bounds = shingle_sets(find_words(batch.column("text"), NOT_BLANK, LOWER), size)
    minima = _minima(values, bounds)
    sizes = np.diff(bounds)
    filled = sizes > 0
    keys = (minima.reshape(BANDS, ROWS_PER_BAND, -1) * _BAND_FACTORS).sum(1, dtype=np.uint64)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)[:, None]
    whole = np.zeros((len(sizes), 2), np.uint64)
    if filled.any():
        starts = bounds[:-1][filled]
        whole[filled, 0] = np.add.reduceat(values, starts)
        whole[filled, 1] = np.add.reduceat(values * (values >> np.uint64(31)), starts)
    offsets = pa.array(np.concatenate([[0], np.cumsum(np.where(filled, BANDS, 0))]), pa.int32())
    return [pa.array(sizes, pa.int64()), _binary(whole), pa.ListArray.from_arrays(offsets, pa.array(keys.T.view(np.int64).ravel()))]


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have ``100 * intersection >= percent * union``."""
    both = np.concatenate([a, b])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def _compare(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Confirmed links that connect the documents of one unit of work, cluster by cluster."""
    table = table.sort_by([("cluster", "ascending"), ("row", "ascending")])
    rows, clusters = table["row"].to_numpy(), table["cluster"].to_numpy()
    values, bounds = shingle_sets(find_words(table["text"], NOT_BLANK, LOWER), size)
    signatures = np.ascontiguousarray(_signatures(_minima(values, bounds))).view(np.uint64)
    sizes = np.diff(bounds)
    functions = BANDS * ROWS_PER_BAND
    agree = (1 + percent / 100) / 2
    most_unlike = functions * (1 - agree) + MARGIN * (functions * agree * (1 - agree)) ** 0.5
    joined = list(range(len(rows)))

    def root(i: int) -> int:
        while joined[i] != i:
            joined[i] = joined[joined[i]]
            i = joined[i]
        return i

    links = []
    edges = np.flatnonzero(np.diff(clusters, prepend=clusters[:1] - 1, append=clusters[-1:] + 1))
    for begin, end in zip(edges, edges[1:]):
        unlike = np.stack(
            [np.bitwise_count(signatures[begin:end] ^ signatures[i]).sum(1, dtype=np.int32) for i in range(begin, end)]
        )
        near = sizes[begin:end, None] * 100 >= percent * sizes[None, begin:end]
        left, right = np.nonzero(np.triu((unlike <= most_unlike) & near & near.T, 1))
        order = np.argsort(unlike[left, right], kind="stable")
        for i, j in zip((left[order] + begin).tolist(), (right[order] + begin).tolist()):
            a, b = root(i), root(j)
            if a != b and _linked(values[bounds[i] : bounds[i + 1]], values[bounds[j] : bounds[j + 1]], percent):
                joined[a] = b
                links.append((i, j))
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": rows[pairs[:, 0]], "b": rows[pairs[:, 1]]})


def _clusters(sets: DataFrame) -> DataFrame:
    """``(row, cluster)`` of the representatives that share a band key with another one."""
    keys = sets.select("row", F.explode("bands").alias("band"))
    shared = materialize(
        keys.groupBy("band").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last"),
        "shared_bands",
    )
    links = keys.join(shared.drop("last"), "band").select("row", "first").distinct()
    return connected_components(links, "row", "first").select(F.col("node").alias("row"), F.col("component").alias("cluster"))


def _units(clusters: DataFrame) -> DataFrame:
    """Give each row the units of work it takes part in.  A small cluster shares a unit with
    other small ones; a large one is cut into blocks, with a unit for each pair of blocks."""
    sizes = materialize(clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")), "cluster_sizes")
    small = sizes.where(F.col("n") <= BLOCK).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("row"), blocks).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.concat_ws(":", F.col("cluster"), F.least(own, other), F.greatest(own, other)),
    )
    shared = F.array(F.pmod(F.xxhash64("cluster"), F.lit(small // BLOCK + 1)).cast("string"))
    return clusters.join(sizes, "cluster").select(
        "row", "cluster", F.explode(F.when(F.col("n") <= BLOCK, shared).otherwise(pairs)).alias("unit")
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or
    more, directly or through others.

    Words are split at ASCII white space, with A-Z lower-cased.  Returns for every row of
    ``docs``: ``doc`` (a struct of all its columns), ``n_shingles``, ``component_id`` (the
    smallest id in its group) and ``keeper`` (true for exactly one row of each group, one
    with that id).  Rows of NULL, empty or blank text have no shingles and are groups of
    their own, and so are rows without an id, whose ``component_id`` is NULL.  Rows that
    repeat an id are separate documents.
    """
    packed = docs.select(F.struct("*").alias("doc"))
    sketch = text_function(lambda batch: _sketch(batch, shingle_words), "n_shingles long, shingles binary, bands array<long>")
    sketches = packed.select("doc", sketch(F.struct(F.col(f"doc.`{text_col}`").alias("text"))).alias("sketch")).select("doc", "sketch.*")
    sketches = materialize(sketches.withColumn("row", F.monotonically_increasing_id()), "document_sketches")

    id_of = F.col(f"doc.`{id_col}`")
    grouped = sketches.where((F.col("n_shingles") > 0) & id_of.isNotNull())
    sets = materialize(
        grouped.groupBy("shingles")
        .agg(F.min(F.struct(id_of.alias("id"), "row")).alias("first"))
        .select("shingles", "first.id", "first.row"),
        "shingle_sets",
    )
    representatives = sketches.select("row", "bands").join(sets.select("row"), "row")
    clusters = materialize(_clusters(representatives), "candidate_clusters")
    texts = sketches.select("row", F.col(f"doc.`{text_col}`").alias("text"))
    links = (
        _units(clusters)
        .join(texts, "row")
        .groupBy("unit")
        .applyInArrow(lambda unit: _compare(unit, shingle_words, percent), "a long, b long")
    )
    components = connected_components(materialize(links, "confirmed_links"), "a", "b")
    members = sets.join(components, F.col("row") == F.col("node")).select("shingles", "component", F.struct("id", "row").alias("member"))
    members = materialize(members, "component_members")
    firsts = materialize(members.groupBy("component").agg(F.min("member").alias("first")), "component_firsts")
    merged = members.join(firsts, "component").select("shingles", "first")
    alone = sets.join(merged, "shingles", "left_anti").select("shingles", F.struct("id", "row").alias("first"))
    firsts_of_sets = materialize(merged.unionByName(alone), "firsts_of_sets")
    in_groups = F.when((F.col("n_shingles") > 0) & id_of.isNotNull(), F.col("shingles"))
    return (
        sketches.select("doc", "n_shingles", "row", in_groups.alias("shingles"))
        .join(firsts_of_sets, "shingles", "left")
        .select(
            "doc",
            "n_shingles",
            F.coalesce("first.id", id_of).alias("component_id"),
            F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("keeper"),
        )
    )
