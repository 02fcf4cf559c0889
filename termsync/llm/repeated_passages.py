"""Remove passages that an earlier document, or an earlier place of the same one, has too.

Every run of 20 consecutive words is a *window*.  To compare all windows of a corpus without
comparing all documents, equal windows are brought together by their content:

1. The *anchor* of a window is the least of the hashes of its runs of 8 words, so equal
   windows have equal anchors.  Neighbouring windows mostly share theirs; such a stretch of
   a text is a *piece*.  Anchors are counted, and pieces whose anchor occurs only once are
   done: their windows are unique.
2. Of pieces with the same words only the earliest goes on.  All others are repeated from end to
   end, however many there are.
3. The pieces left go to shards by their anchor.  A shard builds an FM-index of its
   pieces, searches every window backwards, and finds the earliest place among
   the occurrences.
4. A line that many documents have, each time between other words, leaves many different pieces
   with one anchor, which would overfill a shard.  Their windows are compared by hash instead:
   the earliest place of each is an aggregate that Spark combines before the shuffle.
5. Words covered by a window that also starts earlier are cut from the texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.llm.fm_index import FmIndex
from termsync.llm.words import AS_IS, NOT_BLANK, WORD_STEP, RunHashes, Words, find_words, slices, text_function
from termsync.sources.workspace import materialize

WINDOW = 20
ANCHOR = 8
#: Different pieces with one anchor that a shard takes, and pieces per shard.
FREQUENT = 2_000
SHARD = 16_000


def _pieces(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, number of windows and anchor of each piece, and whether the piece
    has its anchor more than once: then it may repeat itself."""
    counts = np.maximum(words.counts() - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(text):
        return text, text, text, text, text
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + words.first[text]
    grams = np.arange(len(words.hash) - ANCHOR + 1)
    hashes = RunHashes(words.hash, WORD_STEP).of(grams, grams + ANCHOR)
    least, covered = hashes, 1  # the least of `covered` neighbours, doubled until a window is covered
    wanted = WINDOW - ANCHOR + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    anchors = least[start]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1])
    begin = np.flatnonzero(new)
    windows, anchor = np.diff(begin, append=len(text)), anchors[begin]
    earliest = latest = start[begin]
    for offset in range(wanted):
        back = start[begin] + wanted - 1 - offset
        earliest = np.where(hashes[back] == anchor, back, earliest)
        forth = start[begin] + windows - 1 + offset
        latest = np.where(hashes[forth] == anchor, forth, latest)
    return text[begin], start[begin], windows, anchor.view(np.int64), earliest != latest


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"), NOT_BLANK, AS_IS)
        text, start, windows, anchor, again = _pieces(words)
        take = pa.array(text)
        content = RunHashes(words.hash, WORD_STEP).of(start, start + windows + WINDOW - 1) if len(text) else anchor.astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(take),
                batch.column("mark").take(take),
                pa.array((start - words.first[text]).astype(np.int32)),
                pa.array(windows.astype(np.int32)),
                pa.array(anchor),
                pa.array(content.view(np.int64)),
                pa.array(1 + again.astype(np.int32), pa.int32()),
            ],
            ["id", "mark", "start", "windows", "anchor", "content", "times"],
        )


PIECES = "id long, mark long, start int, windows int, anchor long, content long, times int"


def _cut_pieces(batches: Iterator[pa.RecordBatch], frequent: bool) -> Iterator[pa.RecordBatch]:
    """The pieces listed for each text: with their words, or frequent ones as hashed windows."""
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"), NOT_BLANK, AS_IS)
        listed = batch.column("pieces")
        text = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy())
        fields = listed.flatten()
        start, windows, anchor = (fields.field(name).to_numpy() for name in ("start", "windows", "anchor"))
        first = words.first[text] + start
        if frequent:
            text, offset = np.repeat(text, windows), np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            first = np.repeat(first, windows) + offset
            start = first - words.first[text]
            anchor = RunHashes(words.hash, WORD_STEP).of(first, first + WINDOW).view(np.int64)
            cut = pa.nulls(len(text), pa.string())
        else:
            data = words.data.tobytes()
            begin, end = words.start[first].tolist(), words.end[first + windows + WINDOW - 2].tolist()
            cut = pa.array([data[a:b] for a, b in zip(begin, end)], pa.binary()).cast(pa.string())
        take = pa.array(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(take), batch.column("mark").take(take), pa.array(start.astype(np.int32)), pa.array(anchor), cut],
            ["id", "mark", "start", "anchor", "words"],
        )


def _repeats_in_shard(shard: pa.Table) -> pa.Table:
    """Word ranges of the shard's pieces that are covered by a window which starts earlier."""
    shard = shard.sort_by([("id", "ascending"), ("mark", "ascending"), ("start", "ascending")])
    words = find_words(shard["words"], NOT_BLANK, AS_IS)
    content = RunHashes(words.hash, WORD_STEP).of(words.first[:-1], words.first[1:])
    _, first_piece, same = np.unique(content, return_index=True, return_inverse=True)
    is_first = np.zeros(len(content), bool)
    is_first[first_piece] = True
    # repeated rows of one document are the same place, not an earlier one
    place = np.column_stack([shard[name].to_numpy() for name in ("id", "mark", "start")])
    own_place = (place == place[first_piece[same]]).all(1)

    _, numbers = np.unique(words.hash, return_inverse=True)
    owner = words.text_of()
    kept = is_first[owner]
    text = np.insert(numbers[kept] + 1, np.cumsum(words.counts()[is_first]), 0)
    index = FmIndex(text, int(numbers.max()) + 2)
    ends = np.flatnonzero(text == 0)
    sizes = np.diff(ends, prepend=-1) - 1
    windows = sizes - WINDOW + 1
    start = np.arange(windows.sum()) + np.repeat(ends - sizes - (np.cumsum(windows) - windows), windows)
    repeated = np.zeros(len(start), bool)
    lows, highs = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    for begin in range(0, len(start), 50_000):
        part = slice(begin, begin + 50_000)
        patterns = text[start[part, None] + np.arange(WINDOW)]
        lows[part], highs[part] = index.search(patterns, np.full(len(patterns), WINDOW), least=2)
    several = np.flatnonzero(highs - lows > 1)
    if len(several):
        low, at, back = np.unique(lows[several], return_index=True, return_inverse=True)
        sizes_found = highs[several][at] - low
        offsets = np.cumsum(sizes_found) - sizes_found
        places = index.locate(np.arange(sizes_found.sum()) + np.repeat(low - offsets, sizes_found))
        repeated[several] = start[several] > np.minimum.reduceat(places, offsets)[back]

    # back from distinct pieces to all of them, window by window
    number = np.cumsum(is_first) - 1
    source = number[first_piece[same]]
    offsets = np.cumsum(windows) - windows
    piece = np.repeat(np.arange(len(same)), windows[source])
    window = np.arange(len(piece)) - np.repeat(np.cumsum(windows[source]) - windows[source], windows[source])
    gone = repeated[offsets[source[piece]] + window] | ~own_place[piece]
    piece, window = piece[gone], window[gone]
    new = np.ones(len(piece), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (window[1:] != window[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(piece)) - 1
    rows = pa.array(piece[begin]) if len(begin) else pa.array([], pa.int64())
    starts = shard["start"].to_numpy()
    return pa.table(
        {
            "id": shard["id"].take(rows),
            "mark": shard["mark"].take(rows),
            "start": pa.array((starts[piece[begin]] + window[begin]).astype(np.int32)),
            "end": pa.array((starts[piece[begin]] + window[end] + WINDOW if len(begin) else np.zeros(0)).astype(np.int32)),
        }
    )


SPANS = "id long, mark long, start int, end int"


def _remove(batch: pa.RecordBatch) -> list[pa.Array]:
    """Number of words, how many are cut, and the words that stay."""
    totals, removed, texts = [], [], []
    for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
        words = (text or "").encode().split()  # bytes are split at ASCII white space only
        keep = np.ones(len(words), bool)
        for span in spans or ():
            keep[span["start"] : span["end"]] = False
        totals.append(len(words))
        removed.append(len(words) - int(np.count_nonzero(keep)))
        texts.append(b" ".join(itertools.compress(words, keep.tolist())))
    return [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word that a repeated window of 20 words covers, but for its first place.

    Words are split at ASCII white space.  A window's first place is the one with the
    smallest id, then the earliest in its text.  Windows are judged on the texts as they
    are, not on what is left of them.  Returns for each row of ``docs``: ``doc`` (a struct of
    all its columns), ``n_words``, ``n_removed`` and ``kept`` (the words that stay, joined by
    one space).  NULL and empty texts have no words.  Rows without an id come before all
    others.  Rows that repeat both id and text are one document and get the same result;
    rows that repeat only the id are ordered by a hash of their text.
    """
    packed = docs.select(F.struct("*").alias("doc"))
    text = F.col(f"doc.`{text_col}`")
    key = [F.coalesce(F.col(f"doc.`{id_col}`").cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("mark")]
    texts = packed.select(*key, text.alias("text")).where(F.length("text") >= 2 * WINDOW - 1)
    pieces = texts.mapInArrow(_list_anchors, PIECES)

    def repeated_anchors(pieces: DataFrame) -> DataFrame:
        return pieces.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1")

    repeated = pieces.join(materialize(repeated_anchors(pieces).select("anchor"), "repeated_anchors"), "anchor")
    repeated = materialize(repeated, "repeated_pieces").withColumn("place", F.struct("id", "mark", "start"))
    firsts = materialize(repeated.groupBy("content").agg(F.min("place").alias("first")), "first_pieces")
    repeated = materialize(repeated.join(firsts, "content").withColumn("copied", F.col("place") != F.col("first")).drop("place", "first"), "placed_pieces")
    copies = repeated.where("copied").select("id", "mark", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))
    different = repeated.where("not copied")
    counts = materialize(repeated_anchors(different).select("anchor", "n", (F.col("n") > FREQUENT).alias("frequent")), "compared_anchors")
    listed = materialize(
        different.join(counts, "anchor")
        .groupBy("id", "mark", "frequent")
        .agg(F.collect_set(F.struct("start", "windows", "anchor")).alias("pieces")),
        "compared_pieces",
    )

    def cut(frequent: bool) -> DataFrame:
        wanted = listed.where(F.col("frequent") == frequent).drop("frequent")
        return texts.join(wanted, ["id", "mark"]).mapInArrow(
            lambda batches: _cut_pieces(batches, frequent), "id long, mark long, start int, anchor long, words string"
        )

    shards = 1 + (counts.where("not frequent").agg(F.sum("n")).first()[0] or 0) // SHARD
    in_shards = (
        cut(False)
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
        .applyInArrow(lambda shard: _repeats_in_shard(shard), SPANS)
    )
    windows = materialize(cut(True).select("anchor", F.struct("id", "mark", "start").alias("place")), "frequent_windows")
    firsts = materialize(windows.groupBy("anchor").agg(F.min("place").alias("first")), "first_windows")
    later = windows.join(firsts, "anchor").where("place > first").select("place.*", (F.col("place.start") + WINDOW).alias("end"))
    spans = in_shards.union(later).union(copies).groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    remove = text_function(_remove, "n_words long, n_removed long, kept string")
    cut_texts = packed.select("doc", *key).join(materialize(spans, "repeated_spans"), ["id", "mark"], "left")
    cut_texts = cut_texts.select("doc", remove(F.struct(F.col(f"doc.`{text_col}`").alias("text"), "spans")).alias("cut"))
    return cut_texts.select("doc", "cut.*")
