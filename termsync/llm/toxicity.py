"""Score texts for toxicity with Kneser-Ney language models of characters and of words, one
of each kind per class.

**Characters.**  Texts are read as runs of 5 characters over a folded alphabet of 32 symbols
(letters, blanks, digits, punctuation, and what is beyond ASCII), which bounds a model to
2**25 entries whatever the corpus.  They judge the tone of a whole text: the log-likelihood
ratio of the two models is divided by its length and by the root of its length.

**Words.**  Their tables grow with the corpus and stay in Spark.  The context that a word
continues is the text it stands in, so it counts once a text.  They find the few rude words
in a long text, which its whole length would hide: the score takes the log-likelihood ratios
of its most telling word and of its three most telling ones.

Each model discounts the counts of its own class and backs off to continuation counts that
both classes share, gathered from the texts of all documents, labelled or not.  So a rare
expression isn't toxic only because one class never saw it.

All labelled texts that are neither held out nor set aside teach the models.  Only these move
between executors, to meet their labels.  A logistic regression on the labelled rows that
were set aside turns the measures into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsync.llm.words import ALPHANUMERIC, LOWER, WORD_STEP, buffers, find_words, slices
from termsync.sources.workspace import materialize

ORDER = 5
SYMBOL_BITS = 5
SYMBOLS = 1 << SYMBOL_BITS
DISCOUNT = 0.75

#: A telling word is at least so much likelier in toxic texts (natural logarithm).
TELLING = 1.0
MOST_TELLING = 3
#: Size of the filter of telling words, in groups of 64 bits (16 MB).
FILTER_GROUPS = 1 << 21
#: Parts that every word is split into where texts meet the telling words.
PARTS = 16

#: Symbols: 0 to 25 letters, 26 blank, 27 digit, 28 punctuation, 29 and 30 UTF-8 bytes, 31 others.
BLANK = 26
FOLD = np.full(256, 31, np.int32)
FOLD[0x41:0x5B] = FOLD[0x61:0x7B] = np.arange(26)
FOLD[[0x20, *range(0x09, 0x0E)]] = BLANK
FOLD[0x30:0x3A] = 27
FOLD[[ord(c) for c in "!\"',.:;?-"]] = 28
FOLD[0x80:0xC0] = 29
FOLD[0xC0:] = 30


def runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts, the number of the run of symbols that ends there, with
    its last symbol in the lowest bits; and the bounds of each text.  Blanks precede a text."""
    data, bounds = buffers(texts)
    symbols = FOLD[data]
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    out = symbols.copy()
    for back in range(1, ORDER):
        before = np.full(len(symbols), BLANK, np.int32)
        before[back:] = symbols[: max(0, len(symbols) - back)]
        before[place < back] = BLANK
        out |= before << (SYMBOL_BITS * back)
    return out, bounds


def words_once(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text as numbers below 2**62, and the text each stands in."""
    words = find_words(texts, ALPHANUMERIC, LOWER)
    text = words.text_of()
    _, first = np.unique(words.hash ^ (text.astype(np.uint64) * np.uint64(WORD_STEP)), return_index=True)
    first.sort()
    return words.hash[first] >> np.uint64(2), text[first]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of characters occurs in toxic texts (``toxic`` 1), in ordinary ones (0)
    and in texts read without their label (-1); and how many of these texts hold each word."""
    for batch in slices(batches, "text", 1 << 21):
        kinds = batch.column("toxic").to_numpy().astype(np.int64) + 1
        numbers, bounds = runs(batch.column("text"))
        words, text = words_once(batch.column("text"))
        found = [(False, numbers.astype(np.int64), np.repeat(kinds, np.diff(bounds))), (True, words.astype(np.int64), kinds[text])]
        for is_word, item, kind in found:
            both, counts = np.unique(item.view(np.uint64) << np.uint64(2) | kind.view(np.uint64), return_counts=True)
            kind = both & np.uint64(3)
            columns = [np.full(len(both), is_word), (both >> np.uint64(2)).astype(np.int64), *[np.where(kind == k, counts, 0) for k in (0, 1, 2)]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["is_word", "item", "all", "ordinary", "toxic"])


def _discounted(counts: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Probability of the last symbol of each run, backing off to that of the run without
    its first symbol.  A row holds the runs with the same beginning."""
    counts = counts.reshape(-1, SYMBOLS)
    total = counts.sum(1, keepdims=True)
    kinds = np.count_nonzero(counts, 1).astype(np.float32)[:, None]
    shared = np.resize(shared, counts.shape)
    seen = (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds * shared) / np.maximum(total, 1)
    return np.where(total > 0, seen, shared).astype(np.float32)


def log_ratios(run: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """For every possible run, the logarithm of how much likelier its last symbol is in a
    toxic text.  Every run of the corpus must be in ``run``, also those without a label."""
    shorter = SYMBOLS ** (ORDER - 1)
    continuations = [np.bincount(run % shorter, minlength=shorter).astype(np.float32)]
    while len(continuations[-1]) > SYMBOLS:
        continuations.append((continuations[-1].reshape(SYMBOLS, -1) > 0).sum(0).astype(np.float32))
    shared = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
    for counts in reversed(continuations):
        shared = _discounted(counts, shared).ravel()
    out = np.empty((SYMBOLS, len(shared)), np.float16)
    for first in range(SYMBOLS):  # a slice at a time bounds the memory
        own = run // len(shared) == first
        models = []
        for counts in (toxic, ordinary):
            dense = np.zeros(len(shared), np.float32)
            dense[run[own] % len(shared)] = counts[own]
            models.append(_discounted(dense, shared).ravel())
        out[first] = np.log(models[0]) - np.log(models[1])
    return out.ravel()


def _word_discounts(seen: list[int]) -> list[float]:
    """Discounts of words that one, two, and three or more texts of a class hold, from the numbers
    of words that exactly one, two, three and four hold."""
    one, two, three, four = (max(1, n) for n in seen)
    share = one / (one + 2 * two)
    found = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return [min(max(discount, 0.1), most) for most, discount in enumerate(found, 1)]


def telling_words(counts: DataFrame) -> DataFrame:
    """Words that are much likelier in toxic texts, with the logarithm of how much (``evidence``).

    ``counts`` holds for every ``item`` the number of texts with it: ``all``, ``toxic`` and
    ``ordinary`` ones.  Each class leaves what it discounts to the shared counts.  Both are
    taken relative to a word that neither class has seen, which is therefore no evidence.
    """
    classes = ("toxic", "ordinary")
    numbers = [F.count_if(F.col(name) == n).alias(f"{name}{n}") for name in classes for n in (1, 2, 3, 4)]
    kinds = [F.count_if(F.col(name) > 0).alias(name) for name in classes]
    totals = counts.agg(F.sum("all").alias("all"), *kinds, *numbers).first()
    shared = F.col("all") / F.lit(float(totals["all"] or 1))
    likelihood = {}
    for name in classes:
        first, second, more = _word_discounts([totals[f"{name}{n}"] for n in (1, 2, 3, 4)])
        left = first * totals[f"{name}1"] + second * totals[f"{name}2"] + more * (totals[name] - totals[f"{name}1"] - totals[f"{name}2"])
        count = F.col(name)
        discount = F.when(count == 0, 0.0).when(count == 1, first).when(count == 2, second).otherwise(more)
        likelihood[name] = (count - discount) / F.lit(left or 1.0) + shared
    evidence = F.log(likelihood["toxic"]) - F.log(likelihood["ordinary"])
    return counts.where("toxic > 0").select(F.col("item").alias("word"), evidence.alias("evidence")).where(F.col("evidence") >= TELLING)


def _word_filter(telling: DataFrame) -> np.ndarray:
    """A bit for every telling word; others may share it.  Its size is fixed."""
    group = F.shiftright("word", 6).bitwiseAND(F.lit(FILTER_GROUPS - 1)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("word").bitwiseAND(F.lit(63)).cast("int"))
    rows = telling.groupBy(group.alias("group")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(FILTER_GROUPS, np.int64)
    out[rows.column("group").to_numpy()] = rows.column("bits").to_numpy()
    return out.view(np.uint64)


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a slightly regularised logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 1e-2 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    calibration_rows: int = 125_000,
) -> DataFrame:
    """Score every text with the probability that it would be labelled toxic.

    ``labels`` holds ``id_col`` and ``label_col`` (0 or 1; rows with another value or NULL
    are ignored, and of repeated ones the larger counts).  Three quarters of
    them teach the two models.  Of the others, about ``calibration_rows`` calibrate the score,
    chosen by a hash of their ids, or all if there are fewer.  Labels of rows of ``docs`` for which
    ``held_out`` is true are not used; their texts are counted as those without a label.

    Returns for each row of ``docs``: ``doc`` (a struct of its columns but the text),
    ``held_out`` and ``score``.  A NULL or empty text gets the score of a text without
    evidence.  If the labels set aside are not of both classes, every score is the share of toxic
    ones among them and two more, one of each class: 0.5 without labels.
    """
    spark = docs.sparkSession
    others = [F.col(f"`{name}`") for name in docs.columns if name != text_col]
    rows = docs.select(
        F.struct(*others).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    marks = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label_col).cast("int").alias("toxic"))
    )
    set_aside = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    share = min(1.0, calibration_rows / max(1, marks.where(set_aside).count()))
    sample = F.broadcast(marks.where(set_aside & (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30)))))
    teaching = rows.where(~F.col("held_out") & ~set_aside & F.col("text").isNotNull()).select("id", "text")
    counted = "is_word boolean, item long, all long, ordinary long, toxic long"
    unlabelled = rows.where(F.col("text").isNotNull()).select("text", F.lit(-1).alias("toxic"))
    labelled = teaching.join(marks.hint("shuffle_hash"), "id").select("text", "toxic")
    counts = materialize(
        unlabelled.mapInArrow(_count, counted)
        .unionByName(labelled.mapInArrow(_count, counted))
        .groupBy("is_word", "item")
        .agg(*[F.sum(name).alias(name) for name in ("all", "ordinary", "toxic")]),
        "toxicity_counts",
    )
    of_runs = counts.where(~F.col("is_word")).select(F.col("item").cast("int"), F.col("toxic").cast("float"), F.col("ordinary").cast("float")).toArrow()
    ratios = spark.sparkContext.broadcast(log_ratios(*(column.to_numpy() for column in of_runs.columns)))
    telling = materialize(telling_words(counts.where("is_word")), "telling_words")
    maybe_telling = spark.sparkContext.broadcast(_word_filter(telling))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            numbers, bounds = runs(batch.column("text"))
            sums = np.zeros(len(numbers) + 1)
            np.cumsum(ratios.value[numbers], dtype=np.float64, out=sums[1:])
            total, length = sums[bounds[1:]] - sums[bounds[:-1]], np.maximum(np.diff(bounds), 1)
            words, text = words_once(batch.column("text"))
            group = (words >> np.uint64(6)) & np.uint64(FILTER_GROUPS - 1)
            maybe = (maybe_telling.value[group] >> (words & np.uint64(63)) & np.uint64(1)).astype(bool)
            first = np.searchsorted(text[maybe], np.arange(batch.num_rows + 1)).astype(np.int32)
            asked = pa.ListArray.from_arrays(pa.array(first), pa.array(words[maybe].astype(np.int64)))
            columns = [batch.column(name) for name in ("doc", "id", "held_out", "row")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(total / length), pa.array(total / np.sqrt(length)), asked],
                ["doc", "id", "held_out", "row", "per_character", "per_root", "words"],
            )

    rows = rows.withColumn("row", F.monotonically_increasing_id())
    fields = [rows.schema[name] for name in ("doc", "id", "held_out", "row")]
    fields += [T.StructField(name, T.DoubleType()) for name in ("per_character", "per_root")]
    fields += [T.StructField("words", T.ArrayType(T.LongType()))]
    read = materialize(rows.mapInArrow(measure, T.StructType(fields)), "toxicity_ratios")
    # a word may stand in a third of all texts, so each is looked up in several parts
    asked = read.select("row", F.explode("words").alias("word"), F.pmod("row", F.lit(PARTS)).cast("int").alias("part"))
    parts = telling.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    strongest = F.slice(F.sort_array(F.collect_list("evidence"), asc=False), 1, MOST_TELLING)
    found = asked.join(parts, ["word", "part"]).groupBy("row").agg(strongest.alias("strongest"))
    first = F.coalesce(F.get("strongest", F.lit(0)), F.lit(0.0))
    several = F.coalesce(F.aggregate("strongest", F.lit(0.0), lambda total, one: total + one), F.lit(0.0))
    measures = [F.lit(1.0), 10 * F.col("per_character"), F.col("per_root"), first, several]
    measured = materialize(
        read.drop("words").join(found, "row", "left").select("doc", "id", "held_out", F.array(*measures).alias("measures")), "toxicity_measures"
    )
    known = measured.where(~F.col("held_out") & set_aside).join(sample, "id").select("measures", "toxic").toArrow()
    toxic = known.column("toxic").to_numpy()
    if 0 < toxic.sum() < len(toxic):
        weights = _logistic(np.array(known.column("measures").to_pylist()), toxic)
    else:
        weights = np.array([np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)), 0, 0, 0, 0])
    evidence = sum((F.col("measures")[i] * weight for i, weight in enumerate(weights.tolist())), F.lit(0.0))
    return measured.select("doc", "held_out", (1 / (1 + F.exp(-evidence))).alias("score"))
