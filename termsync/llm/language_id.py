"""Identify the language of texts from averaged embeddings of their subwords.

A text is the average of the embeddings of its byte pairs and triples, each hashed to one of
8,192 rows, with a linear softmax on top.  Both are trained on the Spark driver by
stochastic gradient descent in numpy, on a bounded sample with about the same number of
texts per language.  Part of the sample is kept back to calibrate: a temperature makes the
probabilities honest, and a text is rejected if its best language is less likely than the
limit, which is set so that texts of known languages pass.

Embeddings and softmax are both linear, so for prediction they are multiplied into one
table with a column per language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsync.llm.words import LOWER, NOT_BLANK, buffers, text_function

BUCKETS = 1 << 13
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    table: np.ndarray
    constant: np.ndarray
    least: float


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all byte pairs and triples, the text each belongs to, and how many texts."""
    data, bounds = buffers(texts)
    folded = np.where(NOT_BLANK[data], LOWER[data], np.uint8(0x20)).astype(np.uint32)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs = folded[:-1] * np.uint32(256) + folded[1:]
    triples = pairs[:-1] * np.uint32(256) + folded[2:] + np.uint32(1 << 24)
    keys = np.concatenate([pairs[text[:-1] == text[1:]], triples[text[:-2] == text[2:]]])
    owner = np.concatenate([text[:-1][text[:-1] == text[1:]], text[:-2][text[:-2] == text[2:]]])
    return (keys * np.uint32(2654435761)) >> np.uint32(32 - 13), owner, len(bounds) - 1


class Shares:
    """Share of each bucket in each text.  Only buckets that occur are kept."""

    def __init__(self, texts: pa.ChunkedArray):
        parts = [_buckets(texts[i : i + 1]) for i in range(len(texts))]
        counted = [np.unique(buckets, return_counts=True) for buckets, _, _ in parts]
        self.rows = [(buckets, (n / max(n.sum(), 1)).astype(np.float32)) for buckets, n in counted]

    def dense(self, rows: np.ndarray) -> np.ndarray:
        """The shares of some texts, with a column per bucket."""
        out = np.zeros((len(rows), BUCKETS), np.float32)
        for i, row in enumerate(rows):
            buckets, shares = self.rows[row]
            out[i, buckets] = shares
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(texts: pa.Array, languages: list[str], width: int = 16, epochs: int = 30, rate: float = 20.0) -> Model:
    """Train and calibrate on texts of known languages."""
    names = sorted(set(languages))
    target = np.eye(len(names), dtype=np.float32)[np.searchsorted(names, languages)]
    features = Shares(texts)
    random = np.random.default_rng(0)
    order = random.permutation(len(texts))
    kept_back, learned = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = random.normal(0, 1 / width, (BUCKETS, width)).astype(np.float32)
    weights = random.normal(0, 1 / width, (width, len(names))).astype(np.float32)
    constant = np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        random.shuffle(learned)
        for begin in range(0, len(learned), 32):
            batch = learned[begin : begin + 32]
            shares = features.dense(batch)
            hidden = shares @ embeddings
            error = (_softmax(hidden @ weights + constant) - target[batch]) / len(batch)
            change = shares.T @ (error @ weights.T)
            weights -= step * 0.1 * hidden.T @ error
            constant -= step * 0.01 * error.sum(0)
            embeddings -= step * change
    table = embeddings @ weights
    checked = kept_back if len(kept_back) else order
    scores = np.concatenate([features.dense(checked[i : i + 1000]) @ table for i in range(0, len(checked), 1000)]) + constant
    right = target[checked].astype(bool)
    temperatures = np.geomspace(0.05, 20, 60)
    losses = [-np.log(_softmax(scores / t)[right] + 1e-12).mean() for t in temperatures]
    best = temperatures[int(np.argmin(losses))]
    # half of what the least certain right answer had, and never more than a bare majority
    sure = _softmax(scores / best)[right]
    least = min(0.5, 0.5 * float(np.quantile(sure, 0.001)) + 0.5 / len(names))
    return Model(names, (table / best).astype(np.float32), (constant / best).astype(np.float32), least)


def sample_texts(docs: DataFrame, learn: Column, text_col: str, language_col: str, texts_per_language: int) -> pa.Table:
    """Up to ``texts_per_language`` whole texts of each language, chosen by a hash of their row.

    About twice as many are drawn first, so that few texts are sorted for the exact number."""
    known = docs.where(learn & F.col(text_col).isNotNull() & F.col(language_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(language_col).alias("language"), F.xxhash64(*docs.columns).alias("draw")
    )
    counts = known.groupBy("language").count().collect()
    share = F.coalesce(
        *[F.when(F.col("language") == row["language"], F.lit(min(1.0, 2 * texts_per_language / row["count"]))) for row in counts],
        F.lit(0.0),
    )
    drawn = known.where(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20))
    number = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    return drawn.withColumn("number", number).where(F.col("number") <= texts_per_language).select("text", "language").toArrow()


def identify_languages(
    docs: DataFrame,
    learn: Column,
    text_col: str = "text",
    language_col: str = "lang",
    texts_per_language: int = 400,
) -> DataFrame:
    """Predict the language of every text.

    Learns from the rows for which ``learn`` is true and neither text nor language is NULL.
    Returns for each row of ``docs``: ``doc`` (a struct of all its columns), ``language``
    (one that was learned, or ``und`` if the text is NULL or has no letter), ``score`` (its
    probability, 0 for ``und``) and ``rejected`` (true for ``und`` and where the score is
    below the calibrated limit).  If no row has a language, every text is ``und``.
    """
    packed = docs.select(F.struct("*").alias("doc"))
    text = F.col(f"doc.`{text_col}`")
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    sample = sample_texts(docs, learn, text_col, language_col, texts_per_language).sort_by("text")
    if sample.num_rows == 0:
        return packed.select("doc", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    model = train(sample["text"], sample["language"].to_pylist())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        languages, table, constant, _ = shared.value
        buckets, owner, n = _buckets(batch.column("text"))
        size = np.maximum(np.bincount(owner, minlength=n), 1)
        sums = [np.bincount(owner, table[buckets, i], n) / size for i in range(len(languages))]
        chances = _softmax(np.column_stack(sums) + constant)
        return [pa.array([languages[i] for i in chances.argmax(1)], pa.string()), pa.array(chances.max(1).astype(float))]

    predicted = packed.select("doc", text_function(predict, "language string, score double")(F.struct(text.alias("text"))).alias("found"))
    predicted = predicted.select("doc", "found.*")
    return predicted.select(
        "doc",
        F.when(has_letter, F.col("language")).otherwise(UNKNOWN).alias("language"),
        F.when(has_letter, F.col("score")).otherwise(0.0).alias("score"),
        (~has_letter | (F.col("score") < model.least)).alias("rejected"),
    )
