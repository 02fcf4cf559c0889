"""Help for codes the map leaves unresolved: a predicted domain and candidate targets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsync.functions.text import word_set
from termsync.operators.map_quality import with_resolved_flag
from termsync.operators.skew import salted_lookup_join
from termsync.sources.workspace import materialize

_CODE = ["source_vocabulary_id", "source_code", "source_code_description"]

#: Word sets that one task compares with one another.
CODES_IN_BLOCK = 16_384
CONCEPTS_IN_BLOCK = 65_536


# --- domain prediction ---------------------------------------------------------------


def labelled_map_rows(source_map: DataFrame, concept: DataFrame) -> DataFrame:
    """Distinct map codes whose target resolves, labelled with the target's domain."""
    domains = concept.select(F.col("concept_id").alias("target_concept_id"), F.col("domain_id").alias("label_domain"))
    mapped = source_map.where(F.col("target_concept_id") != F.lit(0)).select(*_CODE, "target_concept_id")
    return (
        salted_lookup_join(mapped, domains, ["target_concept_id"], "inner")
        .where(F.col("label_domain").isNotNull())
        .select(*_CODE, "label_domain")
        .distinct()
    )


def _tokens(df: DataFrame) -> DataFrame:
    """Words of the description plus one token for the vocabulary."""
    vocab = F.concat(F.lit("vocab="), F.coalesce(F.col("source_vocabulary_id"), F.lit("<null>")))
    return df.withColumn(
        "_tokens", F.array_union(F.coalesce(word_set(F.col("source_code_description")), F.array()), F.array(vocab))
    )


def train_domain_model(labelled: DataFrame, num_features: int = 1 << 18) -> PipelineModel:
    """Multinomial naive Bayes over hashed description words and the vocabulary.

    Training is one distributed aggregation of word counts per domain, and the
    hashed feature space keeps the model size fixed however many words occur.
    """
    stages = Pipeline(
        stages=[
            StringIndexer(inputCol="label_domain", outputCol="_label"),
            HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=num_features),
            NaiveBayes(modelType="multinomial", featuresCol="_features", labelCol="_label",
                       predictionCol="_prediction", probabilityCol="_probability", rawPredictionCol="_raw"),
        ]
    )
    return stages.fit(_tokens(labelled))


def predict_domains(model: PipelineModel, codes: DataFrame) -> DataFrame:
    """``codes`` with ``predicted_domain_id`` and ``score`` (the posterior of that
    domain)."""
    labels = model.stages[0].labels
    scored = model.transform(_tokens(codes))
    named = IndexToString(inputCol="_prediction", outputCol="predicted_domain_id", labels=labels).transform(scored)
    return named.select(
        *codes.columns,
        "predicted_domain_id",
        F.array_max(vector_to_array(F.col("_probability"))).alias("score"),
    )


def predict_source_domain(source_map: DataFrame, concept: DataFrame) -> DataFrame:
    """Predicted domain of each distinct code of the map rows whose target does not resolve.
    Rows whose target has no domain neither teach nor need a prediction."""
    labelled = labelled_map_rows(source_map, concept)
    model = train_domain_model(labelled)
    flagged = with_resolved_flag(source_map.select(*_CODE, "target_concept_id"), concept)
    others = flagged.where(~F.col("resolved")).select(*_CODE).distinct()
    return predict_domains(model, others)


# --- candidate targets by word overlap ------------------------------------------------


def unresolved_codes(source_map: DataFrame, concept: DataFrame) -> DataFrame:
    """Distinct (vocabulary, code, description) with a description and no resolved
    target in any of their map rows."""
    flagged = with_resolved_flag(source_map.select(*_CODE, "target_concept_id"), concept)
    return (
        flagged.where(F.col("source_code_description").isNotNull())
        .groupBy(*_CODE)
        .agg(F.max("resolved").alias("_any"))
        .where(~F.col("_any"))
        .select(*_CODE)
    )


def _nearest_in_block(top: int):
    """Compare all word sets of one block of codes with all of one block of concepts."""

    def nearest(codes: pa.Table, concepts: pa.Table) -> pa.Table:
        if not codes.num_rows or not concepts.num_rows:
            return pa.table({"set_id": pa.array([], "int64"), "concept_id": pa.array([], "int64"), "similarity": pa.array([], "float64")})
        # in the order of their ids, so that the first of equal concepts is the one to take
        concepts = concepts.sort_by("concept_id").combine_chunks()
        held = concepts["words"].combine_chunks()
        asked = codes["words"].combine_chunks()
        held, asked = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (held, asked))
        known = pc.unique(held.flatten())
        sizes = pc.list_value_length(held).to_numpy()
        word = pc.index_in(held.flatten(), known).to_numpy()
        holders = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(word, kind="stable")]
        by_word = np.split(holders, np.cumsum(np.bincount(word))[:-1])
        words = pc.fill_null(pc.index_in(asked.flatten(), known), -1).to_numpy()
        ends = np.cumsum(pc.list_value_length(asked).to_numpy())
        found = []
        for at, (end, set_id) in enumerate(zip(ends, codes["set_id"].to_pylist())):
            own = words[ends[at - 1] if at else 0 : end]
            lists = [by_word[w] for w in own if w >= 0]
            if not lists:
                continue
            shared = np.bincount(np.concatenate(lists), minlength=len(sizes))
            similarity = shared / (len(own) + sizes - shared)
            for _ in range(min(top, len(sizes))):
                best = similarity.argmax()
                if similarity[best] <= 0:
                    break
                found.append((set_id, best, similarity[best]))
                similarity[best] = 0
        set_ids, places, similarities = zip(*found) if found else ((), (), ())
        return pa.table(
            {
                "set_id": pa.array(set_ids, "int64"),
                "concept_id": concepts["concept_id"].take(pa.array(places, "int64")),
                "similarity": pa.array(similarities, "float64"),
            }
        )

    return nearest


def _in_blocks(sets: DataFrame, own: str, other: str, blocks: int, others: int) -> DataFrame:
    """``sets`` dealt to ``blocks`` blocks, and repeated for each block of the other side."""
    own_block = F.pmod(F.xxhash64("words"), F.lit(blocks)).cast("int")
    return sets.withColumn(own, own_block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))


def suggest_target_concepts(source_map: DataFrame, concept: DataFrame, top: int = 3) -> DataFrame:
    """For each unresolved code, the ``top`` valid standard concepts whose names share
    the most words with its description (Jaccard similarity of word sets; ties go to
    the smaller concept id).  Exact.

    Where words are common, the pairs of codes and concepts that share one grow with the
    square of the data, so they are never written out.  Codes and concepts are dealt into
    blocks of bounded size.  Each task compares one block of codes with one of concepts,
    counts shared words along the lists of concepts that hold each word, and passes on
    only the ``top`` best of every code.  Equal word sets are compared once.
    """
    codes = unresolved_codes(source_map, concept).withColumn("words", F.array_sort(word_set(F.col("source_code_description"))))
    codes = materialize(codes.where(F.size("words") > 0), "unresolved_codes")
    sets = materialize(codes.select("words").distinct().select(F.monotonically_increasing_id().alias("set_id"), "words"), "code_words")
    valid = concept.where((F.col("standard_concept") == F.lit("S")) & F.col("invalid_reason").isNull() & F.col("concept_id").isNotNull())
    named = valid.select("concept_id", F.array_sort(word_set(F.col("concept_name"))).alias("words")).where(F.size("words") > 0)
    # of concepts with equal words, only the first can be among the best
    first = F.row_number().over(Window.partitionBy("words").orderBy("concept_id"))
    candidates = materialize(named.withColumn("_n", first).where(F.col("_n") <= top).drop("_n"), "concept_words")

    code_blocks = sets.count() // CODES_IN_BLOCK + 1
    concept_blocks = candidates.count() // CONCEPTS_IN_BLOCK + 1
    pair = ["code_block", "concept_block"]
    best = (
        _in_blocks(sets, *pair, code_blocks, concept_blocks)
        .groupBy(*pair)
        .cogroup(_in_blocks(candidates, *reversed(pair), concept_blocks, code_blocks).groupBy(*pair))
        .applyInArrow(_nearest_in_block(top), "set_id long, concept_id long, similarity double")
    )
    best_first = Window.partitionBy("set_id").orderBy(F.col("similarity").desc(), "concept_id")
    ranked = best.withColumn("rank", F.row_number().over(best_first).cast("int")).where(F.col("rank") <= top)
    ranked = materialize(ranked, "suggested_concepts")
    return codes.join(sets, "words").join(ranked, "set_id").select(*_CODE, "rank", "concept_id", "similarity")
