"""The concept ancestor table, and drug use rolled up along it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.operators.drug_reports import standard_drug_targets
from termsync.operators.graph import transitive_closure
from termsync.operators.ndc import ndc_concepts, normalize_ndc
from termsync.operators.records import current_records
from termsync.operators.skew import salted_lookup_join
from termsync.sources.workspace import materialize, new_work_dir


def longest_paths(edges: DataFrame) -> DataFrame:
    """For each pair ``(src, dst)`` joined by a path, the length of the longest one.

    ``edges`` must be distinct and free of cycles.  Level ``k`` holds the pairs joined by a
    path of exactly ``k`` edges, so the last level that holds a pair is its longest path.
    """
    spark = edges.sparkSession
    root = new_work_dir(spark, "longest_paths")
    edges.select("src", "dst").write.parquet(f"{root}/level=1")
    step = frontier = spark.read.parquet(f"{root}/level=1")
    level = 1
    while not frontier.isEmpty():
        level += 1
        path = f"{root}/level={level}"
        onward = step.select(F.col("src").alias("via"), F.col("dst").alias("to"))
        longer = frontier.withColumnRenamed("dst", "via").join(onward, "via")
        longer.select("src", F.col("to").alias("dst")).distinct().write.parquet(path)
        frontier = spark.read.schema(step.schema).parquet(path)
    return spark.read.parquet(root).groupBy("src", "dst").agg(F.max("level").cast("int").alias("longest"))


def endless_pairs(paths: DataFrame) -> DataFrame:
    """Pairs of the closure ``paths`` that some path through a cycle joins, so that their
    paths can have any length.  Each cycle is represented by its smallest member."""
    back = paths.select(F.col("src").alias("dst"), F.col("dst").alias("src"))
    cycles = paths.select("src", "dst").join(back, ["src", "dst"]).groupBy("src").agg(F.min("dst").alias("cycle"))
    cycles = cycles.select("cycle").distinct()
    into = paths.select("src", F.col("dst").alias("cycle")).join(cycles, "cycle")
    out_of = paths.select(F.col("src").alias("cycle"), "dst").join(cycles, "cycle")
    return into.join(out_of, "cycle").select("src", "dst").distinct()


def standard_hierarchy(concept: DataFrame, concept_relationship: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid standard concepts (``src``), and the valid ``Is a`` links between them, from
    child ``src`` to parent ``dst``."""
    nodes = materialize(
        concept.where((F.col("standard_concept") == "S") & F.col("invalid_reason").isNull()).select(F.col("concept_id").alias("src")).distinct(),
        "ancestor_nodes",
    )
    links = (
        concept_relationship.where((F.col("relationship_id") == "Is a") & F.col("invalid_reason").isNull())
        .select(F.col("concept_id_1").alias("src"), F.col("concept_id_2").alias("dst"))
        .distinct()
        .join(nodes, "src", "left_semi")
    )
    # a parent can hold a large share of all links
    links = materialize(salted_lookup_join(links, nodes.withColumnRenamed("src", "dst"), ["dst"], "inner"), "ancestor_links")
    return nodes, links


def ingredient_descendants(concept: DataFrame, concept_relationship: DataFrame) -> DataFrame:
    """The part of the ancestor table whose ancestors are ingredients, without levels.

    The search goes down from the ingredients, so it never meets the rest of the hierarchy.
    """
    nodes, links = standard_hierarchy(concept, concept_relationship)
    ingredients = concept.where(F.col("concept_class_id") == "Ingredient").select(F.col("concept_id").alias("src"))
    ingredients = nodes.join(ingredients, "src", "left_semi")
    below = transitive_closure(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), starts=ingredients)
    pairs = below.select("src", "dst").union(ingredients.select("src", F.col("src").alias("dst"))).distinct()
    return pairs.select(F.col("src").alias("ancestor_concept_id"), F.col("dst").alias("descendant_concept_id"))


def concept_ancestor_table(concept: DataFrame, concept_relationship: DataFrame) -> DataFrame:
    """Every ancestor of every valid standard concept, with the least and greatest number of
    ``Is a`` links between them.

    Only valid links between valid standard concepts count.  Every such concept is its own
    ancestor at level 0.  The greatest number is NULL where a cycle allows paths of any length.
    """
    nodes, links = standard_hierarchy(concept, concept_relationship)
    paths = transitive_closure(links)
    endless = materialize(endless_pairs(paths), "ancestor_cycles")
    on_cycle = endless.where(F.col("src") == F.col("dst")).select("src")
    acyclic = links.join(on_cycle, "src", "left_anti").join(on_cycle.withColumnRenamed("src", "dst"), "dst", "left_anti")
    greatest = longest_paths(acyclic).join(endless, ["src", "dst"], "left_anti")
    itself = nodes.join(on_cycle.withColumn("endless", F.lit(True)), "src", "left").select(
        "src", F.col("src").alias("dst"), F.lit(0).alias("levels"), F.when(F.col("endless").isNull(), 0).alias("longest")
    )
    pairs = paths.where(F.col("src") != F.col("dst")).join(greatest, ["src", "dst"], "left").unionByName(itself)
    return pairs.select(
        F.col("dst").alias("ancestor_concept_id"),
        F.col("src").alias("descendant_concept_id"),
        F.col("levels").alias("min_levels_of_separation"),
        F.col("longest").alias("max_levels_of_separation"),
    )


def drug_exposure_rollup(records: DataFrame, concept: DataFrame, concept_relationship: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Per person, month and ancestor of a standard drug: current records and distinct drugs.

    Records are first counted per person, month and drug code.  What a code leads to is looked
    up once per code, so a record counts once under an ancestor however many ways lead there.
    """
    drugs = ndc_concepts(concept).join(standard_drug_targets(concept, concept_relationship), "drug_concept_id")
    drugs = drugs.where(F.col("standard_concept_id") != 0).select("ndc_key", F.col("standard_concept_id").alias("descendant_concept_id"))
    lookup = (
        drugs.distinct()
        .join(ancestors.select("ancestor_concept_id", "descendant_concept_id"), "descendant_concept_id")
        .groupBy("ndc_key", "ancestor_concept_id")
        .agg(F.collect_set("descendant_concept_id").alias("drugs"))
    )
    current = current_records(records.select("record_id", "loaded_at", "person_id", "start_date", "drug_source_value"))
    counted = (
        normalize_ndc(current)
        .where(F.col("ndc_key").isNotNull())
        .groupBy("person_id", F.date_format("start_date", "yyyy-MM").alias("month"), "ndc_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        salted_lookup_join(materialize(counted, "drug_code_months"), lookup, ["ndc_key"], "inner")
        .groupBy("person_id", "month", "ancestor_concept_id")
        .agg(
            F.sum("n").alias("n_records"),
            F.size(F.array_distinct(F.flatten(F.collect_set("drugs")))).cast("long").alias("n_drugs"),
        )
    )


def common_ancestors(source_map: DataFrame, ancestors: DataFrame) -> DataFrame:
    """For each local code with two or more targets, the nearest ancestors that all of them share.

    ``n_levels`` is the way to the farthest target; ancestors that tie on it give a row each, and
    a code whose targets share nothing gives one row without an ancestor.  Targets NULL and 0
    don't count.  Most codes share their set of targets with others, so the ancestors of each
    distinct set are looked up once.
    """
    code = ["source_vocabulary_id", "source_code"]
    known = source_map.where(F.col("target_concept_id") != 0)
    codes = known.groupBy(*code).agg(F.array_sort(F.collect_set("target_concept_id")).alias("targets"))
    codes = materialize(codes.where(F.size("targets") > 1), "codes_with_targets")
    sets = codes.select("targets").distinct()
    of_target = ancestors.select(F.col("descendant_concept_id").alias("target"), "ancestor_concept_id", "min_levels_of_separation")
    shared = (
        salted_lookup_join(sets.select("targets", F.explode("targets").alias("target")), of_target, ["target"], "inner")
        .groupBy("targets", "ancestor_concept_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("min_levels_of_separation").alias("n_levels"))
        .where(F.col("n") == F.size("targets"))
    )
    nearest = shared.groupBy("targets").agg(F.min("n_levels").alias("n_levels")).join(shared, ["targets", "n_levels"])
    return codes.join(materialize(nearest, "nearest_shared_ancestors"), "targets", "left").select(
        *code, F.col("ancestor_concept_id").alias("common_ancestor_id"), "n_levels", F.size("targets").cast("long").alias("n_targets")
    )
