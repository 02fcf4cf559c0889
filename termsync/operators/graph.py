"""Graph jobs over concept edges and map links, as iterated joins.

Each iteration is a join and an aggregate over the whole edge set, so the work is
spread over the cluster.  Every new frontier is written to the shared folder:
lineage stays short and a lost executor costs one step, not the whole loop.  The
Spark driver only decides whether another iteration is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsync.operators.components import connected_components
from termsync.operators.skew import salted_lookup_join
from termsync.sources.workspace import materialize, new_work_dir


def transitive_closure(edges: DataFrame, max_levels: int | None = None, starts: DataFrame | None = None) -> DataFrame:
    """All pairs ``(src, dst)`` joined by a path of one or more edges, with the length
    ``levels`` of the shortest such path.

    ``edges`` has columns ``src`` and ``dst`` (non-null).  Breadth-first: level ``k``
    extends the pairs first found at level ``k - 1`` by one edge and keeps only pairs
    not seen before, so each pair appears once at its shortest length.  Cycles end the
    search because no new pair can be found.  Each level is written as partition
    ``level=k`` of one folder, so the pairs found so far are read as one table.

    ``starts`` (column ``src``) limits the search to paths that leave these nodes.

    Both sides of each step's join are written tables, so adaptive execution can split the
    paths through a hub concept over several tasks.
    """
    spark = edges.sparkSession
    step = materialize(
        edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct(),
        "closure_edges",
    )
    root = new_work_dir(spark, "closure_levels")
    first = step if starts is None else step.join(starts, "src", "left_semi")
    first.write.parquet(f"{root}/level=1")
    frontier = spark.read.parquet(f"{root}/level=1")
    size = frontier.count()
    level = 1
    while size > 0 and (max_levels is None or level < max_levels):
        level += 1
        known = spark.read.parquet(root).select("src", "dst")
        paths = frontier.select(F.col("src"), F.col("dst").alias("_via"))
        steps = step.select(F.col("src").alias("_via"), F.col("dst").alias("_to"))
        extended = paths.join(steps, "_via").select("src", F.col("_to").alias("dst")).distinct()
        path = f"{root}/level={level}"
        extended.join(known, ["src", "dst"], "left_anti").write.parquet(path)
        frontier = spark.read.parquet(path)
        size = frontier.count()
    return spark.read.parquet(root).select("src", "dst", F.col("level").cast("int").alias("levels"))


def is_a_ancestors(concept_relationship: DataFrame) -> DataFrame:
    """Every ancestor of every concept along valid ``Is a`` edges, with the fewest
    levels; a concept on a cycle is its own ancestor."""
    edges = concept_relationship.where(
        (F.col("relationship_id") == F.lit("Is a")) & F.col("invalid_reason").isNull()
    ).select(F.col("concept_id_1").alias("src"), F.col("concept_id_2").alias("dst"))
    return transitive_closure(edges).select(
        F.col("src").alias("descendant_id"), F.col("dst").alias("ancestor_id"), F.col("levels").alias("min_levels")
    )


def resolve_maps_to_chains(concept_relationship: DataFrame) -> DataFrame:
    """For each concept with ``Maps to`` edges, the terminal concepts its chains reach
    and the fewest hops to each.  Validity is ignored; self-loops and NULL ends are not
    edges.  Concepts whose chains only end in cycles give no row."""
    edges = concept_relationship.where(
        (F.col("relationship_id") == F.lit("Maps to"))
        & F.col("concept_id_1").isNotNull()
        & F.col("concept_id_2").isNotNull()
        & (F.col("concept_id_1") != F.col("concept_id_2"))
    ).select(F.col("concept_id_1").alias("src"), F.col("concept_id_2").alias("dst"))
    sources = edges.select(F.col("src").alias("dst")).distinct().withColumn("_maps_on", F.lit(True))
    closure = transitive_closure(edges)
    # many chains end in a few popular concepts, so the terminal test is a salted lookup
    terminal = salted_lookup_join(closure, sources, ["dst"], "left").where(F.col("_maps_on").isNull())
    return terminal.select(
        F.col("src").alias("concept_id"), F.col("dst").alias("final_concept_id"), F.col("levels").alias("hops")
    )


def mapping_components(source_map: DataFrame) -> DataFrame:
    """Connected components of the graph linking local codes to their targets.

    Nodes are codes ``(source_vocabulary_id, source_code)`` (a NULL vocabulary is a
    value) and target ids; each map row with a target other than NULL or 0 is a link.
    A component is named by its smallest target id: targets sort before codes.
    """
    links = source_map.where(
        F.col("source_code").isNotNull() & F.col("target_concept_id").isNotNull() & (F.col("target_concept_id") != F.lit(0))
    ).select("source_vocabulary_id", "source_code", "target_concept_id")
    no_target, no_code = F.lit((1 << 63) - 1), F.lit("")

    def node(target: Column, vocabulary: Column, code: Column) -> Column:
        return F.struct(
            target.alias("target"), vocabulary.isNotNull().alias("named"), F.coalesce(vocabulary, F.lit("")).alias("vocabulary"), code.alias("code")
        )

    ends = links.select(
        node(no_target, F.col("source_vocabulary_id"), F.col("source_code")).alias("a"),
        node(F.col("target_concept_id"), F.lit(None).cast("string"), no_code).alias("b"),
    )
    members = materialize(
        connected_components(ends, "a", "b")
        .where(F.col("node.target") == no_target)
        .select(
            F.when(F.col("node.named"), F.col("node.vocabulary")).alias("source_vocabulary_id"),
            F.col("node.code").alias("source_code"),
            F.col("component.target").alias("component_id"),
        ),
        "component_members",
    )
    # one component can hold a large share of all codes, so its size is joined back salted
    sizes = members.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_codes"))
    return salted_lookup_join(members, sizes, ["component_id"], "inner")
