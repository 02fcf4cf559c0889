"""The whole vocabulary sync: registry, concepts and relationships, published together.

Order of one run (each step reads the table versions the original SQL reads):

1. first free concept id, read from the concept table before any change;
2. prune, then register vocabularies;
3. find stale prefixed concepts and delete them;
4. build inserts (fresh dense ids) and updates against the remaining concepts,
   checkpoint them, fail on conflicting updates, and merge;
5. purge custom and orphan edges against the merged concepts, then append mapping
   edges in both directions.

All three tables are written into a new snapshot folder and the snapshot is marked
complete last.  Nothing is written before the conflict check passes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsync.config import ID_FLOOR, SyncConfig
from termsync.operators.concepts import MergeConflictError, sync_concept_table
from termsync.operators.relationships import mapping_edges, purge_relationships
from termsync.operators.skew import salted_lookup_join
from termsync.operators.vocabularies import prune_vocabularies, register_vocabularies
from termsync.schemas import CONCEPT_COLUMNS
from termsync.sources.snapshots import (
    begin_snapshot,
    commit_snapshot,
    snapshot_tables,
    write_snapshot_table,
)
from termsync.sources.tables import Tables
from termsync.sources.workspace import intermediate_folders, materialize, new_work_dir, remove_folders

SYNCED_TABLES = ["vocabulary", "concept", "concept_relationship"]


@dataclass
class SyncOutcome:
    """Where a sync run was published, and its row counts per table."""

    folder: str
    counts: dict[str, dict[str, int]] = field(default_factory=dict)


def publish_sync(
    spark: SparkSession,
    vocabulary: DataFrame,
    concept: DataFrame,
    concept_relationship: DataFrame,
    source_map: DataFrame,
    out_root: str,
    cfg: SyncConfig = SyncConfig(),
    with_counts: bool = False,
) -> SyncOutcome:
    """Run one sync and publish its three tables as one snapshot below ``out_root``.

    Intermediate tables written during the run are removed once the snapshot is
    complete or the run has failed; the snapshot does not read them.
    """
    with intermediate_folders() as made:
        try:
            return _publish(spark, vocabulary, concept, concept_relationship, source_map, out_root, cfg, with_counts)
        finally:
            remove_folders(spark, made)


def _publish(spark, vocabulary, concept, concept_relationship, source_map, out_root, cfg, with_counts) -> SyncOutcome:
    pruned = prune_vocabularies(vocabulary, source_map, cfg)
    new_vocabulary = register_vocabularies(pruned, source_map, cfg, spark)
    new_concept, parts = sync_concept_table(concept, source_map, cfg)

    folder = begin_snapshot(out_root)
    write_snapshot_table(folder, "vocabulary", new_vocabulary)
    write_snapshot_table(folder, "concept", new_concept)
    written = snapshot_tables(spark, folder)
    merged = written.concept
    # written one after the other, so that kept and new edges can be counted without a second purge
    write_snapshot_table(folder, "concept_relationship", purge_relationships(concept_relationship, merged, cfg))
    n_rel_kept = written.concept_relationship.count() if with_counts else 0
    write_snapshot_table(folder, "concept_relationship", mapping_edges(merged, source_map, cfg), append=True)
    commit_snapshot(spark, folder, SYNCED_TABLES)

    outcome = SyncOutcome(folder)
    if with_counts:
        updated_ids = parts["updates"].select(F.col("concept_id").alias("_uid")).distinct()
        overwritten = parts["remaining"].join(
            updated_ids, F.col("concept_id") == F.col("_uid"), "left_semi"
        )
        n_vocab_in, n_vocab_kept = vocabulary.count(), pruned.count()
        n_vocab_out = written.vocabulary.count()
        n_concept_in, n_concept_kept = concept.count(), parts["remaining"].count()
        n_rel_in, n_rel_out = concept_relationship.count(), written.concept_relationship.count()
        outcome.counts = {
            "vocabulary": _counts(n_vocab_in, n_vocab_kept, n_vocab_out - n_vocab_kept, 0, n_vocab_out),
            "concept": _counts(
                n_concept_in, n_concept_kept, parts["inserts"].count(), overwritten.count(), merged.count()
            ),
            "concept_relationship": _counts(n_rel_in, n_rel_kept, n_rel_out - n_rel_kept, 0, n_rel_out),
        }
    return outcome


def _counts(n_in: int, n_kept: int, n_inserted: int, n_updated: int, n_out: int) -> dict[str, int]:
    return {
        "input_rows": n_in,
        "deleted_rows": n_in - n_kept,
        "inserted_rows": n_inserted,
        "updated_rows": n_updated,
        "output_rows": n_out,
    }


def publish_sync_from(
    spark: SparkSession, tables: Tables, out_root: str, cfg: SyncConfig = SyncConfig(), with_counts: bool = False
) -> SyncOutcome:
    """Run one sync over the tables of a folder and publish it below ``out_root``."""
    return publish_sync(
        spark,
        tables.vocabulary,
        tables.concept,
        tables.concept_relationship,
        tables.source_to_concept_map,
        out_root,
        cfg,
        with_counts,
    )


def _run(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None, with_counts: bool = False) -> SyncOutcome:
    return publish_sync_from(
        spark, Tables(spark, tables_dir), new_work_dir(spark, "sync"), cfg or SyncConfig(), with_counts
    )


def sync_vocabulary(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Run a whole sync and return the published vocabulary table."""
    return snapshot_tables(spark, _run(spark, tables_dir, cfg).folder).vocabulary


def sync_concept(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Run a whole sync and return the published concept table."""
    return snapshot_tables(spark, _run(spark, tables_dir, cfg).folder).concept


def sync_concept_relationship(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Run a whole sync and return the published concept_relationship table."""
    return snapshot_tables(spark, _run(spark, tables_dir, cfg).folder).concept_relationship


def changed_copies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs, with ``n_before`` and ``n_after``.  NULLs
    are equal.  Copies are counted within each task first, so no row is moved twice."""
    columns = before.columns
    both = before.withColumns({"n_before": F.lit(1), "n_after": F.lit(0)}).unionByName(
        after.select(*columns).withColumns({"n_before": F.lit(0), "n_after": F.lit(1)})
    )
    counted = both.groupBy(*columns).agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
    return counted.where("n_before != n_after")


def relationship_sync_delta(
    spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the edges that one sync changes, so that copies elsewhere can follow without the
    whole table: bring each listed row to ``n_after`` copies."""
    out_dir = out_dir or new_work_dir(spark, "relationship_delta")
    before = Tables(spark, tables_dir).concept_relationship
    changed_copies(before, sync_concept_relationship(spark, tables_dir, cfg)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def sync_run_summary(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Per synced table: rows before, deleted, inserted, updated and after one run."""
    outcome = _run(spark, tables_dir, cfg, with_counts=True)
    fields = ("input_rows", "deleted_rows", "inserted_rows", "updated_rows", "output_rows")
    rows = [(name, *(outcome.counts[name][k] for k in fields)) for name in SYNCED_TABLES]
    return spark.createDataFrame(
        rows,
        "table_name string, input_rows bigint, deleted_rows bigint, inserted_rows bigint, "
        "updated_rows bigint, output_rows bigint",
    )


def compare_concepts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per concept id in either table: 'inserted', 'deleted', 'updated' or 'unchanged'
    (NULL equals NULL), with old and new name, domain and class."""
    others = [c for c in CONCEPT_COLUMNS if c != "concept_id"]
    b = before.select(F.col("concept_id").alias("_bid"), *[F.col(c).alias("b_" + c) for c in others])
    a = after.select(F.col("concept_id").alias("_aid"), *[F.col(c).alias("a_" + c) for c in others])
    j = b.join(a, F.col("_bid") == F.col("_aid"), "full_outer")
    same = None
    for c in others:
        eq = F.col("b_" + c).eqNullSafe(F.col("a_" + c))
        same = eq if same is None else same & eq
    change = (
        F.when(F.col("_bid").isNull(), F.lit("inserted"))
        .when(F.col("_aid").isNull(), F.lit("deleted"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return j.select(
        F.coalesce(F.col("_bid"), F.col("_aid")).alias("concept_id"),
        change.alias("change"),
        F.col("b_concept_name").alias("old_name"),
        F.col("a_concept_name").alias("new_name"),
        F.col("b_domain_id").alias("old_domain_id"),
        F.col("a_domain_id").alias("new_domain_id"),
        F.col("b_concept_class_id").alias("old_concept_class_id"),
        F.col("a_concept_class_id").alias("new_concept_class_id"),
    )


def concept_change_log(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """What one sync run does to each concept id."""
    tables = Tables(spark, tables_dir)
    after = snapshot_tables(spark, _run(spark, tables_dir, cfg).folder).concept
    return compare_concepts(tables.concept, after)


def churning_concepts(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Concepts a second run with an unchanged map would still change."""
    cfg = cfg or SyncConfig()
    tables = Tables(spark, tables_dir)
    first = snapshot_tables(spark, _run(spark, tables_dir, cfg).folder)
    second = publish_sync(
        spark,
        first.vocabulary,
        first.concept,
        first.concept_relationship,
        tables.source_to_concept_map,
        new_work_dir(spark, "sync"),
        cfg,
    )
    log = compare_concepts(first.concept, snapshot_tables(spark, second.folder).concept)
    return log.where(F.col("change") != "unchanged").select("concept_id", "change")


def sync_until_stable(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Repeat the sync, each run on the previous run's published tables, until a run changes
    nothing or its tables say the same as those of an earlier run.

    One row per run with its deletes, inserts and updates per table, ``stable`` (the run
    changed nothing) and ``repeats_run`` (the earlier run with the same content; 0 is the
    input).  Custom ids stand for their vocabulary, code and name in that comparison, and
    repeated rows count once.  With the default options a map with NULL keys, unprefixed
    vocabularies or repeated rows never settles: it only gives the same concepts new ids.
    """
    cfg = cfg or SyncConfig()
    tables = Tables(spark, tables_dir)
    source_map = tables.source_to_concept_map
    current = (tables.vocabulary, tables.concept, tables.concept_relationship)
    seen = {_content(*current): 0}
    rows, repeats, changed = [], None, True
    while changed and repeats is None:
        outcome = publish_sync(
            spark, *current, source_map, new_work_dir(spark, "sync"), cfg, with_counts=True
        )
        published = snapshot_tables(spark, outcome.folder)
        c = outcome.counts
        changed = _changed(current, published)
        current = (published.vocabulary, published.concept, published.concept_relationship)
        content = _content(*current)
        repeats = seen.get(content)
        seen[content] = run = len(rows) + 1
        rows.append(
            (
                run,
                c["vocabulary"]["deleted_rows"], c["vocabulary"]["inserted_rows"],
                c["concept"]["deleted_rows"], c["concept"]["inserted_rows"], c["concept"]["updated_rows"],
                c["concept_relationship"]["deleted_rows"], c["concept_relationship"]["inserted_rows"],
                not changed,
                repeats,
            )
        )
    return spark.createDataFrame(
        rows,
        "run int, vocabulary_deleted bigint, vocabulary_inserted bigint, concept_deleted bigint, "
        "concept_inserted bigint, concept_updated bigint, relationship_deleted bigint, "
        "relationship_inserted bigint, stable boolean, repeats_run int",
    )


def sync_until_stable_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat the sync with a literal prefix and NULL-safe keys until it settles, repeats itself
    or fails on a conflict, with each run's changes to the concept table."""
    tables = Tables(spark, tables_dir)
    current = (tables.vocabulary, tables.concept, tables.concept_relationship)
    return repeat_safe_sync(spark, current, tables.source_to_concept_map)


def repeat_safe_sync(spark: SparkSession, current: tuple[DataFrame, DataFrame, DataFrame], source_map: DataFrame) -> DataFrame:
    """One row per run on the tables ``current`` (registry, concepts, relationships).

    ``outcome`` is ``stable`` if the run left the distinct rows of all three tables as they
    were, ``cycle`` if they equal those after an older run (``same_as_run``; 0 is the input),
    ``conflict`` if one concept id had two different updates, else ``changed``.
    """
    cfg = SyncConfig(literal_prefix=True, null_safe=True)
    seen = {_distinct_rows(*current): 0}
    rows, outcome = [], "changed"
    while outcome == "changed":
        run = len(rows) + 1
        try:
            published = publish_sync(spark, *current, source_map, new_work_dir(spark, "sync"), cfg, with_counts=True)
        except MergeConflictError:
            outcome = "conflict"
            rows.append((run, outcome, None, None, None, None))
            break
        after = snapshot_tables(spark, published.folder)
        current = (after.vocabulary, after.concept, after.concept_relationship)
        state = _distinct_rows(*current)
        same = seen.setdefault(state, run)
        if same != run:
            outcome = "stable" if same == run - 1 else "cycle"
        counts = published.counts["concept"]
        rows.append(
            (run, outcome, None if same == run else same, counts["deleted_rows"], counts["inserted_rows"], counts["updated_rows"])
        )
    return spark.createDataFrame(
        rows,
        "run int, outcome string, same_as_run int, deleted_concepts bigint, inserted_concepts bigint, updated_concepts bigint",
    )


def concept_id_successors(before: DataFrame, after: DataFrame) -> DataFrame:
    """For each concept id of ``before`` that ``after`` lacks, the ids in ``after`` with the same
    vocabulary and code, or one row with NULLs if there are none."""
    gone = before.join(after.select("concept_id"), "concept_id", "left_anti").select(
        F.col("concept_id").alias("old_concept_id"), "vocabulary_id", "concept_code", F.col("concept_name").alias("old_name")
    )
    successors = after.select(
        "vocabulary_id", "concept_code", F.col("concept_id").alias("new_concept_id"), F.col("concept_name").alias("new_name")
    )
    return (
        gone.join(successors, ["vocabulary_id", "concept_code"], "left")
        .select("old_concept_id", "new_concept_id", "vocabulary_id", "concept_code", "old_name", "new_name")
        .distinct()
    )


def custom_concept_id_crosswalk(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write, for each concept id that a sync deletes, the ids that now stand for the same local
    code, so that stored records can be re-keyed."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "concept_id_crosswalk")
    with intermediate_folders() as made:
        try:
            after, _ = sync_concept_table(t.concept, t.source_to_concept_map, SyncConfig())
            crosswalk = concept_id_successors(t.concept, materialize(after, "synced_concepts"))
            crosswalk.write.mode("errorifexists").parquet(out_dir)
        finally:
            remove_folders(spark, made)
    return spark.read.parquet(out_dir)


def _content(vocabulary: DataFrame, concept: DataFrame, relationship: DataFrame) -> tuple:
    """Row counts and hash sums of the three tables, without repeated rows and with custom
    ids replaced by what they stand for."""
    custom = F.col("concept_id") >= F.lit(ID_FLOOR)
    names = concept.where(custom).select(
        "concept_id", F.xxhash64("vocabulary_id", "concept_code", "concept_name").alias("stands_for")
    ).distinct()
    concepts = concept.withColumn("concept_id", F.when(~custom, F.col("concept_id")))
    ends = ["concept_id_1", "concept_id_2"]
    rest = _row_hash([c for c in relationship.columns if c not in ends]).alias("rest")
    edges = relationship = relationship.select(*ends, rest)
    for end in ends:
        named = names.select(F.col("concept_id").alias(end), "stands_for")
        edges = salted_lookup_join(edges, named, [end], "left", counted=relationship)
        edges = edges.withColumn(end, F.coalesce("stands_for", end)).drop("stands_for")
    return _distinct_rows(vocabulary, concepts, edges)


def _row_hash(columns: list[str]) -> Column:
    """Hash of a row.  Hashing skips NULLs, so each column's NULL flag is hashed too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _hash_sum(hashes: DataFrame) -> tuple:
    """Number and sum of the hashes in the only column."""
    h = F.col(hashes.columns[0]).cast("decimal(38,0)")
    return tuple(hashes.agg(F.count(h), F.sum(h)).first())


def _distinct_rows(*tables: DataFrame) -> tuple:
    """Row count and hash sum of each table without its repeated rows, which are told by their
    hashes, so that no whole rows are moved."""
    return tuple(_hash_sum(table.select(_row_hash(table.columns)).distinct()) for table in tables)


def _changed(before: tuple[DataFrame, ...], after: Tables) -> bool:
    """Whether any of the three tables differs as a bag.  Different hash sums prove it without
    moving rows; only tables with equal sums are compared row by row."""
    pairs = list(zip(before, (after.vocabulary, after.concept, after.concept_relationship)))
    for old, new in pairs:
        if _hash_sum(old.select(_row_hash(old.columns))) != _hash_sum(new.select(_row_hash(old.columns))):
            return True
    return any(not changed_copies(old, new).isEmpty() for old, new in pairs)
