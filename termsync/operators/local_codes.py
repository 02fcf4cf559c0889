"""Local codes in drug records: what they meant on the day of the record, and typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsync.operators.records import current_records
from termsync.operators.skew import salted_lookup_join

#: Characters at the start of a code that typing errors are looked for by.
PREFIX = 16


def map_records_as_of_start(records: DataFrame, source_map: DataFrame) -> DataFrame:
    """Each current record with the targets its local code had on the record's start date.

    The map rows of a code travel as one array, from which every record takes those in force
    on its day.  So a record meets its code once, however often the mapping changed.  ``status``
    tells why a record has no target: ``no target``, ``out of date`` or ``unknown code``.
    """
    row = F.struct("valid_start_date", "valid_end_date", "target_concept_id")
    lookup = source_map.groupBy(F.col("source_vocabulary_id").alias("local_vocabulary_id"), F.col("source_code").alias("local_code")).agg(
        F.collect_set(row).alias("mapped")
    )
    columns = ["record_id", "person_id", "start_date", "local_vocabulary_id", "local_code"]
    current = current_records(records.select(*columns, "loaded_at")).select(*columns)
    found = salted_lookup_join(current, lookup, ["local_vocabulary_id", "local_code"])
    start = F.col("start_date")
    in_force = F.filter("mapped", lambda row: (row["valid_start_date"] <= start) & (start <= row["valid_end_date"]))
    dated = found.withColumn("in_force", in_force)
    targets = F.array_distinct(F.filter(F.col("in_force.target_concept_id"), lambda target: target.isNotNull()))
    return dated.select(*columns, F.explode_outer(targets).alias("target_concept_id"), "mapped", "in_force").select(
        *columns,
        "target_concept_id",
        F.when(F.col("target_concept_id").isNotNull(), "mapped")
        .when(F.size("in_force") > 0, "no target")
        .when(F.col("mapped").isNotNull(), "out of date")
        .otherwise("unknown code")
        .alias("status"),
    )


def _with_one_less(text: Column) -> Column:
    """All texts that are left when one character is taken out."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
    return F.transform(places, lambda at: F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1)))


def _variants(text: Column) -> Column:
    """``text`` with up to two characters taken out."""
    return F.concat(F.array(text), _with_one_less(text), F.flatten(F.transform(_with_one_less(text), _with_one_less)))


def _variant_hashes(variants: Column) -> Column:
    """Each distinct variant once, as a number: codes that meet by chance are told apart by their distance."""
    return F.array_distinct(F.transform(variants, lambda variant: F.xxhash64(variant)))


def misspelled_codes(records: DataFrame, source_map: DataFrame) -> DataFrame:
    """Known codes within two typing errors of each local code that the map lacks.

    Case and outer spaces are ignored.  Two codes that differ by up to two insertions, deletions
    or replacements have a text in common once up to two characters are taken out of each.
    So only codes that share such a text are compared, never all codes.  Long codes are looked up by
    their first 16 characters, against which the other code's start may be up to two longer or shorter.
    A code has dozens of such texts, which the size of its table does not tell, so neither side is broadcast.
    """
    key = ["local_vocabulary_id", "local_code"]
    known = source_map.select(F.col("source_vocabulary_id").alias(key[0]), F.col("source_code").alias(key[1])).distinct()
    used = records.where(F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("n_records"))
    unknown = used.join(known, key, "left_anti").withColumn("code", F.lower(F.trim("local_code")))
    starts = F.transform(F.sequence(F.lit(PREFIX - 2), F.lit(PREFIX + 2)), lambda n: F.substr("code", F.lit(1), n))
    asked = unknown.withColumn("variant", F.explode(_variant_hashes(F.flatten(F.transform(F.array_distinct(starts), _variants)))))
    like = F.lower(F.trim("known_code"))
    listed = known.select("local_vocabulary_id", F.col("local_code").alias("known_code"))
    listed = listed.withColumn("variant", F.explode(_variant_hashes(_variants(F.substr(like, F.lit(1), F.lit(PREFIX))))))
    close = (
        asked.join(listed.hint("merge"), ["local_vocabulary_id", "variant"])
        .withColumn("distance", F.levenshtein("code", like, 2))
        .where("distance >= 0")
        .groupBy(*key, "n_records", "distance")
        .agg(F.collect_set("known_code").alias("known_codes"))
    )
    nearest = close.groupBy(*key, "n_records").agg(F.min_by("known_codes", "distance").alias("known_codes"), F.min("distance").alias("distance"))
    return nearest.select(*key, F.explode("known_codes").alias("known_code"), "distance", "n_records")
