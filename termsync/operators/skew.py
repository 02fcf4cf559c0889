"""Lookup joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task, so a key held by a third of
a large table becomes one enormous task; NULL keys, which never match, are also sent to
one partition.  :func:`salted_lookup_join` spreads such keys:

1. rows per key are counted with a map-side-combined aggregate, written once (it has
   one row per distinct key);
2. keys holding at least one partition's share of the rows are *hot*.  There are at
   most ``P`` of them (``P`` = shuffle partitions), so the hot-key table is broadcast
   with a proven size bound; a key with share ``s`` gets ``ceil(s * P)`` salts;
3. each large-side row takes a salt below its key's salt count (below ``P`` for NULL keys)
   from a hash of all its columns, and the lookup rows of hot keys are repeated once per salt;
4. the two sides are joined on (key, salt).

A row's salt depends on nothing but the row itself, so a task that is run again after a
shuffle sends every row to the same place, whatever order the rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.sources.workspace import materialize


def salted_sides(
    big: DataFrame, lookup: DataFrame, keys: list[str], partitions: int, counted: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``_salt`` column, as described in the module docstring."""
    counted = big if counted is None else counted
    has_keys = None
    for k in keys:
        has_keys = F.col(k).isNotNull() if has_keys is None else has_keys & F.col(k).isNotNull()
    p = F.lit(partitions)
    # one row per distinct key: small, so it is written once and read by both the
    # total and the hot-key filter instead of scanning the large side twice more
    counts = materialize(counted.where(has_keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), "key_counts")
    total = counts.agg(F.sum("_n").alias("t")).scalar()
    hot = counts.where(F.col("_n") * p >= total).select(*keys, F.ceil(F.col("_n") * p / total).cast("int").alias("_salts"))
    salts = F.when(~has_keys, p).when(F.col("_salts").isNotNull(), F.col("_salts")).otherwise(F.lit(1))
    left = (
        big.join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), salts).cast("int"))
        .drop("_salts")
    )
    right = (
        lookup.join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_salts")
    )
    return left, right


def salted_lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    partitions: int | None = None,
    counted: DataFrame | None = None,
    lookup_hint: str | None = None,
) -> DataFrame:
    """``big.join(lookup, keys, how)`` for ``how`` in ``inner``/``left``, balanced
    under hot keys.  Output columns: those of ``big``, then the non-key columns of
    ``lookup``.

    ``counted`` has the keys of ``big`` in about the same numbers.  Name the table that ``big``
    comes from if counting ``big`` itself would run a join twice.

    ``lookup_hint`` is Spark's join hint for the lookup side.  With ``"merge"`` it is never
    broadcast, which suits a large lookup that many small batches use in turn."""
    if how not in ("inner", "left"):
        raise ValueError("salted_lookup_join supports inner and left joins")
    p = partitions or max(1, int(big.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    left, right = salted_sides(big, lookup, keys, p, counted)
    if lookup_hint:
        right = right.hint(lookup_hint)
    extra = [c for c in lookup.columns if c not in keys]
    return left.join(right, [*keys, "_salt"], how).select(*big.columns, *extra)
