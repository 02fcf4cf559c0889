"""Watch the drug feed for sites that stop sending for much longer than is usual for them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from termsync.streaming.upsert_log import UpsertLog

LEAST_GAPS = 10
USUAL_GAPS = 10
_SILENCES = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("silent_from", T.TimestampType()),
        T.StructField("resumed_at", T.TimestampType()),
        T.StructField("usual_gap_seconds", T.DoubleType()),
    ]
)
_FOUND = "site_id string, silent_from long, resumed_at long, usual_gap_seconds double"


def _follow_site(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Silences of one site, from its new arrivals or, if its time is up, from their absence.

    The state holds the first and the last arrival in microseconds and how many gaps there are."""
    first, last, gaps = state.get if state.exists else (None, None, 0)
    found = []
    if state.hasTimedOut:
        found.append((key[0], last, None, (last - first) / gaps / 1e6))
        state.update((first, last, gaps))  # no new timer: the silence is reported once
    else:
        arrivals = set().union(*(batch["arrived"].tolist() for batch in batches))
        for arrival in sorted(arrivals):
            if first is None:
                first = last = arrival
            elif arrival > last:
                if gaps >= LEAST_GAPS and (arrival - last) * gaps > USUAL_GAPS * (last - first):
                    found.append((key[0], last, arrival, (last - first) / gaps / 1e6))
                last, gaps = arrival, gaps + 1
        state.update((first, last, gaps))
        if gaps >= LEAST_GAPS:
            silent_after = (last + USUAL_GAPS * (last - first) // gaps) // 1000
            state.setTimeoutTimestamp(max(silent_after - 1, state.getCurrentWatermarkMs() + 1))
    if found:
        yield pd.DataFrame(found, columns=["site_id", "silent_from", "resumed_at", "usual_gap_seconds"]).astype({"silent_from": "Int64", "resumed_at": "Int64"})


def stream_silent_sites(records: DataFrame, target_root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Report each silence of a site: no arrival for more than 10 times its usual gap.

    ``records`` must arrive in the order of ``loaded_at``.  The usual gap is the mean one between
    the site's arrivals so far, of which there must be 10.  A timer per site goes off once the
    other sites have moved on for long enough, so a silence is reported, without ``resumed_at``,
    while it lasts; the row is completed when the site sends again.  Timers count milliseconds.
    State and timers are part of the checkpoint, and a replayed micro-batch rewrites its own rows.
    Read the table with :func:`read_silent_sites`.
    """
    table = _silences_table(records.sparkSession, target_root)
    arrivals = records.select("site_id", "loaded_at").withWatermark("loaded_at", "1 millisecond")
    silences = (
        arrivals.select("site_id", "loaded_at", F.unix_micros("loaded_at").alias("arrived"))
        .groupBy("site_id")
        .applyInPandasWithState(_follow_site, _FOUND, "first long, last long, gaps long", "update", GroupStateTimeout.EventTimeTimeout)
    )

    def merge(batch: DataFrame, epoch_id: int) -> None:
        at = {name: F.timestamp_micros(name) for name in ("silent_from", "resumed_at")}
        table.write_batch(batch.withColumns(at), epoch_id)

    writer = silences.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _silences_table(spark: SparkSession, root: str) -> UpsertLog:
    return UpsertLog(spark, root, ["site_id", "silent_from"])


def read_silent_sites(spark: SparkSession, target_root: str) -> DataFrame:
    """The silences found so far; ``resumed_at`` is NULL while one lasts."""
    return _silences_table(spark, target_root).read(_SILENCES)
