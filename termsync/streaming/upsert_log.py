"""Keyed upserts from a stream into Parquet, merge-on-read.

Parquet files cannot be updated in place, and rewriting a whole table on every
micro-batch would cost the size of the table per batch.  Each micro-batch therefore
writes only its own rows, into a folder named after its epoch, and readers resolve the
newest row per key.  Writing an epoch replaces that epoch's folder, so a batch that is
replayed after a restart leaves the table unchanged.

``compact`` folds everything up to an epoch into a base snapshot; readers then take
the newest complete base and list only the epochs after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsync.sources.snapshots import latest_snapshot, publish_snapshot

_EPOCH = "_epoch"


class UpsertLog:
    """A table keyed by ``keys`` whose newest row per key wins.

    ``newest_first`` orders the rows of one key, newest first; the epoch breaks ties, so
    a later batch wins over an earlier one with equal order values.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], newest_first: list[Column] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.newest_first = list(newest_first or [])

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Write one micro-batch; rewriting the same epoch replaces its rows."""
        batch.withColumn(_EPOCH, F.lit(int(epoch_id)).cast("bigint")).write.mode("overwrite").parquet(
            f"{self.root}/epochs/{int(epoch_id):012d}"
        )

    @staticmethod
    def _with_epoch(schema: T.StructType) -> T.StructType:
        return T.StructType(list(schema.fields) + [T.StructField(_EPOCH, T.LongType())])

    def _rows(self, schema: T.StructType, up_to: int | None = None) -> DataFrame:
        base = latest_snapshot(self.spark, f"{self.root}/compacted")
        after = self._base_epoch(base)
        if up_to is not None and after > up_to:
            base, after = None, -1
        folders = [f"{self.root}/epochs/{e:012d}" for e in self._epochs() if e > after and (up_to is None or e <= up_to)]
        if base is not None:
            folders.append(f"{base}/rows")
        if not folders:
            return self.spark.createDataFrame([], self._with_epoch(schema))
        return self.spark.read.schema(self._with_epoch(schema)).parquet(*folders)

    @staticmethod
    def _base_epoch(base: str | None) -> int:
        """The last epoch that a base snapshot covers; its name starts with it."""
        return -1 if base is None else int(base.rstrip("/").rsplit("/", 1)[-1].split("-")[0])

    def _epochs(self) -> list[int]:
        """Numbers of the epochs written so far."""
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/epochs")
        files = folder.getFileSystem(context._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        return sorted(int(name) for name in names if name.isdigit())

    def _current(self, rows: DataFrame) -> DataFrame:
        order = self.newest_first + [F.col(_EPOCH).desc()]
        newest = Window.partitionBy(*self.keys).orderBy(*order)
        return rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")

    def read(self, schema: T.StructType) -> DataFrame:
        """The current table: one row per key."""
        return self._current(self._rows(schema)).drop(_EPOCH)

    def compact(self, schema: T.StructType, epoch_id: int) -> str:
        """Publish the current rows of all epochs up to ``epoch_id`` as a base snapshot.

        Run it between micro-batches.  Epoch folders are left in place; readers skip
        the ones the newest base covers.  If a replayed batch compacts an epoch again, a
        complete base is kept, and one that was only partly written is written anew.
        """
        base = latest_snapshot(self.spark, f"{self.root}/compacted")
        if self._base_epoch(base) >= epoch_id:
            return base
        folded = self._current(self._rows(schema, up_to=epoch_id))
        return publish_snapshot(
            self.spark, f"{self.root}/compacted", {"rows": folded}, snapshot_id=f"{int(epoch_id):012d}-{uuid.uuid4().hex[:8]}"
        )


class TotalsLog(UpsertLog):
    """A table of totals per key, to which every micro-batch adds its own numbers.

    A stream that counts this way needs no running state: what it holds does not grow with the
    rows seen so far.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], totals: list[str]):
        super().__init__(spark, root, keys)
        self.totals = totals

    def _current(self, rows: DataFrame) -> DataFrame:
        added = [F.sum(name).alias(name) for name in self.totals]
        return rows.groupBy(*self.keys).agg(*added, F.max(_EPOCH).alias(_EPOCH))
