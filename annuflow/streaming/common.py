"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.files import folder_names
from ..sources.tables import read_if_there

#: Micro-batches whose rows are summed up in one snapshot.
SNAPSHOT_EVERY = 50


class VersionLog:
    """What micro-batches say about their keys, of which the latest word counts.

    Each micro-batch writes a folder of its own, so one that runs again after a restart replaces its own rows. Batches are kept
    by epoch. Once an epoch is over, the current rows are written as a snapshot, and readers take the newest snapshot and
    the epochs since: what they read doesn't grow with the number of micro-batches.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str, keys: list[str], every: int = SNAPSHOT_EVERY):
        self.spark, self.location, self.schema, self.keys, self.every = spark, location.rstrip("/"), schema, keys, every

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of a micro-batch; they take the place of all earlier rows with their keys."""
        epoch = batch_id // self.every
        if batch_id % self.every == 0 and epoch and epoch - 1 not in self._snapshots():
            self.current(before=epoch, with_batch=True).write.mode("overwrite").parquet(f"{self.location}/snapshots/{epoch - 1}")
        rows.write.mode("overwrite").parquet(f"{self.location}/epochs/{epoch}/log_batch={batch_id}")

    def _snapshots(self) -> list[int]:
        """The newest epoch with a snapshot that was written to its end, if there is one."""
        where = f"{self.location}/snapshots"
        epochs = sorted((int(n) for n in folder_names(where) if n.isdigit()), reverse=True)
        return next(([e] for e in epochs if "_SUCCESS" in folder_names(f"{where}/{e}")), [])

    def current(self, before: int | None = None, with_batch: bool = False) -> DataFrame:
        """The latest rows of every key, from the epochs below ``before`` if it is given."""
        schema = f"{self.schema}, log_batch bigint"
        done = [e for e in self._snapshots() if before is None or e < before]
        epochs = sorted(int(n) for n in folder_names(f"{self.location}/epochs") if n.isdigit())
        later = [e for e in epochs if (not done or e > done[0]) and (before is None or e < before)]
        rows = read_if_there(self.spark, f"{self.location}/snapshots/{done[0]}", schema) if done else self.spark.createDataFrame([], schema)
        for epoch in later:
            rows = rows.union(read_if_there(self.spark, f"{self.location}/epochs/{epoch}", schema))
        latest = rows.withColumn("_top", F.max("log_batch").over(Window.partitionBy(*self.keys))).where("log_batch = _top").drop("_top")
        return latest if with_batch else latest.drop("log_batch")


#: The state store that can keep maps, of which a task reads single entries.
MAP_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


@contextmanager
def map_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in a store with maps; other streams of the session keep theirs."""
    name, store = MAP_STORE
    before = spark.conf.get(name)
    spark.conf.set(name, store)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_batches(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool = True, mode: str = "append") -> StreamingQuery:
    """Hand each micro-batch of ``df`` to ``write``; with ``available_now`` the stream stops once it has taken in all there is."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
