"""Start streaming queries against durable sinks and drain what is available.

Every query gets a checkpoint folder; restarting with the same folder resumes from
the last committed micro-batch, so a stop (or a lost driver) neither loses nor
repeats input. Sinks are exactly-once:

* ``append_files``: Spark's file sink, whose metadata log commits each batch once;
* ``BatchLog``: ``foreachBatch`` writing batch ``b`` to ``<path>/batch_id=b`` with
  overwrite, so a re-run of the same batch after a failure replaces, never adds;
* ``KeyedTable``: an upsert table kept as versions ``<path>/version=b``; batch ``b``
  merges its rows into version ``b - 1`` and writes version ``b`` idempotently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


#: State lives in RocksDB, on each executor's disk, so that open groups may exceed its memory.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting rows would read every key before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A join of two streams keeps one store in each partition, not four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@contextmanager
def state_partitions(spark: SparkSession, n: int | None, *, closing_batch: bool = True):
    """Fix the state store, and its partition count, for queries started inside.

    A stateful query keeps both from its first start in its checkpoint, so choose the
    count for the target scale before the first run. ``closing_batch`` lets a query that has
    no more input run once more, to emit and drop what the watermark has closed. A query that
    emits nothing then can leave the dropping to its next batch.
    """
    settings = _STATE_STORE | {"spark.sql.streaming.noDataMicroBatches.enabled": str(closing_batch).lower()}
    if n:
        settings["spark.sql.shuffle.partitions"] = str(int(n))
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _trigger(writer, *, available_now: bool, interval: str | None):
    if interval:
        return writer.trigger(processingTime=interval)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def finish(query: StreamingQuery, *, bounded: bool) -> StreamingQuery:
    """Wait for an availableNow query, or drain and stop a periodic one."""
    if bounded:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def append_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append the stream's rows to files under ``path`` (exactly once) and drain."""
    w = stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    w = w.outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    w = _trigger(w, available_now=True, interval=interval)
    return finish(w.start(), bounded=interval is None)


def run_batches(
    stream: DataFrame,
    keep: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "append",
) -> StreamingQuery:
    """Give every micro-batch that is available to ``keep``, with its number.

    ``keep`` may read a batch several times; it is computed once. After a stop the last batch
    may come again under its number, with the same rows.
    """

    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            keep(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(once).outputMode(output_mode)
    writer = _trigger(writer.option("checkpointLocation", checkpoint), available_now=True, interval=None)
    return finish(writer.start(), bounded=True)


class BatchLog:
    """Every micro-batch's emitted rows, stored under ``batch_id=<b>``.

    ``echo_rows`` > 0 also prints up to that many rows of each batch, untruncated,
    the way a console sink shows them (for watching a job, not for large output).
    """

    def __init__(self, path: str, echo_rows: int = 0):
        self.path = path.rstrip("/")
        self.echo_rows = echo_rows

    def write(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(target)
        if self.echo_rows:
            print(f"Batch: {batch_id}")
            batch.sparkSession.read.parquet(target).show(self.echo_rows, truncate=False)

    def run(
        self,
        stream: DataFrame,
        checkpoint: str,
        *,
        output_mode: str = "update",
        interval: str | None = None,
        name: str | None = None,
    ) -> StreamingQuery:
        w = (
            stream.writeStream.foreachBatch(self.write)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
        )
        if name:
            w = w.queryName(name)
        w = _trigger(w, available_now=True, interval=interval)
        return finish(w.start(), bounded=interval is None)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """All emitted rows with their ``batch_id`` (empty when nothing was emitted)."""
        try:
            return spark.read.parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            empty = StructType(list(schema.fields)).add("batch_id", "int")
            return spark.createDataFrame([], empty)

    def latest(self, spark: SparkSession, schema: StructType, keys: Sequence[str]) -> DataFrame:
        """Each key's row from the last batch that emitted it (update-mode final state)."""
        rows = self.read(spark, schema)
        values = [c for c in rows.columns if c not in (*keys, "batch_id")]
        if len({file.rpartition("/")[0] for file in rows.inputFiles()}) == 1:
            return rows.select(*keys, *values)  # a single batch replaced nothing
        return (
            rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
            .select(*keys, "_v.*")
        )

    def last_batch(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The rows of the highest batch (complete-mode final result)."""
        rows = self.read(spark, schema)
        top = rows.agg(F.max("batch_id")).first()[0]
        return rows.where(F.col("batch_id") == F.lit(top)).drop("batch_id")


class KeyedTable:
    """Current-state table keyed by ``keys``; newer rows (by ``order``) win."""

    def __init__(self, path: str, keys: Sequence[str], order: Column | str):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = order

    def _versions(self, spark: SparkSession) -> list[int]:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        found = []
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if name.startswith("version=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            ):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def merge(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id`` = latest row per key over the previous version and ``batch``."""
        prior = [v for v in self._versions(spark) if v < batch_id]
        rows = batch
        if prior:
            rows = spark.read.parquet(f"{self.path}/version={prior[-1]}").unionByName(batch)
        values = [c for c in rows.columns if c not in self.keys]
        order = F.col(self.order) if isinstance(self.order, str) else self.order
        merged = (
            rows.withColumn("_o", order)
            .groupBy(*self.keys)
            .agg(F.max_by(F.struct(*values), "_o").alias("_v"))
            .select(*self.keys, "_v.*")
        )
        merged.write.mode("overwrite").parquet(f"{self.path}/version={batch_id}")

    def run(self, stream: DataFrame, checkpoint: str, *, interval: str | None = None) -> StreamingQuery:
        spark = stream.sparkSession

        def upsert(batch: DataFrame, batch_id: int) -> None:
            self.merge(spark, batch, batch_id)

        w = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
        w = _trigger(w, available_now=True, interval=interval)
        return finish(w.start(), bounded=interval is None)

    def read(self, spark: SparkSession) -> DataFrame:
        versions = self._versions(spark)
        if not versions:
            raise RuntimeError(f"no committed version under {self.path}")
        return spark.read.parquet(f"{self.path}/version={versions[-1]}")
