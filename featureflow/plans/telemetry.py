"""Host telemetry: usage percentages, keyed messages, validation, rollups, publishing.

Input rows are samples ``client_id, ts, cpu_load, free_bytes, total_bytes`` from
any number of hosts, as a table or as a stream of staged files. Each sample yields
up to two messages keyed by client id, on the CPU and memory topics; a message is
made only when its number is finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from featureflow.functions.telemetry import (
    CPU_TOPIC,
    MEM_TOPIC,
    cpu_pct,
    finite_or_null,
    is_finite,
    mem_pct,
)
from featureflow.functions.windows import HOUR, tumbling
from featureflow.operators.approx import quantiles
from featureflow.sources.csv import read_parquet_stream
from featureflow.sources.tables import read_table
from featureflow.streaming.runner import BatchLog, KeyedTable, append_files, state_partitions

SAMPLE_SCHEMA = StructType(
    [
        StructField("client_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("cpu_load", DoubleType()),
        StructField("free_bytes", LongType()),
        StructField("total_bytes", LongType()),
    ]
)
# Samples may arrive hours late; windows stay open this long.
LATENESS = "1 day"
PUBLISH_INTERVAL = "2 seconds"


def read_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "host_samples")


def cpu_usage(samples: DataFrame) -> DataFrame:
    return samples.select("client_id", "ts", cpu_pct().alias("cpu_pct"))


def memory_usage(samples: DataFrame) -> DataFrame:
    return samples.select("client_id", "ts", mem_pct().alias("mem_pct"))


def messages(samples: DataFrame, with_ts: bool = True) -> DataFrame:
    """``topic, key, value[, ts]``: one row per finite usage number.

    The value is the double as text (Spark's shortest round-tripping form).
    """
    pairs = F.array(
        F.struct(F.lit(CPU_TOPIC).alias("topic"), cpu_pct().alias("v")),
        F.struct(F.lit(MEM_TOPIC).alias("topic"), mem_pct().alias("v")),
    )
    rows = samples.select("client_id", "ts", F.explode(pairs).alias("m")).where(is_finite("m.v"))
    cols = [
        F.col("m.topic").alias("topic"),
        F.col("client_id").alias("key"),
        F.col("m.v").cast("string").alias("value"),
    ]
    if with_ts:
        cols.append("ts")
    return rows.select(*cols)


def validation_flags(samples: DataFrame) -> DataFrame:
    """Samples with at least one problem, with a flag per problem."""
    load, free, total = F.col("cpu_load"), F.col("free_bytes"), F.col("total_bytes")
    cpu_missing = load.isNull() | F.isnan(load)
    cpu_out = ~cpu_missing & ((load < 0) | (load > 1))
    mem_missing = free.isNull() | total.isNull() | (total == 0)
    mem_out = ~mem_missing & ((free < 0) | (free > total))
    flagged = samples.select(
        "client_id",
        "ts",
        "cpu_load",
        "free_bytes",
        "total_bytes",
        cpu_missing.alias("cpu_missing"),
        F.coalesce(cpu_out, F.lit(False)).alias("cpu_out_of_range"),
        mem_missing.alias("mem_missing"),
        F.coalesce(mem_out, F.lit(False)).alias("mem_out_of_range"),
    )
    return flagged.where(
        F.col("cpu_missing") | F.col("cpu_out_of_range") | F.col("mem_missing") | F.col("mem_out_of_range")
    )


def quarantine(spark: SparkSession, samples: DataFrame, path: str) -> DataFrame:
    """Write flagged samples to the quarantine table at ``path`` and read it back."""
    validation_flags(samples).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def usage_percentiles(samples: DataFrame) -> DataFrame:
    """Median and 95th-percentile CPU usage per host and hour (finite values only)."""
    rows = samples.select(
        tumbling("ts", HOUR).start.alias("window_start"),
        "client_id",
        finite_or_null(cpu_pct()).alias("cpu"),
    ).where(F.col("cpu").isNotNull())
    return rows.groupBy("window_start", "client_id").agg(
        F.count(F.lit(1)).alias("n_samples"), quantiles("cpu", [0.5, 0.95]).alias("q")
    ).select(
        "window_start",
        "client_id",
        "n_samples",
        F.col("q")[0].alias("cpu_p50"),
        F.col("q")[1].alias("cpu_p95"),
    )


def hourly_usage(samples: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per host and hour: samples, mean CPU and memory usage, peak memory usage."""
    cpu = finite_or_null(cpu_pct())
    mem = finite_or_null(mem_pct())
    return (
        samples.withWatermark("ts", lateness)
        .groupBy(tumbling("ts", HOUR).alias("window"), "client_id")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg(cpu).alias("cpu_avg"),
            F.avg(mem).alias("mem_avg"),
            F.max(mem).alias("mem_max"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "client_id",
            "samples",
            "cpu_avg",
            "mem_avg",
            "mem_max",
        )
    )


def stream_hourly_usage(
    spark: SparkSession,
    samples_folder: str,
    out_dir: str,
    *,
    lateness: str = LATENESS,
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run :func:`hourly_usage` over streamed samples (update mode) and return the final table."""
    stream = read_parquet_stream(spark, samples_folder, SAMPLE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    agg = hourly_usage(stream, lateness)
    log = BatchLog(f"{out_dir}/hourly")
    with state_partitions(spark, partitions):
        log.run(agg, f"{out_dir}/checkpoint", output_mode="update")
    return log.latest(spark, agg.schema, ["window_start", "client_id"]).select(*agg.columns)


def stream_latest_usage(
    spark: SparkSession,
    samples_folder: str,
    out_dir: str,
    *,
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert each host's newest sample into a table keyed by client id.

    Every micro-batch merges into the previous table version by greatest ``ts``, so
    a late sample never replaces a newer one and a replayed batch rewrites the same
    version.
    """
    stream = read_parquet_stream(spark, samples_folder, SAMPLE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    current = stream.select("client_id", "ts", cpu_pct().alias("cpu_pct"), mem_pct().alias("mem_pct"))
    table = KeyedTable(f"{out_dir}/latest", ["client_id"], "ts")
    with state_partitions(spark, partitions):
        table.run(current, f"{out_dir}/checkpoint")
    return table.read(spark)


def publish(
    spark: SparkSession,
    samples_folder: str,
    sink_path: str,
    checkpoint: str,
    *,
    interval: str = PUBLISH_INTERVAL,
    kafka_servers: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Publish usage messages from streamed samples, routed by topic, every ``interval``.

    With ``kafka_servers`` the rows go to the broker (the ``topic`` column routes
    each message); otherwise to files partitioned by topic under ``sink_path``.
    Both sinks commit each micro-batch once, so a restart neither loses nor repeats.
    """
    stream = read_parquet_stream(spark, samples_folder, SAMPLE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    msgs = messages(stream, with_ts=False)
    if kafka_servers:
        query = (
            msgs.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval)
            .start()
        )
        query.processAllAvailable()
        query.stop()
        return
    append_files(msgs, sink_path, checkpoint, partition_by=["topic"], interval=interval)


def read_published(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select("topic", "key", "value")


def delivery_counts(published: DataFrame) -> DataFrame:
    """Delivered messages per topic and key."""
    return published.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))


# ---------------------------------------------------------------- jobs over a tables folder


def cpu_usage_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cpu_usage(read_samples(spark, tables_dir))


def memory_usage_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return memory_usage(read_samples(spark, tables_dir))


def host_metric_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages(read_samples(spark, tables_dir))


def approx_host_usage_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_percentiles(read_samples(spark, tables_dir))


def host_sample_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged samples, written to a quarantine table under the shared root."""
    from featureflow.session import work_path

    return quarantine(spark, read_samples(spark, tables_dir), work_path(spark, "quarantine", "host_samples"))
