"""Alerts on monitored hosts: periods of high CPU usage, and outages.

Readings are put in order within one host and hour, so a host that sends most samples is still
spread over many tasks. Only the two ends of an hour can belong to a longer period, and these few
rows are joined per host afterwards.

Outages come from a stream of samples. What is kept of them is the first and last sample of each
host and stretch of time as long as the limit: no outage fits inside one, so all lie between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from featureflow.functions.telemetry import cpu_pct, is_finite
from featureflow.functions.windows import hour_name
from featureflow.plans.telemetry import SAMPLE_SCHEMA, read_samples
from featureflow.session import work_path
from featureflow.sources.tables import read_table_stream
from featureflow.streaming.parted_table import PartedTable
from featureflow.streaming.runner import run_batches

HIGH_PCT = 50.0
LEAST_READINGS = 3
#: Silence that makes an outage when it lasts longer, in seconds; hosts send every 2 seconds.
SILENCE = 60
SIGNS_SCHEMA = StructType(
    [
        StructField("client_id", StringType()),
        StructField("first", TimestampType()),
        StructField("last", TimestampType()),
    ]
)


def cpu_readings(samples: DataFrame) -> DataFrame:
    """``client_id, ts, cpu_pct``: the greatest usable reading of each host and time."""
    usable = samples.where(is_finite(F.col("cpu_load")) & (F.col("cpu_load") >= 0))
    return usable.groupBy("client_id", "ts").agg(F.max(cpu_pct()).alias("cpu_pct"))


def high_cpu_periods(
    samples: DataFrame, limit: float = HIGH_PCT, least: int = LEAST_READINGS
) -> DataFrame:
    """The longest unbroken series of readings at or above ``limit``, from ``least`` readings on."""
    rows = cpu_readings(samples).withColumn("hour", F.floor(F.unix_seconds("ts") / 3600))
    high = F.col("cpu_pct") >= limit
    in_hour = Window.partitionBy("client_id", "hour")
    # A stretch is the low reading that opens it, if any, and the high ones up to the next low.
    numbered = rows.withColumn("stretch", F.count_if(~high).over(in_hour.orderBy("ts")))
    stretches = (
        numbered.groupBy("client_id", "hour", "stretch")
        .agg(
            F.min(F.when(high, F.col("ts"))).alias("period_start"),
            F.max(F.when(high, F.col("ts"))).alias("period_end"),
            F.count_if(high).alias("readings"),
            F.max(F.when(high, F.col("cpu_pct"))).alias("peak_pct"),
        )
        .withColumn("inner", (F.col("stretch") > 0) & (F.col("stretch") < F.max("stretch").over(in_hour)))
    )
    # The first stretch of an hour carries on the last one before; any other starts anew.
    in_time = Window.partitionBy("client_id").orderBy("hour", "stretch")
    ends = stretches.where(~F.col("inner")).withColumn("period", F.count_if(F.col("stretch") > 0).over(in_time))
    joined = ends.groupBy("client_id", "period").agg(
        F.min("period_start").alias("period_start"),
        F.max("period_end").alias("period_end"),
        F.sum("readings").alias("readings"),
        F.max("peak_pct").alias("peak_pct"),
    )
    columns = ["client_id", "period_start", "period_end", "readings", "peak_pct"]
    return stretches.where("inner").select(columns).unionByName(joined.select(columns)).where(F.col("readings") >= least)


def host_high_cpu_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_cpu_periods(read_samples(spark, tables_dir))


def signs_of_life(samples: DataFrame, silence: int = SILENCE) -> DataFrame:
    """First and last sample of each host in each stretch of ``silence`` seconds on the clock."""
    known = samples.where(F.col("client_id").isNotNull() & F.col("ts").isNotNull())
    stretch = F.floor(F.unix_seconds("ts") / silence).alias("stretch")
    return known.groupBy("client_id", stretch).agg(F.min("ts").alias("first"), F.max("ts").alias("last")).drop("stretch")


def outages(signs: DataFrame, silence: int = SILENCE) -> DataFrame:
    """``client_id, last_seen, back_at``: silences longer than ``silence`` seconds.

    ``back_at`` is NULL while an outage lasts, seen from the newest sample of any host. ``signs``
    may hold several rows of a host and stretch, from batches that each brought a part of it.
    """
    newest = signs.agg(F.max(F.unix_micros("last"))).first()[0]
    # In order of their first samples, rows of one stretch may overlap, so the latest sample
    # so far counts and not that of the row before. Time bounds a host's rows, not its samples.
    order = Window.partitionBy("client_id").orderBy("first", "last")
    seen = signs.select(
        "client_id",
        F.max("last").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("last_seen"),
        F.lead("first").over(order).alias("back_at"),
    )
    silent = F.coalesce(F.unix_micros("back_at"), F.lit(newest)) - F.unix_micros("last_seen")
    return seen.where(silent > silence * 1_000_000)


def stream_outages(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    *,
    silence: int = SILENCE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Outages over all samples that have landed, those that still last included.

    A late sample may shorten, split or remove an outage that an earlier run reported. A new start
    with the same ``out_dir`` goes on where the last one stopped; ``silence`` may grow from
    one run to the next but not shrink, since samples closer than it are not kept apart.
    """
    table = PartedTable(spark, f"{out_dir}/signs", SIGNS_SCHEMA, hour_name("first"))
    samples = read_table_stream(
        spark, tables_dir, "host_samples", SAMPLE_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )
    run_batches(
        samples,
        lambda batch, batch_id: table.append(signs_of_life(batch, silence), batch_id),
        f"{out_dir}/checkpoint",
    )
    return outages(table.read(), silence)


def host_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_outages(spark, tables_dir, work_path(spark, "outages"))


#: Reference queries (DuckDB dialect).
HOST_OUTAGES_SQL = """
WITH neighbours AS (
  SELECT client_id, ts AS last_seen, lead(ts) OVER (PARTITION BY client_id ORDER BY ts) AS back_at FROM host_samples)
SELECT client_id, last_seen, back_at FROM neighbours
WHERE coalesce(back_at, (SELECT max(ts) FROM host_samples)) > last_seen + INTERVAL 60 SECOND
"""

HOST_HIGH_CPU_PERIODS_SQL = """
WITH readings AS (
  SELECT client_id, ts, max(cpu_load) * 100 AS cpu_pct FROM host_samples
  WHERE isfinite(cpu_load) AND cpu_load >= 0 GROUP BY client_id, ts),
numbered AS (
  SELECT *, count(*) FILTER (WHERE cpu_pct < 50) OVER (PARTITION BY client_id ORDER BY ts) AS lows FROM readings)
SELECT client_id, min(ts) AS period_start, max(ts) AS period_end, count(*) AS readings, max(cpu_pct) AS peak_pct
FROM numbered WHERE cpu_pct >= 50 GROUP BY client_id, lows HAVING count(*) >= 3
"""
