"""Tables kept from the interaction stream: sessions, clean interactions, the latest days.

The stream is the stored table ``interactions``, whose new files are picked up once each. All
three jobs keep their results in a ``PartedTable``, so a stop at any point and a new start with
the same ``out_dir`` neither lose nor repeat a row, and storage follows what the table holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from featureflow.functions.windows import hour_name, tumbling
from featureflow.plans.activity import COUNT_LATENESS, INTERACTION_SCHEMA
from featureflow.session import work_path
from featureflow.sources.tables import read_table_stream
from featureflow.streaming.parted_table import PartedTable
from featureflow.streaming.runner import BatchLog, run_batches, state_partitions

LANDED_SCHEMA = StructType(
    [
        *INTERACTION_SCHEMA.fields,
        StructField("file_name", StringType()),
        StructField("arrival_time", TimestampType()),
    ]
)
#: Inactivity that ends a session, in minutes; exactly as long still belongs to it.
SESSION_GAP = 30
SLOT_SCHEMA = StructType(
    [
        StructField("slot", TimestampType()),
        StructField("user_id", LongType()),
        StructField("video_id", LongType()),
        StructField("interactions", LongType()),
        StructField("first", TimestampType()),
        StructField("last", TimestampType()),
    ]
)
SLOT_KEYS = ["slot", "user_id", "video_id"]
EVENTS = ("Like", "Comment", "Forward")
KEEP_DAYS = 3


def landed_interactions(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The stream of the table ``interactions``, with the file and time each row landed in."""
    return read_table_stream(
        spark, tables_dir, "interactions", LANDED_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )


def utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")).cast("string")


# ---------------------------------------------------------------- sessions


def activity_slots(stream: DataFrame, lateness: str = COUNT_LATENESS) -> DataFrame:
    """Rows, first and last time per user, video and half hour on the clock.

    Rows of one half hour are never more than the gap apart, so they share a session whatever
    comes later. The stream's state is these counters, spread over all tasks even for the busiest
    user, and not the open sessions.
    """
    known = stream.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return (
        known.withWatermark("event_time", lateness)
        .groupBy(tumbling("event_time", f"{SESSION_GAP} minutes").alias("window"), "user_id", "video_id")
        .agg(
            F.count(F.lit(1)).alias("interactions"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
        .select(F.col("window.start").alias("slot"), *SLOT_SCHEMA.fieldNames()[1:])
    )


def sessions(slots: DataFrame) -> DataFrame:
    """Sessions joined from the half hours; a late row that filled a gap has merged its sides.

    Only one row per user and half hour is put in order, which time bounds, not activity.
    """
    halves = slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slot")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = F.when(F.coalesce(idle > SESSION_GAP * 60_000_000, F.lit(True)), F.col("first"))
    begun = halves.select("user_id", "slot", starts.alias("starts")).select(
        "user_id", "slot", F.last("starts", ignorenulls=True).over(order).alias("session_start")
    )
    videos = (
        slots.join(begun, ["user_id", "slot"])
        .groupBy("user_id", "session_start", "video_id")
        .agg(F.max("last").alias("last"), F.sum("interactions").alias("interactions"))
    )
    return videos.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("interactions").alias("interactions"),
        F.count("video_id").alias("videos"),
    )


def stream_sessions(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    *,
    lateness: str = COUNT_LATENESS,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Each user's sessions over all files that have landed."""
    table = PartedTable(spark, f"{out_dir}/slots", SLOT_SCHEMA, hour_name("slot"))
    slots = activity_slots(landed_interactions(spark, tables_dir, max_files_per_trigger), lateness)
    with state_partitions(spark, partitions):
        run_batches(
            slots,
            lambda batch, batch_id: table.upsert(batch, batch_id, SLOT_KEYS),
            f"{out_dir}/checkpoint",
            output_mode="update",
        )
    return sessions(table.read())


# ---------------------------------------------------------------- clean interactions


def unified_event(event: Column | str) -> Column:
    """The known event that a text names, whatever its case and outer spaces, or NULL.

    Only the letters A-Z change case: some other letters become one of a-z in lower case.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate(F.trim(event), upper, lower)
    return F.coalesce(*[F.when(plain == name.lower(), F.lit(name)) for name in EVENTS])


def stream_clean_interactions(
    spark: SparkSession, tables_dir: str, out_dir: str, *, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The distinct usable interactions, and the unusable rows as they came.

    A copy may arrive any time after the first, so no watermark ends the search for it: each
    batch is compared with the stored interactions of the same hours, and only new ones are
    added. The hour is part of an interaction, so no other part of the table can hold a copy.
    """
    clean = PartedTable(spark, f"{out_dir}/clean", INTERACTION_SCHEMA, hour_name("event_time"))
    quarantine = BatchLog(f"{out_dir}/quarantine")
    columns = INTERACTION_SCHEMA.fieldNames()

    def keep(batch: DataFrame, batch_id: int) -> None:
        event = unified_event("event")
        complete = [F.col(name).isNotNull() for name in ("user_id", "video_id", "event_time")]
        usable = event.isNotNull() & complete[0] & complete[1] & complete[2]
        quarantine.write(batch.where(~usable), batch_id)
        found = batch.where(usable).withColumn("event", event).select(columns).distinct()
        stored = clean.read(clean.touched(found), before=batch_id)
        clean.append(found.join(stored, columns, "left_anti"), batch_id)

    run_batches(landed_interactions(spark, tables_dir, max_files_per_trigger), keep, f"{out_dir}/checkpoint")
    return clean.read(), quarantine.read(spark, LANDED_SCHEMA).select(LANDED_SCHEMA.fieldNames())


# ---------------------------------------------------------------- the latest days


def stream_latest_days(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    *,
    keep_days: int = KEEP_DAYS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """All rows that landed on the newest landing day or the ``keep_days - 1`` days before it.

    Days count in UTC by arrival_time, whatever the event's own time. Each batch adds its rows,
    drops the days that have expired and joins small files, all in one commit.
    """
    day = utc_day("arrival_time")
    table = PartedTable(spark, f"{out_dir}/table", LANDED_SCHEMA, day)

    def keep(batch: DataFrame, batch_id: int) -> None:
        days = {*table.touched(batch), *table.manifest(before=batch_id)}
        if not days:
            return
        oldest = str(dt.date.fromisoformat(max(days)) - dt.timedelta(days=keep_days - 1))
        expired = [d for d in days if d < oldest]
        table.append(batch.where(day >= oldest), batch_id, drop=expired)

    run_batches(landed_interactions(spark, tables_dir, max_files_per_trigger), keep, f"{out_dir}/checkpoint")
    return table.read()


# ---------------------------------------------------------------- jobs over a tables folder


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_sessions(spark, tables_dir, work_path(spark, "sessions"))


def interaction_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_clean_interactions(spark, tables_dir, work_path(spark, "cleanse"))[0]


# ---------------------------------------------------------------- reference queries (DuckDB dialect)

USER_SESSIONS_SQL = """
WITH rows AS (
  SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before FROM interactions
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR event_time > before + INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM rows)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS interactions, count(DISTINCT video_id) AS videos
FROM numbered GROUP BY user_id, session
"""

INTERACTION_CLEANSE_SQL = """
WITH named AS (
  SELECT user_id, video_id, event_time, translate(trim(event, ' '),
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name FROM interactions)
SELECT DISTINCT user_id, video_id, upper(name[1]) || name[2:] AS event, event_time FROM named
WHERE name IN ('like', 'comment', 'forward')
  AND user_id IS NOT NULL AND video_id IS NOT NULL AND event_time IS NOT NULL
"""

LATEST_DAYS_SQL = """
SELECT user_id, video_id, event, event_time, file_name, arrival_time FROM interactions
WHERE floor(epoch(arrival_time) / 86400) > (SELECT floor(epoch(max(arrival_time)) / 86400) - 3 FROM interactions)
"""
