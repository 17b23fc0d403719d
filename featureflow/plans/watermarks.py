"""How many interactions each watermark delay would lose, to choose the delay of streaming jobs.

A row is late against the newest event of all files that landed before its own. Files are put in
order within one landing hour, and the hours after each other, so no task sees all files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.plans.activity import read_interactions

#: Watermark delays to compare, in minutes.
DELAYS = (0, 5, 10, 30, 60, 120, 240, 360)
_MINUTE = 60_000_000
_FILE = ["arrival_time", "file_name"]


def newest_before(rows: DataFrame) -> DataFrame:
    """``arrival_time, file_name, newest``: the greatest ``time`` in all files that landed before.

    NULL for files that no event came before.
    """
    files = rows.groupBy(*_FILE).agg(F.max("time").alias("greatest"))
    files = files.withColumn("hour", F.floor(F.unix_seconds("arrival_time") / 3600))
    hours = files.groupBy("hour").agg(F.max("greatest").alias("greatest"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # a row an hour
    hours = hours.select("hour", F.max("greatest").over(earlier).alias("hours_before"))
    in_hour = Window.partitionBy("hour").orderBy(*_FILE).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("files_before", F.max("greatest").over(in_hour)).join(hours, "hour")
    return placed.select(*_FILE, F.greatest("files_before", "hours_before").alias("newest"))


def watermark_losses(interactions: DataFrame, delays: Sequence[int] = DELAYS) -> DataFrame:
    """For each delay in minutes, the rows at or behind the watermark and those whose hour it closed.

    Rows without an event time are left out; repeated rows each count. Without rows all counts are 0.
    """
    rows = interactions.where("event_time IS NOT NULL").select(*_FILE, F.unix_micros("event_time").alias("time"))
    hour_end = F.col("time") - F.pmod("time", F.lit(60 * _MINUTE)) + 60 * _MINUTE
    placed = rows.join(newest_before(rows), _FILE)
    behind = placed.select((F.col("newest") - F.col("time")).alias("row"), (F.col("newest") - hour_end).alias("hour"))
    counts = [
        F.struct(
            F.lit(delay).cast("int").alias("delay_minutes"),
            F.count(F.lit(1)).alias("interactions"),
            F.count_if(F.col("row") >= delay * _MINUTE).alias("late_rows"),
            F.count_if(F.col("hour") >= delay * _MINUTE).alias("closed_window_rows"),
        )
        for delay in delays
    ]
    return behind.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def watermark_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermark_losses(read_interactions(spark, tables_dir))


#: Reference query (DuckDB dialect).
WATERMARK_LOSS_REPORT_SQL = """
WITH files AS (
  SELECT arrival_time, file_name, max(event_time) AS greatest FROM interactions GROUP BY ALL),
placed AS (
  SELECT arrival_time, file_name, max(greatest) OVER (
    ORDER BY arrival_time, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM files),
rows AS (
  SELECT event_time, newest FROM interactions JOIN placed USING (arrival_time, file_name) WHERE event_time IS NOT NULL)
SELECT delay_minutes, count(event_time) AS interactions,
       count(*) FILTER (WHERE event_time <= newest - to_minutes(delay_minutes)) AS late_rows,
       count(*) FILTER (WHERE time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR
                              <= newest - to_minutes(delay_minutes)) AS closed_window_rows
FROM (SELECT unnest([0, 5, 10, 30, 60, 120, 240, 360])::INT AS delay_minutes) LEFT JOIN rows ON true
GROUP BY delay_minutes
"""
