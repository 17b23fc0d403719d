"""How many interactions a new video will get in its first day, judged by its first hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.plans.activity import read_interactions, read_posts

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def early_counts(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """``video_id, post_time, first_hour, first_day``: interactions up to an hour and a day after posting.

    Both ends count. ``posts`` holds a video once. Interactions are added up by video and time
    before they meet the posts, so a video that holds a large share of them is a few rows.
    """
    times = interactions.groupBy("video_id", "event_time").agg(F.count(F.lit(1)).alias("rows"))
    after = F.unix_micros("event_time") - F.unix_micros("post_time")

    def within(span: int) -> Column:
        return F.coalesce(F.sum(F.when(after.between(0, span), F.col("rows"))), F.lit(0))

    return (
        posts.join(times, "video_id", "left")
        .groupBy("video_id", "post_time")
        .agg(within(_HOUR).alias("first_hour"), within(_DAY).alias("first_day"))
    )


def reach_forecast(posts: DataFrame, interactions: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Forecasts for videos posted from an hour to less than a day before ``as_of``.

    The forecast is a least-squares line of the first day's count on the first hour's, over the
    videos whose first day was over by ``as_of``; NULL if there are none. When all of them had
    the same first hour, the line is level. ``first_day`` is what the table shows by now, for
    comparison. ``as_of`` is the start (UTC) of the day of the newest post unless given.
    """
    known = posts.where("post_time IS NOT NULL").groupBy("video_id").agg(F.min("post_time").alias("post_time"))
    if as_of is None:
        newest = F.max(F.unix_micros("post_time"))
        moment = known.agg((newest - F.pmod(newest, F.lit(_DAY))).alias("as_of")).first()[0] or 0
    else:
        moment = round(as_of.timestamp() * 1_000_000)
    now = F.timestamp_micros(F.lit(moment))
    day = F.expr("INTERVAL 24 HOURS")
    over = early_counts(known.where(F.col("post_time") <= now - day), interactions.where(F.col("event_time") <= now))
    slope = F.coalesce(F.regr_slope("first_day", "first_hour"), F.lit(0.0))
    line = over.agg(slope.alias("slope"), F.avg("first_hour").alias("hour"), F.avg("first_day").alias("day")).first()
    recent = known.where((F.col("post_time") > now - day) & (F.col("post_time") <= now - F.expr("INTERVAL 1 HOUR")))
    counts = early_counts(recent, interactions.where(F.col("event_time").between(now - day, now + day)))
    forecast = F.lit(line.day).cast("double") + (F.col("first_hour") - F.lit(line.hour)) * F.lit(line.slope)
    return counts.select("video_id", "post_time", "first_hour", forecast.alias("forecast"), "first_day")


def video_reach_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reach_forecast(read_posts(spark, tables_dir), read_interactions(spark, tables_dir))


#: Reference query (DuckDB dialect).
VIDEO_REACH_FORECAST_SQL = """
WITH posts AS (
  SELECT DISTINCT video_id, post_time, (SELECT time_bucket(INTERVAL 1 DAY, max(post_time)) FROM video_posts) AS as_of
  FROM video_posts WHERE post_time IS NOT NULL),
counts AS (
  SELECT p.video_id, post_time, as_of,
         count(*) FILTER (WHERE event_time BETWEEN post_time AND post_time + INTERVAL 1 HOUR) AS first_hour,
         count(*) FILTER (WHERE event_time BETWEEN post_time AND post_time + INTERVAL 24 HOUR) AS first_day
  FROM posts p LEFT JOIN interactions i ON i.video_id = p.video_id GROUP BY ALL),
line AS (
  SELECT CASE WHEN var_pop(first_hour) > 0 THEN regr_slope(first_day, first_hour) ELSE 0 END AS slope,
         avg(first_hour) AS hour, avg(first_day) AS day
  FROM counts WHERE post_time <= as_of - INTERVAL 24 HOUR)
SELECT video_id, post_time, first_hour, day + (first_hour - hour) * slope AS forecast, first_day FROM counts, line
WHERE post_time > as_of - INTERVAL 24 HOUR AND post_time <= as_of - INTERVAL 1 HOUR
"""
