"""What users turn to after a video, as suggestions of what to show next.

A user's rows are put in order within one day, and the days are joined where they meet, so the
busiest user is not one task. Repeated rows stand side by side and make no move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.operators.topk import top_k
from featureflow.plans.activity import read_interactions

NEXT_VIDEOS = 10


def moves(interactions: DataFrame) -> DataFrame:
    """``user_id, video_id, next_video_id``: each user's moves between videos, each once.

    Equal times are ordered by video_id.
    """
    known = interactions.where("user_id IS NOT NULL AND video_id IS NOT NULL AND event_time IS NOT NULL")
    rows = known.select(
        "user_id", "video_id", "event_time", F.floor(F.unix_seconds("event_time") / 86400).alias("day")
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("event_time", "video_id")
    within = rows.select("user_id", "video_id", F.lead("video_id").over(in_day).alias("next_video_id"))
    place = F.struct("event_time", "video_id")
    days = rows.groupBy("user_id", "day").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    in_time = Window.partitionBy("user_id").orderBy("day")
    between = days.select(
        "user_id", F.col("last.video_id"), F.lead("first.video_id").over(in_time).alias("next_video_id")
    )
    return within.unionByName(between).where("video_id != next_video_id").distinct()


def suggestions(interactions: DataFrame, n: int = NEXT_VIDEOS) -> DataFrame:
    """For each video the ``n`` that most users moved on to; ties favour the greater id."""
    counts = moves(interactions).groupBy("video_id", "next_video_id").agg(F.count("user_id").alias("users"))
    ranked = top_k(counts, [F.desc("users"), F.desc("next_video_id")], n, ["video_id"])
    return ranked.select("video_id", "rank", "next_video_id", "users")


def next_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggestions(read_interactions(spark, tables_dir))


#: Reference query (DuckDB dialect).
NEXT_VIDEOS_SQL = """
WITH rows AS (
  SELECT DISTINCT user_id, video_id, event_time FROM interactions
  WHERE user_id IS NOT NULL AND video_id IS NOT NULL AND event_time IS NOT NULL),
moves AS (
  SELECT user_id, video_id,
         lead(video_id) OVER (PARTITION BY user_id ORDER BY event_time, video_id) AS next_video_id FROM rows),
counts AS (
  SELECT video_id, next_video_id, count(DISTINCT user_id) AS users FROM moves
  WHERE video_id <> next_video_id GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY users DESC, next_video_id DESC) AS rank FROM counts)
SELECT video_id, rank, next_video_id, users FROM ranked WHERE rank <= 10
"""
