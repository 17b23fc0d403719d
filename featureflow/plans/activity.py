"""Video interactions: hourly activity, profile enrichment, post/interaction joins.

Interactions and video posts arrive as staged CSV files parsed with declared
schemas; user profiles are a static header CSV loaded as text. A profile id matches
a user id when, trimmed, it is an optional sign, digits and an optional fraction
whose integer part equals the user id (so '0042', ' 42 ' and '42.0' all match 42).

Streaming jobs drain what has landed (``availableNow``) into exactly-once sinks
under ``out_dir``; rerunning with the same ``out_dir`` resumes from the checkpoint.
Update-mode results are read back as each group's latest emission.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from featureflow.functions.parsing import lenient_int
from featureflow.functions.windows import HOUR, tumbling
from featureflow.operators.approx import state_distinct_estimate
from featureflow.operators.topk import top_k
from featureflow.sources.csv import read_csv_stream
from featureflow.sources.tables import read_table
from featureflow.streaming.runner import BatchLog, append_files, state_partitions

INTERACTION_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("video_id", LongType()),
        StructField("event", StringType()),
        StructField("event_time", TimestampType()),
    ]
)
POST_SCHEMA = StructType(
    [
        StructField("video_id", LongType()),
        StructField("title", StringType()),
        StructField("post_time", TimestampType()),
    ]
)
COUNT_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("user_id", LongType()),
        StructField("event", StringType()),
        StructField("count", LongType()),
    ]
)
COUNT_LATENESS = "30 minutes"
JOIN_LATENESS = "5 minutes"
# How long after posting an interaction still counts as engagement with the post.
ENGAGEMENT_SPAN = "INTERVAL 1 HOUR"
TOP_VIDEOS = 10
# Parts that a video's interactions of one hour are dealt into when they meet their post.
JOIN_PARTS = 4


def read_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "interactions")


def read_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "video_posts")


def read_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_profiles")


def profile_user_id(col: Column | str = "id") -> Column:
    """The user id a profile id stands for (64-bit), or NULL when it is not a number."""
    return lenient_int(col, 64)


def keyed_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with a numeric ``profile_user_id``; rows whose id is not a number drop out."""
    return profiles.withColumn("profile_user_id", profile_user_id("id")).where(
        F.col("profile_user_id").isNotNull()
    )


# ---------------------------------------------------------------- profile tables


def cleanse_profiles(profiles: DataFrame) -> DataFrame:
    """Typed profiles with a flag for users that own several profile rows.

    Duplicate detection counts rows per user id (partial aggregation, one row per
    user after the shuffle) and joins the counts back, instead of a window that
    would gather one id's rows in one task.
    """
    typed = profiles.select(
        "id",
        profile_user_id("id").alias("user_id"),
        "name",
        lenient_int("age").alias("age"),
        "gender",
    )
    counts = (
        typed.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return typed.join(counts, "user_id", "left").select(
        "id",
        "user_id",
        "name",
        "age",
        "gender",
        F.coalesce(F.col("_rows") > 1, F.lit(False)).alias("duplicate_user"),
    )


def write_cleansed(spark: SparkSession, profiles: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleansed table and the quarantine of non-numeric ids; return the table."""
    cleansed = cleanse_profiles(profiles)
    cleansed.write.mode("overwrite").parquet(f"{out_dir}/profiles")
    table = spark.read.parquet(f"{out_dir}/profiles")
    table.where(F.col("user_id").isNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return table


def age_groups(profiles: DataFrame) -> DataFrame:
    """Profiles per raw age text (no trimming or typing; NULL is one group)."""
    return profiles.groupBy("age").agg(F.count(F.lit(1)).alias("count"))


def age_groups_sql(spark: SparkSession, profiles: DataFrame, view: str = "user_profiles") -> DataFrame:
    """The same count through SQL over a registered view."""
    profiles.createOrReplaceTempView(view)
    return spark.sql(f"SELECT age, count(*) AS count FROM {view} GROUP BY age")


# ---------------------------------------------------------------- batch activity


def unmatched_users(interactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per user id without any matching profile: rows and first/last event time.

    Interactions are aggregated per user first (a hot user becomes one row per task
    before the shuffle), then anti-joined to the numeric profile ids. NULL user ids
    never match, so they form one row of their own.
    """
    per_user = interactions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    ids = keyed_profiles(profiles).select(F.col("profile_user_id").alias("user_id")).distinct()
    return per_user.join(ids, "user_id", "left_anti")


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per posted video with a post time (repeated rows are copies)."""
    return (
        posts.where(F.col("post_time").isNotNull())
        .groupBy("video_id")
        .agg(F.min("post_time").alias("post_time"), F.max_by("title", "post_time").alias("title"))
    )


def _in_first_hour(event_time: Column, post_time: Column) -> Column:
    return (event_time >= post_time) & (event_time <= post_time + F.expr(ENGAGEMENT_SPAN))


def first_interaction(interactions: DataFrame, posts: DataFrame) -> DataFrame:
    """Each posted video's first interaction within the hour after posting.

    Each task reduces the matches of a video to the earliest before they move on; if the
    posts are too many to broadcast, adaptive execution splits a hot video's join partition.
    """
    p = distinct_posts(posts).select("video_id", "post_time")
    matched = (
        interactions.select("video_id", "event_time")
        .join(p, "video_id")
        .where(_in_first_hour(F.col("event_time"), F.col("post_time")))
        .groupBy("video_id")
        .agg(F.min("event_time").alias("first_event_time"))
    )
    return p.join(matched, "video_id", "left").select(
        "video_id",
        "post_time",
        "first_event_time",
        (F.unix_timestamp("first_event_time") - F.unix_timestamp("post_time"))
        .cast("bigint")
        .alias("delay_seconds"),
    )


def hourly_video_counts(interactions: DataFrame) -> DataFrame:
    return (
        interactions.where(F.col("event_time").isNotNull() & F.col("video_id").isNotNull())
        .groupBy(tumbling("event_time", HOUR).start.alias("window_start"), "video_id")
        .agg(F.count(F.lit(1)).alias("interactions"))
    )


def top_videos(interactions: DataFrame, n: int = TOP_VIDEOS) -> DataFrame:
    """The ``n`` most interacted-with videos per hour; ties favour the greater id."""
    counts = hourly_video_counts(interactions)
    ranked = top_k(counts, [F.desc("interactions"), F.desc("video_id")], n, ["window_start"])
    return ranked.select("window_start", "rank", "video_id", "interactions")


# ---------------------------------------------------------------- streaming activity


def interaction_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_csv_stream(spark, folder, INTERACTION_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def post_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_csv_stream(spark, folder, POST_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def hourly_counts(stream: DataFrame, lateness: str = COUNT_LATENESS) -> DataFrame:
    """Rows per (hour window, user, exact event text); rows without a time are skipped."""
    return (
        stream.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy(tumbling("event_time", HOUR).alias("window"), "user_id", "event")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "user_id",
            "event",
            "count",
        )
    )


COUNT_KEYS = ["window_start", "user_id", "event"]


def ingest(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    schema: StructType,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append staged files to an output table, exactly once; return the table.

    ``file_name`` is the staged file's name. Files merged from several sources name each row's
    source themselves, in a column that ``schema`` then declares as ``file_name``.
    """
    named = "file_name" in schema.fieldNames()
    stream = read_csv_stream(
        spark, folder, schema, max_files_per_trigger=max_files_per_trigger, with_file_name=not named
    )
    append_files(stream, f"{out_dir}/table", f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/table").select(stream.columns)


def stream_hourly_counts(
    spark: SparkSession,
    interactions_folder: str,
    out_dir: str,
    *,
    lateness: str = COUNT_LATENESS,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> BatchLog:
    """Run the hourly counts in update mode; the log holds every batch's emissions."""
    counts = hourly_counts(interaction_stream(spark, interactions_folder, max_files_per_trigger), lateness)
    log = BatchLog(f"{out_dir}/emitted")
    with state_partitions(spark, partitions, closing_batch=False):
        log.run(counts, f"{out_dir}/checkpoint", output_mode="update")
    return log


def final_hourly_counts(spark: SparkSession, log: BatchLog) -> DataFrame:
    return log.latest(spark, COUNT_SCHEMA, COUNT_KEYS).select(
        "window_start", "window_end", "user_id", "event", "count"
    )


def emissions(spark: SparkSession, log: BatchLog) -> DataFrame:
    """Every row each micro-batch emitted, as the console sink would print it."""
    return log.read(spark, COUNT_SCHEMA).select(
        F.col("batch_id").cast("bigint"), "window_start", "window_end", "user_id", "event", "count"
    )


def stream_counts_with_profiles(
    spark: SparkSession,
    interactions_folder: str,
    profiles: DataFrame,
    out_dir: str,
    *,
    lateness: str = COUNT_LATENESS,
    partitions: int | None = None,
) -> DataFrame:
    """Hourly counts joined, after counting, to every matching static profile row.

    The join runs inside each micro-batch on the changed counts only; Spark picks its
    strategy from the size of the profiles.
    """
    counts = hourly_counts(interaction_stream(spark, interactions_folder), lateness)
    prof = keyed_profiles(profiles).select("profile_user_id", "id", "name", "age", "gender")
    joined = counts.join(prof, counts["user_id"] == prof["profile_user_id"]).drop("profile_user_id")
    log = BatchLog(f"{out_dir}/emitted")
    with state_partitions(spark, partitions, closing_batch=False):
        log.run(joined, f"{out_dir}/checkpoint", output_mode="update")
    return log.latest(spark, joined.schema, [*COUNT_KEYS, "id"]).select(
        "window_start", "window_end", "user_id", "event", "count", "id", "name", "age", "gender"
    )


def stream_counts_by_gender(
    spark: SparkSession,
    interactions_folder: str,
    profiles: DataFrame,
    out_dir: str,
    *,
    lateness: str = COUNT_LATENESS,
    partitions: int | None = None,
) -> DataFrame:
    """Rows per (hour window, profile gender); a row counts once per matching profile.

    The stream keeps one counter per (hour, user) - aggregated before any join, so
    raw rows never meet the profile table. The final step joins the latest counters
    to the static profiles and sums them per gender: a user with two matching
    profiles contributes its count to each.
    """
    stream = interaction_stream(spark, interactions_folder).where(
        F.col("event_time").isNotNull() & F.col("user_id").isNotNull()
    )
    per_user = (
        stream.withWatermark("event_time", lateness)
        .groupBy(tumbling("event_time", HOUR).alias("window"), "user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "user_id",
            "rows",
        )
    )
    log = BatchLog(f"{out_dir}/emitted")
    with state_partitions(spark, partitions, closing_batch=False):
        log.run(per_user, f"{out_dir}/checkpoint", output_mode="update")
    counters = log.latest(spark, per_user.schema, ["window_start", "user_id"])
    prof = keyed_profiles(profiles).select("profile_user_id", "gender")
    joined = counters.join(prof, counters["user_id"] == prof["profile_user_id"])
    return joined.groupBy("window_start", "gender").agg(
        F.first("window_end").alias("window_end"), F.sum("rows").cast("bigint").alias("count")
    ).select("window_start", "window_end", "gender", "count")


def stream_video_user_counts(
    spark: SparkSession,
    interactions_folder: str,
    out_dir: str,
    *,
    lateness: str = COUNT_LATENESS,
    partitions: int | None = None,
) -> DataFrame:
    """Hourly interactions and exact distinct users per video from the stream.

    The stream keeps one counter per (hour, video, user) in the state store - spread
    over all state partitions, so a hot video is many small keys rather than one
    large set. The per-video totals and distinct counts are a final aggregation
    over the latest counters.
    """
    stream = interaction_stream(spark, interactions_folder).where(F.col("event_time").isNotNull())
    per_user = (
        stream.withWatermark("event_time", lateness)
        .groupBy(tumbling("event_time", HOUR).alias("window"), "video_id", "user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "video_id",
            "user_id",
            "rows",
        )
    )
    log = BatchLog(f"{out_dir}/emitted")
    with state_partitions(spark, partitions, closing_batch=False):
        log.run(per_user, f"{out_dir}/checkpoint", output_mode="update")
    latest = log.latest(spark, per_user.schema, ["window_start", "video_id", "user_id"])
    return latest.groupBy("window_start", "video_id").agg(
        F.first("window_end").alias("window_end"),
        F.sum("rows").cast("bigint").alias("interactions"),
        F.count("user_id").alias("users"),
    ).select("window_start", "window_end", "video_id", "interactions", "users")


def stream_video_user_estimates(
    spark: SparkSession,
    interactions_folder: str,
    out_dir: str,
    *,
    lateness: str = COUNT_LATENESS,
    partitions: int | None = None,
) -> DataFrame:
    """Hourly interactions and sketched distinct users per video, in update mode."""
    stream = interaction_stream(spark, interactions_folder).where(
        F.col("event_time").isNotNull() & F.col("video_id").isNotNull()
    )
    agg = (
        stream.withWatermark("event_time", lateness)
        .groupBy(tumbling("event_time", HOUR).alias("window"), "video_id")
        .agg(
            F.count(F.lit(1)).alias("interactions"),
            state_distinct_estimate("user_id").alias("users_estimate"),
        )
        .select(F.col("window.start").alias("window_start"), "video_id", "interactions", "users_estimate")
    )
    log = BatchLog(f"{out_dir}/emitted")
    with state_partitions(spark, partitions, closing_batch=False):
        log.run(agg, f"{out_dir}/checkpoint", output_mode="update")
    return log.latest(spark, agg.schema, ["window_start", "video_id"]).select(
        "window_start", "video_id", "interactions", F.col("users_estimate").cast("bigint")
    )


def _hour_number(time: str) -> Column:
    """Hours from the epoch to the one that ``time`` is in."""
    return F.floor(F.unix_seconds(time) / 3600)


def interval_join(
    interactions: DataFrame,
    posts: DataFrame,
    lateness: str = JOIN_LATENESS,
    *,
    posts_watermarked: bool = False,
) -> DataFrame:
    """Interactions paired with their video's post within [post_time, post_time + 1 h].

    Both sides are watermarked, and the time range bounds how long each side's rows
    stay in the join state. A post meets only its video's interactions of the hour it was
    posted in and of the next one. Those of an hour are dealt into JOIN_PARTS parts, each with
    its own copy of the post, so that no task holds all of a popular video.
    """
    part = F.pmod(F.xxhash64("user_id", "event", "event_time"), F.lit(JOIN_PARTS)).cast("int")
    a = interactions.withWatermark("event_time", lateness)
    a = a.withColumn("hour", _hour_number("event_time")).withColumn("part", part).alias("a")
    if not posts_watermarked:
        posts = posts.withWatermark("post_time", lateness)
    posted = _hour_number("post_time")
    p = posts.withColumn("hour", F.explode(F.sequence(posted, posted + 1)))
    p = p.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1)))).alias("p")
    cond = (
        (F.col("a.video_id") == F.col("p.video_id"))
        & (F.col("a.hour") == F.col("p.hour"))
        & (F.col("a.part") == F.col("p.part"))
        & (F.col("a.event_time") >= F.col("p.post_time"))
        & (F.col("a.event_time") <= F.col("p.post_time") + F.expr(ENGAGEMENT_SPAN))
    )
    return a.join(p, cond, "inner").select(
        F.col("a.user_id").alias("user_id"),
        F.col("a.video_id").alias("video_id"),
        F.col("a.event").alias("event"),
        F.col("a.event_time").alias("event_time"),
        F.col("p.title").alias("title"),
        F.col("p.post_time").alias("post_time"),
    )


def stream_interval_join(
    spark: SparkSession,
    interactions_folder: str,
    posts_folder: str,
    out_dir: str,
    *,
    lateness: str = JOIN_LATENESS,
    dedupe_posts: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Run the stream-stream interval join in append mode into a file table."""
    posts = post_stream(spark, posts_folder).drop("file_name")
    if dedupe_posts:
        posts = posts.withWatermark("post_time", lateness).dropDuplicates(
            ["video_id", "title", "post_time"]
        )
    pairs = interval_join(
        interaction_stream(spark, interactions_folder).drop("file_name"),
        posts,
        lateness,
        posts_watermarked=dedupe_posts,
    )
    with state_partitions(spark, partitions, closing_batch=False):
        append_files(pairs, f"{out_dir}/pairs", f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/pairs")


def engagement(pairs: DataFrame) -> DataFrame:
    """Matched interactions and distinct users per video and event text."""
    return pairs.groupBy("video_id", "event").agg(
        F.count(F.lit(1)).alias("interactions"), F.countDistinct("user_id").alias("users")
    )


# ---------------------------------------------------------------- jobs over a tables folder


def unmatched_activity_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_users(read_interactions(spark, tables_dir), read_profiles(spark, tables_dir))


def post_to_first_interaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_interaction(read_interactions(spark, tables_dir), read_posts(spark, tables_dir))


def top_videos_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_videos(read_interactions(spark, tables_dir))


def age_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_groups(read_profiles(spark, tables_dir))


def age_group_count_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_groups_sql(spark, read_profiles(spark, tables_dir))


def user_profile_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed profiles, written with their quarantine under the shared root."""
    from featureflow.session import work_path

    return write_cleansed(spark, read_profiles(spark, tables_dir), work_path(spark, "profiles"))
