"""Reference SQL for the interaction jobs, over the ``interactions``,
``video_posts`` and ``user_profiles`` views. Streamed jobs equal these batch
queries when no row is late."""

from featureflow.plans.sql_common import hour_start_sql, lenient_int_sql

_PROFILES = f"SELECT *, {lenient_int_sql('id', 'BIGINT')} AS profile_user_id FROM user_profiles"

INGEST_INTERACTIONS_SQL = "SELECT user_id, video_id, event, event_time, file_name FROM interactions"

INGEST_POSTS_SQL = "SELECT video_id, title, post_time, file_name FROM video_posts"

HOURLY_ACTIVITY_COUNTS_SQL = f"""
SELECT {hour_start_sql("event_time")} AS window_start,
       {hour_start_sql("event_time")} + INTERVAL 1 HOUR AS window_end,
       user_id, event, count(*) AS count
FROM interactions WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

HOURLY_ACTIVITY_WITH_PROFILES_SQL = f"""
SELECT c.window_start, c.window_end, c.user_id, c.event, c.count, p.id, p.name, p.age, p.gender
FROM ({HOURLY_ACTIVITY_COUNTS_SQL}) c JOIN ({_PROFILES}) p ON c.user_id = p.profile_user_id
"""

HOURLY_ACTIVITY_BY_GENDER_SQL = f"""
SELECT {hour_start_sql("i.event_time")} AS window_start,
       {hour_start_sql("i.event_time")} + INTERVAL 1 HOUR AS window_end,
       p.gender, count(*) AS count
FROM interactions i JOIN ({_PROFILES}) p ON i.user_id = p.profile_user_id
WHERE i.event_time IS NOT NULL
GROUP BY 1, 2, 3
"""

VIDEO_INTERACTION_JOIN_SQL = """
SELECT i.user_id, i.video_id, i.event, i.event_time, p.title, p.post_time
FROM interactions i JOIN video_posts p
  ON i.video_id = p.video_id
 AND i.event_time >= p.post_time AND i.event_time <= p.post_time + INTERVAL 1 HOUR
"""

FIRST_HOUR_ENGAGEMENT_SQL = """
SELECT i.video_id, i.event, count(*) AS interactions, count(DISTINCT i.user_id) AS users
FROM interactions i
JOIN (SELECT DISTINCT video_id, title, post_time FROM video_posts) p
  ON i.video_id = p.video_id
 AND i.event_time >= p.post_time AND i.event_time <= p.post_time + INTERVAL 1 HOUR
GROUP BY 1, 2
"""

VIDEO_HOURLY_POPULARITY_SQL = f"""
SELECT {hour_start_sql("event_time")} AS window_start,
       {hour_start_sql("event_time")} + INTERVAL 1 HOUR AS window_end,
       video_id, count(*) AS interactions, count(DISTINCT user_id) AS users
FROM interactions WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
"""

UNMATCHED_ACTIVITY_USERS_SQL = f"""
SELECT user_id, count(*) AS n_rows, min(event_time) AS first_event, max(event_time) AS last_event
FROM interactions i
WHERE NOT EXISTS (SELECT 1 FROM ({_PROFILES}) p WHERE p.profile_user_id = i.user_id)
GROUP BY user_id
"""

USER_PROFILE_CLEANSE_SQL = f"""
SELECT id, user_id, name, {lenient_int_sql("age")} AS age, gender,
       coalesce(user_id IS NOT NULL AND count(*) OVER (PARTITION BY user_id) > 1, false) AS duplicate_user
FROM (SELECT *, {lenient_int_sql("id", "BIGINT")} AS user_id FROM user_profiles)
"""

POST_TO_FIRST_INTERACTION_SQL = """
WITH p AS (SELECT video_id, min(post_time) AS post_time FROM video_posts
           WHERE post_time IS NOT NULL GROUP BY video_id),
     f AS (SELECT p.video_id, min(i.event_time) AS first_event_time
           FROM p JOIN interactions i ON i.video_id = p.video_id
            AND i.event_time >= p.post_time AND i.event_time <= p.post_time + INTERVAL 1 HOUR
           GROUP BY p.video_id)
SELECT p.video_id, p.post_time, f.first_event_time,
       CAST(epoch(f.first_event_time) - epoch(p.post_time) AS BIGINT) AS delay_seconds
FROM p LEFT JOIN f USING (video_id)
"""

TOP_VIDEOS_PER_HOUR_SQL = f"""
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY interactions DESC, video_id DESC) AS INTEGER)
         AS rank,
       video_id, interactions
FROM (SELECT {hour_start_sql("event_time")} AS window_start, video_id, count(*) AS interactions
      FROM interactions WHERE event_time IS NOT NULL AND video_id IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 10
"""

AGE_GROUP_COUNT_SQL = "SELECT age, count(*) AS count FROM user_profiles GROUP BY age"
