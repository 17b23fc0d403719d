"""Library queries against their reference SQL, on sf0.01 and on the odd tables."""

import pytest

import frames
from featureflow.plans import alerts, interaction_tables, next_videos, reach, search, watermarks
from featureflow.plans import activity, activity_sql, houses, houses_sql, telemetry, telemetry_sql, text, text_sql

CASES = {
    "house_column_quality": (houses.house_column_quality, houses_sql.HOUSE_COLUMN_QUALITY_SQL),
    "train_test_split": (houses.train_test_split, houses_sql.TRAIN_TEST_SPLIT_SQL),
    "feature_min_max": (houses.feature_min_max, houses_sql.FEATURE_MIN_MAX_SQL),
    "min_max_scaled_features": (houses.min_max_scaled_features, houses_sql.MIN_MAX_SCALED_FEATURES_SQL),
    "category_index": (houses.category_index, houses_sql.CATEGORY_INDEX_SQL),
    "one_hot_vectors": (houses.one_hot_vectors, houses_sql.ONE_HOT_VECTORS_SQL),
    "bedroom_buckets": (houses.bedroom_bucket_table, houses_sql.BEDROOM_BUCKETS_SQL),
    "price_by_bedroom_bucket": (houses.price_by_bedroom_bucket, houses_sql.PRICE_BY_BEDROOM_BUCKET_SQL),
    "numeric_feature_vectors": (houses.numeric_feature_vectors, houses_sql.NUMERIC_FEATURE_VECTORS_SQL),
    "unmatched_activity_users": (activity.unmatched_activity_users, activity_sql.UNMATCHED_ACTIVITY_USERS_SQL),
    "user_profile_cleanse": (activity.user_profile_cleanse, activity_sql.USER_PROFILE_CLEANSE_SQL),
    "post_to_first_interaction": (activity.post_to_first_interaction, activity_sql.POST_TO_FIRST_INTERACTION_SQL),
    "top_videos_per_hour": (activity.top_videos_per_hour, activity_sql.TOP_VIDEOS_PER_HOUR_SQL),
    "age_group_count": (activity.age_group_count, activity_sql.AGE_GROUP_COUNT_SQL),
    "age_group_count_sql": (activity.age_group_count_sql, activity_sql.AGE_GROUP_COUNT_SQL),
    "cpu_usage_pct": (telemetry.cpu_usage_pct, telemetry_sql.CPU_USAGE_SQL),
    "memory_usage_pct": (telemetry.memory_usage_pct, telemetry_sql.MEMORY_USAGE_SQL),
    "host_sample_validation": (telemetry.host_sample_validation, telemetry_sql.HOST_SAMPLE_VALIDATION_SQL),
    "word_count": (text.word_count, text_sql.WORD_COUNT_SQL),
    "word_count_per_file": (text.word_count_per_file, text_sql.WORD_COUNT_PER_FILE_SQL),
    "tokenize_lines": (text.tokenize_lines, text_sql.TOKENIZE_LINES_SQL),
    "text_search_index": (search.text_search_index, search.TEXT_SEARCH_INDEX_SQL),
    "host_high_cpu_periods": (alerts.host_high_cpu_periods, alerts.HOST_HIGH_CPU_PERIODS_SQL),
    "host_outages": (alerts.host_outages, alerts.HOST_OUTAGES_SQL),
    "video_reach_forecast": (reach.video_reach_forecast, reach.VIDEO_REACH_FORECAST_SQL),
    "watermark_loss_report": (watermarks.watermark_loss_report, watermarks.WATERMARK_LOSS_REPORT_SQL),
    "next_videos": (next_videos.next_videos, next_videos.NEXT_VIDEOS_SQL),
    "user_sessions": (interaction_tables.user_sessions, interaction_tables.USER_SESSIONS_SQL),
    "interaction_cleanse": (interaction_tables.interaction_cleanse, interaction_tables.INTERACTION_CLEANSE_SQL),
    "top_words": (text.top_words, text_sql.TOP_WORDS_SQL),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, name, which):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    job, sql = CASES[name]
    df = job(spark, folder)
    got = frames.rows_of_spark(df)
    expected = frames.rows_of_duck(frames.duck(folder), sql, df.columns)
    assert not frames.diff(got, expected), frames.diff(got, expected)
