import datetime as dt

from featureflow.plans.interaction_tables import LANDED_SCHEMA
from featureflow.plans.reach import reach_forecast
from featureflow.plans.watermarks import watermark_losses

DAY = dt.datetime(2021, 10, 3, tzinfo=dt.timezone.utc)
POSTS = "video_id long, title string, post_time timestamp"


def hours(n):
    return DAY + dt.timedelta(hours=n)


def interactions(spark, rows):
    """Made-up (video, event hour, file, arrival hour) rows."""
    return spark.createDataFrame(
        [(1, v, "Like", None if t is None else hours(t), f, hours(a)) for v, t, f, a in rows], LANDED_SCHEMA
    )


def test_rows_are_late_against_earlier_files_only(spark):
    rows = [(1, 5, "a", 6), (1, 1, "a", 6),  # nothing landed before, so neither is late
            (1, 5, "b", 6), (1, 3.5, "b", 6), (1, None, "b", 6),  # at the newest time; 90 minutes behind, its hour over for 60
            (1, 9, "c", 9), (1, 4, "d", 9), (1, 4, "d", 9)]
    found = watermark_losses(interactions(spark, rows), [0, 60, 90, 91, 300]).collect()
    assert [tuple(r) for r in found] == [(0, 7, 4, 3), (60, 7, 3, 3), (90, 7, 3, 2), (91, 7, 2, 2), (300, 7, 2, 0)]
    assert [tuple(r) for r in watermark_losses(interactions(spark, []), [5]).collect()] == [(5, 0, 0, 0)]


def test_forecast_is_a_line_through_finished_days(spark):
    posts = [(1, "", hours(-40)), (1, "", hours(-40)), (2, "", hours(-24)), (3, "", hours(-23)), (4, "", hours(-1)),
             (5, "", hours(-0.5)), (6, "", None), (7, "", hours(1))]
    rows = [(1, -40), (1, -39), (1, -16), (1, -15.9), (1, -41),  # 2 in the hour, 3 in the day
            (2, -24), (2, -20), (2, -1), (2, 0), (2, 0.1),  # 1 and 4
            *[(3, -22.5)] * 4, (3, 1), (3, 1.1), (6, 0), (None, 0), (4, None)]
    table = interactions(spark, [(v, t, "a", 9) for v, t in rows])
    found = lambda rows=table, posts=posts: [
        (r.video_id, r.first_hour, r.forecast, r.first_day)
        for r in reach_forecast(spark.createDataFrame(posts, POSTS), rows).orderBy("video_id").collect()]
    assert found() == [(3, 4, 1.0, 5), (4, 0, 5.0, 0)]  # 5 less 1 for each in the first hour
    # What comes after the day of the forecast changes no forecast.
    later = table.unionByName(interactions(spark, [(v, 2, "a", 9) for v in (1, 2, 3, 4)]))
    assert [r[2] for r in found(later)] == [1.0, 5.0]
    assert found(posts=[p for p in posts if p[0] != 1]) == [(3, 4, 4.0, 5), (4, 0, 4.0, 0)]  # one video: a level line
    assert found(posts=posts[3:]) == [(3, 4, None, 5), (4, 0, None, 0)]
    assert found(posts=[]) == []
