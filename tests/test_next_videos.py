import datetime as dt
import random
from collections import defaultdict

from featureflow.plans import next_videos

START = dt.datetime(2021, 10, 1, tzinfo=dt.timezone.utc)


def suggestions(spark, rows, n=10):
    frame = spark.createDataFrame([(u, v, None if t is None else START + dt.timedelta(hours=t)) for u, v, t in rows],
                                  "user_id long, video_id long, event_time timestamp")
    return sorted(map(tuple, next_videos.suggestions(frame, n).collect()))


def test_moves_of_few_users(spark):
    # Made-up rows: user 1 goes 5, 5, 7 at one time, then 5 a day later; user 2 goes 5, 8.
    rows = [(1, 5, 0), (1, 5, 1), (1, 7, 1), (1, 7, 1), (1, 5, 30), (2, 5, 0), (2, 8, 99), (3, 9, 0),
            (None, 5, 0), (1, None, 2), (1, 9, None)]
    assert suggestions(spark, rows) == [(5, 1, 8, 1), (5, 2, 7, 1), (7, 1, 5, 1)]
    assert suggestions(spark, rows, 1) == [(5, 1, 8, 1), (7, 1, 5, 1)]


def test_plain_count_over_random_rows(spark):
    r = random.Random(2)
    rows = [(min(r.randint(1, 9), 4), r.randint(1, 5), r.randint(0, 100)) for _ in range(400)]
    users = defaultdict(set)
    for user in range(1, 5):
        own = sorted({(t, v) for u, v, t in rows if u == user})
        for (_, a), (_, b) in zip(own, own[1:]):
            if a != b:
                users[a, b].add(user)
    expected = []
    for video in range(1, 6):
        ranked = sorted(((len(found), b) for (a, b), found in users.items() if a == video), reverse=True)
        expected += [(video, rank, b, n) for rank, (n, b) in enumerate(ranked, 1)]
    assert suggestions(spark, rows) == sorted(expected)
