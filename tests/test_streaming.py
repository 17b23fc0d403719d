import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from featureflow.plans import activity, telemetry
from staged import INTERACTION_HEADER, POST_HEADER, write_files

UTC = dt.timezone.utc


def _counts(spark, log):
    rows = activity.final_hourly_counts(spark, log).collect()
    return sorted((r["window_start"].astimezone(UTC).strftime("%H:%M"), r["user_id"], r["event"], r["count"]) for r in rows)


def test_late_rows_follow_the_lagging_watermark(spark, scratch):
    # Made-up events, one file per micro-batch; 30-minute delay on one-hour windows.
    src = os.path.join(scratch, "in")
    day = "2021-10-01"
    write_files(src, [
        ("f0.csv", INTERACTION_HEADER, [f"1,1,Like,{day} 00:10:00"]),
        ("f1.csv", INTERACTION_HEADER, [f"1,1,Like,{day} 02:00:00"]),
        ("f2.csv", INTERACTION_HEADER, [f"1,1,Like,{day} 00:20:00"]),
        ("f3.csv", INTERACTION_HEADER, [f"1,1,Like,{day} 00:30:00", f"1,1,Like,{day} 01:05:00"]),
    ])
    log = activity.stream_hourly_counts(spark, src, os.path.join(scratch, "out"), max_files_per_trigger=1, partitions=2)
    assert _counts(spark, log) == [("00:00", 1, "Like", 2), ("01:00", 1, "Like", 1), ("02:00", 1, "Like", 1)]
    emitted = activity.emissions(spark, log).collect()
    assert sorted(r["batch_id"] for r in emitted) == [0, 1, 2, 3]


def _state_files(out):
    return [os.path.join(d, f) for d, _, files in os.walk(os.path.join(out, "checkpoint", "state")) for f in files]


def test_open_groups_are_kept_on_disk(spark, scratch):
    # Made-up events.
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    write_files(src, [("a.csv", INTERACTION_HEADER, ["1,1,Like,2021-10-01 01:00:00"])])
    activity.stream_hourly_counts(spark, src, out, partitions=2)
    assert any(name.endswith(".sst") for name in _state_files(out))


def test_user_estimates_keep_little_state_for_small_groups(spark, scratch):
    # Made-up events: 4,000 videos with one or two users each, and one video with 3,000.
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    rows = [f"{(v * 7919 + u * 104729) % 1000003},{v},Like,2021-10-01 01:00:00" for v in range(4000) for u in range(1 + v % 2)]
    rows += [f"{u},9999,Like,2021-10-01 01:00:00" for u in range(3000)] + [",5000,Like,2021-10-01 01:00:00"]
    write_files(src, [("a.csv", INTERACTION_HEADER, rows)])
    found = activity.stream_video_user_estimates(spark, src, out, partitions=2).collect()
    users = {r["video_id"]: r["users_estimate"] for r in found}
    assert abs(users.pop(9999) - 3000) <= 150 and users.pop(5000) == 0
    assert users == {v: 1 + v % 2 for v in range(4000)}
    assert sum(map(os.path.getsize, _state_files(out))) < 4000 * 200


def test_merged_files_name_their_sources(spark, scratch):
    # Made-up events.
    src = os.path.join(scratch, "in")
    write_files(src, [("m.csv", INTERACTION_HEADER + ",file_name", ["1,1,Like,2021-10-01 01:00:00,a.csv", "2,1,Like,2021-10-01 01:00:00,b.csv"])])
    schema = StructType([*activity.INTERACTION_SCHEMA, StructField("file_name", StringType())])
    table = activity.ingest(spark, src, os.path.join(scratch, "out"), schema)
    assert table.columns == schema.fieldNames()
    assert sorted((r["user_id"], r["file_name"]) for r in table.collect()) == [(1, "a.csv"), (2, "b.csv")]


def test_restart_resumes_without_double_counting(spark, scratch):
    # Made-up events in order; the second run sees two more files.
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    rows = [f"{u},{v},{e},2021-10-01 0{h}:1{u}:00" for u, v, e, h in
            [(1, 1, "Like", 1), (2, 1, "Like", 1), (1, 2, "Comment", 1), (1, 1, "Like", 2),
             (3, 3, "Forward", 2), (1, 1, "Like", 3), (2, 2, "Like", 3), (2, 2, "Like", 3)]]
    write_files(src, [("a.csv", INTERACTION_HEADER, rows[:2]), ("b.csv", INTERACTION_HEADER, rows[2:4])])
    activity.stream_hourly_counts(spark, src, out, partitions=2)
    write_files(src, [("c.csv", INTERACTION_HEADER, rows[4:6]), ("d.csv", INTERACTION_HEADER, rows[6:])])
    log = activity.stream_hourly_counts(spark, src, out, partitions=2)
    got = _counts(spark, log)
    assert got == [("01:00", 1, "Comment", 1), ("01:00", 1, "Like", 1), ("01:00", 2, "Like", 1),
                   ("02:00", 1, "Like", 1), ("02:00", 3, "Forward", 1), ("03:00", 1, "Like", 1),
                   ("03:00", 2, "Like", 2)]
    assert sum(c for *_, c in got) == len(rows)


def test_interval_join_bounds_are_inclusive(spark, scratch):
    # Made-up post at 09:10 and interactions around the one-hour bound.
    posts, acts = os.path.join(scratch, "posts"), os.path.join(scratch, "acts")
    write_files(posts, [("p.csv", POST_HEADER, ['7,"title, with comma",2021-10-01 09:10:00', '8,,2021-10-01 09:00:00'])])
    times = ["09:09:59", "09:10:00", "10:10:00", "10:10:01"]
    write_files(acts, [("a.csv", INTERACTION_HEADER, [f"{i},7,Like,2021-10-01 {t}" for i, t in enumerate(times)] + [",8,Like,2021-10-01 09:30:00"])])
    pairs = activity.stream_interval_join(spark, acts, posts, os.path.join(scratch, "out"), partitions=2).collect()
    got = sorted(((r["user_id"], r["title"]) for r in pairs), key=lambda t: (t[0] is not None, t[0] or 0))
    # Video 8's title cell is unquoted and empty, so NULL; a NULL user id still pairs.
    assert got == [(None, None), (1, "title, with comma"), (2, "title, with comma")]


def test_popular_video_pairs_with_every_post_row(spark, scratch):
    # Made-up input: one video has nearly all interactions, some repeated, and its post came twice.
    posts, acts = os.path.join(scratch, "posts"), os.path.join(scratch, "acts")
    write_files(posts, [("p.csv", POST_HEADER, ["7,t,2021-10-01 09:00:00"] * 2 + ["8,u,2021-10-01 09:00:00"])])
    rows = [f"{i % 50},7,Like,2021-10-01 09:{i % 50:02}:00" for i in range(200)] + ["1,8,Like,2021-10-01 09:30:00"]
    write_files(acts, [("a.csv", INTERACTION_HEADER, rows)])
    pairs = activity.stream_interval_join(spark, acts, posts, os.path.join(scratch, "out"), partitions=2)
    assert {r["video_id"]: r["count"] for r in pairs.groupBy("video_id").count().collect()} == {7: 400, 8: 1}


def test_join_resumes_over_the_turn_of_an_hour(spark, scratch):
    # Made-up input: the post and its later interactions arrive in different runs.
    posts, acts, out = (os.path.join(scratch, name) for name in ("posts", "acts", "out"))
    write_files(posts, [("p.csv", POST_HEADER, ["7,t,2021-10-01 09:50:00"])])
    write_files(acts, [("a.csv", INTERACTION_HEADER, ["1,7,Like,2021-10-01 09:55:00", "2,7,Like,2021-10-01 09:49:59"])])
    activity.stream_interval_join(spark, acts, posts, out, partitions=2)
    write_files(acts, [("b.csv", INTERACTION_HEADER, ["3,7,Like,2021-10-01 10:50:00", "4,7,Like,2021-10-01 10:50:01"])])
    pairs = activity.stream_interval_join(spark, acts, posts, out, partitions=2)
    assert sorted(r["user_id"] for r in pairs.collect()) == [1, 3]
    assert not any("left-key" in name for name in _state_files(out))  # one store, not four


def test_a_post_meets_only_interactions_of_near_hours(spark, capsys):
    # Made-up rows.
    acts = spark.createDataFrame([(1, 7, "Like", dt.datetime(2021, 10, 1, 9))], activity.INTERACTION_SCHEMA)
    posts = spark.createDataFrame([(7, "t", dt.datetime(2021, 10, 1, 9))], activity.POST_SCHEMA)
    activity.interval_join(acts, posts).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [" in line]
    assert joins and all("hour#" in line for line in joins)


def test_counts_of_one_batch_are_read_as_they_are(spark, scratch, capsys):
    # Made-up events.
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    write_files(src, [("a.csv", INTERACTION_HEADER, ["1,1,Like,2021-10-01 01:00:00"] * 2)])
    log = activity.stream_hourly_counts(spark, src, out, partitions=2)
    activity.final_hourly_counts(spark, log).explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert _counts(spark, log) == [("01:00", 1, "Like", 2)]


def test_title_with_a_line_break_stays_one_row(spark, scratch):
    # Made-up posts.
    posts = os.path.join(scratch, "posts")
    write_files(posts, [("p.csv", POST_HEADER, ['7,"two\nlines",2021-10-01 09:10:00', "8,one,2021-10-01 09:00:00"])])
    table = activity.ingest(spark, posts, os.path.join(scratch, "out"), activity.POST_SCHEMA)
    assert sorted((r["video_id"], r["title"]) for r in table.collect()) == [(7, "two\nlines"), (8, "one")]


def test_no_title_reads_as_null(spark, scratch):
    # Made-up titles that some loaders take for NULL.
    posts = os.path.join(scratch, "posts")
    write_files(posts, [("p.csv", POST_HEADER, ["1,\\N,2021-10-01 09:10:00", '2,"",2021-10-01 09:00:00', "3,,2021-10-01 09:00:00", "4,null,2021-10-01 09:00:00"])])
    table = activity.ingest(spark, posts, os.path.join(scratch, "out"), activity.POST_SCHEMA)
    assert {r["video_id"]: r["title"] for r in table.collect()} == {1: "\\N", 2: "", 3: None, 4: "null"}


def _samples(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    df = pd.DataFrame(rows, columns=["client_id", "ts", "cpu_load", "free_bytes", "total_bytes"])
    df["ts"] = pd.to_datetime(df["ts"], utc=True)
    path = os.path.join(folder, name)
    df.to_parquet(path, index=False, coerce_timestamps="us")
    stamp = 1_600_000_000 + 10 * len(os.listdir(folder))
    os.utime(path, (stamp, stamp))


def test_latest_usage_never_moves_backwards(spark, scratch):
    # Made-up samples; the second file holds a late sample for h1.
    src = os.path.join(scratch, "samples")
    _samples(src, "s0.parquet", [("h1", "2021-10-01 10:00:00", 0.1, 6, 8), ("h2", "2021-10-01 09:00:00", 0.2, 0, 0)])
    _samples(src, "s1.parquet", [("h1", "2021-10-01 09:00:00", 0.9, 1, 8), ("h2", "2021-10-01 11:00:00", 0.3, 2, 8)])
    out = telemetry.stream_latest_usage(spark, src, os.path.join(scratch, "out"), max_files_per_trigger=1)
    got = {r["client_id"]: (r["ts"].astimezone(UTC).hour, r["cpu_pct"], r["mem_pct"]) for r in out.collect()}
    assert got["h1"][0] == 10 and abs(got["h1"][1] - 10.0) < 1e-9 and got["h1"][2] == 25.0
    assert got["h2"][0] == 11 and got["h2"][2] == 75.0


def test_publish_routes_by_topic_and_reports_deliveries(spark, scratch):
    # Made-up samples: NaN load and zero total make no message.
    src = os.path.join(scratch, "samples")
    _samples(src, "s0.parquet", [("h1", "2021-10-01 10:00:00", 0.5, 2, 8), ("h1", "2021-10-01 10:00:02", float("nan"), 0, 0),
                                 ("h2", "2021-10-01 10:00:00", 0.0001, 8, 8)])
    sink = os.path.join(scratch, "sink")
    telemetry.publish(spark, src, sink, os.path.join(scratch, "ckpt"))
    telemetry.publish(spark, src, sink, os.path.join(scratch, "ckpt"))
    msgs = telemetry.read_published(spark, sink)
    assert sorted(os.listdir(sink))[-2:] == ["topic=cpu-monitor", "topic=mem-monitor"]
    got = sorted((r["topic"], r["key"], float(r["value"])) for r in msgs.collect())
    assert got == [("cpu-monitor", "h1", 50.0), ("cpu-monitor", "h2", 0.01), ("mem-monitor", "h1", 75.0), ("mem-monitor", "h2", 0.0)]
    report = {(r["topic"], r["key"]): r["messages"] for r in telemetry.delivery_counts(msgs).collect()}
    assert report == {("cpu-monitor", "h1"): 1, ("cpu-monitor", "h2"): 1, ("mem-monitor", "h1"): 1, ("mem-monitor", "h2"): 1}
