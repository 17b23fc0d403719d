import datetime as dt
import os

import pytest

from featureflow.plans import interaction_tables
from featureflow.plans.interaction_tables import LANDED_SCHEMA
from featureflow.streaming import parted_table
from featureflow.streaming.parted_table import PartedTable

UTC = dt.timezone.utc


def at(text):
    """A time of October 2021, as 'day hour:minute:second'."""
    return dt.datetime.strptime(f"2021-10-{text}", "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC) if text else None


def land(spark, tables, name, arrival, rows):
    """One more file of made-up interactions: (user, video, event, time)."""
    rows = [(u, v, e, at(t), name, at(arrival)) for u, v, e, t in rows]
    frame = spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1)
    frame.write.mode("append").parquet(f"{tables}/interactions.parquet")


def session_rows(df):
    clock = "%d %H:%M:%S"
    return sorted((r.user_id, r.session_start.astimezone(UTC).strftime(clock), r.session_end.astimezone(UTC).strftime(clock),
                   r.interactions, r.videos) for r in df.collect())


def test_sessions_end_after_more_than_half_an_hour(spark, scratch):
    land(spark, scratch, "a", "02 00:00:00", [
        (1, 7, "Like", "01 23:50:00"), (1, None, "x", "02 00:20:00"), (1, 7, None, "02 00:20:00"),  # exactly 30 minutes
        (1, 8, "Like", "02 00:50:01"),  # one second more
        (2, 1, "Like", "01 05:00:00"), (None, 1, "Like", "01 05:00:00"), (2, 1, "Like", None),
    ])
    found = interaction_tables.stream_sessions(spark, scratch, f"{scratch}/out", partitions=2)
    assert session_rows(found) == [
        (1, "01 23:50:00", "02 00:20:00", 3, 1), (1, "02 00:50:01", "02 00:50:01", 1, 1),
        (2, "01 05:00:00", "01 05:00:00", 1, 1),
    ]


def test_late_row_joins_two_sessions_after_a_restart(spark, scratch):
    land(spark, scratch, "a", "01 12:00:00", [(1, 1, "Like", "01 10:00:00"), (1, 2, "Like", "01 10:50:00")])
    first = interaction_tables.stream_sessions(spark, scratch, f"{scratch}/out", partitions=2)
    assert len(session_rows(first)) == 2
    land(spark, scratch, "b", "01 12:00:00", [(1, 1, "Like", "01 10:25:00"), (1, 2, "Like", "01 10:50:00")])
    for _ in range(2):  # the second start finds nothing new
        again = interaction_tables.stream_sessions(spark, scratch, f"{scratch}/out", partitions=2)
        assert session_rows(again) == [(1, "01 10:00:00", "01 10:50:00", 4, 2)]


def test_clean_interactions_and_quarantine(spark, scratch):
    run = lambda: interaction_tables.stream_clean_interactions(spark, scratch, f"{scratch}/out", max_files_per_trigger=1)
    bad = [(1, 1, "Share", "01 10:00:00"), (1, 1, "Lіke", "01 10:00:00"), (1, 1, "LiKe", "01 10:00:00"), (1, 1, "\tLike", "01 10:00:00"),
           (None, 1, "Like", "01 10:00:00"), (1, 1, "Like", None), (1, None, "Like", "01 10:00:00"), (1, 1, None, "01 10:00:00")]
    land(spark, scratch, "a", "01 10:05:00", [(1, 1, "Like", "01 10:00:00"), (1, 1, "  liKE ", "01 10:00:00"), *bad, bad[0]])
    run()
    # A copy that lands days later changes nothing.
    land(spark, scratch, "b", "07 00:00:00", [(1, 1, "LIKE", "01 10:00:00"), (1, 1, "forward ", "01 10:00:00"), bad[0]])
    for _ in range(2):
        clean, quarantine = run()
        assert sorted((r.user_id, r.video_id, r.event, r.event_time.astimezone(UTC)) for r in clean.collect()) == [
            (1, 1, "Forward", at("01 10:00:00")), (1, 1, "Like", at("01 10:00:00"))]
        assert sorted(r.event or "" for r in quarantine.collect()) == sorted([b[2] or "" for b in bad] + ["Share", "Share"])


def days_of(df):
    return sorted((r.arrival_time.astimezone(UTC).day, r.user_id) for r in df.collect())


def test_latest_days_stay_and_storage_follows_them(spark, scratch, monkeypatch):
    monkeypatch.setattr(parted_table, "FANOUT", 3)
    sizes = []
    for n in range(15):  # three files a day
        day = f"{n // 3 + 1:02}"
        land(spark, scratch, f"f{n:02}", f"{day} 0{n % 3}:00:00", [(n, 1, "Like", "09 00:00:00"), (n, None, None, None)])
        table = interaction_tables.stream_latest_days(spark, scratch, f"{scratch}/out")
        sizes.append(sum(len(files) for path, _, files in os.walk(f"{scratch}/out/table") if "_part=" in path))
    assert days_of(table) == sorted((n // 3 + 1, n) for n in range(6, 15) for _ in range(2))
    assert max(sizes[9:]) <= max(sizes[:9])
    assert days_of(interaction_tables.stream_latest_days(spark, scratch, f"{scratch}/out")) == days_of(table)
    # A day that has expired doesn't come back with a late file.
    land(spark, scratch, "late", "02 09:00:00", [(99, 1, "Like", "06 00:00:00")])
    assert days_of(interaction_tables.stream_latest_days(spark, scratch, f"{scratch}/out")) == days_of(table)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("job", ["stream_sessions", "stream_clean_interactions", "stream_latest_days"])
def test_a_stop_before_the_commit_changes_nothing(spark, scratch, monkeypatch, job):
    def result(out):
        found = getattr(interaction_tables, job)(spark, scratch, f"{scratch}/{out}")
        return sorted(map(str, (found[0] if isinstance(found, tuple) else found).collect()))

    rows = [(u, u % 3, "Like", f"01 10:0{u % 3}:00") for u in range(9)]
    land(spark, scratch, "a", "01 13:00:00", rows[:6])
    result("stopped")
    land(spark, scratch, "b", "01 14:00:00", rows[3:])
    with monkeypatch.context() as patch:
        # The rows of the second batch are written, but the manifest isn't.
        def stop(*_):
            raise Stopped

        patch.setattr(parted_table.json, "dumps", stop)
        with pytest.raises(Exception):
            result("stopped")
    assert result("stopped") == result("whole")


def test_part_table_reads_and_rewrites_only_touched_parts(spark, scratch):
    from pyspark.sql import functions as F

    frame = lambda rows: spark.createDataFrame(rows, "k long, v long")
    table = PartedTable(spark, f"{scratch}/t", frame([]).schema, F.coalesce(F.col("k") % 3, F.lit(9)).cast("string"))
    table.upsert(frame([(0, 1), (1, 1), (2, 1), (None, 1)]), 0, ["k"])
    table.upsert(frame([(1, 2), (4, 2), (None, 2)]), 1, ["k"])
    assert table.manifest() == {"0": [[0, 0]], "1": [[1, 0]], "2": [[0, 0]], "9": [[1, 0]]}
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted([(0, 1), (1, 2), (2, 1), (4, 2), (None, 2)], key=str)
    assert all("_part=1" in file for file in table.read(["1", "7"]).inputFiles())
    table.upsert(frame([(1, 2), (4, 2), (None, 2)]), 1, ["k"])  # the same batch once more
    assert table.read().count() == 5
    table.append(frame([]), 2)
    table.append(frame([]), 3)
    assert table.superseded() == [] and not os.path.exists(f"{scratch}/t/piece=0/_part=1")
