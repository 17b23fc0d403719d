import datetime as dt

from featureflow.plans import alerts
from featureflow.plans.telemetry import SAMPLE_SCHEMA

UTC = dt.timezone.utc


def periods(spark, readings, **options):
    """Periods of made-up (host, 'hour:minute', load) samples of one day."""
    day = dt.datetime(2021, 10, 1, tzinfo=UTC)
    rows = []
    for host, clock, load in readings:
        hour, minute = map(int, clock.split(":"))
        rows.append((host, day + dt.timedelta(hours=hour, minutes=minute), load, 1, 2))
    found = alerts.high_cpu_periods(spark.createDataFrame(rows, SAMPLE_SCHEMA), **options).collect()
    clock = lambda t: t.astimezone(UTC).strftime("%H:%M")
    return sorted((r.client_id, clock(r.period_start), clock(r.period_end), r.readings, round(r.peak_pct, 6)) for r in found)


def test_period_goes_on_over_hours_until_a_low_reading(spark):
    readings = [("a", f"{h}:{m}", 0.6) for h in (1, 2, 3, 7) for m in (10, 50)]
    assert periods(spark, readings) == [("a", "01:10", "07:50", 8, 60.0)]
    # An hour that holds nothing but a low reading parts the period.
    assert periods(spark, [*readings, ("a", "5:00", 0.1)]) == [("a", "01:10", "03:50", 6, 60.0)]
    assert periods(spark, [*readings, ("a", "2:55", 0.49), ("b", "2:55", 0.5)]) == [
        ("a", "01:10", "02:50", 4, 60.0), ("a", "03:10", "07:50", 4, 60.0)]


def test_odd_readings_neither_extend_nor_end_a_period(spark):
    odd = [("a", "1:02", load) for load in (None, float("nan"), float("inf"), -1.0)]
    same = [("a", "1:01", 0.2), ("a", "1:01", 0.5), ("a", "1:01", 0.5)]  # the greatest counts, once
    assert periods(spark, [("a", "1:00", 0.9), *same, *odd]) == []
    assert periods(spark, [("a", "1:00", 0.9), *same, *odd, ("a", "1:03", 1.2)]) == [("a", "01:00", "01:03", 3, 120.0)]
    assert periods(spark, [("a", "1:00", 0.9), ("a", "1:01", 0.1), ("a", "1:02", 0.7)], least=1, limit=70.0) == [
        ("a", "01:00", "01:00", 1, 90.0), ("a", "01:02", "01:02", 1, 70.0)]


def test_periods_within_one_hour(spark):
    loads = [0.6, 0.6, 0.6, 0.1, 0.7, 0.7, 0.7, 0.1, 0.1, 0.8, 0.8, 0.8]
    found = periods(spark, [("a", f"4:{m:02}", load) for m, load in enumerate(loads)])
    assert found == [("a", "04:00", "04:02", 3, 60.0), ("a", "04:04", "04:06", 3, 70.0), ("a", "04:09", "04:11", 3, 80.0)]


def outage_rows(df):
    clock = lambda t: t and t.astimezone(UTC).strftime("%H:%M:%S")
    return sorted((r.client_id, clock(r.last_seen), clock(r.back_at)) for r in df.collect())


def test_outages_change_with_late_samples_and_restarts(spark, scratch):
    def land(*samples):
        """One more file of made-up (host, 'hour:minute:second') samples."""
        rows = [(h, dt.datetime.strptime(f"2021-10-01 {t}", "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC), None, None, None)
                for h, t in samples]
        spark.createDataFrame(rows, SAMPLE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/host_samples.parquet")

    run = lambda: outage_rows(alerts.stream_outages(spark, scratch, f"{scratch}/out", max_files_per_trigger=1))
    land(("a", "01:00:10"), ("a", "01:01:10"), ("a", "01:02:11"), ("a", "01:10:00"), ("b", "01:09:00"), ("c", "01:08:59"))
    # Exactly a minute is no outage; c is silent for longer than that.
    first = [("a", "01:01:10", "01:02:11"), ("a", "01:02:11", "01:10:00"), ("c", "01:08:59", None)]
    assert run() == first
    assert run() == first  # nothing new
    land(("a", "01:01:40"), ("a", "01:05:00"), ("A", "01:10:00"), ("c", "01:12:00"), ("a", "01:10:00"))
    assert run() == [("A", "01:10:00", None), ("a", "01:02:11", "01:05:00"), ("a", "01:05:00", "01:10:00"),
                     ("a", "01:10:00", None), ("b", "01:09:00", None), ("c", "01:08:59", "01:12:00")]
