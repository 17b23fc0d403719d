"""Sketched results against their stated error bounds at sf0.01."""

import math

import pytest
from pyspark.sql import functions as F

from featureflow.plans import houses, telemetry, text
from featureflow.functions import lenient_int


def test_top_words_within_bounds(spark, sf001):
    lines = text.read_text_lines(spark, sf001)
    exact = {r["word"]: r["count"] for r in text.count_words(lines).collect()}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = {r["word"]: r["count_estimate"] for r in text.approx_top(lines).collect()}
    assert len(got) == 10
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.001 * n
        assert exact[w] >= tenth - 0.002 * n
    assert all(w in got for w, c in exact.items() if c > tenth + 0.002 * n)


def test_distinct_words_within_five_percent(spark, sf001):
    lines = text.read_text_lines(spark, sf001)
    row = text.approx_distinct(lines).first()
    exact = text.count_words(lines).count()
    assert row["n_tokens"] == text.words(lines).count()
    assert abs(row["distinct_estimate"] - exact) <= 0.05 * exact


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_price_quantiles_within_rank_error(spark, sf001):
    raw = houses.read_houses(spark, sf001)
    prices = raw.select("neighborhood", lenient_int("sale_price").alias("p")).where(F.col("p").isNotNull())
    groups = {}
    for r in prices.collect():
        groups.setdefault(r["neighborhood"], []).append(r["p"])
    for r in houses.price_quantiles(raw).collect():
        vals = groups[r["neighborhood"]]
        assert r["n_rows"] == len(vals)
        assert _rank_ok(vals, r["price_p50"], 0.5) and _rank_ok(vals, r["price_p90"], 0.9)


def test_cpu_percentiles_within_rank_error(spark, sf001):
    samples = telemetry.read_samples(spark, sf001)
    got = telemetry.usage_percentiles(samples).collect()
    cpu = samples.select(F.window("ts", "1 hour").start.alias("w"), "client_id", (F.col("cpu_load") * 100).alias("c"))
    groups = {}
    for r in cpu.where(F.col("c").isNotNull() & ~F.isnan("c")).collect():
        groups.setdefault((r["w"], r["client_id"]), []).append(r["c"])
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["window_start"], r["client_id"])]
        assert r["n_samples"] == len(vals)
        assert _rank_ok(vals, r["cpu_p50"], 0.5) and _rank_ok(vals, r["cpu_p95"], 0.95)
