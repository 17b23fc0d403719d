import math

from pyspark.sql import functions as F

from featureflow.functions import cpu_pct, lenient_int, mem_pct, tokens
from featureflow.operators.features import BEDROOM_SPLITS, Range, bucketize, level_index, min_max_scaled, fit_levels


def test_lenient_int_edge_cases(spark):
    cells = ["NA", "65", "65.7", "-65.7", " 7 ", "1e3", "", "3000000000", None, "+12", "007", "65.", "\t7"]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [None, 65, 65, -65, 7, None, None, None, None, 12, 7, None, None]


def test_lenient_int_64_bits(spark):
    df = spark.createDataFrame([("3000000000",), (" 0042 ",), ("x1",), ("12.0",)], "v string")
    got = [r[0] for r in df.select(lenient_int("v", 64)).collect()]
    assert got == [3000000000, 42, None, 12]


def test_usage_percentages(spark):
    rows = [(0.5, 2, 8), (float("nan"), 0, 0), (-1.0, None, 8), (None, 10, 8)]
    df = spark.createDataFrame(rows, "cpu_load double, free_bytes long, total_bytes long")
    got = df.select(cpu_pct().alias("c"), mem_pct().alias("m")).collect()
    assert got[0]["c"] == 50.0 and got[0]["m"] == 75.0
    assert math.isnan(got[1]["c"]) and got[1]["m"] is None
    assert got[2]["c"] == -100.0 and got[2]["m"] is None
    assert got[3]["c"] is None and got[3]["m"] == -25.0


def test_tokens_split_on_space_only(spark):
    # Made-up lines: doubled spaces, a tab inside a token, composed and decomposed accents.
    lines = ["  a  b ", "x\ty z", "", "   ", "café café", "A a"]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    got = [r[0] for r in df.select(tokens("value")).collect()]
    assert got == [["a", "b"], ["x\ty", "z"], [], [], ["café", "café"], ["A", "a"]]


def test_bucketize_bedrooms(spark):
    df = spark.createDataFrame([(v,) for v in [2, 3, 4, 5, None, -1, 9]], "b int")
    got = [r[0] for r in df.select(bucketize("b", BEDROOM_SPLITS)).collect()]
    assert got == [0.0, 1.0, 1.0, 2.0, None, 0.0, 2.0]


def test_min_max_scaling_constant_and_unclipped(spark):
    df = spark.createDataFrame([(1, 7), (3, 7), (5, 9)], "a int, b int")
    ra, rb = Range(1, 3), Range(7, 7)
    got = [tuple(r) for r in df.select(min_max_scaled("a", ra), min_max_scaled("b", rb)).collect()]
    assert got == [(0.0, 0.5), (1.0, 0.5), (2.0, 0.5)]


def test_level_index_frequency_then_text(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", "NA", None, "NA", "a"]], "f string")
    idx = {r["level"]: (r["frequency"], r["level_index"]) for r in level_index(df, ["f"]).collect()}
    # c, NA and a tie at 2; ties go to the smaller text in code-point order.
    assert idx == {"NA": (2, 0), "a": (2, 1), "c": (2, 2), "b": (1, 3)}


def test_one_hot_block_drops_last_level(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", "NA"]], "f string")
    levels = fit_levels(df, ["f"])["f"]
    assert levels.levels == ("c", "NA", "a", "b") and levels.width == 3
    got = {r[0]: r[1] for r in df.select("f", levels.block()).collect()}
    assert got == {"c": [1.0, 0.0, 0.0], "NA": [0.0, 1.0, 0.0], "a": [0.0, 0.0, 1.0], "b": [0.0, 0.0, 0.0]}


def test_a_number_before_a_line_break_is_no_number(spark):
    from featureflow.functions.parsing import integer_part_text

    # Made-up cells: spaces around a number are trimmed, a line break isn't.
    cells = spark.createDataFrame([("42",), (" 42 ",), ("42\n",)], "cell string")
    found = [r[0] for r in cells.select(integer_part_text("cell")).collect()]
    assert found[:2] == ["42", "42"] and not found[2]
