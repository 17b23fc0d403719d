import io
from contextlib import redirect_stdout

from featureflow.plans import search


def test_lookup_ignores_case_punctuation_and_accent_encoding(spark, scratch):
    # Made-up lines; the second holds an accent as a mark of its own.
    values = ["Café, café! Don't", "CAFÉ", "cafe", " \t", None, "漢字 x2", "café" * 1000 + " café"]
    rows = [(i, "a.txt", i + 1, value) for i, value in enumerate(values)]
    search.write_index(spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string"), f"{scratch}/index")
    find = lambda word: sorted((r.line_id, r.line_no, r.occurrences) for r in search.lines_with(spark, f"{scratch}/index", word).collect())
    assert find("café") == find("CAFÉ") == [(0, 1, 2), (1, 2, 1), (6, 7, 1)]
    assert find("cafe") == [(2, 3, 1)]
    assert find("don") == [(0, 1, 1)] and find("漢字") == [(5, 6, 1)] and find("x2") == [(5, 6, 1)]
    assert find("café" * 1000) == [(6, 7, 1)] and find("missing") == []


def test_lookup_opens_one_part(spark, scratch):
    rows = [(i, "a.txt", i + 1, f"word{i}") for i in range(500)]
    search.write_index(spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string"), f"{scratch}/index")
    plan = io.StringIO()
    with redirect_stdout(plan):
        search.lines_with(spark, f"{scratch}/index", "word7").explain("formatted")
    assert "PartitionFilters: [isnotnull(part" in plan.getvalue()
    assert "EqualTo(word,word7)" in plan.getvalue()
