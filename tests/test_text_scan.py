import os

from featureflow.sources.text import read_lines


def test_line_numbers_survive_split_files(spark, scratch):
    # Made-up text: blank, space-only and tab lines, and a file large enough to split.
    big = [f"line {i} {'x' * (i % 37)}" if i % 11 else ("" if i % 2 else "   \t ") for i in range(1, 3001)]
    small = ["first", "", "  third  ", "fourth\tcol"]
    with open(os.path.join(scratch, "big.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(big) + "\n")
    with open(os.path.join(scratch, "small.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(small) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_lines(spark, scratch)
        assert df.rdd.getNumPartitions() > 5
        got = {(r["file_name"], r["line_no"]): r["value"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {("big.txt", i + 1): v for i, v in enumerate(big)}
    expected.update({("small.txt", i + 1): v for i, v in enumerate(small)})
    assert got == expected
