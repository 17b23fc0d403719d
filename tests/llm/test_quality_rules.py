import random
from collections import Counter

import pytest

from featureflow.llm.quality_rules import document_quality, drop_low_quality

RNG = random.Random(3)
PROSE = [" ".join("".join(RNG.choices("etaoinshr", k=RNG.randint(2, 9))) for _ in range(n)) for n in (60, 700, 9000)]
NOISE = "".join(RNG.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=9000))
NOISE = " ".join(NOISE[i : i + 60] for i in range(0, 9000, 60))


def docs(spark, texts):
    return spark.createDataFrame(
        [(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, kept string, n_words int"
    )


def test_keeps_prose_and_rejects_repeats_noise_short_and_missing(spark):
    texts = [*PROSE, "buy now " * 400, NOISE, "too short", "", None, PROSE[1], PROSE[1] + " ab cd ef gh" * 900]
    left = drop_low_quality(docs(spark, texts), ).collect()
    assert sorted(r.doc_id for r in left) == [0, 1, 2, 8]
    assert left[0].__fields__ == ["doc_id", "text", "kept", "n_words"]
    assert drop_low_quality(docs(spark, [])).count() == 0


def by_hand(text):
    text = text or ""
    for c in "\t\r\x0b\x0c":
        text = text.replace(c, " ")
    words = text.replace("\n", " ").split(" ")
    words = [w for w in words if w]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines, before = 0, set()
    for line in text.split("\n"):
        if line.strip(" "):
            lines += line in before
            before.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, len(covered)


def test_counts_match_a_plain_count(spark, tmp_path):
    texts = ["a b c a b c", "é ü x\n\n a#b\n a#b\n<|>", None, "", " \n ", "x\ty\x0bz x y z", "a a a a", PROSE[0]]
    docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_quality(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == by_hand(text), text
        assert r.base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])


@pytest.mark.parametrize("size", ["sf0.01"])
def test_labelled_documents(spark, tables, size):
    found = document_quality(spark, f"{tables}/{size}")
    labels = spark.read.parquet(f"{tables}/{size}/labels.parquet")
    good = found.join(labels, "doc_id").where("quality = 1 and not base_failed")
    assert good.where("kept").count() >= 0.99 * good.count()
