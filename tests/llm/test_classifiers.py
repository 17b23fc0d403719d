import random
from pathlib import Path

import pytest

from featureflow.llm.quality_model import document_quality_scores, quality_scores
from featureflow.llm.toxicity import document_toxicity, fit_models, text_keys, toxicity
from featureflow.llm.words import window_keys


def rank_quality(rows, label):
    """The chance that a row of label 1 scores above one of label 0."""
    ones, zeros = ([r.score for r in rows if r[label] == x] for x in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


@pytest.mark.parametrize(
    ("query", "label", "least"), [(document_toxicity, "toxic", 0.95), (document_quality_scores, "quality", 0.98)]
)
def test_held_out_documents(spark, tables, query, label, least):
    folder = f"{tables}/sf0.1"
    found = query(spark, folder)
    rows = found.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert rank_quality(rows, label) > least
    assert sum(r.predicted == r[label] for r in rows) > 0.94 * len(rows)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


@pytest.mark.parametrize("classify", [toxicity, quality_scores])
def test_odd_rows(spark, classify):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(50)]
    texts = [(i, " ".join([*rng.choices(words, k=30), *["vile scum"] * (i % 2)]), i % 2) for i in range(200)]
    learned = spark.createDataFrame(texts, "doc_id long, text string, label int").selectExpr("doc_id", "cast(text as binary) text", "label")
    odd = [(1, None, ""), (2, "", ""), (2, " \n", ""), (None, "scum", ""), (4, "w1 " * 90_000, "")]
    docs = spark.createDataFrame(odd, "doc_id long, text string, score string")
    scores = [r.score for r in classify(docs, learned).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert classify(docs.limit(0), learned).count() == 0
    assert all(0 <= r.score <= 1 for r in classify(docs, learned.limit(0)).collect())


def made_texts(spark, words, insults, sep, n=600):
    """Labelled texts made up for the test; a sixth are toxic, with an insult in the middle."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        text = rng.choices(words, k=20)
        if i % 6 == 0:
            text.insert(10, rng.choice(insults))
        rows.append((i, sep.join(text), int(i % 6 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int").selectExpr("doc_id", "cast(text as binary) text", "label")


def test_runs_without_spaces_are_read_whole(spark):
    words = ["今天", "天气", "很好", "我们", "去", "公园", "散步", "吃饭", "朋友", "学习"]
    texts = made_texts(spark, words, ["笨蛋", "白痴"], "")
    rows = toxicity(texts.select("doc_id", "text"), texts).join(texts.select("doc_id", "label"), "doc_id").collect()
    assert rank_quality(rows, "label") > 0.95


def test_harmless_word_that_begins_like_an_insult(spark):
    words = ["the", "cat", "idiom", "sat", "on", "mat", "with", "friends", "today", "again"]
    texts = made_texts(spark, words, ["idiot"], " ").where("label = 0 or not contains(cast(text as string), 'idiom')")
    docs = spark.createDataFrame([(1, "the cat sat with idiot friends"), (2, "the cat sat with idiom friends")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity(docs, texts).collect()}
    assert score[1] > 0.5 > score[2]


def test_pair_counts_though_its_second_word_came_before(spark):
    words = ["the", "cat", "sat", "on", "mat", "with", "friends", "again"]
    texts = made_texts(spark, words, ["rotten today"], " ").selectExpr("cast(concat('today ', cast(text as string)) as binary) text", "label")
    models = fit_models(texts)
    assert window_keys(text_keys(b"rotten today", models.known)[1:], 2)[0] in models.pairs


def test_counted_pairs_take_little_disk(spark):
    texts = made_texts(spark, [f"w{i}" for i in range(5_000)], ["vile scum"], " ", 3_000)

    def used():
        files = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")).rglob("*")
        return sum(f.stat().st_size for f in files if f.is_file())

    before = used()
    fit_models(texts)
    assert used() - before < 600_000  # two keys of 8 bytes and four small counts for each pair
