import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featureflow.llm import token_counts
from featureflow.llm.tokens import tokenizer_text

PARTS = ["it's", "  ", " ", "\n", "\t", "　", "\x1c", "\x0b", "\xa0", "é", " ́", "ΑΣ", "漢字", "12,5",
         "<|endoftext|>", "<|ENDOFTEXT|>", "<|start", "oftext|>", "A", "\r\n", "'ll", "x" * 90]
# Made-up texts: repeated words, odd spaces, strings of special tokens, one very long text.
TEXTS = [None, "", " \n ", "Hello  world", "word " * 5000, "y" * 3000,
         *["".join(random.Random(i).choices(PARTS, k=40)) for i in range(40)]]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_words_have_as_many_tokens_as_their_text(plain, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 6)
    monkeypatch.setattr(token_counts, "PIECE", 20)
    ours = token_counts.WordLengths(tokenizer_text(token_counts.TOKENIZER), b"A it's", b"\x01\x02")

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=5)), max_size=12).map("".join))
    def check(text):
        assert ours.count([text.encode(), b"", text.encode()]) == [plain(text), 0, plain(text)]

    check()


def test_counts_equal_the_tokenizer(spark, plain):
    rows = [(i if i else None, t, 7, "x") for i, t in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, word string")
    found = token_counts.count_tokens(docs.repartition(5), tokenizer_text(token_counts.TOKENIZER), limit=100)
    expected = [(i if i else None, len((t or "").encode()), plain(t), plain(t) > 100) for i, t in enumerate(TEXTS)] * 2
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(docs.limit(0), tokenizer_text(token_counts.TOKENIZER)).collect() == []


def test_frequent_words_come_from_all_texts(spark):
    docs = spark.range(600, numPartitions=3).selectExpr("concat('often w', id, ' often') AS text")
    assert token_counts.frequent_words(docs)[0] == "often"


def test_every_document_is_counted(spark, tables, plain):
    docs = spark.read.parquet(f"{tables}/sf0.001/documents.parquet").collect()
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.document_token_counts(spark, f"{tables}/sf0.001").collect()}
    assert found == {d.doc_id: (len((d.text or "").encode()), plain(d.text)) for d in docs}
