import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featureflow.llm import packing, token_files
from featureflow.llm.tokens import Encoder, tokenizer_text

PARTS = ["it's", "  ", " ", "\n", "\t", "　", "\x1c", "\xa0", "é", " ́", "ΑΣ", "漢字", "12,5", "<|endoftext|>", "A", "\r\n", "'ll", "x" * 90]
TEXTS = [None, "", "Hello  world", " a  b\n\nc ", "word " * 5000, "l'été é", *["".join(random.Random(i).choices(PARTS, k=40)) for i in range(40)]]


def plain(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_word_by_word_encoding_equals_the_tokenizer(name):
    ours, theirs = Encoder(tokenizer_text(name)), plain(name)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=5)), max_size=12).map("".join))
    def check(text):
        assert np.frombuffer(next(ours.encode([text])), "<u4").tolist() == theirs(text)

    check()


def docs(spark):
    return spark.createDataFrame(
        [(i * 3, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, file string, part int"
    )


def test_packed_pieces_hold_every_id_once(spark):
    encode = plain(packing.TOKENIZER)
    rows = packing.pack(docs(spark).coalesce(2), tokenizer_text(packing.TOKENIZER), window=64).collect()
    ids, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        found = [x for start in sorted(ids[3 * i]) for x in ids[3 * i][start]]
        assert found == [*encode(text), 1]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(max_examples=100, deadline=None)
def test_best_fit_takes_the_tightest_window(lengths):
    places, used = packing.best_fit(lengths, 30)
    room = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in room if r >= lengths[i]]
        if not fits:
            room.append(30)
            fits = [30]
        room.remove(min(fits))
        room.append(min(fits) - lengths[i])
    assert used == len(room)
    filled = defaultdict(int)
    for (w, _), n in zip(places, lengths, strict=True):
        filled[w] += n
    assert sorted(filled.values()) == sorted(30 - r for r in room)


def test_token_files_round_trip_in_any_order(spark, tmp_path):
    encode = plain(token_files.TOKENIZER)
    folder = f"{tmp_path}/out"
    index = token_files.write_token_files(docs(spark), folder, tokenizer_text(token_files.TOKENIZER))
    for order in ("part", "bytes"):
        found = token_files.read_token_files(index.orderBy(order, "offset"), folder).collect()
        ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in found}
        assert ids == {3 * i: [*encode(t), 0] for i, t in enumerate(TEXTS)}
    nameless = docs(spark).where("doc_id < 9").selectExpr("nullif(doc_id, 3) AS doc_id", "text")
    left = token_files.write_token_files(nameless, f"{tmp_path}/nameless", tokenizer_text(token_files.TOKENIZER))
    assert sorted(r.doc_id for r in left.collect()) == [0, 6]
    empty = token_files.write_token_files(docs(spark).limit(0), f"{tmp_path}/none", tokenizer_text(token_files.TOKENIZER))
    assert empty.count() == 0


def test_damaged_records_are_noticed():
    data = token_files.frame(b"some ids")
    assert token_files.unframe(data) == b"some ids"
    for at in range(len(data)):
        with pytest.raises(ValueError):
            token_files.unframe(data[:at] + bytes([data[at] ^ 1]) + data[at + 1 :])


def test_digest_of_whole_documents(spark, tables):
    import pyarrow.parquet as pq

    encode = plain(token_files.TOKENIZER)
    docs = pq.read_table(f"{tables}/sf0.001/documents.parquet").sort_by("doc_id").to_pylist()
    start, expected = 0, {}
    for doc in docs:
        ids = [*encode(doc["text"]), 0]
        expected[doc["doc_id"]] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_files.token_file_digest(spark, f"{tables}/sf0.001").collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
