import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from featureflow.llm import lm_scoring


def test_filter_reads_back_levels():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, 40_000).astype(np.uint64)
    counts = np.minimum(rng.zipf(1.5, 40_000), 10**9)
    parts = [lm_scoring.region_blocks(keys[keys % 4 == r], counts[keys % 4 == r]) for r in range(4)]
    sizes = np.array([len(p) for p in parts])
    filled = lm_scoring.Filter(np.concatenate(parts), np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    level = np.searchsorted(lm_scoring.LEVELS, counts, side="right")
    found = filled.level(keys)
    assert (found >= level).all()
    assert (found > level).mean() < 0.05
    assert (filled.level(rng.integers(0, 2**63, 40_000).astype(np.uint64)) > 0).mean() < 0.05


def test_scores_of_documents(spark, tables, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_REGION_CHARS", 1 << 15)
    monkeypatch.setattr(lm_scoring, "TABLE_WORDS", 500)  # several passes
    rows = lm_scoring.document_scores(spark, f"{tables}/sf0.001").collect()
    docs = pq.read_table(f"{tables}/sf0.001/documents.parquet").to_pylist()
    tokens = {d["doc_id"]: [*(d["text"] or "").encode().lower().split(), None] for d in docs}
    held_out = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in tokens}
    counts = Counter(t for d, ts in tokens.items() if not held_out[d] for t in ts)
    n = sum(counts.values())
    assert len(rows) == len(docs)
    for r in rows:
        ts = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(ts), n)
        assert r.n_known == sum(counts[t] > 0 for t in ts)
        base = sum(math.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in ts)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string, score string, n_tokens int"
    docs = spark.createDataFrame([(1, None, "", 1), (2, "", "", 1), (3, "a b " * 9000, "", 1)], schema)
    from pyspark.sql import functions as F

    found = {r.doc_id: r for r in lm_scoring.score_texts(docs, F.lit(True)).collect()}
    assert [found[i].n_tokens for i in (1, 2, 3)] == [1, 1, 18_001]
    assert all(r.score <= 0 for r in found.values())
    assert lm_scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert lm_scoring.score_texts(docs, F.lit(False)).count() == 3


def test_filter_of_many_parts_scores_as_one(spark, tables, monkeypatch):
    docs = spark.read.parquet(f"{tables}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.union(docs.limit(3)).union(docs.limit(3))  # copies under one id
    monkeypatch.setattr(lm_scoring, "_REGION_CHARS", 1 << 15)

    def scores():
        return {r.doc_id: r for r in lm_scoring.score_texts(docs, docs.doc_id % 3 > 0).collect()}

    whole = scores()
    monkeypatch.setattr(lm_scoring, "FILTER_BYTES", 1 << 16)
    cut = scores()
    assert whole.keys() == cut.keys()
    for doc_id, row in whole.items():
        assert (cut[doc_id].n_tokens, cut[doc_id].n_known) == (row.n_tokens, row.n_known)
        assert math.isclose(cut[doc_id].score, row.score, rel_tol=1e-9)
        assert math.isclose(cut[doc_id].base_score, row.base_score, rel_tol=1e-9)


def test_filter_grows_with_its_items():
    keys = np.random.default_rng(2).integers(0, 2**63, 100_000).astype(np.uint64)
    small, large = (len(lm_scoring.region_blocks(keys[:n], np.ones(n, np.int64))) for n in (10_000, 100_000))
    assert abs(large / small - 10) < 0.01


def test_part_is_held_once_while_it_is_read(spark):
    region = 1 << 20
    model = spark.range(16).selectExpr(
        "cast(id as int) region", f"cast(repeat('block of', {region // 8}) as binary) blocks",
        "cast('a word..' as binary) words", "cast('a count.' as binary) counts", "1L n_words",
    )
    tracemalloc.start()
    (part,) = lm_scoring._parts(model, 16)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert part.filter.blocks.nbytes == 16 * region and len(part.words) == 16
    assert most < 1.6 * 16 * region
