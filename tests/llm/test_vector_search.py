import numpy as np
import pyarrow.parquet as pq

from featureflow.llm.vector_search import embedding_neighbours, nearest

SCHEMA = "vec_id long, embedding array<float>, leaf string, part int, score int"


def by_hand(ids, matrix, query, k):
    score = np.sqrt(((matrix - matrix[ids.index(query)]) ** 2).sum(axis=1))
    return [(i, s) for s, i in sorted(zip(score.tolist(), ids, strict=True)) if i != query][:k]


def test_exact_where_every_leaf_is_seen(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=6))]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(1000, 1400)]  # one vector that is very common
    odd = [None, [], [0.0] * 6, [None, *[1.0] * 5], [float("nan"), *[1.0] * 5], [float("inf"), *[1.0] * 5]]
    table = spark.createDataFrame([(i, v, "", 1, 1) for i, v in [*rows, *[(5000 + i, v) for i, v in enumerate(odd)]]], SCHEMA)
    found = {}
    for r in nearest(table, table.where("vec_id % 5 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    ids, matrix = [i for i, _ in rows], np.array([v for _, v in rows])
    assert set(found) == {i for i in ids if i % 5 == 0}
    for query, near in found.items():
        expected = by_hand(ids, matrix, query, 10)
        assert [i for i, _ in near] == [i for i, _ in expected]
        assert np.allclose([s for _, s in near], [s for _, s in expected])
    assert nearest(table.limit(0), table, 3).count() == 0
    few = table.where("vec_id < 3")
    assert nearest(few, few, 10).count() == 6


def test_recall(spark, tables):
    rows = pq.read_table(f"{tables}/sf0.1/embeddings.parquet", columns=["vec_id", "embedding"]).to_pydict()
    ids, matrix = rows["vec_id"], np.array(rows["embedding"], np.float64)
    found = {}
    for r in embedding_neighbours(spark, f"{tables}/sf0.1").collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    right = [len(found[q] & {i for i, _ in by_hand(ids, matrix, q, 10)}) for q in found]
    assert len(found) == sum(i % 100 == 0 for i in ids)
    assert np.mean(right) >= 9
