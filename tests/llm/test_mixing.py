from collections import defaultdict

import pytest

from featureflow.llm.mixing import mix, mixed_documents, source_mix, source_targets, word_counts


def by_hand(sizes):
    """Targets by repeated sharing: who is above the limit is cut, the rest share again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, free, target = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            target |= {s: level * weight[s] for s in free}
            break
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


def made(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot string, place int")


def test_targets_and_taken_words(spark, tmp_path):
    rows = [(i, "w " * (i % 37), f"s{i % 5}" if i % 3 else "hot", "x", 1) for i in range(900)]
    rows += [(1000, "long " * 30_000, None, None, None), (1001, None, "s1", "", 2), (1002, "", "empty", "", 2), (1003, "é  \n", "é", "", 3)]
    made(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = source_mix(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {r[0]: r[2] for r in rows}
    for r in found:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 2 * r.size
    assert target == pytest.approx(by_hand(sizes))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 1, s
    assert all((r.first_slot is None) == (r.taken == 0) for r in found)
    again = source_mix(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, found), key=str)


def test_every_stretch_holds_the_sources_in_proportion(spark):
    docs = made(spark, [(i, "w " * 50, f"s{i % 4}", None, None) for i in range(2000)])
    sizes = word_counts(docs)
    targets = source_targets(sizes)
    pieces = mix(sizes, targets, block_words=100).collect()
    share = {r.source: r.target / 150_000 for r in targets.collect()}
    slots = {p.slot: p.source for p in pieces if p.slot < 2**62}
    assert len(slots) > 1400
    for start in range(0, 1400, 200):
        stretch = [slots[i] for i in range(start, start + 200) if i in slots]
        for s, part in share.items():
            assert abs(stretch.count(s) / 200 - part) < 0.04


def test_mixed_documents_follow_the_schedule(spark):
    docs = made(spark, [(i, "w " * 60, f"s{i * 4 // 2000}", None, None) for i in range(2000)])
    found = [r.source for r in mixed_documents(docs).collect()]
    share = {s: found.count(s) / len(found) for s in set(found)}
    assert len(share) == 4
    for start in range(0, len(found) - 400, 400):  # every stretch holds all sources in proportion
        stretch = found[start : start + 400]
        assert all(abs(stretch.count(s) / 400 - part) < 0.12 for s, part in share.items())


def test_clashing_names_and_null_ids(spark):
    rows = [(i if i < 300 else None, "w " * 40, "a" if i % 2 else "b", i, 1, 2, 3, 4) for i in range(301)]
    names = "doc_id long, text string, source string, _id long, id int, slot int, row int, _copies int"
    docs = spark.createDataFrame(rows, names)
    found = mixed_documents(docs).collect()
    assert {r.doc_id for r in found} <= {*range(300), None} and None in {r.doc_id for r in found}
    assert all(tuple(r) in rows for r in found)


def test_mixed_documents_keep_their_columns(spark):
    docs = made(spark, [(i, "w " * 40, "a" if i % 2 else "b", None, i) for i in range(400)] + [(1, "w " * 40, "a", "again", 0)])
    found = mixed_documents(docs)
    assert found.columns == docs.columns
    assert 500 < found.count() < 700
    assert mixed_documents(docs.limit(0)).count() == 0
