import random
from itertools import combinations

from featureflow.llm import similarity_join
from featureflow.llm.similarity_join import drop_similar_documents, similar_documents

SCHEMA = "doc_id long, text string, item string, size string, key int"


def made(seed=5):
    """Invented texts with exact copies, near copies in chains and shared passages."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "One", "one ", "one two three", "ONE two  three", "one two three four"]
    shared = " ".join(rng.choices(vocabulary, k=40))
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([4, 12, 60, 300]))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 12)):
            if rng.random() < 0.7:
                words = list(words)
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words) if rng.random() < 0.8 else f"{shared} {' '.join(words)}")
    rng.shuffle(texts)
    return [(i * 2 + 1, t, "a", None, i) for i, t in enumerate(texts)]


def by_hand(docs):
    sets, group = {}, {}
    for doc_id, text, *_ in docs:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        group[doc_id] = doc_id

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            group[y] = x
    return {d: (len(sets[d]), root(d)) for d in sets}


def test_groups_match_all_pairs_compared(spark):
    for seed in (5, 6):
        docs = made(seed)
        rows = similar_documents(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_hand(docs)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(made(), SCHEMA)
    kept = drop_similar_documents(docs)
    assert kept.columns == docs.columns
    groups = by_hand(made())
    assert {r.doc_id for r in kept.collect()} == {d for d, (_, c) in groups.items() if d == c}
    assert drop_similar_documents(docs.limit(0)).count() == 0


def test_sizes_fall_into_few_classes():
    sizes = range(1, 5000)
    classes = [similarity_join._size_class(size) for size in sizes]
    assert all(low <= size <= low + low // 64 for size, low in zip(sizes, classes))
    assert len({low for size, low in zip(sizes, classes) if 800 <= size < 1000}) <= 25
