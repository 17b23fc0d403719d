import hashlib
import random
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from featureflow.llm import periodic_runs


def plain_runs(words):
    """Every period tried at every place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def check(texts):
    texts = [[str(w).encode() for w in words] for words in texts]
    found = periodic_runs.find_runs(texts)
    for i, words in enumerate(texts):
        assert found.get(i, []) == plain_runs(words), words


@given(st.lists(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=7), st.integers(1, 9)), max_size=6), min_size=1, max_size=4))
@settings(max_examples=400, deadline=None)
def test_runs_of_repeated_blocks(texts):
    check([[w for block, times in text for w in block * times] for text in texts])


def test_runs_of_random_and_nested_texts():
    r = random.Random(5)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 400:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    check([[r.randint(0, k) for _ in range(r.randint(0, 300))] for k in (0, 1, 1, 2, 3, 9) for _ in range(20)])
    check([list(fibonacci[-1]), list((fibonacci[6] * 5 + "b") * 6), [1] * 1000, list(range(50)) * 4 + [0], [], [7]])


def test_long_texts_end_in_time():
    block = random.Random(1).choices(range(5000), k=20_000)
    found = periodic_runs.find_runs([[str(w).encode() for w in block * 5 + block[:3]], [b"x"] * 300_000])
    assert found == {0: [(0, 100_003, 20_000)], 1: [(0, 300_000, 1)]}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report(spark):
    # Made-up texts: no run, one word repeated, two runs of which the later repeats more.
    texts = [None, "", "a b c", "no\tno no\nno no no no é", "x " + "a b " * 4 + "c " + "d e f " * 5 + "d y"]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)] * 2, "doc_id long, text string, runs string")
    rows = sorted(map(tuple, periodic_runs.run_report(docs).collect()))
    assert rows[::2] == rows[1::2]
    none = (0, None, None, None, None, sha(""))
    assert [row[1:] for row in rows[::2]] == [
        (*none, sha("")), (*none, sha("")), (*none, sha("a b c")),
        (1, 0, 7, 1, 7000, sha("0,7,1\n"), sha("no é")),
        (2, 10, 16, 3, 5333, sha("1,8,2\n10,16,3\n"), sha("x a b c d e f y")),
    ]
    assert periodic_runs.run_report(docs.limit(0)).collect() == []


def test_top_run_is_exact(spark):
    # Ties in repeats go to the earlier run.
    words = "a b " * 4 + "c " + "d e f " * 4 + "g"
    row = periodic_runs.run_report(spark.createDataFrame([(1, words)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (2, 0, 8, 2)
    assert Fraction(row.length, row.period) == 4
