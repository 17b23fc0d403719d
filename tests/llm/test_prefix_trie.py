import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from featureflow.llm import prefix_trie

KIND = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations):
    """Nodes from a table of all beginnings."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    saved, leaves, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        own = (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
        leaf = not any(len(p) == len(path) + 1 and p[:-1] == path for p in members)
        children[path[:-1]] += bool(path)
        for d in range(len(path) + 1):
            saved[path[:d]] += own
            leaves[path[:d]] += leaf
    rows = []
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                     children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(conversations):
    return [(c, i if i else None, *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]


@pytest.mark.parametrize("size", [1, 7, 40, 10_000])
def test_trie_of_random_conversations(spark, size):
    # Made-up chat turns, many of them shared, a third of the conversations the same.
    r = random.Random(size)
    said = [("user", "é"), ("user", ""), ("", "user"), ("bot", "hello")]
    conversations = {i * 3 % 101: tuple(r.choices(said, k=r.randint(1, 6))) for i in range(100)}
    conversations |= {i: (said[0],) * 4 for i in range(200, 250)} | {i: () for i in (5, 999)}
    turns = spark.createDataFrame(rows_of(conversations), KIND).repartition(3)
    found = prefix_trie.prefix_trie(turns, spark.createDataFrame([(5,), (999,), (200,), (None,)], "conv_id long"), size)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(conversations)


def test_odd_rows(spark):
    # Made-up chat turns: nulls, repeated rows, a very long conversation.
    rows = [(1, None, None, None, "x"), (1, 1, "a", "b", "x"), (2, 0, "", "", "x"), (2, 1, "a", "b", "x"), (2, 1, "a", "b", "x"),
            (None, 1, "a", "b", "x"), *[(3, i, "a", "b", "x") for i in range(400)]]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, KIND))
    b, e = ("a", "b"), ("", "")
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie({1: (e, b), 2: (e, b, b), 3: (b,) * 400})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], KIND)).collect() == []


def test_closing_parentheses():
    r = random.Random(3)
    for _ in range(200):
        depth, opens = 1, [True]
        while depth:
            opens.append(r.random() < (0.55 if len(opens) < 60 else 0.2))
            depth += 1 if opens[-1] else -1
        stack, expected = [], {}
        for i, o in enumerate(opens):
            if o:
                stack.append(i)
            else:
                expected[stack.pop()] = i
        at = np.flatnonzero(opens)
        assert prefix_trie.Parentheses(np.array(opens)).close(at).tolist() == [expected[i] for i in at]
