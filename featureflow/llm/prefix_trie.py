"""The trie of conversation openings: what conversations share, and what sharing would save.

Every distinct sequence of first turns is a node; conversations that start with it are its
members. Training on the trie instead of on each conversation reads a shared turn once.

Conversations are sorted by their turns, each turn as a 128-bit digest, and cut into shards, so
a group of equal conversations of any size spreads over many. A shard writes its trie as balanced
parentheses, in which a node is an opening one:

* ``close`` finds its closing one through blocks of least excess, which delimits the subtree;
* the rank of the pairs ``()`` counts the leaves in it;
* cumulative sums over the nodes in this order give what its subtree saves.

Only nodes on the first and the last path of a shard, its spine, can go on in a neighbour. They
leave the shard as parts and merge: some two paths for SHARD_TURNS turns, so one task adds them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.session import work_path

#: Turns in a shard, or one conversation if that has more.
SHARD_TURNS = 300_000

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
#: Nodes of a shard. Those on its spine have a name (``node``) and their own members in ``ends``;
#: ``parent`` names a parent on the spine, whose smallest member the shard can't know.
FOUND = f"{NODE}, shard long, node binary, parent binary, size long, ends string"
ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
FOUND_ARROW = pa.schema([(f.split()[0], ARROW[f.split()[1]]) for f in FOUND.split(", ")])


class Parentheses:
    """Balanced parentheses; ``opens`` says which of them open."""

    def __init__(self, opens: np.ndarray) -> None:
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self._least = [self.excess]  # in blocks of 1, 2, 4, ... parentheses
        while len(block := self._least[-1]) > 1:
            even = np.append(block, len(opens)) if len(block) % 2 else block
            self._least.append(np.minimum(even[::2], even[1::2]))

    def close(self, at: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: the next place of lower excess."""
        goal = self.excess[at] - 1
        block, height = at + 1, np.full(len(at), -1)
        for level, least in enumerate(self._least):
            # A left block is judged with its right neighbour, one level up.
            right = np.flatnonzero((height < 0) & (block % 2 == 1))
            found = least[block[right]] <= goal[right]
            height[right[found]] = level
            block[right[~found]] += 1
            block[height < 0] //= 2
            if level + 1 == len(self._least):
                height[height < 0] = level
        for level in range(len(self._least) - 1, 0, -1):
            inside = np.flatnonzero(height >= level)
            left = 2 * block[inside]
            block[inside] = left + (self._least[level - 1][left] > goal[inside])
        return block


def least_within(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first]`` to ``values[last]``, from blocks of doubling length."""
    found = np.empty(len(first), values.dtype)
    height = np.floor(np.log2(last - first + 1)).astype(int)
    for level in range(int(height.max(initial=0)) + 1):
        here = height == level
        found[here] = np.minimum(values[first[here]], values[last[here] - 2**level + 1])
        values = np.minimum(values[: -(2**level)], values[2**level :])
    return found


def names(path: list[bytes]) -> list[bytes]:
    """A name for each beginning of a path, the empty one first."""
    digest = hashlib.md5(usedforsecurity=False)
    found = [digest.digest()]
    for turn in path:
        digest.update(turn)
        found.append(digest.digest())
    return found


def shard_nodes(ids: list[int], paths: list[list[bytes]], sizes: list[list[int]], shard: int) -> pa.Table:
    """The nodes of conversations sorted by path and id, in the columns of FOUND."""
    members = len(ids)
    length = np.fromiter(map(len, paths), np.int64, members)
    shared = [-1]  # turns in common with the conversation before; the first one opens the root too
    for a, b in pairwise(paths):
        shared.append(next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))))
    kept = np.array([*shared, -1])
    opened, closed = length - kept[:-1], length - kept[1:]
    opens = np.repeat(np.tile([True, False], members), np.stack([opened, closed], axis=1).ravel())
    trie = Parentheses(opens)

    at = np.flatnonzero(opens)
    end = trie.close(at)
    nodes = len(at)
    after = np.arange(nodes) + (end - at + 1) // 2  # the node after each subtree
    depth = trie.excess[at] - 1
    order = np.argsort(depth, kind="stable")
    level = depth[order] * nodes + order  # a parent is the last node before, one level up
    parent = order[np.searchsorted(level, (depth[1:] - 1) * nodes + np.arange(1, nodes)) - 1]
    parent = np.append(0, parent)

    first = np.repeat(np.arange(members), opened)
    last = np.append(first, members)[after] - 1
    n_convs = last - first + 1
    smallest = least_within(np.array(ids, np.int64), first, last)
    size = np.array([0, *(n for k, s in zip(shared, sizes, strict=True) for n in s[max(k, 0) :])], np.int64)
    own = [""] * nodes
    for node, group in groupby(zip((np.cumsum(opened) - 1).tolist(), ids, strict=True), lambda pair: pair[0]):
        own[node] = ",".join([str(conv) for _, conv in group])

    spine = (first == 0) | (last == members - 1)
    leaf_rank = np.append(0, np.cumsum(opens[:-1] & ~opens[1:]))
    saving = np.append(0, np.cumsum(np.where(spine, 0, (n_convs - 1) * size)))
    leaves = leaf_rank[end] - leaf_rank[at]
    saved = saving[after] - saving[:-1]
    # A spine node keeps only what hangs on it; its spine children are added after the merge.
    leaves[spine] = saved[spine] = 0
    hangs = ~spine & spine[parent]
    children = np.zeros(nodes, np.int64)
    np.add.at(children, parent[1:], ~spine[1:])
    np.add.at(leaves, parent[hangs], leaves[hangs])
    np.add.at(saved, parent[hangs], saved[hangs])

    name: dict[int, bytes] = {}
    for path, places in ((paths[0], first == 0), (paths[-1], last == members - 1)):
        name |= zip(np.flatnonzero(places).tolist(), names(path), strict=False)
    inside = ~spine & ~hangs
    whole = (~spine).tolist()
    columns = [
        smallest,
        depth,
        pa.array(smallest[parent], mask=~inside),
        n_convs,
        children,
        leaves,
        saved,
        [hashlib.sha256(e.encode()).hexdigest() if w else None for w, e in zip(whole, own, strict=True)],
        np.full(nodes, shard),
        [name.get(i) for i in range(nodes)],
        [None if i == 0 or within else name[p] for i, (within, p) in enumerate(zip(inside.tolist(), parent.tolist(), strict=True))],
        size,
        [None if w else e for w, e in zip(whole, own, strict=True)],
    ]
    return pa.table(columns, schema=FOUND_ARROW)


def _shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    held: tuple[list, list, list] = ([], [], [])
    turns = 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            for column, value in zip(held, row, strict=True):
                column.append(value)
            turns += len(row[1]) + 1
            if turns >= shard_turns:
                yield from shard_nodes(*held, shard).to_batches()
                shard, held, turns = shard + 1, ([], [], []), 0
    if turns:
        yield from shard_nodes(*held, shard).to_batches()


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merged spine nodes with the sums of their spine children, deepest first."""
    frames = list(batches)
    if not frames:
        return
    rows = pd.concat(frames).sort_values("depth", ascending=False)
    known = {row.node: row for row in rows.itertuples()}
    total = {name: [row.n_children, row.n_leaves, row.saved_tokens] for name, row in known.items()}
    done = []
    for name, row in known.items():
        children, leaves, saved = total[name]
        leaves = leaves if children else 1
        saved += (row.n_convs - 1) * row.size
        above = known.get(row.parent)
        if above is not None:
            total[row.parent] = [a + b for a, b in zip(total[row.parent], (1, leaves, saved), strict=True)]
        done.append((name, row.conv_id, row.depth, above and above.conv_id, row.n_convs, children, leaves, saved))
    found = pd.DataFrame(done, columns=["node", *[f.split()[0] for f in NODE.split(", ")][:-1]])
    yield found.astype({"parent_conv_id": "Int64"})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, which come in order, a piece from every shard."""
    node, digest, found = None, None, []
    for batch in batches:
        for name, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if name == node:
                digest.update(b"," + ends.encode())
            else:
                if node is not None:
                    found.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ends.encode())
    if node is not None:
        found.append((node, digest.hexdigest()))
    yield pa.RecordBatch.from_arrays(
        [pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.string())],
        names=["node", "ends_sha256"],
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS
) -> DataFrame:
    """One row of NODE for each distinct sequence of first turns in ``turns``.

    ``turns`` holds conv_id, turn, role and text; a conversation's turns follow ``turn``, null
    first, and equal ones an order that depends on their content. Null roles and texts count as
    empty. ``conversations`` may name further conv_ids, without turns: they are members of the
    root alone. Rows with a null conv_id are left out. Without any conversation there is no node.

    conv_id is the smallest member, saved_tokens what the subtree's members have in UTF-8 bytes
    beyond one copy of each turn, and ends_sha256 a digest of the members that end at the node.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn", F.unhex(F.md5(content)).alias("digest"), F.octet_length(text).cast("long").alias("size")
        ).alias("said"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = (
        rows.where(F.col("conv_id").isNotNull())
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list("said")).alias("said"))
        .select("conv_id", F.col("said.digest").alias("path"), F.col("said.size").alias("sizes"))
    )
    folder = work_path(spark, "prefix_trie")
    in_order = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    in_order.mapInArrow(lambda rows: _shards(rows, shard_turns), FOUND).write.parquet(folder)

    found = spark.read.schema(FOUND).parquet(folder)
    columns = [field.split()[0] for field in NODE.split(", ")]
    parts = found.where(F.col("node").isNotNull())
    merged = parts.groupBy("node").agg(
        *[F.first(name).alias(name) for name in ("parent", "depth", "size")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    kind = "node binary, " + NODE.rsplit(", ", 1)[0]
    summed = merged.repartition(1).mapInPandas(_add_up, kind)
    digests = (
        parts.where("ends != ''")
        .select("node", "shard", "ends")
        .repartition("node")
        .sortWithinPartitions("node", "shard")
        .mapInArrow(_digests, "node binary, ends_sha256 string")
    )
    spine = summed.join(digests, "node", "left").select(
        "node", *columns[:-1], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
    # By shard, since one shard's spine bounds how many nodes meet under one key.
    above = parts.select("shard", "node").join(
        spine.select("node", F.col("conv_id").alias("above")), "node"
    ).withColumnRenamed("node", "parent")
    rest = found.where(F.col("node").isNull())
    hanging = rest.where(F.col("parent").isNotNull()).join(above, ["shard", "parent"])
    return (
        rest.where(F.col("parent").isNull())
        .select(columns)
        .unionByName(hanging.withColumn("parent_conv_id", F.col("above")).select(columns))
        .unionByName(spine.select(columns))
    )
