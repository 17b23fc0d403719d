"""Periodic stretches of words in texts, found through a grammar of the text.

A run is a stretch of consecutive words that repeats itself: words ``period`` places apart are
the same, no shorter period does, and no neighbouring word carries it on. Runs count from
LEAST_REPEATS repeats and LEAST_WORDS words on.

1. Cut: in a run every window of WINDOW words comes again. Words outside such windows lie in
   no run and leave before the grammar is built, which is nearly all of ordinary prose.
2. Re-Pair: neighbouring symbols become a new symbol, frequent pairs first, until each stretch
   is one symbol. All pairs that outweigh their neighbours are replaced in one round.
3. Each symbol is searched once, only for runs across the border between its two halves: one
   half then starts or ends there with a square, two equal blocks side by side. Every run is
   found whole at the smallest symbol that holds it.
4. What a symbol holds is carried to all places where the grammar puts it, and of nested
   stretches of one period the longest stays.

Texts are handled in groups of some GROUP_WORDS words, so that numpy works on long arrays; a
text is never split, so memory follows the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.llm.words import mixed, window_keys, word_keys

LEAST_REPEATS, LEAST_WORDS = 4, 6
#: Words of a window that comes again in every run: the longest such for runs of one and two
#: repeating words, and so for all.
WINDOW = 5
GROUP_WORDS = 300_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())])

_GOLDEN = 0.6180339887498949


class Grammar(NamedTuple):
    """Symbols that each stand for two others, and where the text has them."""

    first: np.ndarray  # a place of each symbol
    half: np.ndarray  # words in its first part
    length: np.ndarray  # words in all
    symbol: np.ndarray  # every place of every symbol: which one,
    at: np.ndarray  # and where it starts


def recurring(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches whose windows all come again in the same text."""
    none = np.empty(0, np.int64)
    if len(keys) <= WINDOW:
        return none, none
    windows = window_keys(mixed(keys + text.astype(np.uint64)), WINDOW)
    inside = text[: len(windows)] == text[WINDOW - 1 :]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(windows) + 2, bool)  # a border on either side
    again[order[1:][same] + 1] = True
    again[order[:-1][same] + 1] = True
    again[1:-1] &= inside
    edges = np.flatnonzero(again[1:] != again[:-1])
    start, end = edges[::2], edges[1::2] + WINDOW - 1
    long = end - start >= LEAST_WORDS
    return start[long], end[long]


def build_grammar(words: np.ndarray, stretch: np.ndarray) -> Grammar:
    """Pairs symbols until every stretch is one; ``words`` are numbers from 0."""
    symbol, at, size = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
    n_symbols = n_words = int(words.max(initial=-1)) + 1
    found: list[tuple[np.ndarray, ...]] = []
    while len(pair := np.flatnonzero(stretch[1:] == stretch[:-1])):
        _, code, count = np.unique(
            symbol[pair] * n_symbols + symbol[pair + 1], return_inverse=True, return_counts=True
        )
        # Frequent pairs first, in powers of two; the fraction tells equally frequent ones apart.
        order = np.floor(np.log2(count)) + np.arange(len(count)) * _GOLDEN % 1.0
        weight = np.full(len(symbol) + 1, -1.0)
        weight[pair + 1] = order[code]
        before, here, after = weight[pair], weight[pair + 1], weight[pair + 2]
        # One word many times gives equal pairs that overlap: every other one is taken.
        place = np.arange(len(pair))
        chain = np.maximum.accumulate(np.where(before == here, 0, place))
        taken = np.flatnonzero(((place - chain) % 2 == 0) & (before <= here) & (after <= here))
        left = pair[taken]
        _, one, new = np.unique(code[taken], return_index=True, return_inverse=True)
        example = left[one]
        found.append(
            (at[example], size[example], size[example] + size[example + 1], new + n_symbols - n_words, at[left])
        )
        symbol[left] = new + n_symbols
        size[left] += size[left + 1]
        n_symbols += len(one)
        kept = np.ones(len(symbol), bool)
        kept[left + 1] = False
        symbol, at, size, stretch = symbol[kept], at[kept], size[kept], stretch[kept]
    if not found:
        return Grammar(*[np.empty(0, np.int64)] * 5)
    return Grammar(*map(np.concatenate, zip(*found, strict=True)))


def runs_across(words: np.ndarray, grammar: Grammar) -> np.ndarray:
    """Rows (symbol, start in it, end in it, period): the runs across each symbol's border."""
    low, high = grammar.first, grammar.first + grammar.length
    border = low + grammar.half
    most = np.where(grammar.length >= LEAST_WORDS, grammar.length // LEAST_REPEATS, 0)
    reach_low, reach_high = border.copy(), border.copy()  # of the runs found at each border
    found: list[tuple[int, int, int, int]] = []
    block, equal = 1, words.astype(np.int64)  # equal[i]: which block of this length starts at i
    while len(wide := np.flatnonzero(most >= block)):
        # Periods from one block to two, so two blocks that overlap cover one period.
        spread = np.minimum(2 * block - 1, most[wide]) - block + 1
        symbol = np.repeat(wide, spread)
        period = block + np.arange(len(symbol)) - np.repeat(np.cumsum(spread) - spread, spread)
        squares = []
        for start, reached in (
            (border[symbol], reach_high[symbol] >= border[symbol] + 2 * period),
            (border[symbol] - 2 * period, reach_low[symbol] <= border[symbol] - 2 * period),
        ):
            # A square inside a run of a shorter period tells nothing new.
            new = (start >= low[symbol]) & (start + 2 * period <= high[symbol]) & ~reached
            s, p, a = symbol[new], period[new], start[new]
            square = (equal[a] == equal[a + p]) & (equal[a + p - block] == equal[a + 2 * p - block])
            squares += zip(s[square].tolist(), p[square].tolist(), a[square].tolist(), strict=True)
        for s, p, a in sorted(squares):
            odd = np.flatnonzero(words[low[s] : high[s] - p] != words[low[s] + p : high[s]])
            next_odd = np.searchsorted(odd, a - low[s])
            start = int(odd[next_odd - 1]) + 1 if next_odd else 0
            end = int(odd[next_odd]) + p if next_odd < len(odd) else int(high[s] - low[s])
            reach_low[s] = min(reach_low[s], low[s] + start)
            reach_high[s] = max(reach_high[s], low[s] + end)
            if end - start >= max(LEAST_WORDS, LEAST_REPEATS * p):
                found.append((s, start, end, p))
        pairs = equal[:-block] * (int(equal.max()) + 1) + equal[block:]
        equal = np.unique(pairs, return_inverse=True)[1]
        block *= 2
    return np.array(found, np.int64).reshape(-1, 4)


def everywhere(found: np.ndarray, grammar: Grammar) -> np.ndarray:
    """Rows (start, end, period) in the text, each longest one once, in order."""
    order = np.argsort(grammar.symbol, kind="stable")
    symbols = grammar.symbol[order]
    first = np.searchsorted(symbols, found[:, 0])
    times = np.searchsorted(symbols, found[:, 0], side="right") - first
    place = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
    at = grammar.at[order[place]]
    _, start, end, period = np.repeat(found, times, axis=0).T
    start, end = start + at, end + at
    # By period and start, longest first: a stretch that ends no later than one before is in it.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    furthest = np.maximum.accumulate(end + period * (int(end.max(initial=0)) + 1))
    longest = np.concatenate([[True], furthest[1:] > furthest[:-1]])[: len(end)]
    start, end, period = start[longest], end[longest], period[longest]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    same = (start[1:] == start[:-1]) & (end[1:] == end[:-1])  # a multiple of the true period
    shortest = np.concatenate([[True], ~same])[: len(end)]
    return np.stack([start, end, period], axis=1)[shortest]


def find_runs(texts: list[list[bytes]]) -> dict[int, list[tuple[int, int, int]]]:
    """For each text with runs, their (start, length, period) by start, then period."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes)
    start, end = recurring(np.concatenate([word_keys(words) for words in texts]), text)
    if not len(start):
        return {}
    numbers: dict[bytes, int] = {}
    words: list[int] = []
    for t, a, b in zip(text[start].tolist(), start.tolist(), end.tolist(), strict=True):
        part = texts[t][a - offsets[t] : b - offsets[t]]
        words += [numbers.setdefault(word, len(numbers)) for word in part]
    length = end - start
    stretch = np.repeat(np.arange(len(start)), length)
    origin = start - (np.cumsum(length) - length)  # from places in the stretches to the texts
    ids = np.array(words, np.int64)
    grammar = build_grammar(ids, stretch)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for a, b, period in everywhere(runs_across(ids, grammar), grammar).tolist():
        place = a + int(origin[stretch[a]])
        t = int(text[place])
        found.setdefault(t, []).append((place - int(offsets[t]), b - a, period))
    return {t: sorted(runs, key=lambda run: (run[0], run[2])) for t, runs in found.items()}


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, each run cut to its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)] if runs else words)


def _groups(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    group: list[list[bytes]] = []
    size = 0
    for text in texts:
        group.append((text or b"").split())
        size += len(group[-1])
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        runs: list[list[dict[str, int]]] = []
        collapsed: list[str] = []
        for group in _groups(batch.to_pylist()):
            found = find_runs(group)
            for t, words in enumerate(group):
                here = found.get(t, [])
                runs.append([dict(zip(RUN.names, run, strict=True)) for run in here])
                collapsed.append(collapse(words, here).decode())
        yield pa.StructArray.from_arrays(
            [pa.array(runs, FOUND[0].type), pa.array(collapsed, pa.string())], fields=list(FOUND)
        )


def periodic_runs(text: Column) -> Column:
    """Of a string column: a struct of its ``runs`` and the ``collapsed`` text.

    Words are runs of characters other than ASCII white space, numbered from 0. Null counts as
    empty text, which has no runs.
    """
    kind = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
    return F.arrow_udf(_runs, kind)(text.cast("binary"))


def _further(a: Column, b: Column) -> Column:
    """Orders runs by repeats, most first, then by start and period; exact, without division."""
    more = b["length"] * a["period"] - a["length"] * b["period"]
    return F.signum(F.coalesce(*[F.nullif(x, F.lit(0)) for x in (more, a["start"] - b["start"])], a["period"] - b["period"])).cast("int")


def run_report(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: how many runs its text has, the one that repeats most, and
    SHA-256 digests of all runs and of the text with each run cut to its first period.

    A text without runs has nulls for the one. Rows of equal doc_id each give a row, a null
    doc_id stays null, and columns other than doc_id and text are not looked at.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    top = F.get(F.array_sort("runs", _further), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
