"""Find stretches of text that repeat one phrase over and over, and collapse them to the phrase.

The suffixes of a text's words form a tree by their common beginnings.  Going up from the leaves, each node keeps
the places of its suffixes in lists by the word to their left.  Two places from different branches with different
words on their left are a maximal pair: what follows them is equal and can't be extended either way.  If they lie so
close that the equal parts overlap enough, the pair is a run, with their distance as its period.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.llm.bytegrams import slices


def suffixes(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``line`` in order, and how many codes each has in common with the one before it."""
    n = len(line)
    ranks = [np.unique(line, return_inverse=True)[1]]  # of the next 1, 2, 4, ... codes
    while ranks[-1].max() < n - 1:
        after = np.zeros(n, "i8")
        step = 1 << len(ranks) - 1
        after[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * np.int64(n + 1) + after, return_inverse=True)[1].astype("i4"))
    order = np.empty(n, "i8")
    order[ranks[-1]] = np.arange(n)
    common = np.zeros(n, "i8")
    for level in reversed(range(len(ranks))):
        a, b = order[:-1] + common[1:], order[1:] + common[1:]
        inside = np.flatnonzero(np.maximum(a, b) < n)
        same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        common[1 + same] += 1 << level
    return order, common


def find_runs(line: np.ndarray, words: int, repeats: int) -> np.ndarray:
    """Start, length and smallest period of every run of at least ``words`` codes and ``repeats`` periods, by start.

    ``repeats`` is 3 or more: then the two places of a run's pair have no other of their node between them, so in each
    list only the nearest places count.
    """
    least = _overlap(words, repeats)
    found: dict[tuple[int, int], int] = {}
    if len(line) <= least:
        return np.zeros((0, 3), "i8")
    order, common = suffixes(line)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    before = [-1, *line[:-1].tolist()]
    places, shared, at = order.tolist(), common.tolist(), rank.tolist()

    def tie(length: int, a: tuple, b: tuple) -> tuple:
        """Find the pairs between two neighbouring branches whose suffixes have ``length`` codes in common; join them."""
        (first, last, small), (low, high, large) = sorted((a, b), key=lambda x: x[1] - x[0])
        reach = length // (repeats - 1)
        for left, own in small.items():
            for x in own:
                if len(large) > 2 * reach:  # fewer places in reach than lists
                    near = [y for y in range(max(0, x - reach), min(len(at), x + reach + 1))
                            if low <= at[y] <= high and before[y] != left]
                else:
                    near = []
                    for word, others in large.items():
                        if word != left:
                            k = bisect(others, x)
                            near += others[max(0, k - 1):k + 1]
                for y in near:
                    period = abs(x - y)
                    if period <= reach and length + period >= words:
                        run = min(x, y), length + period
                        found[run] = min(period, found.get(run, period))
        for left, own in small.items():
            if left in large:
                for x in own:
                    insort(large[left], x)
            else:
                large[left] = own
        return min(first, low), max(last, high), large

    nodes: list[tuple[int, tuple]] = []  # branches still open, each with the length that its suffixes share
    for r in np.flatnonzero((common >= least) | (np.append(common[1:], 0) >= least)).tolist():
        node = r, r, {before[places[r]]: [places[r]]}
        up = shared[r + 1] if r + 1 < len(shared) else 0
        while nodes and nodes[-1][0] >= max(up, least):
            length, other = nodes.pop()
            node = tie(length, other, node)
            if length == up:
                break
        if up >= least:
            nodes.append((up, node))
    runs = np.array([(start, length, period) for (start, length), period in found.items()], "i8").reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _overlap(words: int, repeats: int) -> int:
    """The fewest codes that the two places of a run's pair can have in common."""
    return min(max((repeats - 1) * period, words - period) for period in range(1, words + 1))


def _repeating(codes: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """The texts in which some ``length`` words stand twice; only these can have runs."""
    grams = owner[:max(0, len(codes) - length + 1)].astype("u8")
    for k in range(length):
        grams = (grams ^ codes[k:k + len(grams)].astype("u8")) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    order = np.argsort(grams)
    return np.unique(owner[order[1:][grams[order[1:]] == grams[order[:-1]]]])


def text_runs(texts: list[bytes], words: int, repeats: int) -> list[tuple[int, np.ndarray, bytes]]:
    """For each text its number of words, its runs, and its words without the repetitions."""
    split = [text.split() for text in texts]
    codes = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode().indices.to_numpy()
    sizes = np.fromiter(map(len, split), "i8", len(split))
    owner = np.repeat(np.arange(len(split)), sizes)
    chosen = _repeating(codes, owner, _overlap(words, repeats))
    runs = {}
    if len(chosen):
        # Each text's words have codes of their own, so nothing is equal across texts.
        within = np.isin(owner, chosen)
        line = owner[within] * np.int64(len(codes)) + codes[within]
        found = find_runs(line, words, repeats)
        starts = np.cumsum(sizes[chosen]) - sizes[chosen]
        own = np.searchsorted(starts, found[:, 0], side="right") - 1
        found[:, 0] -= starts[own]
        runs = {int(chosen[k]): found[own == k] for k in np.unique(own)}
    none = np.zeros((0, 3), "i8")
    return [(len(own), runs.get(i, none), b" ".join(_collapse(own, runs[i]) if i in runs else own))
            for i, own in enumerate(split)]


def _collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run contains after its first period."""
    depth = np.zeros(len(words) + 1, "i8")
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def repeated_phrases(documents: DataFrame, words: int = 6, repeats: int = 4) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) per document.

    Words stand between ASCII white space.  ``runs`` lists every stretch of at least ``words`` words in which a
    phrase stands at least ``repeats`` times (3 or more), as start, length and period in words, by start and then by
    period; ``collapsed`` has each of them only once, with single spaces.  A null text counts as empty and has no
    runs.  Repeated rows and rows without an id each give a row of their own.
    """
    if repeats < 3:
        raise ValueError("repeats must be 3 or more")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.int64()
        kind = pa.list_(pa.struct([("start", whole), ("length", whole), ("period", whole)]))
        for batch in batches:
            for part, texts in slices(batch):
                sizes, runs, kept = zip(*text_runs(texts, words, repeats))
                listed = [[dict(zip(("start", "length", "period"), r)) for r in own.tolist()] for own in runs]
                yield pa.record_batch([part.column("doc_id"), pa.array(sizes, whole), pa.array(listed, kind),
                                       pa.array(kept, pa.binary())], names=["doc_id", "n_words", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary").withColumn(
        "collapsed", F.col("collapsed").cast("string"))
