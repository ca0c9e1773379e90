"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

The 64 bits are grouped into parts so that bits that tend to agree share a part.  Two fingerprints
within the distance must be close in at least one part: with thresholds t that add up to distance -
parts + 1, some part differs in at most its t bits.  The thresholds are unequal: they are chosen, with
the number of parts, to make the expected number of candidates smallest.  Every candidate is verified
on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinery.functions.components import connected_components
from joinery.functions.frames import cut
from joinery.llm.groups import Forest, compare_groups, tiles
from joinery.llm.memory import tidy
from joinery.session import work_dir

BITS = 64
_SET = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1, bitorder="little").astype("i8")


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed integer: a bit is set if it is in over half the hashes.

    Words are separated by ASCII white space, letters A-Z lower-cased; the hashes are those of all
    shingles, repeats included.  A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1)
    starts = (ends - ends[0] - np.fromiter(map(len, words), "i8", len(words)) + len(words[0]))[:n].tolist()
    pieces = [line[a:b] for a, b in zip(starts, (ends[-n:] - 1).tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), "u8", n).view("u1").reshape(n, 8)
    counts = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ _SET for i in range(8)])
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp) of every document; a null text counts as empty."""
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for every two bits how often both are set (64 x 64)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch.column("fp").to_numpy().view("u1").reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype("f4")
            total, both = total + len(bits), both + bits.T @ bits
        yield pa.record_batch([pa.array(range(-1, BITS * BITS), pa.int32()),
                               pa.array([total, *both.ravel()], pa.float64())], names=["cell", "n"])

    rows = prints.select("fp").mapInArrow(run, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for r in rows:
        cells[r.cell + 1] = r.n
    return int(cells[0]), cells[1:].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of equal size, each grown from a bit by those most correlated with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, found = list(range(BITS)), []
    for k in range(parts, 0, -1):
        part = [max(free, key=lambda b: alike[b, free].sum())]
        free.remove(part[0])
        while len(part) < (len(free) + len(part)) / k:
            part.append(max(free, key=lambda b: alike[b, part].sum()))
            free.remove(part[-1])
        found.append(sorted(part))
    return found


def part_key(bits: list[int]) -> Column:
    """The given bits of ``fp``, packed next to each other."""
    return reduce(lambda a, b: a.bitwiseOR(b), [
        F.shiftleft(F.shiftrightunsigned("fp", b).bitwiseAND(F.lit(1).cast("long")), i) for i, b in enumerate(bits)])


def plan_parts(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """The parts to search and their thresholds, by the lowest expected cost.

    How many pairs agree in a whole part is counted over all fingerprints; how many more come with
    each bit that may differ follows from how often single bits agree.  Dynamic programming then
    deals out the thresholds for each number of parts.
    """
    n, both = bit_counts(prints)
    choices = {m: group_bits(n, both, m) for m in range(2, distance + 2)} or {1: [list(range(BITS))]}
    flat = [(m, i, bits) for m, parts in choices.items() for i, bits in enumerate(parts)]
    keys = F.array(*[F.struct(F.lit(k).alias("part"), part_key(bits).alias("key")) for k, (_, _, bits) in enumerate(flat)])
    equal = {r.part: r.pairs for r in prints.select(F.explode(keys).alias("x")).groupBy("x.part", "x.key").count()
             .groupBy("part").agg(F.sum(F.col("count").cast("double") * F.col("count") / 2).alias("pairs")).collect()}
    share = np.diag(both) / max(n, 1)
    odds = 2 * share * (1 - share) / np.maximum(1 - 2 * share * (1 - share), 1e-9)
    best = (float("inf"), [])
    for m, parts in choices.items():
        state = {0: (0.0, [])}  # thresholds dealt so far, each counted one higher
        for i, bits in enumerate(parts):
            pairs = equal.get(flat.index((m, i, bits)), 0.0)
            sums = np.cumsum(np.poly(-odds[bits])[:distance + 1])  # one, two, ... bits that differ
            cost = [0.0] + [20.0 * n * sum(comb(len(bits), d) for d in range(t + 1)) + pairs * sums[t]
                            for t in range(distance + 1)]
            state = {total: min(((c + cost[t], [*ts, t - 1]) for s, (c, ts) in state.items()
                                 if (t := total - s) >= 0), key=lambda x: x[0]) for total in range(distance + 2)}
        best = min(best, (state[distance + 1][0], list(zip(parts, state[distance + 1][1]))), key=lambda x: x[0])
    return [(bits, t) for bits, t in best[1] if t >= 0]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b): ids of fingerprints within the distance, enough of them to tie each class together."""
    rows = []
    for part, (bits, t) in enumerate(plan_parts(prints, distance)):
        flips = [sum(1 << i for i in c) for d in range(1, t + 1) for c in combinations(range(len(bits)), d)]
        own = prints.select("id", "fp", F.lit(part).alias("part"), part_key(bits).alias("key"), F.lit(True).alias("own"))
        rows.append(own)
        if flips:
            near = F.explode(F.transform(F.lit(flips).cast("array<long>"), lambda x: x.bitwiseXOR(F.col("key"))))
            rows.append(own.withColumns({"key": near, "own": F.lit(False)}))

    def compare(group: dict) -> pa.Table | None:
        prints, ids, forest = group["fp"].view("u8"), group["id"], Forest(len(group["id"]))
        for i, j, pairs in tiles(group):
            pairs &= np.bitwise_count(prints[i][:, None] ^ prints[j][None, :]) <= distance
            a, b = np.nonzero(pairs)
            forest.join(i[a], j[b])
        tied = np.flatnonzero(forest.root != np.arange(len(ids)))
        return pa.table({"a": ids[tied], "b": ids[forest.root[tied]]}) if len(tied) else None

    return compare_groups(reduce(DataFrame.union, rows), ["part", "key"], "id", compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) per document.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; a component is
    named by its smallest id.  Rows without an id join the component of their fingerprint, if a row
    with an id has it, and tie nothing together (else the component is null).
    """
    work_dir(documents.sparkSession)
    docs = cut(fingerprints(documents, shingle))
    prints = docs.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("id")).checkpoint()
    found = connected_components(near_links(prints, distance), "a", "b")
    classes = prints.join(found, prints["id"] == found["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return docs.join(classes, "fp", "left").select("doc_id", "fp", "component_id")
