"""Compare the rows that share a key, without gathering a large group in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task holds at most twice over, and the side of one tile of comparisons.
LARGE, TILE = 20_000, 1024


def compare_groups(rows: DataFrame, keys: list[str], member: str, compare: Callable, schema: str,
                   large: int = LARGE) -> DataFrame:
    """Run ``compare(group)`` so that any two rows with equal ``keys`` meet in one call.

    ``group`` maps column names to numpy arrays.  A key with over ``large`` rows is dealt into
    chunks by ``member``, and every two chunks meet in a call of their own, where ``side`` is 0 for
    one chunk and 1 for the other; rows of one side are not to be compared there.  Other calls have
    all rows on side 0 with ``split`` false.  ``compare`` returns the columns of ``schema`` or None.
    """
    sizes = rows.groupBy(*keys).count().where(F.col("count") > large).select(
        *keys, F.ceil(F.col("count") / large).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64(member), F.col("chunks")).cast("int")
    dealt = rows.join(sizes, keys, "left").withColumn("chunks", F.coalesce("chunks", F.lit(1))).withColumn(
        "chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other"),
                               "side": (F.col("chunk") > F.col("other")).cast("int")}).drop(
        "chunks", "chunk", "other")
    by = [*keys, "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches, by):
            group["split"] = group["low"][0] != group["high"][0]
            if (found := compare(group)) is not None:
                yield from found.to_batches(max_chunksize=20_000)

    return dealt.repartition(*by).sortWithinPartitions(*by).mapInArrow(run, schema)


def _runs(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[dict]:
    """Each run of at least two rows with equal ``by``, whole even where it spans batches."""
    held: dict = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        new = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        held = {n: np.concatenate([held[n], v]) for n, v in new.items()} if held else new
        change = np.zeros(len(held[by[0]]) - 1, bool)
        for name in by:
            change |= held[name][1:] != held[name][:-1]
        cuts = np.concatenate([[0], np.flatnonzero(change) + 1])
        for i in np.flatnonzero(np.diff(cuts) > 1):
            yield {n: v[cuts[i]:cuts[i + 1]] for n, v in held.items()}
        held = {n: v[cuts[-1]:] for n, v in held.items()}
    if held and len(held[by[0]]) > 1:
        yield held


def tiles(group: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers (i, j) and which of their pairs to compare, in tiles of bounded size.

    Every pair of rows is met once; two rows with ``own`` false are not compared.
    """
    own, side = group["own"].astype(bool), group["side"]
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if group["split"] else left
    for a in range(0, len(left), TILE):
        i = left[a:a + TILE]
        for b in range(0 if group["split"] else a, len(right), TILE):
            j = right[b:b + TILE]
            pairs = own[i][:, None] | own[j][None, :]
            yield i, j, pairs if group["split"] else pairs & (i[:, None] < j[None, :])


class Forest:
    """Joins row numbers into classes; ``root`` is each row's class, named by its first row."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.root[i], self.root[j]
            apart = a != b
            if not apart.any():
                return
            parent = np.arange(len(self.root))
            np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (parent[parent] != parent).any():
                parent = parent[parent]
            self.root = parent[self.root]
