"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.session import work_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are tied to its
    smallest neighbour, then every node's smaller neighbours are.  The number of steps grows with
    the logarithm of the longest path, and a node with very many neighbours is only ever
    aggregated and joined, never gathered in one place.  Each step is checkpointed, so a lost
    executor costs one step.  Links with a null end, and of a node to itself, are left out.
    """
    work_dir(links.sparkSession)
    ends = links.where(F.col(a) != F.col(b))
    pairs = ends.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint()
    state = _state(pairs)
    while True:
        both = pairs.select(F.col("lo").alias("node"), F.col("hi").alias("other")).union(
            pairs.select("hi", "lo"))
        least = both.groupBy("node").agg(F.min("other").alias("root")).select(
            F.col("node").alias("lo"), F.least("node", "root").alias("root"))
        larger = pairs.join(least, "lo").select("hi", F.col("root").alias("lo")).distinct()
        least = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        smaller = larger.join(least, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        pairs = smaller.where("hi > lo").union(least).distinct().checkpoint()
        before, state = state, _state(pairs)
        if state == before:
            break
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        pairs.select("lo", "lo").distinct())


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first())
