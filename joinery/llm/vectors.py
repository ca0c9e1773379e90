"""Near-duplicate embeddings through an inverted file with product quantisation.

Unit vectors go to the list of their nearest coarse centre; what is left is cut into subspaces and
each part replaced by the nearest entry of a small codebook.  Distances from a vector to the codes of
a list come from tables of its own distances to the codebook entries.  Each code keeps its exact error,
so dropping candidates by these distances loses no link; what remains is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.functions.components import connected_components
from joinery.functions.frames import cut
from joinery.llm.groups import Forest, compare_groups, tiles
from joinery.session import work_dir


@dataclass
class Index:
    """Coarse centres, and for each subspace its first and last dimension and its codebook."""

    centres: np.ndarray
    books: list[tuple[int, int, np.ndarray]]

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each unit vector's list, codes, and distance to what the codes stand for."""
        lists = _nearest(x, self.centres)
        rest = x - self.centres[lists]
        codes = np.stack([_nearest(rest[:, a:b], book) for a, b, book in self.books], axis=1)
        known = np.concatenate([book[codes[:, m]] for m, (_, _, book) in enumerate(self.books)], axis=1)
        return lists, codes.astype("u1"), np.linalg.norm(rest - known, axis=1)

    def probes(self, x: np.ndarray, lists: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) for every later list whose border with the row's own list is within reach.

        A neighbour lies within ``radius``, and may lie straight across the border.
        """
        far = ((x ** 2).sum(1)[:, None] + (self.centres ** 2).sum(1) - 2 * x @ self.centres.T)
        apart = np.linalg.norm(self.centres[lists][:, None] - self.centres[None], axis=2)
        near = far - far[np.arange(len(x)), lists][:, None] <= 2 * apart * radius
        return np.nonzero(near & (np.arange(len(self.centres)) > lists[:, None]))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1)


def _means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(x, centres)
        count = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, x)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres


def fit_index(sample: np.ndarray, lists: int, subspaces: int = 8, codes: int = 64) -> Index:
    """Fit coarse centres and codebooks by k-means on a sample of unit vectors."""
    centres = _means(sample, lists)
    rest = sample - centres[_nearest(sample, centres)]
    edges = np.linspace(0, sample.shape[1], min(subspaces, sample.shape[1]) + 1).astype(int)
    return Index(centres, [(a, b, _means(rest[:, a:b], codes)) for a, b in zip(edges, edges[1:])])


def _unit(column: pa.Array) -> np.ndarray:
    x = np.stack(column.to_numpy(zero_copy_only=False)).astype("f8")
    return x / np.abs(x).max(axis=1, keepdims=True) / np.linalg.norm(
        x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, cosine: float = 0.98, sample: int = 16_384,
                 list_rows: int = 4096) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of (vec_id, embedding, label).

    Rows are linked if their labels are equal and their cosine, in double precision, reaches
    ``cosine``.  Vectors that are null, empty, zero or hold null or non-finite parts, and rows with a
    null label or id, link with nothing.  Equal vectors are compared once and counted as often as they
    occur.  The index is fitted on the ``sample`` distinct vectors with the smallest hash and holds all
    of them, in lists of about ``list_rows``; vectors of another length than the sample's most common
    one are compared without it.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    parts = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
                        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                        & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = cut(vectors.select("vec_id", "label", parts.alias("embedding"), usable.alias("usable")))
    classes = cut(rows.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    chosen = classes.orderBy(F.xxhash64("id"), "id").limit(sample).select("embedding").toArrow()["embedding"]
    if len(chosen):
        size = int(np.bincount(chosen.combine_chunks().value_lengths().to_numpy()).argmax())
        same = chosen.filter(pa.compute.equal(pa.compute.list_value_length(chosen), size)).combine_chunks()
        index = fit_index(_unit(same), max(1, min(len(same) // 16, classes.count() // list_rows)))
        found = cut(_links(classes, index, size, cosine))
        counts = found.groupBy("id").agg(F.sum("links").alias("links"))
        components = connected_components(found, "id", "root").withColumnRenamed("node", "id")
        classes = classes.join(counts, "id", "left").join(components, "id", "left")
    else:
        classes = classes.withColumns({"links": F.lit(0), "component": F.col("id")})
    classes = classes.select("label", "embedding", F.lit(True).alias("usable"), F.coalesce("component", "id").alias("component_id"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(classes, ["label", "embedding", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def _links(classes: DataFrame, index: Index, size: int, cosine: float) -> DataFrame:
    """(id, links, root): per class and list the number of linked rows, and a class it is tied to."""
    radius = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-6

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.list_value_length(batch.column("embedding")).to_numpy()
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                for at in range(0, part.num_rows, 1024):
                    yield _placed(part.slice(at, 1024), index if n == size else None, radius)

    def compare(group: dict) -> pa.Table | None:
        n = len(group["id"])
        x = np.frombuffer(b"".join(group["vector"]), "f8").reshape(n, -1)
        links, forest = np.zeros(n, "i8"), Forest(n)
        coded = group["list"][0] >= 0
        if coded:
            codes = np.frombuffer(b"".join(group["codes"]), "u1").reshape(n, -1)
            rest = x - index.centres[group["list"][0]]
        for i, j, pairs in tiles(group):
            if coded:
                pairs &= _reachable(index, rest, codes, group, i, j, radius)
            a, b = np.nonzero(pairs)
            a, b = i[a], j[b]
            near = np.concatenate([np.einsum("ij,ij->i", x[a[k:k + 65536]], x[b[k:k + 65536]]) >= cosine
                                   for k in range(0, len(a), 65536)] or [np.zeros(0, bool)])
            a, b = a[near], b[near]
            np.add.at(links, a, group["copies"][b])
            np.add.at(links, b, group["copies"][a])
            forest.join(a, b)
        tied = np.flatnonzero(links)
        if not len(tied):
            return None
        return pa.table({"id": group["id"][tied], "links": links[tied], "root": group["id"][forest.root[tied]]})

    placed = classes.select("label", "id", "copies", "embedding").mapInArrow(
        place, "label long, list int, own boolean, id long, copies long, vector binary, codes binary, error double")
    return compare_groups(placed, ["label", "list"], "id", compare, "id long, links long, root long")


def _placed(part: pa.RecordBatch, index: Index | None, radius: float) -> pa.RecordBatch:
    """A row in each vector's own list, and one in every later list that may hold a neighbour."""
    x = _unit(part.column("embedding"))
    n = len(x)
    if index is None:  # negative list numbers: one list for each length
        lists, codes, error = np.full(n, -x.shape[1]), np.zeros((n, 1), "u1"), np.zeros(n)
        more, to = np.zeros(0, int), np.zeros(0, int)
    else:
        lists, codes, error = index.encode(x)
        more, to = index.probes(x, lists, radius)
    row = np.concatenate([np.arange(n), more])
    raw = lambda a: pa.array([v.tobytes() for v in a[row]], pa.binary())
    return pa.record_batch({
        "label": part.column("label").cast(pa.int64()).take(pa.array(row)),
        "list": pa.array(np.concatenate([lists, to]), pa.int32()), "own": pa.array(np.arange(len(row)) < n),
        "id": part.column("id").cast(pa.int64()).take(pa.array(row)), "copies": part.column("copies").take(pa.array(row)),
        "vector": raw(x), "codes": raw(codes), "error": pa.array(error[row])})


def _reachable(index: Index, rest: np.ndarray, codes: np.ndarray, group: dict, i: np.ndarray,
               j: np.ndarray, radius: float) -> np.ndarray:
    """Pairs whose table distance leaves room for a link, given the error of the coded vector.

    The coded vector of a pair has to be one of the list's own; where only i is, the pair is looked at
    from j's side.
    """
    def table(queries: np.ndarray, coded: np.ndarray) -> np.ndarray:
        total = np.zeros((len(queries), len(coded)))
        for m, (a, b, book) in enumerate(index.books):
            part = rest[queries, a:b]
            each = (part ** 2).sum(1)[:, None] + (book ** 2).sum(1) - 2 * part @ book.T
            total += each[:, codes[coded, m]]
        return np.sqrt(np.maximum(total, 0)) <= radius + group["error"][coded] + 1e-9

    own = group["own"].astype(bool)[j]
    near = np.zeros((len(i), len(j)), bool)
    near[:, own] = table(i, j[own])
    near[:, ~own] = table(j[~own], i).T
    return near
