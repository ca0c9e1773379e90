"""Pack training examples into sequences under several limits at once.

Each example asks for tokens, one segment (attention mask) and loss-bearing tokens.  A sequence is
filled with the example whose demands best match what is still free, measured by the dot product of
the two, until nothing more fits.  Examples are packed in pools as they stream by, so nothing is
shuffled and a task holds one pool at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.llm.memory import tidy
from joinery.llm.tokens import WORD_CHARS, token_ids

POOL = 8192
PIECES = "doc_id long, start long, ids binary, tokens long, loss long, doc_tokens long"
PLACE = "sequence_id long, offset long"


def pack_documents(documents: DataFrame, definition: str, end_id: int, tokens: int, segments: int,
                   remember: int = WORD_CHARS, pool: int = POOL) -> DataFrame:
    """Tokenise documents, cut them into pieces of at most ``tokens`` ids and pack the pieces.

    One row per piece: its document, first id there, ``ids`` (little-endian 32-bit integers), sizes, and
    place.  Every id bears loss but a document's first, which nothing precedes.  A null text counts as
    empty and gives the end id alone.  ``remember`` and ``pool`` bound the memory for words (see
    ``token_ids``) and for pieces that are packed together.
    """
    limits = np.array([tokens, segments, tokens])

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(_pieces(token_ids(batches, definition, end_id, remember), tokens), limits, pool)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"{PIECES}, {PLACE}")


def _pieces(documents: Iterator[tuple], length: int) -> Iterator[pa.RecordBatch]:
    rows = []
    for doc_id, ids in documents:
        for start in range(0, len(ids), length):
            piece = ids[start:start + length]
            rows.append((doc_id, start, piece.tobytes(), len(piece), len(piece) - (start == 0), len(ids)))
        if len(rows) >= 1000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    whole = pa.int64()
    kinds = [("doc_id", whole), ("start", whole), ("ids", pa.binary()), ("tokens", whole), ("loss", whole),
             ("doc_tokens", whole)]
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)],
                           schema=pa.schema(kinds))


def pack(examples: DataFrame, tokens: int, segments: int, loss: int, pool: int = POOL) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (in tokens, within the sequence) to every example.

    ``examples`` has the columns ``tokens`` and ``loss`` (nulls count as 0) and any others, which are
    kept.  A sequence holds at most ``tokens`` tokens, ``segments`` examples and ``loss`` loss-bearing
    tokens; an example that breaks a limit by itself gets a sequence of its own.  The same input files
    give the same sequences, also when a lost task runs again.
    """
    kept = examples.drop("sequence_id", "offset")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), PLACE])
    limits = np.array([tokens, segments, loss])
    return kept.mapInArrow(lambda batches: _packed(batches, limits, pool), schema)


def _packed(batches: Iterator[pa.RecordBatch], limits: np.ndarray, pool: int) -> Iterator[pa.RecordBatch]:
    """Pack pool after pool; sequences are numbered from the task's own first number."""
    first, waiting, count = TaskContext.get().partitionId() << 33, [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= pool:
            out, used = _pack_pool(waiting, limits, first)
            yield from out
            first, waiting, count = first + used, [], 0
    if count:
        yield from _pack_pool(waiting, limits, first)[0]


def _pack_pool(batches: list[pa.RecordBatch], limits: np.ndarray, first: int) -> tuple[list, int]:
    rows = pa.Table.from_batches(batches)
    size = {c: np.nan_to_num(rows.column(c).to_numpy().astype("f8")).astype("i8") for c in ("tokens", "loss")}
    bins = assign(np.stack([size["tokens"], np.ones(len(rows), "i8"), size["loss"]], axis=1), limits)
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(size["tokens"][order])
    before = ends - size["tokens"][order]
    starts = np.flatnonzero(np.diff(bins[order], prepend=-1))
    offset = before - np.repeat(before[starts], np.diff(starts, append=len(order)))
    out = rows.take(pa.array(order)).append_column("sequence_id", pa.array(first + bins[order])).append_column(
        "offset", pa.array(offset))
    return out.to_batches(max_chunksize=1000), int(bins.max()) + 1


def assign(demand: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The bin of each row of ``demand`` (one column per limit).

    Equal demands are handled as one kind.  The dot product weighs a limit by how much of it all rows
    together ask for, so the scarcest one decides.
    """
    bins = np.full(len(demand), -1)
    alone = (demand >= limits)[:, [0, -1]].any(axis=1) | (demand > limits).any(axis=1)
    bins[alone] = np.arange(alone.sum())
    n = int(alone.sum())
    rest = np.flatnonzero(~alone)
    if not len(rest):
        return bins
    kinds, kind, left = np.unique(demand[rest], axis=0, return_inverse=True, return_counts=True)
    members = np.split(rest[np.argsort(kind.ravel(), kind="stable")], np.cumsum(left)[:-1])
    share = kinds / limits
    weighted = share * (share * left[:, None]).sum(axis=0)
    while left.any():
        free = limits.copy()
        while True:
            fits = (left > 0) & (kinds <= free).all(axis=1)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, weighted @ (free / limits), -1.0)))
            left[best] -= 1
            bins[members[best][left[best]]] = n
            free = free - kinds[best]
        n += 1
    return bins
