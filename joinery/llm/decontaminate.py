"""Find benchmark passages in training documents, also where words were replaced.

A mask picks some of the words in a short window and ignores the others, so a replaced word only
breaks the windows in which it is picked.  Hashes of the picked words are joined between benchmark and
documents, and around each hit the two texts are laid side by side and compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.functions.frames import cut
from joinery.llm.memory import tidy

#: Word positions that each mask picks.  Together they hit every passage of 15 words in which any three
#: words were replaced.
MASKS = ((0, 1, 3, 4, 5, 6), (0, 1, 2, 6, 9, 10), (0, 1, 5, 6, 8, 10))
SPAN = 11
#: The filter of benchmark hashes has this many bits whatever the benchmark's size.
FILTER_BITS = 1 << 26
_WORD = re.compile(r"\w+")
_words: dict[str, int] = {}


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit code for each word; case and punctuation don't count."""
    return codes(_WORD.findall((text or "").lower()))


def codes(words: list[str]) -> np.ndarray:
    """A 64-bit code for each of ``words``."""
    if len(_words) > 200_000:
        _words.clear()
    for word in set(words).difference(_words):
        _words[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
    return np.fromiter(map(_words.__getitem__, words), "u8", len(words))


def seeds(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, the hash of the picked words at every position."""
    for number, mask in enumerate(MASKS):
        n = max(0, len(codes) - mask[-1])
        total = np.full(n, number + 1, "u8")
        for at in mask:
            total = (total ^ codes[at:at + n]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        yield total


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """(hash, item_id, item_at) for every position of every benchmark item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id"), batch.column("text").to_pylist()):
                for found in seeds(word_codes(text)):
                    yield pa.record_batch({"hash": found.view("i8"), "item_id": pa.array([item.as_py()] * len(found), pa.int64()),
                                           "item_at": np.arange(len(found), dtype="i4")})

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "hash long, item_id long, item_at int")


def seed_filter(found: DataFrame) -> np.ndarray:
    """A bit table of fixed size in which each hash sets two bits."""
    low = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    high = F.shiftrightunsigned("hash", 32).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = found.select(F.explode(F.array(low, high)).alias("bit")).groupBy(
        F.shiftright("bit", 5).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(bit & 31 AS INT)))").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 32, "u4")
    table[words["word"].to_numpy()] = words["bits"].to_numpy().astype("u4")
    return np.unpackbits(table.view("u1"), bitorder="little").astype(bool)


def hit_regions(documents: DataFrame, wanted: np.ndarray, margin: int = 64) -> DataFrame:
    """The parts of documents around hashes that pass the filter: (region, doc_id, first, words, at, hash).

    Hits whose surroundings (``margin`` words on either side) meet share a region.  ``words`` are codes;
    ``at`` and ``hash`` list the hits, counted from the region's first word.
    """
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def regions(codes: np.ndarray, table: np.ndarray) -> Iterator[tuple]:
        at, hashes = [], []
        for found in seeds(codes):
            for shift in (0, 32):
                bit = (found >> np.uint64(shift)) & np.uint64(FILTER_BITS - 1)
                passed = (table[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype("u1")) & 1
                kept = np.flatnonzero(passed) if shift == 0 else kept[passed[kept] > 0]
            at.append(kept)
            hashes.append(found[kept])
        at, hashes = np.concatenate(at), np.concatenate(hashes)
        order = np.argsort(at, kind="stable")
        at, hashes = at[order], hashes[order]
        cuts = np.flatnonzero(np.diff(at) > 2 * margin + SPAN) + 1
        for own, found in zip(np.split(at, cuts), np.split(hashes, cuts)):
            if len(own):
                first = max(0, own[0] - margin)
                yield first, codes[first:own[-1] + SPAN + margin].view("i8"), own - first, found.view("i8")

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            rows = [(doc.as_py(), *region) for doc, text in zip(batch.column("doc_id"), batch.column("text"))
                    for region in regions(word_codes(text.as_py()), table)]
            _words.clear()  # the worker goes on to other jobs
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, (
                pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())))],
                names=["doc_id", "first", "words", "at", "hash"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, first long, words array<long>, at array<int>, hash array<long>").withColumn(
        "region", F.monotonically_increasing_id())


def contaminated(documents: DataFrame, benchmark: DataFrame, min_words: int = 12,
                 identity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_equal) for each document that holds part of an item.

    A passage counts if at least ``min_words`` of its words equal the item's in the same places and these
    are at least ``identity`` of the passage; the longest one per document and item is returned.  Items
    and documents that are null, empty or shorter than that are never matched; a document without an id
    is reported with a null one.
    """
    items = cut(benchmark_seeds(benchmark))
    regions = cut(hit_regions(documents, seed_filter(items)))
    hits = regions.select("region", F.explode(F.arrays_zip("at", "hash")).alias("x")).select(
        "region", "x.at", "x.hash").join(items, "hash").select(
        "region", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    texts = benchmark.select(F.col("item_id").cast("long"), F.col("text").alias("item"))
    pairs = hits.join(regions.select("region", "doc_id", "first", "words"), "region").join(texts, "item_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, shifts = batch.column("words"), batch.column("shift").to_pylist()
            found = [_passage(np.asarray(words[i].values), word_codes(item).view("i8"), shifts[i], identity)
                     for i, item in enumerate(batch.column("item").to_pylist())]
            first, n, equal = (np.array(x, "i8") for x in zip(*found)) if found else [np.zeros(0, "i8")] * 3
            yield pa.record_batch([batch.column("doc_id"), batch.column("item_id"),
                                   pa.array(first + batch.column("first").to_numpy()), pa.array(n), pa.array(equal)],
                                  names=["doc_id", "item_id", "first_word", "n_words", "n_equal"])

    passages = pairs.select("doc_id", "item_id", "first", "words", "shift", "item").mapInArrow(
        run, "doc_id long, item_id long, first_word long, n_words long, n_equal long")
    return passages.where(F.col("n_equal") >= min_words).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("n_equal", "first_word", "n_words")).alias("x")).select(
        "doc_id", "item_id", "x.first_word", "x.n_words", "x.n_equal")


def _passage(words: np.ndarray, item: np.ndarray, shift: int, identity: float) -> tuple[int, int, int]:
    """Where the common passage with the most equal words starts, its length and number of equal words.

    ``item`` lies ``shift`` words into ``words``.  Of the stretches in which at least ``identity`` of the
    words are equal, the longest one for each end is looked at: it starts at the first place where the
    surplus of equal words is no higher than at the end.
    """
    first = max(0, shift)
    both = min(len(words), shift + len(item)) - first
    equal = words[first:first + both] == item[first - shift:first - shift + both]
    if not equal.any():
        return first, 0, 0
    count = np.concatenate([[0], np.cumsum(equal)])
    surplus = np.round(count - identity * np.arange(len(count)), 6)
    starts = np.searchsorted(-np.minimum.accumulate(surplus), -surplus)
    end = int(np.argmax(count - count[starts]))
    inside = starts[end] + np.flatnonzero(equal[starts[end]:end])  # other words at the borders don't belong to it
    return first + int(inside[0]), int(inside[-1] - inside[0]) + 1, len(inside)
