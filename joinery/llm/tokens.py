"""Tokenise documents, and keep the ids in Arrow files of equal-length sequences.

``write_token_files`` puts all documents in id order into files that hold record batches of two
fixed-size lists, ``tokens`` and ``mask``: any sequence, or any document, is found by arithmetic and
read from a memory map without copying.  A table beside the files says where each document lies.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinery.session import new_output_dir

#: Texts handled together, and the characters of words that one worker remembers.
TEXTS, WORD_CHARS = 256, 12_000_000
_STOPS = {".", ","}
_encoders: dict[int, Encoder] = {}


class _Words(dict):
    """The ids of words (each with the space or line break before it), found when first asked for.

    A run of letters is never divided before its merges are applied, so it goes straight to the model;
    everything else goes through the whole tokenizer.  ``spaced`` collects words that end in white space.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.chars, self.spaced = tokenizer, tokenizer.model, 0, set()
        self.normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.letters = _Letters(tokenizer.pre_tokenizer)
        self.space = self.letters.written(" a")[:-1]

    def __missing__(self, word: str) -> bytes:
        first, core = word[:1], word[1:] if word[:1] == " " else word
        if core[-1:] in _STOPS and core[:-1].isalpha() and "İ" not in core:  # its dot would join the stop
            return self[word[:-1]] + self[core[-1]]
        if first == "\n" and len(word) > 1 and not word[1].isspace():
            return self[first] + self[word[1:]]
        letters = self.normal(core) if core.isalpha() else ""
        if letters.isalpha():
            text = letters if letters.isascii() else letters.translate(self.letters)
            parts = self.model.tokenize(self.space + text if first == " " else text)
            found = pack(f"<{len(parts)}I", *[t.id for t in parts])
        else:
            found = self.whole(word)
        if word[-1:].isspace():
            self.spaced.add(word)
        self[word] = found
        self.chars += len(word)
        return found

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4").tobytes()


class _Letters(dict):
    """How the tokenizer writes each letter for its model, for ``str.translate``."""

    def __init__(self, rule):
        super().__init__()
        self.rule = rule

    def written(self, text: str) -> str:
        return "".join(part for part, _ in self.rule.pre_tokenize_str(text))

    def __missing__(self, code: int) -> str:
        self[code] = self.written(chr(code))
        return self[code]


class Encoder:
    """A byte-pair tokenizer that remembers the ids of words, as little-endian 32-bit integers.

    Cutting a text before each space and line break doesn't change its ids, unless white space stands
    before the cut; such texts are encoded in one go.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.words, self.remember = _Words(self.tokenizer), WORD_CHARS

    def encode(self, text: str) -> bytes:
        if self.words.chars > self.remember:
            self.words = _Words(self.tokenizer)
        if "\0" in text:
            return self.words.whole(text)
        words = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        found = b"".join(map(self.words.__getitem__, words))
        spaced = self.words.spaced
        return self.words.whole(text) if spaced and not spaced.isdisjoint(words) else found


def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer's JSON definition."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def token_ids(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, remember: int = WORD_CHARS) -> Iterator[tuple]:
    """(row, ids) for rows of (doc_id, text): ids as 32-bit integers, the end id last.

    Words of ``remember`` characters in all are kept with their ids; fewer take less memory and more time.
    """
    coder, end = encoder(definition), np.array([end_id], dtype="<u4").tobytes()
    coder.remember = remember
    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS):
            part = batch.slice(i, TEXTS)
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                yield doc_id, np.frombuffer(coder.encode(text or "") + end, dtype="<u4")


class _FileWriter:
    """Appends ids to one Arrow file of fixed-size sequences; only the last sequence is padded."""

    def __init__(self, folder: str, length: int, rows: int, dtype: str):
        from pyarrow import fs

        self.store, root = fs.FileSystem.from_uri(folder)
        self.store.create_dir(root)
        self.name = f"{uuid.uuid4().hex}.arrow"
        self.length, self.batch, self.dtype = length, length * rows, dtype
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(self.store.open_output_stream(f"{root}/{self.name}"), self.schema)
        self.waiting, self.count, self.written = [], 0, 0

    def add(self, ids: np.ndarray) -> int:
        """Append a document; returns where in the file it starts."""
        start = self.written + self.count
        self.waiting.append(ids.astype(self.dtype))
        self.count += len(ids)
        if self.count >= self.batch:
            ids = np.concatenate(self.waiting)
            whole = self.count // self.batch * self.batch
            for i in range(0, whole, self.batch):
                self._write(ids[i:i + self.batch], self.batch)
            self.waiting, self.count = [ids[whole:]], self.count - whole
        return start

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < real)
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
             pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))
        self.written += real

    def close(self) -> None:
        if self.count:
            ids = np.concatenate(self.waiting)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()


INDEX = "doc_id long, part int, file string, at long, n_tokens long"


def write_token_files(documents: DataFrame, definition: str, end_id: int, length: int = 2048,
                      rows: int = 128) -> str:
    """Tokenise all documents and write them in ascending id order; returns the folder.

    ``sequences/`` holds Arrow files with ``rows`` sequences of ``length`` ids in each record batch
    (mask: true for ids, false for padding, which only ends a file).  ``index/`` is a table with each
    document's file, its first position there and its number of ids.  A null text counts as empty and
    gives the end id alone; rows without an id come first; rows with equal ids lie next to each other.
    A task that is run again writes a new file, and the index names only the files of tasks that ended.
    """
    folder = new_output_dir(documents.sparkSession, "token-files")
    kind = "uint16" if _vocabulary(definition) <= 1 << 16 else "uint32"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out, index = TaskContext.get().partitionId(), None, []
        for doc_id, ids in token_ids(batches, definition, end_id):
            out = out or _FileWriter(f"{folder}/sequences", length, rows, kind)
            index.append((doc_id, part, out.name, out.add(ids), len(ids)))
            if len(index) >= 20_000:
                yield _index_rows(index)
                index = []
        if out:
            out.close()
        yield _index_rows(index)

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", F.crc32(F.col("text").cast("binary")))
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return folder


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("doc_id", pa.int64()), ("part", pa.int32()), ("file", pa.string()), ("at", pa.int64()),
             ("n_tokens", pa.int64())]
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)],
                           schema=pa.schema(kinds))


def _vocabulary(definition: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).get_vocab_size()


class TokenFile:
    """Random access to one file: ``read(at, n)`` gives n ids from any position.

    On a local disk the file is memory-mapped and nothing is copied within a record batch; from
    another store only the record batches asked for are read.
    """

    def __init__(self, folder: str, name: str):
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(f"{folder}/sequences/{name}")
        local = isinstance(store, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(root) if local else store.open_input_file(root))
        self.at, self.ids, self.size = -1, None, 0
        if self.reader.num_record_batches:
            self.size = len(self._batch(0))

    def _batch(self, i: int) -> np.ndarray:
        if i != self.at:
            self.at = i
            self.ids = self.reader.get_batch(i).column("tokens").flatten().to_numpy(zero_copy_only=True)
        return self.ids

    def read(self, at: int, n: int) -> np.ndarray:
        found = []
        while n > 0:
            ids = self._batch(at // self.size)[at % self.size:][:n]
            found.append(ids)
            at, n = at + len(ids), n - len(ids)
        return found[0] if len(found) == 1 else np.concatenate(found) if found else np.zeros(0, "u2")


def read_documents(spark, folder: str) -> DataFrame:
    """Read the files back: (doc_id, start, n_tokens, ids) per document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    ends = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    placed = index.join(ends, "file").select("doc_id", (F.col("before") + F.col("at")).alias("start"),
                                             "n_tokens", "file", "at")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS):
                part, ids = batch.slice(i, TEXTS), []
                for n, own, at in zip(*(part.column(c).to_pylist() for c in ("n_tokens", "file", "at"))):
                    if own != name:
                        name, file = own, TokenFile(folder, own)
                    ids.append(file.read(at, n).astype("<u4").tobytes())
                yield pa.record_batch([part.column(c) for c in ("doc_id", "start", "n_tokens")]
                                      + [pa.array(ids, pa.binary())],
                                      names=["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
