"""Turn documents into fill-in-the-middle examples, cut between lines.

Texts are looked at eight bytes at a time: a few whole-word operations mark the bytes of interest, and their counts
per word, summed up, tell where a given line ends without going through the lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinery.llm.bytegrams import slices

#: What stands before the beginning, the end and the middle of a cut text.
MARKS = ("<P>", "<S>", "<M>")
_HIGH, _LOW = np.uint64(0x8080808080808080), np.uint64(0x7F7F7F7F7F7F7F7F)
_ONE, _SEVEN = np.uint64(1), np.uint64(7)


def line_breaks(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that is a line break."""
    other = words ^ np.uint64(0x0A0A0A0A0A0A0A0A)
    return ~(((other & _LOW) + _LOW) | other | _LOW)


def characters(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that begins a character."""
    return ~words & _HIGH | (words << _ONE) & _HIGH


class Marked:
    """Marked bytes, which can be counted up to any place and found by their number."""

    def __init__(self, marks: np.ndarray):
        self.marks = np.append(marks, np.uint64(0))
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype="i8")])

    def count(self, end: np.ndarray) -> np.ndarray:
        """How many there are before each byte of ``end``."""
        inside = (_ONE << ((end & 7) * 8).astype("u8")) - _ONE
        return self.before[end >> 3] + np.bitwise_count(self.marks[end >> 3] & inside)

    def find(self, number: np.ndarray) -> np.ndarray:
        """Where each one of ``number``, counted from 0, lies."""
        word = np.searchsorted(self.before, number, side="right") - 1
        marks, left = self.marks[word], number - self.before[word]
        for k in range(7):
            marks = np.where(left > k, marks & (marks - _ONE), marks)  # drops the lowest
        return word * 8 + (np.bitwise_count((marks & (~marks + _ONE)) - _ONE) >> 3)


def cut_lines(texts: list[bytes], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where two random numbers cut each text: its number of lines n, and for the smaller and the larger of the
    numbers mod n + 1 the bytes and then the characters before the cut."""
    whole = b"".join(texts)
    words = np.frombuffer(whole + bytes(-len(whole) % 8 + 8), "<u8")
    sizes = np.fromiter(map(len, texts), "i8", len(texts))
    end = np.cumsum(sizes)
    start = end - sizes
    breaks = Marked(line_breaks(words))
    before = breaks.count(start)
    ended = breaks.count(end) - before
    open_end = np.array([text[-1:] not in (b"", b"\n") for text in texts], bool)
    lines = ended + open_end
    cuts = np.sort(np.stack([first % (lines + 1), second % (lines + 1)]), axis=0)
    at = np.where(cuts > ended, end, start)
    inside = (cuts > 0) & (cuts <= ended)
    at[inside] = breaks.find((before + cuts - 1)[inside]) + 1
    begun = Marked(characters(words))
    return lines, *(at - start), *(begun.count(at) - begun.count(start))


def fill_in_middle(documents: DataFrame, seed: int = 7, cut: int = 100, suffix_first: int = 50,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """(doc_id, n_lines, form, prefix_chars, middle_chars, output) per document.

    Of the texts, ``cut`` percent are cut into prefix, middle and suffix at two places between lines, which depend on
    ``seed`` and the id alone; ``output`` has the middle last.  ``form`` is ``spm`` if the suffix comes first (so
    many percent of the cut ones), else ``psm``.  The others, null and empty texts and those that hold a mark stay
    ``plain`` and have no sizes.  No mark may begin as another one ends.  Rows with one id, or without any, are cut by
    the same numbers.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    prefix, suffix, middle = (m.encode() for m in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                first, second, whole, order = (part.column(f"draw{k}").to_numpy() for k in range(4))
                lines, a, b, a_chars, b_chars = cut_lines(texts, first, second)
                plain = whole % 100 >= cut
                plain |= np.array([not t or prefix in t or suffix in t or middle in t for t in texts], bool)
                turned = order % 100 < suffix_first
                out = [t if p else suffix + t[j:] + prefix + t[:i] + middle + t[i:j] if s
                       else prefix + t[:i] + suffix + t[j:] + middle + t[i:j]
                       for t, p, s, i, j in zip(texts, plain, turned, a.tolist(), b.tolist())]
                yield pa.record_batch([
                    part.column("doc_id"), pa.array(lines), pa.array(np.select([plain, turned], ["plain", "spm"], "psm")),
                    pa.array(a_chars, mask=plain), pa.array(b_chars - a_chars, mask=plain), pa.array(out, pa.binary())],
                    names=["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select(F.col("doc_id").cast("long"), "text", *draws).mapInArrow(
        run, "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, output binary").withColumn(
        "output", F.col("output").cast("string"))


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    prefix, suffix, middle = marks
    between = lambda first, last: F.substring_index(F.substring_index(output, last, 1), first, -1)
    end = F.substring_index(output, middle, -1)
    return F.when(form == "psm", F.concat(between(prefix, suffix), end, between(suffix, middle))).when(
        form == "spm", F.concat(between(prefix, middle), end, between(suffix, prefix))).otherwise(output)
