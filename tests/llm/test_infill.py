"""Fill-in-the-middle examples against plain slicing of the lines."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from joinery.llm.infill import cut_lines, fill_in_middle, restore


def plain_example(doc_id, text, cut=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, whole, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or whole % 100 >= cut:
        return len(lines), "plain", None, None, text
    i, j = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:i], lines[i:j], lines[j:]))
    if order % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text(st.sampled_from("a\n\rŁ語😀\x0b\x8a"), max_size=40), st.integers(0, 2**32 - 1),
                          st.integers(0, 2**32 - 1)), min_size=1, max_size=9))
def test_cuts_equal_plain_slicing(rows):
    import numpy as np
    texts, first, second = zip(*rows)
    got = zip(*cut_lines([t.encode() for t in texts], np.array(first), np.array(second)))
    for text, a, b, (n, i, j, i_chars, j_chars) in zip(texts, first, second, got):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
        before = ["".join(lines[:k]) for k in (low, high)]
        assert (n, i, j, i_chars, j_chars) == (len(lines), *(len(x.encode()) for x in before), *map(len, before))


def test_examples_and_their_way_back(spark):
    texts = ["one\ntwo\nthree", "\n\n\n", None, "", "a <P> b\nc\n", "Łódź\n語\n😀", "no break", "x < S > <\n<M\n>P>\n", "one\ntwo\nthree\n" * 9]
    rows = [(None if i % 7 == 3 else i, texts[i % len(texts)], "clash") for i in range(90)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for cut, suffix_first in ((100, 50), (40, 0), (0, 50)):
        made = fill_in_middle(documents, cut=cut, suffix_first=suffix_first)
        got = made.withColumn("back", restore(F.col("output"), F.col("form"))).collect()
        want = [(doc_id, *plain_example(doc_id, text, cut, suffix_first), text or "") for doc_id, text, _ in rows]
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert fill_in_middle(documents.limit(0)).count() == 0
