"""Runs of one phrase against a plain search over all starts and periods."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from joinery.llm.runs import find_runs, repeated_phrases, text_runs


def plain_runs(words, least, repeats):
    """Every maximal stretch with its smallest period, by trying all periods."""
    n, found = len(words), {}
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=5), st.integers(1, 9)), max_size=8),
       st.sampled_from([(6, 4), (3, 3), (10, 5)]))
def test_runs_equal_a_plain_search(parts, rule):
    words = [w for part, times in parts for w in part * times]
    line = np.array([ord(w) for w in words], "i8")
    assert [tuple(r) for r in find_runs(line, *rule).tolist()] == plain_runs(words, *rule)


@pytest.mark.parametrize("line", [[7] * 3000, [1, 2, 3] * 1000, [x for i in range(1500) for x in (i + 9, 1, 2, 3, 4, 5, 6, 7)]],
                         ids=["one word", "three words", "one line between numbers"])
def test_long_repetitive_texts(line):
    found = find_runs(np.array(line, "i8"), 6, 4).tolist()
    assert found == ([[0, 3000, len(set(line))]] if len(set(line)) < 4 else [])


def test_texts_side_by_side_do_not_mix():
    texts = [b"a b a b", b"a b a b a b", b"", b" \t\n", b"x a b a b a b a b y", b"a b a b a b a b a b a b"]
    for text, (n, runs, kept) in zip(texts, text_runs(texts, 6, 4)):
        words = text.decode().split()
        want = plain_runs(words, 6, 4)
        assert (n, [tuple(r) for r in runs.tolist()], kept.decode()) == (len(words), want, collapsed(words, want))


def test_documents_with_odd_rows(spark):
    texts = ["no no no no no no no", None, "", "one two", "la le la le la le la le end", " x " * 6, "no no no no no no no"]
    rows = [(i if i != 3 else None, text, 5) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
                 for r in repeated_phrases(documents).collect())
    want = []
    for doc_id, text, _ in rows:
        words = [w for w in (text or "").split(" ") if w]
        runs = plain_runs(words, 6, 4)
        want.append((doc_id is None, doc_id or 0, len(words), runs, collapsed(words, runs)))
    assert got == sorted(want)
    assert repeated_phrases(documents.limit(0)).count() == 0
    assert max(Fraction(r[1], r[2]) for _, _, _, runs, _ in got for r in runs) == 7


def test_few_repetitions_are_refused(spark):
    with pytest.raises(ValueError):
        repeated_phrases(spark.createDataFrame([], "doc_id long, text string"), repeats=2)
