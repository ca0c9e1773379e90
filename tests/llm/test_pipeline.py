"""Stages of the corpus pipeline on small rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string"


def test_texts_in_no_known_language_are_left_out(spark):
    rng = random.Random(2)
    words = {"en": "the house and the river were quiet in winter light over old stone", "de": "der garten und die straße waren still im licht des winters",
             "fr": "la maison et le jardin étaient calmes dans la lumière de hiver"}
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=30)), lang, "a") for i, lang in enumerate(sorted(words) * 30)]
    letters = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=150)) for _ in range(10)]
    signs = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(50)) for _ in range(10)]
    rows += [(100 + i, text, None, "a") for i, text in enumerate(letters + signs)]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(90))


def test_different_texts_under_one_id_both_stay(spark):
    rng = random.Random(3)
    one, two, three = (" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60)) for _ in range(3))
    rows = [(3, one), (5, one), (5, two), (5, two), (6, two), (7, three), (7, one), (None, one)]
    data = spark.createDataFrame([(i, text, "en", "a") for i, text in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, data, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (5, two), (7, three)], key=str)


def _corpus(spark, folder):
    """A clean text, a near copy, a leak, a secret, gibberish and an empty text, all but the first without an id."""
    rng = random.Random(4)
    text = lambda: " ".join(rng.choices("the house and the river were quiet in winter light over old stone walls near trees".split(), k=80))
    clean, item, leaky, secret = text(), text(), text(), text()
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = [clean, clean, f"{leaky} {item} {leaky}", f"{secret} password: abcdefgh123 end", "", None, *(text() for _ in range(6))]
    rows = [(None if i else 1, t, "en", "a", 7, "x", "y") for i, t in enumerate(texts)]
    return texts, spark.createDataFrame(rows, f"{DOCS}, row int, _spans string, Spans string")


def test_whole_run_judges_rows_without_ids(spark, tmp_path):
    texts, documents = _corpus(spark, str(tmp_path))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, str(tmp_path))
        assert kept.columns == documents.columns and {r.row for r in kept.collect()} == {7}
        documents = kept
    redacted = texts[3].replace("password: abcdefgh123", "[secret]")
    assert sorted(r.text for r in documents.collect()) == sorted([texts[0], redacted, *texts[6:]])
    assert corpus_pipeline.STAGES[-1][1](spark, documents, str(tmp_path)).count() >= 8


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, tmp_path, stage):
    _, documents = _corpus(spark, str(tmp_path))
    assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0


def test_without_a_declared_language_all_stay(spark):
    documents = spark.createDataFrame([(1, "one two", None, "a"), (2, None, None, None)], DOCS)
    assert corpus_pipeline.keep_languages(spark, documents, "").count() == 2
