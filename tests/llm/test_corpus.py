"""Corpus operators against plain one-row-at-a-time versions, on small rows built here.

All texts are made up for the tests, credentials and copied passages included.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from joinery.functions.components import connected_components
from joinery.llm import (credentials, decontaminate, language, licenses, packing, scoring, sharding, simhash,
                         tokens, vectors)
from joinery.llm.queries import tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, row string"


def prose(rng, n, words="the of and house river stone light garden paper winter copper sound table green"):
    return " ".join(rng.choice(words.split()) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    rows = [prose(rng, rng.randrange(1, 90)) for _ in range(60)]
    rows += [None, "", "   ", "\n\n", "a  b   c\t d \n", "é İ, ſ\0 <|endoftext|> 中文 😀", rows[5], rows[5], rows[6] + " end"]
    rows += [prose(rng, 6000), 'password = "hunter2hunter2" token:short', "AKIA" + "A1B2C3D4E5F6" + " 0123456789abcdef" * 1]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With clashing extra columns, and a second row without an id."""
    rows = [(i, t, "en", "s", len(t or ""), 1, "x") for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_same_ids(name, texts):
    coder, rng = tokens.Encoder(tokenizer(name)), random.Random(1)
    odd = ["a", "The", "é", "İ", "ß", ".", ",", "'s", " ", " ", "\n", "\t", "\r", " ", "0", "<|endoftext|>", "\0", "中"]
    made = ["".join(rng.choices(odd, k=rng.randrange(12))) for _ in range(3000)]
    for text in made + [t or "" for t in texts.values()]:
        want = coder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == want, repr(text)


def test_token_files_round_trip(spark, documents, empty, texts):
    definition = tokenizer("word_bpe_49k.json")
    folder = tokens.write_token_files(documents, definition, 1, length=64, rows=4)
    found = {r.doc_id: r for r in tokens.read_documents(spark, folder).collect()}
    plain, start = tokens.Encoder(definition).tokenizer, found[None].n_tokens
    for i, text in texts.items():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert tokens.read_documents(spark, tokens.write_token_files(empty, definition, 1)).count() == 0


def test_packing_keeps_every_id_within_all_limits(documents, empty, texts):
    definition = tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(documents, definition, 0, tokens=128, segments=5).collect()
    plain = tokens.Encoder(definition).tokenizer
    for i, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [0]
    bins = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        used = bins.setdefault(r.sequence_id, [0, 0])
        assert r.offset == used[0]
        used[0], used[1] = used[0] + r.tokens, used[1] + 1
    assert max(b[0] for b in bins.values()) <= 128 and max(b[1] for b in bins.values()) <= 5
    assert packing.pack_documents(empty, definition, 0, 128, 5).count() == 0


def test_packing_honours_loss_and_oversized_examples():
    rng = np.random.default_rng(0)
    demand = np.stack([rng.integers(1, 90, 400), np.ones(400, int), rng.integers(0, 40, 400)], axis=1)
    demand[7] = (500, 1, 3)
    bins = packing.assign(demand, np.array([100, 4, 50]))
    for b in np.unique(bins):
        own = demand[bins == b]
        assert len(own) == 1 or (own.sum(axis=0) <= [100, 4, 50]).all()
    assert len(np.unique(bins)) < 1.15 * demand[:, 0].sum() / 100


def test_shards_are_even_and_gapless(spark, documents, empty, texts):
    rows = sharding.shard_documents(documents, shards=4).collect()
    assert len(rows) == len(texts) + 1
    loads = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    largest = max(r.size for r in rows)
    assert max(loads) - min(loads) <= largest
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.shard_documents(empty).count() == 0


def test_adding_a_shard_moves_slots_only_there_when_sizes_are_even(spark):
    sizes = spark.range(60).selectExpr("CAST(id AS INT) virtual_slot", "10L bytes", "1L records")
    first = sharding.plan_slots(sizes, 4)
    before = {r.virtual_slot: r.shard for r in first.collect()}
    after = {r.virtual_slot: r.shard for r in sharding.rebalance(first, sizes, 5).collect()}
    assert sorted(after) == sorted(before) and all(after[v] in (before[v], 4) for v in after)
    assert sum(s == 4 for s in after.values()) == 12


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    import xxhash
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_all_pairs(documents, empty, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    prints = {i: plain_print(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    root = components(texts, links)
    assert {i: (found[i].fp % 2**64, found[i].component_id) for i in texts} == {i: (prints[i], root[i]) for i in texts}
    assert simhash.near_duplicates(empty).count() == 0


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    rng = random.Random(8)
    prints = {0}
    while len(prints) < 150:  # a family of near copies around one fingerprint, some strangers
        prints.add(sum(1 << b for b in rng.sample(range(60), 2)) if rng.random() < 0.7 else rng.getrandbits(63))
    rows = list(enumerate(prints))
    monkeypatch.setattr(simhash.compare_groups, "__defaults__", (20,))
    links = simhash.near_links(spark.createDataFrame(rows, "id long, fp long"), 3)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    want = components(range(150), [(i, j) for (i, x), (j, y) in combinations(rows, 2) if (x ^ y).bit_count() <= 3])
    assert {i: found.get(i, i) for i in range(150)} == want


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    near = np.concatenate([base, base[:15] + rng.normal(size=(15, 16)) * 0.03, base[:5], base[:1] * 2])
    rows = [(i, [float(np.float32(v)) for v in x], i % 2 if i < 40 else (i - 40) % 2) for i, x in enumerate(near)]
    odd = [(90, None, 0), (91, [], 0), (92, [0.0] * 16, 0), (93, [float("nan")] * 16, 0), (94, rows[0][1], None),
           (95, [1.0, 2.0], 0), (96, [2.0, 4.0], 0), (97, [None] * 16, 1)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vectors.near_vectors(data, list_rows=8).collect()}
    cos = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    usable = rows + odd[5:7]
    links = [(a[0], b[0]) for a, b in combinations(usable, 2)
             if a[2] == b[2] and len(a[1]) == len(b[1]) and cos(a[1], b[1]) >= 0.98]
    root = components([r[0] for r in rows + odd], links)
    assert links and {i: (r.n_links, r.component_id) for i, r in found.items()} == {
        i: (sum(i in pair for pair in links), root[i]) for i in root}
    assert vectors.near_vectors(data.limit(0)).count() == 0


def test_no_link_is_lost_where_vectors_vary_in_few_directions(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(150, 4))
    x = np.zeros((600, 256))
    x[:, :4] = np.repeat(base, 4, axis=0) + rng.normal(size=(600, 4)) * 0.12
    x[:, 4] = 1
    data = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in vectors.near_vectors(data, list_rows=12).collect()} == dict(enumerate(near.tolist()))


def test_web_addresses_are_no_secrets(spark):
    path = "docs/Guide2/install/linux/packages/and/more/of/them/index"
    key = "aB3" * 14  # made up for the test
    texts = [f"See https://example.com/{path}.html for help.", f"https://example.com/{path} and https://example.org/{path}/x",
             f"https://host/{path}?a=b near client_id: abc", f"client_id: abc key {key}.", f"key {key} alone"]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in credentials.find_secrets(data).collect()}
    assert found == {0: [], 1: [], 2: [], 3: [("id", "client_id: abc"), ("opaque", key)], 4: []}


def test_a_stored_slot_map_places_later_documents(spark):
    records = lambda a, b: spark.range(a, b).select("id", F.lit(10).cast("long").alias("size"), sharding.slot_of("id").alias("virtual_slot"))
    first = sharding.plan_slots(sharding.slot_sizes(records(0, 500)), 4)
    assert first.count() == sharding.SLOTS
    assert sharding.positions(records(500, 1500), first, ["id"]).where("shard IS NOT NULL").count() == 1000


def test_benchmark_passages_are_found_with_replaced_words(spark):
    rng = random.Random(4)
    made = lambda n: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]
    item, other, clean = made(40), made(30), made(300)
    changed = list(item)
    for at in (4, 13, 22, 31):
        changed[at] = "other"
    docs = [(1, " ".join(clean[:100] + item + clean[100:])), (2, " ".join(clean[:9] + changed).upper() + "!"),
            (3, " ".join(clean)), (4, ", ".join(item[10:26])), (5, None), (6, ""), (7, " ".join(item[:8])), (8, " ".join(other))]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "short one")], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words, r.n_equal) for r in found} == {
        (1, 1, 100, 40, 40), (2, 1, 9, 40, 36), (4, 1, 0, 16, 16), (8, 2, 0, 30, 30)}


def test_short_passages_are_found_wherever_words_were_replaced(spark):
    rng = random.Random(9)
    items = {i: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)] for i, n in enumerate([20] + 40 * [15] + 40 * [20])}
    gone = {i: rng.sample(range(1, len(item) - 1), 3) for i, item in items.items()} | {0: [6, 10, 14]}
    docs = [(i, " ".join("other" if at in gone[i] else word for at, word in enumerate(item))) for i, item in items.items()]
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words, r.n_equal) for r in found} == {
        (i, i, 0, len(item), len(item) - 3) for i, item in items.items()}


def test_secrets_and_linked_parts(spark, empty):
    key = "Qw3rTyUiOp" * 4  # made-up opaque string
    docs = [(1, 'x password = "hunter2hunter2" y'), (2, "token=api_key:12345678"), (3, f"see {key} here"),
            (4, f"é user_id=bob then {key} here"), (5, "user_id=bob only, https://example.org/x"), (6, None), (7, "0" * 32 + " " + "f" * 31)]
    data = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in credentials.find_secrets(data).collect()}
    assert found == {1: [("assign", 2, 28)], 2: [], 3: [], 4: [("id", 2, 13), ("opaque", 19, 59)], 5: [], 6: [], 7: [("hex", 0, 32)]}
    clean = {r.doc_id: r.text for r in credentials.redact(data).collect()}
    assert clean[1] == 'x [secret]" y' and clean[4] == "é [secret] then [secret] here" and clean[5] == docs[4][1] and clean[6] is None
    assert credentials.find_secrets(empty).count() == 0


def test_licences(spark, empty):
    docs = [(1, "Under the MIT license, and under the mit license."), (2, "GNU Lesser General Public License version 3"),
            (3, "Licensed under CC BY-NC 4.0."), (4, None), (5, "underthe mit license é x"), (6, "Apache License, Version 2.0")]
    found = {r.doc_id: tuple(r)[1:-1] for r in licenses.detect_licences(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {1: (9, 2, 0, 5, "mit", "mit"), 2: (7, 0, None, None, "", "lgpl-3"), 3: (7, 1, 2, 2, "cc-by-nc", "cc-by-nc"),
                     4: (0, 0, None, None, "", ""), 5: (5, 0, None, None, "", "mit"), 6: (5, 1, 0, 0, "apache-2", "apache-2")}
    assert licenses.detect_licences(empty).count() == 0


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in
binary form must reproduce it in the documentation and/or other materials provided with the distribution. """
FSF = "as published by the Free Software Foundation, either version"
NOTICES = [
    ("mit", "SPDX-License-Identifier: MIT"), ("apache-2,mit", "// SPDX-License-Identifier: (MIT OR Apache-2.0)"), ("isc", "SPDX-License-Identifier: ISC"),
    ("gpl-3", "GPL-3.0-only"), ("lgpl-2.1", "LGPL-2.1-only"), ("agpl-3", "AGPL-3.0-only"), ("mpl-2", "MPL-2.0"), ("zlib", "SPDX-License-Identifier: Zlib"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\")"),
    ("bsd-2", BSD + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"), ("bsd", BSD[:160]),
    ("bsd-3", BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"),
    ("bsd-4", BSD + "3. All advertising materials mentioning features or use of this software must display this: 4. Neither the name of the "
     "holder nor the names of its contributors may be used to endorse or promote products"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"),
    ("0bsd", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE"),
    ("gpl-3", f"under the terms of the GNU General Public License {FSF} 3 of the License"), ("gpl-2", f"the GNU General Public License {FSF} 2 of"),
    ("lgpl-2.1", f"the GNU Lesser General Public License {FSF} 2.1 of"), ("lgpl-3", f"the GNU Lesser General Public License {FSF} 3 of"),
    ("agpl-3", f"the GNU Affero General Public License {FSF} 3 of"), ("lgpl-2", "GNU Library General Public License"), ("gfdl", "GNU Free Documentation License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\")"), ("apache-1.1", "The Apache Software License, Version 1.1"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0."), ("mpl-1.1", "the Mozilla Public License Version 1.1"),
    ("epl-2", "the terms of the Eclipse Public License 2.0"), ("epl-1", "the Eclipse Public License v1.0"), ("cddl", "the Common Development and Distribution License"),
    ("cpl", "the Common Public License"), ("eupl", "SPDX-License-Identifier: EUPL-1.2"), ("artistic-2", "the Artistic License 2.0"), ("artistic", "the Artistic License"),
    ("bsl", "Distributed under the Boost Software License, Version 1.0."), ("wtfpl", "SPDX-License-Identifier: WTFPL"), ("ofl", "licensed under the SIL Open Font License"),
    ("zlib", "The origin of this software must not be misrepresented; you must not claim"), ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("psf", "Python Software Foundation License"), ("odbl", "made available under the Open Database License"), ("busl", "Business Source License 1.1"),
    ("sspl", "the Server Side Public License"), ("cc0", "CC0 1.0 Universal"), ("cc-by", "CC BY 4.0"), ("cc-by-sa", "CC BY-SA 4.0"), ("cc-by-nd", "CC BY-ND 4.0"),
    ("cc-by-nc,cc-by-nc-sa", "CC-BY-NC-SA-4.0"), ("cc-by-nc,cc-by-nc-nd", "CC BY-NC-ND 4.0"), ("cc-by-nc", "CC BY-NC 4.0"), ("public-domain", "This work is in the public domain."),
    ("", "Wir gehen mit dem Hund."), ("", "the ISC conference had no licence desk"),
]


def test_real_notices_of_every_licence(spark):
    data = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(NOTICES)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.detect_licences(data).collect()}
    assert [(found[i], text) for i, (_, text) in enumerate(NOTICES)] == NOTICES


def test_scores_tell_held_out_texts_apart(spark, empty):
    rng = random.Random(6)
    good = [prose(rng, 40) for _ in range(60)]
    poor = [prose(rng, 40).upper().replace(" ", "!! ") for _ in range(60)]
    data = spark.createDataFrame(list(enumerate(good + poor + [None])), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in scoring.score_documents(data, data.where("doc_id < 20").select("doc_id")).collect()}
    assert len(scores) == 121 and min(scores[i] for i in range(20, 60)) > max(scores[i] for i in range(60, 120))
    assert {r.score for r in scoring.score_documents(data, data.limit(0)).collect()} == {0.0}
    assert scoring.score_documents(empty, data).count() == 0


def test_scores_tell_phrases_apart_that_are_spelt_alike(spark):
    rng = random.Random(5)
    phrases = ["stone bridge", "garden wall", "winter light", "copper table"]
    swapped = ["stone wall", "garden bridge", "winter table", "copper light"]
    made = lambda own: " ".join(rng.choice(own) for _ in range(30))
    rows = [made(phrases) for _ in range(40)] + [made(swapped) for _ in range(40)]
    data = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in scoring.score_documents(data, data.where("doc_id < 20").select("doc_id")).collect()}
    assert min(scores[i] for i in range(20, 40)) > 0.1 and max(scores[i] for i in range(40, 80)) < -0.1


def test_scores_do_not_depend_on_how_counting_is_dealt_out(spark, texts, monkeypatch):
    """Against both models written down plainly; null and shared ids keep their rows."""
    rows = [*texts.items(), (None, "the house"), (None, None), (3, "the river of stone")]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    pairs = lambda text: [*zip(line := ["", *re.findall(r"\w+|[^\w\s]+", text or ""), ""], line[1:])]
    models = [[pair for i, text in rows if i is None and every or i is not None and (every or i < 20) for pair in pairs(text)]
              for every in (True, False)]
    size = len({last for _, last in models[0]})

    def loss(model):
        n, words, after = Counter(model), Counter(last for _, last in model), Counter(first for first, _ in set(model))
        word = lambda last: (words[last] + len(words) / size) / (len(model) + len(words))
        return lambda a, b: -math.log((n[a, b] + after[a] * word(b)) / (words[a] + after[a]) if words[a] else word(b))

    losses = [loss(model) for model in models]
    want = sorted((i if i is not None else -1, len((text or "").encode()), round(sum(
        losses[0](*x) - losses[1](*x) for x in pairs(text)) / len(pairs(text)), 9)) for i, text in rows)
    for share in (2000, 10**9):
        monkeypatch.setattr(scoring, "SHARE", share)
        found = scoring.score_documents(data, data.where("doc_id < 20").select("doc_id")).collect()
        got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_bytes, round(r.score, 9)) for r in found)
        assert [x[:2] for x in got] == [x[:2] for x in want]
        assert [x[2] for x in got] == pytest.approx([x[2] for x in want], abs=1e-8)


def test_scoring_moves_few_bytes_for_each_pair():
    rng = random.Random(8)
    texts = pa.table({"share": [0] * 50, "doc_id": range(50), "text": [
        " ".join(str(rng.randrange(3000)) for _ in range(2000)) for _ in range(50)]})
    sent = scoring.send_pairs(texts, pa.table({"doc_id": [1, 2]}), np.array([0], "u8"), 4)
    moved = sum(len(zlib.compress(b"".join(sent[name].to_pylist()), 1)) for name in ("heads", "sizes", "lasts", "corpus", "target"))
    assert moved < 12 * sum(map(len, sent["lasts"].to_pylist())) / 8


def test_languages_from_text_and_other_evidence(spark):
    rng = random.Random(7)
    german = "der die und nicht schöne straße über garten wasser licht grün stein"
    rows = [(i, prose(rng, 30), "en", "a.com", "com") for i in range(30)] + [
        (i, prose(rng, 30, german), "de", "b.de", "de") for i in range(30, 60)]
    rows += [(60, prose(rng, 30), None, None, None), (61, prose(rng, 30, german), None, "a.com", "com"),
             (62, "x", None, "b.de", "de"), (63, None, "en", "a.com", "com"), (64, "12 + 3 !", "en", None, None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, suffix string")
    found = {r.doc_id: r.language for r in language.identify(data, ["doc_id"]).collect()}
    assert found == {**{i: "en" for i in range(30)}, **{i: "de" for i in range(30, 60)}, 60: "en", 61: "de", 62: "de", 63: None, 64: None}
    assert language.identify(data.limit(0), ["doc_id"]).count() == 0
