"""Score documents by cross-entropy difference between two language models.

Both models are interpolated bigram models over words and punctuation, with one vocabulary and the same
smoothing: one of the target texts, one of the whole corpus.  A document's score is the mean over its
words of the loss under the corpus model less the loss under the target model: above 0, it reads more
like the target.

Texts are dealt into shares.  A share sends each of its different word pairs once, packed in arrays, to the
part of the models that counts them, and gets the counts over all texts back in the same order.  So the
models grow with the corpus, and little more than the texts themselves has to be moved.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.llm.bytegrams import slices
from joinery.llm.memory import release

_TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Bytes of text in a share.
SHARE = 8_000_000
#: The pairs after a frequent word are counted in so many parts of the models.
SPREAD = 16
SENT = "share long, part long, heads binary, sizes binary, lasts binary, corpus binary, target binary"
COUNTED = "share long, part long, pairs binary, heads binary, whole binary"


def code(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) if word else 0


@dataclass
class Share:
    """The different word pairs of some texts, in an order that depends only on which texts these are.

    Code 0 stands before and after each text, so a text of n words has n + 1 pairs, and every word is as often
    the first of a pair as the last.
    """
    names: np.ndarray      # codes of the words; all others are places in this array
    common: np.ndarray     # whether the word is a frequent one
    first: np.ndarray      # of each pair, as is last
    last: np.ndarray
    part: np.ndarray       # where the pair is counted
    head: np.ndarray       # words whose pairs are counted in head_part; frequent ones come several times
    head_part: np.ndarray
    sizes: np.ndarray      # the number of pairs of each head
    pair: np.ndarray       # of each place in the texts
    owner: np.ndarray      # the text of each place
    n_bytes: np.ndarray


def arrange(texts: pa.Table, frequent: np.ndarray, parts: int) -> Share:
    """The pairs of ``texts``, by the part of the models that counts them."""
    index: defaultdict[str, int] = defaultdict(count().__next__)
    edge = index[""]
    lines, counts, n_bytes = [], [], []
    for batch in texts.to_batches():
        for _, some in slices(batch, limit=1_000_000):
            words = [_TOKEN.findall(text.decode("utf-8", "replace")) for text in some]
            for own in words:
                lines.append(np.fromiter(map(index.__getitem__, own), "i4", len(own)))
            counts += map(len, words)
            n_bytes += map(len, some)
    sizes = np.array(counts, "i8")
    line = np.insert(np.concatenate(lines), np.concatenate([[0], np.cumsum(sizes)]), edge)
    codes = np.fromiter(map(code, index), "u8", len(index))
    del index, lines
    release()
    names, place = np.unique(np.concatenate([codes, frequent]), return_inverse=True)
    line = place[line]
    pairs, pair = np.unique(line[:-1] * len(names) + line[1:], return_inverse=True)
    first, last = np.divmod(pairs, len(names))
    common, home, spread = np.isin(names, frequent), (names % np.uint64(parts)).astype("i8"), min(SPREAD, parts)
    turn = (names >> np.uint64(32)).astype("i8") % spread
    part = (home[first] + np.where(common[first], turn[last], 0)) % parts
    head = np.concatenate([np.flatnonzero(~common), np.repeat(np.flatnonzero(common), spread)])
    head_part = home[head]
    head_part[(~common).sum():] += np.tile(np.arange(spread), common.sum())
    heads = np.sort(head_part % parts * len(names) + head)
    order = np.argsort(part, kind="stable")
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    first, last, part = first[order], last[order], part[order]
    return Share(names, common, first, last, part, heads % len(names), heads // len(names),
                 np.bincount(np.searchsorted(heads, part * len(names) + first), minlength=len(heads)),
                 back[pair], np.repeat(np.arange(len(sizes)), sizes + 1), np.array(n_bytes, "i8"))


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, first all their lowest bytes, then the next: small ones compress well so."""
    return numbers.astype("<i8").view("u1").reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(8, -1).T.copy().view("<i8").ravel()


def send_pairs(texts: pa.Table, wanted: pa.Table, frequent: np.ndarray, parts: int) -> pa.Table:
    """A share's pairs for each part of the models: how often they occur, in all its texts and in the target's."""
    if not len(texts):
        return pa.schema([(x, pa.int64() if x in ("share", "part") else pa.binary()) for x in re.findall(r"(\w+) \w+", SENT)]).empty_table()
    own = arrange(texts, frequent, parts)
    chosen = np.isin(texts["doc_id"].fill_null(0), wanted["doc_id"]) & texts["doc_id"].is_valid().to_numpy()
    corpus = np.bincount(own.pair, minlength=len(own.part))
    target = np.bincount(own.pair[chosen[own.owner]], minlength=len(own.part))
    at, head_at = (np.searchsorted(x, np.arange(parts + 1)) for x in (own.part, own.head_part))
    cuts = [(slice(*at[i:i + 2]), slice(*head_at[i:i + 2])) for i in range(parts)]
    return pa.table({
        "share": pa.array([texts["share"][0].as_py()] * parts, pa.int64()), "part": np.arange(parts),
        "heads": [own.names[own.head[h]].tobytes() for _, h in cuts], "sizes": [packed(own.sizes[h]) for _, h in cuts],
        "lasts": [own.names[own.last[p]].tobytes() for p, _ in cuts],
        "corpus": [packed(corpus[p]) for p, _ in cuts], "target": [packed(target[p]) for p, _ in cuts]})


def count_pairs(sent: pa.Table, frequent: np.ndarray) -> pa.Table:
    """For each share, the counts over all shares of the pairs that it sent to this part of the models.

    pairs: how often in the corpus and in the target.  heads: for each first word how often it occurs and how many
    different words come after it, in the corpus, then in the target.  whole: the same of all words but the frequent.
    """
    heads, lasts = ([np.frombuffer(x, "u8") for x in sent[name].to_pylist()] for name in ("heads", "lasts"))
    sizes, corpus, target = (np.concatenate([unpacked(x) for x in sent[name].to_pylist()]) for name in ("sizes", "corpus", "target"))
    names, head = np.unique(np.concatenate(heads), return_inverse=True)
    first = np.repeat(head.astype("i4"), sizes)
    mixed = names * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31)))[first] ^ np.concatenate(lasts)
    _, at, pair = np.unique(mixed, return_index=True, return_inverse=True)
    counts, after = [], []
    for own in (corpus, target):
        total = np.bincount(pair, own, len(at)).astype("i8")
        counts.append(total[pair])
        after += [np.bincount(first[at], x, len(names)).astype("i8") for x in (total, total > 0)]
    rest = ~np.isin(names, frequent)
    whole = packed(np.array([x for own in after[::2] for x in (own[rest].sum(), (own[rest] > 0).sum())]))
    ends, head_ends = (np.cumsum([0, *map(len, x)]) for x in (lasts, heads))
    return pa.table({
        "share": sent["share"], "part": sent["part"],
        "pairs": [packed(np.concatenate([x[a:b] for x in counts])) for a, b in zip(ends, ends[1:])],
        "heads": [packed(np.concatenate([x[head[a:b]] for x in after])) for a, b in zip(head_ends, head_ends[1:])],
        "whole": [whole] * len(sent)})


def score_share(texts: pa.Table, counted: pa.Table, frequent: np.ndarray, parts: int) -> pa.Table:
    """The scores of a share's texts from the counts of its pairs.

    Each order is smoothed with the next lower one, which weighs as much as there are different words
    after the first (Witten-Bell); below single words all of the vocabulary are equally likely.
    """
    if not len(texts):
        return pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("score", pa.float64())]).empty_table()
    own, counted = arrange(texts, frequent, parts), counted.sort_by("part")
    pairs, heads = (np.concatenate([unpacked(x).reshape(n, -1) for x in counted[name].to_pylist()], axis=1)
                    for name, n in (("pairs", 2), ("heads", 4)))
    words = [np.bincount(own.head, x, len(own.names)) for x in heads]
    whole = sum(unpacked(x) for x in counted["whole"].to_pylist())
    size = whole[1] + (words[0][own.common] > 0).sum()
    losses = []
    for n, after, kinds, (total, different) in zip(pairs, words[::2], words[1::2], whole.reshape(2, 2)):
        total, different = total + after[own.common].sum(), different + (after[own.common] > 0).sum()
        if not total:
            losses = [0.0, 0.0]
            break
        word = ((after + different / size) / (total + different))[own.last]
        after, kinds = after[own.first], kinds[own.first]
        losses.append(-np.log(np.where(after > 0, (n + kinds * word) / np.maximum(after + kinds, 1), word)))
    gain = np.broadcast_to(losses[0] - losses[1], len(own.part))
    score = np.bincount(own.owner, gain[own.pair]) / np.bincount(own.owner)
    return pa.table({"doc_id": texts["doc_id"], "n_bytes": own.n_bytes, "score": score})


def frequent_words(texts: DataFrame) -> np.ndarray:
    """Codes of words that are frequent in some texts.  They only decide how the counting is dealt out."""
    some = texts.select(F.substring("text", 1, 2000).alias("text")).where("text IS NOT NULL").limit(300).collect()
    words = Counter(word for row in some for word in _TOKEN.findall(row.text))
    least = max(10, words.total() // 500)
    return np.array([0, *(code(word) for word, n in words.items() if n > least)], "u8")


def score_documents(documents: DataFrame, target_ids: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, score) per document; ``target_ids`` names the target texts by ``doc_id``.

    Counts cover every text in full.  A null text counts as empty.  Without any target text all scores
    are 0.  Repeated ids in ``target_ids`` count once.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = n_bytes // SHARE + 1
    parts, frequent = shares, frequent_words(texts)
    share = lambda key: F.pmod(F.xxhash64(key), F.lit(shares)).alias("share")
    texts = texts.select("*", share(F.coalesce("doc_id", F.xxhash64("text")))).groupBy("share")
    chosen = target_ids.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).distinct()
    sent = texts.cogroup(chosen.select("*", share("doc_id")).groupBy("share")).applyInArrow(
        lambda own, wanted: send_pairs(own, wanted, frequent, parts), SENT)
    counted = sent.groupBy("part").applyInArrow(lambda rows: count_pairs(rows, frequent), COUNTED)
    return texts.cogroup(counted.groupBy("share")).applyInArrow(
        lambda own, rows: score_share(own, rows, frequent, parts), "doc_id long, n_bytes long, score double")
