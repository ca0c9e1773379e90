"""Identify the language of texts by weighing several kinds of evidence.

How likely the text is in each language comes from byte trigrams.  To this are added the language that
the markup declares, the one its address suffix suggests, and how common each language is at the text's
host.  The last is counted over the whole corpus and smoothed: a host with few texts leans on its suffix,
and a suffix with few on the corpus.  A text may also be in none of the languages: then single bytes
explain it better than any language's trigrams do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinery.functions.frames import cut
from joinery.llm.bytegrams import slices, trigrams
from joinery.llm.memory import tidy

#: Bytes of text looked at together; each takes some 50 more for as long.
SLICE = 1_000_000
#: Trigrams are hashed to so many features.
FEATURES = 1 << 16
#: Country suffixes and the language that most of their texts are in.
SUFFIXES = {"at": "de", "au": "en", "br": "pt", "cl": "es", "cn": "zh", "co": "es", "cz": "cs", "de": "de", "dk": "da",
            "es": "es", "fi": "fi", "fr": "fr", "gr": "el", "hu": "hu", "ie": "en", "it": "it", "jp": "ja", "kr": "ko",
            "mx": "es", "nl": "nl", "no": "no", "nz": "en", "pl": "pl", "pt": "pt", "ru": "ru", "se": "sv", "tr": "tr",
            "ua": "uk", "uk": "en", "us": "en"}
#: How often a declared language and a country suffix are right, and how many texts a wider prior counts as.
DECLARED, SUFFIX, PRIOR = 0.95, 0.7, 20.0
#: The share of texts expected to be in no known language.
UNKNOWN = 0.001
#: Bytes that say something new: longer texts weigh no more than so many independent trigrams.
WEIGHT = 40.0
_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def _plain(texts: list[bytes]) -> list[bytes]:
    return [t.lower().translate(_LETTERS) for t in texts]


def _hashed(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint32(2654435769)) >> np.uint32(16)


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    grams, starts = trigrams(_plain(texts))
    return _hashed(grams), starts


def declared_language(column: str) -> Column:
    """A two-letter code from a declaration such as ``en-GB``; null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(column)), r"^([a-z]{2})(?:[-_].*)?$", 1), F.lit(""))


def web_texts(pages: DataFrame) -> DataFrame:
    """Pages with ``text``, ``declared``, ``host`` and ``suffix`` taken from ``html`` and ``url``."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.withColumns({
        "text": visible, "host": F.nullif(host, F.lit("")), "lang": F.regexp_extract("html", r"""(?i)<html[^>]*?\blang\s*=\s*["']?([A-Za-z_-]+)""", 1),
    }).withColumns({"declared": declared_language("lang"), "suffix": F.nullif(F.regexp_extract("host", r"\.([a-z]+)$", 1), F.lit(""))})


def fit_languages(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages declared anywhere and, for each, the log likelihood of every feature; in a last row, that
    of text in no language.

    All texts with a declared language count; a code has two letters, so there are at most 676.
    """
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {"": np.zeros(256, "i8")}  # of single bytes
        for batch in batches:
            for part, parts in slices(batch, limit=SLICE):
                features, starts = _features(parts)
                counts[""] += np.bincount(np.frombuffer(b" ".join(_plain(parts)), "u1"), minlength=256)
                names = np.array(part.column("declared").to_pylist())
                owners = np.repeat(names, np.diff(starts, append=len(features)))
                for name in np.unique(names):
                    own = np.bincount(features[owners == name], minlength=FEATURES)
                    counts[name] = counts[name] + own if name in counts else own
        for name, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.record_batch({"name": [str(name)] * len(seen), "feature": pa.array(seen, pa.int32()), "n": own[seen]})

    found = texts.where("declared IS NOT NULL").select("text", "declared").mapInArrow(
        run, "name string, feature int, n long").groupBy("name", "feature").agg(F.sum("n").alias("n")).toArrow()
    single = found.filter(pc.equal(found["name"], ""))
    found = found.filter(pc.not_equal(found["name"], ""))
    names = sorted(found["name"].unique().to_pylist())
    counts = np.zeros((len(names), FEATURES), "f4")
    row = np.searchsorted(names, np.array(found["name"].to_pylist())) if names else np.zeros(0, int)
    counts[row, found["feature"].to_numpy()] = found["n"].to_numpy()
    shared = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * FEATURES)
    known = (counts + 1000 * shared) / (counts.sum(axis=1, keepdims=True) + 1000)
    return names, np.log(np.vstack([known, _no_language(single["feature"].to_numpy(), single["n"].to_numpy())])).astype("f4")


def _no_language(seen: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How likely every feature is where bytes follow each other by chance, or all features are equally likely."""
    share = np.bincount(seen, n, 256) / max(n.sum(), 1)
    used = np.flatnonzero(share).astype("u4")
    grams = (used[:, None, None] << 16 | used[:, None] << 8 | used).ravel()
    own = share[used]
    chance = np.bincount(_hashed(grams), (own[:, None, None] * own[:, None] * own).ravel(), FEATURES)
    return (chance + 1 / FEATURES) / 2


def identify(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``language`` and ``probability`` per row of ``text``, ``declared``, ``host``, ``suffix``.

    Any of these may be null and then says nothing.  A text without letters has no language and probability
    0; so have all if no row declares a language.  A text in none of the languages gets the likeliest one
    with a low probability.
    """
    names, table = fit_languages(texts)
    if not names:
        return texts.select(*keys, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"))
    shared = texts.sparkSession.sparkContext.broadcast(table)
    rows = cut(_text_evidence(texts.select(*keys, "text", "declared", "host", "suffix"), keys, shared))
    n = len(names)
    codes = F.array(*map(F.lit, names))
    told = lambda said, right: F.transform(codes, lambda c: F.when(said.isNull() | ~F.array_contains(codes, said), 0.0).otherwise(
        F.when(c == said, float(np.log(right))).otherwise(float(np.log((1 - right) / max(n - 1, 1))))))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    best = lambda a: F.array_position(a, F.array_max(a)).cast("int") - 1
    country = F.create_map(*[F.lit(x) for kv in SUFFIXES.items() for x in kv])[F.col("suffix")]
    rows = rows.withColumn("likely", F.when(F.size("likely") > 0, add(F.col("likely"), told(F.col("declared"), DECLARED))))
    rows = rows.withColumn("vote", best(F.col("likely")))
    hosts = rows.where("vote IS NOT NULL").groupBy("suffix", "host", "vote").count()
    rows = rows.join(_priors(hosts, n), [rows["host"].eqNullSafe(F.col("_host")), rows["suffix"].eqNullSafe(F.col("_suffix"))], "left")
    # The row's own vote is taken out of its host's, so that it isn't heard twice.
    prior = F.transform("prior", lambda p, i: F.log(F.greatest(p - F.when(i == F.col("vote"), 1.0).otherwise(0.0), F.lit(0.01))))
    total = add(add(F.col("likely"), told(country, SUFFIX)), prior)
    rows = rows.withColumn("total", total).withColumn("top", F.array_max("total"))
    chance = 1 / F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    return rows.select(*keys, F.when(F.col("top").isNotNull(), F.element_at(codes, best(F.col("total")) + 1)).alias("language"),
                       F.coalesce(chance * F.col("known"), F.lit(0.0)).alias("probability"))


def _priors(hosts: DataFrame, n: int) -> DataFrame:
    """(_suffix, _host, prior): expected texts per language at each host, from counts of votes."""
    def counted(by: list[str]) -> DataFrame:
        votes = [F.sum(F.when(F.col("vote") == i, F.col("count")).otherwise(0)).cast("double") for i in range(n)]
        return hosts.groupBy(*by).agg(F.array(*votes).alias("votes"))

    def smooth(own: str, wider: str) -> Column:
        size = F.aggregate(wider, F.lit(0.0), lambda s, x: s + x)
        return F.zip_with(own, wider, lambda x, w: x + PRIOR * w / size)

    everywhere = counted([]).select(F.transform("votes", lambda x: x + 1.0).alias("all"))
    suffixes = counted(["suffix"]).withColumn("all", everywhere.scalar()).select(
        F.col("suffix").alias("_suffix"), smooth("votes", "all").alias("wider"))
    own = counted(["suffix", "host"])
    return own.join(suffixes, own["suffix"].eqNullSafe(suffixes["_suffix"])).select(
        "_suffix", F.col("host").alias("_host"), smooth("votes", "wider").alias("prior"))


def _text_evidence(texts: DataFrame, keys: list[str], shared) -> DataFrame:
    """Replace ``text`` by ``likely``, its log likelihood per language (empty if it has no letters), and
    ``known``, the probability that it is in any of them."""
    fields = texts.drop("text").schema
    kept = fields.names

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for part, parts in slices(batch, limit=SLICE):
                features, starts = _features(parts)
                n = np.diff(starts, append=len(features))
                means = np.stack([np.add.reduceat(own[features].astype("f8"), starts) / n for own in table], axis=1)
                weighed = means * np.minimum(n, WEIGHT)[:, None]
                known = 1 / (1 + UNKNOWN / (1 - UNKNOWN) * np.exp(np.minimum(weighed[:, -1] - weighed[:, :-1].max(axis=1), 600)))
                said = [row if text.translate(_LETTERS).strip() else [] for row, text in zip(weighed[:, :-1].tolist(), parts)]
                yield pa.record_batch([part.column(c) for c in kept] + [pa.array(said, pa.list_(pa.float64())), pa.array(known)],
                                      names=[*kept, "likely", "known"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return texts.mapInArrow(run, f"{schema}, likely array<double>, known double")
