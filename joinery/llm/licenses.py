"""Detect licences in texts by ordered signature rules.

Each licence has a few ways to be named, and each name is looked for in several phrases, from a formal
notice down to a bare mention.  Licences are also told by their SPDX identifiers and by sentences of their
own texts, which often don't name them.  A rule is tried only on texts that hold its keyword.  Where
detections overlap, one that lies within another of the same or a higher priority is dropped, so that
"GNU Lesser General Public License" isn't also a "General Public License".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinery.functions.frames import cut
from joinery.llm.spans import matches, positions

#: Phrases that always count, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Label, keyword that has to be in the text, and the licence's names as a pattern over lower-case words.
LICENCES = (
    ("mit", "mit", "mit licen[cs]e|expat licen[cs]e"), ("apache-2", "apache", "apache (?:software )?licen[cs]e(?: version)? 2(?: 0)?|apache 2(?: 0)?"),
    ("apache-1.1", "apache", "apache (?:software )?licen[cs]e(?: version)? 1 1"), ("apache", "apache", "apache (?:software )?licen[cs]e"),
    ("gpl-3", "gnu", "gnu (?:general public licen[cs]e|gpl)(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3"),
    ("gpl-2", "gnu", "gnu (?:general public licen[cs]e|gpl)(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2"),
    ("gpl", "general public", "(?:gnu )?general public licen[cs]e"), ("gpl-3", "gplv3", "gplv3"), ("gpl-2", "gplv2", "gplv2"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2 1"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[cs]e"), ("lgpl-2", "library general", "(?:gnu )?library general public licen[cs]e"),
    ("agpl-3", "affero", "(?:gnu )?affero general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3"), ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[cs]e"),
    ("bsd-2", "bsd", "bsd 2 clause(?: licen[cs]e)?|2 clause bsd(?: licen[cs]e)?|simplified bsd licen[cs]e|freebsd licen[cs]e"),
    ("bsd-3", "bsd", "bsd 3 clause(?: licen[cs]e)?|3 clause bsd(?: licen[cs]e)?|(?:new|modified|revised) bsd licen[cs]e"),
    ("bsd-4", "bsd", "bsd 4 clause(?: licen[cs]e)?|original bsd licen[cs]e"), ("bsd", "bsd", "bsd(?: style)? licen[cs]e"), ("0bsd", "bsd", "zero clause bsd|0bsd"),
    ("isc", "isc", "isc licen[cs]e"), ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"), ("mpl-2", "mozilla", "mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e(?: version| v)? ?1 1"), ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("epl-2", "eclipse", "eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?"), ("epl-1", "eclipse", "eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("epl", "eclipse", "eclipse public licen[cs]e"), ("cddl", "distribution", "common development and distribution licen[cs]e"),
    ("cpl", "common public", "common public licen[cs]e"), ("eupl", "european", "european union public licen[cs]e"), ("artistic-2", "artistic", "artistic licen[cs]e 2(?: 0)?"),
    ("artistic", "artistic", "artistic licen[cs]e"), ("bsl", "boost", "boost software licen[cs]e"), ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"), ("ofl", "sil", "sil open font licen[cs]e"), ("psf", "python", "python software foundation licen[cs]e"), ("odbl", "database", "open database licen[cs]e"),
    ("busl", "business source", "business source licen[cs]e"), ("sspl", "server side", "server side public licen[cs]e"),
    ("cc0", "cc0", "cc0(?: 1 0)?"), ("cc-by-nc-nd", "nd", "cc by nc nd|(?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "sa", "cc by nc sa"), ("cc-by-nc-sa", "alike", "(?:creative commons )?attribution non ?commercial share ?alike"),
    ("cc-by-nc", "commercial", "(?:creative commons )?attribution non ?commercial"), ("cc-by-nc", "nc", "cc by nc"),
    ("cc-by-sa", "sa", "cc by sa"), ("cc-by-sa", "alike", "(?:creative commons )?attribution share ?alike"),
    ("cc-by-nd", "nd", "cc by nd|(?:creative commons )?attribution no ?deriv(?:ative)?s"),
    ("cc-by", "cc by", "cc by"), ("cc-by", "attribution", "creative commons attribution"), ("public-domain", "public domain", "public domain"),
)
#: Priority and phrase around a name: what is formally stated outranks what is only mentioned.
NOTICES = (
    (3, "licen[cs]ed (?:to you )?under (?:the )?(?:terms of )?(?:the )?(?:a )?(?:{0})"),
    (3, "(?:released|distributed|available|published|provided|made available) under (?:the )?(?:terms of )?(?:the )?(?:{0})"),
    (2, "(?:subject to|governed by|covered by|under) (?:the )?(?:terms of )?(?:the )?(?:{0})"), (2, "licen[cs]e (?:is )?(?:the )?(?:{0})"), (1, "(?:{0})"),
)
#: Label and SPDX identifiers, as patterns over lower-case words.
IDENTIFIERS = (
    ("mit", "mit(?: 0)?"), ("apache-2", "apache 2 0"), ("apache-1.1", "apache 1 1"), ("isc", "isc"), ("zlib", "zlib"), ("0bsd", "0bsd"),
    ("bsd-2", "bsd 2 clause(?: patent| views)?"), ("bsd-3", "bsd 3 clause(?: clear)?"), ("bsd-4", "bsd 4 clause"),
    ("gpl-3", "gpl 3 0(?: only| or later)?"), ("gpl-2", "gpl 2 0(?: only| or later)?"), ("lgpl-3", "lgpl 3 0(?: only| or later)?"),
    ("lgpl-2.1", "lgpl 2 1(?: only| or later)?"), ("lgpl-2", "lgpl 2 0(?: only| or later)?"), ("agpl-3", "agpl 3 0(?: only| or later)?"),
    ("gfdl", "gfdl 1 [123](?: only| or later)?"), ("mpl-2", "mpl 2 0"), ("mpl-1.1", "mpl 1 1"), ("epl-2", "epl 2 0"), ("epl-1", "epl 1 0"),
    ("cddl", "cddl 1 [01]"), ("cpl", "cpl 1 0"), ("eupl", "eupl 1 [012]"), ("artistic-2", "artistic 2 0"), ("artistic", "artistic 1 0"),
    ("bsl", "bsl 1 0"), ("unlicense", "unlicense"), ("wtfpl", "wtfpl"), ("ofl", "ofl 1 [01]"), ("psf", "psf 2 0|python 2 0"), ("odbl", "odbl 1 0"),
    ("busl", "busl 1 1"), ("sspl", "sspl 1 0"), ("cc0", "cc0 1 0"), ("cc-by", "cc by [1-4] [05]"), ("cc-by-sa", "cc by sa [1-4] [05]"),
    ("cc-by-nd", "cc by nd [1-4] [05]"), ("cc-by-nc", "cc by nc [1-4] [05]"), ("cc-by-nc-sa", "cc by nc sa [1-4] [05]"), ("cc-by-nc-nd", "cc by nc nd [1-4] [05]"),
)
#: Identifiers that are also common words, such as the German "mit", count only where a licence is stated.
AMBIGUOUS = {"mit", "isc", "zlib"}
_STATED = r"(?<=spdx licen[cs]e identifier |spdx licen[cs]e identifier [a-z0-9 ]{1,60} (?:or|and) )"
#: Label, keyword, and short names that people write in place of the licence's full one.
SHORT_NAMES = (
    ("mit", "mit", "(?:licen[cs]ed|released|distributed|available) under (?:the )?mit|mit licen[cs]ed"), ("isc", "isc", "(?:licen[cs]ed under (?:the )?|licen[cs]e )isc|isc licen[cs]ed"),
    ("zlib", "zlib", "licen[cs]ed under (?:the )?zlib|licen[cs]e zlib"), ("gpl-3", "gpl", "gpl ?v?3"), ("gpl-2", "gpl", "gpl ?v?2"), ("lgpl-3", "lgpl", "lgpl ?v?3"),
    ("lgpl-2.1", "lgpl", "lgpl ?v?2 1"), ("agpl-3", "agpl", "agpl ?v?3"), ("gpl", "gpl", "(?:gnu )?gpl"), ("lgpl", "lgpl", "(?:gnu )?lgpl"), ("agpl", "agpl", "(?:gnu )?agpl"),
    ("mpl-2", "mpl", "mpl ?v?2"), ("epl-2", "epl", "epl ?v?2"), ("epl-1", "epl", "epl ?v?1"), ("cddl", "cddl", "cddl"), ("eupl", "eupl", "eupl"), ("odbl", "odbl", "odbl"), ("sspl", "sspl", "sspl"),
)
_ON = r"(?: [^ ]++){0,300}? "
#: Label, keyword, and what only this licence's text says, from its first telling words to its last.
BODIES = (
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "permission to use copy modify", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "permission to use copy modify", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-2", "source and binary forms", f"redistribution and use in source and binary forms{_ON}materials provided with the distribution this software is provided"),
    ("bsd-3", "endorse or promote", f"redistribution and use in source and binary forms(?: (?!advertising )[^ ]++){{0,300}}? (?:neither the name|the names? of){_ON}endorse or promote products"),
    ("bsd-4", "all advertising materials", f"redistribution and use in source and binary forms{_ON}all advertising materials mentioning features{_ON}endorse or promote products"),
    ("zlib", "origin of this software", "the origin of this software must not be misrepresented"),
    ("bsl", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", "(?:you just )?do what the fuck you want to(?: public licen[cs]e)?"),
    ("apache-2", "perpetual", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[cs]e to reproduce"),
    ("gpl-3", "copyleft", "the gnu general public licen[cs]e is a free copyleft licen[cs]e for software and other kinds of works"),
    ("gpl-2", "freedom to share", "the licen[cs]es for most software are designed to take away your freedom to share and change it"),
    ("ofl", "font software", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("cc0", "waives", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
)
_GATE = (r"(?i)licen[cs]e|\bcc|gpl|wtfpl|bsd|apache.[12]|public.domain|attribution|\b(?:mpl|epl|cddl|eupl|odbl|sspl)|permission (?:is hereby granted|to use copy)"
         r"|source and binary forms|origin of this software|unencumbered|what the fuck|hereby overtly")


def _rules() -> list[tuple[str, str, str]]:
    """(kind, keyword, pattern); the kind holds priority and label, base phrases having priority 0."""
    whole = r"(?<![^ ])({0})(?![^ ])"
    rules = [(0, label, phrase, phrase) for phrase, label in PHRASES.items()]
    rules += [(priority, label, keyword, notice.format(names)) for label, keyword, names in LICENCES for priority, notice in NOTICES]
    rules += [(3, label, "spdx", f"{_STATED}(?:{names})") for label, names in IDENTIFIERS]
    rules += [(1, label, names.split(" ")[0].split("(")[0], names) for label, names in IDENTIFIERS if label not in AMBIGUOUS and "|" not in names]
    rules += [(1, label, keyword, names) for label, keyword, names in SHORT_NAMES]
    rules += [(3, label, keyword, sentence) for label, keyword, sentence in BODIES]
    return [(f"{priority} {label} {i}", keyword, whole.replace("{0}", pattern)) for i, (priority, label, keyword, pattern) in enumerate(rules)]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def detect_licences(documents: DataFrame) -> DataFrame:
    """Per document: n_words, n_base, first_word, last_word, base_labels, labels and score.

    Words are runs of digits, letters and all characters beyond ASCII.  ``n_base`` counts the places of
    the fixed phrases, ``first_word`` and ``last_word`` are the words at which the first and the last
    start (null if there are none).  Labels are distinct, sorted and joined by commas.  ``score`` is the
    highest priority found as a share of the highest there is; fixed phrases give 1.  A null text counts
    as empty.
    """
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))
    plain = documents.select("doc_id", words.alias("words"))
    low = F.when(F.col("words").rlike(_GATE), F.translate("words", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    plain = plain.select(F.monotonically_increasing_id().alias("row"), "doc_id", low.alias("low"),
                         F.when(F.col("words") == "", 0).otherwise(_spaces(F.col("words")) + 1).cast("long").alias("n_words"))
    rules = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"))
                      for kind, keyword, pattern in _rules()])
    tried = F.filter(rules, lambda rule: F.contains(F.col("low"), rule["keyword"]))
    rows = cut(plain.select("row", "doc_id", "n_words", F.when(F.col("low").isNotNull(), F.filter(
        matches("low", tried, _spaces), lambda x: F.size(x["size"]) > 0)).alias("found")))
    parts = F.split("kind", " ")
    places = positions(rows).select("row", "start", "end", parts[0].cast("int").alias("priority"), parts[1].alias("label"))
    fixed = F.col("priority") == 0
    found = _uncontained(places).groupBy("row").agg(
        F.count_if(fixed).alias("n_base"), F.min(F.when(fixed, F.col("start"))).alias("first_word"),
        F.max(F.when(fixed, F.col("start"))).alias("last_word"), F.collect_set(F.when(fixed, F.col("label"))).alias("base"),
        F.collect_set("label").alias("labels"), F.max(F.when(fixed, 3).otherwise(F.col("priority"))).alias("priority"))
    listed = lambda name: F.coalesce(F.array_join(F.sort_array(name), ","), F.lit(""))
    return rows.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        listed("base").alias("base_labels"), listed("labels").alias("labels"),
        F.coalesce(F.col("priority") / 3.0, F.lit(0.0)).cast("double").alias("score"))


def _uncontained(places: DataFrame) -> DataFrame:
    """Leave out detections that lie within one of the same or a higher priority; fixed phrases stay.

    In order of start, the longest first, a detection is contained exactly if an earlier one reaches its
    end, so one pass with a running maximum for each priority finds them all.
    """
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("priority"), "label").rowsBetween(
        Window.unboundedPreceding, -1)
    reached = [F.max(F.when(F.col("priority") >= p, F.col("end"))).over(before) for p in (1, 2, 3)]
    return places.withColumn("reached", F.array(*reached)).where(
        (F.col("priority") == 0) | F.coalesce(F.try_element_at("reached", F.greatest("priority", F.lit(1))) < F.col("end"), F.lit(True)))
