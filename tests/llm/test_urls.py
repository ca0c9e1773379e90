"""Verdicts on web addresses against plain loops over rules and combinations."""

import re
from itertools import chain, combinations

from joinery.llm.urls import judge_urls

RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"))


def address(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return ("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in found[1]), found[2]) if found else ("", "")


def fitting(host, path):
    fits = [(len(h + p), h + p, verdict) for verdict, h, p in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, default=(0, None, None))[1:]


def parts(host, path):
    number = lambda x: re.sub("[0-9]+", "0", x)
    kind = re.search(r"\.([A-Za-z0-9]+)$", path)
    return frozenset([f"host{i}:{number(x)}" for i, x in enumerate(reversed(host.split(".")))]
                     + [f"path{i}:{number(x)}" for i, x in enumerate(x for x in path.split("/") if x)]
                     + ([f"type:{kind[1]}"] if kind else []))


def mined(rows, support, confidence):
    """Every combination of parts that is frequent and sure enough, less those with a part that does as well."""
    subsets = lambda own: map(frozenset, chain.from_iterable(combinations(own, k) for k in range(1, len(own) + 1)))
    rules = {}
    for own in set(chain.from_iterable(subsets(own) for own, _ in rows)):
        verdicts = [verdict for other, verdict in rows if own <= other]
        for verdict in set(verdicts):
            n = verdicts.count(verdict)
            if n >= support * len(rows) and n / len(verdicts) >= confidence:
                share = sum(v == verdict for _, v in rows) / len(rows)
                rules[own, verdict] = n / len(verdicts), n / len(verdicts) / share, n / len(rows)
    return {(own, verdict): x for (own, verdict), x in rules.items()
            if not any(rules.get((own - {part}, verdict), (0,))[0] >= x[0] for part in own)}


def test_verdicts_equal_plain_loops(spark):
    urls = [f"https://{host}.example.{top}/{lang}/{i}{end}" for i, (host, top, lang, end) in enumerate(
        (h, t, lang, e) for h in ("www", "Blog", "a.b") for t in ("com", "net", "org") for lang in ("en", "es", "fr")
        for e in ("", ".html?x=/en/#y"))]
    urls += [None, "", "no address", "://", "http://com", "http://COM/?q", "x://y://com/en/", "http://xcom/", "http://www.example.com/en"]
    rows = [(i if i % 9 else None, url, "clash") for i, url in enumerate(urls * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    judged = [(parts(*address(url)), fitting(*address(url))[1]) for _, url, _ in rows if fitting(*address(url))[0]]
    rules = mined(judged, 0.05, 0.7)
    assert rules
    want = []
    for page_id, url, _ in rows:
        host, path = address(url)
        rule, verdict = fitting(host, path)
        best = max(((*x, v, sorted(own)) for (own, v), x in rules.items() if own <= parts(host, path)), default=None)
        learnt = best[4] if best and not rule else None
        want.append((page_id, host, path, rule, verdict or (best[3] if best else "allow"), learnt))
    got = [tuple(r) for r in judge_urls(pages, RULES, support=0.05, confidence=0.7).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (2, None)], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, RULES, otherwise="block").orderBy("page_id").collect()] == [
        (1, "a.org", "/x", None, "block", None), (2, "", "", None, "block", None)]
    assert judge_urls(pages.limit(0), RULES).count() == 0
