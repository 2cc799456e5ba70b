"""URL filtering against plain string rules and translated regular expressions."""

from __future__ import annotations

import random
import re

from marketlens.llm.url_filter import WildcardAutomaton, judge_urls

SITES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def as_regex(glob: str) -> str:
    parts = re.split(r"(\*\*+|\*|\?)", glob)
    return "".join({"*": "[^/]*", "?": "[^/]"}.get(p, "(?s:.*)" if p.startswith("**") else re.escape(p)) for p in parts)


def test_automaton_equals_regular_expressions():
    draw = random.Random(3)
    globs = ["", "*", "**", "?", "a?b*", "é*/b"] + ["".join(draw.choices("ab/*?*.", k=draw.randint(1, 60))) for _ in range(60)]
    texts = ["", "/", "é/b", "a" * 300] + ["".join(draw.choices("ab/.é", k=draw.randint(0, 12))) for _ in range(300)]
    found = WildcardAutomaton(globs).matches(texts)
    for row, text in enumerate(texts):
        assert found[row].tolist() == [re.fullmatch(as_regex(g), text) is not None for g in globs], text


def by_site_rules(url: str | None) -> tuple[str, str, str | None, str | None]:
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for verdict, rule in SITES:
        site, slash, start = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_urls_are_judged_by_the_longest_site_rule(spark):
    urls = [None, "", "no address", "http://", "http://net", "http://NET/", "https://a.example.net/en/x?y#z",
            "https://example.net/de/1", "http://notnet/", "http://xexample.com/de/", "http://a.example.com/de/#top",
            "http://b.org/fr/q", "http://b.org/x.net/", "ftp://É.ORG/fr/\nline", "http://a.net?x=/en/", "x://y://net/",
            "http://spam-farm.org/a", "http://good.org/file.zip", "http://spam.b.org/fr/", "http://long.net/" + "ä/" * 5000]
    rows = [(k, u, "unused") for k, u in enumerate(urls + urls)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), SITES).collect()
    assert sorted(r.page_id for r in got) == list(range(len(rows)))
    for r in got:
        host, path, rule, verdict = by_site_rules(rows[r.page_id][1])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if r.pattern else "allow"))
    patterns = {rows[r.page_id][1]: r.pattern for r in got}
    assert patterns["http://spam-farm.org/a"] == "*spam*/**" and patterns["http://good.org/file.zip"] == "**.zip"
    assert patterns["http://spam.b.org/fr/"] is None and patterns["http://b.org/fr/q"] is None


def test_no_rules_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(pages, [], [], otherwise="block").first().verdict == "block"
    assert judge_urls(pages.limit(0), SITES).collect() == []
