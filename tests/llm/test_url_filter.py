"""Address filters: written rules by hand, mined rules on held-out labels, with made-up addresses."""

from __future__ import annotations

import random

from tickstream.llm import url_filter

PAGES = "page_id long, url string, verdict string, host string"


def test_written_rules(spark):
    cases = [
        ("http://A.Example.ORG/en/123?x#y", "a.example.org", "/en/123", "example.org/en/1"),
        ("https://b.org/es/", "b.org", "/es/", "org/"),
        ("https://example.org/es/a", "example.org", "/es/a", "example.org/es/"),
        ("https://notexample.org/es/a", "notexample.org", "/es/a", "org/"),
        ("x://c.com/de/", "c.com", "/de/", "com/de/"),
        ("x://c.com/DE/", "c.com", "/DE/", None),
        ("x://org?a/b", "org", "", None),
        ("x://org#a", "org", "", None),
        ("x://org/a://b.com/de/", "org", "/a://b.com/de/", "org/"),
        ("ftp.org/a", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    pages = spark.createDataFrame([(i, url, None, "z") for i, (url, *_) in enumerate(cases)], PAGES)
    found = {r.page_id: r for r in url_filter.judge_addresses(pages, url_filter.PAGE_RULES).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(len(cases))] == [tuple(c[1:]) for c in cases]
    verdicts = dict((rule, verdict) for verdict, rule in url_filter.PAGE_RULES)
    assert all(found[i].verdict == verdicts[c[3]] for i, c in enumerate(cases) if c[3])
    assert url_filter.judge_addresses(pages.where("false"), []).count() == 0
    assert {r.verdict for r in url_filter.judge_addresses(pages, []).collect()} == {"allow"}


def test_mined_rules_on_held_out_labels(spark):
    rng = random.Random(6)

    def address():
        words = rng.sample(["shop", "casino", "news", "blog", "win", "daily"], 2)
        section = rng.choice(["win", "about", "en"])
        bad = "casino" in words and (section == "win" or "win" in words)  # only the combination is bad
        return f"https://{'-'.join(words)}.example.net/{section}/{rng.randrange(9999)}", "block" if bad else "allow"

    rows = [(i, *address(), "z") for i in range(1200)]
    labelled, held_out = (spark.createDataFrame(part, PAGES) for part in (rows[:800], rows[800:]))
    judged = url_filter.judge_addresses(held_out, [], labelled).collect()
    truth = {r[0]: r[2] for r in rows}
    assert sum(r.verdict == truth[r.page_id] for r in judged) >= 0.97 * len(judged)
    rules = url_filter.mine_rules(labelled).collect()
    assert all(r.confidence >= url_filter.MIN_CONFIDENCE and r.support >= url_filter.MIN_SUPPORT for r in rules)
    blocking = [set(r.tokens) for r in rules if r.verdict == "block"]
    assert blocking and all(any("casino" in t for t in tokens) for tokens in blocking)
