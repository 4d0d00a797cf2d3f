"""Listed rules against a plain reading of them, and mined combinations, on URLs made up for the test."""

import re
from itertools import combinations

from tilefactor.llm.url_filter import RULES, judge_urls

URLS = ["http://Example.org/es/1?q=1", "https://example.org/en/12#a", "http://a.example.org/en/2", "http://notexample.org/en/1",
        "http://x.com/fr/", "http://x.com/de/a://b", "http://org", "http://org/", "http://x.com/frog", "nothing", "", None,
        "ftp://x.net?/a", "http://x.net/es/7", "http://x.net/es/7", "http://sub.x.net/fr/1.HTML", "http://é.com/de/"]


def plain(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r, _ in RULES for name, _, start in [r.partition("/")]
            if (host == name or host.endswith("." + name)) and path.startswith("/" + start)]
    rule = max(fits, key=len, default=None)
    return host, path, rule, dict(RULES).get(rule)


def test_listed_rules(spark):
    frame = spark.createDataFrame([(k, u, "x") for k, u in enumerate(URLS)], "page_id long, url string, verdict string")
    rows = judge_urls(frame).collect()
    assert len(rows) == len(URLS)
    for r in rows:
        host, path, rule, verdict = plain(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
    assert judge_urls(frame.limit(0)).count() == 0


def test_mined_combinations_decide_where_no_rule_fits(spark):
    urls = [f"http://a{k % 3}.com/{'de' if k % 2 else 'fr'}/{k}" for k in range(60)] + ["http://b.net/de/5", "http://b.net/fr/5", "http://b.net/zz/1"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(frame).collect()}
    assert [found[k] for k in (60, 61, 62)] == [(None, "block"), (None, "allow"), (None, "allow")]


def tokens_of(host, path):
    found = {f"host{k}:{x}" for k, x in enumerate(reversed(host.split(".")), 1)} | {f"path{k}:{x}" for k, x in enumerate(path.split("/"))}
    ending = re.search(r"\.([A-Za-z]{1,8})$", path)
    return {t for t in found | ({f"ending:{ending[1].lower()}"} if ending else set()) if not t.endswith(":")}


def test_mined_rules_equal_counting_every_combination(spark):
    rules = (("com/", "allow"), ("com/a/b/c/d/", "block"), ("com/x/old.html", "block"))
    urls = [f"http://s{k % 2}.deep.com/{'a/b/c/d' if k % 3 else 'a/b/q/d'}/{k}" for k in range(60)] + ["http://y.com/x/old.html"] * 20
    open_urls = ["http://u.v.w.net/a/b/c/d/9", "http://s1.net/a/b/q/d", "http://net/x/old.html", "http://net/a", "http://net/zz", "http://deep.org/c/d"]
    frame = spark.createDataFrame(list(enumerate(urls + open_urls)), "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(frame, rules, min_support=0.1, min_confidence=0.7).collect()}
    seen = [(tokens_of(r.host, r.path), r.verdict) for r in rows.values() if r.rule]
    for k in range(len(urls), len(rows)):
        best = {}
        tokens = tokens_of(rows[k].host, rows[k].path)
        for some in (set(c) for n in range(1, len(tokens) + 1) for c in combinations(sorted(tokens), n)):
            verdicts = [v for t, v in seen if some <= t]
            for v in set(verdicts):
                sure = verdicts.count(v) / len(verdicts)
                if verdicts.count(v) >= 0.1 * len(seen) and sure >= 0.7:
                    best.setdefault(round(sure, 9), set()).add(v)
        if best:
            assert round(rows[k].confidence, 9) == max(best) and rows[k].verdict in best[max(best)]
        else:
            assert (rows[k].confidence, rows[k].verdict) == (None, "allow")
    assert [rows[len(urls) + k].verdict for k in range(3)] == ["block", "allow", "block"]
