"""Hosts, paths and rules against plain Python, and the classifier on held-out addresses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paymart.llm import jobs, urls
from paymart.llm.urls import Rule


def split(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[cut:]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), path


def rule_of(host: str, path: str) -> Rule | None:
    fit = [r for r in jobs.URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fit, key=lambda r: len(r.host + r.path), default=None)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_pages(spark, folder, request):
    path = request.getfixturevalue(folder)
    pages = spark.read.parquet(f"{path}/pages.parquet").select("page_id", "url").collect()
    rows = jobs.url_verdicts(spark, path).collect()
    want = []
    for page_id, url in pages:
        rule = rule_of(*split(url))
        want.append((page_id, *split(url), rule and rule.host + rule.path, rule and rule.verdict))
    assert sorted((tuple(r)[:4] + (r["verdict"] if r["rule"] else None,) for r in rows), key=repr) == sorted(want, key=repr)
    assert {r["verdict"] for r in rows} == {"allow", "block"}


def test_odd_addresses(spark):
    odd = [None, "", "no scheme", "://", "http://", "HTTP://É.Example.ORG/es/?a=1", "http://org", "http://org/", "http://xorg/", "http://example.org/en/1", "http://a.example.org/en/12#x", "http://com?/fr/", "x://y://z.com/fr/", "http://h.com/de/\nnext", "http://h.com/a#b?c", "http://u@h.com:80/fr/", "http://h.com/" + "a/" * 5000]
    pages = spark.createDataFrame([(i, u, "kept", "kept") for i, u in enumerate(odd * 2)], "page_id long, url string, suffix string, f_length string")
    rows = {r["page_id"]: r for r in urls.judge(pages, jobs.URL_RULES).collect()}
    assert len(rows) == 2 * len(odd)
    for i, url in enumerate(odd):
        rule = rule_of(*split(url))
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (*split(url), rule and rule.host + rule.path), url
        assert rows[i]["verdict"] == (rule.verdict if rule else rows[i]["verdict"])
        assert rows[i]["suffix"] == rows[i]["f_length"] == "kept"
    assert urls.judge(pages.limit(0), jobs.URL_RULES).count() == 0
    assert {r["verdict"] for r in urls.judge(pages, []).collect()} == {"allow"}


def test_classifier_judges_addresses_it_has_no_rule_for(spark):
    """Hosts of one kind have long numbers and many parameters; rules cover a part of them."""
    good = [f"https://part{i % 3}.news.org/story/of-the-day-{i % 7}" for i in range(300)]
    bad = [f"http://part{i % 3}.win.biz/{i * 7919}{i * 104729}/{i}?a={i}&b={i * 31}&c={i * 17}" for i in range(300)]
    pages = spark.createDataFrame(list(enumerate(good + bad)), "page_id long, url string")
    rules = [Rule("allow", f"part{i}.news.org", "/") for i in (0, 1)] + [Rule("block", f"part{i}.win.biz", "/") for i in (0, 1)]
    judged = urls.judge(pages, rules).where("rule is null").withColumn("right", (F.col("verdict") == "block") == (F.col("page_id") >= len(good)))
    assert judged.where("right").count() >= 0.98 * judged.count() > 0
