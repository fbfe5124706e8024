"""Url rules against a plain search through all rules."""

import random
import re

from citeaudit.llm import url_rules


def plain(url, rules):
    after = url.partition("://")[2] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", after)[0]
    path = re.match(r"[^?#]*", after[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_random_urls(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "MIN_RANGES", 7)
    rng = random.Random(1)
    labels, paths = ["com", "net", "a", "b", "www", "A-b", "com\x02", ""], ["", "/", "/en/", "/en/x", "/fr", "?q=/en/", "#/en/", "/EN/"]
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in (
        (".".join(rng.choices(labels[:5], k=rng.randint(1, 3))), rng.choice(paths[:5])) for _ in range(60))}.values())
    urls = [rng.choice(["http://", "", "x://", "HTTPS://u@"]) + ".".join(rng.choices(labels, k=rng.randint(1, 4))) + rng.choice(paths) for _ in range(1500)]
    urls += [None, "", "://", "http://a.com/en/://b", "http://busy.com/en/"] + ["http://busy.com/en/"] * 500 + ["http://a.com/" + "p" * 100_000]
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "row_id long, url string, key string").repartition(5)
    got = url_rules.judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls)
    for r in got:
        assert tuple(r)[1:] == plain(urls[r.row_id], rules), urls[r.row_id]


def test_empty_tables(spark):
    urls = spark.createDataFrame([(None, "http://a.com/"), (None, "http://a.com/")], "row_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r.verdict for r in url_rules.judge_urls(urls, rules).collect()] == ["allow"] * 2
    assert url_rules.judge_urls(urls.limit(0), rules).count() == 0
