"""Rules against a plain version; mined combinations on made-up addresses."""

from __future__ import annotations

import random
from itertools import combinations

from grantlake.llm.url_filter import RULES, judge_pages, mine_combinations, page_verdicts


def plain_rule(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = rest, ""
    for i, c in enumerate(rest):
        if c in "/?#":
            host, path = rest[:i], rest[i:].split("?")[0].split("#")[0]
            break
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fitting, key=lambda r: len(r[1] + r[2]), default=None)
    return host, path, best and best[1] + best[2], best and best[0]


def test_every_page_gets_its_rule(spark, sf_medium):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf_medium}/pages.parquet").collect()}
    rows = page_verdicts(spark, sf_medium).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain_rule(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_mined_combinations_and_odd_urls(spark):
    # Made-up addresses: shops are blocked on every host with a rule.
    urls = [f"http://a{i % 7}.shop.net/es/{i}" for i in range(60)] + [f"http://b{i % 7}.news.com/de/{i}" for i in range(60)]
    odd = ["http://c.shop.org/es/1", "http://c.news.org/de/1", None, "", "no address", "HTTP://WWW.Example.COM/en/x?y#z",
           "https://example.com?q=/en/", "x://a://b/c", "http://example.com/en/" + "x" * 100_000]
    columns = "page_id long, url string, Rule string, key string, parts int"
    pages = spark.createDataFrame([(i, u, "old", "own", i) for i, u in enumerate(urls + odd)], columns)
    rows = {r.page_id - 120: r for r in judge_pages(pages).collect()}
    assert all(r.key == "own" and r.parts == r.page_id for r in rows.values())
    assert len(rows) == len(urls + odd)
    assert [rows[i].verdict for i in (0, 1, 2, 3, 4)] == ["block", "allow", "allow", "allow", "allow"]
    assert [(rows[i].host, rows[i].path[:9], rows[i].rule) for i in range(2, 9)] == [
        (h, p[:9], r) for h, p, r, _ in map(plain_rule, odd[2:])
    ]
    assert rows[5].rule == "www.example.com/en/"
    assert judge_pages(pages.where("false")).count() == 0


def plain_combinations(pages, support, confidence):
    """Every set of parts that is frequent and nearly always blocked, without those that hold another one."""
    found = []
    for size in range(1, 5):
        for parts in combinations(sorted({p for held, _ in pages for p in held}), size):
            blocked = [verdict == "block" for held, verdict in pages if set(parts) <= set(held)]
            enough = sum(blocked) >= support * len(pages) and sum(blocked) >= confidence * max(len(blocked), 1)
            if enough and not any(set(f) <= set(parts) for f in found):
                found.append(parts)
    return set(found)


def test_mined_combinations_equal_all_tried_ones(spark):
    rng = random.Random(2)
    pages = []
    for _ in range(400):
        held = sorted(rng.sample("abcdefg", rng.randint(1, 4)))
        blocked = {"a", "b"} <= set(held) or "c" in held and rng.random() < 0.95
        pages.append((held, "block" if blocked else rng.choice(["allow", None])))
    df = spark.createDataFrame(pages, "parts array<string>, verdict string")
    mined = {tuple(r.combination) for r in mine_combinations(df, 0.02, 0.9).collect()}
    assert mined == plain_combinations(pages, 0.02, 0.9) and ("a", "b") in mined


def test_a_rule_for_some_folders_does_not_spread_to_the_domain(spark):
    urls = [f"http://h{i}.net/{folder}/{i}" for i in range(40) for folder in ("es", "fr", "de", "it")]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    verdicts = {(r.path[1:3], r.verdict) for r in judge_pages(pages).collect()}
    assert verdicts == {("es", "block"), ("fr", "block"), ("de", "allow"), ("it", "allow")}
