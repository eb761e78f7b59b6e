"""URL rules nested many levels deep, in paths and in hosts, against trying every rule."""

from __future__ import annotations

import itertools
import random

import pytest

from tessera.llm.url_rules import judge_urls

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string, host string, verdict string"


def fits(host: str, path: str, rule: tuple[str, str, str]) -> bool:
    return (host == rule[0] or host.endswith("." + rule[0])) and path.startswith(rule[1])


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_trying_every_rule(spark, seed):
    draw = random.Random(seed)
    hosts = ["net", "a.net", "b.a.net", "a.b.a.net", "ba.net", "org"]
    # Paths of up to five of these letters, so that most rules lie inside others.
    paths = ["/" + "".join(p) for n in range(6) for p in itertools.product("aé", repeat=n)]
    rules = [(host, path, draw.choice(["allow", "block"])) for host in hosts[:-1] for path in draw.sample(paths, 25)]
    urls = [(draw.choice(hosts), draw.choice(paths) + draw.choice(["", "a", "~", "é/b"])) for _ in range(600)]
    expected = set()
    for number, (host, path) in enumerate(urls):
        best = max(((len(h + p), h + p, v) for h, p, v in rules if fits(host, path, (h, p, v))), default=(0, None, "allow"))
        expected.add((number, host, path, *best[1:]))
    # The pages also have columns named like those of the rules.
    pages = [(n, f"http://{host}{path}?a#é", "x", "y") for n, (host, path) in enumerate(urls)]
    rows = judge_urls(spark.createDataFrame(pages, PAGES), spark.createDataFrame(rules, RULES)).collect()
    assert len(rows) == len(urls) and set(map(tuple, rows)) == expected


def test_without_rules_or_pages(spark):
    pages, rules = spark.createDataFrame([(1, "http://a.net/", "x", "y")], PAGES), spark.createDataFrame([], RULES)
    assert list(map(tuple, judge_urls(pages, rules).collect())) == [(1, "a.net", "/", None, "allow")]
    assert judge_urls(pages.limit(0), rules).count() == 0
