"""Corpus jobs over whole tables against plain-Python versions of what they count.

The tables are made up: nulls, empty and repeated rows, ties, a text of several megabytes, and
columns named like those that the jobs add.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tessera.llm import jobs

WORDS = ("under the mit license apache version 2 cc by nc THE Mit, license. cc-by-nc é漢 # $ | rain\n stone\n bridge "
         "river hills\n\n old").split(" ")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LICENSED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    pick = random.Random(5)
    texts = [None, "", " \n ", "under the mit license", "x" * 9000, "same line\nsame line\n\n\nsame line"]
    texts += [" ".join(pick.choices(WORDS, k=pick.randrange(1, 120))) for _ in range(300)]
    texts.append("\n".join(" ".join(pick.choices(WORDS, k=12)) for _ in range(90_000)) + " cc by nc")
    rows = [(i, t, pick.choice(["b", "a", "a", "a", "é", None]), "row", i, "mit") for i, t in enumerate(texts)]
    rows += rows[3:4]  # a repeated row
    host = lambda: ".".join(pick.choices(["www", "example", "net", "org", "com", "NET"], k=pick.randrange(1, 5)))
    path = lambda: "".join(pick.choices(["/", "en/", "de/", "fr/", "e", "?q=/fr/", "#/de/"], k=pick.randrange(0, 4)))
    urls = [None, "", "example.net/en/", "http://", "a://b://c/d", *(f"http://{host()}{path()}" for _ in range(600))]
    folder, empty = str(tmp_path_factory.mktemp("tables")), str(tmp_path_factory.mktemp("empty"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, row string, size long, label string")
    pages = spark.createDataFrame([(i, u, "h", "p", "v") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, path string, verdict string")
    for name, table in (("documents", documents), ("pages", pages)):
        table.write.parquet(f"{folder}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return folder, empty, rows, urls


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_empty_tables_give_no_rows(spark, tables):
    for job in (jobs.source_mix, jobs.license_scan, jobs.url_verdicts, jobs.quality_verdicts):
        assert job(spark, tables[1]).count() == 0


def test_licence_phrases_equal_a_word_by_word_search(spark, tables):
    want = Counter()
    for doc_id, text, *_ in tables[2]:
        words = LICENSED.findall(lower(text))
        places = sorted((i, label) for label, phrase in PHRASES.items() for first in [phrase.split()]
                        for i in range(len(words)) if words[i] == first[0] and words[i:i + len(first)] == first)
        want[doc_id, len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
             ",".join(sorted({label for _, label in places}))] += 1
    rows = jobs.license_scan(spark, tables[0]).collect()
    assert Counter(tuple(r)[:6] for r in rows) == want
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_url_verdicts_equal_trying_every_rule(spark, tables):
    want = {}
    for page_id, url in enumerate(tables[3]):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = lower(re.match("[^/?#]*", rest)[0])
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [(len(h + p), h + p, v) for h, p, v in jobs.URL_RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        want[page_id] = (host, path, rule, verdict)
    rows = jobs.url_verdicts(spark, tables[0]).collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


def test_quality_counts_equal_plain_counting(spark, tables):
    want = Counter()
    for doc_id, text, *_ in tables[2]:
        words, lines, seen = SPACED.findall(text or ""), (text or "").split("\n"), Counter()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        copies = 0
        for line in lines:
            copies += bool(seen[line] and SPACED.search(line))
            seen[line] += 1
        want[doc_id, len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), copies, len(repeated),
             len(words) < 10 or 100 * len(repeated) > 20 * len(words)] += 1
    rows = jobs.quality_verdicts(spark, tables[0]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert Counter(tuple(r)[:7] for r in rows) == want
    assert not any(r.base_failed and r.kept for r in rows)


def test_mix_targets_equal_resharing_step_by_step(spark, tables):
    sizes = Counter()
    for _, text, source, *_ in tables[2]:
        sizes[source] += len(SPACED.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: (3, 1, 2)[i % 3] for i, source in enumerate(order)}
    target, open_sources, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_sources:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    rows = jobs.source_mix(spark, tables[0]).collect()
    source_of = {doc_id: source for doc_id, _, source, *_ in tables[2]}
    taken, longest = Counter(), Counter()
    for r in rows:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source]) and r.taken <= 2 * r.size
        taken[source] += r.taken
        longest[source] = max(longest[source], r["size"])
    assert len(rows) == len(tables[2])
    assert all(abs(taken[s] - target[s]) <= 2 * longest[s] for s in order)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, jobs.source_mix(spark, tables[0]).collect()), key=str)
