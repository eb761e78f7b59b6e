"""Ranked search, against a version that scores every document for every search; texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from tessera.llm import lexical_search


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "")]


def plain_ranks(docs, searches, k):
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n = len(held)
    length = sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for item, text in searches:
        scores = []
        for i, c in held:
            mark = 25 + 75 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * mark)) for t in terms(text))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return Counter(out)


def tables():
    random = np.random.default_rng(3)
    write = lambda n: " ".join(f"w{min(int(x), 300)}" for x in random.zipf(1.3, n))
    docs = [(i, write(int(random.integers(1, 80)))) for i in range(700)]
    docs += [(700, None), (701, ""), (702, "?!"), (None, write(20)), (703, docs[5][1]), (5, docs[5][1]), (704, "ÉÀ éÀ É漢字-W3")]
    searches = [(i, write(30)) for i in range(25)]
    return docs, searches + [(25, None), (26, ""), (27, "unheard"), (28, "éà É漢字 W3 w3 w3"), (3, searches[3][1]), (None, "w4 w9")]


def test_ranks_equal_scoring_everything(spark, monkeypatch):
    docs, searches = tables()
    # Extra columns share names that the operator uses itself.
    table = spark.createDataFrame([(*r, 1, "s") for r in docs], "doc_id long, text string, score int, terms string")
    asked = spark.createDataFrame([(*r, 1) for r in searches], "item_id int, text string, doc_id int")
    for k, at_once in ((10, 1000), (1, 7), (5000, 1000)):
        monkeypatch.setattr(lexical_search, "SEARCHES_AT_ONCE", at_once)
        got = Counter(tuple(r) for r in lexical_search.rank_documents(table.repartition(3), asked, k).collect())
        assert got == plain_ranks(docs, searches, k)


def test_tables_without_rows_give_no_ranks(spark):
    docs = spark.createDataFrame([(1, "w1")], "doc_id long, text string")
    searches = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), searches).count() == 0
    assert lexical_search.rank_documents(docs, searches.limit(0)).count() == 0


def test_a_very_long_text_counts_whole(spark):
    docs = spark.createDataFrame([(1, "pad " * 1_500_000 + "needle"), (2, "pad")], "doc_id long, text string")
    searches = spark.createDataFrame([(1, "needle")], "item_id long, text string")
    assert [r.doc_id for r in lexical_search.rank_documents(docs, searches).collect()] == [1]


def test_shared_sets_save_additions_and_keep_totals():
    random = np.random.default_rng(4)
    searches = [random.zipf(1.4, 40).clip(max=50).tolist() for _ in range(60)]
    graph = lexical_search.share_terms(searches)
    scores = random.integers(0, 1000, (51, 9))
    assert (graph.totals(scores) == [scores[s].sum(axis=0) for s in searches]).all()
    assert sum(map(len, graph.levels)) + len(graph.parts) < 0.7 * sum(map(len, searches))
