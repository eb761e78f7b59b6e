"""Lines that many documents share, against a plain-Python version; all texts are made up."""

from __future__ import annotations

import re
from collections import defaultdict

from tessera.llm import line_dedup

MENU = "Home | Products | About us | Contact | Imprint and privacy"
NOTE = "All Rights Reserved — ÉCOLE DE LA RIVIÈRE, 2026 edition"


def plain_dedup(rows, min_chars, min_docs):
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip("\t\n\x0b\x0c\r "))
    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or len(holders[key(line)]) < min_docs
                or i is None or i >= max(h for h in holders[key(line)] if h is not None)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def rows():
    texts = [None, "", "\n", MENU, f"one\n{MENU}\ntwo", f"\t{MENU.upper()} \r\n{MENU}\n\n{NOTE}", f"{NOTE}\n{NOTE}\nend",
             f"a\n{NOTE.replace('É', 'é')}", f" {NOTE}", "short\nshort", f"{MENU}\n", "x" * 39, "x" * 40]
    found = list(enumerate(texts)) + [(20 + i, f"{'x' * 40}\nline {i}\n{'y' * 50}") for i in range(6)]
    return found + [(25, found[-1][1]), (None, f"{MENU}\n{'y' * 50}")]


def test_shared_lines_stay_in_one_document(spark):
    # Extra columns share names that the operator uses itself.
    table = spark.createDataFrame([(*r, "k", 1) for r in rows()], "doc_id long, text string, key string, lost int")
    for min_chars, min_docs in ((40, 5), (1, 2), (40, 100)):
        got = [tuple(r) for r in line_dedup.drop_common_lines(table, min_chars, min_docs).collect()]
        assert sorted(got, key=str) == plain_dedup(rows(), min_chars, min_docs)
    assert line_dedup.drop_common_lines(table.limit(0)).count() == 0


def test_many_common_lines_are_joined_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "fits_broadcast", lambda table: False)
    table = spark.createDataFrame(rows(), "doc_id long, text string")
    got = [tuple(r) for r in line_dedup.drop_common_lines(table).collect()]
    assert sorted(got, key=str) == plain_dedup(rows(), 40, 5)


def test_a_very_long_text_is_handled_whole(spark):
    long = "\n".join([MENU, *(f"line number {i} of a very long document made up here" for i in range(100_000)), MENU])
    table = spark.createDataFrame([(0, long), *((i, MENU) for i in range(1, 6))], "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(table).collect()}
    assert (got[0].n_lines, got[0].n_dropped) == (100_002, 2) and got[0].text == long[len(MENU) + 1:-len(MENU) - 1]
    assert got[5].text == MENU and got[4].text == ""
