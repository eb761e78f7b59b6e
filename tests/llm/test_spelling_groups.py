"""Spelling variants, against a version that compares all pairs of words; words are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tessera.llm import spelling_groups


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(words, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def test_variants_equal_comparing_all_pairs(spark):
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("ab"), random.integers(1, 8))) for _ in range(3000)]
    words += ["balloon"] * 1000 + ["baloon"] * 100 + ["baloom"] * 10 + ["boloom"] + ["balloons", "ballon", "étude", "etude"] * 3
    words += ["漢字漢字", "漢字漢", "漢字字", "😀ab", "ab😀", None, "", " "]
    # The extra column has a name that the operator uses itself.
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    for min_length, min_count, ratio in ((1, 1, 10), (3, 2, 3), (1, 1, 2)):
        got = {tuple(r) for r in spelling_groups.group_spellings(table, min_length, min_count, ratio).collect()}
        assert got == plain_groups(words, min_length, min_count, ratio)
    assert spelling_groups.group_spellings(table.limit(0)).count() == 0


def test_forms_are_followed_to_the_last(spark):
    chain = [("aaaaaaa", 1), ("aaaaaab", 10), ("aaaaabb", 100), ("aaaabbb", 1000), ("aaabbbb", 10_000)]
    table = spark.createDataFrame([(w,) for w, n in chain for _ in range(n)], "word string")
    got = {r.word: (r.form, r.root) for r in spelling_groups.group_spellings(table, min_count=1).collect()}
    assert got == {w: (after, "aaabbbb") for (w, _), after in zip(chain, [w for w, _ in chain[1:]] + [None])}


def test_a_very_long_word_is_compared_whole(spark):
    long = "x" * 1500
    table = spark.createDataFrame([(long,)] * 20 + [(long[1:],)] * 2, "word string")
    got = {len(r.word): (r.root, r.n_near) for r in spelling_groups.group_spellings(table).collect()}
    assert got == {1500: (long, 1), 1499: (long, 1)}
