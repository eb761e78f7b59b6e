"""Spelling corrections against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random

import pytest

from tessera.operators.spelling import corrections


def one_mistake(a: str, b: str) -> bool:
    """Whether one typing mistake turns ``a`` into ``b``."""
    cut = lambda w: {w[:i] + w[i + 1:] for i in range(len(w))}
    replaced = any(a[:i] + b[i:i + 1] + a[i + 1:] == b for i in range(len(a)))
    swapped = any(a[:i] + a[i + 1:i + 2] + a[i] + a[i + 2:] == b for i in range(len(a)))
    return a != b and (b in cut(a) or a in cut(b) or replaced or swapped)


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abé𝒳", k=draw.randint(1, 6))) for _ in range(400)} | {""}
    counts = {word: draw.choice([1, 2, 3, 20, 30, 30, 400]) for word in sorted(words)}
    expected = set()
    for word, n in counts.items():
        near = [(-m, other.encode(), other) for other, m in counts.items()
                if len(word) >= 3 and len(other) >= 3 and m >= 10 * n and one_mistake(word, other)]
        if near:
            expected.add((word, n, min(near)[2], -min(near)[0]))
    rows = spark.createDataFrame(list(counts.items()), "word string, count long")
    assert len(expected) > 100
    found = corrections(rows, min_length=3).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert corrections(rows.limit(0)).count() == 0


def test_refuses_ratios_up_to_one(spark):
    with pytest.raises(ValueError):
        corrections(spark.createDataFrame([("word", 1)], "word string, count long"), ratio=1)
