"""Corrections for rare words that are one typing mistake away from a frequent one.

Words are never compared pair by pair. Each mistake turns a word into keys that it shares with
the words it can come from: the word without one character, at a place; the word with two
neighbours in order, at a place; or the shorter of two words. A key passes on only the most
frequent word that offers it, so keys shared by many words cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(kind: str, places: Column, key, anywhere: bool = False) -> Column:
    """A key for each place; ``anywhere`` if equal keys match whatever their places."""
    return F.transform(places, lambda i: F.struct(
        F.lit(kind).alias("kind"), (F.lit(0) if anywhere else i).alias("place"), key(i).alias("key")))


def corrections(counts: DataFrame, min_length: int = 4, ratio: int = 10) -> DataFrame:
    """word, count, correction, correction_count for each word with a much more frequent neighbour.

    Neighbours differ by one code point inserted, deleted or replaced, or by two neighbouring ones
    swapped. Both have at least ``min_length`` code points, and the correction occurs at least
    ``ratio`` times as often; the most frequent one counts, ties by UTF-8 bytes.
    """
    if min_length < 1 or ratio <= 1:
        raise ValueError("min_length must be at least 1 and ratio more than 1")
    word, length = F.col("word"), F.char_length("word")
    places = F.sequence(F.lit(1), length)
    char = lambda i: F.substring(word, i, F.lit(1))
    without = lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, length))
    in_order = lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.least(char(i), char(i + 1)),
                                  F.greatest(char(i), char(i + 1)), F.substring(word, i + 2, length))
    uneven = F.filter(places, lambda i: (i < length) & (char(i) != char(i + 1)))
    mutual = [_keys("replaced", places, without), _keys("swapped", uneven, in_order)]
    # Where a character was inserted or deleted, the shorter word equals the longer one without a character.
    whole = lambda kind: _keys(kind, F.array(F.lit(0)), lambda _: word)
    cut = lambda kind: _keys(kind, places, without, anywhere=True)

    words = counts.where(length >= min_length)
    best = F.min(F.struct((-F.col("count")).alias("less"), "word"))
    offers = (words.where(F.col("count") >= ratio)
              .select("word", "count", F.inline(F.concat(*mutual, whole("to shorter"), cut("to longer"))))
              .groupBy("kind", "place", "key").agg(best.alias("best")))
    asked = words.select("word", "count", F.inline(F.concat(*mutual, cut("to shorter"), whole("to longer"))))
    return (asked.join(offers, ["kind", "place", "key"]).where(-F.col("best.less") >= F.col("count") * ratio)
            .groupBy("word", "count").agg(F.min("best").alias("best"))
            .select("word", "count", F.col("best.word").alias("correction"), (-F.col("best.less")).alias("correction_count")))
