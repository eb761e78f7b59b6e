"""Topic routing keys and wildcard binding patterns as Spark expressions.

A key and a pattern are dot-separated words; the empty string has zero words and 'a..b'
has an empty middle word. In a pattern, ``*`` matches exactly one word, ``#`` zero or more
words, and any other word only an equal word (case-sensitive; ``##`` is an ordinary word).

A pattern is compiled once, on the (small) bindings side, into a Java regular expression
over the key written as ``"." + key`` (or ``""`` for the empty key): every word becomes
``\\.word``, ``*`` becomes one ``\\.[^.]*`` and ``#`` any number of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ONE_WORD = r"\.[^.]*"
_ANY_WORDS = r"(?:\.[^.]*)*"
# Characters with a meaning in Java regular expressions, escaped inside literal words.
_REGEX_SPECIALS = r"([\\\[\]{}()*+?.^$|])"


def pattern_regex(pattern: Column) -> Column:
    """The anchored regular expression that a subject (see ``key_subject``) must match."""
    words = F.split(pattern, r"\.", -1)
    # Adjacent '#' words mean the same as one; dropping repeats keeps matching linear.
    words = F.filter(words, lambda w, i: ~((w == "#") & (i > 0) & (F.element_at(words, i) == "#")))
    pieces = F.transform(words, lambda w: F.when(w == "*", F.lit(_ONE_WORD))
                         .when(w == "#", F.lit(_ANY_WORDS))
                         .otherwise(F.concat(F.lit(r"\."), F.regexp_replace(w, _REGEX_SPECIALS, r"\\$1"))))
    body = F.when(pattern == "", F.lit("")).otherwise(F.array_join(pieces, ""))
    return F.concat(F.lit("^"), body, F.lit(r"\z"))


def key_subject(key: Column) -> Column:
    """The key as the compiled patterns read it; a null key gives null and matches nothing."""
    return F.when(key == "", F.lit("")).otherwise(F.concat(F.lit("."), key))


def topic_matches(key: Column, regex: Column) -> Column:
    """Whether a routing key matches a compiled pattern."""
    return F.regexp_like(key_subject(key), regex)
