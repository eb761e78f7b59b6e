"""Group the spelling variants of words by permuterm rotations.

A word marked with a terminator has one rotation for each of its characters. Two words that
differ by one replaced character have rotations that agree in all but the last one; a word that
lacks a character of another has a rotation that is the beginning of one of the other's. So all
rotations are sorted, and the words within one edit of each other stand together at the
beginning that their rotations share. Such a range holds at most one word for each letter of the
alphabet, however large the vocabulary.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

#: Marks where a rotated word ends; words holding it are left out.
END = "\0"


def group_spellings(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word with its more usual form and the form at the end of that chain.

    ``words`` has a column ``word`` with one row for each occurrence; others are ignored. Words
    of at least ``min_length`` code points and ``min_count`` occurrences (n) take part; null and
    empty words don't. Words are near if one inserted, deleted or replaced code point turns one
    into the other. ``form`` is the near word of largest n (``form_n``), of equal ones the first
    in code-point order, if it occurs at least ``ratio`` times as often, else null. ``root`` is
    the last of the forms that follow from a word, or the word itself; ``n_near`` counts near
    words. ``ratio`` is 2 or more. No rows give no rows.
    """
    long_enough = (F.char_length("word") >= max(1, min_length)) & ~F.contains("word", F.lit(END))
    counts = words.where(long_enough).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    best = F.col("best.n") >= ratio * F.col("n")
    formed = stored(near_words(counts).select(
        "word", F.when(best, F.col("best.word")).alias("form"), "n", "n_near",
        F.when(best, F.col("best.n")).alias("form_n")), "spelling-forms")
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root"), "form_n"), ratio)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(counts: DataFrame) -> DataFrame:
    """Each word of (word, n) with its number of near words and the most frequent of them.

    ``n_near`` is 0 and ``best`` (n, word) null for a word without near ones.
    """
    size = F.char_length("word")
    cut = counts.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    head, letter = F.substring("word", F.lit(1), F.col("at")), F.substring("word", F.col("at") + 1, F.lit(1))
    whole = F.struct(F.concat(F.substring("word", F.col("at") + 1, size), F.lit(END), head).alias("start"),
                     F.lit(0).alias("skipped"))
    # Leaving out any letter of a run like "ll" gives the same word, so only the first one links
    # the word to the shorter one.
    repeated = (F.col("at") > 0) & (letter == F.substring("word", F.col("at"), F.lit(1)))
    skipping = F.struct(F.concat(F.substring("word", F.col("at") + 2, size), F.lit(END), head).alias("start"),
                        F.when(repeated, 2).otherwise(1).alias("skipped"))
    starts = F.when(F.col("at") < size, F.array(whole, skipping)).otherwise(F.array(whole))
    rotations = cut.select("word", "n", F.explode(starts).alias("r")).select("r.*", "word", "n")
    in_range = Window.partitionBy("start").orderBy(F.desc("n"), "word").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("rank"), "word")
    scanned = rotations.select(
        "start", "skipped", "word", "n", F.first(entry).over(in_range).alias("first"),
        F.nth_value(entry, 2).over(in_range).alias("second"),
        F.count_if(F.col("skipped") == 0).over(in_range).alias("wholes"),
        F.count_if(F.col("skipped") == 1).over(in_range).alias("linked"),
        F.count_if(F.col("skipped") > 0).over(in_range).alias("skipping"))
    near = (F.when(F.col("skipped") == 0, F.col("linked"))
            .when(F.col("skipped") == 1, F.col("skipping") - 1 + F.col("wholes")).otherwise(F.col("skipping") - 1))
    other = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    # The unrotated word keeps words without near ones in the result.
    unrotated = F.col("start") == F.concat("word", F.lit(END))
    found = scanned.where(F.col("second").isNotNull() | unrotated).groupBy("word").agg(
        F.first("n").alias("n"), F.sum(near).alias("n_near"), F.min(other).alias("best"))
    return found.select("word", "n", "n_near", F.when(F.col("best").isNotNull(), F.struct(
        (-F.col("best.rank")).alias("n"), F.col("best.word").alias("word"))).alias("best"))


def _roots(links: DataFrame, ratio: int) -> DataFrame:
    """Each linked word with the last word that its links lead to.

    Counts grow by ``ratio`` with every link, which bounds the length of a chain; each join
    doubles the number of links followed.
    """
    largest = links.agg(F.max("form_n")).first()[0] or 1
    length = math.log(largest, ratio) + 1
    links = links.select("word", "root")
    for _ in range(math.ceil(math.log2(length))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                       "spelling-roots")
    return links
