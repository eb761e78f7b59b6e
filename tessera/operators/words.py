"""Word operators: tokens, words, counts, metrics and histograms.

Every operator takes a DataFrame of texts (or tokens) and returns a DataFrame, so the same
code serves batch jobs and streams. Aggregates that do not need a per-word table (totals,
counts by initial or length) aggregate tokens directly: each task keeps one partial row and
only those rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import (normalize_word, split_lines, split_tokens, text_tokens,
                                    word_initial, word_length)
from tessera.session import materialize

DEFAULT_INITIALS = ("s", "p", "r")
DEFAULT_LENGTHS = (6, 8, 11)
METRIC_COLUMNS = ["total", "starts_s", "starts_p", "starts_r", "len_6", "len_8", "len_11"]


def numbered_tokens(texts: DataFrame, text_col: str = "text",
                    keep: Sequence[str] = ()) -> DataFrame:
    """One row per token with its line number and position, both counted from 0."""
    lines = texts.select(*keep, F.posexplode(split_lines(F.col(text_col))).alias("line_no", "line"))
    return lines.select(*keep, "line_no",
                        F.posexplode(split_tokens(F.col("line"))).alias("pos", "token"))


def tokens(texts: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token (column ``token``), without positions."""
    return texts.select(*keep, F.explode(text_tokens(F.col(text_col))).alias("token"))


def words(texts: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token, normalized into column ``word``."""
    return texts.select(*keep, F.explode(text_tokens(F.col(text_col))).alias("token")) \
        .select(*keep, normalize_word(F.col("token")).alias("word"))


def normalize_words(token_rows: DataFrame, token_col: str = "token",
                    drop_empty: bool = False) -> DataFrame:
    """Add ``word`` next to each token; ``drop_empty`` removes empty words."""
    out = token_rows.withColumn("word", normalize_word(F.col(token_col)))
    return out.where(F.col("word") != "") if drop_empty else out


def word_counts(word_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word (optionally within groups ``by``): word, count."""
    return word_rows.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def _metric_exprs(word: Column, initials: Iterable[str], lengths: Iterable[int],
                  weight: Column | None = None) -> list[Column]:
    """total, starts_<c> and len_<k> as sums over tokens (or over weighted word rows)."""
    one = F.lit(1) if weight is None else weight
    exprs = [F.coalesce(F.sum(one), F.lit(0)).cast("bigint").alias("total")]
    for c in initials:
        exprs.append(F.coalesce(F.sum(F.when(word.startswith(c), one).otherwise(0)), F.lit(0))
                     .cast("bigint").alias(f"starts_{c}"))
    for k in lengths:
        exprs.append(F.coalesce(F.sum(F.when(word_length(word) == k, one).otherwise(0)), F.lit(0))
                     .cast("bigint").alias(f"len_{k}"))
    return exprs


def word_metrics(word_rows: DataFrame, by: Sequence[str] = (),
                 initials: Iterable[str] = DEFAULT_INITIALS,
                 lengths: Iterable[int] = DEFAULT_LENGTHS) -> DataFrame:
    """The word metrics over word occurrences, in one aggregate (one row per group)."""
    return word_rows.groupBy(*by).agg(*_metric_exprs(F.col("word"), initials, lengths))


def metrics_from_counts(counts: DataFrame, initials: Iterable[str] = DEFAULT_INITIALS,
                        lengths: Iterable[int] = DEFAULT_LENGTHS) -> DataFrame:
    """The same metrics recomputed from a (word, count) table; empty input gives zeros."""
    return counts.agg(*_metric_exprs(F.col("word"), initials, lengths, weight=F.col("count")))


def total_words(word_rows: DataFrame) -> DataFrame:
    """One row: total = number of tokens (0 for no input)."""
    return word_rows.agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def initial_counts(word_rows: DataFrame, initials: Sequence[str] = DEFAULT_INITIALS) -> DataFrame:
    """One row per initial, zeros included: initial, occurrences.

    Words are lowercase, so initials are compared lowercased too ('S' counts words with s).
    """
    sums = word_rows.agg(*[
        F.coalesce(F.sum(F.when(F.col("word").startswith(c.lower()), 1).otherwise(0)), F.lit(0))
        .cast("bigint").alias(f"c{i}") for i, c in enumerate(initials)])
    pairs = [F.struct(F.lit(c).alias("initial"), F.col(f"c{i}").alias("occurrences"))
             for i, c in enumerate(initials)]
    return sums.select(F.inline(F.array(*pairs)))


def length_counts(word_rows: DataFrame, lengths: Sequence[int] = DEFAULT_LENGTHS) -> DataFrame:
    """One row per length, zeros included: length, occurrences."""
    n = word_length(F.col("word"))
    sums = word_rows.agg(*[
        F.coalesce(F.sum(F.when(n == k, 1).otherwise(0)), F.lit(0)).cast("bigint").alias(f"c{i}")
        for i, k in enumerate(lengths)])
    pairs = [F.struct(F.lit(int(k)).alias("length"), F.col(f"c{i}").alias("occurrences"))
             for i, k in enumerate(lengths)]
    return sums.select(F.inline(F.array(*pairs)))


def length_histogram(counts: DataFrame) -> DataFrame:
    """From (word, count): length, occurrences, distinct_words for every length that occurs."""
    return (counts.groupBy(word_length(F.col("word")).alias("length"))
            .agg(F.sum("count").cast("bigint").alias("occurrences"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_words")))


def initial_histogram(word_rows: DataFrame) -> DataFrame:
    """initial (first code point, '' for the empty word), occurrences."""
    return (word_rows.groupBy(word_initial(F.col("word")).alias("initial"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences")))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words: rank (1..k, no gaps), word, count.

    Ties go to the word that is smaller in UTF-8 byte order, which is Spark's string order.
    Each task keeps its own k best rows before they are merged, so nothing but k rows per
    task reaches the final step.
    """
    best = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return best.select(rank.cast("int").alias("rank"), "word", "count")


def distinct_word_count(counts: DataFrame) -> DataFrame:
    """One row from (word, count): distinct_words, tokens."""
    return counts.agg(F.count(F.lit(1)).cast("bigint").alias("distinct_words"),
                      F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("tokens"))


def approx_distinct_words(word_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (deterministic for an input)."""
    return word_rows.agg(F.approx_count_distinct("word", rsd).cast("bigint")
                         .alias("distinct_words_estimate"))


def next_words(texts: DataFrame, k: int = 3, text_col: str = "text") -> DataFrame:
    """For each word, the k words that most often follow it in a line: word, rank, next_word, count.

    Empty words are left out before neighbours are paired. Pairs are counted in tasks of their
    own, whatever the first word, and every task passes on only its k best for each word, so a
    word that starts a large part of all pairs doesn't burden one task. Ties go to the word that
    is smaller in UTF-8 byte order.
    """
    in_line = F.filter(F.transform(split_tokens(F.col("line")), normalize_word), lambda word: word != "")
    lines = texts.select(F.explode(split_lines(F.col(text_col))).alias("line")).select(in_line.alias("words"))
    count = F.size("words") - 1
    pairs = lines.where(count > 0).select(F.inline(F.arrays_zip(
        F.slice("words", 1, count).alias("word"), F.slice("words", 2, count).alias("next_word"))))
    counts = pairs.toDF("word", "next_word").groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("count"))
    rank = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("count"), "next_word"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select("word", "rank", "next_word", "count")


def trending_words(daily: DataFrame, min_count: int = 5, factor: float = 3) -> DataFrame:
    """From (day, word, count): the words that occur much more often on a day than in the week before.

    A word trends with at least ``min_count`` occurrences and ``factor`` times its daily average
    over the seven days before; ``previous`` is their sum. The first seven days have no trends.
    """
    daily = materialize(daily)
    first = F.lit(daily.agg(F.min("day")).first()[0]).cast("date")
    week = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    return (daily.withColumn("previous", F.coalesce(F.sum("count").over(week), F.lit(0)))
            .where((F.col("day") >= F.date_add(first, 7)) & (F.col("count") >= min_count)
                   & (F.col("count") * 7 >= F.col("previous") * factor))
            .select("day", "word", "count", "previous"))
