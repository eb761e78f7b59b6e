"""Batch text jobs over the ``line_records`` table of a data folder.

Every job reads each distinct record once, skips null and non-UTF-8 values, splits values
into lines and lines into tokens at single spaces, and normalizes tokens into words (see
``tessera.functions.text``). Each function takes the session and the folder holding the
tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import heavy_hitters as hh
from tessera.operators.routing import distinct_messages
from tessera.operators.tasks import utc_day
from tessera.operators import spelling
from tessera.operators import words as W
from tessera.session import materialize, work_dir
from tessera.sources.records import (as_kafka_records, decode_records, rejected_records,
                                     replayed_records, valid_texts)
from tessera.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "line_records")


def _words(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return W.words(valid_texts(_records(spark, data_dir)), keep=keep)


def record_lines_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record as topic, partition, offset, ts and its decoded line (or null)."""
    return decode_records(_records(spark, data_dir))


def line_record_validation(spark: SparkSession, data_dir: str,
                           quarantine_dir: str | None = None) -> DataFrame:
    """Records that cannot become lines, with the reason; also written to a quarantine table."""
    target = quarantine_dir or work_dir(spark, "line-quarantine")
    rejected_records(_records(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("topic", "partition", "offset", "reason")


def line_record_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return replayed_records(_records(spark, data_dir))


def line_publish(spark: SparkSession, data_dir: str, target_topic: str = "words-out",
                 topic_dir: str | None = None) -> DataFrame:
    """Each valid line as an unkeyed UTF-8 record for ``target_topic``.

    The records are appended to a durable record log (one folder per topic) and read back;
    ``tessera.sources.kafka.publish_lines`` sends the same rows to a Kafka broker.
    """
    texts = valid_texts(_records(spark, data_dir))
    records = as_kafka_records(texts, target_topic, line_col="text")
    target = topic_dir or work_dir(spark, "record-log")
    records.write.mode("append").partitionBy("topic").parquet(target)
    return (spark.read.schema("key binary, value binary, topic string").parquet(target)
            .where(F.col("topic") == target_topic).select("topic", "key", "value"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its record, line number and position."""
    texts = valid_texts(_records(spark, data_dir))
    return W.numbered_tokens(texts, keep=["topic", "partition", "offset"]) \
        .select("topic", "partition", "offset", F.col("line_no").cast("int"),
                F.col("pos").cast("int"), "token")


def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with the token as it is and its normalized word."""
    return W.normalize_words(tokenize_lines(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every normalized word, the empty word included."""
    return W.word_counts(_words(spark, data_dir))


def daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per UTC day of the record timestamp (day, word, count)."""
    texts = valid_texts(_records(spark, data_dir), extra=["timestamp"])
    dated = texts.withColumn("day", utc_day(F.col("timestamp")))
    return W.word_counts(W.words(dated, keep=["day"]), by=["day"]).select("day", "word", "count")


def trending_words(spark: SparkSession, data_dir: str, min_count: int = 5, factor: float = 3) -> DataFrame:
    """Words that suddenly appear much more often than in the week before, by day."""
    daily = daily_word_counts(spark, data_dir).where("word != ''")
    return W.trending_words(daily, min_count, factor)


def spelling_corrections(spark: SparkSession, data_dir: str, min_length: int = 4, ratio: int = 10) -> DataFrame:
    """Rare words that are probably misspelt, each with the frequent word that was likely meant."""
    return spelling.corrections(materialize(word_counts(spark, data_dir)), min_length, ratio)


def total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens over all records."""
    return W.total_words(_words(spark, data_dir))


def initial_counts(spark: SparkSession, data_dir: str, initials=W.DEFAULT_INITIALS) -> DataFrame:
    """Occurrences of words starting with each initial (s, p and r by default)."""
    return W.initial_counts(_words(spark, data_dir), initials)


def length_counts(spark: SparkSession, data_dir: str, lengths=W.DEFAULT_LENGTHS) -> DataFrame:
    """Occurrences of words of each length (6, 8 and 11 code points by default)."""
    return W.length_counts(_words(spark, data_dir), lengths)


def word_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven word metrics over all records, as one row."""
    return W.word_metrics(_words(spark, data_dir))


def word_metrics_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven word metrics for each topic."""
    return W.word_metrics(_words(spark, data_dir, keep=["topic"]), by=["topic"])


def word_counts_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word within each topic."""
    return W.word_counts(_words(spark, data_dir, keep=["topic"]), by=["topic"]) \
        .select("topic", "word", "count")


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words, ranked."""
    return W.top_words(word_counts(spark, data_dir), k)


def next_word_suggestions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k words that most often follow each word in a line, to suggest while someone types."""
    return W.next_words(valid_texts(_records(spark, data_dir)), k)


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact numbers of distinct words and of tokens."""
    return W.distinct_word_count(word_counts(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words (relative standard deviation ``rsd``)."""
    return W.approx_distinct_words(_words(spark, data_dir), rsd)


def approx_top_words(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Heavy-hitter words above ``share`` of all tokens, with estimated counts."""
    return hh.heavy_hitters(_words(spark, data_dir), share)


def log_body_word_counts(spark: SparkSession, data_dir: str, channel: str = "topic_logs") -> DataFrame:
    """Word counts over the bodies of one channel's logged messages (each msg_id once)."""
    on_channel = read_table(spark, data_dir, "broker_messages").where(F.col("channel") == channel)
    messages = distinct_messages(on_channel, ["body"]).where(F.col("body").isNotNull())
    return W.word_counts(W.words(messages, text_col="body"))


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct words for every word length."""
    return W.length_histogram(word_counts(spark, data_dir)).select(
        F.col("length").cast("int"), "occurrences", "distinct_words")


def initial_letter_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of words by their first character."""
    return W.initial_histogram(_words(spark, data_dir))


# Reference SQL (DuckDB) for the text jobs, used by the tests to check the Spark plans.
# DuckDB lowercases with simple case mappings, so the full mappings Spark applies to
# dotted capital I and to a word-final capital sigma are spelled out before lower().
WORDS_SQL = r"""
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value FROM line_records),
txt AS (SELECT topic, "partition", "offset", try(decode(value)) AS text
        FROM rec WHERE value IS NOT NULL),
lin AS (SELECT topic, "partition", "offset", unnest(string_split(text, chr(10))) AS line
        FROM txt WHERE text IS NOT NULL),
tok AS (SELECT topic, unnest(string_split(line, ' ')) AS token FROM lin),
words AS (SELECT topic, token,
                 lower(regexp_replace(replace(translate(token, '.,:"''();', ''), 'İ', 'i' || chr(775)),
                                      '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS word
          FROM tok)
"""

WORD_COUNTS_SQL = WORDS_SQL + 'SELECT word, count(*)::BIGINT AS "count" FROM words GROUP BY word'

TOTAL_WORDS_SQL = WORDS_SQL + "SELECT count(*)::BIGINT AS total FROM words"

INITIAL_COUNTS_SQL = WORDS_SQL + """
SELECT i.initial, (SELECT count(*) FROM words WHERE starts_with(word, i.initial))::BIGINT AS occurrences
FROM (VALUES ('s'), ('p'), ('r')) i(initial)"""

LENGTH_COUNTS_SQL = WORDS_SQL + """
SELECT k.length::INTEGER AS length,
       (SELECT count(*) FROM words WHERE length(word) = k.length)::BIGINT AS occurrences
FROM (VALUES (6), (8), (11)) k(length)"""

_METRICS = """count(*)::BIGINT AS total,
       count(*) FILTER (WHERE starts_with(word, 's'))::BIGINT AS starts_s,
       count(*) FILTER (WHERE starts_with(word, 'p'))::BIGINT AS starts_p,
       count(*) FILTER (WHERE starts_with(word, 'r'))::BIGINT AS starts_r,
       count(*) FILTER (WHERE length(word) = 6)::BIGINT AS len_6,
       count(*) FILTER (WHERE length(word) = 8)::BIGINT AS len_8,
       count(*) FILTER (WHERE length(word) = 11)::BIGINT AS len_11"""

WORD_METRICS_SQL = WORDS_SQL + f"SELECT {_METRICS} FROM words"

WORD_METRICS_BY_TOPIC_SQL = WORDS_SQL + f"SELECT topic, {_METRICS} FROM words GROUP BY topic"

WORD_COUNTS_BY_TOPIC_SQL = WORDS_SQL + (
    'SELECT topic, word, count(*)::BIGINT AS "count" FROM words GROUP BY topic, word')

TOP_WORDS_SQL = WORDS_SQL + """,
counts AS (SELECT word, count(*)::BIGINT AS "count" FROM words GROUP BY word)
SELECT (row_number() OVER (ORDER BY "count" DESC, encode(word) ASC))::INTEGER AS rank, word, "count"
FROM counts ORDER BY "count" DESC, encode(word) ASC LIMIT 20"""

DISTINCT_WORD_COUNT_SQL = WORDS_SQL + (
    "SELECT count(DISTINCT word)::BIGINT AS distinct_words, count(*)::BIGINT AS tokens FROM words")

WORD_LENGTH_HISTOGRAM_SQL = WORDS_SQL + """
SELECT length(word)::INTEGER AS length, count(*)::BIGINT AS occurrences,
       count(DISTINCT word)::BIGINT AS distinct_words
FROM words GROUP BY 1"""

INITIAL_LETTER_HISTOGRAM_SQL = WORDS_SQL + """
SELECT substr(word, 1, 1) AS initial, count(*)::BIGINT AS occurrences FROM words GROUP BY 1"""

NEXT_WORD_SUGGESTIONS_SQL = r"""
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value FROM line_records),
lin AS (SELECT unnest(string_split(try(decode(value)), chr(10))) AS line FROM rec WHERE value IS NOT NULL),
wrd AS (SELECT list_filter(list_transform(string_split(line, ' '), lambda t:
                 lower(regexp_replace(replace(translate(t, '.,:"''();', ''), 'İ', 'i' || chr(775)),
                                      '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))), lambda w: w <> '') AS w FROM lin),
pairs AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM wrd WHERE len(w) > 1),
ranked AS (SELECT word, next_word, count(*)::BIGINT AS "count",
                  row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, encode(next_word)) AS rank
           FROM pairs GROUP BY word, next_word)
SELECT word, rank::INTEGER AS rank, next_word, "count" FROM ranked WHERE rank <= 3"""

LOG_BODY_WORD_COUNTS_SQL = r"""
WITH msg AS (SELECT DISTINCT ON (msg_id) msg_id, body FROM broker_messages WHERE channel = 'topic_logs'
             ORDER BY msg_id, redelivered, ts, body NULLS FIRST),
lin AS (SELECT unnest(string_split(body, chr(10))) AS line FROM msg WHERE body IS NOT NULL),
tok AS (SELECT unnest(string_split(line, ' ')) AS token FROM lin)
SELECT lower(regexp_replace(replace(translate(token, '.,:"''();', ''), 'İ', 'i' || chr(775)),
                            '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS word, count(*)::BIGINT AS "count"
FROM tok GROUP BY 1"""

RECORD_LINES_DECODE_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, try(decode(value)) AS line
FROM line_records"""

LINE_RECORD_VALIDATION_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'invalid_utf8' END AS reason
FROM line_records WHERE value IS NULL OR try(decode(value)) IS NULL"""

LINE_RECORD_REPLAYS_SQL = """
SELECT topic, "partition", "offset", count(*)::BIGINT AS copies,
       count(DISTINCT (key, value, "timestamp", "timestampType")) = 1 AS same_content
FROM line_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1"""

TOKENIZE_LINES_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value FROM line_records),
txt AS (SELECT topic, "partition", "offset", try(decode(value)) AS text
        FROM rec WHERE value IS NOT NULL),
lin AS (SELECT topic, "partition", "offset", string_split(text, chr(10)) AS lines
        FROM txt WHERE text IS NOT NULL),
l1 AS (SELECT topic, "partition", "offset", (generate_subscripts(lines, 1) - 1)::INTEGER AS line_no,
              unnest(lines) AS line FROM lin),
t1 AS (SELECT topic, "partition", "offset", line_no, string_split(line, ' ') AS toks FROM l1)
SELECT topic, "partition", "offset", line_no, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos,
       unnest(toks) AS token
FROM t1"""

LINE_PUBLISH_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value FROM line_records)
SELECT 'words-out' AS topic, NULL::BLOB AS key, value
FROM rec WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL"""

NORMALIZE_WORDS_SQL = "WITH numbered AS (" + TOKENIZE_LINES_SQL + r""")
SELECT topic, "partition", "offset", line_no, pos, token,
       lower(regexp_replace(replace(translate(token, '.,:"''();', ''), 'İ', 'i' || chr(775)),
                            '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS word
FROM numbered"""

LINE_REPORT_SQL = WORDS_SQL + """,
counts AS (SELECT word, count(*)::BIGINT AS "count" FROM words GROUP BY word)
SELECT word, "count", (SELECT sum("count") FROM counts)::BIGINT AS total FROM counts"""

DAILY_WORD_COUNTS_SQL = WORDS_SQL.replace(
    'SELECT DISTINCT topic, "partition", "offset", value FROM line_records',
    'SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM line_records').replace(
    'SELECT topic, "partition", "offset", try(decode(value)) AS text',
    'SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS text').replace(
    'SELECT topic, "partition", "offset", unnest(string_split(text, chr(10))) AS line',
    'SELECT topic, "timestamp", unnest(string_split(text, chr(10))) AS line').replace(
    'tok AS (SELECT topic, unnest(string_split(line, \' \')) AS token FROM lin)',
    'tok AS (SELECT topic, "timestamp", unnest(string_split(line, \' \')) AS token FROM lin)').replace(
    'words AS (SELECT topic, token,', 'words AS (SELECT topic, "timestamp", token,') + """
SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, word, count(*)::BIGINT AS "count" FROM words GROUP BY 1, 2"""

TRENDING_WORDS_SQL = "WITH daily AS (" + DAILY_WORD_COUNTS_SQL + """),
words AS (SELECT * FROM daily WHERE word != ''),
compared AS (SELECT d.day, d.word, d."count",
                    (SELECT coalesce(sum(p."count"), 0) FROM words p
                     WHERE p.word = d.word AND p.day < d.day AND p.day >= d.day - 7)::BIGINT AS previous
             FROM words d WHERE d.day >= (SELECT min(day) + 7 FROM words))
SELECT day, word, "count", previous FROM compared WHERE "count" >= 5 AND "count" * 7 >= previous * 3"""

SPELLING_CORRECTIONS_SQL = WORDS_SQL + """,
counts AS (SELECT word, count(*)::BIGINT AS n FROM words WHERE length(word) >= 4 GROUP BY word),
places AS (SELECT word, n, unnest(range(1, length(word) + 1)) AS i FROM counts),
cut AS (SELECT word, n, i, substr(word, 1, i - 1) || substr(word, i + 1) AS rest,
               substr(word, 1, i - 1) || substr(word, i + 1, 1) || substr(word, i, 1) || substr(word, i + 2) AS swapped
        FROM places),
near AS (SELECT a.word, a.n, b.word AS other, b.n AS other_n FROM cut a JOIN cut b ON a.i = b.i AND a.rest = b.rest
         UNION SELECT a.word, a.n, b.word, b.n FROM cut a JOIN counts b ON b.word = a.rest
         UNION SELECT a.word, a.n, b.word, b.n FROM counts a JOIN cut b ON a.word = b.rest
         UNION SELECT a.word, a.n, b.word, b.n FROM cut a JOIN counts b ON b.word = a.swapped),
ranked AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY other_n DESC, encode(other)) AS place
           FROM near WHERE word != other AND other_n >= 10 * n)
SELECT word, n AS "count", other AS correction, other_n AS correction_count FROM ranked WHERE place = 1"""
