"""Text jobs against their reference SQL and against hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import words as W
from tessera.plans import text_jobs as T
from tests.compare import assert_same_rows

ORACLES = [
    (T.word_counts, T.WORD_COUNTS_SQL),
    (T.total_words, T.TOTAL_WORDS_SQL),
    (T.initial_counts, T.INITIAL_COUNTS_SQL),
    (T.length_counts, T.LENGTH_COUNTS_SQL),
    (T.word_metrics, T.WORD_METRICS_SQL),
    (T.word_metrics_by_topic, T.WORD_METRICS_BY_TOPIC_SQL),
    (T.word_counts_by_topic, T.WORD_COUNTS_BY_TOPIC_SQL),
    (T.top_words, T.TOP_WORDS_SQL),
    (T.distinct_word_count, T.DISTINCT_WORD_COUNT_SQL),
    (T.word_length_histogram, T.WORD_LENGTH_HISTOGRAM_SQL),
    (T.initial_letter_histogram, T.INITIAL_LETTER_HISTOGRAM_SQL),
    (T.record_lines_decode, T.RECORD_LINES_DECODE_SQL),
    (T.line_record_validation, T.LINE_RECORD_VALIDATION_SQL),
    (T.line_record_replays, T.LINE_RECORD_REPLAYS_SQL),
    (T.tokenize_lines, T.TOKENIZE_LINES_SQL),
    (T.line_publish, T.LINE_PUBLISH_SQL),
    (T.normalize_words, T.NORMALIZE_WORDS_SQL),
    (T.log_body_word_counts, T.LOG_BODY_WORD_COUNTS_SQL),
    (T.daily_word_counts, T.DAILY_WORD_COUNTS_SQL),
    (T.next_word_suggestions, T.NEXT_WORD_SUGGESTIONS_SQL),
    (T.trending_words, T.TRENDING_WORDS_SQL),
    (T.spelling_corrections, T.SPELLING_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir).collect(), duck.execute(sql).fetchall())


# Two micro-batches of typed lines; the tab and the double space are deliberate.
BATCHES = [
    ["Spark, spark; (Python) runs.", 'streams  "parallel" programming!'],
    ["", "Re-run: it's SPARK ... distributed ", "Ação\tok RÁPIDO"],
]


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "text string")


def test_counts_of_typed_lines(spark):
    lines = _lines(spark, BATCHES[0] + BATCHES[1])
    got = {r.word: r["count"] for r in W.word_counts(W.words(lines)).collect()}
    assert got == {"": 4, "spark": 3, "python": 1, "runs": 1, "streams": 1, "parallel": 1,
                   "programming!": 1, "re-run": 1, "its": 1, "distributed": 1,
                   "ação\tok": 1, "rápido": 1}


@pytest.mark.parametrize("rows,expected", [
    (BATCHES[0], (8, 3, 3, 1, 1, 1, 0)),
    (BATCHES[0] + BATCHES[1], (17, 4, 3, 3, 3, 1, 1)),
])
def test_metrics_of_typed_lines(spark, rows, expected):
    got = W.word_metrics(W.words(_lines(spark, rows))).collect()[0]
    assert tuple(got) == expected


def test_empty_input_gives_zero_metrics(spark):
    got = W.word_metrics(W.words(_lines(spark, []))).collect()[0]
    assert tuple(got) == (0,) * 7
    assert [tuple(r) for r in W.initial_counts(W.words(_lines(spark, []))).collect()] == [
        ("s", 0), ("p", 0), ("r", 0)]


def test_spaces_and_blank_lines_give_empty_tokens(spark):
    lines = _lines(spark, ["   ", "", "a\n\nb "])
    toks = [r.token for r in W.tokens(lines).collect()]
    assert toks.count("") == 4 + 1 + 2 and sorted(t for t in toks if t) == ["a", "b"]
    numbered = W.numbered_tokens(_lines(spark, ["a b\nc"])).collect()
    assert [(r.line_no, r.pos, r.token) for r in numbered] == [(0, 0, "a"), (0, 1, "b"), (1, 0, "c")]


def test_full_case_mapping(spark):
    # Greek final sigma, dotted capital I and a decomposed accent.
    lines = _lines(spark, ["ΣΟΦΟΣ! ΑΣΣ İris Café"])
    got = [r.word for r in W.words(lines).collect()]
    assert got == ["σοφος!", "ασς", "i̇ris", "café"]
    assert got == [t.lower() for t in ["ΣΟΦΟΣ!", "ΑΣΣ", "İris", "Café"]]
    lengths = {r.length: r.occurrences for r in W.length_counts(W.words(lines), (5,)).collect()}
    assert lengths == {5: 2}


def test_lowercasing_matches_python_on_all_tokens(spark, data_dir):
    texts = T.normalize_words(spark, data_dir).select("token", "word").distinct().collect()
    bad = [(r.token, r.word) for r in texts
           if r.word != r.token.translate(str.maketrans("", "", ".,:\"'();")).lower()]
    assert bad == []


def test_utf8_validation_rejects_malformed_bytes(spark):
    from tessera.sources.records import rejection_reason
    # Made-up byte strings; several are deliberately malformed UTF-8.
    samples = [b"ok", b"", b" ", b"\xc0\xaf", b"\xed\xa0\x80", b"\xe2\x82", b"\xf4\x90\x80\x80",
               b"\xff", "ação".encode(), "é".encode(), None]
    df = spark.createDataFrame([(bytearray(s) if s is not None else None,) for s in samples],
                               "value binary")
    got = [r.reason for r in df.select(rejection_reason(F.col("value")).alias("reason")).collect()]

    def python_reason(s):
        if s is None:
            return "null_value"
        try:
            s.decode("utf-8")
            return None
        except UnicodeDecodeError:
            return "invalid_utf8"
    assert got == [python_reason(s) for s in samples]


def test_top_words_breaks_ties_by_bytes(spark):
    counts = spark.createDataFrame([("b", 2), ("é", 2), ("a", 2), ("z", 5), ("", 2)],
                                   "word string, count long")
    got = [tuple(r) for r in W.top_words(counts, 4).collect()]
    assert got == [(1, "z", 5), (2, "", 2), (3, "a", 2), (4, "b", 2)]


def test_heavy_hitters_bounds(spark, data_dir):
    from collections import Counter
    rows = T.normalize_words(spark, data_dir).select("word").collect()
    truth = Counter(r.word for r in rows)
    n = sum(truth.values())
    got = {r.word: r.count_estimate for r in T.approx_top_words(spark, data_dir).collect()}
    assert {w for w, c in truth.items() if c >= 0.001 * n} <= set(got)
    assert all(truth[w] >= 0.0005 * n and abs(c - truth[w]) <= 0.0005 * n for w, c in got.items())


def test_heavy_hitters_with_tiny_summaries(spark):
    from tessera.operators.heavy_hitters import heavy_hitters
    # A skewed made-up vocabulary: one word is a third of all tokens.
    data = ["hot"] * 3000 + [f"w{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(w,) for w in data], "word string").repartition(7)
    got = {r.word: r.count_estimate for r in heavy_hitters(df, share=0.05).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 3000) <= 0.0005 * len(data)


def test_approx_distinct_within_error(spark, data_dir):
    exact = T.distinct_word_count(spark, data_dir).collect()[0].distinct_words
    est = T.approx_distinct_words(spark, data_dir).collect()[0].distinct_words_estimate
    assert abs(est - exact) <= 0.03 * exact
    assert est == T.approx_distinct_words(spark, data_dir).collect()[0].distinct_words_estimate
