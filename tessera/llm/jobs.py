"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (jaccard, lexical_search, licenses, line_dedup, mixing, piece_encoding, quality_model,
                         quality_rules, token_counts, url_rules, vector_search)
from tessera.llm.tables import read

#: Longest document in tokens that fits a training sequence.
TOKEN_LIMIT = 1024

URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1, 2 in turn.

    Within a source, long documents are more likely to be taken.
    """
    mixed = mixing.mix_sources(read(spark, data_dir, "documents"), preference=mixing.longer_first(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices found in each document and where the known phrases stand."""
    found = licenses.license_spans(read(spark, data_dir, "documents"))
    exact = [f"{t.label}" for t in licenses.PHRASES]
    base = F.filter("spans", lambda s: s["phrase"] & s["label"].isin(exact))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, data_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document's words, symbols and repeats, and whether it is kept."""
    return quality_rules.judge_texts(read(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's length in tokens and whether it exceeds one training sequence.

    The vocabulary file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word runs."""
    return jaccard.similar_groups(read(spark, data_dir, "documents"), words=3, percent=90)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest(read(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, k=20)


def piece_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as the numbers of its pieces, and whether these decode to the same text.

    A null text counts as empty.
    The vocabulary file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    key = lambda text: F.xxhash64(F.coalesce(text, F.lit("")))
    docs = read(spark, data_dir, "documents").select(F.struct("doc_id", key(F.col("text")).alias("key")).alias("doc"), "text")
    decoded = piece_encoding.decode(piece_encoding.encode(docs, model, "doc"), model)
    return decoded.select("doc.doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                          (key(F.col("text")) == F.col("doc.key")).alias("unchanged"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text, by a classifier trained on all documents."""
    docs = read(spark, data_dir, "documents")
    return quality_model.score_texts(docs, quality_model.train(docs))


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's lines, how many of them it loses because others share them, and its digest after that."""
    kept = line_dedup.drop_common_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, to find items that leaked into the corpus."""
    return lexical_search.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
