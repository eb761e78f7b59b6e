"""From raw documents to a mixed, deduplicated and encoded training corpus.

Each stage takes the documents that the one before it kept. Stages are stored as Parquet in
the shared folder, so a failed stage is the only one to run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jaccard, mixing, piece_encoding, quality_model, quality_rules
from tessera.llm.tables import read, stored


def classify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on these documents takes for bad."""
    return quality_model.keep_good(docs, quality_model.train(docs))


def check_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that break the rules for well-formed text."""
    return quality_rules.keep_well_formed(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.drop_similar(docs, words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources get their weights, long ones dropped less often."""
    return mixing.sample_mix(docs, preference=mixing.longer_first(F.col("text")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's id and the numbers of its pieces."""
    return piece_encoding.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", classify),
    ("quality rules", check_rules),
    ("n-gram Jaccard join", deduplicate),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents`` of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
