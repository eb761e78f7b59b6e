"""Find licence notices in texts, whole or with small changes, by diagonal voting.

Every run of three words of a text is joined by its hash to the places where the same run
stands in a template. A copy of the template puts all its hits on one diagonal (place in the
text minus place in the template); a word added or left out moves the rest to a neighbouring
diagonal. Neighbours are merged, and where enough different places of the template were hit,
the span is verified: enough of these runs must follow each other as they do in the template.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import ALPHANUMERIC, find_words, grams, read_texts, slices
from tessera.session import bounded_broadcast

GRAM = 3


class Template(NamedTuple):
    """A licence notice. ``phrase`` notices must be found word for word, others in part."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
)

NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
                    "software and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
                    "permitted provided that the following conditions are met"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public "
                    "license as published by the free software foundation"),
    Template("cc-by-sa", "licensed under the creative commons attribution sharealike", True),
    Template("all-rights-reserved", "all rights reserved", True),
)

#: Share of a notice's three-word runs that must be found, and how far its hits may drift.
NEEDED_SHARE = 0.6
DRIFT = 3

#: Joins each text's one header row, which carries its word count, to the pseudo template -1.
HEADER = 0


def template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row for each three-word run of each template, and the header's pseudo template."""
    texts = read_texts(pa.array([t.text for t in templates]), lower=True)
    words = find_words(texts, ALPHANUMERIC)
    hashes, at = grams(words, GRAM)
    rows = words.row[at]
    size = np.bincount(rows, minlength=len(templates))
    return spark.createDataFrame(
        [(HEADER, -1, None, None, None, None)] + [
            (int(h), int(r), int(a - words.first[r]), int(size[r]), templates[r].label, templates[r].phrase)
            for h, r, a in zip(hashes.view(np.int64), rows, at)],
        "gram long, template int, place long, size long, label string, phrase boolean")


def text_grams(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row for each three-word run of every text, and one header row for each text."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_column].alias("id"),
                       docs[text_column].alias("text"))
    schema = f"row long, id {rows.schema['id'].dataType.simpleString()}, gram long, at long"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in slices(batch.column(2)):
                words = find_words(read_texts(part, lower=True), ALPHANUMERIC)
                hashes, at = grams(words, GRAM)
                n_words = np.diff(words.first)
                owner = pa.array(np.concatenate([np.arange(len(part)), words.row[at]]) + begin)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner),
                     pa.array(np.concatenate([np.full(len(part), HEADER), hashes.view(np.int64)])),
                     pa.array(np.concatenate([n_words, at - words.first[words.row[at]]]))],
                    ["row", "id", "gram", "at"])

    return rows.mapInArrow(split, schema)


def license_spans(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licence notices of every row: id, n_words and an array ``spans``.

    A span has the label, the place of its first word, the share of the template found and
    whether a phrase was asked for. Texts are lower-cased (A-Z) and split at ASCII characters
    other than letters and digits. A null or empty text has no words and no spans; repeated
    rows are scanned one by one; other columns are ignored.
    """
    hits = text_grams(docs, id_column, text_column).join(
        bounded_broadcast(template_grams(docs.sparkSession, templates)), "gram")
    diagonals = hits.groupBy("row", "template", (F.col("at") - F.coalesce("place", F.lit(0))).alias("start")).agg(
        F.first("id").alias("id"), F.first("label").alias("label"), F.first("phrase").alias("phrase"),
        F.first("size").alias("size"), F.collect_set("place").alias("places"))
    order = Window.partitionBy("row", "template").orderBy("start")
    apart = F.col("phrase") | (F.col("start") - F.lag("start").over(order) > DRIFT)
    spans = (diagonals
             .withColumn("hits", F.transform("places", lambda p: F.struct((F.col("start") + p).alias("at"), p.alias("place"))))
             .withColumn("span", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(order))
             .groupBy("row", "template", "span")
            .agg(F.first("id").alias("id"), F.first("label").alias("label"), F.first("phrase").alias("phrase"),
                 F.first("size").alias("size"), F.min("start").alias("start"),
                 F.flatten(F.collect_list("hits")).alias("hits")))
    header = F.col("template") == -1
    places = F.size(F.array_distinct(F.transform("hits", lambda h: h["place"])))
    enough = ~header & (places >= F.when(F.col("phrase"), 1.0).otherwise(NEEDED_SHARE) * F.col("size"))
    # A phrase's hits lie on one diagonal, so they are in order.
    whole = F.array(F.struct("start", F.col("size").alias("found")))
    copies = F.when(F.col("phrase"), whole).otherwise(
        _verified(F.when(enough & ~F.col("phrase"), F.array_sort("hits")), F.col("size")))
    spans = spans.withColumn("copies", F.when(enough, copies))
    return spans.groupBy("row").agg(
        F.first("id").alias(id_column),
        F.max(F.when(header, F.col("start"))).alias("n_words"),
        F.flatten(F.collect_list(F.transform("copies", lambda c: F.struct(
            F.col("label"), c["start"].alias("start"), (c["found"] / F.col("size")).alias("share"),
            F.col("phrase"))))).alias("spans"),
    ).drop("row")


def _verified(hits: Column, size: Column) -> Column:
    """The copies of a template among a span's hits: start and runs found. No hits, no copies."""

    def verify(hits: pa.Array, size: pa.Array) -> pa.Array:
        found = [None if h is None else [{"start": start, "found": n} for start, n in ordered_copies(
            [(hit["at"], hit["place"]) for hit in h], runs)] for h, runs in zip(hits.to_pylist(), size.to_pylist())]
        return pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("found", pa.int64())])))

    return F.arrow_udf(verify, "array<struct<start: long, found: long>>")(hits, size)


def ordered_copies(hits: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Where copies of a template of ``size`` runs begin, and how many runs each has in order.

    ``hits`` are places in the text and in the template, sorted. Each hit continues the longest
    chain of earlier ones that rise in both and lie no further back than the template is long;
    the longest chains that do not overlap are the copies.
    """
    length, first = [1] * len(hits), list(range(len(hits)))
    for i, (at, place) in enumerate(hits):
        for j in range(i - 1, -1, -1):
            if at - hits[j][0] > size + DRIFT:
                break
            if hits[j][0] < at and hits[j][1] < place and length[j] >= length[i]:
                length[i], first[i] = length[j] + 1, first[j]
    copies = []
    taken = np.zeros(len(hits), bool)
    for i in sorted(range(len(hits)), key=lambda i: -length[i]):
        if length[i] < NEEDED_SHARE * size:
            break
        if not taken[first[i]:i + 1].any():
            taken[first[i]:i + 1] = True
            at, place = hits[first[i]]
            copies.append((max(0, at - place), length[i]))
    return copies
