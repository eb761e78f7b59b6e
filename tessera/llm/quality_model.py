"""A text quality classifier that learns without hand-made labels.

Simple labellers vote on every document: good, bad or no opinion. Expectation maximisation
over the counts of all vote patterns estimates how far each labeller can be trusted, and so
how likely each pattern belongs to a good text. Those likelihoods train a linear model over
hashed text features, which also judges texts on which the labellers disagree or are silent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.quality_rules import repeated_words, repeats
from tessera.llm.words import NOT_NEWLINE, NOT_SPACE, Texts, find_words, mix, read_texts, slices

#: Hashed features of a text: pairs of neighbouring bytes, and the level of each measure.
FEATURES = 1024

#: The linear model is trained on about so many documents, picked by hash.
SAMPLE = 8000

#: Bytes of texts handled at once; their features take many times that.
SLICE = 1 << 19

BAD, SILENT, GOOD = -1, 0, 1


class Labeller(NamedTuple):
    """Votes good up to one value of a measure and bad from another on."""

    measure: str
    good: float
    bad: float


LABELLERS = (
    Labeller("symbols", 0.05, 0.2),  # of #*$%&|<>, for each word
    Labeller("repeated", 0.1, 0.4),  # share of words in five-word runs seen before
    Labeller("capitals", 0.12, 0.35),  # share of ASCII characters
    Labeller("marks", 0.08, 0.15),  # share of ASCII punctuation
    Labeller("same_lines", 0.05, 0.4),  # share of lines that repeat an earlier one
    Labeller("same_words", -1.0, 0.8),  # share of words that repeat an earlier one, in short texts
    Labeller("word_length", 9.0, 14.0),  # characters for each word
)


class Model(NamedTuple):
    """Weights of the hashed features, and the constant term."""

    weights: np.ndarray
    constant: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.constant, -30, 30)))


def measures(texts: Texts) -> np.ndarray:
    """One column for each labeller's measure."""
    data = texts.data[:-8]
    words, lines = find_words(texts, NOT_SPACE), find_words(texts, NOT_NEWLINE)
    n_words, n_lines = np.diff(words.first), np.diff(lines.first)
    size = np.maximum(np.diff(texts.offsets), 1)
    kinds = np.zeros((3, 256), bool)
    kinds[0, list(b"#*$%&|<>")] = True
    kinds[1, 0x41:0x5B] = True
    kinds[2, [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
    symbols, capitals, marks = (texts.sums(kind[data]) for kind in kinds)
    ascii_size = np.maximum(texts.sums(data < 0x80), 1)
    same_words = repeats(words.row, words.hash, len(n_words)) / np.maximum(n_words, 1)
    return np.stack([
        symbols / np.maximum(n_words, 1), repeated_words(words) / np.maximum(n_words, 1), capitals / ascii_size,
        marks / ascii_size, repeats(lines.row, lines.hash, len(n_lines)) / np.maximum(n_lines, 1),
        np.where(n_words < 400, same_words, 0.5), size / np.maximum(n_words, 1)], axis=1)


def votes(values: np.ndarray) -> np.ndarray:
    """Each labeller's vote on each text."""
    good, bad = (np.array([getattr(x, side) for x in LABELLERS]) for side in ("good", "bad"))
    return np.where(values >= bad, BAD, np.where(values <= good, GOOD, SILENT)).astype(np.int8)


def features(texts: Texts, values: np.ndarray) -> np.ndarray:
    """The hashed features of each text, scaled to length 1."""
    data = texts.data[:-8].astype(np.int64)
    rows = np.repeat(np.arange(len(values)), np.diff(texts.offsets))
    pair = np.arange(1 << 16, dtype=np.uint64)
    bucket = (mix(pair + np.uint64(1)) % np.uint64(FEATURES)).astype(np.int64)
    same = rows[1:] == rows[:-1]
    at = (rows[1:] * FEATURES + bucket[data[1:] * 256 + data[:-1]])[same]
    out = np.sqrt(np.bincount(at, minlength=len(values) * FEATURES).reshape(len(values), FEATURES))
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)
    good, bad = (np.array([getattr(x, side) for x in LABELLERS]) for side in ("good", "bad"))
    level = np.clip(np.floor(4 * (values - good) / (bad - good)), -1, 4).astype(np.int64) + 2
    hashed = mix((np.arange(len(LABELLERS)) * 16 + level + (1 << 20)).astype(np.uint64)) % np.uint64(FEATURES)
    np.add.at(out, (np.arange(len(values))[:, None], hashed.astype(np.int64)), 0.5)
    return out.astype(np.float32)


def pattern_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely a text with each vote pattern is good, by expectation maximisation.

    A labeller is described by how often it votes each way on good and on bad texts. It starts
    from the majority of votes, and labellers are taken to err independently of each other.
    """
    good = np.clip(0.5 + 0.4 * np.sign(patterns.sum(axis=1)) - 0.4 * (patterns == BAD).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.log((good @ counts + 1) / ((1 - good) @ counts + 1))
        for vote in (BAD, SILENT, GOOD):
            cast = patterns == vote
            of_good, of_bad = ((w * counts) @ cast + 1 for w in (good, 1 - good))
            ratio = np.log(of_good / ((good * counts).sum() + 3)) - np.log(of_bad / (((1 - good) * counts).sum() + 3))
            log_odds = log_odds + cast @ ratio
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def fit_linear(inputs: np.ndarray, likely: np.ndarray, rounds: int = 300) -> Model:
    """Logistic regression towards the likelihoods, both classes weighing the same."""
    weights, constant = np.zeros(inputs.shape[1]), 0.0
    balance = np.where(likely > 0.5, 0.5 / max((likely > 0.5).mean(), 1e-9), 0.5 / max((likely <= 0.5).mean(), 1e-9))
    squares = np.full(len(weights) + 1, 1e-8)
    for _ in range(rounds):
        error = balance * (Model(weights, constant).scores(inputs) - likely) / len(likely)
        gradient = np.append(inputs.T @ error + 1e-5 * weights, error.sum())
        squares += gradient ** 2
        step = 0.5 * gradient / np.sqrt(squares)
        weights, constant = weights - step[:-1], constant - step[-1]
    return Model(weights, constant)


def sample_limit(documents: int, sample: int) -> int:
    """Texts whose hash, from 0 to 2**62, is below this limit are about ``sample`` of the documents."""
    return (1 << 62) * min(sample, documents) // max(documents, 1)


def train(docs: DataFrame, text_column: str = "text", sample: int = SAMPLE) -> Model:
    """Fit the classifier on a corpus.

    The votes of all documents are counted; only the linear model's features come from about
    ``sample`` documents. Without any rows the model takes everything for good.
    """
    rows = docs.select(docs[text_column].alias("text"))
    limit = sample_limit(rows.count(), sample)
    rows = rows.select("text", (F.pmod(F.xxhash64("text"), F.lit(1 << 62)) < limit).alias("sampled"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with its count for each pattern, and one with features for each sampled text."""
        for batch in batches:
            for begin, part in slices(batch.column(0), SLICE):
                texts = read_texts(part)
                values = measures(texts)
                pattern, place, count = np.unique(votes(values), axis=0, return_inverse=True, return_counts=True)
                chosen = np.flatnonzero(batch.column(1).slice(begin, len(part)).to_numpy(zero_copy_only=False))
                found = features(texts, values)[chosen] if len(chosen) else np.zeros((0, FEATURES), np.float32)
                own = pattern[place.ravel()[chosen]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p.tobytes() for p in np.concatenate([pattern, own])], pa.binary()),
                     pa.array(np.concatenate([count, np.zeros(len(chosen), np.int64)])),
                     pa.array([None] * len(count) + [f.tobytes() for f in found], pa.binary())],
                    ["votes", "documents", "features"])

    found = rows.mapInArrow(vote, "votes binary, documents long, features binary")
    counted = found.groupBy("votes", "features").agg(F.sum("documents").alias("documents")).toPandas()
    if counted.empty:
        return Model(np.zeros(FEATURES), 1.0)
    totals = counted[counted["documents"] > 0]
    patterns = np.array([np.frombuffer(v, np.int8) for v in totals["votes"]])
    good = dict(zip(map(bytes, totals["votes"]), pattern_posteriors(patterns, totals["documents"].to_numpy(float))))
    chosen = counted[counted["features"].notna()].sort_values("features")
    if chosen.empty:
        raise RuntimeError("none of the texts was sampled; use a larger sample")
    return fit_linear(np.array([np.frombuffer(f, np.float32) for f in chosen["features"]]),
                      np.array([good[bytes(v)] for v in chosen["votes"]]))


def _scores(column: pa.Array, model: Model) -> np.ndarray:
    """Each text's score; 0 for texts without words."""
    out = [np.zeros(0)]
    for _, part in slices(column, SLICE):
        texts = read_texts(part)
        out.append(model.scores(features(texts, measures(texts))) * (texts.sums(NOT_SPACE[texts.data[:-8]]) > 0))
    return np.concatenate(out)


def score_texts(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, ``score`` (how likely the text is good) and ``kept`` (score of at least 0.5).

    Null and blank texts score 0; repeated rows score alike; other columns are ignored.
    """
    rows = docs.select(docs[id_column].alias(id_column), docs[text_column].alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _scores(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array(found >= 0.5)],
                                             [id_column, "score", "kept"])

    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(score, f"`{id_column}` {kind}, score double, kept boolean")


def keep_good(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The rows whose text scores at least 0.5, with all their columns."""
    return docs.where(F.arrow_udf(lambda texts: pa.array(_scores(texts, model) >= 0.5), "boolean")(docs[text_column]))
