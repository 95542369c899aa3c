"""A quality score for texts from pooled word vectors and a small network.

Word vectors come from random indexing: every word has a fixed random vector, and its
meaning vector is the sum of its neighbours' random vectors over the training texts. Rare
words share one vector for each kind of spelling (cases, digits, symbols), and a word that
was just used counts as a repetition too. A text is the mean of its vectors; a two-layer
network scores it, and a temperature fitted on texts set aside makes the score a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.llm.training import Adam, training_sample
from funnelforge.llm.word_hashes import hash_words, split_words

#: Labelled texts that vectors and network are trained on.
TRAINING_TEXTS = 6_000
VOCABULARY = 8_000
DIMENSIONS = 64
NEIGHBOURS = (1, 2)
HIDDEN = 32
STEPS = 400
#: Texts with a lower score are rejected.
LEAST_SCORE = 0.3

_SPELLING = np.full(256, 32, np.uint8)
_SPELLING[ord("a") : ord("z") + 1] = 1
_SPELLING[ord("A") : ord("Z") + 1] = 2
_SPELLING[ord("0") : ord("9") + 1] = 4
_SPELLING[128:] = 8
_SPELLING[[ord(c) for c in ".,;:?'\"()-"]] = 16
_KINDS = 64
_REPEATED_WITHIN = 8


class QualityModel:
    def __init__(self, texts: list[str | None], labels: np.ndarray, seed: int = 1):
        random = np.random.default_rng(seed)
        hashed = [self._hash(text) for text in texts]
        words, counts = np.unique(np.concatenate([h for h, _ in hashed]), return_counts=True)
        self.words = np.sort(words[np.argsort(-counts, kind="stable")[:VOCABULARY]])
        self.vectors = self._index_words([self._codes(*h) for h in hashed], random)
        inputs = np.stack([self._pool(*h) for h in hashed])
        self.centre, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        self.layers = [
            random.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
            random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
        ]
        self.temperature = 1.0
        aside = np.arange(len(texts)) % 5 == 0
        self._train(inputs[~aside], labels[~aside])
        logits = self._logits(inputs[aside])
        losses = {
            t: np.logaddexp(0, np.where(labels[aside] == 1, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 41)
        }
        self.temperature = min(losses, key=losses.get)

    @staticmethod
    def _hash(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Hash and kind of spelling of every word."""
        letters, starts, lengths = split_words((text or "").encode("utf-8", "replace"))
        kinds = np.bitwise_or.reduceat(_SPELLING[letters], starts) if len(starts) else np.zeros(0, np.uint8)
        return hash_words(letters, starts, lengths), kinds

    def _codes(self, hashes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """The number of each word's vector: frequent words first, then kinds of spelling."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words) + kinds.astype(np.int64))

    def _index_words(self, texts: list[np.ndarray], random: np.random.Generator) -> np.ndarray:
        size = len(self.words) + _KINDS + 1
        marks = random.choice([-1.0, 0.0, 1.0], p=[0.1, 0.8, 0.1], size=(size, DIMENSIONS))
        gap = np.full(max(NEIGHBOURS), size - 1)
        codes = np.concatenate([part for text in texts for part in (text, gap)])
        marks[size - 1] = 0
        vectors = np.zeros((size, DIMENSIONS))
        for d in range(DIMENSIONS):
            mark = marks[:, d][codes]
            around = sum(np.roll(mark, k) + np.roll(mark, -k) for k in NEIGHBOURS)
            vectors[:, d] = np.bincount(codes, around, size)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
        vectors[size - 1] = random.choice([-1.0, 1.0], size=DIMENSIONS) / DIMENSIONS**0.5
        return vectors.astype(np.float32)

    def _pool(self, hashes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        if not len(hashes):
            return np.zeros(DIMENSIONS, np.float32)
        repeated = np.zeros(len(hashes), bool)
        for k in range(1, _REPEATED_WITHIN + 1):
            repeated[k:] |= hashes[k:] == hashes[:-k]
        return self.vectors[self._codes(hashes, kinds)].mean(axis=0) + repeated.mean() * self.vectors[-1]

    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.tanh((inputs - self.centre) / self.scale @ first + first_bias) @ second + second_bias[0]

    def _train(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        inputs = (inputs - self.centre) / self.scale
        optimiser = Adam(self.layers, 0.01)
        for _ in range(STEPS):
            first, first_bias, second, second_bias = self.layers
            hidden = np.tanh(inputs @ first + first_bias)
            error = (1 / (1 + np.exp(-(hidden @ second + second_bias[0]))) - labels) / len(labels)
            back = np.outer(error, second) * (1 - hidden**2)
            optimiser.step([
                inputs.T @ back + 1e-4 * first, back.sum(axis=0), hidden.T @ error + 1e-4 * second, error.sum(keepdims=True)
            ])

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is of good quality."""
        inputs = np.stack([self._pool(*self._hash(text)) for text in texts])
        return 1 / (1 + np.exp(-np.clip(self._logits(inputs) / self.temperature, -50, 50)))


def train_quality_model(documents: DataFrame, labels: DataFrame, usable: Column) -> QualityModel | None:
    """Fit a model to a bounded sample of labelled documents; None unless both labels occur in it.

    ``usable`` is a condition on ``doc_id`` for rows that may be learnt from.
    """
    known = labels.where(usable).select("doc_id", "quality")
    rows = training_sample(
        documents.select("doc_id", "text").join(known, "doc_id"), "doc_id", "text", "quality", TRAINING_TEXTS, balanced=False
    )
    marks = np.array([row["quality"] for row in rows], float)
    return QualityModel([row["text"] for row in rows], marks) if len(set(marks)) == 2 else None


def score_quality(df: DataFrame, id_column: str, text_column: str, model: QualityModel | None) -> DataFrame:
    """(id, score) of every text, NULL and empty ones included; 0.5 without a model."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            scores = model.score(texts) if model and texts else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_column, "score"])

    kind = dict(df.dtypes)[id_column]
    return df.select(id_column, text_column).mapInArrow(score, f"`{id_column}` {kind}, score double")


def keep_good_texts(df: DataFrame, text_column: str, model: QualityModel | None, least: float) -> DataFrame:
    """The rows whose text scores at least ``least``, with all their columns; all rows without a model."""
    place = df.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            yield batch.filter(pa.array(model.score(texts) >= least)) if texts else batch

    return df.mapInArrow(keep, df.schema) if model else df


def held_out() -> Column:
    """Whether a document belongs to the fifth that is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = train_quality_model(documents, spark.read.parquet(f"{root}/labels.parquet"), ~held_out())
    return score_quality(documents, "doc_id", "text", model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    )
