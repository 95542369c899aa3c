"""Language identification with a small convolutional network over bytes.

Filters of two, three and four bytes run over windows of fixed length; each filter keeps
its highest response, and a softmax layer turns these into language probabilities. A text
gets the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.llm.training import Adam, training_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled texts that the network is trained on, spread evenly over the languages.
TRAINING_TEXTS = 4_000
WINDOWS_PER_TEXT = 3
EPOCHS = 8
UNKNOWN = "und"

_BATCH = 64


def text_windows(text: str) -> np.ndarray:
    """The text's lower-cased bytes as rows of WINDOW bytes, the last one filled up with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    windows = np.zeros((-(-len(data) // WINDOW), WINDOW), np.uint8)
    windows.ravel()[: len(data)] = data
    return windows


class ByteNetwork:
    """``filters`` holds, for each width, a response for every offset and byte value."""

    def __init__(self, languages: Sequence[str], seed: int = 1):
        random = np.random.default_rng(seed)
        self.languages = list(languages)
        self.filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        out = []
        for table in self.filters:
            count = WINDOW - len(table) + 1
            out.append(sum(table[k][windows[:, k : k + count]] for k in range(len(table))))
        return out

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.bias
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        optimiser = Adam([*self.filters, self.dense, self.bias], 0.01)
        for _ in range(EPOCHS):
            order = random.permutation(len(windows))
            for at in range(0, len(order), _BATCH):
                self._train_batch(windows[order[at : at + _BATCH]], labels[order[at : at + _BATCH]], optimiser)

    def _train_batch(self, windows: np.ndarray, labels: np.ndarray, optimiser: Adam) -> None:
        responses = self._responses(windows)
        peaks = [r.argmax(axis=1) for r in responses]
        pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = np.split(error @ self.dense.T, len(WIDTHS), axis=1)
        gradients = []
        for table, peak, share in zip(self.filters, peaks, back, strict=True):
            gradient = np.zeros_like(table)
            for k in range(len(table)):
                seen = np.take_along_axis(windows, peak + k, axis=1).astype(np.int64)
                cells = (seen * FILTERS + np.arange(FILTERS)).ravel()
                gradient[k] = np.bincount(cells, share.ravel(), 256 * FILTERS).reshape(256, FILTERS)
            gradients.append(gradient)
        optimiser.step([*gradients, pooled.T @ error, error.sum(axis=0)])

    def pair_tables(self) -> list[list[np.ndarray]]:
        """The filters with each two neighbouring offsets joined into one table over byte pairs."""
        return [
            [
                (table[k][:, None] + table[k + 1]).reshape(-1, FILTERS) if k + 1 < len(table) else table[k]
                for k in range(0, len(table), 2)
            ]
            for table in self.filters
        ]

    def predict(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Language probabilities of each window."""
        chances = np.empty((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), _BATCH):
            part = windows[at : at + _BATCH]
            pairs = part[:, :-1].astype(np.int32) * 256 + part[:, 1:]
            pooled = []
            for width, joined in zip(WIDTHS, tables, strict=True):
                count = WINDOW - width + 1
                response = np.take(joined[0], pairs[:, :count], axis=0)
                for k, table in enumerate(joined[1:], 1):
                    codes = pairs if len(table) > 256 else part
                    response += np.take(table, codes[:, 2 * k : 2 * k + count], axis=0)
                pooled.append(response.max(axis=1))
            chances[at : at + _BATCH] = self._softmax(np.concatenate(pooled, axis=1))
        return chances


def train_network(rows: list[dict], text_column: str, label_column: str) -> ByteNetwork | None:
    """Fit a network to labelled texts; None without any text that has words."""
    random = np.random.default_rng(1)
    languages = sorted({row[label_column] for row in rows if row[text_column]})
    windows, labels = [], []
    for row in rows:
        own = text_windows(row[text_column] or "")
        own = own[random.permutation(len(own))[:WINDOWS_PER_TEXT]]
        windows.append(own)
        labels += [languages.index(row[label_column])] * len(own) if len(own) else []
    if not labels:
        return None
    network = ByteNetwork(languages)
    network.train(np.concatenate(windows), np.array(labels))
    return network


def identify_languages(df: DataFrame, id_column: str, text_column: str, network: ByteNetwork | None) -> DataFrame:
    """(id, lang_pred, score) of every text; ``und`` and 0 for NULL and texts without a letter."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.pair_tables() if network else []
        for batch in batches:
            found, scores = [], []
            for text in batch.column(1):
                text = text.as_py()
                if network is None or not text or not any(map(str.isalpha, text)):
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                chances = network.predict(text_windows(text), tables).mean(axis=0)
                found.append(network.languages[int(chances.argmax())])
                scores.append(min(1.0, float(chances.max())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                [id_column, "lang_pred", "score"],
            )

    kind = dict(df.dtypes)[id_column]
    return df.select(id_column, text_column).mapInArrow(
        identify, f"`{id_column}` {kind}, lang_pred string, score double"
    )


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out quarter."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rows = training_sample(
        documents.where(~held_out), "doc_id", "text", "lang", TRAINING_TEXTS, balanced=True
    )
    found = identify_languages(documents, "doc_id", "text", train_network(rows, "text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
