"""What the text classifiers share: bounded training samples and an optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000
#: Characters of a text that a training sample takes at most, so that a sample has a bounded size.
MOST_CHARACTERS = 20_000


def training_sample(
    df: DataFrame, id_column: str, text_column: str, label_column: str, most: int, balanced: bool
) -> list[dict]:
    """About ``most`` rows with a label, chosen by a hash of their ids, in the order of those ids.

    ``balanced`` takes the same number of rows for each label, or all where there are fewer;
    otherwise labels keep their shares. Of a text over ``MOST_CHARACTERS`` long, one stretch of
    that length is taken, from a place that depends on its id. The same table always gives the
    same rows.
    """
    labelled = df.where(F.col(label_column).isNotNull())
    counts = {row[0]: row[1] for row in labelled.groupBy(label_column).count().collect()}
    if not counts:
        return []
    share = {k: most / len(counts) / n if balanced else most / sum(counts.values()) for k, n in counts.items()}
    place = F.pmod(F.xxhash64(id_column), F.lit(_STEPS))
    chosen = F.lit(False)
    for label, part in share.items():
        chosen = chosen | ((F.col(label_column) == label) & (place < int(part * _STEPS) + 1))
    text = F.col(text_column)
    spare = F.greatest(F.length(text) - MOST_CHARACTERS, F.lit(0))
    start = F.pmod(F.xxhash64(id_column), spare + 1).cast("int") + 1
    stretch = F.substr(text, start, F.lit(MOST_CHARACTERS)).alias(text_column)
    rows = labelled.where(chosen).select(id_column, stretch, label_column)
    return sorted(rows.toArrow().to_pylist(), key=lambda row: row[id_column])


class Adam:
    """Adaptive gradient steps on a list of arrays, in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for p, g, m, v in zip(self.parameters, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.999**self.steps)) + 1e-8)
