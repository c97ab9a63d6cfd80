"""Toxicity scores from a sparse logistic regression over hashed word n-grams, fitted by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojaflow.llm.tokens import Block, hash_words, mix, text_blocks

#: Numbers of the hashed features: 2**BITS weights.
BITS = 20
#: Bytes of a word's start that stand for the word whatever its ending.
STEMS = (5,)


@dataclass
class SparseWeights:
    """The weights of a fitted model that are not zero, by feature in ascending order, and the intercept."""

    features: np.ndarray
    values: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.features] = self.values
        return table


def _features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, feature) arrays of a block: its words, their stems, word pairs, and pairs around one skipped word."""
    words = hash_words(block)
    rows, shift = words.rows(), np.uint64(64 - BITS)
    yield rows, (words.hashes >> shift).astype(np.int64)
    for stem in STEMS:
        yield rows, (mix(hash_words(block, stem=stem).hashes + np.uint64(stem)) >> shift).astype(np.int64)
    for gap in (1, 2):
        same = rows[gap:] == rows[:-gap]
        pairs = mix(words.hashes[:-gap] * np.uint64(2 * gap + 1) + words.hashes[gap:])
        yield rows[gap:][same], (pairs[same] >> shift).astype(np.int64)


def fit_toxicity(
    sample: pa.Table, passes: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0, l2: float = 0.1
) -> SparseWeights:
    """Fit the weights on a bounded sample with columns text and label.

    Each coordinate has its own learning rate, alpha / (beta + the root of its summed squared gradients), and stays
    exactly zero until its summed gradient exceeds l1. An empty sample gives a model that scores every text 0.5.
    """
    documents = []
    for block in text_blocks(sample.column("text")):
        rows, features = (np.concatenate(x) for x in zip(*_features(block)))
        keys = np.unique(rows * (1 << BITS) + features)
        bounds = np.searchsorted(keys >> BITS, np.arange(len(block.offsets)))
        documents += [keys[a:b] & ((1 << BITS) - 1) for a, b in zip(bounds[:-1], bounds[1:])]
    labels = sample.column("label").to_numpy()
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        rate = (beta + np.sqrt(n[at])) / alpha + l2
        free = np.where(at == 1 << BITS, 0, l1)  # the intercept, last, is not held at zero
        return np.where(np.abs(z[at]) > free, (np.sign(z[at]) * free - z[at]) / rate, 0)

    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(documents)):
            at = np.append(documents[i], 1 << BITS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    w = weights(np.arange((1 << BITS) + 1))
    kept = np.flatnonzero(w[:-1])
    return SparseWeights(kept, w[kept].astype(np.float32), float(w[-1]))


def toxicity_score(text, model: SparseWeights):
    """A column with the probability that a whole text is toxic.

    A feature counts once however often it occurs. A null or empty text has the model's intercept alone.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = model.dense()
        for texts in batches:
            sums = [np.zeros(0)]
            for block in text_blocks(texts):
                keys = []
                for rows, features in _features(block):
                    kept = table[features] != 0
                    keys.append(rows[kept] * (1 << BITS) + features[kept])
                keys = np.unique(np.concatenate(keys))
                sums.append(np.bincount(keys >> BITS, table[keys & ((1 << BITS) - 1)], len(block.offsets) - 1))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + model.intercept, -30, 30))))

    return score(text)


def score_toxicity(docs: DataFrame, model: SparseWeights) -> DataFrame:
    """The documents with a column score, their toxicity from 0 to 1; a column of that name is replaced."""
    return docs.withColumn("score", toxicity_score(F.col("text"), model))
