"""Document quality from a small byte-level convolutional network, written in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojaflow.llm.tokens import Block, text_blocks

#: Bytes that a filter sees at once, positions in a chunk, and the step from a chunk to the next, which overlaps it.
WIDTH, CHUNK, STEP = 5, 512, 448
#: A small sample is passed over until it has given so many steps.
LEAST_STEPS = 300


@dataclass
class ByteNetwork:
    """taps[j, b]: what byte b at place j of the window adds to each filter; the rest combines the pooled filters."""

    taps: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.taps, self.bias, self.weights, self.intercept]


def _chunks(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all chunks of a block, zeros behind a text's end, and each text's first chunk.

    Every position of every text is in a chunk, and every text, also an empty one, has a chunk.
    """
    lengths = np.diff(block.offsets)
    counts = np.maximum(1, -(-(lengths - (CHUNK - STEP)) // STEP))
    first = np.concatenate([[0], np.cumsum(counts)])
    rows = np.repeat(np.arange(len(lengths)), counts)
    starts = block.offsets[rows] + (np.arange(first[-1]) - first[rows]) * STEP
    at = starts[:, None] + np.arange(CHUNK + WIDTH - 1)
    inside = at < block.offsets[rows + 1][:, None]
    data = np.append(block.data, np.uint8(0))
    return np.where(inside, data[np.minimum(at, len(block.data))], 0), first


def _filters(chunks: np.ndarray, taps: np.ndarray) -> np.ndarray:
    """What each filter gives at each position of each chunk."""
    total = taps[0].take(chunks[:, :CHUNK], axis=0)
    for j in range(1, WIDTH):
        total += taps[j].take(chunks[:, j : j + CHUNK], axis=0)
    return total


def _probability(pooled: np.ndarray, first: np.ndarray, net: ByteNetwork) -> tuple[np.ndarray, np.ndarray]:
    """Each text's activations, averaged over its chunks, and the probability from them."""
    active = np.maximum(pooled + net.bias, 0)
    mean = np.add.reduceat(active, first[:-1], axis=0) / np.diff(first)[:, None]
    return mean, 1 / (1 + np.exp(-np.clip(mean @ net.weights + net.intercept, -30, 30)))


def fit_quality(sample: pa.Table, filters: int = 12, passes: int = 8, rate: float = 0.01) -> ByteNetwork:
    """Fit the network with Adam on a bounded sample with columns text and label, a few whole texts at a time.

    An empty sample gives an untrained network, whose scores say nothing.
    """
    random = np.random.default_rng(3)
    net = ByteNetwork(
        random.normal(0, 0.3, (WIDTH, 256, filters)).astype(np.float32),
        np.zeros(filters, np.float32),
        random.normal(0, 0.3, filters).astype(np.float32),
        np.zeros(1, np.float32),
    )
    blocks = list(text_blocks(sample.column("text"), 40_000))
    labels = sample.column("label").to_numpy()
    first_moments = [np.zeros_like(p) for p in net.parameters()]
    second_moments = [np.zeros_like(p) for p in net.parameters()]
    step = 0
    for _ in range(max(passes, LEAST_STEPS // max(1, len(blocks)))):
        for i in random.permutation(len(blocks)):
            chunks, first = _chunks(blocks[i])
            truth = labels[blocks[i].start : blocks[i].start + len(first) - 1]
            found = _filters(chunks, net.taps)
            best = found.argmax(axis=1)
            pooled = np.take_along_axis(found, best[:, None], axis=1)[:, 0]
            mean, probability = _probability(pooled, first, net)
            error = ((probability - truth) / len(truth)).astype(np.float32)
            counts = np.diff(first)
            back = np.repeat(error / counts, counts)[:, None] * net.weights * (pooled + net.bias > 0)
            taps = np.zeros_like(net.taps)
            for j in range(WIDTH):
                seen = chunks[np.arange(len(chunks))[:, None], best + j]
                np.add.at(taps[j], (seen, np.arange(filters)), back)
            step += 1
            gradients = [taps, back.sum(0), mean.T @ error, error.sum(keepdims=True)]
            for p, g, m, v in zip(net.parameters(), gradients, first_moments, second_moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def quality_score(text, net: ByteNetwork):
    """A column with the probability that a whole text is of good quality.

    All of its bytes are read, in overlapping chunks. A null or empty text is scored as one chunk of zeros.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [np.zeros(0)]
            for block in text_blocks(texts, 100_000):
                chunks, first = _chunks(block)
                pooled = np.concatenate([_filters(chunks[i : i + 64], net.taps).max(axis=1) for i in range(0, len(chunks), 64)])
                scores.append(_probability(pooled, first, net)[1].astype(float))
            yield pa.array(np.concatenate(scores))

    return score(text)


def score_quality(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """The documents with a column score, their quality from 0 to 1; a column of that name is replaced."""
    return docs.withColumn("score", quality_score(F.col("text"), net))
