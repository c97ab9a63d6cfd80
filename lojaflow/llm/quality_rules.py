"""Quality rules: counts of repeated and odd text, and how much likelier a text's n-grams are in trusted text.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. One multinomial over the buckets comes
from trusted texts, another one from the whole corpus; a text is judged by the logarithm of their ratio for each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojaflow.llm.tokens import NOT_SPACE, Block, SpanHashes, Words, hash_words, mix, text_blocks

#: The buckets that n-grams are hashed into number 2 to this power.
BUCKET_BITS = 16
#: Words of a window that is looked for again in the same text.
WINDOW = 8
#: The trusted counts are joined by so many n-grams with the corpus's frequencies. Few trusted texts then say little of
#: rare n-grams, and all ratios are near 0.
CORPUS_GRAMS = 500_000

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Bytes that begin a character, and aren't white space.
_CHARACTERS = NOT_SPACE & ((np.arange(256) & 0xC0) != 0x80)


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket and the row of every word and of every pair of neighbouring words."""
    rows = words.rows()
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])
    within = rows[:-1] == rows[1:]
    hashes = np.concatenate([words.hashes, pairs[within]])
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([rows, rows[:-1][within]])


def _bucket_counts(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for block in text_blocks(texts):
        counts += np.bincount(_grams(hash_words(block, NOT_SPACE))[0], minlength=len(counts))
    return counts


def fit_ratios(docs: DataFrame, trusted: pa.Array) -> np.ndarray:
    """For each bucket, the log of its probability in trusted texts over that in all documents.

    All whole texts of the documents are counted, in their tasks first. ``trusted`` is a sample of bounded size. Without
    any trusted text all ratios are 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum((_bucket_counts(batch.column(0)) for batch in batches), np.zeros(1 << BUCKET_BITS, np.int64))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    corpus = np.ones(1 << BUCKET_BITS)
    corpus[found.column("bucket").to_numpy()] += found.column("n").to_numpy()
    corpus /= corpus.sum()
    target = _bucket_counts(trusted)
    return np.log((target / corpus + CORPUS_GRAMS) / (target.sum() + CORPUS_GRAMS)).astype(np.float32)


def _per_row(inside: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many places are marked between each border and the next."""
    return np.diff(np.append(0, np.cumsum(inside))[borders])


def _repeated_words(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Each row's words that lie in a window which the row has twice or more."""
    rows = words.rows()
    n = len(hashes) - WINDOW + 1
    if n < 1:
        return np.zeros(len(words.first) - 1, np.int64)
    windows = mix(rows[:n].astype(np.uint64))
    for j in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[j : n + j]
    places = np.flatnonzero(rows[:n] == rows[WINDOW - 1 :])
    order = np.argsort(windows[places])
    ordered = windows[places][order]
    same = ordered[1:] == ordered[:-1]
    again = places[order[np.append(same, False) | np.append(False, same)]] if len(places) else places
    covered = np.zeros(len(hashes) + 1, np.int64)
    covered[again] += 1
    covered[again + WINDOW] -= 1
    return _per_row(np.cumsum(covered[:-1]) > 0, words.first)


def _repeated_lines(block: Block, spans: SpanHashes, words: Words) -> np.ndarray:
    """Each row's lines with a word that equal an earlier line of the row."""
    rows = words.rows()
    breaks = np.flatnonzero(block.data == 10)
    line = np.searchsorted(breaks, words.starts)
    new = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (rows[1:] != rows[:-1]))) if len(rows) else rows
    row, line = rows[new], line[new]
    starts = np.maximum(block.offsets[row], np.append(-1, breaks)[line] + 1)
    ends = np.minimum(block.offsets[row + 1], np.append(breaks, len(block.data))[line])
    first = np.unique(mix(spans.of(starts, ends) + mix(row.astype(np.uint64))), return_index=True)[1]
    size = len(words.first) - 1
    return np.bincount(row, minlength=size) - np.bincount(row[first], minlength=size)


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge(docs: DataFrame, ratios: np.ndarray, least: float = -0.1) -> DataFrame:
    """The documents with a column rules: what the rules found in the whole text, and the verdict.

    Words stand between ASCII white space. rules has n_words; word_chars, the characters in words; n_symbols, those of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier one; n_repeat_words, words in windows of eight that
    the text has twice or more; ratio, the mean of ``ratios`` over its n-grams; base_failed, true below 20 words or if over
    30 % of them are repeated; and kept, true unless that failed or ratio is below ``least``.

    A null or empty text has no words and fails. Repeated rows are judged alike. A column named rules is replaced.
    """

    @F.arrow_udf(f"struct<{','.join(f'{name}:bigint' for name in _COUNTS)},ratio:double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [np.zeros((len(_COUNTS), 0), np.int64)]
            means = [np.zeros(0)]
            for block in text_blocks(texts):
                words = hash_words(block, NOT_SPACE)
                spans = SpanHashes(block.data)
                size = len(words.first) - 1
                repeated = _repeated_words(spans.of(words.starts, words.ends), words)
                chars, symbols = (_per_row(kind[block.data], block.offsets) for kind in (_CHARACTERS, _SYMBOLS))
                found.append(np.stack([np.diff(words.first), chars, symbols, _repeated_lines(block, spans, words), repeated]))
                buckets, rows = _grams(words)
                means.append(np.bincount(rows, ratios[buckets], size) / np.maximum(np.bincount(rows, minlength=size), 1))
            yield pa.StructArray.from_arrays([*(pa.array(x) for x in np.concatenate(found, axis=1)), pa.array(np.concatenate(means))], [*_COUNTS, "ratio"])

    measured = docs.withColumn("rules", measure("text"))
    n_words, repeated = F.col("rules.n_words"), F.col("rules.n_repeat_words")
    failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    kept = ~failed & (F.col("rules.ratio") >= least)
    return measured.withColumn("rules", F.col("rules").withField("base_failed", failed).withField("kept", kept))
