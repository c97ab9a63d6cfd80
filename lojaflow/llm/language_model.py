"""A bigram language model with interpolated modified Kneser-Ney smoothing, learned and applied by Spark.

The counts are stored as sorted arrays of hashes in the shared folder of the session. Workers map these files into memory,
so a model may be larger than the memory of any of them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojaflow.llm.tokens import NOT_SPACE, hash_words, mix, text_blocks
from lojaflow.sources.store import checkpoint_root

#: Words are told apart by 48 bits of their hash. START stands before a text's first word, END is its last token.
START, END = np.uint64(1), np.uint64(2)
#: Different pairs that a task gathers before it passes them on.
GATHERED = 4_000_000
#: What is kept of each word: how often it occurs and after how many words; how often any word follows it, and how many
#: words follow it in all, once, twice, three and four times.
WORD_COLUMNS = ["count", "befores", "follows", "afters", "once", "twice", "thrice", "fourfold"]


def _tokens(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's tokens with the word before each one, and the first token of each row."""
    words = hash_words(block, NOT_SPACE)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END, np.uint64)
    tokens[np.arange(len(words.hashes)) + words.rows()] = words.hashes >> np.uint64(16)
    before = np.append(START, tokens[:-1])
    before[first[:-1]] = START
    return before, tokens, first


def _pair(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _part(hashes: np.ndarray, parts: int, bits: int = 64) -> np.ndarray:
    """Which of so many equal ranges of hashes each one is in."""
    return ((hashes >> np.uint64(bits - 32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, the place of one row of each, and the sums of the rows' values."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) > 0)) if len(keys) else np.zeros(0, int)
    sums = np.add.reduceat(values[order], starts, axis=0) if len(keys) else values
    return keys[order[starts]], order[starts], sums


def _pack(words: np.ndarray) -> bytes:
    """48-bit values byte by byte, which compresses where they are in order."""
    return words.view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    words = np.zeros((len(data) // 6, 8), np.uint8)
    words[:, :6] = np.frombuffer(data, np.uint8).reshape(6, -1).T
    return words.view(np.uint64).ravel()


def _counted(parts: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs of neighbouring tokens with their counts, packed for each part."""

        def gathered() -> pa.RecordBatch:
            before, tokens, counts = (np.concatenate(x) for x in zip(*held))
            held.clear()
            keys, row, counts = _sums(_pair(before, tokens), counts)
            part = _part(keys, parts)
            order = np.lexsort((before[row], part))
            before, tokens, counts, bounds = before[row][order], tokens[row][order], counts[order], np.searchsorted(part, np.arange(parts + 1))
            spans = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])]
            columns = [[_pack(before[s]) for s in spans], [_pack(tokens[s]) for s in spans], [counts[s].astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes() for s in spans]]
            return pa.RecordBatch.from_arrays([pa.array(range(parts)), *(pa.array(c, pa.binary()) for c in columns)], ["part", "befores", "tokens", "counts"])

        held = []
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                before, tokens, _ = _tokens(block)
                _, row, counts = _sums(_pair(before, tokens), np.ones(len(tokens), np.int64))
                held.append((before[row], tokens[row], counts))
                if sum(len(x[0]) for x in held) > GATHERED:
                    yield gathered()
        if held:
            yield gathered()

    return count


def _store(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write arrays as files of the shared folder. A task that runs again replaces them by equal ones."""
    for kind, values in arrays.items():
        path = f"{folder}/{name}-{kind}.npy"
        if folder.startswith("/"):
            os.makedirs(folder, exist_ok=True)
            own = f"{path}.{uuid.uuid4().hex}"
            with open(own, "wb") as file:
                np.save(file, values)
            os.replace(own, path)
        else:
            from pyarrow.fs import FileSystem

            system, inner = FileSystem.from_uri(path)
            with system.open_output_stream(inner) as file:
                np.save(file, values)


def _mapped(folder: str, name: str) -> np.ndarray:
    """An array of the shared folder, mapped into memory; from a store without local paths, by way of a copy."""
    path = f"{folder}/{name}.npy"
    if folder.startswith("/"):
        return np.load(path, mmap_mode="r")
    from pyarrow.fs import FileSystem

    system, inner = FileSystem.from_uri(path)
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy, system.open_input_stream(inner) as file:
        while data := file.read(1 << 24):
            copy.write(data)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def _pairs_stored(folder: str, parts: int) -> Callable:
    def merge(group: pa.Table) -> pa.Table:
        """Store a part's pairs, and pass on what they say of each word, packed for each part of the words."""
        part = group.column("part")[0].as_py()
        before, tokens = (np.concatenate([_unpack(x.as_py()) for x in group.column(c)]) for c in ("befores", "tokens"))
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel() for x in group.column("counts")]).astype(np.int64)
        keys, row, counts = _sums(_pair(before, tokens), counts)
        before, tokens = before[row], tokens[row]
        _store(folder, f"pairs-{part}", keys=keys, counts=counts.astype(np.min_scalar_type(int(counts.max(initial=0)))))
        zero, one = np.zeros(len(keys), np.int64), np.ones(len(keys), np.int64)
        as_token = np.stack([counts, one, *[zero] * 6], axis=1)
        as_before = np.stack([zero, zero, counts, one, *(counts == k for k in (1, 2, 3, 4))], axis=1)
        words, _, sums = _sums(np.concatenate([tokens, before]), np.concatenate([as_token, as_before]))
        bounds = np.searchsorted(_part(words, parts, 48), np.arange(parts + 1))
        spans = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.table({"part": range(parts), "words": pa.array([_pack(words[s]) for s in spans], pa.binary()), "sums": pa.array([sums[s].astype(np.uint32).T.tobytes() for s in spans], pa.binary())})

    return merge


def _words_stored(folder: str) -> Callable:
    def merge(group: pa.Table) -> pa.Table:
        """Store a part's words, and return what the discounts need: sums over the words."""
        words = np.concatenate([_unpack(x.as_py()) for x in group.column("words")])
        sums = np.concatenate([np.frombuffer(x.as_py(), np.uint32).reshape(8, -1).T for x in group.column("sums")]).astype(np.int64)
        words, _, sums = _sums(words, sums)
        _store(folder, f"words-{group.column('part')[0].as_py()}", keys=words, sums=sums.astype(np.uint32))
        totals = {"tokens": sums[:, 0].sum(), "vocabulary": (sums[:, 0] > 0).sum(), "pairs": sums[:, 1].sum()}
        totals |= {f"pairs_{k}": sums[:, 3 + k].sum() for k in (1, 2, 3, 4)} | {f"befores_{k}": (sums[:, 1] == k).sum() for k in (1, 2, 3, 4)}
        return pa.table({name: pa.array([int(value)], pa.int64()) for name, value in totals.items()})

    return merge


_TOTALS = ["tokens", "vocabulary", "pairs", *(f"pairs_{k}" for k in (1, 2, 3, 4)), *(f"befores_{k}" for k in (1, 2, 3, 4))]


def _discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, by the estimate of Chen and Goodman, held within bounds."""
    share = n1 / max(1, n1 + 2 * n2)
    guess = [k - (k + 1) * share * more / max(1, less) for k, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0, *(min(max(d, 0.1), k - 0.1) for k, d in zip((1, 2, 3), guess))])


@dataclass
class LanguageModel:
    """Where the arrays of a model are, in how many parts, and its totals and discounts."""

    folder: str
    parts: int
    totals: dict[str, int]

    def __post_init__(self) -> None:
        self.of_pairs = _discounts(*(self.totals[f"pairs_{k}"] for k in (1, 2, 3, 4)))
        self.of_words = _discounts(*(self.totals[f"befores_{k}"] for k in (1, 2, 3, 4)))


def train(docs: DataFrame) -> LanguageModel:
    """Count all texts of the documents and store the model in the session's shared folder.

    Counts are added up in each task before they are shuffled, and a frequent word's pairs are dealt to many parts by the
    hash of the pair. The parts grow in number with the input. No documents give a model that knows no word.
    """
    texts = docs.select("text")
    parts = max(4, 3 * texts.rdd.getNumPartitions())
    folder = f"{checkpoint_root(docs.sparkSession)}/language-model-{uuid.uuid4().hex}"
    folder = "/" + folder[5:].lstrip("/") if folder.startswith("file:") else folder
    counted = texts.mapInArrow(_counted(parts), "part long, befores binary, tokens binary, counts binary")
    words = counted.groupBy("part").applyInArrow(_pairs_stored(folder, parts), "part long, words binary, sums binary")
    totals = words.groupBy("part").applyInArrow(_words_stored(folder), ", ".join(f"{t} long" for t in _TOTALS))
    found = totals.agg(*(F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in _TOTALS)).first()
    return LanguageModel(folder, parts if found.tokens else 0, found.asDict())


def _lookup(model: LanguageModel, files: dict, kind: str, value: str, keys: np.ndarray, bits: int) -> np.ndarray:
    """What the model has for keys in ascending order; zeros for unknown ones."""
    width = (8,) if kind == "words" else ()
    found = np.zeros((len(keys), *width), np.int64)
    if not model.parts:
        return found
    bounds = np.searchsorted(_part(keys, model.parts, bits), np.arange(model.parts + 1))
    for part in np.flatnonzero(np.diff(bounds)):
        if (kind, part) not in files:
            files[kind, part] = [_mapped(model.folder, f"{kind}-{part}-{x}") for x in ("keys", value)]
        known, values = files[kind, part]
        own = keys[bounds[part] : bounds[part + 1]]
        if len(known):
            place = np.minimum(np.searchsorted(known, own), len(known) - 1)
            hit = np.flatnonzero(known[place] == own)
            found[bounds[part] + hit] = values[place[hit]]
    return found


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with a column lm: n_tokens, n_known, base_score and score of the whole text.

    Tokens are the words between white space, with A-Z taken as a-z, and one end. n_known counts those seen in training.
    base_score is the log10 probability of the tokens by their own counts, each raised by 0.1; score is the model's. A null
    or empty text has its end alone. A column named lm is replaced.
    """

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        files: dict = {}
        total = model.totals
        for texts in batches:
            results = [np.zeros((4, 0))]
            for block in text_blocks(texts, 3_000_000):
                before, tokens, first = _tokens(block)
                words, which = np.unique(np.concatenate([before, tokens]), return_inverse=True)
                known = _lookup(model, files, "words", "sums", words, 48).astype(float)
                pairs, pair = np.unique(_pair(before, tokens), return_inverse=True)
                together = _lookup(model, files, "pairs", "counts", pairs, 64)
                count, befores, follows, afters, once, twice = known[:, :6].T
                base = np.log10((count + 0.1) / (total["tokens"] + 0.1 * (total["vocabulary"] + 1)))
                d = model.of_words
                rest = d[1] * total["befores_1"] + d[2] * total["befores_2"]
                rest += d[3] * max(0, total["vocabulary"] - total["befores_1"] - total["befores_2"])
                spread = rest / total["pairs"] if total["pairs"] else 1.0
                alone = (befores - d[np.minimum(befores, 3).astype(int)]) / max(1, total["pairs"]) + spread / (total["vocabulary"] + 1)
                d = model.of_pairs
                left = np.where(follows > 0, (d[1] * once + d[2] * twice + d[3] * (afters - once - twice)) / np.maximum(follows, 1), 1.0)
                a, b = which[: len(before)], which[len(before) :]
                seen = (together - d[np.minimum(together, 3)])[pair] / np.maximum(follows[a], 1)
                values = np.stack([np.ones(len(tokens)), count[b] > 0, base[b], np.log10(seen + left[a] * alone[b])])
                results.append(np.add.reduceat(values, first[:-1], axis=1))
            n_tokens, n_known, base_score, own_score = np.concatenate(results, axis=1)
            yield pa.StructArray.from_arrays([pa.array(n_tokens.astype(np.int64)), pa.array(n_known.astype(np.int64)), pa.array(base_score), pa.array(own_score)], ["n_tokens", "n_known", "base_score", "score"])

    return docs.withColumn("lm", scored("text"))
