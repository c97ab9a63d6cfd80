"""Collocations of whole corpora, counted exactly after a search that can't miss a frequent phrase.

The corpus is dealt to a few shards. A phrase that occurs often enough in the whole corpus reaches its share of that
number in one shard at least. So each shard is mined completely at this lower support, and only phrases that some shard
found are counted in the second pass, by their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lojaflow.llm.tokens import Block, Words, byte_set, hash_words, mix, text_blocks
from lojaflow.sources.store import checkpoint_root

#: Shards of the corpus. Each is mined by many tasks.
SHARDS = 8
#: Bytes of text whose phrases are gathered by one task of the search, about.
PART_BYTES = 4_000_000
#: Occurrences that a task holds before it adds them up and passes them on.
HELD = 1_000_000
#: Bits that mark the candidates in the second pass. With very many candidates some other phrases share their marks; these
#: are counted too, and left out afterwards.
MARKS = 1 << 26
#: Pairs of bytes that tell which tasks of the second pass spell out a candidate, so that not every task does.
SPELLERS = 1 << 23
#: The last value of such a byte: every task spells the phrase.
ALL = 255

_WORD = ~byte_set((0x20, 0x20), (0x09, 0x0D), *((b, b) for b in b".,;:!?"))
_BORDER = byte_set((0x0A, 0x0D), *((b, b) for b in b".,;:!?"))
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, as their texts are copied."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield batch.slice(start, 500)


def _phrases(batch: pa.RecordBatch, most: int) -> Iterator[tuple[Block, Words, list[tuple[np.ndarray, np.ndarray]]]]:
    """Each block of a batch with columns text and lang_key, its words, and the phrases of 1, 2 and up to ``most`` words that
    lie in one piece of a text: their hashes, which differ between languages, and their first words."""
    keys = mix(batch.column("lang_key").to_numpy().view(np.uint64))
    for block in text_blocks(batch.column("text"), 1_000_000):
        words = hash_words(block, _WORD)
        rows = words.rows()
        piece = np.append(0, np.cumsum(_BORDER[block.data]))[words.starts] + rows
        hashes = mix(words.hashes + keys[block.start + rows])
        found = [(hashes, np.arange(len(rows)))]
        for more in range(1, most):
            n = max(0, len(rows) - more)
            hashes = mix(hashes[:n] * np.uint64(5) + words.hashes[more:])
            inside = np.flatnonzero(piece[:n] == piece[more:])
            found.append((hashes[inside], inside))
        yield block, words, found


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, with how often each occurs or the sum of its counts."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts, first, dtype=np.int64)


def _places(hashes: np.ndarray, parts: int) -> np.ndarray:
    """A phrase's part, one of equal ranges of hashes, in the upper half, and the hash's own lower half in the other."""
    return ((hashes >> _HALF) * np.uint64(parts)) & ~_LOW | hashes & _LOW


def _search(most: int, parts: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every phrase of the task with its count, packed for each part. Those that occur once need no count."""
        task = TaskContext.get().partitionId()
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            keys, counts = _counted(np.concatenate(held))
            held.clear()
            borders = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << _HALF)
            rows = []
            for part in np.flatnonzero(np.diff(borders)):
                own, n = keys[borders[part] : borders[part + 1]].astype(np.uint32), counts[borders[part] : borders[part + 1]]
                again = n > 1
                rows.append({"part": part, "task": task, "keys": np.append(own[again], own[~again]).tobytes(), "counts": n[again].astype(np.uint32).tobytes()})
            return pa.RecordBatch.from_pylist(rows, pa.schema({"part": pa.int64(), "task": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}))

        for batch in _small(batches):
            for _, _, found in _phrases(batch, most):
                held += [_places(hashes, parts) for hashes, _ in found]
                if sum(map(len, held)) > HELD:
                    yield packed()
        if held:
            yield packed()

    return search


def _slot(keys: np.ndarray, slots: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(slots)) >> _HALF).astype(np.int64)


def _mark(least: int, bits: int, spellers: int) -> Callable:
    def mark(group: pa.Table) -> pa.Table:
        """The marks of a part's candidates, phrases frequent in a shard and in all shards together, and who spells them."""
        tasks = group.column("task").to_numpy()
        keys = [np.frombuffer(k.as_buffer(), np.uint32) for k in group.column("keys")]
        counts = [np.frombuffer(c.as_buffer(), np.uint32) for c in group.column("counts")]
        counts = [np.append(c, np.ones(len(k) - len(c), np.uint32)) for k, c in zip(keys, counts)]
        mined = []
        for shard in np.unique(tasks % SHARDS):
            own = np.flatnonzero(tasks % SHARDS == shard)
            mined.append(_counted(np.concatenate([keys[i] for i in own]), np.concatenate([counts[i] for i in own])))
        candidates = np.unique(np.concatenate([k[n >= -(-least // SHARDS)] for k, n in mined]))
        total = np.zeros(len(candidates), np.int64)
        for k, n in mined:
            at = np.minimum(np.searchsorted(k, candidates), len(k) - 1)
            total += np.where(k[at] == candidates, n[at], 0)
        candidates = candidates[total >= least]
        marks, speller = np.zeros(bits, bool), np.zeros((spellers, 2), np.uint8)
        marks[_slot(candidates, bits)] = True
        # The first and the last task that have a phrase spell it: one may have another phrase of the same key instead.
        ends = np.full((len(candidates), 2), -1)
        for i in np.argsort(tasks):
            own = keys[i][marks[_slot(keys[i], bits)]]
            at = np.searchsorted(candidates, own)
            at = at[np.append(candidates, 0)[at] == own]
            ends[at, 1] = tasks[i]
            at = at[ends[at, 0] < 0]
            ends[at, 0] = tasks[i]
        slots, shared = np.unique(_slot(candidates, spellers), return_counts=True)
        speller[_slot(candidates, spellers)] = ends % ALL
        speller[slots[shared > 1]] = ALL
        return pa.table({"part": group.column("part")[:1], "marks": [np.packbits(marks).tobytes()], "spellers": [speller.tobytes()]})

    return mark


_PACKED = {"part": pa.int64(), "hashes": pa.binary(), "counts": pa.binary(), "spelled": pa.binary(), "langs": pa.list_(pa.string()), "phrases": pa.list_(pa.string())}


def _recount(most: int, parts: int, marks: np.ndarray, spellers: np.ndarray) -> Callable:
    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The counts of marked phrases by their whole hashes, and the words of those that fall to this task.

        The words of a language are counted as an empty phrase, which every task spells.
        """
        task = TaskContext.get().partitionId() % ALL
        bits = marks.shape[1] * 8
        held: list[np.ndarray] = []
        totals: Counter[int] = Counter()
        spelled: dict[int, tuple[str, bytes]] = {}
        known: set[int] = set()

        def packed() -> pa.RecordBatch:
            hashes, counts = _counted(np.concatenate([np.zeros(0, np.uint64), *held]))
            hashes, counts = np.append(hashes, np.array(list(totals), np.uint64)), np.append(counts, np.array(list(totals.values()), np.int64))
            names = np.array(sorted(spelled), np.uint64)
            order = np.argsort(hashes)
            hashes, counts = hashes[order], counts[order]
            borders, name_borders = (np.searchsorted(_places(x, parts) >> _HALF, np.arange(parts + 1)) for x in (hashes, names))
            rows = []
            for part in np.flatnonzero(np.diff(borders)):
                own, named = slice(*borders[part : part + 2]), names[slice(*name_borders[part : part + 2])]
                langs, phrases = zip(*(spelled[x] for x in named.tolist())) if len(named) else ((), ())
                rows.append({"part": part, "hashes": hashes[own].tobytes(), "counts": counts[own].tobytes(), "spelled": named.tobytes(), "langs": langs, "phrases": [p.decode() for p in phrases]})
            held.clear(), totals.clear(), spelled.clear()
            return pa.RecordBatch.from_pylist(rows, pa.schema(_PACKED))

        for batch in _small(batches):
            langs, keys = batch.column("lang"), mix(batch.column("lang_key").to_numpy().view(np.uint64))
            for block, words, found in _phrases(batch, most):
                own = keys[block.start : block.start + len(words.first) - 1]
                for key, row in zip(*(x.tolist() for x in np.unique(own, return_index=True))):
                    totals[key] += int(np.diff(words.first)[own == np.uint64(key)].sum())
                    spelled[key] = langs[block.start + row].as_py(), b""
                data, rows = block.data.tobytes(), words.rows()
                for more, (hashes, first) in enumerate(found):
                    places = _places(hashes, parts)
                    part, low = (places >> _HALF).astype(np.int64), places & _LOW
                    slot = _slot(low, bits)
                    marked = np.flatnonzero(marks[part, slot >> 3] << (slot & 7).astype(np.uint8) & 0x80)
                    held.append(hashes[marked])
                    speller = spellers[part[marked], _slot(low[marked], spellers.shape[1])]
                    mine = marked[((speller == task) | (speller == ALL)).any(axis=1)]
                    for key, i in zip(*(x.tolist() for x in np.unique(hashes[mine], return_index=True))):
                        if key not in known:
                            known.add(key)
                            i = first[mine[i]]
                            spelled[key] = langs[int(block.start + rows[i])].as_py(), b" ".join(data[words.starts[i] : words.ends[i + more]].lower().split())
                if sum(map(len, held)) > HELD:
                    yield packed()
        if totals:
            yield packed()

    return recount


def _sum_up(least: int) -> Callable:
    def sum_up(group: pa.Table) -> pa.Table:
        """A part's frequent phrases with their counts; a phrase that no task has spelled is null."""
        hashes, counts, spelled = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in group.column(name)]) for name, t in (("hashes", np.uint64), ("counts", np.int64), ("spelled", np.uint64)))
        langs, phrases = (group.column(name).combine_chunks().flatten() for name in ("langs", "phrases"))
        hashes, counts = _counted(hashes, counts)
        spelled, first = np.unique(spelled, return_index=True)
        at = np.searchsorted(spelled, hashes)
        has_name = at < len(spelled)
        has_name[has_name] = spelled[at[has_name]] == hashes[has_name]
        place = np.zeros(len(hashes), np.int64)
        place[has_name] = first[at[has_name]]
        place = pa.array(place, mask=~has_name)
        phrases = phrases.take(place)
        kept = pc.or_(pa.array(counts >= least), pc.fill_null(pc.equal(phrases, ""), False))
        return pa.table({"lang": langs.take(place), "phrase": phrases, "f": counts}).filter(kept)

    return sum_up


def frequent_phrases(docs: DataFrame, least: int, most: int) -> DataFrame:
    """lang, phrase and f of every phrase of 1 to ``most`` words that occurs ``least`` times or more in a language.

    All words of each language are counted under the empty phrase. The result is checkpointed.
    """
    checkpoint_root(docs.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), "text")
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    widths = [max(1, size // parts) for size in (MARKS // 8, SPELLERS)]
    packed = texts.mapInArrow(_search(most, parts), "part long, task long, keys binary, counts binary")
    found = packed.groupBy("part").applyInArrow(_mark(least, widths[0] * 8, widths[1]), "part long, marks binary, spellers binary").toArrow()
    marks, spellers = np.zeros((parts, widths[0]), np.uint8), np.zeros((parts, widths[1], 2), np.uint8)
    for part, own, who in zip(found.column("part").to_pylist(), found.column("marks"), found.column("spellers")):
        marks[part] = np.frombuffer(own.as_buffer(), np.uint8)
        spellers[part] = np.frombuffer(who.as_buffer(), np.uint8).reshape(-1, 2)

    def counted() -> DataFrame:
        recounted = texts.mapInArrow(_recount(most, parts, marks, spellers), "part long, hashes binary, counts binary, spelled binary, langs array<string>, phrases array<string>")
        return recounted.groupBy("part").applyInArrow(_sum_up(least), "lang string, phrase string, f long").checkpoint()

    frequent = counted()
    if not frequent.where("phrase is null").isEmpty():  # the rows came in other partitions than before, or keys clashed
        spellers[:] = ALL
        frequent = counted()
    return frequent


def collocations(docs: DataFrame, least: int = 30, most: int = 4, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together: lang, rank, phrase, a, l, r, n and score.

    A-Z count as a-z. Words stand between blanks and tabs, and phrases of 2 to ``most`` words don't run over line ends or
    any of ``.,;:!?``. a says how often a phrase occurs, ``least`` times or more. It is cut in two where the parts occur most
    often, l and r times; score is a millionth of a's share of their mean, rounded down. n counts the words of the
    language. A phrase is left out if ``covered`` % or more of its places lie in one longer phrase. Equal scores come by a, then by
    phrase.

    Documents without a language count as ``und``; null and empty texts have no words. Repeated rows count each time.
    """
    frequent = frequent_phrases(docs, least, most)
    total = frequent.where("phrase = ''").select("lang", F.col("f").alias("n"))
    frequent = frequent.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    size = F.size("words")

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    phrases = frequent.where(size > 1).withColumnRenamed("f", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, size).alias("rest"))
    first, rest = (frequent.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + cast(r as decimal(20)))")
    scored = (
        cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )

    def inner(length):
        return F.transform(F.sequence(F.lit(1), size - length + 1), lambda start: joined(start, length))

    shorter = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), inner)))
    longer = phrases.where(size > 2).select("lang", "a", shorter.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    is_covered = F.expr(f"cast(longest as decimal(20)) * 100 >= cast(a as decimal(20)) * {covered}")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(is_covered, F.lit(False)))
        .select("lang", "phrase", "a", "cut.*")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .join(total, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
