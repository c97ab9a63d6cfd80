"""Near-duplicate documents by Order MinHash, verified by a banded alignment of their word shingles."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lojaflow.llm.graph import members
from lojaflow.llm.tokens import hash_words, mix, text_blocks
from lojaflow.sources.store import checkpoint_root

#: Words in a shingle, and the share of common shingles from which two texts are near copies.
SHINGLE, SIMILAR = 5, 0.8
#: Order sketches of a text, and the labelled shingles that each one samples.
SKETCHES, SAMPLED = 24, 3
#: About so many shingles of a text, those with the smallest hashes, are compared before whole texts are. Near copies share
#: over half of them; pairs below the lower share can't be any.
SUMMARY, LIKELY = 100, 0.3
#: Shingles are hashed to this many buckets to tell rare ones from common ones.
BUCKETS = 1 << 20
#: Pairs of texts that are compared at once.
COMPARED = 100
#: Words after which the band of an alignment moves on.
STEP = 64

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _shingles(block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a block in text order, and the first of each row.

    Each hash is labelled with how often the shingle came before in its text, so a text's hashes differ. A text of fewer
    words has them all as one shingle; a text without words has none.
    """
    words = hash_words(block)
    count = np.diff(words.first)
    size = np.minimum(count, SHINGLE)
    kept = np.where(count, count - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(kept)])
    rows = np.repeat(np.arange(len(count)), kept)
    at = words.first[:-1][rows] + np.arange(first[-1]) - first[:-1][rows]
    hashes = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE, np.uint64)])
    for j in range(SHINGLE):
        hashes = mix(hashes + np.where(j < size[rows], padded[at + j], np.uint64(j)))
    order = np.lexsort((hashes, rows))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (rows[order[1:]] != rows[order[:-1]])
    place = np.arange(len(order))
    earlier = np.zeros(len(order), np.uint64)
    earlier[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return mix(hashes + earlier * np.uint64(0x9E3779B97F4A7C15)), first


def _order_sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each row with shingles and each sketch, a hash of the smallest shingles in their text order."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    sketches = np.empty((len(first) - 1, SKETCHES), np.int64)
    for k, factor in enumerate(_FACTORS):
        values = mix(hashes * factor) if k % 8 == 0 else hashes * factor
        places = np.empty((len(first) - 1, SAMPLED), np.int64)
        for j in range(SAMPLED):
            least = np.minimum.reduceat(values, first[:-1])
            found = np.flatnonzero(values == least[rows])
            places[:, j] = found[np.searchsorted(rows[found], np.arange(len(first) - 1))]
            values[places[:, j]] = _LAST
        places.sort(axis=1)
        sketch = np.full(len(first) - 1, k, np.uint64)
        for j in range(SAMPLED):
            sketch = mix(sketch + hashes[places[:, j]])
        sketches[:, k] = sketch.view(np.int64)
    return sketches


def _summaries(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each row, its shingles whose hashes are below a limit that about SUMMARY of them meet; all of a shorter text."""
    counts = np.diff(first)
    values = (hashes * _FACTORS[0]) >> np.uint64(33)
    kept = values < np.repeat(2.0**31 * SUMMARY / np.maximum(counts, SUMMARY), counts)
    offsets = np.append(0, np.cumsum(kept))[first].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values[kept].astype(np.int32)))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(content, doc_id, shingles, sketches, summary) of batches with the columns content, doc_id and text."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            hashes, first = _shingles(block)
            some = np.flatnonzero(np.diff(first))
            if len(some):
                sketches = _order_sketches(hashes, np.append(first[some], first[-1]))
                rows = batch.select(["content", "doc_id"]).slice(block.start, len(first) - 1).take(pa.array(some))
                lists = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * SKETCHES, pa.array(sketches.ravel()))
                columns = [*rows.columns, pa.array(np.diff(first)[some], pa.int32()), lists, _summaries(hashes, np.append(first[some], first[-1]))]
                yield pa.RecordBatch.from_arrays(columns, ["content", "doc_id", "shingles", "sketches", "summary"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, shingles) for the buckets that the shingles of the column text fall into."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            counts += np.bincount((_shingles(block)[0] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "shingles"])


def _least(size, share: float):
    """How many of size shingles make up the share at least; rounding errors never raise it."""
    return np.ceil(size * share - 1e-6).astype(np.int64)


def _rare_shingles(frequencies) -> Callable:
    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(shingle, content, root, size, place, short) for the rarest shingles of each text, in one order for all texts.

        Near copies have their rarest common shingle among these, and in the shorter text among those marked short.
        """
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, first = _shingles(block)
                rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
                order = np.lexsort((hashes, frequencies.value[(hashes % np.uint64(BUCKETS)).astype(np.int64)], rows))
                size = np.diff(first)[rows]
                place = np.arange(len(rows)) - first[:-1][rows]
                kept = np.flatnonzero(place <= size - _least(size, SIMILAR))
                short = place <= size - _least(size, 2 * SIMILAR / (1 + SIMILAR))
                texts = pa.array(block.start + rows[kept])
                columns = [hashes[order].view(np.int64)[kept], batch.column("content").take(texts), batch.column("root").take(texts), size[kept], place[kept], short[kept]]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["shingle", "content", "root", "size", "place", "short"])

    return rare


def _pairs_by_rare_shingles(texts: DataFrame) -> DataFrame:
    """All pairs (a, b) of the texts (content, root, text) with different roots that can be near copies; none that is one is left out.

    Two texts that share enough shingles share one of their rarest, and have enough left from there on. A passage that
    many texts share is common, so it brings together only texts that hardly have anything else.
    """
    context = texts.sparkSession.sparkContext
    counted = texts.select("text").mapInArrow(_frequencies, "bucket long, shingles long").groupBy("bucket").agg(F.sum("shingles").alias("shingles")).toArrow()
    frequencies = np.zeros(BUCKETS, np.int64)
    frequencies[counted.column("bucket").to_numpy()] = counted.column("shingles").to_numpy()
    rare = texts.mapInArrow(_rare_shingles(context.broadcast(frequencies)), "shingle long, content long, root long, size long, place long, short boolean").checkpoint()
    open_shingles = rare.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("shingle")
    rare = rare.join(open_shingles, "shingle", "left_semi")
    one, other = rare.where("short").alias("one"), rare.alias("other")
    ordered = F.struct("one.size", "one.content") < F.struct("other.size", "other.content")
    left = F.least(F.col("one.size") - F.col("one.place"), F.col("other.size") - F.col("other.place"))
    enough = left * (1 + SIMILAR) >= SIMILAR * (F.col("one.size") + F.col("other.size")) - 1e-6
    pairs = one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.root") != F.col("other.root")) & ordered & enough)
    return pairs.select(F.least("one.content", "other.content").alias("a"), F.greatest("one.content", "other.content").alias("b")).distinct()


def aligned_share(a: list[int], b: list[int]) -> float:
    """The words that two texts share in the same order, as a share of those that either has.

    Texts that are similar enough differ by few words, so only places within a band around the diagonal can align. The
    longest common subsequence is found for all places of ``b`` at once: they are the bits of whole numbers, and those
    still free are set in ``free``.
    """
    band = int((1 / SIMILAR - 1) * max(len(a), len(b))) + 1
    places: dict[int, int] = {}
    for j, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << j
    free = everywhere = (1 << len(b)) - 1
    for i, word in enumerate(a):
        if i % STEP == 0:
            near = (1 << i + STEP + band) - (1 << max(0, i - band))
        if met := free & near & places.get(word, 0):
            free = (free + met | free - met) & everywhere
    common = len(b) - free.bit_count()
    return common / max(1, len(a) + len(b) - common)


def _similar(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> bool:
    """Whether two texts, each given by its words and its shingles, are near copies.

    Shingles decide if enough of them are shared, in any order, as whole passages may have moved. Else the words do, as a
    changed word breaks five shingles.
    """
    common = len(np.intersect1d(a[1], b[1], assume_unique=True))
    return common >= SIMILAR * (len(a[1]) + len(b[1]) - common) or aligned_share(a[0].tolist(), b[0].tolist()) >= SIMILAR


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) of batches whose texts text_a and text_b are near copies. Few texts are unpacked at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, COMPARED):
            pairs = batch.slice(start, COMPARED)
            sides = []
            for column in ("text_a", "text_b"):
                parts = []
                for block in text_blocks(pairs.column(column)):
                    words, (shingles, first) = hash_words(block), _shingles(block)
                    parts += zip(np.split(words.hashes, words.first[1:-1]), np.split(shingles, first[1:-1]))
                sides.append(parts)
            yield pairs.select(["a", "b"]).filter(pa.array([_similar(a, b) for a, b in zip(*sides)], pa.bool_()))


def content_key(text):
    """The 64-bit hash by which equal texts are recognised; a null text equals an empty one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def near_copy_classes(docs: DataFrame, rounds: int = 3) -> DataFrame:
    """(content, class_id, kept_content) for every different text: which class of near copies it belongs to.

    Texts are in one class if links lead from one to the other. Linked texts have 80 % of their words or more in common and in
    the same order, or 80 % of their five-word shingles in any order, in small or capital letters. All of the latter are found, and
    nearly all of the former. class_id is the smallest doc_id of the class, kept_content the text that stands for it. Equal texts, also empty
    ones, are one text. Null keys come last.

    Texts with an equal order sketch are candidates. At first each is compared with one text of the sketch's group: the one
    that shares most sketches with others, as the origin of many copies does. In groups that still span several classes it is
    then compared with another text for each further round, all at once. This joins large classes without pairing all
    their texts. What is left in groups of several classes is then compared wherever the rarest shingles allow a near copy.
    """
    keyed = docs.select(content_key(F.col("text")).alias("content"), "doc_id", F.lower("text").alias("text"))
    least_id = F.min("doc_id").alias("doc_id")
    contents = keyed.groupBy("content").agg(least_id)
    checkpoint_root(docs.sparkSession)
    found = (
        keyed.mapInArrow(_sketched, "content long, doc_id long, shingles int, sketches array<long>, summary array<int>")
        .groupBy("content").agg(*(F.first(c).alias(c) for c in ("shingles", "sketches", "summary"))).checkpoint()
    )
    group = Window.partitionBy("sketch")
    sketched = found.select("content", F.explode("sketches").alias("sketch")).withColumn("texts", F.count("*").over(group)).where("texts > 1")
    partners = (
        sketched.groupBy("content").agg(F.collect_list("sketch").alias("sketches"), F.sum("texts").alias("partners"))
        .join(found.select("content", "shingles", "summary"), "content").checkpoint()
    )
    summaries = partners.select("content", "summary")
    texts = keyed.join(partners.select("content"), "content").groupBy("content").agg(F.first("text").alias("text")).checkpoint()
    roots = contents.select(F.col("content").alias("node"), F.col("content").alias("root")).limit(0)

    def rooted() -> DataFrame:
        known = partners.join(roots, partners.content == roots.node, "left")
        return known.select("content", "shingles", "partners", F.coalesce("root", "content").alias("root"), F.explode("sketches").alias("sketch"))

    def joined(pairs: DataFrame) -> DataFrame:
        """The roots after the near copies among the pairs (a, b) are linked too.

        Many pairs may have the same a. Its text is joined first, so that rows with it lie together and take little room when
        they are shuffled to the other text.
        """
        summarised = pairs.join(summaries.toDF("a", "summary_a"), "a").join(summaries.toDF("b", "summary_b"), "b")
        shared = F.size(F.array_intersect("summary_a", "summary_b"))
        likely = summarised.where(shared >= LIKELY * F.least(F.size("summary_a"), F.size("summary_b"))).select("a", "b")
        with_texts = likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        links = with_texts.mapInArrow(_verified, "a long, b long").checkpoint()
        return members(links.unionByName(roots.toDF("a", "b"))) if links.take(1) else roots

    most_shared = F.struct(-F.col("partners"), F.xxhash64("content"))
    others = [F.xxhash64("content", "sketch", F.lit(turn)) for turn in range(1, rounds)]
    for orders in filter(None, ([most_shared], others)):
        firsts = F.array(*(F.min_by(F.struct("content", "root", "shingles"), order).over(group) for order in orders))
        pairs = (
            rooted().select("*", firsts.alias("firsts"), F.min("root").over(group).alias("low"), F.max("root").over(group).alias("high"))
            .where("low != high").withColumn("chosen", F.explode(F.array_distinct("firsts")))
            .where((F.col("root") != F.col("chosen.root")) & (F.least("shingles", "chosen.shingles") >= SIMILAR * F.greatest("shingles", "chosen.shingles")))
            .groupBy(F.least("content", "chosen.content").alias("low"), F.greatest("content", "chosen.content").alias("high"))
            .agg(F.min("chosen.content").alias("a"))
            .select("a", F.when(F.col("a") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("b"))
        )
        roots = joined(pairs)
    grouped = rooted().select("content", "root", F.count("*").over(group).alias("texts"), F.min("root").over(group).alias("low"), F.max("root").over(group).alias("high"))
    rest = grouped.where("texts > 2 and low != high").select("content", "root").distinct().checkpoint()
    if rest.take(1):
        roots = joined(_pairs_by_rare_shingles(texts.join(rest, "content")))
    placed = contents.join(roots, contents.content == roots.node, "left").select("content", "doc_id", F.coalesce("root", "content").alias("root"))
    heads = placed.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content")).alias("head"))
    return placed.join(heads, "root").select("content", F.col("head.doc_id").alias("class_id"), F.col("head.content").alias("kept_content"))


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, and kept, true for the document that stands for its class.

    Of repeated rows of that document, each is marked; keep_one_of_each leaves one.
    """
    keyed = docs.select("doc_id", content_key(F.col("text")).alias("content"))
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("content") == F.col("kept_content"))
    return keyed.join(near_copy_classes(docs), "content").select("doc_id", "class_id", kept.alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each class, the one with the smallest doc_id stays, with all its columns."""
    heads = near_copy_classes(docs).where("content = kept_content").select(F.col("content").alias("_content"), F.col("class_id").alias("_kept"))
    keyed = docs.withColumn("_content", content_key(F.col("text")))
    same = (keyed["_content"] == heads["_content"]) & keyed["doc_id"].eqNullSafe(heads["_kept"])
    return keyed.join(heads, same).drop(heads["_content"]).dropDuplicates(["_content", "_kept"]).drop("_content", "_kept")
