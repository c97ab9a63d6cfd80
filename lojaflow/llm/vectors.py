"""Near-duplicate vectors: balanced binary codes from a learned rotation, looked up in several Hamming tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojaflow.llm.graph import components

#: Tables that a code is looked up in, and the bits of the code that make a table's key.
TABLES, KEY_BITS = 24, 12
#: Vectors of a table's entry that are compared at once; larger entries are compared block by block.
BLOCK = 1024
#: Entries up to this many vectors are compared together, about TOGETHER vectors in a group.
SMALL, TOGETHER = 24, 20_000


@dataclass
class BinaryCodes:
    """A code's bits are the signs of (vector / its length - mean) @ rotation; picks has the bits of each table's key."""

    mean: np.ndarray
    rotation: np.ndarray
    picks: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.mean) @ self.rotation > 0
        return bits[:, self.picks] @ (1 << np.arange(self.picks.shape[1]))


def fit_codes(vectors: np.ndarray, turns: int = 30) -> BinaryCodes:
    """Learn codes by iterative quantisation from a sample of vectors of length 1.

    The principal axes are rotated, turn by turn, so that the signs of the coordinates lose as little as possible. Tables
    take their bits at random, the same for every run. Where the vectors are too few to learn from, or too narrow for a
    key's bits, each bit is the side of a random plane instead.
    """
    random = np.random.default_rng(5)
    if len(vectors) < 4 * vectors.shape[1] or vectors.shape[1] < KEY_BITS:
        planes = random.normal(size=(vectors.shape[1], TABLES * KEY_BITS))
        return BinaryCodes(np.zeros(vectors.shape[1]), planes, np.arange(TABLES * KEY_BITS).reshape(TABLES, KEY_BITS))
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    axes = np.linalg.eigh(centred.T @ centred)[1]
    projected = centred @ axes
    rotation = np.linalg.qr(random.normal(size=axes.shape))[0]
    for _ in range(turns):
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    bits = axes.shape[1]
    return BinaryCodes(mean, axes @ rotation, np.array([random.permutation(bits)[:KEY_BITS] for _ in range(TABLES)]))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of length 1."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _by_width(column: pa.Array) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """Each width among the lists of a column, with the places and the lists of that width."""
    widths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        yield int(width), rows, column.take(pa.array(rows))


def _pairs(vectors: np.ndarray, entries: np.ndarray, second: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places (i, j) of vectors with the same entry whose cosine is enough; entries are in ascending order.

    Small entries are compared together, one distance between places after another; large ones by matrix products. Of an
    entry that has two blocks, told apart by second, only pairs between the blocks count.
    """
    starts = np.flatnonzero(np.append(True, entries[1:] != entries[:-1]))
    sizes = np.diff(np.append(starts, len(entries)))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(entries)) - 1  # vectors of the entry behind each one
    left[np.repeat(sizes > SMALL, sizes)] = 0
    for apart in range(1, SMALL):
        i = np.flatnonzero(left >= apart)
        i = i[np.einsum("ij,ij->i", vectors[i], vectors[i + apart]) >= least]
        yield i, i + apart
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        rows = np.arange(start, start + size)
        split = second[rows].any()
        a, b = (rows[~second[rows]], rows[second[rows]]) if split else (rows, rows)
        i, j = np.nonzero(vectors[a] @ vectors[b].T >= least)
        kept = np.ones(len(i), bool) if split else i < j
        yield a[i[kept]], b[j[kept]]


def _compare(least: float) -> Callable[[pa.Table], pa.Table]:
    def compare(group: pa.Table) -> pa.Table:
        """Links between the vectors of each entry: (vec, links, root) for linked vectors.

        A pair that shares the keys of several tables counts only in the first of them.
        """
        group = group.sort_by("entry")
        vectors = _matrix(group.column("unit").combine_chunks())
        keys = group.column("keys").combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
        ids, copies, table, entries = (group.column(name).to_numpy() for name in ("vec", "copies", "table", "entry"))
        found = list(_pairs(vectors, entries, group.column("second").to_numpy(), least))
        i, j = (np.concatenate(x) for x in zip(*found))
        first = np.zeros(len(i), int)
        for start in range(0, len(i), 100_000):
            part = slice(start, start + 100_000)
            first[part] = (keys[i[part]] == keys[j[part]]).argmax(axis=1)
        links = np.zeros(len(ids), np.int64)
        new = first == table[i]
        np.add.at(links, i[new], copies[j[new]])
        np.add.at(links, j[new], copies[i[new]])
        root = ids.copy()
        while True:
            least_root = root.copy()
            np.minimum.at(least_root, i, root[j])
            np.minimum.at(least_root, j, root[i])
            if (least_root == root).all():
                break
            root = least_root
        some = np.unique(np.concatenate([i, j]))
        return pa.table({"vec": ids[some], "links": links[some], "root": root[some]})

    return compare


def _usable(vector):
    """Whether a vector has a length above zero and no null, NaN or infinite component."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, fine) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _content():
    """128 bits by which a labelled vector is recognised."""
    return F.struct(F.xxhash64("label", "embedding"), F.xxhash64(F.lit(1), "label", "embedding"))


def near_vectors(rows: DataFrame, least: float = 0.93, sample: int = 10_000) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Two vectors are linked if their labels are equal and their cosine, in double precision, is ``least`` or more.
    n_links counts the other vectors linked directly, component_id is the smallest vec_id that links lead to, and kept is
    true where that is the vector itself. Vectors without a label, and those that are null, zero or hold null or
    non-finite components, link with nothing. Vectors of different widths don't link either.

    Codes are fitted for each width, on ``sample`` vectors at most in all; every vector is looked up. Equal vectors are compared once and counted
    as often as they occur. Pairs are found that share the key of a table: 97 % of those at a cosine of 0.93 and nearly
    all above 0.95.
    """
    vectors = rows.select("vec_id", "label", "embedding")
    usable = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"))
    fitted = distinct.orderBy(F.xxhash64("vec")).limit(sample).select("embedding").toArrow().column(0).combine_chunks()
    codes = {width: fit_codes(_matrix(some)) for width, _, some in _by_width(fitted)}

    @F.arrow_udf("array<int>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.zeros((len(batch), TABLES), np.int32)
            for width, rows, some in _by_width(batch):
                if width not in codes:  # a width that the sample missed
                    codes[width] = fit_codes(np.empty((0, width)))
                found[rows] = codes[width].keys(_matrix(some))
            yield pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * TABLES, pa.array(found.ravel()))

    coded = distinct.withColumn("keys", keys("embedding")).withColumn("width", F.size("embedding"))
    entries = coded.select("*", F.posexplode("keys").alias("table", "key"))
    entry = ["label", "width", "table", "key"]
    blocks = entries.groupBy(*entry).agg(F.count("*").alias("vectors")).where("vectors > 1").select(*entry, F.ceil(F.col("vectors") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec"), F.col("blocks")).cast("int")
    groups = 1 + distinct.count() * TABLES // TOGETHER
    placed = (
        entries.join(blocks, entry)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("entry", F.xxhash64(*entry, F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("group", F.when(F.col("blocks") == 1, F.pmod("entry", F.lit(groups))).otherwise(F.col("entry")))
        .select("group", "width", "entry", "table", (F.col("own") > F.col("other")).alias("second"), "vec", "copies", "keys", F.col("embedding").alias("unit"))
    )
    found = placed.groupBy("group", "width").applyInArrow(_compare(least), "vec long, links long, root long")
    found = found.groupBy("vec", "root").agg(F.sum("links").alias("links")).checkpoint()
    roots = components(found.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(links, "vec", "left").join(roots, F.col("vec") == roots.node, "left")
        .select(_content().alias("content"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("more"), F.coalesce("root", "vec").alias("root"))
    )
    component = F.coalesce("root", "vec_id")
    return vectors.select("vec_id", F.when(F.col("vec_id").isNotNull(), _content()).alias("content")).join(classes, "content", "left").select(
        "vec_id", F.coalesce("more", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )
