"""Hard negatives: rows of other labels that come close to an anchor, but not as close as one of its positives.

Every row's angles to a few reference directions are kept. By the triangle inequality they bound its angle to any anchor,
and the vectors' lengths turn that into bounds of the inner product. Exact scores are computed only for rows and anchors
whose bounds overlap the scores that are looked for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lojaflow.sources.store import checkpoint_root

#: Reference directions of a task.
DIRECTIONS = 8
#: Components of vectors that a task holds, of rows and of anchors each, about.
HELD = 4_000_000
#: Anchors that are scored at once, and rows that lie close together and are bounded as one.
ANCHORS, ROWS = 1024, 512
#: For rounding: added to angles, and as a share to products of lengths.
SLACK = 1e-6
#: Whole numbers up to this one are exact in double precision.
EXACT = 2.0**53
#: Below every score.
NONE = np.iinfo(np.int64).min + 1


def _distinct(side: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors in whole numbers, one row for each id, and the rows' places in the table."""
    ids, labels, ties = (side.column(name).to_numpy() for name in ("vec_id", "label", "tie"))
    order = np.lexsort((ties, labels, ids))
    order = order[np.append(True, np.diff(ids[order]) != 0)]
    values = side.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids[order], labels[order], np.floor(scale * values.astype(float).reshape(len(ids), -1)[order]), order


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 that lie far from each other. Any would give right bounds, those near groups give narrow ones."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors[lengths > 0] / lengths[lengths > 0, None]
    chosen = units[:1]
    nearest = np.full(len(units), -np.inf)
    while 0 < len(chosen) < DIRECTIONS:
        nearest = np.maximum(nearest, units @ chosen[-1])
        chosen = np.append(chosen, units[[nearest.argmin()]], axis=0)
    return chosen if len(chosen) else np.zeros((1, vectors.shape[1]))


def _angles(vectors: np.ndarray, lengths: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ directions.T / np.where(lengths > 0, lengths, 1)[:, None], -1, 1))


def _score_bounds(angles: np.ndarray, lengths: np.ndarray, of_rows: np.ndarray, row_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product that each anchor can have with any of some rows, by their angles."""
    low, high = of_rows.min(axis=0), of_rows.max(axis=0)
    least = np.maximum(np.maximum(angles - high, low - angles).max(axis=1) - SLACK, 0)
    most = np.minimum(np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1) + SLACK, np.pi)
    products = lengths[:, None] * np.array([row_lengths.min(), row_lengths.max()])
    slack = SLACK * products[:, 1]
    return (np.cos(most)[:, None] * products).min(axis=1) - slack, (np.cos(least)[:, None] * products).max(axis=1) + slack


def _closest(k: int, same_label: bool, scale: int) -> Callable:
    def closest(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """The k rows of highest score within each window of each anchor: (anchor, place, vec_id, score)."""
        if not rows.num_rows or not anchors.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("anchor", "place", "vec_id", "score")})
        ids, labels, vectors, _ = _distinct(rows, scale)
        anchor_ids, anchor_labels, anchor_vectors, chosen = _distinct(anchors, scale)
        if max(np.abs(x).max(initial=0) for x in (vectors, anchor_vectors)) ** 2 * vectors.shape[1] >= EXACT:
            vectors, anchor_vectors = vectors.astype(np.int64), anchor_vectors.astype(np.int64)
        lengths, anchor_lengths = (np.linalg.norm(x.astype(float), axis=1) for x in (vectors, anchor_vectors))
        directions = _directions(vectors[:: max(1, len(vectors) // 1000)].astype(float))
        angles, anchor_angles = _angles(vectors, lengths, directions), _angles(anchor_vectors, anchor_lengths, directions)
        near = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(near)), near], near))
        windows = anchors.column("windows").combine_chunks().take(pa.array(chosen))
        counts = windows.value_lengths().to_numpy()
        low, high = (windows.flatten().field(name).to_numpy() for name in ("low", "high"))
        first = np.append(0, np.cumsum(counts))
        owners = np.repeat(np.arange(len(counts)), counts)
        best_scores, best_ids = np.full((len(owners), k), NONE), np.zeros((len(owners), k), np.int64)
        for a in range(0, len(counts), ANCHORS):
            block = slice(a, min(a + ANCHORS, len(counts)))
            for b in range(0, len(order), ROWS):
                tile = order[b : b + ROWS]
                least, most = _score_bounds(anchor_angles[block], anchor_lengths[block], angles[tile], lengths[tile])
                window = np.arange(first[block.start], first[block.stop])
                owner = owners[window]
                overlaps = (most[owner - a] >= np.maximum(low, best_scores[:, -1])[window]) & (least[owner - a] <= high[window])
                window, owner = window[overlaps], owner[overlaps]
                scored, which = np.unique(owner, return_inverse=True)
                scores = (anchor_vectors[scored] @ vectors[tile].T)[which]
                last = best_scores[window, -1:]
                found = (anchor_labels[owner, None] == labels[tile]) == same_label
                found &= (scores >= low[window, None]) & (scores <= high[window, None]) & (anchor_ids[owner, None] != ids[tile])
                found &= (scores > last) | ((scores == last) & (ids[tile] < best_ids[window, -1:]))
                i, j = np.nonzero(found)
                _keep_best(best_scores, best_ids, window[i], scores[i, j].astype(np.int64), ids[tile[j]])
        window, rank = np.nonzero(best_scores != NONE)
        return pa.table({"anchor": anchor_ids[owners[window]], "place": window - first[owners[window]], "vec_id": best_ids[window, rank], "score": best_scores[window, rank]})

    return closest


def _keep_best(best_scores: np.ndarray, best_ids: np.ndarray, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Put new rows in their places among the best ones of their windows."""
    k = best_scores.shape[1]
    changed = np.unique(windows)
    windows = np.concatenate([np.repeat(changed, k), windows])
    scores, ids = np.concatenate([best_scores[changed].ravel(), scores]), np.concatenate([best_ids[changed].ravel(), ids])
    order = np.lexsort((ids, -scores, windows))
    start = np.searchsorted(windows[order], changed)
    kept = order[start[:, None] + np.arange(k)]
    best_scores[changed], best_ids[changed] = scores[kept], ids[kept]


def _search(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], closest: Callable, k: int) -> DataFrame:
    """For each of an anchor's windows of scores, its k best rows, ranked from 1.

    Rows and anchors are dealt to so many blocks, and each task compares one block of either side.
    """

    def dealt(side: DataFrame, own: int) -> DataFrame:
        others = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        side = side.withColumn(keys[1 + own], F.pmod(F.hash("vec_id"), F.lit(blocks[own]))).withColumn(keys[2 - own], others)
        return side.toDF(*side.columns)  # both sides come from the same rows; this tells their columns apart

    keys = ["width", "row_block", "anchor_block"]
    found = dealt(rows, 0).groupBy(*keys).cogroup(dealt(anchors, 1).groupBy(*keys)).applyInArrow(closest, "anchor long, place long, vec_id long, score long")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, near: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Hard negatives for every anchor and each of its positives: anchor_id, positive_id, rank, negative_id and both scores.

    rows have a vec_id, a label (whole numbers) and an embedding; ``is_anchor`` tells the anchors among them. Components x become
    floor(scale * x), and a row's score is its inner product with the anchor, which must fit 64 bits. Higher scores come
    first, equal ones by vec_id. An anchor's positives are its first other rows of the same label; their negatives are
    the first rows of other labels whose score is ``near`` so many per cent of the positive's score, both included.

    Rows without an id, a label or a vector, and those with null or non-finite components, take no part. Vectors are
    compared with those of the same size. Of several rows with one id, that of the smallest label counts. Anchors
    without positives or negatives have no row.
    """
    checkpoint_root(rows.sparkSession)
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fine, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.col("embedding").alias("vector"),
        F.xxhash64("embedding").alias("tie"),
        F.size("embedding").alias("width"),
        is_anchor.alias("is_anchor"),
    )
    anchors = usable.where("is_anchor")
    total = usable.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"), F.coalesce(F.max("width"), F.lit(0)).alias("width")).first()
    blocks = tuple(1 + n * total.width // HELD for n in (total.rows, total.anchors))
    blocks = max(blocks[0], 2 * rows.sparkSession.sparkContext.defaultParallelism), blocks[1]

    window = "array(struct({} as low, {} as high)) as windows"
    anywhere = anchors.selectExpr("*", window.format(NONE, -NONE))
    chosen = _search(usable, anywhere, blocks, _closest(positives, True, scale), positives).checkpoint()
    low, high = (f"cast({way}(cast(score as decimal(20)) * {share} / 100) as bigint)" for way, share in zip(("ceil", "floor"), near))
    wanted = chosen.selectExpr("anchor", f"struct(rank, {low} as low, {high} as high) as wanted").groupBy("anchor").agg(F.array_sort(F.collect_list("wanted")).alias("windows"))
    within = anchors.join(wanted, F.col("vec_id") == wanted.anchor).drop("anchor")
    found = _search(usable, within, blocks, _closest(negatives, False, scale), negatives)
    pairs = chosen.select("anchor", (F.col("rank") - 1).cast("long").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
