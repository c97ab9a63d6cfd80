"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longer texts are left out of a training sample; scoring has no such limit.
MAX_SAMPLE_CHARS = 50_000


def part_of_key(key: str, parts: int):
    """Which of so many equal parts a row belongs to, by the CRC of its key as text; 0 for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, parts: int = 5) -> pa.Table:
    """At most ``rows`` documents with their label (0 or 1), as columns text and label.

    Only documents outside part 0 of ``parts`` are taken, so that part 0 is left to measure a classifier. Rows come in
    the order of a hash of their key, so the same tables give the same sample. Rows without a text or a label are
    left out; a key with several labels has the largest.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & (part_of_key("doc_id", parts) != 0))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.where(F.length("text") <= MAX_SAMPLE_CHARS).select("doc_id", "text")
    found = texts.join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"])
    return found.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("text", "label").toArrow()
