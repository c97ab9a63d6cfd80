"""Runnable jobs: each reads <data_dir>/<table>.parquet and returns a DataFrame."""

from __future__ import annotations

import os

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojaflow.llm import language_model
from lojaflow.llm.hard_negatives import hard_negatives
from lojaflow.llm.labelled import labelled_sample, part_of_key
from lojaflow.llm.leaks import build_index, find_leaks
from lojaflow.llm.licenses import scan_licenses
from lojaflow.llm.near_copies import near_copies
from lojaflow.llm.pages import extract_text
from lojaflow.llm.phrases import collocations
from lojaflow.llm.pieces import encode_and_decode, load_pieces
from lojaflow.llm.quality import fit_quality, score_quality
from lojaflow.llm.quality_rules import fit_ratios, judge
from lojaflow.llm.secrets import FORMATS, find_secrets, fit_random_strings, secret_samples
from lojaflow.llm.toxicity import fit_toxicity, score_toxicity
from lojaflow.llm.vectors import near_vectors

#: Labelled documents that a classifier, or the trusted side of the quality rules, is fitted on, at most.
QUALITY_SAMPLE, TOXICITY_SAMPLE, TRUSTED_SAMPLE = 3_000, 6_000, 6_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _decided(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        (part_of_key("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out (not used for fitting), score and the decision at 0.5."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(labelled_sample(docs, _table(spark, data_dir, "labels"), "toxic", TOXICITY_SAMPLE))
    return _decided(score_toxicity(docs, model), 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out (not used for fitting), score and the decision at 0.3."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    net = fit_quality(labelled_sample(docs, _table(spark, data_dir, "labels"), "quality", QUALITY_SAMPLE))
    return _decided(score_quality(docs, net), 0.3)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules say of every document, trusting those labelled as good; see judge for the columns."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labelled = labelled_sample(docs, _table(spark, data_dir, "labels"), "quality", TRUSTED_SAMPLE)
    trusted = labelled.filter(pc.equal(labelled.column("label"), 1)).column("text")
    return judge(docs, fit_ratios(docs, trusted)).select("doc_id", "rules.*")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together; see collocations for the columns."""
    return collocations(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars."""
    return extract_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document; see scan_licenses for the columns."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def _listed(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: doc_id, how many of each stated format, a digest of their places, and all places."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_random_strings(secret_samples(docs)))
    kinds = F.transform("base_spans", lambda span: span["kind"])
    counts = [
        (F.size("base_spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, _, _ in FORMATS
    ]
    return found.select("doc_id", *counts, F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: doc_id, class_id (smallest doc_id of the class) and kept."""
    return near_copies(_table(spark, data_dir, "documents"))


def vector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings with equal labels; see near_vectors for the columns."""
    return near_vectors(_table(spark, data_dir, "embeddings"))


def vector_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every 50th embedding; see hard_negatives for the columns.

    Every seventh vector takes the next of the ten labels, so that some close vectors have different labels.
    """
    rows = _table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 50 == 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document; see find_leaks for the columns. Clean documents have no row."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, build_index(docs, _table(spark, data_dir, "benchmark")))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a model of nine tenths of them; held_out marks the other tenth."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = part_of_key("doc_id", 10) == 0
    model = language_model.train(docs.where(~held_out))
    scored = language_model.score(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "lm.n_tokens", "lm.n_known", F.lit(model.totals["tokens"]).cast("long").alias("train_tokens"), "lm.base_score", "lm.score"
    )


def piece_file() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: doc_id, pieces (ids), n_pieces, the decoded text, and whether it is equal."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = encode_and_decode(docs, load_pieces(piece_file()))
    equal = (F.col("restored") == F.col("text")).alias("restored")
    return found.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("restored").alias("text"), equal)
