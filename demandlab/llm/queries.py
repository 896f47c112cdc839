"""The corpus operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.llm import (
    alignment,
    contamination,
    mixture,
    phrase_automata,
    pieces,
    quality,
    search,
    sharding,
    simhash,
    suffix_columns,
    toxicity,
)
from demandlab.session import materialize

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_SPEC = "byte_bpe_50k.json"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, root)).select("doc_id", "fingerprint", "component_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen training shards of near equal bytes."""
    return sharding.shard_by_size(_documents(spark, root)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def piece_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document encoded with the model in ``TOKENIZER_DIR``."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.encoding_digests(_documents(spark, root), model)


def _labels(spark: SparkSession, root: str, label: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col(label).alias("label"))


def _fold(folds: int):
    """Fold of a document by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; one fold in five is never learned from."""
    held = _fold(5) == 0
    described = materialize(quality.statistics(_documents(spark, root)), "text-statistics")
    labelled = described.join(_labels(spark, root, "quality"), "doc_id").where(~held)
    scored = quality.score(described, quality.fit(labelled))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document with its nearest examples; one fold in four is never learned from."""
    held = _fold(4) == 2
    scored = toxicity.score_toxicity(_documents(spark, root), _labels(spark, root, "toxic").where(~held))
    return scored.select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence"
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and whether they are a twentieth or more."""
    judged = contamination.contamination(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 50-byte strings that earlier documents hold."""
    cut = suffix_columns.without_repeats(_documents(spark, root))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 20-word passages that started earlier."""
    cut = phrase_automata.without_repeats(_documents(spark, root))
    words = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def item_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search.ranked_search(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """A training mix of one and a half times the corpus, its sources weighed 3, 1 and 2 in turn."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixture.mix_sources(docs).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer in ``TOKENIZER_DIR`` match in every document."""
    read = lambda name: pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], name))
    aligned = alignment.align_tokens(_documents(spark, root), read(BYTE_SPEC), read(PIECE_MODEL))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)
