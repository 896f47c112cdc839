"""Prepare a document corpus for training a language model.

Each stage takes all documents that the one before kept and returns those it keeps, with
the same columns; the last adds the token ids.  Between stages the documents are written
as Parquet and read again, so a lost executor costs one stage at most.

Empty tables pass through all stages.  A null text counts as empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.llm import contamination, phrase_automata, pieces, quality, simhash
from demandlab.llm.queries import PIECE_MODEL
from demandlab.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier fitted on the labelled ones rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    described = materialize(quality.statistics(docs.select("doc_id", "text")), "text-statistics")
    return quality.keep_good(docs, quality.fit(described.join(labels, "doc_id")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with fingerprints up to three bits apart."""
    return simhash.one_per_group(docs, words_per_shingle=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 20 words or more that stood earlier in the corpus."""
    rest = tuple(x for x in docs.columns if x not in ("doc_id", "text"))
    cut = phrase_automata.without_repeats(docs, keep=rest)
    values = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*[values.get(x, F.col(f"rest.{x}")).alias(x) for x in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark passages."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of the model in the folder that ``TOKENIZER_DIR`` names."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.encode_texts(docs, model)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
