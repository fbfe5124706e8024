"""Turn a table of documents into packed training sequences.

Each stage takes the session, the documents that the one before it kept, and the
folder of the other tables.  All but the last return the columns of
`documents`, further ones included, whatever their names.  Null texts count as
empty and stay null; equal rows are one document, of which one stays; rows without a doc_id stay,
as they can't be told apart; an empty table gives an empty result.  `run` writes each stage's result and reads it back, so a lost
executor costs only work of the current stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeaudit.llm import packing, quality, repeats, secrets, simhash
from citeaudit.runtime import materialize


BATCH = {  # what goes to a Python task at once: texts are long, and some very long
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """`stage` with the session's Arrow batches set to BATCH.

    The setting has to hold while the result is computed, so it outlasts the call; `run` puts the caller's back.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        for key, value in BATCH.items():
            spark.conf.set(key, value)
        return stage(spark, docs, folder)
    return run_stage


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the classifier, trained on `labels`, rejects."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.THRESHOLD)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


@in_small_batches
def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    had_text = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    left = repeats.remove_repeats(had_text)
    kept = left.where("not (text = '' and n_chars > 0) or text is null")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@in_small_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its place in a training sequence."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `documents`."""
    before = {key: spark.conf.get(key) for key in BATCH}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    try:
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return docs
