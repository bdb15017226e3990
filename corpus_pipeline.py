"""Prepare a corpus for training: drop toxic, repeated and leaked texts, hide secrets, encode.

Every stage takes (spark, docs, tables folder) and works on what the one before kept. ``run``
stores each stage's result in the shared scratch folder and goes on from the stored table. Tables that
a stage stored on the way are deleted then.
"""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutscape.llm import decontaminate, jaccard, pieces, secrets, toxicity
from mutscape.session import keep_last_table, materialize


def _without(docs: DataFrame, found: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents but for those that ``found`` gives, known by their column ``row_key``.

    It is a hash of id and text, because ids may be missing or repeated. The keys are stored first, so
    that Spark knows their size: as long as they are few, the texts stay where they are.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    keys = materialize(found(keyed).select("row_key").distinct(), "left-out")
    return keyed.join(keys, "row_key", "left_anti").drop("row_key")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents with a toxicity score of at least 0.5."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, lambda keyed: toxicity.score_toxicity(keyed, model, "row_key").where("score >= 0.5"))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four in five of its five-word shingles."""
    return jaccard.keep_one_of_similar(docs, words=5, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, lambda keyed: decontaminate.find_leaks(keyed, items, "row_key").where("n_hit > 0"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts into SentencePiece ids."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar texts", drop_similar),
    ("benchmark leaks", drop_leaks),
    ("secrets", hide_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        with keep_last_table(spark):
            docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
