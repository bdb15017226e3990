"""The text operators applied to whole tables, one function per job.

Each takes a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mutscape.llm import decontaminate, filter_audit, jaccard, language, main_text, neighbours, pieces, quality, secrets, shards, token_counts, toxicity
from mutscape.llm.common import crc_remainder
from mutscape.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the ids is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = crc_remainder(F.col("doc_id"), 4) == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.identify_language(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the ids is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = crc_remainder(F.col("doc_id"), 5) == 0
    model = toxicity.learn_toxicity(docs, labels.where(~held_out))
    found = toxicity.score_toxicity(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int")
    return found.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in every document, with counts and a digest of the base kinds."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = _joined(F.filter("spans", lambda s: s["kind"].isin(kinds)))
    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(base, 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles agree in nine of ten members."""
    return jaccard.similar_texts(_table(spark, folder, "documents"), words=3, percent=90)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of ten words that documents share with benchmark items."""
    found = decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )


def pieces_of_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece model and check that decoding gives it back.

    The model defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(_table(spark, folder, "documents"), model_file)


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article of every web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def tokens_of_documents(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Count every document's tokens before and after its secrets are hidden.

    The vocabulary defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_tokens(_table(spark, folder, "documents"), rank_file, secrets.redactions)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a scorer learnt from rules of thumb alone."""
    docs = _table(spark, folder, "documents")
    found = quality.score_quality(docs, quality.learn_quality(docs))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def shards_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards of near equal bytes, equal texts in the same shard."""
    found = shards.shard_texts(_table(spark, folder, "documents"), 16)
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def filter_orders_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes per language, in every order of the filters."""
    cells = filter_audit.count_failures(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_audit.audit_filters(materialize(cells, "failure-counts"), filter_audit.TEXT_FILTERS)
