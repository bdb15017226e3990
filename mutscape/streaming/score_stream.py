"""Continuously maintained current-score table from score rows arriving as a stream.

Rows are validated against the static protein table (a stream-static join). The valid rows of
a micro-batch are written to an update folder keyed by batch id (rewriting the same folder on
retry). The current table is, of all updates of a variant, the row that wins by
``(scored_at, received_at, file_name, line_no)``, so rows are brought together by variant once
and not in every batch. A row arriving late still replaces an older score, and nothing
is dropped for lateness. No state is carried from batch to batch, so a batch costs what its
own rows cost, however many variants have a score. Invalid rows go to a
Parquet quarantine sink. Both queries keep their progress in checkpoint folders, so a
restarted job resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mutscape.operators.ranking import labelled
from mutscape.sources.scores import (
    CURRENT_COLUMNS,
    SCORE_COLUMNS,
    latest_per_variant,
    with_reason,
)

SCORE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("protein_id", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("wt_aa", T.StringType()),
        T.StructField("mut_aa", T.StringType()),
        T.StructField("mutation", T.StringType()),
        T.StructField("saprot_score", T.DoubleType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def _write_updates(updates_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/batch={batch_id}")

    return write


def run_current_score_stream(
    spark: SparkSession,
    source_dir: str,
    proteins: DataFrame,
    out_dir: str,
    files_per_batch: int = 1,
    schema: T.StructType = SCORE_ROW_SCHEMA,
) -> DataFrame:
    """Consume every file in ``source_dir`` (Parquet score rows) and return the current table.

    ``out_dir`` receives ``updates/``, ``quarantine/`` and the two checkpoint folders.
    Runs with an available-now trigger, so it processes what is there in micro-batches of
    ``files_per_batch`` files and stops; run it again (same ``out_dir``) to pick up files
    that arrived since.
    """
    stream = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    )
    checked = with_reason(stream, proteins)
    valid = checked.filter(F.col("reason").isNull()).select(*[labelled(c) for c in SCORE_COLUMNS])
    current_q = (
        valid.writeStream.foreachBatch(_write_updates(f"{out_dir}/updates"))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/current")
        .trigger(availableNow=True)
        .start()
    )
    quarantine_q = (
        checked.filter(F.col("reason").isNotNull())
        .select(*SCORE_COLUMNS, "reason")
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    current_q.awaitTermination()
    quarantine_q.awaitTermination()
    return current_table(spark, out_dir)


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current score per variant from the stream's update folders."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    return latest_per_variant(updates).select(*CURRENT_COLUMNS)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine")

