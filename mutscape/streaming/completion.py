"""Tell from arriving scores when each protein is fully scored.

Every protein has a state of its own: which of its variants have arrived, and when each first did. A
batch only touches the proteins whose rows it holds. Their new standing is written to a folder for
that batch. State and progress are kept in a checkpoint, so a batch that is repeated after a stop
starts from the same state and writes the same folder again: no announcement is lost or made twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from mutscape.functions.alphabet import AMINO_ACIDS
from mutscape.functions.columns import canonical_count
from mutscape.sources.scores import with_reason
from mutscape.streaming.score_stream import SCORE_ROW_SCHEMA

STANDING = "protein_id string, expected bigint, scored bigint, first bigint, last bigint, announced boolean"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _count_variants(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a batch's variants to a protein's state and give its new standing."""
    variants, times = (np.frombuffer(part, np.int64) for part in (state.get if state.exists else (b"", b"")))
    known, expected = len(variants), 0
    for batch in batches:
        expected = int(batch.expected.iloc[0])
        variants, times = np.append(variants, batch.variant.to_numpy(np.int64)), np.append(times, batch.micros.to_numpy(np.int64))
    order = np.lexsort((times, variants))
    variants, first = np.unique(variants[order], return_index=True)
    times = times[order][first]
    state.update((variants.tobytes(), times.tobytes()))
    complete = len(variants) == expected
    yield pd.DataFrame(
        {
            "protein_id": [key[0]], "expected": [expected], "scored": [len(variants)], "first": [times.min()],
            "last": [times.max()], "announced": [complete and known < expected],
        }
    )


def follow_completion(
    spark: SparkSession, source_dir: str, proteins: DataFrame, out_dir: str, files_per_batch: int = 1, schema: StructType = SCORE_ROW_SCHEMA
) -> DataFrame:
    """Consume the score files in ``source_dir`` that are new and return each protein's standing.

    A variant counts from its first valid row on. Rows are never too late. ``out_dir`` keeps the
    standings and the checkpoint; run it again there to go on.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    expected = proteins.select("protein_id", (canonical_count("sequence").cast("long") * 19).alias("expected"))
    letter = F.instr(F.lit(AMINO_ACIDS), F.col("mut_aa"))
    valid = with_reason(stream, proteins).where("reason IS NULL").join(expected, "protein_id").select(
        "protein_id",
        "expected",
        (F.col("position").cast("long") * 32 + letter).alias("variant"),
        F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, received_at)").alias("micros"),
    )
    standing = valid.groupBy("protein_id").applyInPandasWithState(
        _count_variants, STANDING, "variants binary, times binary", "update", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/standings/batch={batch_id}")

    query = standing.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return standings(spark, out_dir)


def _written(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(f"{STANDING}, batch long").parquet(f"{out_dir}/standings")


def standings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per protein with a score: how many of its variants have one, since when, and when it was complete."""
    last = _written(spark, out_dir).groupBy("protein_id").agg(F.max_by(F.struct("expected", "scored", "first", "last"), "batch").alias("s"))

    def time(micros: str) -> F.Column:
        return F.expr(f"timestampadd(MICROSECOND, {micros}, {EPOCH})")

    return last.select("protein_id", "s.*").select(
        "protein_id", "expected", "scored", time("first").alias("first_at"),
        F.when(F.col("scored") == F.col("expected"), time("last")).alias("completed_at"),
    )


def announcements(spark: SparkSession, out_dir: str) -> DataFrame:
    """The proteins in the order in which they became complete: protein_id and the batch that did it."""
    return _written(spark, out_dir).where("announced").select("protein_id", "batch").orderBy("batch", "protein_id")
