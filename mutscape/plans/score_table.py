"""Persistent current-score table fed by daily batches of delivered scores.

Layout under ``table_dir``:

``deltas/batch=<name>/``   the batch's validated rows, reduced to the latest row per variant and run
``quarantine/batch=<name>/`` the batch's invalid rows with their reason
``applied/batch=<name>/``  a one-row marker written after both folders above are complete
``withdrawn/<hash of the run>/`` a one-row record for each scoring run taken out of the table
``snapshots/snapshot=<n>/`` and ``snapshot_batches/`` a compacted copy of the table and the batches it holds

A batch is a day's rows as they stand. Its name is the day and a digest of the rows, so a day
that has received more rows since it was applied is a new batch and is applied again.
Applying a batch costs work proportional to the batch, not to the table. The current
table is the latest row per variant over all deltas (a max-of-struct aggregation, which
combines map-side). Because "latest wins" is idempotent and order-free, applying a batch
twice, or redoing a batch interrupted half-way (its folders are overwritten), leaves the
table as if each batch had been applied once. :func:`compact` folds the applied deltas
into a snapshot when they grow numerous; reads then take the snapshot plus newer deltas.

Because the latest row of every run is kept, not only the one that wins, :func:`withdraw` can take
a faulty run back out and the scores it had replaced return.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mutscape.functions.columns import strip_ws
from mutscape.session import materialize, new_scratch_path
from mutscape.sources.scores import CURRENT_COLUMNS, SCORE_COLUMNS, latest_per_variant, with_reason


def applied_batches(spark: SparkSession, table_dir: str) -> set[str]:
    try:
        rows = spark.read.schema("batch string").parquet(f"{table_dir}/applied").distinct().collect()
    except AnalysisException:
        return set()
    return {r.batch for r in rows}


def name_batches(score_rows: DataFrame, applied: set[str]) -> tuple[DataFrame, dict[str, str]]:
    """The rows with their ``day``, and the batch name of each day that isn't applied as it stands."""
    dated = score_rows.withColumn("day", F.coalesce(F.to_date("received_at").cast("string"), F.lit("undated")))
    digest = F.sum(F.xxhash64(*SCORE_COLUMNS).cast("decimal(38,0)")).cast("string")
    days = dated.groupBy("day").agg(F.concat_ws("_", "day", F.count(F.lit(1)), digest).alias("batch")).collect()
    return dated, {r.day: r.batch for r in days if r.batch not in applied}


def merge_daily_batches(score_rows: DataFrame, proteins: DataFrame, table_dir: str) -> DataFrame:
    """Apply every day of ``score_rows`` that is new or has changed and return the current table.

    All pending days are validated and reduced in one job, each into its own partition,
    written with dynamic partition overwrite so a redone batch replaces its own folders only.
    Markers are written last; a batch without a marker is redone on the next run.
    """
    spark = score_rows.sparkSession
    dated, pending = name_batches(score_rows, applied_batches(spark, table_dir))
    if pending:
        names = F.create_map(*[F.lit(x) for pair in sorted(pending.items()) for x in pair])
        rows = dated.where(F.col("day").isin(sorted(pending))).withColumn("batch", names[F.col("day")]).drop("day")
        checked = materialize(with_reason(rows, proteins), "checked-scores")

        def write(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{table_dir}/{name}")

        write(checked.filter(F.col("reason").isNotNull()).select(*SCORE_COLUMNS, "reason", "batch"), "quarantine")
        valid = checked.filter(F.col("reason").isNull()).withColumn("mutation", F.upper(strip_ws("mutation")))
        latest = latest_per_variant(valid.drop("reason"), extra_keys=("run_id", "batch"))
        write(latest, "deltas")
        # A file without rows keeps the columns known where no row has been valid so far.
        latest.drop("batch").limit(0).write.mode("overwrite").parquet(f"{table_dir}/deltas/batch=none")
        write(spark.createDataFrame([(b, b) for b in sorted(pending.values())], "name string, batch string"), "applied")
    return current(spark, table_dir)


def _latest_snapshot(spark: SparkSession, table_dir: str):
    """The newest snapshot's id and the batches folded into it, or (None, set())."""
    try:
        folded = spark.read.parquet(f"{table_dir}/snapshot_batches").select("snapshot", "batch").collect()
    except AnalysisException:
        return None, set()
    if not folded:
        return None, set()
    latest = max(r.snapshot for r in folded)
    return latest, {r.batch for r in folded if r.snapshot == latest}


def current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current score per variant: the newest snapshot plus the applied deltas it lacks."""
    return latest_per_variant(_history(spark, table_dir)).select(*CURRENT_COLUMNS)


def withdraw(spark: SparkSession, table_dir: str, run_id: str) -> DataFrame:
    """Take a scoring run out of the table and return the table as it is then.

    Afterwards the table is as if the run had never delivered a row: each variant whose score
    came from it falls back to the best remaining one. The run stays out, also with rows that it
    delivers later. Only one small record is written, so a withdrawal is done or not done, and
    repeating it changes nothing. The next :func:`compact` leaves the run's rows behind.
    """
    record = spark.createDataFrame([(run_id,)], "run_id string")
    record.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/withdrawn/{hashlib.sha256(run_id.encode()).hexdigest()}")
    return current(spark, table_dir)


def compact(spark: SparkSession, table_dir: str) -> int:
    """Fold every applied batch into a new snapshot, so reads stop scanning old deltas.

    The snapshot holds the full winning rows of each run, so it can stand in for the deltas it folds;
    its folded batches are recorded after the rows are complete. Returns the snapshot id.
    Nothing is deleted: older snapshots and deltas stay in place.
    """
    done = applied_batches(spark, table_dir)
    previous, _ = _latest_snapshot(spark, table_dir)
    snapshot = (previous or 0) + 1
    rows = latest_per_variant(_history(spark, table_dir), extra_keys=("run_id",))
    rows.write.mode("overwrite").parquet(f"{table_dir}/snapshots/snapshot={snapshot}")
    spark.createDataFrame([(snapshot, d) for d in sorted(done)], "snapshot int, batch string").write.mode(
        "overwrite"
    ).parquet(f"{table_dir}/snapshot_batches/part={snapshot}")
    return snapshot


def _history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's latest rows per variant, repeated over batches, without withdrawn runs."""
    done = applied_batches(spark, table_dir)
    snapshot, folded = _latest_snapshot(spark, table_dir)
    rows = spark.read.parquet(f"{table_dir}/deltas").filter(F.col("batch").isin(sorted(done - folded))).drop("batch")
    if snapshot is not None:
        rows = spark.read.parquet(f"{table_dir}/snapshots/snapshot={snapshot}").unionByName(rows)
    try:
        gone = spark.read.option("recursiveFileLookup", True).parquet(f"{table_dir}/withdrawn").distinct()
    except AnalysisException:
        return rows
    return rows.join(gone, "run_id", "left_anti")


def score_table_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivered scores day by day into a fresh persistent table."""
    return _merged_table(spark, tables_dir)[0]


def _merged_table(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    from mutscape.plans.queries import proteins_of, table

    table_dir = new_scratch_path(spark, "score-table")
    return merge_daily_batches(table(spark, tables_dir, "score_rows"), proteins_of(spark, tables_dir), table_dir), table_dir


def withdraw_run(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Withdraw a run from the merged score table; by default the one that computed scores last."""
    from mutscape.plans.queries import table

    _, table_dir = _merged_table(spark, tables_dir)
    if run_id is None:
        last = table(spark, tables_dir, "score_rows").agg(F.max(F.struct("scored_at", "run_id")).alias("last")).first().last
        if last is None:
            return current(spark, table_dir)
        run_id = last.run_id
    return withdraw(spark, table_dir, run_id)
