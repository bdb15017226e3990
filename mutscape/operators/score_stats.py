"""Summaries of delivered and current substitution scores.

Every summary is a grouped aggregation whose functions combine partially on the map
side (count, sum, min, max, max-of-struct, HyperLogLog, quantile sketches), so a hot
key (one run, one protein, one file) never moves all of its rows through one task.
Distinct counts are computed as two-level aggregations for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutscape.functions.columns import canonical_count, score_sort_key
from mutscape.sources.scores import SCORE_COLUMNS, VARIANT_KEY, winner_struct

DAY_SECONDS = 86_400
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def protein_score_profile(current: DataFrame, below: float = -2.0) -> DataFrame:
    """Per protein with scores: count, min, mean, max and the count below ``below``."""
    s = F.col("saprot_score")
    return current.groupBy("protein_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_variants"),
        F.min(s).alias("min_score"),
        F.avg(s).alias("mean_score"),
        F.max(s).alias("max_score"),
        F.count(F.when(s < F.lit(below), True)).cast("long").alias("n_below"),
    )


def position_tolerance(current: DataFrame) -> DataFrame:
    """Per (protein, position): substitution count, mean/min/max score, worst substitution."""
    s = F.col("saprot_score")
    agg = current.groupBy("protein_id", "position").agg(
        F.min("wt_aa").alias("wt_aa"),
        F.count(F.lit(1)).cast("int").alias("n"),
        F.avg(s).alias("mean_score"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
        F.min(F.struct(score_sort_key(s).alias("k"), F.col("mut_aa"))).alias("_worst"),
    )
    return agg.select(
        "protein_id", "position", "wt_aa", "n", "mean_score", "min_score", "max_score",
        F.col("_worst.mut_aa").alias("worst_mut"),
    )


def substitution_matrix(current: DataFrame) -> DataFrame:
    """Per (wt_aa, mut_aa) pair: count, mean and sample standard deviation of scores."""
    s = F.col("saprot_score")
    return current.groupBy("wt_aa", "mut_aa").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(s).alias("mean_score"),
        F.stddev_samp(s).alias("stddev_score"),
    )


def score_histogram(current: DataFrame, width: float = 0.5) -> DataFrame:
    """Counts of scores in half-open bins ``[bin_low, bin_low + width)``."""
    bin_low = F.floor(F.col("saprot_score") / F.lit(width)) * F.lit(width)
    return current.groupBy(bin_low.cast("double").alias("bin_low")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def score_quantiles(current: DataFrame, qs=QUANTILES, accuracy: int = 20_000) -> DataFrame:
    """Approximate score quantiles from a mergeable sketch; rank error at most M / accuracy."""
    arr = F.percentile_approx("saprot_score", list(qs), accuracy)
    one = current.agg(arr.alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("score"))
    return one.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.score").alias("score")
    )


def distinct_variants_approx(score_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run, an estimate of its distinct variants (HyperLogLog++, relative error ``rsd``)."""
    key = F.xxhash64("protein_id", "position", "mut_aa")
    return score_rows.groupBy("run_id").agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("variants")
    )


def confidence_bands(current: DataFrame, residues: DataFrame) -> DataFrame:
    """Mean score per structure-confidence band of the scored residue."""
    p = F.col("plddt")
    band = (
        F.when(p < 50, "very_low").when(p < 70, "low").when(p < 90, "confident").when(p.isNotNull(), "very_high")
    )
    joined = current.select("protein_id", "position", "saprot_score").join(
        residues.select("protein_id", "position", band.alias("band")), ["protein_id", "position"]
    ).filter(F.col("band").isNotNull())
    per_protein = joined.groupBy("band", "protein_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("saprot_score").alias("_s")
    )
    return per_protein.groupBy("band").agg(
        F.sum("_n").cast("long").alias("variants"),
        F.count(F.lit(1)).cast("long").alias("proteins"),
        (F.sum("_s") / F.sum("_n")).alias("mean_score"),
    )


def score_file_integrity(score_rows: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct and repeated line numbers, gaps and runs."""
    # Lines are marked in words of 64 bits, so that a task holds one row for 64 lines of a file.
    line = F.col("line_no").cast("long")
    per_run = score_rows.withColumn("_word", F.shiftright(line, 6)).groupBy("file_name", "_word", "run_id").agg(
        F.count(F.lit(1)).alias("_c"),
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(line_no, 64) AS int))")).alias("_bits"),
        F.max(line).alias("_max"),
    )
    per_word = per_run.groupBy("file_name", "_word").agg(
        F.sum("_c").alias("_c"), F.bit_or("_bits").alias("_bits"), F.max("_max").alias("_max")
    )
    from_2 = F.when(F.col("_word") > 0, F.col("_bits")).when(F.col("_word") == 0, F.col("_bits").bitwiseAND(F.lit(~3)))
    lines = per_word.groupBy("file_name").agg(
        F.sum("_c").cast("long").alias("rows"),
        F.sum(F.coalesce(F.bit_count("_bits"), F.lit(1))).cast("long").alias("distinct_lines"),
        F.max("_max").alias("max_line"),
        F.sum(F.coalesce(F.bit_count(from_2), F.lit(0))).cast("long").alias("_from2"),
    )
    runs = per_run.select("file_name", "run_id").distinct().groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("runs")
    )
    return lines.join(runs, "file_name").select(
        "file_name",
        "rows",
        "distinct_lines",
        (F.col("rows") - F.col("distinct_lines")).alias("repeated"),
        "max_line",
        (F.greatest(F.col("max_line") - 1, F.lit(0)) - F.col("_from2")).cast("long").alias("missing"),
        "runs",
    )


def run_summary(score_rows: DataFrame) -> DataFrame:
    """Per scoring run: delivered rows, proteins, NULL scores, exact repeats and time span."""
    exact = score_rows.groupBy(*SCORE_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_protein = exact.groupBy("run_id", "protein_id").agg(
        F.sum("_c").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("saprot_score").isNull(), F.col("_c")).otherwise(0)).alias("_nulls"),
        F.min("scored_at").alias("_first"),
        F.max("scored_at").alias("_last"),
        F.max("received_at").alias("_recv"),
    )
    return per_protein.groupBy("run_id").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("proteins"),
        F.sum("_nulls").cast("long").alias("null_scores"),
        (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("repeated_rows"),
        F.min("_first").alias("first_scored"),
        F.max("_last").alias("last_scored"),
        F.max("_recv").alias("last_received"),
    )


def late_arrivals(score_rows: DataFrame, lag_seconds: int = DAY_SECONDS) -> DataFrame:
    """Per run and calendar day of scoring: rows, rows later than ``lag_seconds``, max lag."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("scored_at"), F.col("received_at"))
    return score_rows.groupBy("run_id", F.to_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(lag_us > F.lit(lag_seconds * 1_000_000), True)).cast("long").alias("late"),
        F.floor(F.max(lag_us) / F.lit(1_000_000)).cast("long").alias("max_lag_s"),
    )


def rescore_drift(valid: DataFrame) -> DataFrame:
    """Variants with two or more distinct computation times: first vs latest score."""
    versions = valid.groupBy(*VARIANT_KEY, "scored_at").agg(
        F.max(winner_struct("saprot_score", "run_id")).alias("_w")
    )
    per_variant = versions.groupBy(*VARIANT_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.min(F.struct("scored_at", F.col("_w.saprot_score").alias("s"))).alias("_first"),
        F.max(F.struct("scored_at", F.col("_w.saprot_score").alias("s"), F.col("_w.run_id").alias("r"))).alias("_last"),
    )
    return per_variant.filter(F.col("n_versions") >= 2).select(
        *VARIANT_KEY,
        "n_versions",
        F.col("_first.s").alias("first_score"),
        F.col("_last.s").alias("last_score"),
        (F.col("_last.s") - F.col("_first.s")).alias("delta"),
        F.col("_last.r").alias("last_run"),
    )


def run_score_agreement(valid: DataFrame) -> DataFrame:
    """Per pair of runs sharing variants: shared count, mean/max absolute difference, Pearson r.

    Each run contributes one row per variant (its latest valid score), so a variant pairs
    only the runs that scored it.
    """
    per_run = valid.groupBy("run_id", *VARIANT_KEY).agg(
        F.max(winner_struct("saprot_score")).alias("_w")
    ).select("run_id", *VARIANT_KEY, F.col("_w.saprot_score").alias("score"))
    a = per_run.select(F.col("run_id").alias("run_a"), *VARIANT_KEY, F.col("score").alias("sa"))
    b = per_run.select(F.col("run_id").alias("run_b"), *VARIANT_KEY, F.col("score").alias("sb"))
    pairs = a.join(b, VARIANT_KEY).filter(F.col("run_a") < F.col("run_b"))
    diff = F.abs(F.col("sa") - F.col("sb"))
    return pairs.groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).cast("long").alias("shared"),
        F.avg(diff).alias("mean_abs_diff"),
        F.max(diff).alias("max_abs_diff"),
        # Null where all of a run's shared scores are equal, or where there is only one.
        F.try_divide(F.covar_pop("sa", "sb"), F.stddev_pop("sa") * F.stddev_pop("sb")).alias("pearson"),
    )


def score_coverage(proteins: DataFrame, current: DataFrame) -> DataFrame:
    """Per protein: expected substitutions (19 per canonical residue), scored, coverage."""
    expected = proteins.select(
        "protein_id", (canonical_count("sequence").cast("long") * 19).alias("expected")
    )
    scored = current.groupBy("protein_id").agg(F.count(F.lit(1)).cast("long").alias("scored"))
    joined = expected.join(scored, "protein_id", "left").withColumn(
        "scored", F.coalesce("scored", F.lit(0)).cast("long")
    )
    return joined.select(
        "protein_id",
        "expected",
        "scored",
        F.when(F.col("expected") > 0, F.col("scored") / F.col("expected")).alias("coverage"),
        (F.col("scored") == F.col("expected")).alias("complete"),
    )


def unscored_variants(variants: DataFrame, current: DataFrame, proteins: DataFrame) -> DataFrame:
    """Enumerated variants without a current score, with their protein's input order."""
    missing = variants.join(current.select(*VARIANT_KEY), VARIANT_KEY, "left_anti")
    return missing.join(proteins.select("protein_id", "protein_ord"), "protein_id").select(
        "protein_id", "protein_ord", "position", "mutation"
    )


class IncompleteScoresError(ValueError):
    """Raised when complete scores are required and some variants have none."""


def require_complete(unscored: DataFrame) -> int:
    """Count unscored variants and fail when there are any."""
    n = unscored.count()
    if n:
        raise IncompleteScoresError(f"{n} enumerated variant(s) have no current score")
    return n
