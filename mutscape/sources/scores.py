"""Delivered substitution scores: validation, quarantine and the current-score table.

A delivered row ``(protein_id, position, wt_aa, mut_aa, mutation, saprot_score, run_id,
file_name, line_no, scored_at, received_at)`` is valid when its protein is loaded, both
residues are different standard letters, the position lies inside the sequence and holds
``wt_aa``, the label agrees (ignoring case and surrounding white space) and the score is a
finite number. Among valid rows the current score of a variant is the row with the
greatest ``(scored_at, received_at, file_name, line_no)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mutscape.functions.columns import is_canonical, mutation_label, strip_ws
from mutscape.session import materialize
from mutscape.sources.text import read_text_lines

VARIANT_KEY = ["protein_id", "position", "mut_aa"]

SCORE_COLUMNS = [
    "protein_id", "position", "wt_aa", "mut_aa", "mutation", "saprot_score",
    "run_id", "file_name", "line_no", "scored_at", "received_at",
]

CURRENT_COLUMNS = [
    "protein_id", "position", "wt_aa", "mut_aa", "mutation", "saprot_score", "run_id", "scored_at",
]

# Validation rules, in the order they are checked; a failing row carries the first.
REASONS = ("unknown_protein", "bad_residue", "bad_position", "wt_mismatch", "bad_label", "null_score")


def _not_true(c: Column) -> Column:
    return ~F.coalesce(c, F.lit(False))


def with_reason(score_rows: DataFrame, proteins: DataFrame) -> DataFrame:
    """Delivered rows with ``reason``: the first validation rule they break, NULL if valid."""
    seqs = proteins.select("protein_id", F.col("sequence").alias("_seq"), F.length("sequence").alias("_length"))
    joined = score_rows.join(seqs, "protein_id", "left")
    seq, pos = F.col("_seq"), F.col("position")
    wt, mut, score = F.col("wt_aa"), F.col("mut_aa"), F.col("saprot_score")
    made = mutation_label(wt, pos, mut)
    # Most labels agree as they are, which costs less to see than trimming them.
    agrees = F.when(F.col("mutation") == made, True).otherwise(F.upper(strip_ws("mutation")) == made)
    reason = (
        F.when(seq.isNull(), F.lit(REASONS[0]))
        .when(_not_true(is_canonical(wt) & is_canonical(mut) & (wt != mut)), F.lit(REASONS[1]))
        .when(_not_true((pos >= 1) & (pos <= F.col("_length"))), F.lit(REASONS[2]))
        .when(F.substring(seq, pos, F.lit(1)) != wt, F.lit(REASONS[3]))
        .when(_not_true(agrees), F.lit(REASONS[4]))
        .when(
            score.isNull() | F.isnan(score) | (F.abs(score) == F.lit(float("inf"))),
            F.lit(REASONS[5]),
        )
    )
    return joined.withColumn("reason", reason).drop("_seq", "_length")


def quarantine(score_rows: DataFrame, proteins: DataFrame) -> DataFrame:
    """Every delivered row that fails validation (repeats included), with its reason."""
    return with_reason(score_rows, proteins).filter(F.col("reason").isNotNull()).select(
        *SCORE_COLUMNS, "reason"
    )


def valid_rows(score_rows: DataFrame, proteins: DataFrame) -> DataFrame:
    """Delivered rows that pass validation, with the label normalised to upper case."""
    return (
        with_reason(score_rows, proteins)
        .filter(F.col("reason").isNull())
        .withColumn("mutation", F.upper(strip_ws("mutation")))
        .drop("reason")
    )


def winner_struct(*payload: str) -> Column:
    """Struct ordered by the winning rule, then carrying ``payload`` columns."""
    return F.struct("scored_at", "received_at", "file_name", "line_no", *payload)


def latest_per_variant(valid: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per variant (and ``extra_keys``): the latest computation wins.

    Implemented as ``max`` of an ordered struct, so Spark combines partial maxima on the
    map side before the shuffle; a variant delivered many times costs one row per task.
    A valid row's label follows from its letters and position, so it is made anew, not moved.
    """
    keys = [*VARIANT_KEY, *extra_keys]
    payload = [c for c in ("saprot_score", "run_id", "wt_aa") if c not in keys]
    best = valid.groupBy(*keys).agg(F.max(winner_struct(*payload)).alias("_w"))
    columns = [*CURRENT_COLUMNS, *[k for k in extra_keys if k not in CURRENT_COLUMNS], "received_at", "file_name", "line_no"]
    made = {"mutation": mutation_label("_w.wt_aa", "position", "mut_aa")}
    return best.select(*[made.get(c, F.col(c if c in keys else f"_w.{c}")).alias(c) for c in columns])


def current_scores(score_rows: DataFrame, proteins: DataFrame) -> DataFrame:
    """The current-score table: one validated, latest score per variant."""
    return latest_per_variant(valid_rows(score_rows, proteins)).select(*CURRENT_COLUMNS)


def ingest_scores(
    score_rows: DataFrame, proteins: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Validate and merge delivered scores.

    With ``out_dir``, the quarantine table goes to ``<out_dir>/quarantine`` and the
    current-score table to ``<out_dir>/current`` (both Parquet, overwritten, so a rerun over
    the same input leaves the same tables), and the stored current table is returned.
    """
    current = current_scores(score_rows, proteins)
    if out_dir is None:
        return current
    spark = score_rows.sparkSession
    quarantine(score_rows, proteins).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    current.write.mode("overwrite").parquet(f"{out_dir}/current")
    return spark.read.parquet(f"{out_dir}/current")


#: Columns of a score file with their types. A file may lack those after the score.
SCORE_TYPES = {
    "protein_id": "string", "position": "int", "wt_aa": "string", "mut_aa": "string", "mutation": "string", "saprot_score": "double",
    "run_id": "string", "line_no": "bigint", "scored_at": "timestamp_ntz", "received_at": "timestamp_ntz",
}


def read_score_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read delivered score files (CSV, any number and in any folders) into score rows.

    Each file's own header tells where its columns are, so files may order them differently and
    have further ones. Values may be quoted; a value that isn't of its column's type reads as NULL
    and fails validation later. A file without a run_id, line_no or times gets NULL, and its lines'
    places as line_no. ``file_name`` is the whole path. Fields can't hold line breaks.
    """
    lines = read_text_lines(spark, paths, glob="*.csv", recursive=True).withColumn("line", F.regexp_replace("line", "\r$", ""))
    headers = lines.where("line_no = 1").select("file_name", "line")
    commas = headers.agg(F.max(F.length("line") - F.length(F.replace("line", F.lit(","), F.lit(""))))).first()[0]
    fields = ", ".join(f"f{i} string" for i in range((commas or 0) + 1))

    def split(line: str) -> Column:
        parsed = F.from_csv(line, fields, {"escape": '"'})
        return F.array(*[parsed[f"f{i}"] for i in range((commas or 0) + 1)])

    named = headers.select("file_name", F.transform(split("line"), lambda h: F.lower(F.trim(h))).alias("header"))
    rows = lines.where("line_no > 1 AND trim(line) <> ''").select("file_name", F.col("line_no").alias("place"), split("line").alias("fields"))
    found = rows.join(F.broadcast(named), "file_name")  # one row per file
    values = {c: F.get("fields", F.array_position("header", c).cast("int") - 1).try_cast(t) for c, t in SCORE_TYPES.items()}
    values["line_no"] = F.coalesce(values["line_no"], F.col("place").cast("long"))
    return found.select(*[F.col(c) if c == "file_name" else values[c].alias(c) for c in SCORE_COLUMNS])


def read_score_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read score CSV files of one layout by header name; extra columns pass through as text.

    Columns are matched by their header names, not by position, then cast: positions to
    int, scores to double. Unparsable values raise (ANSI casts), and so do files whose columns
    stand in different orders: :func:`read_score_files` takes those.
    """
    raw = spark.read.option("header", True).option("enforceSchema", False).csv(path)
    return cast_score_columns(raw)


def cast_score_columns(raw: DataFrame) -> DataFrame:
    """Cast the known numeric columns of a CSV read by name; other columns stay text."""
    casts = {"position": "int", "saprot_score": "double", "line_no": "long", "protein_ord": "long",
             "saprot_rank": "long", "selection_rank": "int"}
    cols = [F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in raw.columns]
    return raw.select(*cols)


def read_score_csv_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read a score CSV folder by header name, adding ``file_line``: each row's 1-based place.

    Part files count in name order and rows in file order, so ``file_line`` is the row's
    line in the concatenated output (headers not counted). Within one input split rows
    arrive in file order; splits are ordered by their start offset. The read positions are
    stored once so the numbering is computed from fixed values. A split is read by one task from
    start to end, so its rows' positions have no gaps: a small table with one row per split turns
    them into lines, and no row is moved.
    """
    raw = spark.read.option("header", True).option("enforceSchema", False).csv(path)
    tagged = raw.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    stored = materialize(tagged, "score-csv-read")
    sizes = stored.groupBy("_file", "_blk").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_file", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_file", "_blk", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    numbered = stored.join(F.broadcast(shifts), ["_file", "_blk"]).withColumn("file_line", F.col("_seq") + F.col("_shift"))
    return cast_score_columns(numbered.drop("_file", "_blk", "_seq", "_shift"))


def compare_score_csv(expected: DataFrame, back: DataFrame, line_col: str, file_label: str) -> DataFrame:
    """One report row comparing a written score table with the rows read back from its CSV.

    ``expected`` holds the six score columns and ``line_col``, the line each row was
    written at; ``back`` holds the rows read back with ``file_line``. Rows are matched by
    variant. A variant read more than once counts as ``repeated`` and is compared through
    its first copy; ``missing`` rows were written but not read, ``unexpected`` ones read but
    not written; ``value_mismatches`` differ in a letter, label or score and
    ``order_mismatches`` were read at another line than they were written at.
    """
    values = ["wt_aa", "mutation", "saprot_score"]
    exp = expected.select(*VARIANT_KEY, *values, F.col(line_col).alias("_want"))
    got = back.groupBy(*VARIANT_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min(F.struct("file_line", *values)).alias("_b"),
    )
    joined = exp.join(got, VARIANT_KEY, "full")
    both = F.col("_want").isNotNull() & F.col("_copies").isNotNull()
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"_b.{c}"))

    def count_of(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    report = joined.agg(
        F.count("_want").cast("long").alias("rows_written"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
        count_of(F.col("_copies").isNull()).alias("missing"),
        count_of(F.col("_want").isNull()).alias("unexpected"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("repeated"),
        count_of(both & ~same).alias("value_mismatches"),
        count_of(both & (F.col("_b.file_line") != F.col("_want"))).alias("order_mismatches"),
    )
    faults = ["missing", "unexpected", "repeated", "value_mismatches", "order_mismatches"]
    clean = F.lit(True)
    for c in faults:
        clean = clean & (F.col(c) == 0)
    return report.select(F.lit(file_label).alias("file"), "rows_written", "rows_read", *faults, clean.alias("ok"))
