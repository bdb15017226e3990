"""FASTA intake: from raw text lines to records and to the de-duplicated protein table.

Input is a line table ``(file_name, line_no, line)``: one row per line of a FASTA file,
as stored by an intake system or produced by :func:`mutscape.sources.text.read_text_lines`.

Parsing rules: each line loses a trailing CR and surrounding white space; blank lines and
text before a file's first header are dropped; a header is a line starting with ``>``
(indented headers count) and its id is the first white-space-separated token after ``>``,
case kept. A record's sequence is its other lines joined and upper-cased; inner spaces and
``*`` are kept. Records never span files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutscape.functions.columns import strip_ws
from mutscape.operators.ordering import fill_forward, global_row_number


class FastaError(ValueError):
    """Raised for FASTA input that cannot be loaded (no record, header without id)."""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag every line with its cleaned text, header flag, header id and owning record.

    Output columns: file_name, line_no, line, text (stripped), is_header, header_id,
    rec_line_no and rec_id (the header line and id of the record the line belongs to,
    NULL for lines before the file's first header).
    """
    text = strip_ws(F.regexp_replace("line", "\r$", ""))
    tagged = lines.select(
        "file_name", F.col("line_no").cast("long").alias("line_no"), "line", text.alias("text")
    )
    is_header = F.col("text").startswith(">")
    tagged = tagged.withColumn("is_header", is_header).withColumn(
        "header_id", F.when(is_header, F.regexp_extract("text", r"^>\s*(\S*)", 1))
    )
    filled = fill_forward(tagged, ["file_name"], "line_no", "header_id", "_rec")
    return filled.select(
        "file_name",
        "line_no",
        "line",
        "text",
        "is_header",
        "header_id",
        F.col("_rec.o").alias("rec_line_no"),
        F.col("_rec.v").alias("rec_id"),
    )


def records_from_classified(classified: DataFrame) -> DataFrame:
    """One row per FASTA record: file_name, line_no (of the header), protein_id, sequence,
    body_lines (number of non-blank body lines)."""
    members = classified.filter(F.col("rec_line_no").isNotNull() & (F.col("text") != ""))
    body = F.when(~F.col("is_header"), F.struct("line_no", "text"))
    grouped = members.groupBy(
        "file_name", F.col("rec_line_no").alias("line_no"), F.col("rec_id").alias("protein_id")
    ).agg(F.array_sort(F.collect_list(body)).alias("_body"))
    return grouped.select(
        "file_name",
        "line_no",
        "protein_id",
        F.upper(F.array_join(F.transform("_body", lambda x: x["text"]), "")).alias("sequence"),
        F.size("_body").alias("body_lines"),
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """FASTA records of a line table, before any de-duplication of ids."""
    return records_from_classified(classify_lines(lines))


def check_headers(classified: DataFrame) -> None:
    """Fail on a header line that carries no id."""
    bad = (
        classified.filter(F.col("is_header") & (F.col("header_id") == ""))
        .select("file_name", "line_no")
        .limit(1)
        .collect()
    )
    if bad:
        raise FastaError(f"FASTA header without id at {bad[0].file_name}:{bad[0].line_no}")


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per distinct protein_id: the sequence of its last record, the place of its first.

    Output: protein_id, sequence, first_file, first_line (the first record's header place).
    Records are ordered by (file_name, line_no) of their header line.
    """
    agg = records.groupBy("protein_id").agg(
        F.min(F.struct("file_name", "line_no")).alias("_first"),
        F.max(F.struct("file_name", "line_no", "sequence")).alias("_last"),
    )
    return agg.select(
        "protein_id",
        F.col("_last.sequence").alias("sequence"),
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.line_no").alias("first_line"),
    )


def ingest_proteins(lines: DataFrame, require_records: bool = True) -> DataFrame:
    """Load FASTA lines into the protein table ``(protein_id, sequence, protein_ord)``.

    A repeated id keeps the sequence of its last record at the place of its first;
    ``protein_ord`` numbers the distinct ids 1, 2, ... by that place. Fails on a header
    without id and, when ``require_records``, on input without any record. The result is
    materialised in the scratch folder, so later jobs read it without re-parsing.
    """
    classified = classify_lines(lines)
    records = records_from_classified(classified)
    proteins = dedup_records(records)
    ranked = global_row_number(
        proteins, ["first_file", "first_line"], "protein_ord", name="proteins"
    )
    # Both checks read the stored protein table (not the line table again) in one job.
    check = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("protein_id") == "", F.struct("first_file", "first_line"))).alias("bad"),
    ).collect()[0]
    if check.bad is not None:
        raise FastaError(f"FASTA header without id at {check.bad.first_file}:{check.bad.first_line}")
    if require_records and check.n == 0:
        raise FastaError("no FASTA record found")
    return ranked.select("protein_id", "sequence", "protein_ord")


def duplicate_ids(lines: DataFrame) -> DataFrame:
    """Ids heading two or more records: record count, distinct sequences, first and last file."""
    records = parse_records(lines)
    agg = records.groupBy("protein_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("sequence").alias("n_sequences"),
        F.min(F.struct("file_name", "line_no")).alias("_first"),
        F.max(F.struct("file_name", "line_no")).alias("_last"),
    )
    return agg.filter(F.col("n_records") >= 2).select(
        "protein_id",
        F.col("n_records").cast("long"),
        F.col("n_sequences").cast("long"),
        F.col("_first.file_name").alias("first_file"),
        F.col("_last.file_name").alias("last_file"),
    )


def empty_records(lines: DataFrame) -> DataFrame:
    """Headers whose record has no non-blank body line, located by file and line."""
    records = parse_records(lines)
    return records.filter(F.col("body_lines") == 0).select(
        "protein_id", "file_name", F.col("line_no").cast("int").alias("line_no")
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """Per FASTA file: line endings, headers, empty records, preamble, residues and ids."""
    classified = classify_lines(lines)
    line_stats = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line").endswith("\r"), True)).alias("crlf_lines"),
        F.count(F.when(F.col("is_header"), True)).alias("headers"),
        F.count(
            F.when(F.col("rec_line_no").isNull() & (F.col("text") != ""), True)
        ).alias("preamble_lines"),
    )
    records = records_from_classified(classified)
    rec_stats = records.groupBy("file_name").agg(
        F.count(F.when(F.col("body_lines") == 0, True)).alias("empty_records"),
        F.sum(F.length("sequence")).alias("residues"),
        F.count_distinct("protein_id").alias("distinct_ids"),
    )
    joined = line_stats.join(rec_stats, "file_name", "left")
    return joined.select(
        "file_name",
        F.col("lines").cast("long"),
        F.col("crlf_lines").cast("long"),
        F.col("headers").cast("long"),
        F.coalesce("empty_records", F.lit(0)).cast("long").alias("empty_records"),
        F.col("preamble_lines").cast("long"),
        F.coalesce("residues", F.lit(0)).cast("long").alias("residues"),
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
    )
