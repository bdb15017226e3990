"""Structure-file intake: fixed-width PDB text lines to typed atom rows.

Input is a line table ``(file_name, line_no, line)`` with one row per line of a ``.pdb``
file whose name is ``<protein id>.pdb``. Only ``ATOM`` records become atoms; the B-factor
field carries the per-atom confidence (pLDDT, 0-100) of predicted structures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mutscape.functions.columns import strip_ws
from mutscape.operators.ordering import fill_forward

PDB_SUFFIX = r"\.pdb$"


def record_name(line: Column | str = "line") -> Column:
    """The record type: first six characters, right-trimmed (``ATOM``, ``HETATM``, ...)."""
    return F.rtrim(F.substring(F.col(line) if isinstance(line, str) else line, 1, 6))


def protein_id_of_file(file_name: Column | str = "file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(F.substring_index(c, "/", -1), PDB_SUFFIX, "")


def structure_catalog(lines: DataFrame) -> DataFrame:
    """One row per structure file (name ending in ``.pdb``): its protein_id."""
    files = lines.select("file_name").filter(F.col("file_name").rlike(PDB_SUFFIX)).distinct()
    return files.select(protein_id_of_file().alias("protein_id")).distinct()


def _field(start: int, width: int) -> Column:
    return F.trim(F.substring("line", start, width))


def _number(start: int, width: int, kind: str) -> Column:
    return _field(start, width).try_cast(kind)


def parse_atoms(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every ATOM record as a typed row, with the model number it belongs to.

    The model is the number on the latest MODEL line above the atom in the same file
    (1 when there is none). Fields are read by 1-based columns; text fields are trimmed
    and numbers that do not parse (or lie beyond the line end) are NULL. Input columns named in
    ``keep`` follow.
    """
    rec = record_name()
    relevant = lines.filter(rec.isin("ATOM", "MODEL")).select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        "line",
        *[c for c in keep if c not in ("file_name", "line_no", "line")],
        rec.alias("_rec"),
    )
    model_no = F.when(
        F.col("_rec") == "MODEL",
        F.regexp_extract("line", r"^MODEL\s+(-?\d+)", 1).try_cast("int"),
    )
    with_model = fill_forward(
        relevant.withColumn("_model_no", model_no), ["file_name"], "line_no", "_model_no", "_m"
    )
    atoms = with_model.filter(F.col("_rec") == "ATOM")
    return atoms.select(
        protein_id_of_file().alias("protein_id"),
        F.coalesce(F.col("_m.v"), F.lit(1)).alias("model"),
        _number(7, 5, "int").alias("serial"),
        _field(13, 4).alias("atom_name"),
        _field(17, 1).alias("alt_loc"),
        _field(18, 3).alias("res_name"),
        _field(22, 1).alias("chain"),
        _number(23, 4, "int").alias("res_seq"),
        _field(27, 1).alias("ins_code"),
        _number(31, 8, "double").alias("x"),
        _number(39, 8, "double").alias("y"),
        _number(47, 8, "double").alias("z"),
        _number(55, 6, "double").alias("occupancy"),
        _number(61, 6, "double").alias("plddt"),
        _field(77, 2).alias("element"),
        *keep,
    )


def record_counts(lines: DataFrame) -> DataFrame:
    """Per file and record type, the line count, and whether the file's last line is END."""
    rec = F.upper(strip_ws(F.substring("line", 1, 6)))
    counts = lines.groupBy("file_name", rec.alias("record")).agg(
        F.count(F.lit(1)).cast("long").alias("lines")
    )
    last = lines.groupBy("file_name").agg(
        F.max(F.struct(F.col("line_no"), strip_ws("line").alias("t"))).alias("_last")
    )
    ends = last.select("file_name", (F.col("_last.t") == "END").alias("ends_with_end"))
    return counts.join(ends, "file_name").select("file_name", "record", "lines", "ends_with_end")


def hetero_line_counts(lines: DataFrame) -> DataFrame:
    """Per file, the number of HETATM lines."""
    return lines.groupBy("file_name").agg(
        F.count(F.when(record_name() == "HETATM", True)).cast("int").alias("hetero_lines")
    ).select(protein_id_of_file().alias("protein_id"), "hetero_lines")


def structure_catalog_from_dir(spark, path: str) -> DataFrame:
    """Protein ids of the ``*.pdb`` files under ``path``, listing files without reading them.

    Only the ``path`` column of the binary-file source is selected, so file contents are
    never loaded.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.pdb")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path")
    )
    name = F.regexp_extract("path", r"[^/]*$", 0)
    return files.select(protein_id_of_file(name).alias("protein_id")).distinct()
