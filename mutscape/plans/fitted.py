"""The job that fits structures to sequences and writes the model's input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutscape.operators import fitting
from mutscape.plans.queries import chain_a_of, proteins_of, table
from mutscape.session import new_scratch_path


def fit_structures(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every position of each protein with a structure, and the residue it is paired with.

    ``<out_dir>/fitted`` receives one row per protein, ``<out_dir>/inputs`` what a scorer is given.
    """
    out_dir = out_dir or new_scratch_path(spark, "fitted-structures")
    found = fitting.fit_structures(proteins_of(spark, tables_dir), chain_a_of(spark, tables_dir), table(spark, tables_dir, "struct_tokens"))
    found.write.mode("overwrite").parquet(f"{out_dir}/fitted")
    stored = spark.read.parquet(f"{out_dir}/fitted")
    fitting.fitted_inputs(stored).write.mode("overwrite").parquet(f"{out_dir}/inputs")
    columns = ["position", "aa", "structure_position", "structure_aa", "plddt", "token"]
    return stored.select("protein_id", "edits", F.inline("fit")).select("protein_id", *columns, "edits")
