"""mutscape: proteome-scale substitution scoring, selection and binding-shift analysis on Spark.

The package turns raw sequence files, structure files, delivered substitution scores and
binding-predictor outputs into DataFrames, and runs the whole prioritisation workflow as
Spark jobs: enumerate every single amino-acid substitution, merge and validate scores,
rank them globally, select the extreme tails, build mutant sequences and report how each
selected mutant changes predicted ligand binding.

Modules:
    sources    readers and writers (FASTA, PDB, score CSV, binding TSV, tables)
    operators  DataFrame-to-DataFrame building blocks
    functions  Column expressions and constants
    plans      whole jobs composed from operators
    streaming  the continuously maintained current-score table
"""

__all__ = ["session"]
