"""The prioritisation run with scores and binding produced by predictors.

The substitution scorer sees each protein once (its sequence and structure-aware
sequence) and returns all substitutions of its canonical positions; the binding
predictor sees each original and each selected mutant sequence. Both run through
``mapInPandas`` with a factory called once per task. Without factories, the
deterministic stand-ins (no biological meaning) are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mutscape.operators import inference as inf
from mutscape.plans.prioritize import run_prioritize


def run_with_models(
    fasta_lines: DataFrame,
    pdb_lines: DataFrame,
    tokens: DataFrame,
    out_dir: str,
    n: int = 10,
    strict: bool = True,
    mask: bool = True,
    scorer_factory: inf.PredictorFactory = inf.standin_scorer_factory,
    binding_factory: inf.PredictorFactory = inf.standin_binding_factory,
    chain: str = "A",
    batch_size: int = 4,
) -> DataFrame:
    """Validate, score with the scorer, rank, select, predict binding, merge (46 columns)."""
    return run_prioritize(
        fasta_lines, pdb_lines, None, None, out_dir, n, strict, chain=chain, tokens=tokens, mask=mask,
        scorer=scorer_factory, predictor=binding_factory, batch_size=batch_size,
    )
