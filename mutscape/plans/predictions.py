"""Jobs that run a user's predictors over whole proteomes and keep what they answered.

Models are slow and costly, so nothing is asked twice. Answers are stored in parts, one for each
group of proteins or sequences; a job that was stopped goes on with the groups that are missing. A
stored answer counts only for the same version of the model and the same input.

Each job takes a predictor factory (see :mod:`mutscape.operators.inference`). The default ones are
stand-ins without any biological meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mutscape.functions.alphabet import BINDING_COLUMNS
from mutscape.operators import inference as inf
from mutscape.operators.ranking import select_extremes
from mutscape.operators.structures import chain_residues
from mutscape.operators.variants import canonical_residues, residue_explode
from mutscape.plans.prioritize import scorer_inputs, structure_inputs, validated_proteins
from mutscape.plans.queries import current_of, proteins_of, table
from mutscape.session import materialize, new_scratch_path
from mutscape.sources.binding import residue_binding_ingest
from mutscape.sources.pdb import parse_atoms
from mutscape.sources.scores import VARIANT_KEY
from mutscape.store import add_part, read_parts

SCORES = "version string, input string, protein_id string, position int, wt_aa string, mut_aa string, mutation string, saprot_score double"
BINDING = "version string, input string, position int, aa string, " + ", ".join(f"{c} double" for c in BINDING_COLUMNS)

#: Version of predictions that were delivered as tables.
FIRST_VERSION = "1"


def score_substitutions(
    spark: SparkSession,
    tables_dir: str,
    model: inf.PredictorFactory = inf.standin_scorer_factory,
    strict: bool = False,
    chain: str = "A",
    mask: bool = False,
    fit: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Score all substitutions of every protein with a fitting structure.

    Proteins that can't be scored are listed with the reason in ``<out_dir>/offenders``; with
    ``strict`` any of them stops the run. With ``fit``, structures of another length are fitted first.
    """
    out_dir = out_dir or new_scratch_path(spark, "score-substitutions")
    lines = table(spark, tables_dir, "pdb_lines")
    proteins, _ = validated_proteins(proteins_of(spark, tables_dir), lines, strict, chain, out_dir, fit)
    inputs = scorer_inputs(proteins, lines, table(spark, tables_dir, "struct_tokens"), mask, chain, fit)
    scored = inf.run_scorer(inputs, model)
    scored.write.mode("overwrite").parquet(f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")


def complete_scores(
    spark: SparkSession,
    tables_dir: str,
    model: inf.PredictorFactory = inf.standin_scorer_factory,
    version: str = FIRST_VERSION,
    out_dir: str | None = None,
    groups: int = 4,
) -> DataFrame:
    """Keep all delivered scores and have the model score only the variants without one.

    ``out_dir`` receives the completed table (``scores``), the proteins that can't be scored with the
    reason (``offenders``) and the model's answers (``answers``), from which a stopped run goes on.
    """
    out_dir = out_dir or new_scratch_path(spark, "complete-scores")
    lines = table(spark, tables_dir, "pdb_lines")
    proteins = proteins_of(spark, tables_dir)
    current = current_of(spark, tables_dir, proteins, stored=True)
    # Structure files are by far the longest way to a protein's few residues: they are parsed once.
    residues = materialize(chain_residues(parse_atoms(lines)).select("protein_id", "position", "aa", "plddt"), "chain-residues")
    fitting, _ = validated_proteins(proteins, lines, False, "A", out_dir, residues=residues)
    tokens = table(spark, tables_dir, "struct_tokens")
    inputs = materialize(structure_inputs(fitting, lines, tokens, mask=False, residues=residues), "scorer-inputs")
    completed = fill_gaps(current, inputs, model, version, f"{out_dir}/answers", groups)
    completed.write.mode("overwrite").parquet(f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")


def fill_gaps(
    current: DataFrame, inputs: DataFrame, model: inf.PredictorFactory, version: str, answers_dir: str, groups: int
) -> DataFrame:
    """Current scores (source ``delivered``) and predicted ones for all other variants of ``inputs``.

    The model sees only positions where a variant lacks a score, each once: positions that it has
    answered for the same structure-aware sequence are taken from ``answers_dir``.
    """
    spark = current.sparkSession
    known = current.groupBy("protein_id", "position").agg(F.count("*").alias("known"))
    residues = canonical_residues(residue_explode(inputs)).select("protein_id", "position")
    gaps = residues.join(known, ["protein_id", "position"], "left").where("known IS NULL OR known < 19").drop("known")
    asked = inputs.withColumn("input", F.sha2(F.concat_ws(" ", "protein_ord", "sequence", "combined_seq"), 256))
    gaps = materialize(gaps.join(asked.select("protein_id", "input"), "protein_id"), "score-gaps")

    answered = read_parts(spark, answers_dir, SCORES).where(F.col("version") == version)
    seen = answered.select("protein_id", "input", "position").distinct()
    todo = gaps.join(seen, ["protein_id", "input", "position"], "left_anti").groupBy("protein_id").agg(F.sort_array(F.collect_list("position")).alias("positions"))
    todo = materialize(todo.join(asked, "protein_id"), "score-requests")

    def ask(part: DataFrame) -> DataFrame:
        keys = part.select("protein_id", "input")
        return inf.run_scorer(part, model).join(keys, "protein_id").withColumn("version", F.lit(version))

    _ask_in_groups(todo, F.col("protein_id"), ask, answers_dir, groups, SCORES)
    answered = read_parts(spark, answers_dir, SCORES).where(F.col("version") == version)
    predicted = answered.join(gaps, ["protein_id", "input", "position"], "left_semi").join(current, VARIANT_KEY, "left_anti")
    columns = [*VARIANT_KEY[:2], "wt_aa", "mut_aa", "mutation", "saprot_score"]
    delivered = current.select(*columns, F.lit("delivered").alias("source"))
    return delivered.union(predicted.select(*columns, F.lit("predicted")))


def _ask_in_groups(todo: DataFrame, key: Column, ask, folder: str, groups: int, schema: str) -> None:
    """Ask about the rows of ``todo`` in groups and store each group's answers once complete."""
    number = F.pmod(F.xxhash64(key), F.lit(groups))
    columns = [field.split()[0] for field in schema.split(", ")]
    for group in sorted(r[0] for r in todo.select(number).distinct().collect()):
        add_part(ask(todo.where(number == group)).select(*columns), folder)


def sequences_to_predict(proteins: DataFrame, current: DataFrame, n: int) -> DataFrame:
    """(seq_id, sequence) of all proteins and of the mutants of both selected tails."""
    mutants = select_extremes(current, proteins, n).select("gpsite_id", "mutant_sequence")
    return proteins.select(F.col("protein_id").alias("seq_id"), "sequence").union(mutants)


def predict_binding(
    spark: SparkSession,
    tables_dir: str,
    predictor: inf.PredictorFactory = inf.standin_binding_factory,
    n: int = 10,
    batch_size: int = 4,
) -> DataFrame:
    """Predicted binding of every residue of all proteins and selected mutants."""
    proteins = proteins_of(spark, tables_dir)
    wanted = sequences_to_predict(proteins, current_of(spark, tables_dir, proteins, stored=True), n)
    return materialize(inf.run_binding(wanted, predictor, batch_size), "predicted-binding")


def prediction_store(
    spark: SparkSession,
    tables_dir: str,
    predictor: inf.PredictorFactory = inf.standin_binding_factory,
    version: str = FIRST_VERSION,
    store_dir: str | None = None,
    n: int = 10,
    batch_size: int = 4,
    groups: int = 4,
) -> DataFrame:
    """The rows of :func:`predict_binding`, asking the predictor only about new sequences.

    ``store_dir`` keeps its answers for later runs. Delivered predictions belong to the first version.
    """
    proteins = proteins_of(spark, tables_dir)
    wanted = sequences_to_predict(proteins, current_of(spark, tables_dir, proteins, stored=True), n)
    delivered, _ = residue_binding_ingest(table(spark, tables_dir, "binding_residues"))
    if version != FIRST_VERSION:
        delivered = delivered.limit(0)
    store_dir = store_dir or new_scratch_path(spark, "binding-answers")
    return materialize(reuse_binding(wanted, delivered, predictor, version, store_dir, batch_size, groups), "binding-of-sequences")


def reuse_binding(
    wanted: DataFrame, delivered: DataFrame, predictor: inf.PredictorFactory, version: str, store_dir: str, batch_size: int, groups: int
) -> DataFrame:
    """Binding of every residue of ``wanted`` (seq_id, sequence), and its ``source``.

    A delivered prediction (source ``stored``) serves every id with just its sequence: an id's own
    one first, else that of the smallest id. Each other distinct sequence is asked for once per version.
    """
    spark = wanted.sparkSession
    wanted = materialize(wanted.where("sequence <> ''").withColumn("input", F.sha2("sequence", 256)), "wanted-sequences")
    held = delivered.groupBy("seq_id").agg(
        F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "aa"))), lambda r: r["aa"]), ""), 256).alias("input"),
        F.min("position").alias("first"), F.max("position").alias("last"), F.count("*").alias("n"), F.max(F.length("aa")).alias("widest"),
        F.min(F.length("aa")).alias("narrowest"),
    )
    held = materialize(held.where("first = 1 AND last = n AND widest = 1 AND narrowest = 1").select("seq_id", "input"), "held-sequences")
    own = held.select("seq_id", "input", F.col("seq_id").alias("own"))
    least = held.groupBy("input").agg(F.min("seq_id").alias("least"))
    matched = wanted.join(own, ["seq_id", "input"], "left").join(least, "input", "left")
    matched = materialize(matched.select("seq_id", "input", "sequence", F.coalesce("own", "least").alias("donor")), "matched-sequences")

    asked = matched.where("donor IS NULL").groupBy("input").agg(F.min("seq_id").alias("seq_id"), F.first("sequence").alias("sequence"))
    answered = read_parts(spark, store_dir, BINDING).where(F.col("version") == version)
    todo = materialize(asked.join(answered.select("input").distinct(), "input", "left_anti"), "binding-requests")

    def ask(part: DataFrame) -> DataFrame:
        return inf.run_binding(part, predictor, batch_size).join(part.select("seq_id", "input"), "seq_id").withColumn("version", F.lit(version))

    _ask_in_groups(todo, F.col("input"), ask, store_dir, groups, BINDING)
    answered = read_parts(spark, store_dir, BINDING).where(F.col("version") == version)
    columns = ["seq_id", "position", "aa", *BINDING_COLUMNS]
    stored = matched.where("donor IS NOT NULL").select("seq_id", "donor").join(delivered.withColumnRenamed("seq_id", "donor"), "donor")
    new = matched.where("donor IS NULL").select("seq_id", "input").join(answered, "input")
    return stored.select(*columns, F.lit("stored").alias("source")).union(new.select(*columns, F.lit("predicted")))
