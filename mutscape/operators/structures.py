"""Structure-derived tables: residues of a chain, confidence, structure-aware sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mutscape.functions.alphabet import DEFAULT_MASK_THRESHOLD, MASK_TOKEN
from mutscape.functions.columns import char_mismatches, residue_letter
from mutscape.operators.ordering import ordinal_within

RESIDUE_BLOCK = 4096


def _residue_ordinal(residues: DataFrame, group_cols: list[str]) -> DataFrame:
    """Number residues 1, 2, ... per group by res_seq then insertion code (blank first)."""
    # Residues whose number can't be read come first, in a block of their own.
    block = F.coalesce(F.floor(F.col("res_seq") / F.lit(RESIDUE_BLOCK)).cast("long"), F.lit(-(1 << 40)))
    return ordinal_within(
        residues, group_cols, [F.col("res_seq").asc_nulls_first(), "ins_code"], block, "position"
    )


def chain_residues(atoms: DataFrame, chain: str = "A", places: bool = False) -> DataFrame:
    """Residues of one chain of model 1: ordinal position, one-letter code, mean pLDDT.

    Positions ignore numbering gaps and the starting number. The mean runs over every
    atom row of the residue, alternate locations included. With ``places`` the columns x, y and z
    follow: those of the residue's first alpha carbon with all three, by ``line_no``, else NULL.
    """
    sel = atoms.filter((F.col("model") == 1) & (F.col("chain") == F.lit(chain)))
    residues = sel.groupBy("protein_id", "res_seq", "ins_code").agg(
        F.min_by("res_name", F.struct(F.coalesce("serial", F.lit((1 << 31) - 1)), "res_name")).alias("res_name"),
        F.avg("plddt").alias("plddt"),
        F.count(F.lit(1)).cast("int").alias("n_atoms"),
        *([_first_place().alias("_place")] if places else []),
    )
    numbered = _residue_ordinal(residues, ["protein_id"])
    return numbered.select(
        "protein_id",
        "position",
        "res_seq",
        "ins_code",
        residue_letter("res_name").alias("aa"),
        "plddt",
        "n_atoms",
        *([f"_place.{c}" for c in "xyz"] if places else []),
    )


def _first_place() -> Column:
    """Where a residue's alpha carbon is; NaN in a coordinate field is no number."""
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in "xyz"]
    carbon = (F.col("atom_name") == "CA") & known[0] & known[1] & known[2]
    return F.min(F.when(carbon, F.struct("line_no", "x", "y", "z")))


def structure_confidence(atoms: DataFrame) -> DataFrame:
    """Per structure: atom count and the mean pLDDT over all atoms of model 1."""
    agg = atoms.filter(F.col("model") == 1).groupBy("protein_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_atoms"), F.avg("plddt").alias("mean_plddt")
    )
    return agg.withColumn("plddt_1dp", F.round("mean_plddt", 1))


def low_confidence_positions(residues: DataFrame, threshold: float = DEFAULT_MASK_THRESHOLD) -> DataFrame:
    """Per protein: residues below the masking threshold, their share and first/last position."""
    masked = F.col("plddt") < F.lit(threshold)
    agg = residues.groupBy("protein_id").agg(
        F.count(F.lit(1)).cast("int").alias("residues"),
        F.count(F.when(masked, True)).cast("int").alias("masked"),
        F.min(F.when(masked, F.col("position"))).alias("first_masked"),
        F.max(F.when(masked, F.col("position"))).alias("last_masked"),
    )
    return agg.select(
        "protein_id",
        "residues",
        "masked",
        (F.col("masked") / F.col("residues")).alias("fraction"),
        "first_masked",
        "last_masked",
    )


def residue_strings(residues: DataFrame) -> DataFrame:
    """Per protein, the chain's residues in position order as an array of (position, aa, plddt)."""
    return residues.groupBy("protein_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "aa", "plddt"))).alias("res")
    )


def structure_aware_sequence(
    residues: DataFrame,
    tokens: DataFrame,
    mask: bool = False,
    threshold: float = DEFAULT_MASK_THRESHOLD,
    chain: str = "A",
) -> DataFrame:
    """Residue string, structure-token string and their interleaving per protein.

    The token of position i is the i-th letter of the protein's token string for the
    chain, or ``#`` when the string is absent, NULL or too short; with ``mask`` on, also
    ``#`` where the residue's pLDDT is below ``threshold``.
    """
    per_protein = residue_strings(residues)
    tok = (
        tokens.filter(F.col("chain") == F.lit(chain))
        .groupBy("protein_id")
        .agg(F.max("token_seq").alias("token_seq"))
    )
    joined = per_protein.join(tok, "protein_id", "left")
    ts = F.col("token_seq")

    def token_at(r):
        missing = ts.isNull() | (F.length(ts) < r["position"])
        masked = F.lit(mask) & (r["plddt"] < F.lit(threshold))
        return F.when(missing | masked, F.lit(MASK_TOKEN)).otherwise(
            F.substring(ts, r["position"], F.lit(1))
        )

    aas = F.transform("res", lambda r: r["aa"])
    toks = F.transform("res", token_at)
    return joined.select(
        "protein_id",
        F.array_join(aas, "").alias("structure_seq"),
        F.array_join(toks, "").alias("token_seq"),
        F.array_join(F.zip_with(aas, toks, lambda a, t: F.concat(a, t)), "").alias("combined_seq"),
    )


def token_mask_stats(
    residues: DataFrame,
    tokens: DataFrame,
    threshold: float = DEFAULT_MASK_THRESHOLD,
    chain: str = "A",
) -> DataFrame:
    """Per protein: how many positions of its structure-aware sequence show no token, and why.

    ``token_missing`` counts positions without a token letter (string absent, NULL or too
    short), ``low_confidence`` the residues below ``threshold``, ``mask_hidden`` the
    low-confidence residues that do have a token letter (what the mask alone hides) and
    ``hidden`` every position shown as ``#`` with the mask on. The token string is taken
    as :func:`structure_aware_sequence` takes it, so ``hidden`` equals the number of
    substituted ``#`` in its masked ``token_seq``.

    Only the token length is joined to the residue rows, and the counts are plain sums
    that Spark combines map-side, so a protein with very many residues costs no more
    than its share of rows.
    """
    tok_len = (
        tokens.filter(F.col("chain") == F.lit(chain))
        .groupBy("protein_id")
        .agg(F.length(F.max("token_seq")).alias("_len"))
    )
    joined = residues.select("protein_id", "position", "plddt").join(tok_len, "protein_id", "left")
    missing = F.col("_len").isNull() | (F.col("_len") < F.col("position"))
    low = F.coalesce(F.col("plddt") < F.lit(threshold), F.lit(False))

    def count_of(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("int")

    agg = joined.groupBy("protein_id").agg(
        F.count(F.lit(1)).cast("int").alias("residues"),
        count_of(missing).alias("token_missing"),
        count_of(low).alias("low_confidence"),
        count_of(low & ~missing).alias("mask_hidden"),
        count_of(low | missing).alias("hidden"),
    )
    return agg.withColumn("hidden_fraction", F.col("hidden") / F.col("residues"))


def residue_counts(atoms: DataFrame) -> DataFrame:
    """Per (protein_id, chain) of model 1, the number of distinct (res_seq, ins_code)."""
    per_res = atoms.filter(F.col("model") == 1).select(
        "protein_id", "chain", "res_seq", "ins_code"
    ).distinct()
    return per_res.groupBy("protein_id", "chain").agg(
        F.count(F.lit(1)).cast("int").alias("residue_count")
    )


def token_length_check(tokens: DataFrame, atoms: DataFrame) -> DataFrame:
    """Token strings that are NULL, belong to a chain without residues, or differ in length."""
    toks = tokens.dropDuplicates(["protein_id", "chain"])
    joined = toks.join(residue_counts(atoms), ["protein_id", "chain"], "left")
    token_length = F.length("token_seq").cast("int")
    bad = (
        F.col("token_seq").isNull()
        | F.col("residue_count").isNull()
        | (token_length != F.col("residue_count"))
    )
    return joined.filter(bad).select(
        "protein_id", "chain", token_length.alias("token_length"), "residue_count"
    )


def chain_summary(atoms: DataFrame, hetero: DataFrame) -> DataFrame:
    """Per structure and chain of model 1: residues, numbering range, gaps, insertions,
    alternate-location atoms, the file's model count and its HETATM line count."""
    m1 = atoms.filter(F.col("model") == 1)
    residues = m1.groupBy("protein_id", "chain", "res_seq", "ins_code").agg(
        F.count(F.when(F.col("alt_loc") != "", True)).alias("_alt")
    )
    numbered = _residue_ordinal(residues, ["protein_id", "chain"])
    nxt = numbered.select(
        "protein_id",
        "chain",
        (F.col("position") - 1).alias("position"),
        F.col("res_seq").alias("_next_seq"),
    )
    gaps = (
        numbered.join(nxt, ["protein_id", "chain", "position"])
        .filter(F.col("_next_seq") - F.col("res_seq") > 1)
        .groupBy("protein_id", "chain")
        .agg(F.count(F.lit(1)).alias("_gaps"))
    )
    per_chain = numbered.groupBy("protein_id", "chain").agg(
        F.count(F.lit(1)).cast("int").alias("residues"),
        F.min("res_seq").alias("first_res_seq"),
        F.max("res_seq").alias("last_res_seq"),
        F.count(F.when(F.col("ins_code") != "", True)).cast("int").alias("inserted"),
        F.sum("_alt").cast("int").alias("alt_atoms"),
    )
    models = atoms.groupBy("protein_id").agg(F.count_distinct("model").cast("int").alias("n_models"))
    return (
        per_chain.join(gaps, ["protein_id", "chain"], "left")
        .join(models, "protein_id", "left")
        .join(hetero, "protein_id", "left")
        .select(
            "protein_id",
            "chain",
            "residues",
            "first_res_seq",
            "last_res_seq",
            F.coalesce("_gaps", F.lit(0)).cast("int").alias("gaps"),
            "inserted",
            "alt_atoms",
            "n_models",
            F.coalesce("hetero_lines", F.lit(0)).cast("int").alias("hetero_lines"),
        )
    )


def missing_structures(proteins: DataFrame, catalog: DataFrame) -> DataFrame:
    """Proteins with no structure file (exact, case-sensitive id match)."""
    return proteins.join(catalog, "protein_id", "left_anti").select("protein_id", "protein_ord")


def length_mismatch(proteins: DataFrame, catalog: DataFrame, residues: DataFrame) -> DataFrame:
    """Proteins with a structure file whose sequence length differs from the chain's residue
    count, or whose file has no residues in the chain."""
    with_file = proteins.join(catalog, "protein_id", "left_semi")
    counts = residues.groupBy("protein_id").agg(
        F.count(F.lit(1)).cast("int").alias("structure_length")
    )
    joined = with_file.join(counts, "protein_id", "left").withColumn(
        "sequence_length", F.length("sequence").cast("int")
    )
    return joined.filter(
        ~F.col("sequence_length").eqNullSafe(F.col("structure_length"))
    ).select("protein_id", "protein_ord", "sequence_length", "structure_length")


def sequence_agreement(proteins: DataFrame, residues: DataFrame) -> DataFrame:
    """Per protein with chain residues: both lengths, letter mismatches and identity."""
    strings = residue_strings(residues).select(
        "protein_id", F.array_join(F.transform("res", lambda r: r["aa"]), "").alias("structure_seq")
    )
    joined = proteins.join(strings, "protein_id")
    mism = char_mismatches("sequence", "structure_seq")
    seq_len = F.length("sequence").cast("int")
    str_len = F.length("structure_seq").cast("int")
    return joined.select(
        "protein_id",
        seq_len.alias("sequence_length"),
        str_len.alias("structure_length"),
        mism.cast("int").alias("mismatches"),
        ((seq_len == str_len) & (mism == 0)).alias("identical"),
    )


class StructureValidationError(ValueError):
    """Raised when proteins lack a structure or disagree with it in length."""


def fail_on_missing(missing: DataFrame) -> None:
    """Fail when any protein lacks a structure, naming the first ten by protein_ord."""
    first = missing.orderBy("protein_ord").limit(10).collect()
    if first:
        total = missing.count()
        names = ", ".join(r.protein_id for r in first)
        raise StructureValidationError(
            f"{total} protein(s) have no structure file; first: {names}"
        )


def fail_on_mismatch(mismatch: DataFrame) -> None:
    """Fail on the first protein (by protein_ord) whose lengths disagree, giving both."""
    first = mismatch.orderBy("protein_ord").limit(1).collect()
    if first:
        r = first[0]
        raise StructureValidationError(
            f"length mismatch for {r.protein_id}: sequence {r.sequence_length}, "
            f"structure {r.structure_length}"
        )
