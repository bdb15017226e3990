"""Column expressions shared by the operators. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mutscape.functions.alphabet import AMINO_ACIDS, THREE_TO_ONE

_CANONICAL_CLASS = f"[{AMINO_ACIDS}]"
_NON_CANONICAL_CLASS = f"[^{AMINO_ACIDS}]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, CR, LF, form feeds), like str.strip()."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def is_canonical(c: Column | str) -> Column:
    """True when the value is exactly one of the twenty standard amino-acid letters."""
    return col_of(c).isin(list(AMINO_ACIDS))


def canonical_count(seq: Column | str) -> Column:
    """Number of characters of a sequence that are standard amino-acid letters."""
    s = col_of(seq)
    return F.length(s) - F.length(F.regexp_replace(s, _CANONICAL_CLASS, ""))


def non_canonical_letters(seq: Column | str) -> Column:
    """Distinct non-standard characters of a sequence, sorted by code point and concatenated."""
    rest = F.regexp_replace(col_of(seq), _CANONICAL_CLASS, "")
    return F.array_join(F.array_sort(F.array_distinct(F.split(rest, ""))), "")


def mutation_label(wt: Column | str, position: Column | str, mut: Column | str) -> Column:
    """Substitution label such as ``G35I``: original letter, 1-based position, new letter."""
    return F.concat(col_of(wt), col_of(position).cast("string"), col_of(mut))


def mutant_id(protein_id: Column | str, mutation: Column | str, group: Column | str) -> Column:
    """Identifier ``<protein>_<mutation>_<group>`` of a selected mutant."""
    return F.concat_ws("_", col_of(protein_id), col_of(mutation), col_of(group))


def mutant_sequence(sequence: Column | str, position: Column | str, mut: Column | str) -> Column:
    """The sequence with the character at the 1-based position replaced by ``mut``."""
    return F.overlay(col_of(sequence), col_of(mut), col_of(position).cast("int"), F.lit(1))


def residue_letter(res_name: Column | str) -> Column:
    """One-letter code of a structure residue name; unknown names read as X."""
    mapping = F.create_map(*[F.lit(x) for kv in THREE_TO_ONE.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.upper(col_of(res_name))), F.lit("X"))


def score_sort_key(score: Column | str) -> Column:
    """Score as a sort key, with -0.0 folded into 0.0 so both sort as equal."""
    s = col_of(score)
    return F.when(s == 0.0, F.lit(0.0)).otherwise(s)


def char_mismatches(a: Column | str, b: Column | str) -> Column:
    """Number of positions up to the shorter length where two strings differ."""
    x, y = col_of(a), col_of(b)
    n = F.least(F.length(x), F.length(y))
    idx = F.sequence(F.lit(1), n)
    diff = F.filter(idx, lambda i: F.substring(x, i, 1) != F.substring(y, i, 1))
    return F.when(n > 0, F.size(diff)).otherwise(F.lit(0))
