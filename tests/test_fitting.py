"""Pairing of sequences with structures against all possible pairings, and jobs that use it.

Sequences and structures are made up for the tests.
"""

import itertools
import random
from mutscape.plans import fitted
from mutscape.plans import queries as q


def plain_pairing(a, b):
    """The best of all pairings: least cost, then earliest partners, None counting as latest."""
    best = None
    for k in range(min(len(a), len(b)) + 1):
        for left in itertools.combinations(range(len(a)), k):
            for right in itertools.combinations(range(len(b)), k):
                cost = len(a) + len(b) - 2 * k + sum(a[i] != b[j] for i, j in zip(left, right))
                partners = dict(zip(left, right))
                key = cost, [partners.get(i, len(b)) for i in range(len(a))]
                best = min(best or key, key)
    return [None if p == len(b) else p + 1 for p in best[1]], best[0]


def test_rows_of_the_given_tables(spark, sf01):
    rows = fitted.fit_structures(spark, sf01).collect()
    sequences = {r.protein_id: r.sequence for r in q.fasta_ingest(spark, sf01).collect()}
    residues = {(r.protein_id, r.position): r for r in q.chain_residues(spark, sf01).collect()}
    tokens = {r.protein_id: r.token_seq for r in q.table(spark, sf01, "struct_tokens").where("chain = 'A'").collect()}
    mismatched = {r.protein_id for r in q.length_mismatch(spark, sf01).collect()}
    found = {}
    for r in sorted(rows):
        found.setdefault(r.protein_id, []).append(r)
        if r.structure_position is None:
            assert (r.structure_aa, r.plddt, r.token) == (None, None, "#")
        else:
            residue, token = residues[r.protein_id, r.structure_position], tokens.get(r.protein_id) or ""
            assert (r.structure_aa, r.plddt) == (residue.aa, residue.plddt)
            assert r.token == (token[r.structure_position - 1 : r.structure_position] or "#")
    assert set(found) == {p for p, _ in residues} & {p for p, s in sequences.items() if s}
    for protein, fit in found.items():
        assert "".join(r.aa for r in fit) == sequences[protein] and (fit[0].edits > 0) >= (protein in mismatched)
