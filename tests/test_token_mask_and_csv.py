"""Structure-token mask counts and the score CSV round trip, on small hand-built rows."""

import os

from mutscape.operators.structures import structure_aware_sequence, token_mask_stats

RESIDUES = [
    # protein P1: tokens cover positions 1-3 only; position 2 is low confidence
    ("P1", 1, "M", 90.0), ("P1", 2, "K", 69.99), ("P1", 3, "L", 70.0), ("P1", 4, "V", 10.0),
    ("P1", 5, "A", 95.0),
    # protein P2: no token row at all; one NULL confidence
    ("P2", 1, "G", 50.0), ("P2", 2, "S", None),
    # protein P3: token row with a NULL string, and a token row for another chain
    ("P3", 1, "W", 80.0),
    # protein P4: token string longer than the chain
    ("P4", 1, "C", 30.0), ("P4", 2, "D", 99.0),
]
TOKENS = [("P1", "A", "abc"), ("P3", "A", None), ("P3", "B", "zzzz"), ("P4", "A", "xyzzy"), ("P4", "A", "xyzzy")]


def _frames(spark):
    residues = spark.createDataFrame(RESIDUES, "protein_id string, position int, aa string, plddt double")
    tokens = spark.createDataFrame(TOKENS, "protein_id string, chain string, token_seq string")
    return residues, tokens


def _brute_force(threshold=70.0):
    longest = {}
    for pid, chain, tok in TOKENS:
        if chain == "A" and tok is not None:
            longest[pid] = max(longest.get(pid, ""), tok)
    out = {}
    for pid, pos, _, plddt in RESIDUES:
        n = len(longest[pid]) if pid in longest else None
        missing = n is None or n < pos
        low = plddt is not None and plddt < threshold
        r = out.setdefault(pid, [0, 0, 0, 0, 0])
        r[0] += 1
        r[1] += missing
        r[2] += low
        r[3] += low and not missing
        r[4] += low or missing
    return {k: (*v, v[4] / v[0]) for k, v in out.items()}


def test_token_mask_stats_match_brute_force(spark):
    residues, tokens = _frames(spark)
    got = {r.protein_id: tuple(r)[1:] for r in token_mask_stats(residues, tokens).collect()}
    assert got == _brute_force()
    assert got["P1"][:5] == (5, 2, 2, 1, 3)


def test_token_mask_hidden_equals_masked_sequence_hashes(spark):
    residues, tokens = _frames(spark)
    masked = {r.protein_id: r.token_seq for r in structure_aware_sequence(residues, tokens, mask=True).collect()}
    stats = {r.protein_id: r.hidden for r in token_mask_stats(residues, tokens).collect()}
    assert {k: v.count("#") for k, v in masked.items()} == stats


CURRENT = [
    ("P1", 1, "M", "A", "M1A", -1.5),
    ("P1", 1, "M", "C", "M1C", 0.25),
    ("P1", 2, "K", "A", "K2A", 2.0),
    ("P2", 1, "G", "W", "G1W", -0.75),
]
CURRENT_SCHEMA = "protein_id string, position int, wt_aa string, mut_aa string, mutation string, saprot_score double"


def _expected(spark):
    rows = [(*r, i + 1) for i, r in enumerate(CURRENT)]
    return spark.createDataFrame(rows, CURRENT_SCHEMA + ", line long")
