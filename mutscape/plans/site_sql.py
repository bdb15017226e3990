"""Reference SQL (DuckDB dialect) for the jobs on sites, changes and readiness, used to test them.

The statements compare all pairs of a protein's residues, which is fine on small inputs.
"""

from __future__ import annotations

from mutscape.functions.alphabet import BINDING_COLUMNS, LIGAND_KEYS
from mutscape.plans.sql import (
    BINDING_HOTSPOTS_SQL,
    CHAIN_A_CTE,
    LENGTH_MISMATCH_SQL,
    MISSING_STRUCTURES_SQL,
    OVERVIEW_INGEST_SQL,
    POSITION_TOLERANCE_SQL,
    PROTEIN_CTES,
    RESIDUE_BINDING_INGEST_SQL,
    SCORE_CTES,
    SCORE_LOOKUP_SQL,
)

# Residues of chain A with the place of their first alpha carbon.
PLACES_CTE = CHAIN_A_CTE + r""",
carbons AS (
  SELECT regexp_replace(file_name, '\.pdb$', '') AS protein_id, line_no,
         TRY_CAST(trim(substr(line, 23, 4)) AS INTEGER) AS res_seq, trim(substr(line, 27, 1)) AS ins_code,
         TRY_CAST(trim(substr(line, 31, 8)) AS DECIMAL(18, 7)) AS x,
         TRY_CAST(trim(substr(line, 39, 8)) AS DECIMAL(18, 7)) AS y,
         TRY_CAST(trim(substr(line, 47, 8)) AS DECIMAL(18, 7)) AS z
  FROM pdb_tag
  WHERE rec = 'ATOM' AND coalesce(m.v, 1) = 1 AND substr(line, 22, 1) = 'A' AND trim(substr(line, 13, 4)) = 'CA'),
first_carbons AS (
  SELECT protein_id, res_seq, ins_code, arg_min(struct_pack(x := x, y := y, z := z), line_no) AS at
  FROM carbons WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL GROUP BY ALL),
places AS (
  SELECT r.protein_id, r.position, r.aa, c.at.x AS x, c.at.y AS y, c.at.z AS z
  FROM chain_res r JOIN first_carbons c
    ON c.protein_id = r.protein_id AND c.res_seq IS NOT DISTINCT FROM r.res_seq AND c.ins_code = r.ins_code)
"""

_SQUARE = "(a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)"

BINDING_POCKETS_SQL = f"""WITH RECURSIVE {PLACES_CTE},
hot AS (SELECT h.ligand, h.score, p.* FROM ({BINDING_HOTSPOTS_SQL}) h
        JOIN places p ON p.protein_id = h.seq_id AND p.position = h.position AND p.aa = h.aa),
links AS (SELECT a.protein_id, a.ligand, a.position AS a, b.position AS b FROM hot a JOIN hot b
          ON a.protein_id = b.protein_id AND a.ligand = b.ligand AND {_SQUARE} <= 64),
reach AS (SELECT protein_id, ligand, a, b FROM links
          UNION SELECT r.protein_id, r.ligand, r.a, l.b FROM reach r JOIN links l
          ON l.protein_id = r.protein_id AND l.ligand = r.ligand AND l.a = r.b),
labels AS (SELECT protein_id, ligand, a AS position, min(b) AS pocket FROM reach GROUP BY ALL)
SELECT protein_id, ligand, pocket, list(position ORDER BY position) AS positions,
       CAST(count(*) AS INTEGER) AS residues, avg(score) AS mean_score
FROM labels JOIN hot USING (protein_id, ligand, position) GROUP BY protein_id, ligand, pocket"""

SENSITIVE_REGIONS_SQL = f"""WITH {PLACES_CTE},
scored AS (SELECT t.wt_aa, t.mean_score, p.* FROM ({POSITION_TOLERANCE_SQL}) t
           JOIN places p ON p.protein_id = t.protein_id AND p.position = t.position AND p.aa = t.wt_aa)
SELECT a.protein_id, a.position, a.wt_aa, a.mean_score,
       CAST(count(*) - 1 AS INTEGER) AS neighbours, avg(b.mean_score) AS region_score
FROM scored a JOIN scored b ON a.protein_id = b.protein_id AND {_SQUARE} <= 64
GROUP BY a.protein_id, a.position, a.wt_aa, a.mean_score"""


def _reaches(column: str) -> str:
    return f"coalesce({column} >= 0.5 AND NOT isnan({column}), false)"


_LIGANDS = ", ".join(f"CASE WHEN {_reaches(c)} THEN '{k}' END" for k, c in zip(LIGAND_KEYS, BINDING_COLUMNS))
_BEST = ", ".join(f"CASE WHEN {_reaches(c)} THEN {c} END" for c in BINDING_COLUMNS)

CANDIDATE_RESIDUES_SQL = f"""WITH {SCORE_CTES}, {CHAIN_A_CTE},
t AS (SELECT protein_id, position, min(wt_aa) AS wt_aa, CAST(count(*) AS INTEGER) AS n, avg(saprot_score) AS mean_score,
             first(mut_aa ORDER BY saprot_score, mut_aa) AS lowest_mut,
             first(mut_aa ORDER BY saprot_score DESC, mut_aa) AS highest_mut
      FROM current GROUP BY protein_id, position),
b AS (SELECT seq_id, position, aa, list_filter([{_LIGANDS}], lambda x: x IS NOT NULL) AS ligands, greatest({_BEST}) AS binding
      FROM ({RESIDUE_BINDING_INGEST_SQL}))
SELECT t.*, b.ligands, b.binding, c.plddt
FROM t JOIN b ON b.seq_id = t.protein_id AND b.position = t.position AND b.aa = t.wt_aa
LEFT JOIN chain_res c ON c.protein_id = t.protein_id AND c.position = t.position
WHERE len(b.ligands) > 0"""

_PAIRS = " UNION ALL ".join(
    f"SELECT m.seq_id, m.parent_id, m.mutated, p.position, p.aa, '{k}' AS ligand, p.{c} AS parent_score, m.{c} AS mutant_score "
    "FROM mutants m JOIN r p ON p.seq_id = m.parent_id AND p.position = m.position"
    for k, c in zip(LIGAND_KEYS, BINDING_COLUMNS)
)

BINDING_SITE_CHANGES_SQL = f"""WITH {PLACES_CTE},
r AS ({RESIDUE_BINDING_INGEST_SQL}),
mutants AS (SELECT *, split_part(seq_id, '_', 1) AS parent_id,
                   TRY_CAST(regexp_extract(split_part(seq_id, '_', 2), '\\d+') AS INTEGER) AS mutated
            FROM r WHERE contains(seq_id, '_') AND regexp_full_match(split_part(seq_id, '_', 2), '[A-Za-z]\\d+[A-Za-z]')),
pairs AS ({_PAIRS}),
placed AS (SELECT p.* FROM places p JOIN r ON r.seq_id = p.protein_id AND r.position = p.position AND r.aa = p.aa)
SELECT q.seq_id, q.parent_id, q.position, q.ligand, q.aa,
       CASE WHEN mutant_score >= 0.5 THEN 'gained' ELSE 'lost' END AS change, parent_score, mutant_score,
       mutant_score - parent_score AS delta, sqrt(CAST({_SQUARE} AS DOUBLE)) AS distance
FROM pairs q LEFT JOIN placed a ON a.protein_id = q.parent_id AND a.position = q.position
LEFT JOIN placed b ON b.protein_id = q.parent_id AND b.position = q.mutated
WHERE parent_score IS NOT NULL AND mutant_score IS NOT NULL AND NOT isnan(parent_score) AND NOT isnan(mutant_score)
  AND (parent_score >= 0.5) <> (mutant_score >= 0.5)"""

_LAST_RUN = "(SELECT run_id FROM score_rows ORDER BY scored_at DESC, run_id DESC LIMIT 1)"

# The current table without the rows of the run that computed scores last.
SCORES_WITHOUT_LAST_RUN_SQL = f"""WITH {SCORE_CTES.replace("FROM score_rows s LEFT", f"FROM (SELECT * FROM score_rows WHERE run_id <> {_LAST_RUN}) s LEFT")}
SELECT * FROM current"""


def _state(name: str, rows: str) -> str:
    """Current scores and both selected tails over some of the valid rows."""
    order = "saprot_score {0}, protein_ord {0}, position {0}, mut_aa {0}"
    return f"""
{name} AS (SELECT v.*, p.protein_ord FROM (SELECT *, row_number() OVER (PARTITION BY protein_id, position, mut_aa
             ORDER BY scored_at DESC, received_at DESC, file_name DESC, line_no DESC, saprot_score DESC) AS rn FROM {rows}) v
           JOIN proteins p ON p.protein_id = v.protein_id WHERE rn = 1),
{name}_tails AS (
  SELECT *, 'low_score' AS selection_group, row_number() OVER (ORDER BY {order.format("ASC")}) AS r FROM {name}
  UNION ALL
  SELECT *, 'high_score' AS selection_group, row_number() OVER (ORDER BY {order.format("DESC")}) AS r FROM {name})"""


SELECTION_CHANGES_SQL = f"""WITH {SCORE_CTES},
early AS (SELECT * FROM valid WHERE received_at <= (SELECT max(received_at) FROM score_rows) - INTERVAL 720 HOUR),
{_state("before", "early")}, {_state("after", "valid")},
b AS (SELECT * FROM before_tails WHERE r <= 10), a AS (SELECT * FROM after_tails WHERE r <= 10),
keys AS (SELECT protein_id, mutation, selection_group FROM a UNION SELECT protein_id, mutation, selection_group FROM b)
SELECT k.protein_id, k.mutation, k.selection_group,
       CASE WHEN b.r IS NULL THEN 'entered' WHEN a.r IS NULL THEN 'left' ELSE 'kept' END AS change,
       CAST(b.r AS INTEGER) AS rank_before, CAST(a.r AS INTEGER) AS rank_after,
       sb.saprot_score AS score_before, sa.saprot_score AS score_after
FROM keys k LEFT JOIN b USING (protein_id, mutation, selection_group) LEFT JOIN a USING (protein_id, mutation, selection_group)
LEFT JOIN before sb ON sb.protein_id = k.protein_id AND sb.mutation = k.mutation
LEFT JOIN after sa ON sa.protein_id = k.protein_id AND sa.mutation = k.mutation"""

PROTEIN_READINESS_SQL = f"""WITH {PROTEIN_CTES},
gaps AS (SELECT protein_id, count(*) AS n FROM ({SCORE_LOOKUP_SQL}) GROUP BY protein_id),
overview AS ({OVERVIEW_INGEST_SQL}),
predicted AS (SELECT seq_id, string_agg(aa, '' ORDER BY position) AS seq FROM ({RESIDUE_BINDING_INGEST_SQL}) GROUP BY seq_id),
found AS (
  SELECT p.protein_id, CAST(p.protein_ord AS BIGINT) AS protein_ord,
         CASE WHEN p.protein_id IN (SELECT protein_id FROM ({MISSING_STRUCTURES_SQL})) THEN 'missing'
              WHEN p.protein_id IN (SELECT protein_id FROM ({LENGTH_MISMATCH_SQL})) THEN 'length_mismatch' ELSE 'ok' END AS structure,
         coalesce(g.n, 0) AS missing_scores,
         CASE WHEN o.seq_id IS NULL THEN 'missing'
              WHEN o.length <> length(p.sequence) OR coalesce(b.seq <> p.sequence, false) THEN 'stale' ELSE 'ok' END AS binding
  FROM proteins p LEFT JOIN gaps g ON g.protein_id = p.protein_id LEFT JOIN overview o ON o.seq_id = p.protein_id
  LEFT JOIN predicted b ON b.seq_id = p.protein_id)
SELECT *, structure = 'ok' AND binding = 'ok' AND missing_scores = 0 AS ready FROM found"""


_FIELD = " ".join(
    f"WHEN length(CAST(CAST(round(mean_score, {d}) AS DECIMAL(38, {d})) AS VARCHAR)) <= 6 "
    f"THEN lpad(CAST(CAST(round(mean_score, {d}) AS DECIMAL(38, {d})) AS VARCHAR), 6, ' ')"
    for d in (2, 1, 0)
)

PAINTED_LINES_SQL = f"""WITH {CHAIN_A_CTE},
scored AS (SELECT r.protein_id, r.res_seq, r.ins_code, t.mean_score FROM chain_res r
           JOIN ({POSITION_TOLERANCE_SQL}) t ON t.protein_id = r.protein_id AND t.position = r.position AND t.wt_aa = r.aa)
SELECT l.line_id, l.file_name, l.line_no,
       CASE WHEN rtrim(substr(line, 1, 6)) = 'ATOM' AND substr(line, 22, 1) = 'A'
            THEN rpad(substr(line, 1, 60), 60, ' ') || CASE WHEN mean_score IS NULL THEN '      ' {_FIELD} ELSE '      ' END || substr(line, 67)
            ELSE line END AS line
FROM pdb_lines l LEFT JOIN scored s
  ON s.protein_id = regexp_replace(l.file_name, '\\.pdb$', '') AND s.ins_code = trim(substr(line, 27, 1))
 AND s.res_seq IS NOT DISTINCT FROM TRY_CAST(trim(substr(line, 23, 4)) AS INTEGER)
 AND rtrim(substr(line, 1, 6)) = 'ATOM'"""
