"""Reference SQL (DuckDB dialect) for the results of whole runs, used to test them."""

from __future__ import annotations

from mutscape.functions.alphabet import AMINO_ACIDS, BINDING_COLUMNS, LIGANDS
from mutscape.plans.sql import LENGTH_MISMATCH_SQL, MISSING_STRUCTURES_SQL, OVERVIEW_INGEST_SQL, SCORE_CTES

_RANKED = f"""{SCORE_CTES},
offenders AS (SELECT protein_id FROM ({MISSING_STRUCTURES_SQL}) UNION ALL SELECT protein_id FROM ({LENGTH_MISMATCH_SQL})),
keyed AS (SELECT c.*, p.protein_ord FROM current c JOIN proteins p ON p.protein_id = c.protein_id
          WHERE c.protein_id NOT IN (SELECT protein_id FROM offenders)),
ranked AS (SELECT protein_id, position, wt_aa, mut_aa, mutation, saprot_score,
                  row_number() OVER (ORDER BY saprot_score, protein_ord, position, mut_aa) AS saprot_rank,
                  row_number() OVER (ORDER BY saprot_score DESC, protein_ord DESC, position DESC, mut_aa DESC) AS from_top
           FROM keyed),
overview AS ({OVERVIEW_INGEST_SQL})"""

_SCORES = "r.protein_id, r.position, r.wt_aa, r.mut_aa, r.mutation, r.saprot_score, CAST(r.saprot_rank AS BIGINT) AS saprot_rank"


def _metrics(alias: str, prefix: str) -> str:
    binding = [f"{alias}.{c} AS {prefix}_{name}_Binding" for name, c in zip(LIGANDS, BINDING_COLUMNS)]
    return ", ".join([*binding, f"{alias}.length AS {prefix}_Length", f"{alias}.plddt AS {prefix}_pLDDT", f"{alias}.ptm AS {prefix}_pTM"])


_DELTAS = ", ".join(f"m.{c} - o.{c} AS delta_{name}_Binding" for name, c in zip(LIGANDS, BINDING_COLUMNS))

ORIGINALS_RESULT_SQL = f"""WITH {_RANKED}
SELECT {_SCORES}, {_metrics("o", "original")} FROM ranked r LEFT JOIN overview o ON o.seq_id = r.protein_id"""

WHOLE_RESULT_SQL = f"""WITH {_RANKED},
tails AS (SELECT *, 'low_score' AS selection_group, CAST(saprot_rank AS INTEGER) AS selection_rank FROM ranked WHERE saprot_rank <= 10
          UNION ALL SELECT *, 'high_score', CAST(from_top AS INTEGER) FROM ranked WHERE from_top <= 10),
selected AS (SELECT *, protein_id || '_' || mutation || '_' || selection_group AS gpsite_id FROM tails)
SELECT {_SCORES}, {_metrics("o", "original")}, s.selection_group, s.selection_rank, s.gpsite_id AS gpsite_mutant_id,
       {_metrics("m", "mutant")}, {_DELTAS}
FROM ranked r LEFT JOIN overview o ON o.seq_id = r.protein_id
LEFT JOIN selected s ON s.saprot_rank = r.saprot_rank LEFT JOIN overview m ON m.seq_id = s.gpsite_id"""


def _ranks(name: str, rows: str) -> str:
    return f"""
{name} AS (SELECT v.*, row_number() OVER (ORDER BY saprot_score, protein_ord, position, mut_aa) AS r
           FROM (SELECT *, row_number() OVER (PARTITION BY protein_id, position, mut_aa
                   ORDER BY scored_at DESC, received_at DESC, file_name DESC, line_no DESC, saprot_score DESC) AS rn FROM {rows}) v
           JOIN proteins p ON p.protein_id = v.protein_id WHERE rn = 1)"""


# Global ranks after all deliveries, and before those of the last day with any.
RANKS_AROUND_LAST_DAY_SQL = f"""WITH {SCORE_CTES},
earlier AS (SELECT * FROM valid WHERE CAST(received_at AS DATE) < (SELECT max(CAST(received_at AS DATE)) FROM score_rows)),
{_ranks("now", "valid")}, {_ranks("before", "earlier")}
SELECT n.protein_id, n.position, n.wt_aa, n.mut_aa, n.mutation, n.saprot_score, CAST(n.r AS BIGINT) AS saprot_rank,
       CAST(b.r AS BIGINT) AS previous_rank
FROM now n LEFT JOIN before b ON b.protein_id = n.protein_id AND b.position = n.position AND b.mut_aa = n.mut_aa"""

# Per protein, how many of its variants have a valid score, and when the first and the last got one.
PROTEIN_COMPLETION_SQL = f"""WITH {SCORE_CTES},
firsts AS (SELECT protein_id, position, mut_aa, min(received_at) AS since FROM valid GROUP BY ALL),
counted AS (SELECT protein_id, count(*) AS scored, min(since) AS first_at, max(since) AS last_at FROM firsts GROUP BY protein_id)
SELECT c.protein_id, CAST(19 * length(regexp_replace(p.sequence, '[^{AMINO_ACIDS}]', '', 'g')) AS BIGINT) AS expected, scored, first_at,
       CASE WHEN scored = 19 * length(regexp_replace(p.sequence, '[^{AMINO_ACIDS}]', '', 'g')) THEN last_at END AS completed_at
FROM counted c JOIN proteins p ON p.protein_id = c.protein_id"""
