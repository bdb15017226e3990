"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each statement runs over the input tables registered as views under their own names
(``fasta_lines``, ``pdb_lines``, ``struct_tokens``, ``score_rows``, ``binding_residues``,
``binding_overview``). The statements are written independently of the Spark code: plain
window functions over whole tables, which is fine for a test oracle on small inputs.
"""

from __future__ import annotations

from mutscape.functions.alphabet import AMINO_ACIDS, BINDING_COLUMNS, LIGAND_KEYS, THREE_TO_ONE, TOP_K

_AA_LIST = ", ".join(f"'{a}'" for a in AMINO_ACIDS)

# FASTA lines -> records -> one protein per id (last sequence at the first place).
PROTEIN_CTES = r"""
fa_text AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '\r$', ''), '^\s+|\s+$', '', 'g') AS text
  FROM fasta_lines),
fa_tag AS (
  SELECT *, starts_with(text, '>') AS is_header,
         CASE WHEN starts_with(text, '>') THEN regexp_extract(text, '^>\s*(\S*)', 1) END AS header_id,
         max(CASE WHEN starts_with(text, '>') THEN line_no END) OVER (
           PARTITION BY file_name ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec_line
  FROM fa_text),
fa_records AS (
  SELECT b.file_name, b.rec_line AS line_no, h.header_id AS protein_id,
         upper(coalesce(string_agg(CASE WHEN NOT b.is_header THEN b.text END, '' ORDER BY b.line_no), '')) AS sequence,
         count(CASE WHEN NOT b.is_header THEN 1 END) AS body_lines
  FROM fa_tag b JOIN fa_tag h ON h.file_name = b.file_name AND h.line_no = b.rec_line
  WHERE b.rec_line IS NOT NULL AND b.text <> ''
  GROUP BY b.file_name, b.rec_line, h.header_id),
fa_places AS (
  SELECT *, row_number() OVER (PARTITION BY protein_id ORDER BY file_name, line_no) AS first_rn,
            row_number() OVER (PARTITION BY protein_id ORDER BY file_name DESC, line_no DESC) AS last_rn
  FROM fa_records),
proteins AS (
  SELECT f.protein_id, l.sequence, row_number() OVER (ORDER BY f.file_name, f.line_no) AS protein_ord
  FROM fa_places f JOIN fa_places l ON l.protein_id = f.protein_id AND l.last_rn = 1
  WHERE f.first_rn = 1)
"""

# Delivered scores -> validation reason -> current score per variant.
SCORE_CTES = PROTEIN_CTES + rf""",
checked AS (
  SELECT s.*, CASE
    WHEN p.sequence IS NULL THEN 'unknown_protein'
    WHEN NOT coalesce(s.wt_aa IN ({_AA_LIST}) AND s.mut_aa IN ({_AA_LIST}) AND s.wt_aa <> s.mut_aa, false)
      THEN 'bad_residue'
    WHEN NOT coalesce(s.position BETWEEN 1 AND length(p.sequence), false) THEN 'bad_position'
    WHEN substr(p.sequence, s.position, 1) <> s.wt_aa THEN 'wt_mismatch'
    WHEN NOT coalesce(upper(regexp_replace(s.mutation, '^\s+|\s+$', '', 'g'))
                      = s.wt_aa || CAST(s.position AS VARCHAR) || s.mut_aa, false) THEN 'bad_label'
    WHEN s.saprot_score IS NULL OR isnan(s.saprot_score) OR isinf(s.saprot_score) THEN 'null_score'
  END AS reason
  FROM score_rows s LEFT JOIN proteins p ON p.protein_id = s.protein_id),
valid AS (
  SELECT * REPLACE (upper(regexp_replace(mutation, '^\s+|\s+$', '', 'g')) AS mutation)
  FROM checked WHERE reason IS NULL),
current AS (
  SELECT protein_id, position, wt_aa, mut_aa, mutation, saprot_score, run_id, scored_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY protein_id, position, mut_aa
      ORDER BY scored_at DESC, received_at DESC, file_name DESC, line_no DESC, saprot_score DESC) AS rn
    FROM valid) WHERE rn = 1)
"""

PROTEINS_SQL = f"WITH {PROTEIN_CTES} SELECT protein_id, sequence, CAST(protein_ord AS BIGINT) AS protein_ord FROM proteins"

FASTA_DUPLICATE_IDS_SQL = f"""WITH {PROTEIN_CTES}
SELECT protein_id, count(*) AS n_records, count(DISTINCT sequence) AS n_sequences,
       arg_min(file_name, file_name || chr(0) || lpad(CAST(line_no AS VARCHAR), 12, '0')) AS first_file,
       arg_max(file_name, file_name || chr(0) || lpad(CAST(line_no AS VARCHAR), 12, '0')) AS last_file
FROM fa_records GROUP BY protein_id HAVING count(*) >= 2"""

FASTA_EMPTY_RECORDS_SQL = f"""WITH {PROTEIN_CTES}
SELECT protein_id, file_name, CAST(line_no AS INTEGER) AS line_no FROM fa_records WHERE body_lines = 0"""

SEQUENCE_STATS_SQL = f"""WITH {PROTEIN_CTES}
SELECT protein_id, CAST(length(sequence) AS INTEGER) AS length,
       CAST(length(sequence) - length(regexp_replace(sequence, '[{AMINO_ACIDS}]', '', 'g')) AS INTEGER) AS canonical,
       CAST(length(regexp_replace(sequence, '[{AMINO_ACIDS}]', '', 'g')) AS INTEGER) AS other,
       coalesce(array_to_string(list_sort(list_distinct(string_split(regexp_replace(sequence, '[{AMINO_ACIDS}]', '', 'g'), ''))), ''), '') AS other_letters,
       CAST(19 * (length(sequence) - length(regexp_replace(sequence, '[{AMINO_ACIDS}]', '', 'g'))) AS BIGINT) AS expected_variants
FROM proteins"""

RESIDUES_SQL = f"""WITH {PROTEIN_CTES}
SELECT protein_id, CAST(i AS INTEGER) AS position, substr(sequence, i, 1) AS aa
FROM proteins, range(1, length(sequence) + 1) t(i)"""

SATURATION_VARIANTS_SQL = f"""WITH {PROTEIN_CTES},
res AS (SELECT protein_id, CAST(i AS INTEGER) AS position, substr(sequence, i, 1) AS wt_aa
        FROM proteins, range(1, length(sequence) + 1) t(i)),
letters AS (SELECT unnest(string_split('{AMINO_ACIDS}', '')) AS mut_aa)
SELECT protein_id, position, wt_aa, mut_aa, wt_aa || CAST(position AS VARCHAR) || mut_aa AS mutation
FROM res, letters WHERE wt_aa IN ({_AA_LIST}) AND mut_aa <> wt_aa"""

CURRENT_SCORES_SQL = f"WITH {SCORE_CTES} SELECT * FROM current"

QUARANTINE_SQL = f"""WITH {SCORE_CTES}
SELECT protein_id, position, wt_aa, mut_aa, mutation, saprot_score, run_id, file_name, line_no,
       scored_at, received_at, reason
FROM checked WHERE reason IS NOT NULL"""

GLOBAL_RANK_SQL = f"""WITH {SCORE_CTES}
SELECT c.protein_id, c.position, c.wt_aa, c.mut_aa, c.mutation, c.saprot_score,
       CAST(row_number() OVER (ORDER BY c.saprot_score, p.protein_ord, c.position, c.mut_aa) AS BIGINT) AS saprot_rank
FROM current c JOIN proteins p ON p.protein_id = c.protein_id"""

SELECT_EXTREMES_SQL = f"""WITH {SCORE_CTES},
keyed AS (SELECT c.*, p.protein_ord, p.sequence FROM current c JOIN proteins p ON p.protein_id = c.protein_id),
lo AS (SELECT *, 'low_score' AS selection_group,
              row_number() OVER (ORDER BY saprot_score, protein_ord, position, mut_aa) AS selection_rank FROM keyed),
hi AS (SELECT *, 'high_score' AS selection_group,
              row_number() OVER (ORDER BY saprot_score DESC, protein_ord DESC, position DESC, mut_aa DESC) AS selection_rank
       FROM keyed),
sel AS (SELECT * FROM lo WHERE selection_rank <= 10 UNION ALL SELECT * FROM hi WHERE selection_rank <= 10)
SELECT protein_id, position, wt_aa, mut_aa, mutation, saprot_score, selection_group,
       CAST(selection_rank AS INTEGER) AS selection_rank,
       protein_id || '_' || mutation || '_' || selection_group AS mutant_id,
       protein_id || '_' || mutation || '_' || selection_group AS gpsite_id,
       substr(sequence, 1, position - 1) || mut_aa || substr(sequence, position + 1) AS mutant_sequence
FROM sel"""

PER_PROTEIN_EXTREMES_SQL = f"""WITH {SCORE_CTES},
lo AS (SELECT protein_id, 'low_score' AS selection_group,
              row_number() OVER (PARTITION BY protein_id ORDER BY saprot_score, position, mut_aa) AS rank,
              position, mutation, saprot_score FROM current),
hi AS (SELECT protein_id, 'high_score' AS selection_group,
              row_number() OVER (PARTITION BY protein_id ORDER BY saprot_score DESC, position DESC, mut_aa DESC) AS rank,
              position, mutation, saprot_score FROM current)
SELECT protein_id, selection_group, CAST(rank AS INTEGER) AS rank, position, mutation, saprot_score
FROM (SELECT * FROM lo UNION ALL SELECT * FROM hi) WHERE rank <= 3"""

PROTEIN_SCORE_PROFILE_SQL = f"""WITH {SCORE_CTES}
SELECT protein_id, count(*) AS n_variants, min(saprot_score) AS min_score, avg(saprot_score) AS mean_score,
       max(saprot_score) AS max_score, count(*) FILTER (WHERE saprot_score < -2.0) AS n_below
FROM current GROUP BY protein_id"""

POSITION_TOLERANCE_SQL = f"""WITH {SCORE_CTES}
SELECT protein_id, position, min(wt_aa) AS wt_aa, CAST(count(*) AS INTEGER) AS n, avg(saprot_score) AS mean_score,
       min(saprot_score) AS min_score, max(saprot_score) AS max_score,
       (list_sort(list({{'s': saprot_score, 'm': mut_aa}})))[1].m AS worst_mut
FROM current GROUP BY protein_id, position"""

SUBSTITUTION_MATRIX_SQL = f"""WITH {SCORE_CTES}
SELECT wt_aa, mut_aa, count(*) AS n, avg(saprot_score) AS mean_score, stddev_samp(saprot_score) AS stddev_score
FROM current GROUP BY wt_aa, mut_aa"""

SCORE_HISTOGRAM_SQL = f"""WITH {SCORE_CTES}
SELECT CAST(floor(saprot_score / 0.5) * 0.5 AS DOUBLE) AS bin_low, count(*) AS rows
FROM current GROUP BY 1"""

SCORE_COVERAGE_SQL = f"""WITH {SCORE_CTES},
exp AS (SELECT protein_id,
               CAST(19 * (length(sequence) - length(regexp_replace(sequence, '[{AMINO_ACIDS}]', '', 'g'))) AS BIGINT) AS expected
        FROM proteins),
got AS (SELECT protein_id, count(*) AS scored FROM current GROUP BY protein_id)
SELECT e.protein_id, e.expected, CAST(coalesce(g.scored, 0) AS BIGINT) AS scored,
       CASE WHEN e.expected > 0 THEN coalesce(g.scored, 0) / e.expected END AS coverage,
       coalesce(g.scored, 0) = e.expected AS complete
FROM exp e LEFT JOIN got g ON g.protein_id = e.protein_id"""

SCORE_LOOKUP_SQL = f"""WITH {SCORE_CTES},
res AS (SELECT protein_id, protein_ord, CAST(i AS INTEGER) AS position, substr(sequence, i, 1) AS wt_aa
        FROM proteins, range(1, length(sequence) + 1) t(i)),
letters AS (SELECT unnest(string_split('{AMINO_ACIDS}', '')) AS mut_aa),
var AS (SELECT protein_id, protein_ord, position, mut_aa, wt_aa || CAST(position AS VARCHAR) || mut_aa AS mutation
        FROM res, letters WHERE wt_aa IN ({_AA_LIST}) AND mut_aa <> wt_aa)
SELECT v.protein_id, CAST(v.protein_ord AS BIGINT) AS protein_ord, v.position, v.mutation FROM var v
WHERE NOT EXISTS (SELECT 1 FROM current c WHERE c.protein_id = v.protein_id AND c.position = v.position
                  AND c.mut_aa = v.mut_aa)"""

RESCORE_DRIFT_SQL = f"""WITH {SCORE_CTES},
ver AS (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY protein_id, position, mut_aa, scored_at
                                       ORDER BY received_at DESC, file_name DESC, line_no DESC, saprot_score DESC) AS rn
          FROM valid) WHERE rn = 1)
SELECT protein_id, position, mut_aa, count(*) AS n_versions,
       arg_min(saprot_score, scored_at) AS first_score, arg_max(saprot_score, scored_at) AS last_score,
       arg_max(saprot_score, scored_at) - arg_min(saprot_score, scored_at) AS delta,
       arg_max(run_id, scored_at) AS last_run
FROM ver GROUP BY protein_id, position, mut_aa HAVING count(*) >= 2"""

RUN_SCORE_AGREEMENT_SQL = f"""WITH {SCORE_CTES},
per_run AS (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY run_id, protein_id, position, mut_aa
                                       ORDER BY scored_at DESC, received_at DESC, file_name DESC, line_no DESC,
                                                saprot_score DESC) AS rn
          FROM valid) WHERE rn = 1)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared,
       avg(abs(a.saprot_score - b.saprot_score)) AS mean_abs_diff,
       max(abs(a.saprot_score - b.saprot_score)) AS max_abs_diff,
       CASE WHEN count(*) >= 2 AND var_pop(a.saprot_score) > 0 AND var_pop(b.saprot_score) > 0
            THEN corr(a.saprot_score, b.saprot_score) END AS pearson
FROM per_run a JOIN per_run b ON a.protein_id = b.protein_id AND a.position = b.position
     AND a.mut_aa = b.mut_aa AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id"""

RUN_SUMMARY_SQL = """
SELECT run_id, count(*) AS rows, count(DISTINCT protein_id) AS proteins,
       count(*) FILTER (WHERE saprot_score IS NULL) AS null_scores,
       count(*) - count(DISTINCT (protein_id, position, wt_aa, mut_aa, mutation, saprot_score, run_id, file_name,
                                  line_no, scored_at, received_at)) AS repeated_rows,
       min(scored_at) AS first_scored, max(scored_at) AS last_scored, max(received_at) AS last_received
FROM score_rows GROUP BY run_id"""

LATE_ARRIVALS_SQL = """
SELECT run_id, CAST(scored_at AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(scored_at) > 86400000000) AS late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(scored_at)) / 1000000) AS BIGINT) AS max_lag_s
FROM score_rows GROUP BY run_id, CAST(scored_at AS DATE)"""

SCORE_FILE_INTEGRITY_SQL = """
SELECT file_name, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
       count(*) - count(DISTINCT line_no) AS repeated, max(line_no) AS max_line,
       greatest(max(line_no) - 1, 0) - count(DISTINCT line_no) FILTER (WHERE line_no >= 2) AS missing,
       count(DISTINCT run_id) AS runs
FROM score_rows GROUP BY file_name"""

STRUCTURE_CATALOG_SQL = r"""
SELECT DISTINCT regexp_replace(file_name, '\.pdb$', '') AS protein_id FROM pdb_lines WHERE file_name LIKE '%.pdb'"""

PDB_RECORD_COUNTS_SQL = r"""
WITH last AS (SELECT file_name, arg_max(regexp_replace(line, '^\s+|\s+$', '', 'g'), line_no) AS t
              FROM pdb_lines GROUP BY file_name)
SELECT l.file_name, upper(trim(substr(l.line, 1, 6))) AS record, count(*) AS lines, any_value(x.t = 'END') AS ends_with_end
FROM pdb_lines l JOIN last x ON x.file_name = l.file_name GROUP BY 1, 2"""

ATOMS_CTE = r"""
pdb_tag AS (
  SELECT file_name, line_no, line, rtrim(substr(line, 1, 6)) AS rec,
         max(CASE WHEN rtrim(substr(line, 1, 6)) = 'MODEL'
                  THEN struct_pack(o := line_no, v := TRY_CAST(regexp_extract(line, '^MODEL\s+(-?\d+)', 1) AS INTEGER)) END)
           OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM pdb_lines),
atoms AS (
  SELECT regexp_replace(file_name, '\.pdb$', '') AS protein_id, coalesce(m.v, 1) AS model,
         TRY_CAST(trim(substr(line, 7, 5)) AS INTEGER) AS serial, trim(substr(line, 13, 4)) AS atom_name,
         trim(substr(line, 17, 1)) AS alt_loc, trim(substr(line, 18, 3)) AS res_name,
         trim(substr(line, 22, 1)) AS chain, TRY_CAST(trim(substr(line, 23, 4)) AS INTEGER) AS res_seq,
         trim(substr(line, 27, 1)) AS ins_code, TRY_CAST(trim(substr(line, 31, 8)) AS DOUBLE) AS x,
         TRY_CAST(trim(substr(line, 39, 8)) AS DOUBLE) AS y, TRY_CAST(trim(substr(line, 47, 8)) AS DOUBLE) AS z,
         TRY_CAST(trim(substr(line, 55, 6)) AS DOUBLE) AS occupancy,
         TRY_CAST(trim(substr(line, 61, 6)) AS DOUBLE) AS plddt, trim(substr(line, 77, 2)) AS element
  FROM pdb_tag WHERE rec = 'ATOM')
"""

STRUCTURE_ATOMS_SQL = f"WITH {ATOMS_CTE} SELECT * FROM atoms"

STRUCTURE_CONFIDENCE_SQL = f"""WITH {ATOMS_CTE}
SELECT protein_id, count(*) AS n_atoms, avg(plddt) AS mean_plddt, round(avg(plddt), 1) AS plddt_1dp
FROM atoms WHERE model = 1 GROUP BY protein_id"""

CHAIN_A_RESIDUE_COUNT_SQL = f"""WITH {ATOMS_CTE}
SELECT protein_id, CAST(count(DISTINCT (res_seq, ins_code)) AS INTEGER) AS residues
FROM atoms WHERE model = 1 AND chain = 'A' GROUP BY protein_id"""

OVERVIEW_INGEST_SQL = f"""
SELECT seq_id, length, plddt, ptm, {", ".join(BINDING_COLUMNS)},
       CASE WHEN contains(file_name, 'gpsite_mutants/') THEN 'mutant' ELSE 'original' END AS source
FROM (SELECT *, row_number() OVER (PARTITION BY seq_id ORDER BY file_name DESC, line_no DESC) AS rn
      FROM binding_overview) WHERE rn = 1"""

RESIDUE_BINDING_INGEST_SQL = f"""
WITH bad AS (SELECT DISTINCT seq_id FROM binding_residues GROUP BY seq_id, position HAVING count(*) > 1)
SELECT seq_id, position, aa, {", ".join(BINDING_COLUMNS)} FROM binding_residues
WHERE seq_id NOT IN (SELECT seq_id FROM bad)"""


def _topk_mean(col: str, k: int) -> str:
    top = f"list_slice(list_sort(list({col}) FILTER (WHERE {col} IS NOT NULL), 'DESC'), 1, {k})"
    return f"CASE WHEN len({top}) > 0 THEN list_sum({top}) / len({top}) END AS {col}"


BINDING_OVERVIEW_FROM_RESIDUES_SQL = f"""
WITH bad AS (SELECT DISTINCT seq_id FROM binding_residues GROUP BY seq_id, position HAVING count(*) > 1),
r AS (SELECT * FROM binding_residues WHERE seq_id NOT IN (SELECT seq_id FROM bad))
SELECT seq_id, CAST(count(*) AS INTEGER) AS length,
       {", ".join(_topk_mean(c, TOP_K[k]) for k, c in zip(LIGAND_KEYS, BINDING_COLUMNS))}
FROM r GROUP BY seq_id"""

BINDING_HOTSPOTS_SQL = f"""
WITH bad AS (SELECT DISTINCT seq_id FROM binding_residues GROUP BY seq_id, position HAVING count(*) > 1),
r AS (SELECT * FROM binding_residues WHERE seq_id NOT IN (SELECT seq_id FROM bad)),
u AS (UNPIVOT r ON {", ".join(BINDING_COLUMNS)} INTO NAME col VALUE score)
SELECT seq_id, position, replace(col, '_binding', '') AS ligand, aa, score FROM u WHERE score >= 0.5"""

_RESIDUE_LETTER = "CASE upper(res_name) " + " ".join(
    f"WHEN '{three}' THEN '{one}'" for three, one in THREE_TO_ONE.items()
) + " ELSE 'X' END"

CHAIN_A_CTE = ATOMS_CTE + f""",
chain_res AS (
  SELECT protein_id,
         CAST(row_number() OVER (PARTITION BY protein_id ORDER BY res_seq NULLS FIRST, ins_code) AS INTEGER) AS position,
         res_seq, ins_code, {_RESIDUE_LETTER} AS aa, plddt, n_atoms
  FROM (SELECT protein_id, res_seq, ins_code, arg_min(res_name, serial) AS res_name, avg(plddt) AS plddt,
               CAST(count(*) AS INTEGER) AS n_atoms
        FROM atoms WHERE model = 1 AND chain = 'A' GROUP BY protein_id, res_seq, ins_code))
"""

CHAIN_RESIDUES_SQL = f"WITH {CHAIN_A_CTE} SELECT * FROM chain_res"

LOW_CONFIDENCE_POSITIONS_SQL = f"""WITH {CHAIN_A_CTE}
SELECT protein_id, CAST(count(*) AS INTEGER) AS residues,
       CAST(count(*) FILTER (WHERE plddt < 70) AS INTEGER) AS masked,
       count(*) FILTER (WHERE plddt < 70) / count(*) AS fraction,
       min(position) FILTER (WHERE plddt < 70) AS first_masked,
       max(position) FILTER (WHERE plddt < 70) AS last_masked
FROM chain_res GROUP BY protein_id"""

STRUCTURE_AWARE_SEQUENCE_SQL = f"""WITH {CHAIN_A_CTE},
tok AS (SELECT protein_id, max(token_seq) AS token_seq FROM struct_tokens WHERE chain = 'A' GROUP BY protein_id),
r AS (SELECT c.protein_id, c.position, c.aa,
             CASE WHEN t.token_seq IS NULL OR length(t.token_seq) < c.position THEN '#'
                  ELSE substr(t.token_seq, c.position, 1) END AS tk
      FROM chain_res c LEFT JOIN tok t ON t.protein_id = c.protein_id)
SELECT protein_id, string_agg(aa, '' ORDER BY position) AS structure_seq,
       string_agg(tk, '' ORDER BY position) AS token_seq,
       string_agg(aa || tk, '' ORDER BY position) AS combined_seq
FROM r GROUP BY protein_id"""

STRUCTURE_TOKEN_MASK_STATS_SQL = f"""WITH {CHAIN_A_CTE},
tok AS (SELECT protein_id, length(max(token_seq)) AS n FROM struct_tokens WHERE chain = 'A' GROUP BY protein_id),
r AS (SELECT c.protein_id, (t.n IS NULL OR t.n < c.position) AS missing, coalesce(c.plddt < 70, false) AS low
      FROM chain_res c LEFT JOIN tok t ON t.protein_id = c.protein_id)
SELECT protein_id, CAST(count(*) AS INTEGER) AS residues,
       CAST(count(*) FILTER (WHERE missing) AS INTEGER) AS token_missing,
       CAST(count(*) FILTER (WHERE low) AS INTEGER) AS low_confidence,
       CAST(count(*) FILTER (WHERE low AND NOT missing) AS INTEGER) AS mask_hidden,
       CAST(count(*) FILTER (WHERE low OR missing) AS INTEGER) AS hidden,
       count(*) FILTER (WHERE low OR missing) / count(*) AS hidden_fraction
FROM r GROUP BY protein_id"""

MISSING_STRUCTURES_SQL = f"""WITH {PROTEIN_CTES}
SELECT protein_id, CAST(protein_ord AS BIGINT) AS protein_ord FROM proteins
WHERE protein_id NOT IN (SELECT regexp_replace(file_name, '\\.pdb$', '') FROM pdb_lines WHERE file_name LIKE '%.pdb')"""

LENGTH_MISMATCH_SQL = f"""WITH {PROTEIN_CTES}, {CHAIN_A_CTE},
cnt AS (SELECT protein_id, CAST(count(*) AS INTEGER) AS structure_length FROM chain_res GROUP BY protein_id)
SELECT p.protein_id, CAST(p.protein_ord AS BIGINT) AS protein_ord, CAST(length(p.sequence) AS INTEGER) AS sequence_length,
       c.structure_length
FROM proteins p LEFT JOIN cnt c ON c.protein_id = p.protein_id
WHERE p.protein_id IN (SELECT regexp_replace(file_name, '\\.pdb$', '') FROM pdb_lines WHERE file_name LIKE '%.pdb')
  AND (c.structure_length IS NULL OR c.structure_length <> length(p.sequence))"""

STRUCTURE_SEQUENCE_AGREEMENT_SQL = f"""WITH {PROTEIN_CTES}, {CHAIN_A_CTE}
SELECT p.protein_id, CAST(length(p.sequence) AS INTEGER) AS sequence_length,
       CAST(count(*) AS INTEGER) AS structure_length,
       CAST(count(*) FILTER (WHERE c.position <= length(p.sequence) AND substr(p.sequence, c.position, 1) <> c.aa) AS INTEGER) AS mismatches,
       length(p.sequence) = count(*)
         AND count(*) FILTER (WHERE c.position <= length(p.sequence) AND substr(p.sequence, c.position, 1) <> c.aa) = 0 AS identical
FROM proteins p JOIN chain_res c ON c.protein_id = p.protein_id GROUP BY p.protein_id, p.sequence"""

STRUCTURE_CHAIN_SUMMARY_SQL = f"""WITH {ATOMS_CTE},
res AS (SELECT protein_id, chain, res_seq, ins_code, count(*) FILTER (WHERE alt_loc <> '') AS alt
        FROM atoms WHERE model = 1 GROUP BY protein_id, chain, res_seq, ins_code),
num AS (SELECT *, lead(res_seq) OVER (PARTITION BY protein_id, chain ORDER BY res_seq NULLS FIRST, ins_code) AS nxt FROM res),
models AS (SELECT protein_id, count(DISTINCT model) AS n_models FROM atoms GROUP BY protein_id),
het AS (SELECT regexp_replace(file_name, '\\.pdb$', '') AS protein_id,
               count(*) FILTER (WHERE rtrim(substr(line, 1, 6)) = 'HETATM') AS hetero_lines
        FROM pdb_lines GROUP BY file_name)
SELECT n.protein_id, n.chain, CAST(count(*) AS INTEGER) AS residues, min(n.res_seq) AS first_res_seq,
       max(n.res_seq) AS last_res_seq, CAST(count(*) FILTER (WHERE n.nxt - n.res_seq > 1) AS INTEGER) AS gaps,
       CAST(count(*) FILTER (WHERE n.ins_code <> '') AS INTEGER) AS inserted, CAST(sum(n.alt) AS INTEGER) AS alt_atoms,
       CAST(any_value(m.n_models) AS INTEGER) AS n_models, CAST(coalesce(any_value(h.hetero_lines), 0) AS INTEGER) AS hetero_lines
FROM num n LEFT JOIN models m ON m.protein_id = n.protein_id LEFT JOIN het h ON h.protein_id = n.protein_id
GROUP BY n.protein_id, n.chain"""

TOKEN_LENGTH_CHECK_SQL = f"""WITH {ATOMS_CTE},
cnt AS (SELECT protein_id, chain, CAST(count(DISTINCT (res_seq, ins_code)) AS INTEGER) AS residue_count
        FROM atoms WHERE model = 1 GROUP BY protein_id, chain),
tok AS (SELECT DISTINCT protein_id, chain, token_seq FROM struct_tokens)
SELECT t.protein_id, t.chain, CAST(length(t.token_seq) AS INTEGER) AS token_length, c.residue_count
FROM tok t LEFT JOIN cnt c ON c.protein_id = t.protein_id AND c.chain = t.chain
WHERE t.token_seq IS NULL OR c.residue_count IS NULL OR length(t.token_seq) <> c.residue_count"""

CONFIDENCE_BAND_SCORES_SQL = f"""WITH {SCORE_CTES}, {CHAIN_A_CTE},
j AS (SELECT c.protein_id, c.saprot_score,
             CASE WHEN r.plddt < 50 THEN 'very_low' WHEN r.plddt < 70 THEN 'low'
                  WHEN r.plddt < 90 THEN 'confident' ELSE 'very_high' END AS band
      FROM current c JOIN chain_res r ON r.protein_id = c.protein_id AND r.position = c.position
      WHERE r.plddt IS NOT NULL)
SELECT band, count(*) AS variants, count(DISTINCT protein_id) AS proteins, avg(saprot_score) AS mean_score
FROM j GROUP BY band"""

FASTA_FILE_SUMMARY_SQL = f"""WITH {PROTEIN_CTES},
ls AS (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf_lines,
              count(*) FILTER (WHERE is_header) AS headers,
              count(*) FILTER (WHERE rec_line IS NULL AND text <> '') AS preamble_lines
       FROM fa_tag GROUP BY file_name),
rs AS (SELECT file_name, count(*) FILTER (WHERE body_lines = 0) AS empty_records,
              sum(length(sequence)) AS residues, count(DISTINCT protein_id) AS distinct_ids
       FROM fa_records GROUP BY file_name)
SELECT ls.file_name, ls.lines, ls.crlf_lines, ls.headers, CAST(coalesce(rs.empty_records, 0) AS BIGINT) AS empty_records,
       ls.preamble_lines, CAST(coalesce(rs.residues, 0) AS BIGINT) AS residues,
       CAST(coalesce(rs.distinct_ids, 0) AS BIGINT) AS distinct_ids
FROM ls LEFT JOIN rs ON rs.file_name = ls.file_name"""

CANONICAL_RESIDUES_SQL = f"SELECT * FROM ({RESIDUES_SQL}) WHERE aa IN ({_AA_LIST})"

_OVERVIEW_ROWS = OVERVIEW_INGEST_SQL

LARGEST_BINDING_SHIFTS_SQL = f"""WITH ov AS ({_OVERVIEW_ROWS}),
m AS (SELECT *, split_part(seq_id, '_', 1) AS parent_id FROM ov WHERE source = 'mutant'),
p AS (SELECT * FROM ov WHERE source = 'original'),
d AS ({" UNION ALL ".join(
    f"SELECT '{k}' AS ligand, m.seq_id, m.parent_id, m.{c} - p.{c} AS delta FROM m JOIN p ON p.seq_id = m.parent_id "
    f"WHERE m.{c} IS NOT NULL AND p.{c} IS NOT NULL"
    for k, c in zip(LIGAND_KEYS, BINDING_COLUMNS))})
SELECT ligand, CAST(rank AS INTEGER) AS rank, seq_id, parent_id, delta FROM (
  SELECT *, row_number() OVER (PARTITION BY ligand ORDER BY abs(delta) DESC, seq_id) AS rank FROM d)
WHERE rank <= 10"""

OVERVIEW_CONSISTENCY_SQL = f"""WITH rep AS ({_OVERVIEW_ROWS}), rec AS ({BINDING_OVERVIEW_FROM_RESIDUES_SQL}),
both_ AS (SELECT rep.seq_id, {", ".join(f"rep.{c} AS r_{c}, rec.{c} AS c_{c}" for c in ["length", *BINDING_COLUMNS])}
          FROM rep JOIN rec ON rec.seq_id = rep.seq_id),
l AS ({" UNION ALL ".join(
    f"SELECT seq_id, '{k}' AS ligand, r_{c} AS reported, c_{c} AS recomputed FROM both_"
    for k, c in zip(LIGAND_KEYS, BINDING_COLUMNS))}
      UNION ALL SELECT seq_id, 'length', CAST(r_length AS DOUBLE), CAST(c_length AS DOUBLE) FROM both_)
SELECT seq_id, ligand, reported, recomputed, reported - recomputed AS diff FROM l
WHERE (reported IS NULL) <> (recomputed IS NULL)
   OR (ligand = 'length' AND reported <> recomputed)
   OR (ligand <> 'length' AND abs(reported - recomputed) > 0.0007)"""

MUTANT_PARENT_CHECK_SQL = f"""WITH {PROTEIN_CTES},
bad AS (SELECT DISTINCT seq_id FROM binding_residues GROUP BY seq_id, position HAVING count(*) > 1),
r AS (SELECT * FROM binding_residues WHERE seq_id NOT IN (SELECT seq_id FROM bad) AND contains(seq_id, '_')),
ms AS (SELECT seq_id, string_agg(aa, '' ORDER BY position) AS mseq FROM r GROUP BY seq_id),
x AS (SELECT ms.*, split_part(seq_id, '_', 1) AS parent_id, split_part(seq_id, '_', 2) AS label FROM ms),
j AS (SELECT x.*, p.sequence AS pseq,
             regexp_extract(label, '^([A-Za-z])(\\d+)([A-Za-z])$', 1) AS lw,
             TRY_CAST(regexp_extract(label, '^([A-Za-z])(\\d+)([A-Za-z])$', 2) AS INTEGER) AS lp,
             regexp_extract(label, '^([A-Za-z])(\\d+)([A-Za-z])$', 3) AS lm
      FROM x LEFT JOIN proteins p ON p.protein_id = x.parent_id),
k AS (SELECT *, len(list_filter(range(1, least(length(mseq), length(pseq)) + 1),
                                lambda i: substr(mseq, i, 1) <> substr(pseq, i, 1)))
                + abs(length(mseq) - length(pseq)) AS diffs FROM j)
SELECT seq_id, parent_id, pseq IS NOT NULL AS parent_found,
       CASE WHEN pseq IS NOT NULL THEN CAST(diffs AS INTEGER) END AS differences,
       CASE WHEN pseq IS NOT NULL THEN diffs = 1 AND coalesce(lp BETWEEN 1 AND least(length(mseq), length(pseq))
            AND substr(pseq, lp, 1) = lw AND substr(mseq, lp, 1) = lm AND lw <> lm, false) END AS label_ok
FROM k"""
