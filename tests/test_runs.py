"""Whole runs: their result, their files, and what a second start computes.

Score files and structures written here are made up for the tests.
"""

import glob
import os

import pytest
from mutscape.plans import queries as q
from mutscape.plans.run_sql import ORIGINALS_RESULT_SQL, WHOLE_RESULT_SQL
from mutscape.sources.scores import read_score_files
from tests.compare import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", [(q.prioritize, WHOLE_RESULT_SQL), (q.prioritize_originals_only, ORIGINALS_RESULT_SQL)])
def test_result_equals_reference(spark, data_dir, scale, job, reference):
    tables = os.path.join(data_dir, scale)
    assert_same(job(spark, tables), tables, reference)


def test_score_files_are_read_by_their_own_headers(spark, tmp_path):
    for folder, body in {
        "a": "protein_id,position,wt_aa,mut_aa,mutation,saprot_score,run_id,line_no,scored_at,received_at\r\np,1,A,C,A1C,0.5,r,7,2026-10-01 01:02:03.000004,2026-10-02 00:00:00\r\n",
        "b c+d": 'note,Mutation,mut_aa,wt_aa,position,saprot_score,protein_id\n"one, ""two""",A1D,D,A,1,-1e-3,"p,q"\n\nx,A1E,E,A,none,,p\n',
        "empty": "",
    }.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "p.csv").write_text(body, newline="")
    rows = {r.mutation: r for r in read_score_files(spark, str(tmp_path)).collect()}
    assert set(rows) == {"A1C", "A1D", "A1E"}
    assert (rows["A1C"].line_no, rows["A1C"].run_id, rows["A1C"].scored_at.microsecond) == (7, "r", 4)
    assert (rows["A1D"].protein_id, rows["A1D"].saprot_score, rows["A1D"].line_no, rows["A1D"].scored_at) == ("p,q", -0.001, 2, None)
    assert (rows["A1E"].position, rows["A1E"].saprot_score, rows["A1E"].line_no) == (None, None, 4)
    assert rows["A1D"].file_name.endswith("/b c+d/p.csv")
