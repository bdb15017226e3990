"""The maintained rank table against ranking everything, batch by batch. Scores are made up."""

import datetime as dt
import os
import random

import pytest

from mutscape.functions.alphabet import AMINO_ACIDS
from mutscape.plans import ranked_table
from mutscape.plans.ranked_table import RankedTable, maintained_ranks, merge_ranked
from mutscape.plans.run_sql import RANKS_AROUND_LAST_DAY_SQL
from tests.compare import assert_same
from tests.test_sites_and_changes import SCORE_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_reference(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    assert_same(maintained_ranks(spark, tables), tables, RANKS_AROUND_LAST_DAY_SQL)


def test_every_batch_leaves_exact_ranks(spark, out_dir, monkeypatch):
    rng = random.Random(6)
    sequence = "ACDEFG"
    proteins = spark.createDataFrame([("q", sequence, 1), ("p", sequence, 2)], "protein_id string, sequence string, protein_ord long")
    days, current, before = [], {}, {}
    for day in range(1, 6):
        rows = []
        for i in range([150, 1, 30, 0, 3][day - 1]):
            position = rng.randrange(1, 7)
            wt = sequence[position - 1]
            mut = rng.choice([a for a in AMINO_ACIDS if a != wt])
            # The third day's rows were computed long ago, so they replace nothing.
            scored = dt.datetime(2026, 1, 1) if day == 3 else dt.datetime(2026, 10, day)
            rows.append((rng.choice("pq"), position, wt, mut, f"{wt}{position}{mut}", rng.choice([-1.0, -0.0, 0.0, 2.5]), "r", "f", i, scored, dt.datetime(2026, 10, day, 5)))
        days.append(rows)

    def ranks(rows):
        best = {}
        for r in rows:
            key = r[0], r[1], r[3]
            best[key] = max(best.get(key, r), r, key=lambda x: (x[9], x[10], x[7], x[8]))
        order = sorted(best, key=lambda k: (best[k][5], k[0] == "p", k[1], k[2]))
        return {k: i for i, k in enumerate(order, 1)}

    def check(table, now, previous):
        got = {(r.protein_id, r.position, r.mut_aa): (r.saprot_rank, r.previous_rank) for r in table.collect()}
        assert got == {k: (r, previous.get(k)) for k, r in now.items()}

    seen = []
    for day, rows in enumerate(days):
        seen += rows
        if not rows:
            continue
        before, current = current, ranks(seen)
        if day == 2:  # a stop before the new version is recorded leaves the old one
            with monkeypatch.context() as patch:
                patch.setattr(ranked_table, "record_part", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    merge_ranked(spark.createDataFrame(seen, SCORE_SCHEMA), proteins, out_dir, 20)
        check(merge_ranked(spark.createDataFrame(seen, SCORE_SCHEMA), proteins, out_dir, 20), current, before)
    check(merge_ranked(spark.createDataFrame(seen, SCORE_SCHEMA), proteins, out_dir, 20), current, before)
    versions = RankedTable(spark, out_dir)._versions()
    assert len(versions) == 4 and len(versions[0]["ranges"]) > 3
    same = [r for r in versions[1]["ranges"] if r in versions[0]["ranges"]]
    assert len(same) >= len(versions[0]["ranges"]) - 2  # one new score rewrites its range, and that of an older score
