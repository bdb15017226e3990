"""Announcements of complete proteins over several starts of the stream. Scores are made up."""

import pytest

from mutscape.functions.alphabet import AMINO_ACIDS
from mutscape.streaming import completion
from tests.test_sites_and_changes import scores


def test_each_protein_is_announced_once_over_restarts(spark, tmp_path, monkeypatch):
    proteins = spark.createDataFrame([("p", "A", 1), ("q", "AC", 2)], "protein_id string, sequence string, protein_ord long")
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    labels = [f"A1{m}" for m in AMINO_ACIDS if m != "A"]

    def deliver(rows):
        scores(spark, *rows).coalesce(1).write.mode("append").parquet(source)

    def standing():
        return [tuple(r)[1:3] + (r.first_at.day, r.completed_at and r.completed_at.day)
                for r in completion.follow_completion(spark, source, proteins, out).collect() if r.protein_id == "p"]

    deliver([(m, 1.0, "r", 5) for m in labels[:-1]] + [(labels[0], 2.0, "r", 6), ("A1A", 1.0, "r", 1)])
    assert standing() == [(19, 18, 5, None)] and completion.announcements(spark, out).collect() == []
    deliver([(labels[-1], 1.0, "r", 7)])
    with monkeypatch.context() as patch:  # the batch is computed, and stopped before it is written
        patch.setattr("pyspark.sql.DataFrameWriter.parquet", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            completion.follow_completion(spark, source, proteins, out)
    assert standing() == [(19, 19, 5, 7)]
    deliver([(labels[-1], 3.0, "r", 9), (labels[3], 3.0, "r", 3)])
    assert standing() == [(19, 19, 3, 7)]
    assert [r.protein_id for r in completion.announcements(spark, out).collect()] == ["p"]
