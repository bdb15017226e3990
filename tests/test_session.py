"""Intermediate tables are deleted only if the library stored them itself."""

import os

from mutscape.session import keep_last_table, materialize, release


def test_release_deletes_stored_tables_only(spark, tmp_path):
    own = materialize(spark.range(5), "numbers")
    folder = os.path.dirname(own.inputFiles()[0].removeprefix("file://"))
    release(own)
    assert not os.path.exists(folder)
    spark.range(5).write.parquet(str(tmp_path / "given"))
    given = spark.read.parquet(str(tmp_path / "given"))
    release(given)
    assert given.count() == 5


def test_last_table_of_a_block_stays(spark):
    before = materialize(spark.range(2), "before")
    with keep_last_table(spark):
        first = materialize(spark.range(3), "first")
        folder = os.path.dirname(first.inputFiles()[0].removeprefix("file://"))
        last = materialize(first, "last")
    assert not os.path.exists(folder)
    assert (before.count(), last.count()) == (2, 3)
