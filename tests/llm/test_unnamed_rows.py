"""Leaked and toxic texts are found whether or not their rows have an id of their own.

All texts here are made up for the tests.
"""

import os
import tempfile

import corpus_pipeline
from mutscape.llm import decontaminate

ITEM = "which of these twelve small rivers crosses the old border town twice"
ROWS = [(None, f"so {ITEM} then"), (None, "nothing to see"), (5, ITEM), (5, "another text"), (6, None)]


def test_leaks_in_rows_with_null_or_repeated_ids(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    items = spark.createDataFrame([("a", ITEM)], "item_id string, text string")
    found = decontaminate.find_leaks(docs, items).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit) for r in found) == [("5", 2, 0), ("5", 12, 12), ("6", 0, 0), ("None", 3, 0), ("None", 14, 12)]


def test_leaked_and_toxic_rows_without_id_are_dropped(spark):
    folder = tempfile.mkdtemp(prefix="mutscape-unnamed-")
    spark.createDataFrame([("a", ITEM)], "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert sorted(str(r.text) for r in corpus_pipeline.drop_leaks(spark, docs, folder).collect()) == ["None", "another text", "nothing to see"]

    rows = [(i, f"line {i} you rotten scoundrel" if i % 2 else f"line {i} of a fine day") for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    docs = spark.createDataFrame([*rows, (None, "you rotten scoundrel"), (None, "a fine day")], "doc_id long, text string")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder).collect()
    assert len(kept) == 21 and [r.text for r in kept if r.doc_id is None] == ["a fine day"]
