"""Near copies among rows that lack a key or are repeated; the rows are made up for the test."""

from __future__ import annotations

from quarry.llm.near_copies import drop_near_copies, near_copy_groups

ONE = " ".join(f"w{i}" for i in range(60))
OTHER = " ".join(f"x{i}" for i in range(60))
ROWS = [(1, ONE, "a"), (1, ONE, "a"), (2, ONE + " end", "b"), (None, ONE, "c"), (None, OTHER, "d"), (None, None, "e"), (5, None, "f"), (5, None, "f")]


def test_rows_without_a_key_and_repeated_rows(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, _key string")
    groups = {(r.doc_id, r.n_shingles, r.component_id) for r in near_copy_groups(rows).collect()}
    assert groups == {(1, 56, 1), (2, 57, 1), (None, 56, 1), (None, 56, None), (None, 0, None), (5, 0, 5)}
    kept = drop_near_copies(rows.withColumnRenamed("_key", "note"))
    assert sorted(r.note for r in kept.collect()) == ["a", "c", "d", "e", "f"] and kept.columns == ["doc_id", "text", "note"]
