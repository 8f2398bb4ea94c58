"""Stored links: which there are, and that following them moves none."""

from __future__ import annotations

from quarry.operators.link_table import stored_links
from quarry.session import run_folder


def test_links_are_kept_once_and_stay_where_they_are(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    rows = [("a", ["b", "b", "a", "unknown"]), ("a", ["c", "b"]), ("c", []), ("b", ["a"])]
    named = spark.createDataFrame(rows, "source string, targets array<string>")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with stored_links(nodes, named, run_folder(spark, "test_links")) as (numbered, links):
            ids = {r.node: r.id for r in numbered.collect()}
            assert sorted((ids[r.source], ids[r.target]) for r in links.collect()) == [("a", "b"), ("a", "c"), ("b", "a")]
            followed = links.join(numbered.withColumnRenamed("node", "source"), "source")
            plan = followed._jdf.queryExecution().executedPlan().toString()
            # Only the nodes are shuffled to meet their links.
            assert plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("links_")]
