"""How many links lead from some starting nodes of a graph to each other node."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.operators.link_table import stored_links
from quarry.session import run_folder


def link_steps(nodes: DataFrame, named: DataFrame, starts: DataFrame) -> DataFrame:
    """One row for each node: ``id`` and ``steps``, the fewest links to follow from any start.

    ``nodes`` and ``starts`` have a column ``id``, ``nodes`` each once; ``named`` has ``source``
    and ``targets``, the ids that it links to. Starts have 0 steps, nodes that no start leads
    to have null.

    The search widens by one link in a turn: the nodes found last are joined with their links,
    and what was found before is taken out. Links stay where they are stored, so all turns
    together move each link at most once. Each turn is written to the shared work folder
    and read from there, so its plan stays short and a lost executor costs no earlier turn.
    There are as many turns as the farthest node has steps, and one more.
    """
    spark = nodes.sparkSession
    folder = run_folder(spark, "link_steps")
    with stored_links(nodes, named, folder) as (numbered, links):
        found_schema = numbered.select("node", F.lit(0).alias("steps")).schema
        edge, steps = numbered.join(starts.select("id").distinct(), "id", "left_semi").select("node"), 0
        while True:
            count = Observation()
            edge.observe(count, F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/found/steps={steps}")
            found = spark.read.schema(found_schema).parquet(f"{folder}/found")
            if not count.get["n"]:
                return numbered.join(found, "node", "left").select("id", "steps")
            last = found.where(F.col("steps") == steps).select(F.col("node").alias("source"))
            edge = links.join(last, "source", "left_semi").select(F.col("target").alias("node")).distinct()
            edge = edge.join(found, "node", "left_anti")
            steps += 1
