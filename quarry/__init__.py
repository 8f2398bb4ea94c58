"""quarry: Spark DataFrame jobs for raw catalogs, XML row dumps, keyed cell tables,
text corpora and message topics.

Subpackages:

- ``functions``: column expressions (tokenizers, numeric text checks).
- ``sources``: readers that turn raw inputs into typed DataFrames.
- ``operators``: reusable DataFrame operators (keyed aggregates, top-k, halving fold).
- ``plans``: the jobs themselves, DataFrame in and DataFrame out.
- ``sinks``: text result folders, versioned folders, tables with a commit log and upsert, chart documents.
- ``streaming``: Structured Streaming jobs over message topics.
- ``jobs``: table-level entry points taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
