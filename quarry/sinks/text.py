"""Key-tab-value text result folders.

A result is a folder of ``key<TAB>value`` lines, sorted by key across its part files
(range-partitioned sort, so part 0 holds the smallest keys). Writing replaces earlier
output logically: the new lines go to a new version folder and readers take the
newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import sort_by_key
from quarry.sinks.versions import latest_version, new_version_path


def write_kv_text(df: DataFrame, key: str, value: str, root: str) -> str:
    """Write ``key<TAB>value`` lines sorted by key; returns the version folder written.

    Values are rendered with Spark's string cast, which for doubles yields a
    decimal that reads back to the same double.
    """
    spark = df.sparkSession
    _, path = new_version_path(spark, root)
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    sort_by_key(df, key).select(line.alias("value")).write.text(path)
    return path


def read_kv_text(
    spark: SparkSession,
    root: str,
    key: str = "key",
    value: str = "value",
    value_type: str = "string",
) -> DataFrame:
    """Read the newest complete result folder back, each line split at its last tab.

    Nothing is unquoted or trimmed; the value is cast with ``try_cast`` to
    ``value_type``.
    """
    latest = latest_version(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no complete result under {root}")
    return read_kv_folder(spark, latest[1], key, value, value_type)


def read_kv_folder(
    spark: SparkSession, folder: str, key: str = "key", value: str = "value", value_type: str = "string"
) -> DataFrame:
    """Read one result folder (all part files) with a fixed schema."""
    lines = spark.read.schema("value string").option("lineSep", "\n").text(folder)
    # A key may hold any character but a line feed, also other line separators.
    pattern = "(?s)^(.*)\\t([^\\t]*)\\z"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).try_cast(value_type).alias(value),
    )
