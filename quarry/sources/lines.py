"""Line sources: a text file or folder, or a table with one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "value string"


def read_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """One row per line, column ``value``.

    ``fmt`` is ``"text"`` for plain files or folders (every file is read, line breaks
    removed) or ``"parquet"`` for a table that already holds one line per row. It is
    guessed from a ``.parquet`` suffix when not given. The schema is fixed, never inferred.
    """
    if fmt is None:
        fmt = "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    if fmt == "text":
        return spark.read.text(path)
    return spark.read.schema(LINE_SCHEMA).format(fmt).load(path).select("value")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of the plain text files in ``folder``: ``path, value``.

    An empty file has one row, with a null ``value``.
    """
    lines = spark.read.text(folder).select(F.col("_metadata.file_path").alias("path"), "value")
    # Spark reads no empty files, so they are taken from the folder's list.
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)
    empty = [s.getPath() for s in listed if s.isFile() and s.getLen() == 0 and s.getPath().getName()[0] not in "._"]
    return lines.union(spark.createDataFrame([(p.toString(), None) for p in empty], "path string, value string"))
