"""Tables in numbered parts, with a commit log.

A commit replaces some parts and leaves the files of all others as they are. It writes the
new files first and then adds one entry to the log, which names the folder of every part:

    <root>/data/<tag>/part=<number>/*.parquet
    <root>/log/<commit number>        one line per part: number, tab, folder below <root>

Readers take the folders that the newest entry names, so they see all of a commit or nothing
of it. An entry is a plain text file, and the folders hold exactly the table's columns, so
any Spark program can read the table without this module. The newest entry is found by
asking for numbers, not by listing the log, which takes the more calls only as the
logarithm of its length grows.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class PartTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _entry(self, number: int):
        return self._path(f"log/{number:012d}")

    def commits(self) -> int:
        """How many commits the table has."""
        if not self._fs.exists(self._entry(0)):
            return 0
        low, high = 0, 1
        while self._fs.exists(self._entry(high)):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            if self._fs.exists(self._entry(middle)):
                low = middle
            else:
                high = middle
        return low + 1

    def _folders(self, commits: int) -> dict[int, str]:
        if not commits:
            return {}
        stream = self._fs.open(self._entry(commits - 1))
        try:
            lines = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
        finally:
            stream.close()
        return {int(number): folder for number, folder in (line.split("\t") for line in lines)}

    def parts(self) -> dict[int, str]:
        """The folder of each part, as the newest commit has it."""
        return {number: f"{self.root}/{folder}" for number, folder in self._folders(self.commits()).items()}

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """The rows of the given parts (of all, by default) as of now."""
        folders = [folder for number, folder in self.parts().items() if parts is None or number in parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def publish(self, view: str) -> None:
        """Make a view in Spark's catalog show the table as of now, for SQL in any session."""
        columns = ", ".join(f"`{f.name}`" for f in self.schema.fields)
        folders = sorted(self.parts().values())
        if folders:
            rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{folder}`" for folder in folders)
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {rows}")

    def replace(self, rows: DataFrame, parts: Collection[int]) -> None:
        """Put ``rows``, which have a column ``part`` besides the table's, in place of ``parts``.

        A part without rows is removed. If another writer commits meanwhile, this raises an
        error and changes nothing.
        """
        commits = self.commits()
        folders = {number: folder for number, folder in self._folders(commits).items() if number not in parts}
        data = f"data/{uuid.uuid4().hex}"
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        # Rebalancing gives few files per part and splits a part that holds most rows.
        placed = rows.select(*columns, F.col("part").cast("bigint").alias("part")).hint("rebalance", "part")
        placed.write.partitionBy("part").parquet(f"{self.root}/{data}")
        written = {number: f"{data}/part={number}" for number in parts}
        folders |= {number: folder for number, folder in written.items() if self._fs.exists(self._path(folder))}
        entry = "".join(f"{number}\t{folder}\n" for number, folder in sorted(folders.items()))
        draft = self._path(f"{data}/_entry")
        stream = self._fs.create(draft, False)
        stream.write(bytearray(entry.encode()))
        stream.close()
        self._fs.mkdirs(self._path("log"))
        if self._fs.exists(self._entry(commits)) or not self._fs.rename(draft, self._entry(commits)):
            raise RuntimeError(f"another writer has committed to {self.root}")
