"""Keyed tables with upsert, kept on plain Parquet files.

An upsert sets the given columns of each incoming key; keys that are not in the update keep
their rows unchanged, columns the update does not name keep their old values, and no key is
ever deleted. A repeated upsert of the same rows yields the same table.

Rows are spread over buckets by a hash of their key. An upsert reads, merges and writes only
the buckets that its keys fall into; the files of all others stay. Each upsert is one commit
(see :mod:`quarry.sinks.parts`), so readers never see half of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sinks.parts import PartTable

#: Enough for small tables. A bucket should not outgrow what a few tasks can merge, so give
#: a table of many million keys more of them when it is created, and the same ever after.
BUCKETS = 8


class KeyedTable:
    """A keyed table at ``root``; with ``view``, also a view of that name in Spark's catalog,
    which every commit brings up to date."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str, key: str | Sequence[str],
        buckets: int = BUCKETS, view: str | None = None,
    ):
        self.files = PartTable(spark, root, schema)
        self.key = [key] if isinstance(key, str) else list(key)
        self.buckets, self.view = buckets, view

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets))

    def _typed(self, rows: DataFrame) -> DataFrame:
        types = {f.name: f.dataType for f in self.files.schema.fields}
        return rows.select(*[F.col(c).cast(types[c]).alias(c) for c in rows.columns])

    def read(self) -> DataFrame:
        """The table as of now (empty if nothing was written yet)."""
        return self.files.read()

    def create_if_missing(self, initial: DataFrame) -> None:
        """Start the table with the ``initial`` rows if it has no commit."""
        if not self.files.commits():
            self.files.replace(self._typed(initial).withColumn("part", self._bucket()), range(self.buckets))
            self._publish()

    def upsert(self, updates: DataFrame) -> DataFrame:
        """Merge ``updates`` (key columns plus the columns to set, each key once) into the table.

        Returns the table as read back from storage.
        """
        updates = self._typed(updates)
        touched = [r[0] for r in updates.select(self._bucket()).distinct().collect()]
        if touched:
            new = updates.select(*self.key, F.struct(*[c for c in updates.columns if c not in self.key], F.lit(1)).alias("_new"))
            joined = self.files.read(touched).join(new, self.key, "full_outer")
            merged = [
                F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
                if c in updates.columns and c not in self.key else F.col(c)
                for c in self.files.schema.names
            ]
            self.files.replace(joined.select(*merged).withColumn("part", self._bucket()), touched)
            self._publish()
        return self.read()

    def _publish(self) -> None:
        if self.view is not None:
            self.files.publish(self.view)
