"""Reading and writing Parquet tables by name.

``TableDir`` reads a folder holding ``<name>.parquet`` tables, as exports are
delivered. ``Warehouse`` is the storage a run writes to: one folder per table
under a run folder that the run creates itself inside the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). Replacing a table therefore
only ever replaces files the same run wrote.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableDir:
    """A folder of Parquet tables, each at ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Scan a table; with ``schema`` the declared columns and types are used, never inferred."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh folder of its own, since a machine-local folder is
    not visible to the executors of a cluster.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="txlake-")
        spark.sparkContext.setCheckpointDir(d)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


#: Stored tables hold a content key in each row: hexadecimal digits, which zstd halves and Spark's default leaves as they are.
STORED = {"compression": "zstd"}


class Warehouse:
    """Tables of one run, stored as Parquet folders ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, label: str = "run") -> Warehouse:
        """A new, empty run folder under the shared folder."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return cls(spark, f"{shared_dir(spark)}/txlake/{label}-{stamp}-{uuid.uuid4().hex[:8]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table's rows and schema; returns the stored table."""
        writer = df.write.mode("overwrite").options(**STORED)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def overwrite_merge_schema(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the rows; the schema becomes the old columns plus the new ones.

        Columns the stored table had and ``df`` lacks are kept, as typed NULLs.
        """
        if self.exists(name):
            have = set(df.columns)
            missing = [f for f in self.read(name).schema.fields if f.name not in have]
            if missing:
                df = df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
        return self.overwrite(df, name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows, leaving the existing ones alone."""
        df.write.mode("append").options(**STORED).parquet(self.path(name))
        return self.read(name)

    def replace_with_query(self, query: str, name: str) -> DataFrame:
        """Materialise a SQL query as the table, replacing any earlier version."""
        return self.overwrite(self.spark.sql(query), name)

    def row_counts(self, names: list[str]) -> DataFrame:
        """One row per table: ``table_name``, ``rows``."""
        counts = [self.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
                  for n in names]
        return reduce(DataFrame.unionByName, counts)


def retype_column(df: DataFrame, column: str, data_type: T.DataType | str) -> DataFrame:
    """The same rows with one column cast to another type, e.g. a staged date to text for re-parsing."""
    return df.withColumn(column, F.col(column).cast(data_type))
