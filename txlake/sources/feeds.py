"""Scans of the raw transaction exports.

A feed is read with its declared schema only: columns bind by name (Parquet)
or by position (CSV), nothing is inferred and unparseable typed CSV fields
become NULL. Each row carries its file of origin and load time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.config import FEEDS, FeedSpec
from txlake.sources.tables import TableDir

LINEAGE_COLUMNS = ("_source_file", "ingested_at")


def read_feed(tables: TableDir, spec: FeedSpec) -> DataFrame:
    """A landed feed table with its declared columns and types."""
    return tables.read(spec.table, spec.schema).select(*spec.columns)


def read_feeds(spark: SparkSession, tables_dir: str, feeds: tuple[FeedSpec, ...] = FEEDS) -> dict[str, DataFrame]:
    """Every feed by source name."""
    tables = TableDir(spark, tables_dir)
    return {spec.source_system: read_feed(tables, spec) for spec in feeds}


def with_file_lineage(df: DataFrame) -> DataFrame:
    """Add the originating file path and the load time to each row of a file scan."""
    return df.select("*", F.col("_metadata.file_path").alias("_source_file"),
                     F.current_timestamp().alias("ingested_at"))


#: Text comes back exactly as written: spaces, quotes, and the difference between NULL and ''.
CSV_FORMAT = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"',
              "nullValue": "", "emptyValue": '""'}

#: Spark's CSV reader takes '' for NULL; this stands for it until rows are read.
_EMPTY = "\x01"


def read_csv_feed(spark: SparkSession, path_glob: str, schema: T.StructType) -> DataFrame:
    """Headered, comma-separated export files read with a declared schema, plus lineage.

    ``schema`` holds the business columns only; spaces around values are kept
    as they were sent, and a quoted empty value is '' where an absent one is NULL.
    """
    rows = spark.read.schema(schema).options(**CSV_FORMAT | {"emptyValue": _EMPTY}).option("mode", "PERMISSIVE").csv(path_glob)
    return with_file_lineage(rows).withColumns({
        f.name: F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)) for f in schema.fields if isinstance(f.dataType, T.StringType)})


def write_csv_feed(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write feed rows as headered CSV to a new folder, without trimming values."""
    df.write.mode("errorifexists").options(**CSV_FORMAT, compression=compression).csv(path)


def export_schema(spec: FeedSpec) -> T.StructType:
    """What an export file holds: the feed's columns without those that landing adds."""
    return T.StructType([f for f in spec.schema.fields if f.name not in LINEAGE_COLUMNS])


def read_exports(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    """A feed's CSV exports in ``folder``; no rows if there is no such folder."""
    try:
        return read_csv_feed(spark, folder, export_schema(spec)).select(*spec.columns)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], spec.schema)
