"""Stream sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crmframe.sources.objects import table_path
from crmframe.sources.schemas import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of parquet files in ``folder`` with ``table``'s declared schema.

    ``file_glob`` picks the files of one table when several share a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def landed_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stream of the files of ``<root>/<table>.parquet``, one file or a folder of part files."""
    jvm, path = spark.sparkContext._jvm, table_path(root, table)
    where = jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(where).isDirectory():
        return table_stream(spark, path, table)
    return table_stream(spark, root, table, f"{table}.parquet")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
