"""Current-state tables kept as committed versions in a folder.

Without a table format that merges in place, a current-state table is a
folder of versions: each merge writes a complete new version under
``<table>/v=<number>-<run id>`` and Spark's job commit marks it ``_SUCCESS``. Readers
take the newest committed version, so a merge that stops half-way is never
seen and a rerun simply writes another version. Nothing is deleted;
retention of old versions is left to the storage's own lifecycle rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmframe.session import new_run_id


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(name)
    return [f"{table}/{n}" for n in sorted(out)]


def read_current(spark: SparkSession, table: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The newest committed version of a table, or None when there is none."""
    versions = committed_versions(spark, table)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(versions[-1])


def _next_number(spark: SparkSession, table: str) -> int:
    """One more than the number of the newest version, so that versions sort by when they were written."""
    versions = committed_versions(spark, table)
    return int(versions[-1].rpartition("/v=")[2].split("-")[0]) + 1 if versions else 1


def write_version(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new committed version of ``table``; returns its folder."""
    path = f"{table}/v={_next_number(df.sparkSession, table):012d}-{new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_table(df: DataFrame, folder: str, name: str) -> str:
    """Make ``<folder>/<name>`` hold exactly ``df``; returns that path.

    The rows are written beside it and renamed into place once complete.
    The earlier table is kept under ``<folder>/_replaced``, which readers
    skip. A run that stops between the two renames leaves no table of that
    name, and the next run writes it again.
    """
    spark, run = df.sparkSession, new_run_id()
    staged, target, replaced = f"{folder}/_staged/{name}-{run}", f"{folder}/{name}", f"{folder}/_replaced/{name}-{run}"
    df.write.mode("errorifexists").parquet(staged)
    fs, place = _fs(spark, target)
    if fs.exists(place):
        _rename(spark, target, replaced)
    _rename(spark, staged, target)
    return target


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, old = _fs(spark, source)
    _, new = _fs(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not rename {source} to {target}")


def write_batch_once(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``table`` exactly once.

    A batch that an earlier attempt already committed is skipped; an
    attempt that stopped half-way left no ``_SUCCESS`` and is ignored by
    readers, so the retry writes a fresh attempt folder beside it.
    """
    spark = df.sparkSession
    base = f"{table}/batch={batch_id:020d}"
    if committed_attempts(spark, base):
        return
    df.write.mode("errorifexists").parquet(f"{base}/attempt={new_run_id()}")


def committed_attempts(spark: SparkSession, base: str) -> list[str]:
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory() and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(st.getPath().getName())
    return [f"{base}/{n}" for n in sorted(out)]


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Ids of the micro-batches written under ``table``, ascending."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    return sorted(int(st.getPath().getName()[len("batch="):]) for st in fs.listStatus(p)
                  if st.isDirectory() and st.getPath().getName().startswith("batch="))


def read_batches(spark: SparkSession, table: str, schema: str, after: int | None = None) -> DataFrame:
    """Committed micro-batches of ``table`` (first committed attempt of each).

    With ``after``, only batches with a greater id are read.
    """
    paths = []
    for bid in batch_ids(spark, table):
        if after is not None and bid <= after:
            continue
        attempts = committed_attempts(spark, f"{table}/batch={bid:020d}")
        if attempts:
            paths.append(attempts[0])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_with_snapshot(spark: SparkSession, folder: str, schema: str, table: str = "changes") -> DataFrame:
    """Rows of a micro-batch table: its newest compacted snapshot plus later batches.

    ``folder`` holds ``<table>/batch=...`` written by ``write_batch_once`` and
    optional ``<table>_compacted/v=...`` snapshots (``compacted/v=...`` for the
    default table) written by ``compact_batches``.
    Rows are returned as written; callers reduce them (newest per key, and
    so on), and a snapshot already holds that reduction up to its batch.
    """
    snapshot = read_current(spark, _snapshot_folder(folder, table))
    through = None
    if snapshot is not None:
        first = snapshot.select("_through_batch").limit(1).collect()
        through = first[0][0] if first else None
        snapshot = snapshot.drop("_through_batch")
    changes = read_batches(spark, f"{folder}/{table}", schema, after=through)
    if snapshot is None:
        return changes
    return snapshot.select(*changes.columns).unionByName(changes)


def _snapshot_folder(folder: str, table: str) -> str:
    return f"{folder}/compacted" if table == "changes" else f"{folder}/{table}_compacted"


def compact_batches(spark: SparkSession, folder: str, schema: str, reduce=lambda df: df,
                    table: str = "changes") -> str:
    """Write ``reduce`` of all rows so far as a snapshot covering the last batch.

    Later reads take the snapshot and only newer batches. Nothing is
    deleted; covered batches can be removed by the storage's own retention.
    """
    ids = batch_ids(spark, f"{folder}/{table}")
    if not ids:
        raise ValueError("nothing to compact")
    reduced = reduce(read_with_snapshot(spark, folder, schema, table))
    return write_version(reduced.withColumn("_through_batch", F.lit(ids[-1]).cast("long")),
                         _snapshot_folder(folder, table))
