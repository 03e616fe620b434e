"""Where tables lie: the shared scratch folder, and stored tables split by load.

A stored table is a folder of plain Parquet or CSV files that Spark's own writer partitions by ``load``, the name of the
run that added the rows.  A run that is stopped and started again overwrites its own partition, and only that.  Any Spark
reader can read such a folder; ``load`` is then one more column.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

LOAD = "load"
FULL_LOAD = "full"

# Text survives this dialect whatever it holds: quotes are doubled, line breaks stay, spaces aren't trimmed.
CSV_TEXT = {
    "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}

# A task that sorts or groups rows gets those of about so many stored bytes, which may take fifty times as much memory.
BYTES_A_TASK = 4 << 20


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, as named by ``spark.checkpoint.dir``.

    Lineage cuts and job outputs without an explicit location go below it.  When the
    setting is absent and Spark runs in local mode (tests, notebooks), a fresh local
    folder is taken and registered; on a cluster the setting is required.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the shared scratch folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names an existing plain file (not a folder)."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath)) and not fs.getFileStatus(hpath).isDirectory()


def file_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """(modification time, length) of an existing file or folder; None if there is none."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    return int(status.getModificationTime()), int(status.getLen())


def table_exists(spark: SparkSession, path: str) -> bool:
    return file_version(spark, path) is not None


def tasks_for(rows: DataFrame, least: int) -> int:
    """How many tasks share ``rows`` for a sort or a grouping: one for every ``BYTES_A_TASK`` of the files they are made from.

    A stream's files are yet to come, so it has the ``least`` number.
    """
    if rows.isStreaming:
        return least
    found = [file_version(rows.sparkSession, file) for file in rows.inputFiles()]
    return max(least, sum(version[1] for version in found if version) // BYTES_A_TASK)


def _write(df: DataFrame, path: str, mode: str, fmt: str, partitions: int | None, partition_by: Sequence[str], options: dict) -> None:
    rows = df.repartition(partitions) if partitions else df
    if fmt == "csv":
        options = {**CSV_TEXT, "quoteAll": True, "compression": "gzip", **options}
    rows.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", mode).options(**options).partitionBy(*partition_by).save(path)


def write_table(df: DataFrame, path: str, load: str = FULL_LOAD, fmt: str = "parquet", partitions: int | None = None,
                partition_by: Sequence[str] = (), **options) -> None:
    """Make ``df`` the whole content of a table; what other loads added goes.

    ``partitions`` sets the number of tasks that write, ``partition_by`` lays files out by column values for pruning, and
    ``options`` go to Spark's writer.  CSV files are compressed with gzip unless they name another ``compression``: a fact repeats
    its texts in every row.  ``df`` must not read the table itself: see :func:`rewrite_table`.
    """
    _write(df.withColumn(LOAD, F.lit(load)), path, "static", fmt, partitions, (LOAD, *partition_by), options)


def write_load(df: DataFrame, path: str, load: str, fmt: str = "parquet", partitions: int | None = None,
               partition_by: Sequence[str] = (), **options) -> None:
    """Add the rows of one load to a table, or replace them if that load ran before.  Other loads stay as they are."""
    _write(df.withColumn(LOAD, F.lit(load)), path, "dynamic", fmt, partitions, (LOAD, *partition_by), options)


def write_parts(df: DataFrame, path: str, mode: str = "static") -> None:
    """As :func:`write_table`, for rows that name their ``load`` themselves; ``dynamic`` leaves other loads as they are."""
    _write(df, path, mode, "parquet", None, (LOAD,), {})


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", with_load: bool = False) -> DataFrame:
    """The rows of a stored table, of all loads; ``with_load`` adds the name of each row's load."""
    full = StructType([*schema.fields]).add(LOAD, StringType())
    reader = spark.read.format(fmt).schema(full)
    rows = (reader.options(**CSV_TEXT) if fmt == "csv" else reader).load(path)
    if fmt == "csv":  # an empty text and a missing one look the same
        text = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
        rows = rows.withColumns({c: F.nullif(c, F.lit("")) for c in text})
    return rows.select(*schema.names, *([LOAD] if with_load else []))


def emptied_folders(before: DataFrame, after: DataFrame, folder: Sequence[str]) -> DataFrame:
    """The folders, as values of the ``folder`` columns, that have rows in ``before`` and none in ``after``.

    A grouping, which adds up before it shuffles; a join would bring all rows of a load together in one task.
    """
    sides = before.select(*folder, F.lit(0).alias("_after")).unionAll(after.select(*folder, F.lit(1).alias("_after")))
    return sides.groupBy(*folder).agg(F.max("_after").alias("_after")).where("_after = 0").select(*folder)


def rewrite_table(df: DataFrame, path: str, touched: Sequence[str], fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Replace the ``touched`` loads of a table by ``df``, rows made from the table itself with their ``load``.

    Each folder's files are exchanged once all new ones are written.  Folders that lose all their rows have nothing to be exchanged
    for; then the table's rows are set aside and the whole table is written anew.
    """
    spark = df.sparkSession
    staged_at = scratch_path(spark, "rewritten")
    df.write.parquet(staged_at)
    staged = spark.read.schema(df.schema).parquet(staged_at)
    before = read_table(spark, path, StructType([f for f in df.schema.fields if f.name != LOAD]), fmt, with_load=True)
    own, folder = F.col(LOAD).isin(*touched), [LOAD, *partition_by]
    if emptied_folders(before.where(own), staged, folder).isEmpty():
        _write(staged, path, "dynamic", fmt, None, folder, {})
        return
    whole_at = scratch_path(spark, "rewritten")
    staged.unionByName(before.where(~own)).write.parquet(whole_at)
    _write(spark.read.schema(df.schema).parquet(whole_at), path, "static", fmt, None, folder, {})
