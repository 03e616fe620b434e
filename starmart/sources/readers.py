"""Readers for the raw exports.

A raw table is read with a fixed schema and no inference.  Fields bind by position,
as they do for a headerless CSV export: the n-th stored column feeds the n-th schema
field whatever its stored name, a field that cannot be read as its type is NULL, and a
missing trailing field is NULL.  Nothing is trimmed, case-folded or validated.  Files of one
folder may name their columns differently: each naming is bound on its own.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starmart.sources.schemas import FEEDS, RAW_TABLES
from starmart.sources.store import CSV_TEXT, file_version, is_file

# Stored schemas of export files already read by this process, by file version.
_STORED_SCHEMAS: dict[tuple, StructType] = {}


def source_format(spark: SparkSession, source_dir: str, table: str) -> str:
    """``csv`` for a table that is only there as ``<table>.csv``, else ``parquet``."""
    missing = file_version(spark, table_path(source_dir, table)) is None
    return "csv" if missing and file_version(spark, table_path(source_dir, table, "csv")) else "parquet"


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of one raw table inside an export folder: ``<dir>/<table>.<fmt>``."""
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def _bind(stored: Column, stored_type, field) -> Column:
    if stored_type == field.dataType:
        return stored.alias(field.name)
    if isinstance(field.dataType, StringType):
        return stored.cast("string").alias(field.name)
    return stored.try_cast(field.dataType).alias(field.name)


def stored_schema(spark: SparkSession, path: str, fmt: str) -> StructType:
    """The schema an export file was written with, or the merged schema of a folder's files.

    Inferring it runs a small Spark job; for a single file it is remembered per path, modification
    time and length.  A folder's own time says nothing about its files, so it is inferred each time.
    """
    version = file_version(spark, path) if is_file(spark, path) else None
    key = (path, fmt, version) if version else None
    if key in _STORED_SCHEMAS:
        return _STORED_SCHEMAS[key]
    schema = spark.read.format(fmt).option("mergeSchema", True).load(path).schema
    if key:
        _STORED_SCHEMAS[key] = schema
    return schema


def read_export(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Read one export file or folder with ``schema``, binding fields by position.

    CSV is read with Spark's own positional binding (header skipped, malformed fields
    NULL, short rows padded, extra fields dropped); quotes inside texts are doubled, and texts may hold
    line breaks, so a file is read by one task.  ``options`` are for exports in another dialect.  Self-describing formats are read as
    stored and re-bound column by column, so only the projected columns are scanned.
    """
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("enforceSchema", True)
            .options(**CSV_TEXT | options)
            .csv(path)
        )
    if is_file(spark, path):
        return bind_fields(spark.read.format(fmt).schema(stored_schema(spark, path, fmt)).load(path), schema)
    first = spark.read.format(fmt).load(path)
    if stored_schema(spark, path, fmt).names == first.schema.names:
        return bind_fields(first, schema)
    namings = defaultdict(list)
    for file in first.inputFiles():
        namings[tuple(stored_schema(spark, file, fmt).names)].append(file)
    return reduce(DataFrame.unionByName, (bind_fields(spark.read.format(fmt).load(files), schema) for files in namings.values()))


def stored_namings(spark: SparkSession, path: str, fmt: str) -> list[StructType]:
    """The schemas of an export's files, but for those whose columns go on from another's."""
    merged = stored_schema(spark, path, fmt)
    files = [] if is_file(spark, path) else spark.read.format(fmt).load(path).inputFiles()
    found: list[StructType] = []
    for schema in sorted((stored_schema(spark, file, fmt) for file in files), key=len, reverse=True):
        if all(known.names[:len(schema)] != schema.names for known in found):
            found.append(schema)
    return found or [merged]


def bind_fields(stored: DataFrame, schema: StructType) -> DataFrame:
    """The n-th stored column as the n-th field of ``schema``."""
    fields = stored.schema.fields
    cols = []
    for i, field in enumerate(schema.fields):
        if i < len(fields):
            cols.append(_bind(stored[fields[i].name], fields[i].dataType, field))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return stored.select(*cols)


def read_raw(spark: SparkSession, source_dir: str, table: str, fmt: str | None = None) -> DataFrame:
    """Read raw table ``table`` (users, campaigns or one of the feeds) of an export folder.

    Without ``fmt`` the table is read from ``<table>.parquet`` or, where that is missing, ``<table>.csv``.
    """
    fmt = fmt or source_format(spark, source_dir, table)
    return read_export(spark, table_path(source_dir, table, fmt), RAW_TABLES[table], fmt)


def read_feeds(spark: SparkSession, source_dir: str, fmt: str | None = None) -> dict[str, DataFrame]:
    """The four event feeds of an export folder, keyed by feed name."""
    return {feed: read_raw(spark, source_dir, feed, fmt) for feed in FEEDS}


def union_feeds(feeds: dict[str, DataFrame] | list[DataFrame], feed_column: str | None = None) -> DataFrame:
    """UNION ALL of the feeds by column name, repeats kept.

    The event type stays the row's own column.  With ``feed_column`` the name of the feed
    each row came from is added, for reports that break results down by feed.
    """
    if isinstance(feeds, dict):
        parts = [
            df.withColumn(feed_column, F.lit(name)) if feed_column else df for name, df in feeds.items()
        ]
    else:
        parts = list(feeds)
    return reduce(lambda a, b: a.unionByName(b), parts)
