"""Writing reports to partitioned catalog tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MERGES = "_merges"  # folder in a table's location; readers skip names that begin with _
_DONE = "_APPLIED"


def _table_location(spark: SparkSession, table: str) -> str:
    """Where a new table belongs: in the folder of its database."""
    database, _, name = table.replace("`", "").rpartition(".")
    return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip('/')}/{name}"


def _files(spark: SparkSession, location: str):
    """The Hadoop file system of ``location``, and its path there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _has_files(spark: SparkSession, location: str) -> bool:
    fs, path = _files(spark, location)
    return fs.exists(path) and any(not f.getPath().getName().startswith("_") for f in fs.listStatus(path))


def _side_by_side(writer: DataFrameWriter) -> DataFrameWriter:
    """Let several writes append to one folder at a time.

    Each write gets a temporary folder of its own and leaves those of others alone when it
    commits; otherwise the first to commit removes what the others have written so far.
    """
    return writer.option("mapreduce.fileoutputcommitter.cleanup.skipped", "true").option(
        "mapreduce.job.application.attempt.id", str(uuid4().int % (1 << 31))
    )


def _ensure_table(df: DataFrame, table: str, parts: Sequence[str], fmt: str, location: str | None) -> None:
    """Create ``table`` for the rows of ``df`` if it is missing, without touching any files.

    Every write can then append. Creating a table by its first write would replace the folder's
    contents, also those that another first write is putting there at the same time. A folder
    that has files already is registered with the columns and partitions found in it.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        return
    location = location or _table_location(spark, table)
    had_files = _has_files(spark, location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    described = "" if had_files else f"({columns})"
    partitioned = f"PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts and not had_files else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {described} USING {fmt} {partitioned} LOCATION '{location}'")
    if had_files:
        _find_partitions(spark, table)


def _layout(df: DataFrame, parts: list[str], aggregated: bool) -> DataFrame:
    """Arrange rows for a partitioned write.

    Aggregated rows (a report holds at most one row per key in each partition) are clustered so
    one task writes each partition value: one file per folder, and all cores busy. Raw rows,
    where one partition value can hold a large share of the data, are rebalanced instead, which
    lets adaptive execution split a hot value over several tasks.
    """
    if not parts:
        return df
    if aggregated:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(n, *parts)
    return df.hint("rebalance", *parts)


def write_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str],
    fmt: str = "orc",
    mode: str = "append",
    path: str | None = None,
    aggregated: bool = True,
) -> None:
    """Write ``df`` to catalog table ``table``, partitioned by ``partition_by``.

    A missing table is created (at ``path`` when given, else under the warehouse folder); in
    append mode an existing table keeps its rows. ``aggregated`` chooses the file layout (see
    :func:`_layout`): pass False for raw log rows.
    """
    parts = list(partition_by)
    if mode == "append":
        _ensure_table(df, table, parts, fmt, path)
        _write_to_folder(df, table, parts, fmt, mode, aggregated)
        return
    writer = _layout(df, parts, aggregated).write.format(fmt).mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def _write_to_folder(df: DataFrame, table: str, parts: list[str], fmt: str, mode: str, aggregated: bool) -> None:
    """Write to the folder of an existing table, in the table's columns and types.

    Writes by table name would take their options from the table, and so share one temporary folder.
    """
    spark = df.sparkSession
    schema = spark.table(table).schema
    if set(schema.names) != set(df.columns):
        raise ValueError(f"{table} has columns {schema.names}, not {df.columns}")
    rows = df.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema])
    writer = _side_by_side(_layout(rows, parts, aggregated).write.format(fmt)).mode(mode)
    if parts:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
    writer.save(_described(spark, table, "Location"))
    _find_partitions(spark, table)


def overwrite_partitions(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str],
    fmt: str = "orc",
    path: str | None = None,
    aggregated: bool = True,
) -> None:
    """Replace only the partitions of ``table`` that ``df`` has rows for; keep the others.

    A rerun of a report over the same input therefore leaves the table unchanged instead of
    duplicating its rows. The table is created on first use.
    """
    parts = list(partition_by)
    _ensure_table(df, table, parts, fmt, path)
    _write_to_folder(df, table, parts, fmt, "overwrite", aggregated)


def _find_partitions(spark: SparkSession, table: str) -> None:
    """Let the catalog see partitions that were written by path, if it keeps track of them."""
    if _described(spark, table, "Partition Provider") == "Catalog":
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def _described(spark: SparkSession, table: str, field: str) -> str | None:
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(f"col_name = '{field}'").first()
    return row and row["data_type"]


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The columns that ``table`` is partitioned by."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def table_format(spark: SparkSession, table: str) -> str:
    """The file format of ``table``."""
    return _described(spark, table, "Provider").lower()


def clear_partitions(partitions: DataFrame, table: str) -> None:
    """Delete all rows of ``table`` in ``partitions``, given as rows of all its partition columns in order.

    Overwriting partitions can't do this, as it keeps those that it has no rows for.
    """
    spark, parts = partitions.sparkSession, partitions.columns
    nothing = spark.createDataFrame([], T.StructType([f for f in spark.table(table).schema if f.name not in parts]))
    location, fmt = _described(spark, table, "Location"), table_format(spark, table)
    # Spark's own folder names, as INSERT OVERWRITE can't name the partition of a null number.
    folder = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for values in partitions.select(*[F.col(c).cast("string") for c in parts]).distinct().collect():
        nothing.write.format(fmt).mode("overwrite").save("/".join([location, *[folder(c, values[c]) for c in parts]]))
    spark.catalog.refreshTable(table)


def merge_partitions(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    fmt: str = "orc",
    aggregated: bool = True,
) -> None:
    """Replace the partitions that ``rows`` fall in by ``combine(their present rows, rows)``.

    The merged partitions are written beside the table first and put in place afterwards. A run
    that stops in between loses nothing: the next merge puts the finished part in place before it
    reads the table. The table is created on first use; one whose files exist but which the
    catalog has forgotten is registered again. Merges into one table must not overlap in time.
    """
    spark, parts = rows.sparkSession, list(partition_by)
    _ensure_table(rows, table, parts, fmt, None)
    location = _described(spark, table, "Location")
    finish_merges(spark, table, parts, fmt, aggregated)
    current = spark.table(table)
    touched = rows.select(*parts).distinct()
    same = reduce(lambda a, b: a & b, [current[c].eqNullSafe(touched[c]) for c in parts])
    present = current.join(F.broadcast(touched), same, "left_semi")  # one row per partition
    staged = f"{location}/{_MERGES}/{uuid4().hex}"
    merged = combine(present, rows.select(*current.columns))
    merged.select(*[merged[f.name].cast(f.dataType) for f in current.schema]).write.parquet(staged)
    _apply(spark, staged, table, parts, fmt, aggregated)
    fs, path = _files(spark, staged)
    fs.delete(path, True)


def finish_merges(spark: SparkSession, table: str, parts: list[str], fmt: str, aggregated: bool) -> None:
    """Put merges in place that an earlier run had written in full but not applied."""
    fs, path = _files(spark, f"{_described(spark, table, 'Location')}/{_MERGES}")
    for folder in [f.getPath() for f in fs.listStatus(path)] if fs.exists(path) else []:
        written, done = (fs.exists(_files(spark, f"{folder}/{name}")[1]) for name in ("_SUCCESS", _DONE))
        if written and not done:
            _apply(spark, str(folder), table, parts, fmt, aggregated)


def _apply(spark: SparkSession, staged: str, table: str, parts: list[str], fmt: str, aggregated: bool) -> None:
    merged = spark.read.schema(spark.table(table).schema).parquet(staged)
    overwrite_partitions(merged, table, parts, fmt=fmt, aggregated=aggregated)
    fs, marker = _files(spark, f"{staged}/{_DONE}")
    fs.create(marker).close()
