"""The traffic log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edrscope.schema import EDR_SCHEMA, REPORT_COLUMNS

_TYPES = {f.name: f.dataType for f in EDR_SCHEMA.fields}


def _typed(name: str):
    # try_cast is removed by the optimizer when the stored type already matches, so scans of
    # well-typed tables keep filter pushdown; a value that cannot take its type becomes null.
    return F.col(name).try_cast(_TYPES[name]).alias(name)


def read_log(spark: SparkSession, table: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read the log table ``table`` by name, projecting ``columns`` with their declared types.

    All thirteen columns when ``columns`` is None. Only the projected columns are read from
    columnar storage.
    """
    cols = list(columns) if columns is not None else [f.name for f in EDR_SCHEMA.fields]
    return spark.table(table).select(*[_typed(c) for c in cols])


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """The nine columns the reports use, in report order; rows unchanged."""
    return read_log(spark, table, REPORT_COLUMNS)


RAW_RECORD = "raw_record"

# Reader options for collector CSV files: a header line and ISO timestamps. A value that does not
# parse is null, and the record's line is kept in RAW_RECORD, so validation can quarantine it.
CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "columnNameOfCorruptRecord": RAW_RECORD,
}


def file_schema(fmt: str) -> T.StructType:
    """Declared schema of log files; CSV files have the line of records that break it besides."""
    return T.StructType([*EDR_SCHEMA, T.StructField(RAW_RECORD, T.StringType())]) if fmt == "csv" else EDR_SCHEMA


def read_log_files(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Read raw log files at ``path`` with the declared schema; never inferred.

    ``fmt`` is any file format Spark reads (``parquet``, ``orc``, ``csv``, ``json``); CSV files
    get :data:`CSV_OPTIONS` unless ``options`` says otherwise. Compressed files (``.csv.gz``)
    are read as they are.
    """
    opts = {**(CSV_OPTIONS if fmt == "csv" else {}), **(options or {})}
    return spark.read.format(fmt).schema(file_schema(fmt)).options(**opts).load(path)
