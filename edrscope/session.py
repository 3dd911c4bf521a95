"""Session-level helpers: the shared scratch folder and table registration."""

from __future__ import annotations

import logging
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SOURCE_TABLES: tuple[str, ...] = ("edr_logs", "ggsn_config", "content_dictionary")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. On a local master with nothing configured, a fresh
    folder is created and set as the session's checkpoint folder, as tests do; on a cluster an
    unset value is an error, because a machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="edrscope-")
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then neither repeat its work nor depend on the executors that did it. The files
    stay until the shared folder is cleaned, since the result reads them lazily.
    """
    path = f"{shared_dir(df.sparkSession)}/staged-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_parquet_tables(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = SOURCE_TABLES
) -> None:
    """Expose ``{data_dir}/{name}.parquet`` as temporary views named ``name``.

    Jobs then read their inputs by table name, as they would from a catalog.
    """
    for name in names:
        spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").createOrReplaceTempView(name)


_MB = 1 << 20
_GB = 1 << 30


def recommended_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings for running the jobs over ``input_bytes`` of log on ``cores`` cores.

    * Scans split at 256 MB, so a 100 TB log is about 400,000 read tasks before column pruning.
    * One shuffle partition per GB of input to start with, at least two per core and at most
      50,000; adaptive execution then merges small partitions (target 256 MB) and splits
      skewed ones, so the starting number only has to be large enough.
    * Skew handling on for joins and rebalanced writes; UTC session time.
    Apply with ``SparkSession.builder.config(map=...)`` or ``spark.conf.set`` per key.
    """
    partitions = min(max(2 * cores, input_bytes // _GB), 50_000)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * _MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(256 * _MB),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.session.timeZone": "UTC",
    }
