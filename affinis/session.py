"""Session-level helpers: checkpoint folder, per-run output folders and size-checked broadcasts.

Every job in the library receives a SparkSession from its caller.  These helpers read the
cluster's settings from that session instead of assuming local paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, configuring it only when unset.

    The cluster names its shared folder in ``spark.checkpoint.dir``.  When neither that setting
    nor the SparkContext carries one, a folder below the session's warehouse directory is used,
    which on a cluster lives on the same shared file system as the catalog tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_affinis_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path, unique to this call, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/affinis-output/{purpose}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, purpose: str) -> str:
    """Create a fresh catalog database located in a run folder and return its name."""
    name = f"affinis_{purpose}_{uuid.uuid4().hex[:10]}"
    location = run_folder(spark, f"db-{purpose}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an iteration's state in the shared checkpoint folder (reliable checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a side whose row count is proven to be at most ``max_rows``.

    The caller must guarantee the bound by construction (a limit, a fixed vocabulary, a
    one-row aggregate).  The bound is also checked here so a wrong guarantee fails loudly
    instead of sending an unbounded table to every executor.
    """
    n = df.count()
    if n > max_rows:
        raise ValueError(f"broadcast side has {n} rows, above its bound of {max_rows}")
    return F.broadcast(df)
