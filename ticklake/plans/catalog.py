"""Access to the input tables of a data folder and to the session's shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ticklake.functions.symbols import SymbolRules


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def trade_prints(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "trade_prints")


def ticker_details(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "ticker_details")


def symbol_rules(spark: SparkSession, root: str, anchored: bool = False) -> SymbolRules:
    return SymbolRules.from_table(table(spark, root, "symbol_rules"), anchored)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` as the session names it.  Only a local
    session without one gets a fresh folder of its own; on a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ticklake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint`` usable, reusing the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared folder for one job's tables."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
