"""Listings of the landing folder: which delivered files exist and which are still to load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions import clock

DELIVERY_SUFFIX = ".csv.gz"


def list_landing_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursive listing of ``directory`` as (path, length, modification_time).

    Uses the binary-file source with only path, length and modification time
    selected, so file contents are never read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(directory)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )
    return listing


def _file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def _kind(path: Column) -> Column:
    """'trades' or 'tickers' by the nearest enclosing folder of that name, else null."""
    parents = F.slice(F.split(path, "/"), 1, F.size(F.split(path, "/")) - 1)
    named = F.filter(parents, lambda d: d.isin("trades", "tickers"))
    return F.try_element_at(named, F.lit(-1))


def manifest(listing: DataFrame) -> DataFrame:
    """Delivered gzipped CSV files with file name, day from the name, size and kind."""
    path = F.col("path")
    files = listing.where(_file_name(path).endswith(DELIVERY_SUFFIX))
    return files.select(
        "path",
        _file_name(path).alias("file_name"),
        clock.file_day(_file_name(path)).alias("day"),
        "length",
        _kind(path).alias("kind"),
    )


def delivered_files(listing: DataFrame, kind: str) -> DataFrame:
    """Delivered files of one kind whose name starts with a valid date."""
    return manifest(listing).where((F.col("kind") == kind) & F.col("day").isNotNull())


def pending_files(listing: DataFrame, loaded: DataFrame, table_name: str, kind: str) -> DataFrame:
    """Delivered files whose day is not yet a loaded partition of ``table_name``, in load order.

    ``loaded`` holds (table_name, partition_day) rows; repeats change nothing.
    The loaded days are a distinct set of dates, which Spark broadcasts when
    its size allows and shuffles otherwise.
    """
    days = loaded.where(F.col("table_name") == table_name).select(F.col("partition_day").alias("day")).distinct()
    files = delivered_files(listing, kind)
    pending = files.join(days, "day", "left_anti")
    return pending.select("path", "file_name", "day", "length").orderBy("file_name", "path")
