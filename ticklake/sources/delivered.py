"""Typed scans of delivered CSV files, binding columns by header name.

Spark's CSV reader binds a schema by position and takes one header for all
files read together, so files whose headers differ in column order would be
misread.  These scans read the first lines of all files in one job, group files
by header, read each group with its header as text columns, select the declared columns by name and cast them to their
declared types, and union the groups by name.  The file name comes from the
scan's file metadata.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.schemas import NULLABLE_TICKER_COLUMNS, RAW_TICKER_SCHEMA, RAW_TRADE_SCHEMA


def file_headers(spark: SparkSession, paths: list[str]) -> dict[str, tuple[str, ...]]:
    """First line of each gzipped file, split into column names; files without a line are left out.

    One job reads them all.  A gzipped file can't be split, so each is one
    partition, in the order of ``paths``, and its task stops after one line.
    No DataFrame source can stop within a file, hence the RDD.
    """
    if not paths:
        return {}
    lines = spark.sparkContext.textFile(",".join(paths), 1)
    if lines.getNumPartitions() != len(paths):
        raise ValueError("delivered files must be gzipped, with names that hold no comma or wildcard")
    first = lines.mapPartitionsWithIndex(lambda i, rows: ((i, row) for row in islice(rows, 1))).collect()
    return {paths[i]: tuple(c.strip().strip('"') for c in line.split(",")) for i, line in first}


def _read_groups(spark: SparkSession, paths: list[str], schema, options: dict) -> DataFrame | None:
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in file_headers(spark, paths).items():
        groups.setdefault(header, []).append(path)
    declared = [f.name for f in schema.fields]
    out = None
    for header, members in sorted(groups.items()):
        missing = [c for c in declared if c not in header]
        if missing:
            raise ValueError(f"files {members[:3]} lack declared columns {missing}")
        text = spark.read.options(header="true", **options).csv(members)
        typed = text.select(
            *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields],
            F.col("_metadata.file_name").alias("file_name"),
        )
        out = typed if out is None else out.unionByName(typed)
    return out


def scan_trade_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw trade rows of gzipped CSV files: thirteen declared columns plus ``file_name``.

    Empty fields read as null.  Each gzip file is one task; the caller
    repartitions after the scan when files are large.
    """
    out = _read_groups(spark, paths, RAW_TRADE_SCHEMA, {"mode": "FAILFAST"})
    if out is None:
        from pyspark.sql.types import StringType, StructField, StructType

        return spark.createDataFrame([], StructType(list(RAW_TRADE_SCHEMA.fields) + [StructField("file_name", StringType())]))
    return out


def scan_ticker_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw ticker-detail rows: 28 declared columns plus ``file_name``.

    Free text may hold commas, doubled quotes and line breaks, so records may
    span lines.  Empty text stays empty; only the optional numeric and date
    columns become null when absent.
    """
    options = {"multiLine": "true", "escape": '"', "quote": '"', "mode": "FAILFAST", "emptyValue": "", "nullValue": None}
    options = {k: v for k, v in options.items() if v is not None}
    out = _read_groups(spark, paths, _all_text(RAW_TICKER_SCHEMA), options)
    if out is None:
        from pyspark.sql.types import StringType, StructField, StructType

        return spark.createDataFrame([], StructType(list(RAW_TICKER_SCHEMA.fields) + [StructField("file_name", StringType())]))
    cols = []
    for f in RAW_TICKER_SCHEMA.fields:
        c = F.col(f.name)
        if f.name in NULLABLE_TICKER_COLUMNS:
            c = F.when(c != "", c).cast(f.dataType)
        elif f.dataType.typeName() == "boolean":
            c = F.coalesce(c.cast("boolean"), F.lit(False))
        else:
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(f.name))
    return out.select(*cols, "file_name")


def _all_text(schema):
    from pyspark.sql.types import StringType, StructField, StructType

    return StructType([StructField(f.name, StringType()) for f in schema.fields])
