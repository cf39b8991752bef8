"""Ticker-detail snapshots: dating, test symbols, latest values, changes and identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions import clock
from ticklake.functions.symbols import SymbolRules
from ticklake.operators.components import connected_components

TRACKED_FIELDS = ["name", "active", "primary_exchange", "sic_code"]


def with_snapshot_day(details: DataFrame, name: str = "day") -> DataFrame:
    """Adds the snapshot date, taken from the first ten characters of the file name."""
    return details.withColumn(name, clock.file_day("file_name"))


def drop_test_snapshots(details: DataFrame, rules: SymbolRules) -> DataFrame:
    """Removes snapshot rows whose ticker is a test symbol on the snapshot day."""
    return details.where(~rules.on_day("ticker", "day"))


def flag_pairs(details: DataFrame, rules: SymbolRules) -> DataFrame:
    """Distinct (ticker, day) pairs with their test-symbol flag."""
    pairs = details.select("ticker", "day").distinct()
    return pairs.withColumn("is_test", rules.on_day("ticker", "day"))


def latest_snapshot(details: DataFrame, fields=("active", "name", "primary_exchange", "sic_code")) -> DataFrame:
    """Per ticker, the values of its row with the latest snapshot day.

    The maximum of a struct led by the day picks the latest row, so exact
    repeats collapse and a tie between different rows of one day resolves
    deterministically.
    """
    latest = details.groupBy("ticker").agg(F.max(F.struct("day", *fields)).alias("latest"))
    return latest.select("ticker", "latest.day", *[f"latest.{f}" for f in fields])


def detail_changes(details: DataFrame, fields=TRACKED_FIELDS) -> DataFrame:
    """Field changes between consecutive snapshot days of each ticker.

    Exact repeats count once.  A day holding different rows of one ticker is
    reduced to the greatest of them, so the comparison stays between
    consecutive days and the result is deterministic.  Each window partition
    holds one ticker's snapshot days, bounded by the calendar.
    """
    one_per_day = details.groupBy("ticker", "day").agg(F.max(F.struct(*fields)).alias("v"))
    snaps = one_per_day.select("ticker", "day", *[F.col(f"v.{f}").alias(f) for f in fields])
    w = Window.partitionBy("ticker").orderBy("day")
    prev = snaps.select(
        "ticker", "day", *fields, *[F.lag(f).over(w).alias(f"prev_{f}") for f in fields], F.lag("day").over(w).alias("prev_day")
    ).where(F.col("prev_day").isNotNull())
    changes = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"prev_{f}").cast("string").alias("old_value"),
                F.col(f).cast("string").alias("new_value"),
                (~F.col(f).eqNullSafe(F.col(f"prev_{f}"))).alias("changed"),
            )
            for f in fields
        ]
    )
    exploded = prev.select("ticker", "day", F.explode(changes).alias("c"))
    return exploded.where("c.changed").select("ticker", "day", "c.field", "c.old_value", "c.new_value")


def delistings(details: DataFrame) -> DataFrame:
    """Tickers that turn inactive after having been active.

    first_inactive_day is the first inactive snapshot after the first active
    one; last_active_day the latest active snapshot before it.
    """
    first_active = details.where(F.col("active")).groupBy("ticker").agg(F.min("day").alias("first_active_day"))
    inactive = (
        details.where(~F.col("active"))
        .join(first_active, "ticker")
        .where(F.col("day") > F.col("first_active_day"))
        .groupBy("ticker")
        .agg(F.min(F.struct("day", "delisted_utc")).alias("first_inactive"))
        .select("ticker", F.col("first_inactive.day").alias("first_inactive_day"), F.col("first_inactive.delisted_utc").alias("delisted_utc"))
    )
    last_active = (
        details.where(F.col("active"))
        .join(inactive.select("ticker", "first_inactive_day"), "ticker")
        .where(F.col("day") < F.col("first_inactive_day"))
        .groupBy("ticker")
        .agg(F.max("day").alias("last_active_day"))
    )
    return last_active.join(inactive, "ticker").select("ticker", "last_active_day", "first_inactive_day", "delisted_utc")


_BLANK = r"^\s*$"


def validation_failures(details: DataFrame) -> DataFrame:
    """One row per failed check of a snapshot row: ticker, name, file_name, sic_code."""
    checks = [
        ("ticker", F.col("ticker").isNull() | F.col("ticker").rlike(_BLANK)),
        ("name", F.col("name").isNull() | F.col("name").rlike(_BLANK)),
        ("file_name", clock.file_day("file_name").isNull()),
        ("sic_code", F.col("sic_code").isNotNull() & ~F.col("sic_code").between(100, 9999)),
    ]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return details.select("file_name", "ticker", F.explode(failed).alias("check"))


def as_of_details(keys: DataFrame, snapshots: DataFrame, key_date: str, fields: list[str]) -> DataFrame:
    """For each (ticker, ``key_date``) row of ``keys``, the fields of the ticker's latest snapshot on or before it.

    An as-of join without pairing rows: keys and snapshots are stacked, and
    a running ``last(ignorenulls)`` over each ticker's timeline carries the
    latest snapshot forward.  A ticker's timeline holds one row per day at
    most, so window partitions stay bounded by the calendar.
    """
    snaps = snapshots.groupBy("ticker", "day").agg(F.max(F.struct(*fields)).alias("snap"))
    key_cols = [c for c in keys.columns]
    stacked = keys.select(
        *key_cols, F.col(key_date).alias("_at"), F.lit(1).alias("_order"), F.lit(None).cast(snaps.schema["snap"].dataType).alias("snap")
    ).unionByName(
        snaps.select(
            *[F.lit(None).cast(keys.schema[c].dataType).alias(c) for c in key_cols if c != "ticker"],
            "ticker",
            F.col("day").alias("_at"),
            F.lit(0).alias("_order"),
            "snap",
        ),
        allowMissingColumns=False,
    )
    w = Window.partitionBy("ticker").orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = stacked.withColumn("snap", F.last("snap", ignorenulls=True).over(w))
    return carried.where(F.col("_order") == 1).select(*key_cols, *[F.col(f"snap.{f}").alias(f) for f in fields])


def identity_chains(details: DataFrame) -> DataFrame:
    """Groups of tickers linked through shared non-empty FIGI identifiers.

    Every ticker of an identifier is linked to the identifier's smallest one,
    never to all others, and the connected components of these links are the
    groups.  A group is named after its smallest ticker.
    """
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("figi")) for k, c in (("c", "composite_figi"), ("s", "share_class_figi"))])
    held = details.select("ticker", F.explode(kinds).alias("id")).where(F.col("id.figi") != "").distinct()
    links = held.join(held.groupBy("id").agg(F.min("ticker").alias("first")), "id")
    groups = connected_components(links, "ticker", "first").withColumnRenamed("node", "ticker")
    labels = details.select("ticker").distinct().join(groups, "ticker", "left").select("ticker", F.coalesce("component", "ticker").alias("chain_id"))
    return labels.join(labels.groupBy("chain_id").agg(F.count(F.lit(1)).alias("members")), "chain_id").select("ticker", "chain_id", "members")
