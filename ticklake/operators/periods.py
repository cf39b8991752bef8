"""Work on stored rows a few partition values at a time, each part in one task, without a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task takes at most.  A partition value with more of them is grouped by a shuffle.
ROWS_PER_TASK = 2_000_000
#: Files per partition value, on average, up to which rows are written from where they lie.
FILES_PER_VALUE = 4
#: Rows per file, on average, from which they are written from where they lie however many files that makes.
ROWS_PER_FILE = 4_000


def row_counts(rows: DataFrame, column: str) -> Counter:
    """Number of rows per value of a partition column."""
    return Counter({r[0]: r[1] for r in rows.groupBy(column).count().collect()})


def row_places(rows: DataFrame, value: Column) -> tuple[Counter, bool]:
    """Number of rows per value, and whether to store rows by it without a shuffle.

    That is so if few tasks hold each value, or each task many rows of its
    values: then files are large enough, however much there is to store.
    """
    here = rows.groupBy(value.alias("value"), F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("n"))
    found = here.groupBy("value").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("tasks")).collect()
    counts, files = Counter({r.value: r.n for r in found}), sum(r.tasks for r in found)
    return counts, files <= max(FILES_PER_VALUE * len(found), counts.total() // ROWS_PER_FILE)


def coarser(days: Counter, period: str) -> Counter:
    """Row counts of days as those of their ``month`` (its first day) or ``year``."""
    found = Counter()
    for day, n in days.items():
        found[day if day is None or period == "day" else day.replace(day=1) if period == "month" else day.year] += n
    return found


def by_period(rows: DataFrame, column: str | None, work: Callable[[DataFrame], DataFrame], known: Counter | None = None) -> DataFrame:
    """``work``, which never mixes rows of different values of ``column``, applied to all of ``rows``.

    ``column`` partitions the stored rows, so that a task reads its own
    values alone and holds them whole: groupings within it need no shuffle.
    Rows that aren't partitioned (``column`` is None) are worked on at once.
    ``known`` has every value of ``column`` with at least its number of rows,
    where that needn't be counted.
    """
    if column is None:
        return work(rows)
    values = row_counts(rows, column) if known is None else known
    counts = [(None, values[None])] * (None in values) + sorted((v, n) for v, n in values.items() if v is not None)
    most = min(ROWS_PER_TASK, -(-sum(n for _, n in counts) // rows.sparkSession.sparkContext.defaultParallelism))
    parts: list[tuple[list, int]] = []
    for value, n in counts:
        if parts and value is not None and parts[-1][0][0] is not None and parts[-1][1] + n <= most:
            parts[-1] = ([*parts[-1][0], value], parts[-1][1] + n)
        else:
            parts.append(([value], n))
    done = []
    for values, n in parts:
        some = rows.where(_among(column, values))
        # A union of parts that are known to be single partitions would put them all in one task, hence the second coalesce.
        done.append(work(some) if n > ROWS_PER_TASK else work(some.coalesce(1)).coalesce(2))
    return _union(done) if done else work(rows)


def _union(parts: list[DataFrame]) -> DataFrame:
    """All parts together, joined in pairs: adding one after the other analyses the first ones again each time."""
    while len(parts) > 1:
        parts = [a.unionByName(b[0]) if b else a for a, *b in (parts[i : i + 2] for i in range(0, len(parts), 2))]
    return parts[0]


def _among(column: str, values: list) -> Column:
    """Rows of consecutive values, or those without one."""
    return F.col(column).isNull() if values[0] is None else F.col(column).between(F.lit(values[0]), F.lit(values[-1]))
