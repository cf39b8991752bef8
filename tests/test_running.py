import random

from pyspark.sql import functions as F

from ticklake.operators.running import running_totals


def test_totals_of_groups_that_span_many_tasks(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), i, rng.choice([None, 1, 5, 2**40])) for i in range(2000)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "g string, i int, n long").repartition(7)
    expected, sums = {}, {}
    for g, i, n in sorted(rows, key=lambda r: r[1]):
        total, place = sums.get(g, (0, 0))
        sums[g] = expected[i] = (total + (n or 0), place + 1)
    got = running_totals(table, ["i"], {"total": F.col("n"), "place": F.lit(1)}, by=("g",))
    assert got.columns == ["g", "i", "n", "total", "place"]
    assert {r.i: (r.total, r.place) for r in got.collect()} == expected
    whole = {r.i: r.total for r in running_totals(table, ["i"], {"total": F.col("n")}).collect()}
    assert whole[1999] == sum(n or 0 for *_, n in rows) and len(whole) == 2000


def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(1, 2.5), (1, 2.5), (None, 1.0)], "i int, x double")
    assert sorted(r.total for r in running_totals(table, ["i"], {"total": F.col("x")}).collect()) == [1.0, 3.5, 6.0]
    assert running_totals(table.limit(0), ["i"], {"total": F.col("x")}, by=("i",)).count() == 0
