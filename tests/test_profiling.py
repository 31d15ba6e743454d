"""The profile of columns looks at one column at a time, and copies are counted without moving whole rows."""

from __future__ import annotations

from paysieve.operators.profiling import column_profile
from paysieve.operators.staging import duplicate_count


def test_columns_are_profiled_apart(spark):
    rows = spark.createDataFrame([("a", 1), ("A", None), ("a", 1), (None, 2), ("a ", None)], "name string, n bigint")
    profile = column_profile(rows)
    assert {tuple(r) for r in profile.collect()} == {("name", "string", 4, 1, 4), ("n", "bigint", 3, 2, 3)}
    assert {tuple(r) for r in column_profile(rows.limit(0)).collect()} == {("name", "string", 0, 0, 0), ("n", "bigint", 0, 0, 0)}
    # Profiling all columns at once copies each row for every column.
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()


def test_copies_are_equal_in_every_column(spark):
    rows = [("a", None, 1), (None, "a", 1), ("a", None, 1), ("a", "", 1), (None, None, None), (None, None, None), (None, None, None)]
    tx = spark.createDataFrame(rows, "x string, y string, z bigint")
    assert duplicate_count(tx, ("x", "y", "z")).first().duplicate_rows == 3


def test_whole_payments_are_not_shuffled_to_count_copies(spark):
    tx = spark.createDataFrame([("a", "b")], "x string, y string")
    plan = duplicate_count(tx, ("x", "y"))._jdf.queryExecution().executedPlan().toString()
    keys = next(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)
    assert "x#" not in keys and "y#" not in keys
