"""Stored intermediate results."""

from fathom.session import cut


def test_cut_stores_columns_once(spark):
    rows = spark.range(100).selectExpr("id", "repeat('x', 100) as text", "array(named_struct('n', id)) as parts")
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    stored = cut(rows)
    assert stored.dtypes == rows.dtypes and sorted(stored.collect()) == sorted(rows.collect())
    # Later steps read only the columns they use, and no copy stays with the executors.
    plan = stored.select("id")._jdf.queryExecution().executedPlan().toString()
    assert stored.inputFiles() and "ReadSchema: struct<id:bigint>" in plan
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept
