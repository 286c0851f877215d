"""Rows left out before a join."""

from tillroll.llm.narrowing import narrow


def test_wanted_rows_stay_and_most_others_go(spark):
    rows = spark.range(-5000, 5000).selectExpr("id as doc_id", "repeat('x', 10) as text")
    wanted = spark.range(-300, 300).selectExpr("id * 7 as doc_id")
    left = {row.doc_id for row in narrow(rows, wanted).collect()}
    assert left >= {7 * k for k in range(-300, 300)} and len(left) < 620
    assert narrow(rows, wanted.limit(0)).count() == 0
    joined = narrow(rows, wanted).join(wanted.hint("merge"), "doc_id", "left_semi")
    assert joined.count() == 600
    assert "SortMergeJoin" in (plan := joined._jdf.queryExecution().executedPlan().toString())
    # The filter comes before the shuffle.
    assert plan.index("ArrowEvalPython") > plan.index("Exchange hashpartitioning")
