"""Declared checks on made-up tables."""

from quarry.operators.quality import Check, accepted_values, check_report, not_null, relationship, unique


def test_all_rules_in_one_report(spark):
    child = spark.createDataFrame([(v, i) for i, v in enumerate(["A", "A", "A", "X", "X", None, None, "B"])], "c string, n int")
    parent = spark.createDataFrame([("A",), ("A",), (None,), ("Z",)], "c string")
    report = check_report({"child": child, "parent": parent}, [
        Check("u", "child", "c", unique()), Check("n", "child", "c", not_null(), warn_above=0, error_above=2),
        Check("v", "child", "c", accepted_values(["A", "B"]), warn_above=1, error_above=None),
        Check("r", "child", "c", relationship("parent", "c")), Check("p", "parent", "c", unique()), Check("ok", "child", "n", unique())])
    assert [tuple(r) for r in report.collect()] == [
        ("u", "child", "c", 2, "error"), ("n", "child", "c", 2, "warn"), ("v", "child", "c", 1, "pass"),
        ("r", "child", "c", 3, "error"), ("p", "parent", "c", 1, "error"), ("ok", "child", "n", 0, "pass")]


def test_tables_without_rows_pass(spark):
    empty = spark.createDataFrame([], "c string")
    report = check_report({"a": empty, "b": empty}, [Check("u", "a", "c", unique()), Check("r", "a", "c", relationship("b", "c"))])
    assert [(r.failures, r.status) for r in report.collect()] == [(0, "pass")] * 2
