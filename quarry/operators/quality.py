"""Declared data checks, counted and graded together.

A check names a column and a rule.  All checks of a table are read off in one scan:
each row gives the values that some rule has to count, and one grouping by check
and value serves every rule, links between tables included.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Rule:
    """Which values of a column count, and the failures of one value from its rows and those of its parent table."""
    counted: Callable[[Column], Column]
    failures: Callable[[Column, Column], Column]
    parent: tuple[str, str] | None = None  # table and column that should hold the value


def unique() -> Rule:
    """A failure for each value that occurs more than once; NULL passes."""
    return Rule(lambda c: c.isNotNull(), lambda rows, _: (rows > 1).cast("long"))


def not_null() -> Rule:
    """A failure for each row without a value."""
    return Rule(lambda c: c.isNull(), lambda rows, _: rows)


def accepted_values(values: Sequence) -> Rule:
    """A failure for each distinct value outside the list; NULL passes."""
    return Rule(lambda c: c.isNotNull() & ~c.isin(list(values)), lambda *_: F.lit(1).cast("long"))


def relationship(table: str, column: str) -> Rule:
    """A failure for each row whose value the other table's column lacks; NULL passes."""
    return Rule(lambda c: c.isNotNull(), lambda rows, parents: F.when(parents == 0, rows), (table, column))


@dataclass(frozen=True)
class Check:
    """One declared check and the thresholds that grade it.

    ``warn_above`` / ``error_above``: the status is 'warn' or 'error' when the
    failure count exceeds them; None disables that level.
    """
    name: str
    model: str
    column: str
    rule: Rule
    warn_above: int | None = None
    error_above: int | None = 0

    def status(self, failures: Column) -> Column:
        out = F.lit("pass")
        for above, level in ((self.warn_above, "warn"), (self.error_above, "error")):
            if above is not None:
                out = F.when(failures > above, F.lit(level)).otherwise(out)
        return out


def _values(name: str, rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """``check``, ``value`` and whether it is a parent's, for every value of a table that some check counts."""
    def given(number: int, counted: Column, value: Column, is_parent: bool) -> Column:
        return F.when(counted, F.struct(F.lit(number).alias("check"), value.cast("string").alias("value"),
                                        F.lit(int(is_parent)).alias("parent")))

    found = []
    for number, check in enumerate(checks):
        if check.model == name:
            column = F.col(check.column)
            found.append(given(number, check.rule.counted(column), column, False))
        if check.rule.parent and check.rule.parent[0] == name:
            column = F.col(check.rule.parent[1])
            found.append(given(number, column.isNotNull(), column, True))
    return rows.select(F.inline(F.array_compact(F.array(*found))))


def check_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """``check_name``, ``model``, ``column``, ``failures`` and ``status`` (pass, warn or error) of each check."""
    values = reduce(DataFrame.unionByName, [_values(name, rows, checks) for name, rows in tables.items()])
    counts = values.groupBy("check", "value").agg(F.sum(1 - F.col("parent")).alias("rows"), F.sum("parent").alias("parents"))
    failures = [F.coalesce(F.sum(F.when((F.col("check") == i) & (F.col("rows") > 0), c.rule.failures(F.col("rows"), F.col("parents")))),
                           F.lit(0)).alias(f"f{i}") for i, c in enumerate(checks)]
    report = [F.struct(F.lit(c.name).alias("check_name"), F.lit(c.model).alias("model"), F.lit(c.column).alias("column"),
                       F.col(f"f{i}").alias("failures"), c.status(F.col(f"f{i}")).alias("status")) for i, c in enumerate(checks)]
    return counts.agg(*failures).select(F.inline(F.array(*report)))


class EmptyInputError(RuntimeError):
    """An input that must have rows had none."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty (a one-row probe, not a count)."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} has no rows")
    return df
