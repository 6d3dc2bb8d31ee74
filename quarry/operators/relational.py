"""Relational building blocks: projections, filters, joins, windows, aggregates.

Every operator is a pure ``DataFrame -> DataFrame`` function built from
Spark's own operators, so Catalyst can push filters and prune columns
through it, and ``df.transform`` chains them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


# -- projections --------------------------------------------------------------

def select_first_n(df: DataFrame, n: int) -> DataFrame:
    """Keep the first ``n`` columns in table order (all of them if fewer)."""
    return df.select(*df.columns[:n])


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Cast the named columns; bad input fails the job unless ``strict`` is off."""
    cast = (lambda c, t: F.col(c).cast(t)) if strict else (lambda c, t: F.col(c).try_cast(t))
    return df.withColumns({c: cast(c, t) for c, t in types.items()})


def stamp_batch(df: DataFrame, **values) -> DataFrame:
    """Add one constant per batch, such as a load time or a source id."""
    return df.withColumns({k: (v if isinstance(v, Column) else F.lit(v)) for k, v in values.items()})


# -- filters ------------------------------------------------------------------

def filter_values(df: DataFrame, allowed: Mapping[str, object]) -> DataFrame:
    """AND of exact ``=`` (scalar) and ``IN`` (list) tests; pushed to the scan."""
    cond = F.lit(True)
    for c, v in allowed.items():
        if isinstance(v, (list, tuple, set, frozenset)):
            cond = cond & F.col(c).isin(list(v))
        else:
            cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def classify(rules: Sequence[tuple[Column, object]], default) -> Column:
    """First matching rule wins; a NULL condition does not match and falls through."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d) if expr is not None else d


# -- joins ----------------------------------------------------------------------

def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
              null_safe: bool = False) -> DataFrame:
    """Rows of ``left`` with no match in ``right``."""
    if not null_safe:
        return left.join(right.select(*keys), list(keys), "left_anti")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")


# -- windows --------------------------------------------------------------------

def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (newest first is the caller's order).

    Planned as a ``WindowGroupLimit`` on both sides of the shuffle, so each
    map task sends at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def tiebreak_order(df: DataFrame, exclude: Iterable[str]) -> list[Column]:
    """All remaining columns in table order, ascending with NULLs first.

    Makes a ``row_number`` pick deterministic when the business order ties.
    """
    skip = set(exclude)
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in skip]


# -- sorts and limits ------------------------------------------------------------

def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
