"""Row-level rules evaluated as one array of violated rule names per row.

A rule is a name and a predicate that is true when the row breaks it.  A
null predicate (a null value) passes, as a SQL CHECK constraint does.  All
rules of a table are evaluated in one projection over one scan, and the
violations are exploded only for the rows that have any, so checking many
rules costs one pass over the data.  The names are put together only for rows
that break a rule, since Spark interprets that step for each row.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]

VIOLATIONS = "_violations"


def violated(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row breaks (empty when it breaks none)."""
    if not rules:
        return F.array().cast("array<string>")
    names = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules]))
    return F.when(functools.reduce(operator.or_, [pred for _, pred in rules]), names).otherwise(F.array().cast("array<string>"))


def with_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return df.withColumn(VIOLATIONS, violated(rules))


def passing(df: DataFrame) -> DataFrame:
    """Rows of a ``with_violations`` frame that break no rule, without the marker."""
    return df.filter(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)


def violation_rows(df: DataFrame, table_name: str, row_key: Column) -> DataFrame:
    """(table_name, rule, row_key), one row per broken rule of a ``with_violations`` frame."""
    return df.filter(F.size(VIOLATIONS) > 0).select(
        F.lit(table_name).alias("table_name"),
        F.explode(VIOLATIONS).alias("rule"),
        row_key.cast("string").alias("row_key"),
    )


def outside(value: Column, domain: Sequence[str]) -> Column:
    """True when a non-null label, ignoring case, is not in ``domain``."""
    return ~F.upper(value).isin(*domain)
