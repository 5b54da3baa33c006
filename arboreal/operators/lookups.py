"""Existence flags for foreign keys: does each referenced member exist?

A left join against the distinct keys of a dimension adds one boolean per
reference without multiplying rows.  Dimensions are small next to the fact,
so the planner normally broadcasts them; when one outgrows the broadcast
threshold the join becomes a shuffle, and every row with a null key would
hash to the same task (half of all trees have no park).  Each lookup
therefore joins on (key, salt): rows with a null key get a salt from 1 to
``NULL_SPREAD`` drawn from their own id, spreading them over many tasks,
while dimension keys carry salt 0, so a null key still matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_SPREAD = 1024


def found(alias: str) -> str:
    """Name of the flag column a lookup adds: true when the member exists, null otherwise."""
    return f"{alias}_found"


def flag_references(
    df: DataFrame, lookups: Iterable[tuple[DataFrame, Column, str, str]], row_id: str
) -> DataFrame:
    """Adds ``found(alias)`` for each (dimension, dimension key, row key column, alias)."""
    out = df
    for dim, dim_key, fk, alias in lookups:
        keys = (
            dim.select(dim_key.alias(alias))
            .filter(F.col(alias).isNotNull())
            .distinct()
            .withColumns({f"{alias}_salt_r": F.lit(0).cast("int"), found(alias): F.lit(True)})
        )
        salt = F.when(F.col(fk).isNull(), F.pmod(F.xxhash64(F.col(row_id)), F.lit(NULL_SPREAD)) + 1).otherwise(F.lit(0))
        out = (
            out.withColumn(f"{alias}_salt", salt.cast("int"))
            .join(
                keys,
                (F.col(fk) == F.col(alias)) & (F.col(f"{alias}_salt") == F.col(f"{alias}_salt_r")),
                "left",
            )
            .drop(alias, f"{alias}_salt", f"{alias}_salt_r")
        )
    return out
