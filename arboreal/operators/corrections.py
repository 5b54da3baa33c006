"""Merging the field-correction feed into the tree fact.

Field teams send corrections of single fields; a null field means "no
change".  For every correctable field, a tree takes the value of its latest
correction that carries a usable value in that field, so a late-arriving
correction never overrides a later one, and fields are resolved
independently of each other.  Corrected heights and girths go through the
same repair rules as the cleaning (an impossible value becomes null; no tree
is deleted).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboreal.functions import measures as m
from arboreal.schema import CORRECTABLE_COLUMNS, FACT_COLUMNS, HEALTH_STATES, RISK_LEVELS


@dataclass(frozen=True)
class CorrectionResult:
    """The corrected fact and the corrections set aside because their tree is unknown."""

    fact: DataFrame
    orphans: DataFrame


def usable_value(column: str) -> tuple[Column, Column]:
    """(usable, conformed value) of a correction field."""
    c = F.col(column)
    if column == "riesgo_caida":
        return F.upper(c).isin(*RISK_LEVELS), F.upper(c)
    if column == "estado_sanitario":
        return F.upper(c).isin(*HEALTH_STATES), F.upper(c)
    if column == "necesidad_poda":
        return c.isin(0, 1), c
    if column == "coste_mantenimiento":
        return c >= 0, c
    return c.isNotNull(), c


def latest_field_values(corrections: DataFrame) -> DataFrame:
    """Per tree, for each field, the (time, value) of its latest usable correction.

    One aggregation over the feed, keyed by tree id; each field's maximum is
    combined map side, so a tree corrected many times is reduced before the
    shuffle.  Exact repeats cannot change a maximum.
    """
    aggs = []
    for column in CORRECTABLE_COLUMNS:
        usable, value = usable_value(column)
        aggs.append(
            F.max(F.when(F.coalesce(usable, F.lit(False)), F.struct(F.col("corregido_en").alias("t"), value.alias("v")))).alias(
                f"_new_{column}"
            )
        )
    return corrections.groupBy("cod_num").agg(*aggs)


def merge_field_values(latest: DataFrame) -> DataFrame:
    """Combines several ``latest_field_values`` rows of a tree into one, field by field."""
    return latest.groupBy("cod_num").agg(*[F.max(f"_new_{c}").alias(f"_new_{c}") for c in CORRECTABLE_COLUMNS])


def _corrected(column: str) -> Column:
    new = F.col(f"_new_{column}.v")
    if column == "altura":
        new = m.repair_height(new)
    elif column == "perimetro":
        new = m.repair_girth(new)
    return F.when(F.col(f"_new_{column}").isNotNull(), new).otherwise(F.col(column))


def apply_corrections(fact: DataFrame, corrections: DataFrame) -> CorrectionResult:
    """The fact with every field set to its latest usable correction; other columns unchanged.

    The fact keeps its rows (a left join on the tree id).  When the fact is
    already hash-partitioned by tree id, as the loader leaves it, only the
    much smaller correction aggregate is shuffled to meet it.  Reapplying the
    same feed gives the same fact.
    """
    corrected = apply_field_values(fact, latest_field_values(corrections))
    orphans = corrections.distinct().join(fact.select("cod_num"), "cod_num", "left_anti")
    return CorrectionResult(corrected, orphans)


def apply_field_values(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """The fact with each field replaced by its latest usable correction in ``latest``."""
    joined = fact.join(latest, "cod_num", "left")
    return joined.select(
        *[_corrected(c).cast(fact.schema[c].dataType).alias(c) if c in CORRECTABLE_COLUMNS else F.col(c) for c in FACT_COLUMNS]
    )
