"""The fact summed up once, for reports and analysts that need no single trees.

``summarise`` reduces the fact to one row per district, neighbourhood, park,
species, height band and fall risk, with the numbers and exact sums that
counts, means and shares are made of.  The helpers below give these from
either form, so a report reads the fact or its summary with the same code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboreal.functions import measures as m
from arboreal.schema import NO_HEIGHT_BAND, TOTAL_MONEY

BAND = "categoria_altura"
KEYS = ("n_distrito", "n_barrio", "n_parque", "cod_especie", BAND, "riesgo_caida")
MEASURES = {"altura": "altura", "perimetro": "perimetro", "coste": "coste_mantenimiento"}

#: Attributes of the cube, in the order in which it names them.
CUBE_KEYS = ("n_distrito", "cod_especie", BAND, "riesgo_caida")

_TREES = "num_arboles"


def is_summary(trees: DataFrame) -> bool:
    return _TREES in trees.columns


def count_trees(trees: DataFrame, where: Column | None = None) -> Column:
    """Aggregate: the number of trees, or of those for which ``where`` holds."""
    number = F.col(_TREES) if is_summary(trees) else F.lit(1)
    return F.sum(number) if where is None else F.sum(F.when(where, number).otherwise(0))


def count_known(trees: DataFrame, measure: str) -> Column:
    """Aggregate: the trees with a value of ``altura``, ``perimetro`` or ``coste``."""
    return F.sum(f"num_{measure}") if is_summary(trees) else F.count(MEASURES[measure])


def total(trees: DataFrame, measure: str) -> Column:
    """Aggregate: the exact sum of a measure, null without any value."""
    if is_summary(trees):
        return F.sum(F.when(F.col(f"num_{measure}") > 0, F.col(f"suma_{measure}")))
    return F.sum(MEASURES[measure])


def with_band(trees: DataFrame, null_label: str = NO_HEIGHT_BAND) -> DataFrame:
    """Adds the height band; unmeasured trees get ``null_label``."""
    if is_summary(trees):
        return trees.withColumn(BAND, F.when(F.col(BAND) == NO_HEIGHT_BAND, null_label).otherwise(F.col(BAND)))
    return trees.withColumn(BAND, m.height_band("altura", null_label=null_label))


def _sums(trees: DataFrame) -> list[Column]:
    sums = [count_trees(trees).alias(_TREES)]
    for measure in MEASURES:
        sums.append(count_known(trees, measure).alias(f"num_{measure}"))
        sums.append(F.coalesce(total(trees, measure), F.lit(0)).cast(TOTAL_MONEY).alias(f"suma_{measure}"))
    return sums


def summarise(fact: DataFrame) -> DataFrame:
    """One row per combination of ``KEYS`` that a tree has, with the number of trees and each measure's number and sum."""
    trees = with_band(fact)
    return trees.groupBy(*KEYS).agg(*_sums(trees))


def inventory_cube(summary: DataFrame) -> DataFrame:
    """The summary added up for every subset of ``CUBE_KEYS``, named in ``agrupado_por``.

    Attributes outside a row's subset are null there; the empty subset is the
    total over all trees.
    """
    subsets = [[k for i, k in enumerate(CUBE_KEYS) if chosen >> i & 1] for chosen in range(2 ** len(CUBE_KEYS))]
    # Summing up in two steps keeps the sixteenfold copies to the few rows of the finest subset.
    finest = summary.groupBy(*CUBE_KEYS).agg(*_sums(summary))
    grouped = finest.groupingSets([[F.col(k) for k in s] for s in subsets], *CUBE_KEYS)
    named = grouped.agg(*[F.grouping(k).alias(f"_{k}") for k in CUBE_KEYS], *_sums(finest))
    label = F.concat_ws(",", *[F.when(F.col(f"_{k}") == 0, F.lit(k)) for k in CUBE_KEYS])
    numbers = [c for c in finest.columns if c not in CUBE_KEYS]
    return named.select(label.alias("agrupado_por"), *CUBE_KEYS, *numbers).where(f"{_TREES} is not null")
