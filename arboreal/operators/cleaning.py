"""Cleaning of the tree fact: impossible measures, scale errors and manual fixes.

Heights and girths were sometimes recorded in the wrong unit (ten times too
large).  Cleaning first deletes trees with a measure too large to be such an
error, then rescales or nulls the remaining measures.  The order matters:
repairing first would turn the impossible values into nulls and delete
nothing.  Every step is a narrow transformation (one stage, no shuffle), and
cleaning is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboreal.functions import measures as m
from arboreal.operators.ranking import global_position
from arboreal.schema import FACT_SCHEMA


def repair_height(fact: DataFrame) -> DataFrame:
    """(cod_num, altura, altura_limpia): each tree's stored and repaired height."""
    return fact.select("cod_num", "altura", m.repair_height(F.col("altura")).alias("altura_limpia"))


def repair_girth(fact: DataFrame) -> DataFrame:
    """(cod_num, perimetro, perimetro_limpio): each tree's stored and repaired girth."""
    return fact.select("cod_num", "perimetro", m.repair_girth(F.col("perimetro")).alias("perimetro_limpio"))


def drop_impossible(fact: DataFrame) -> DataFrame:
    """Deletes trees taller than 500 or thicker than 6500; a null measure never deletes."""
    return fact.filter(~m.impossible_measure())


def normalize_measures(fact: DataFrame) -> DataFrame:
    """Replaces height and girth by their repaired values; keeps every row."""
    return fact.withColumns(
        {"altura": m.repair_height(F.col("altura")), "perimetro": m.repair_girth(F.col("perimetro"))}
    )


def clean_inventory(fact: DataFrame) -> DataFrame:
    """Deletes impossible trees, then repairs the remaining measures."""
    return fact.transform(drop_impossible).transform(normalize_measures)


def _outcome(value: Column, repaired: Column, impossible: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(impossible, "impossible")
        .when(repaired.isNull(), "nulled")
        .when(repaired == value, "kept")
        .otherwise("rescaled")
    )


def cleaning_audit(fact: DataFrame) -> DataFrame:
    """(measure, outcome, num_arboles): what cleaning does to each measure.

    Counted over the loaded trees before any deletion.  Outcomes: ``null``,
    ``kept``, ``rescaled``, ``impossible`` (the tree is deleted) and
    ``nulled``.  A single aggregation over one scan, combined map side.
    """
    h, g = F.col("altura"), F.col("perimetro")
    outcomes = fact.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("altura").alias("measure"),
                    _outcome(h, m.repair_height(h), h > m.MAX_RECORDED_HEIGHT).alias("outcome"),
                ),
                F.struct(
                    F.lit("perimetro").alias("measure"),
                    _outcome(g, m.repair_girth(g), g > m.MAX_RECORDED_GIRTH).alias("outcome"),
                ),
            )
        ).alias("o")
    ).select("o.*")
    return outcomes.groupBy("measure", "outcome").agg(F.count("*").alias("num_arboles"))


def update_by_id(fact: DataFrame, tree_id: int, column: str, value) -> DataFrame:
    """Overwrites one column of one tree, stored as given (not repaired).

    An unknown id changes nothing, and applying the update twice gives the
    same rows.
    """
    dtype = FACT_SCHEMA[column].dataType
    return fact.withColumn(
        column,
        F.when(F.col("cod_num") == F.lit(tree_id), F.lit(value).cast(dtype)).otherwise(F.col(column)),
    )


def lookup_by_id(fact: DataFrame, tree_id: int) -> DataFrame:
    """The full record of one tree (no row when absent); the filter reaches the scan."""
    return fact.filter(F.col("cod_num") == F.lit(tree_id))


def rank_by_girth(fact: DataFrame) -> DataFrame:
    """(cod_num, perimetro, posicion): each tree's 1-based place by girth, largest first.

    Nulls come last and ties go to the smaller id, so positions run from 1 to
    the number of trees without gaps.  The ranking is distributed: no single
    task sees all trees (see ``global_position``).
    """
    return global_position(
        fact.select("cod_num", "perimetro"),
        [F.col("perimetro").desc_nulls_last(), F.col("cod_num").asc()],
        "posicion",
    )
