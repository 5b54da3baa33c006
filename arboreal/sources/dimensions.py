"""Loaders that conform the four reference files into typed star dimensions.

Each loader returns the accepted rows, typed as the star declares them, and
the rejected rows as violations ``(table_name, rule, row_key)`` naming the
rule each row broke.  Rejected rows are absent from the dimension, so a tree
pointing at them is rejected in turn by the fact loader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arboreal.functions.measures import fits_decimal
from arboreal.operators.rules import outside, passing, violation_rows, with_violations
from arboreal.schema import (
    DISTRICT_SCHEMA,
    LEAF_TYPES,
    NEIGHBOURHOOD_SCHEMA,
    PARK_AREA,
    PARK_SCHEMA,
    PET_TOXICITY,
    POLLINATION,
    RAW_DISTRICTS,
    RAW_NEIGHBOURHOODS,
    RAW_PARKS,
    RAW_SPECIES,
    SMALL_AREA,
    SPECIES_SCHEMA,
)
from arboreal.sources.raw import UNREADABLE

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class LoadResult:
    """Accepted rows of a load and the violations of the rows it rejected."""

    accepted: DataFrame
    rejected: DataFrame


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _area_and_population_rules(table: str, area: str, population: str, area_precision: int):
    rounded_area = F.round(F.col(area), 2)
    rounded_population = F.round(F.col(population).cast("double"), 0)
    return [
        (f"ck_{_rule_stem(table)}_superficie", rounded_area < 0),
        (f"ck_{_rule_stem(table)}_poblacion", rounded_population < 0),
        (f"type:{area}", ~fits_decimal(F.col(area), area_precision, 2)),
        (
            f"type:{population}",
            (rounded_population > INT_MAX) | (rounded_population < INT_MIN) | F.isnan(rounded_population),
        ),
    ]


def _unreadable_rules(raw: DataFrame, columns: list[str]):
    """Rules for numbers delivered as text that could not be read; none for input that arrives typed."""
    if UNREADABLE not in raw.columns:
        return []
    return [(f"type:{c}", F.array_contains(UNREADABLE, c)) for c in columns]


def _rule_stem(table: str) -> str:
    return {RAW_DISTRICTS: "distrito", RAW_NEIGHBOURHOODS: "barrio"}[table]


def load_districts(raw: DataFrame) -> LoadResult:
    """District file → ``dim_distrito``.

    Renames the source headers (``num_dto``, ``nbre_dto``), rounds the area,
    which arrives with four decimals and float noise, half away from zero to
    two places, and turns the float-formatted population into an integer.
    A row whose rounded area or population is negative, or whose population
    overflows an integer, is rejected, and so is one with an unreadable number.
    """
    checked = with_violations(
        raw,
        [
            ("not_null:num_dto", F.col("num_dto").isNull()),
            ("not_null:nbre_dto", F.col("nbre_dto").isNull()),
            *_area_and_population_rules(RAW_DISTRICTS, "superficie_km2", "poblacion", 7),
            *_unreadable_rules(raw, ["num_dto", "superficie_km2", "poblacion"]),
        ],
    )
    accepted = passing(checked).select(
        F.col("num_dto").alias("num_distrito"),
        F.col("nbre_dto").alias("nombre_distrito"),
        F.round("superficie_km2", 2).cast(SMALL_AREA).alias("superficie_km2"),
        F.round(F.col("poblacion"), 0).cast("int").alias("poblacion"),
    )
    return LoadResult(_conform(accepted, DISTRICT_SCHEMA), violation_rows(checked, RAW_DISTRICTS, F.col("num_dto")))


def load_neighbourhoods(raw: DataFrame) -> LoadResult:
    """Neighbourhood file → ``dim_barrio``: area rounded to two places, population as an integer."""
    checked = with_violations(
        raw,
        [
            ("not_null:num_barrio", F.col("num_barrio").isNull()),
            ("not_null:nombre_barrio", F.col("nombre_barrio").isNull()),
            *_area_and_population_rules(RAW_NEIGHBOURHOODS, "superficie_km2", "poblacion", 7),
            *_unreadable_rules(raw, ["num_barrio", "superficie_km2", "poblacion"]),
        ],
    )
    accepted = passing(checked).select(
        "num_barrio",
        "nombre_barrio",
        F.round("superficie_km2", 2).cast(SMALL_AREA).alias("superficie_km2"),
        F.round(F.col("poblacion").cast("double"), 0).cast("int").alias("poblacion"),
    )
    return LoadResult(
        _conform(accepted, NEIGHBOURHOOD_SCHEMA),
        violation_rows(checked, RAW_NEIGHBOURHOODS, F.col("num_barrio")),
    )


def species_rules():
    return [
        ("not_null:codigo_especie", F.col("codigo_especie").isNull()),
        ("type:codigo_especie", F.char_length("codigo_especie") > 10),
        ("ck_especie_nivel_alergenico", ~F.col("nivel_alergenico").between(0, 3)),
        ("enum:polinizacion", outside(F.col("polinizacion"), POLLINATION)),
        ("enum:toxicidad_mascotas", outside(F.col("toxicidad_mascotas"), PET_TOXICITY)),
        ("enum:tipo_hoja", outside(F.col("tipo_hoja"), LEAF_TYPES)),
    ]


def load_species(raw: DataFrame) -> LoadResult:
    """Species reference rows → ``dim_especie``.

    Pollination, pet toxicity and leaf type are upper-cased; other text is
    kept as delivered.  A row with a code over ten characters, an allergen
    level outside 0 to 3 or a label outside its domain is rejected.
    """
    checked = with_violations(raw, species_rules())
    accepted = passing(checked).withColumns(
        {c: F.upper(c) for c in ("polinizacion", "toxicidad_mascotas", "tipo_hoja")}
    )
    return LoadResult(_conform(accepted, SPECIES_SCHEMA), violation_rows(checked, RAW_SPECIES, F.col("codigo_especie")))


def load_parks(raw: DataFrame) -> LoadResult:
    """Park reference rows → ``dim_parque``, one row per park id.

    The park export repeats some rows; repeats collapse to one.  The area is
    rounded to two places; a negative area rejects the park.
    """
    parks = raw.dropDuplicates()
    checked = with_violations(
        parks,
        [
            ("not_null:num_parque", F.col("num_parque").isNull()),
            ("ck_parque_dimension", F.round("dimension_ha", 2) < 0),
            ("type:dimension_ha", ~fits_decimal(F.col("dimension_ha"), 10, 2)),
        ],
    )
    accepted = passing(checked).select(
        "num_parque",
        "nombre_parque",
        F.round("dimension_ha", 2).cast(PARK_AREA).alias("dimension_ha"),
    )
    return LoadResult(_conform(accepted, PARK_SCHEMA), violation_rows(checked, RAW_PARKS, F.col("num_parque")))
