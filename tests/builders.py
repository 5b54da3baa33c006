"""Small hand-built stars for edge-case tests.

Every name, code and figure here is made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from arboreal.plans.star import Star
from arboreal.schema import (
    DISTRICT_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    NEIGHBOURHOOD_SCHEMA,
    PARK_SCHEMA,
    SPECIES_SCHEMA,
)

LOADED_AT = datetime.datetime(2025, 3, 1, 12, 0, tzinfo=datetime.timezone.utc)


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def tree(cod_num: int, **values) -> tuple:
    """A fact row with harmless defaults: district 1, species E1, no park or neighbourhood."""
    row = {
        "cod_num": cod_num,
        "n_parque": None,
        "n_distrito": 1,
        "n_barrio": None,
        "cod_especie": "E1",
        "perimetro": Decimal("100.00"),
        "altura": Decimal("10.00"),
        "edad_arbol": 30,
        "estado_sanitario": "SANO",
        "riesgo_caida": "BAJO",
        "necesidad_poda": 0,
        "fecha_ultima_poda": datetime.date(2024, 1, 1),
        "coste_mantenimiento": Decimal("10.00"),
        "cargado_en": LOADED_AT,
    }
    for k, v in values.items():
        row[k] = dec(v) if k in ("perimetro", "altura", "coste_mantenimiento") else v
    return tuple(row[c] for c in FACT_COLUMNS)


def facts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FACT_SCHEMA)


def star_of(
    spark: SparkSession,
    trees: list[tuple],
    species: list[tuple] | None = None,
    districts: list[tuple] | None = None,
    neighbourhoods: list[tuple] | None = None,
    parks: list[tuple] | None = None,
) -> Star:
    species = species or [("E1", "Olmo", "Ulmus minor", "ARBOL", "ACTIVO", "VIENTO", 1, "NO_REPORTADO", "CADUCA")]
    districts = districts or [(1, "CENTRO", dec(5.0), 1000)]
    neighbourhoods = neighbourhoods or [(11, "SOL", dec(1.0), 500)]
    parks = parks or [(100, "RETIRO", dec(10.0))]
    return Star(
        fact=facts(spark, trees),
        species=spark.createDataFrame(species, SPECIES_SCHEMA),
        districts=spark.createDataFrame(districts, DISTRICT_SCHEMA),
        neighbourhoods=spark.createDataFrame(neighbourhoods, NEIGHBOURHOOD_SCHEMA),
        parks=spark.createDataFrame(parks, PARK_SCHEMA),
    )
