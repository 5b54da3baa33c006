"""The integrity checks on made-up raw rows, with expected violations worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from arboreal.operators import quality
from arboreal.operators.rules import violated
from arboreal.schema import FACT_SCHEMA, SPECIES_SCHEMA
from arboreal.sources.raw import RAW_DISTRICT_SCHEMA, RAW_NEIGHBOURHOOD_SCHEMA, RAW_PARK_SCHEMA, RawInputs
from tests.builders import tree

T1, T2 = datetime.datetime(2025, 1, 1), datetime.datetime(2025, 2, 1)


def _species(code, name="Olmo", level=1, pollination="viento", toxic="TOXICO", leaf=None):
    return (code, name, None, None, None, pollination, level, toxic, leaf)


@pytest.fixture(scope="module")
def raw(spark):
    trees = [
        tree(1, n_parque=5, n_barrio=11, cod_especie="e1", riesgo_caida="alto", cargado_en=T1),
        tree(1, n_parque=5, n_barrio=11, cod_especie="e1", riesgo_caida="alto", cargado_en=T1),
        tree(2, n_distrito=None, cod_especie=None, riesgo_caida="", edad_arbol=201, cargado_en=T1),
        tree(3, n_distrito=9, n_barrio=99, n_parque=9, cod_especie=" E1", edad_arbol=-1, necesidad_poda=2, coste_mantenimiento=-0.01, cargado_en=T1),
        tree(3, n_distrito=9, edad_arbol=200, estado_sanitario="SANO ", cargado_en=T2),
        tree(4, edad_arbol=0, coste_mantenimiento=0, cod_especie="ABCDEFGHIJK", cargado_en=T1),
        tree(5, altura=1, cargado_en=T1),
        tree(5, altura=2, cargado_en=T1),
    ]
    species = [_species("E1"), _species("E2", level=4, pollination="AGUA"), _species("E3", level=-1, leaf="caduca"), _species("E4", toxic="tóxico", name="x" * 151), _species("LONGERCODES", leaf="")]
    districts = [(1, "A", 5.0, 10.0), (2, None, -0.004, -0.4), (3, "C", -0.005, -0.5), (None, "D", 99_999.994, 2_147_483_647.0), (5, "E" * 61, 99_999.995, 2_147_483_648.0)]
    neighbourhoods = [(11, "a", None, None), (12, "b", -1.0, -1), (13, None, 1.0, 2**31)]
    parks = [(5, "P", 1.0), (5, "P", 1.0), (6, "Q", 1.0), (6, "Q", 2.0), (7, None, -0.01), (8, "q" * 121, 99_999_999.995), (None, "R", None)]
    return RawInputs(
        spark.createDataFrame(trees, FACT_SCHEMA),
        spark.createDataFrame(species, SPECIES_SCHEMA),
        spark.createDataFrame(districts, RAW_DISTRICT_SCHEMA),
        spark.createDataFrame(neighbourhoods, RAW_NEIGHBOURHOOD_SCHEMA),
        spark.createDataFrame(parks, RAW_PARK_SCHEMA),
    )


EXPECTED = {
    "check_not_null": {
        ("arbol", "not_null:n_distrito", "2"), ("arbol", "not_null:cod_especie", "2"), ("distrito", "not_null:nbre_dto", "2"),
        ("distrito", "not_null:num_dto", None), ("barrio", "not_null:nombre_barrio", "13"), ("parque", "not_null:num_parque", None),
    },
    "check_primary_keys": {("arbol", "primary_key", "5"), ("parque", "primary_key", "6")},
    "check_foreign_keys": {
        ("arbol", "foreign_key:n_distrito", "3"), ("arbol", "foreign_key:n_barrio", "3"), ("arbol", "foreign_key:n_parque", "3"),
        ("arbol", "foreign_key:cod_especie", "3"), ("arbol", "foreign_key:cod_especie", "4"),
    },
    "check_ranges": {
        ("arbol", "ck_fact_edad_arbol", "2"), ("arbol", "ck_fact_edad_arbol", "3"), ("arbol", "ck_fact_necesidad_poda", "3"), ("arbol", "ck_fact_coste", "3"),
        ("especie", "ck_especie_nivel_alergenico", "E2"), ("especie", "ck_especie_nivel_alergenico", "E3"),
        ("distrito", "ck_distrito_superficie", "3"), ("distrito", "ck_distrito_poblacion", "3"),
        ("barrio", "ck_barrio_superficie", "12"), ("barrio", "ck_barrio_poblacion", "12"), ("parque", "ck_parque_dimension", "7"),
    },
    "check_enums": {
        ("arbol", "enum:riesgo_caida", "2"), ("arbol", "enum:estado_sanitario", "3"), ("especie", "enum:polinizacion", "E2"),
        ("especie", "enum:toxicidad_mascotas", "E4"), ("especie", "enum:tipo_hoja", "LONGERCODES"),
    },
    "check_types": {
        ("arbol", "type:cod_especie", "4"), ("especie", "type:nombre_comun", "E4"), ("especie", "type:codigo_especie", "LONGERCODES"),
        ("distrito", "type:nbre_dto", "5"), ("distrito", "type:superficie_km2", "5"), ("distrito", "type:poblacion", "5"),
        ("barrio", "type:poblacion", "13"), ("parque", "type:nombre_parque", "8"), ("parque", "type:dimension_ha", "8"),
    },
}


@pytest.mark.parametrize("name", list(EXPECTED))
def test_check(raw, name):
    rows = [tuple(r) for r in getattr(quality, name)(raw).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == EXPECTED[name]


def test_all_checks_together(raw):
    rows = [tuple(r) for r in quality.validate_star(raw).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == set().union(*EXPECTED.values())


def test_names_are_put_together_only_for_rows_that_break_a_rule(spark):
    rows = spark.createDataFrame([(1, 5), (2, None), (3, -5), (4, 500)], "id int, n int")
    names = violated([("small", F.col("n") < 0), ("large", F.col("n") > 99), ("odd", F.col("n") % 5 != 0)])
    checked = rows.select("id", names.alias("names"))
    assert {r.id: r.names for r in checked.collect()} == {1: [], 2: [], 3: ["small"], 4: ["large"]}
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("CASE WHEN (((n") < plan.index("filter(array(")
