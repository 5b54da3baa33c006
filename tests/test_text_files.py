"""Deliveries that arrive as text, and exports that must be readable without loss."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DateType, DecimalType, LongType, ShortType, StringType, TimestampType

from arboreal.schema import FACT_SCHEMA
from arboreal.sources.open_data import OpenData, open_inventory
from arboreal.sources.text_delivery import latest_delivered, load_text_delivery, read_text_delivery, typed
from tests.builders import star_of, tree

HEADER = "ALTURA_TOTAL;ASSETNUM;NUM_PARQUE;NUM_DTO;NUM_BARRIO;CODIGO_ESPECIE;PERIMETRO;edad_arbol;estado_sanitario;riesgo_caida;necesidad_poda;fecha_ultima_poda;coste_mantenimiento;cargado_en"


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (LongType(), {"35": 35, "35.0": 35, "-7": -7, "35.5": None, "3e1": None, " 35": None, "35 ": None, "": None, "9" * 19: None, "1L": None}),
        (ShortType(), {"200.0": 200, "40000.0": None, "32767": 32767}),
        (ByteType(), {"1.0": 1, "300": None, "true": None}),
        (DecimalType(6, 2), {"12.3": Decimal("12.30"), "12.340": Decimal("12.34"), "12.345": None, "12345": None, "12x": None, "abc": None, "NaN": None, "1,5": None}),
        (DateType(), {"2024-02-29": datetime.date(2024, 2, 29), "2024-02-30": None, "2024-2-3": None, "2024": None, "today": None}),
        (TimestampType(), {"2024-02-29T10:00:00Z": datetime.datetime(2024, 2, 29, 10), "2024-02-29 10:00:00": datetime.datetime(2024, 2, 29, 10), "now": None, "2024-02-30 10:00:00": None}),
        (StringType(), {" a ": " a ", "": ""}),
    ],
)
def test_only_whole_texts_of_the_type_are_read(spark, kind, values):
    rows = spark.createDataFrame([(t,) for t in values], "t string")
    assert {r.t: r.v for r in rows.select("t", typed(F.col("t"), kind).alias("v")).collect()} == values


def _delivery(scratch, lines):
    with open(f"{scratch}/delivery.csv", "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")
    return f"{scratch}/delivery.csv"


def test_unreadable_values_reject_the_tree_and_keep_the_text(spark, scratch):
    # Made-up lines: a good tree, one with two unreadable fields, one mended later, one spoilt later, one without an id.
    path = _delivery(
        scratch,
        [
            "12.5;1;;1.0;;e1;100;30.0;sano;;0.0;2024-01-01;5;2025-01-01T00:00:00Z",
            "abc;2;;1.0;;E1;12x;30.0;SANO;BAJO;0.0;;;2025-01-01T00:00:00Z",
            "abc;3;;1.0;;E1;;;;;;;;2025-01-01T00:00:00Z",
            "9;3;;1.0;;E1;;;;;;;;2025-01-02T00:00:00Z",
            "9;4;;1.0;;E1;;;;;;;;2025-01-01T00:00:00Z",
            "9;4;;1.0;;E1;;40000.0;;;;;;2025-01-02T00:00:00Z",
            "9;x5;;1.0;;E1;;;;;;;;2025-01-01T00:00:00Z",
            '9;6;;1.0;;E1;;;" ""sano""; ";;;;;2025-01-01T00:00:00Z',
        ],
    )
    result, unreadable = load_text_delivery(read_text_delivery(spark, path), star_of(spark, []).dimensions())
    fact = {r.cod_num: r for r in result.accepted.collect()}
    assert result.accepted.schema.simpleString() == FACT_SCHEMA.simpleString()
    assert set(fact) == {1, 3}
    assert (fact[1].altura, fact[1].cod_especie, fact[1].edad_arbol, fact[1].n_parque, fact[1].riesgo_caida) == (Decimal("12.50"), "E1", 30, None, None)
    assert {(r.row_key, r.rule) for r in result.rejected.collect()} == {
        ("2", "unreadable:altura"), ("2", "unreadable:perimetro"), ("4", "unreadable:edad_arbol"), ("6", "enum:estado_sanitario"),
    }
    assert {tuple(r) for r in unreadable.collect()} == {("2", "altura", "abc"), ("2", "perimetro", "12x"), ("4", "edad_arbol", "40000.0"), (None, "cod_num", "x5")}


def test_stored_latest_records_are_not_looked_for_again(spark, scratch):
    # Made-up lines: a tree delivered twice, and one with an unreadable height.
    path = _delivery(scratch, [f"{height};{tree_id};;1.0;;E1;;;;;;;;2025-01-0{day}T00:00:00Z" for height, tree_id, day in ((8, 1, 1), (9, 1, 2), ("abc", 2, 1))])
    records = read_text_delivery(spark, path)
    latest_delivered(records).write.parquet(f"{scratch}/latest")
    result, unreadable = load_text_delivery(records, star_of(spark, []).dimensions(), spark.read.parquet(f"{scratch}/latest"))
    for rows in (result.accepted, result.rejected, unreadable):
        assert "Window" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [(r.cod_num, r.altura) for r in result.accepted.collect()] == [(1, Decimal("9.00"))]
    assert [tuple(r) for r in unreadable.collect()] == [("2", "altura", "abc")]


ODD_TEXT = st.one_of(st.none(), st.text(alphabet='a;"\\\n\rNnrñ \t\'#,', max_size=8))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(ODD_TEXT, ODD_TEXT), min_size=1, max_size=25))
def test_any_text_survives_an_export(spark, scratch, texts):
    rows = [(i, a, b) for i, (a, b) in enumerate(texts)]
    table = spark.createDataFrame(rows, "n int, a string, b string")
    assert sorted(map(tuple, OpenData(spark, scratch).publish(table).collect())) == rows


def test_open_inventory_keeps_every_tree_with_its_names(spark, scratch):
    star = star_of(spark, [tree(1, n_parque=100, n_barrio=11), tree(2, altura=None, riesgo_caida=None)])
    got = OpenData(spark, scratch).publish(open_inventory(star))
    rows = {r.cod_num: r for r in got.collect()}
    assert (rows[1].nombre_distrito, rows[1].nombre_barrio, rows[1].nombre_parque, rows[1].nombre_comun) == ("CENTRO", "SOL", "RETIRO", "Olmo")
    assert (rows[2].nombre_barrio, rows[2].nombre_parque, rows[2].altura, rows[2].riesgo_caida) == (None, None, None, None)
    assert got.schema.simpleString() == open_inventory(star).schema.simpleString()


def test_a_failed_export_leaves_the_previous_one(spark, scratch):
    data = OpenData(spark, scratch)
    good = spark.createDataFrame([(1, "a")], "n int, t string")
    data.publish(good)
    with pytest.raises(PySparkException):
        data.publish(good.withColumn("t", F.raise_error(F.lit("stopped")).cast("string")))
    assert [tuple(r) for r in data.read(good.schema).collect()] == [(1, "a")]
