"""Loaders of the reference files and the tree feed, on small made-up rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql.types import StructType

from arboreal.sources.dimensions import load_districts, load_neighbourhoods, load_parks, load_species
from arboreal.sources.stored_inventory import StoredInventory
from arboreal.sources.inventory import Dimensions, latest_records, load_inventory
from arboreal.sources.raw import (
    RAW_DISTRICT_SCHEMA,
    RAW_PARK_SCHEMA,
    read_district_csv,
    read_neighbourhood_csv,
)
from arboreal.schema import SPECIES_SCHEMA
from tests.builders import facts, star_of, tree

T0 = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)


def _rules(result):
    return sorted((r.row_key, r.rule) for r in result.rejected.collect())


def test_district_numbers_are_rounded_and_checked(spark):
    raw = spark.createDataFrame(
        [(1, "CENTRO", 44.4049999999968, 20517.0), (2, "NORTE", 1.005, 1200.5), (3, "SUR", -0.01, 10.0),
         (4, "ESTE", 2.0, 5e9), (99, "OTROS", None, None)],
        RAW_DISTRICT_SCHEMA,
    )
    result = load_districts(raw)
    got = {r.num_distrito: (r.superficie_km2, r.poblacion) for r in result.accepted.collect()}
    assert got == {1: (Decimal("44.40"), 20517), 2: (Decimal("1.01"), 1201), 99: (None, None)}
    assert _rules(result) == [("3", "ck_distrito_superficie"), ("4", "type:poblacion")]
    assert result.accepted.columns == ["num_distrito", "nombre_distrito", "superficie_km2", "poblacion"]


def test_csv_files_load_like_the_tables(spark, scratch):
    # Made-up rows in the layouts of the delivered files (LF and CRLF endings).
    districts = f"{scratch}/districts.csv"
    with open(districts, "w", encoding="utf-8", newline="") as f:
        f.write("NUM_DTO;NBRE_DTO;superficie_km2;poblacion\n1;ALTOZANO;3.1746;20517.0\n99;OTROS;;\n")
    hoods = f"{scratch}/hoods.csv"
    with open(hoods, "w", encoding="utf-8", newline="") as f:
        f.write("num_barrio;nombre_barrio;superficie_km2;poblacion\r\n11;CAÑAVERAL;2.36;8142\r\n992;OTROS;;\r\n")
    d = {r.num_distrito: tuple(r) for r in load_districts(read_district_csv(spark, districts)).accepted.collect()}
    assert d == {1: (1, "ALTOZANO", Decimal("3.17"), 20517), 99: (99, "OTROS", None, None)}
    b = {r.num_barrio: tuple(r) for r in load_neighbourhoods(read_neighbourhood_csv(spark, hoods)).accepted.collect()}
    assert b == {11: (11, "CAÑAVERAL", Decimal("2.36"), 8142), 992: (992, "OTROS", None, None)}


def test_unreadable_numbers_reject_the_row_and_name_the_field(spark, scratch):
    # Made-up rows with text where numbers belong.
    districts, hoods = f"{scratch}/districts.csv", f"{scratch}/hoods.csv"
    with open(districts, "w", encoding="utf-8") as f:
        f.write("NUM_DTO;NBRE_DTO;superficie_km2;poblacion\n1;PINAR;abc;12x\n2;RIBERA;1.5;100.0\nx;LOMA;1.0;\n")
    with open(hoods, "w", encoding="utf-8") as f:
        f.write("num_barrio;nombre_barrio;superficie_km2;poblacion\n21;OLIVAR;2,5;10\n22;FUENTE;2.5;\n")
    loaded = load_districts(read_district_csv(spark, districts))
    assert [r.num_distrito for r in loaded.accepted.collect()] == [2]
    found = {(r.row_key, r.rule) for r in loaded.rejected.collect()}
    assert found == {("1", "type:superficie_km2"), ("1", "type:poblacion"), (None, "type:num_dto"), (None, "not_null:num_dto")}
    loaded = load_neighbourhoods(read_neighbourhood_csv(spark, hoods))
    assert [r.num_barrio for r in loaded.accepted.collect()] == [22]
    assert _rules(loaded) == [("21", "type:superficie_km2")]


def test_parks_collapse_repeats_and_reject_negative_areas(spark):
    raw = spark.createDataFrame([(1, "A", 1.234), (1, "A", 1.234), (2, None, None), (3, "C", -1.0)], RAW_PARK_SCHEMA)
    result = load_parks(raw)
    assert sorted(tuple(r) for r in result.accepted.collect()) == [(1, "A", Decimal("1.23")), (2, None, None)]
    assert _rules(result) == [("3", "ck_parque_dimension")]


def test_species_labels_are_upper_cased_and_checked(spark):
    rows = [
        ("OK1", "Olmo", None, None, None, "viento", 0, "toxico", "Caduca"),
        ("TOOLONGCODE", None, None, None, None, None, None, None, None),
        ("HI", None, None, None, None, None, 4, None, None),
        ("BAD", None, None, None, None, "AGUA", None, "", None),
        ("NUL", None, None, None, None, None, None, None, None),
    ]
    result = load_species(spark.createDataFrame(rows, SPECIES_SCHEMA))
    accepted = {r.codigo_especie: r for r in result.accepted.collect()}
    assert set(accepted) == {"OK1", "NUL"}
    assert (accepted["OK1"].polinizacion, accepted["OK1"].toxicidad_mascotas, accepted["OK1"].tipo_hoja) == ("VIENTO", "TOXICO", "CADUCA")
    assert _rules(result) == [
        ("BAD", "enum:polinizacion"),
        ("BAD", "enum:toxicidad_mascotas"),
        ("HI", "ck_especie_nivel_alergenico"),
        ("TOOLONGCODE", "type:codigo_especie"),
    ]


def _dims(spark):
    star = star_of(spark, [tree(0)], parks=[(100, "P", Decimal("1.00"))])
    return star.dimensions()


def test_latest_record_wins_whatever_the_order(spark):
    rows = [
        tree(1, altura=5, cargado_en=T0 + datetime.timedelta(days=2)),
        tree(1, altura=7, cargado_en=T0),
        tree(1, altura=5, cargado_en=T0 + datetime.timedelta(days=2)),
        tree(2, altura=3, cargado_en=T0),
    ]
    latest = {r.cod_num: r.altura for r in latest_records(facts(spark, rows)).collect()}
    assert latest == {1: Decimal("5.00"), 2: Decimal("3.00")}


def test_every_broken_rule_rejects_the_tree(spark):
    rows = [
        tree(1),
        tree(2, n_parque=999),
        tree(3, cod_especie=None),
        tree(4, edad_arbol=201),
        tree(5, coste_mantenimiento=-0.01),
        tree(6, necesidad_poda=2),
        tree(7, riesgo_caida="EXTREMO"),
        tree(8, cod_especie="ABCDEFGHIJK"),
        tree(9, n_parque=None, n_barrio=None, riesgo_caida="alto", cod_especie="e1"),
        tree(10, n_distrito=None, estado_sanitario=""),
    ]
    result = load_inventory(facts(spark, rows), _dims(spark))
    accepted = {r.cod_num: r for r in result.accepted.collect()}
    assert set(accepted) == {1, 9}
    assert (accepted[9].riesgo_caida, accepted[9].cod_especie) == ("ALTO", "E1")
    assert _rules(result) == [
        ("10", "enum:estado_sanitario"),
        ("10", "not_null:n_distrito"),
        ("2", "foreign_key:n_parque"),
        ("3", "not_null:cod_especie"),
        ("4", "ck_fact_edad_arbol"),
        ("5", "ck_fact_coste"),
        ("6", "ck_fact_necesidad_poda"),
        ("7", "enum:riesgo_caida"),
        ("8", "foreign_key:cod_especie"),
        ("8", "type:cod_especie"),
    ]


def test_newer_rejected_record_removes_a_valid_tree(spark):
    rows = [tree(1, cargado_en=T0), tree(1, riesgo_caida="EXTREMO", cargado_en=T0 + datetime.timedelta(days=1))]
    assert load_inventory(facts(spark, rows), _dims(spark)).accepted.count() == 0


def test_merging_a_batch_equals_loading_everything_and_is_repeatable(spark, scratch):
    old = [tree(1, cargado_en=T0), tree(2, cargado_en=T0), tree(3, riesgo_caida="N/D", cargado_en=T0)]
    new = [
        tree(2, riesgo_caida="EXTREMO", cargado_en=T0 + datetime.timedelta(days=9)),
        tree(3, cargado_en=T0 + datetime.timedelta(days=9)),
        tree(4, cargado_en=T0 + datetime.timedelta(days=9)),
    ]
    dims = _dims(spark)
    full = load_inventory(facts(spark, old + new), dims).accepted.collect()
    assert sorted(r.cod_num for r in full) == [1, 3, 4]
    stored = StoredInventory(spark, f"{scratch}/stored", least_rows=2)
    # The old records arrive again at the end: a late record must not bring back a rejected tree.
    for name, delivery in (("old", old), ("new", new), ("new", new), ("again", old)):
        stored.merge(facts(spark, delivery), dims, name)
    assert sorted(stored.fact().collect()) == sorted(full)
    assert [(r.row_key, r.rule) for r in stored.rejected().collect()] == [("2", "enum:riesgo_caida")]
    assert sorted(r.cod_num for r in stored.quarantine.read().select("cod_num").distinct().collect()) == [2, 3]


def test_export_headers_are_renamed_and_typed(spark, scratch):
    import uuid

    from arboreal.schema import FACT, FACT_SCHEMA
    from arboreal.sources.raw import TREE_EXPORT_HEADERS, conform_export
    from arboreal.sources.storage import StarStore

    # A made-up export row with the asset system's headers and text values.
    export = spark.createDataFrame(
        [("7", "", "1", None, "e1", "120.5", "12.3", "abc")],
        "ASSETNUM string, NUM_PARQUE string, NUM_DTO string, NUM_BARRIO string, CODIGO_ESPECIE string, "
        "PERIMETRO string, ALTURA_TOTAL string, edad_arbol string",
    )
    row = conform_export(export, FACT_SCHEMA, TREE_EXPORT_HEADERS).first()
    assert (row.cod_num, row.n_parque, row.n_distrito, row.perimetro, row.altura, row.edad_arbol) == (
        7, None, 1, Decimal("120.50"), Decimal("12.30"), None
    )
    store = StarStore(spark, f"t_{uuid.uuid4().hex[:8]}", scratch)
    store.reset()
    store.create_star_tables()
    appended = store.append(FACT, conform_export(export, FACT_SCHEMA, TREE_EXPORT_HEADERS))
    assert appended.count() == 1
