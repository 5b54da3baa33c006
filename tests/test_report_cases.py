"""Hand-built cases for the reports: banding, exact rounding, scores, ties and namesakes."""

from __future__ import annotations

import datetime
from decimal import Decimal

from arboreal.plans import reports
from tests.builders import dec, star_of, tree

SPECIES = [
    ("A1", "Acacia", "Acacia dealbata", None, None, "VIENTO", 3, "TOXICO", "PERENNE"),
    ("B2", "Bonetero", "Euonymus", None, None, "INSECTOS", 2, "NO_REPORTADO", None),
    ("C3", "Acacia", "Acacia dealbata", None, None, "MIXTA", 3, "TOXICO", "DESCONOCIDA"),
]


def test_height_bands_and_band_leaders(spark):
    trees = [tree(i, altura=h, n_barrio=11) for i, h in enumerate([4.99, 5, 10, 20, None])]
    star = star_of(spark, trees)
    bands = [(r.categoria_altura, r.num_arboles) for r in reports.height_bands_by_district(star).collect()]
    assert bands == [("PEQUEÑO", 1), ("MEDIO", 1), ("ALTO", 1), ("MUY_ALTO", 1), ("SIN_DATO", 1)]
    leaders = {r.categoria_altura: r.num_arboles for r in reports.band_leaders(star).collect()}
    assert leaders == {"PEQUEÑO": 1, "MEDIO": 1, "ALTO": 1, "MUY_ALTO": 2}


def test_tallest_tree_without_a_park_is_not_listed_but_counted(spark):
    trees = [tree(1, altura=40), tree(2, altura=10, n_parque=100, n_barrio=11)]
    star = star_of(spark, trees)
    assert [r.altura for r in reports.tallest_trees(star).collect()] == [Decimal("10.00")]
    assert reports.trees_per_district(star).first().num_arboles == 2


def test_high_risk_share_counts_null_risk_and_rounds_half_up(spark):
    star = star_of(spark, [tree(1, riesgo_caida="ALTO"), tree(2, riesgo_caida="BAJO"), tree(3, riesgo_caida=None)])
    assert reports.high_risk_by_district(star).first().pct_riesgo_alto == Decimal("33.33")
    trees = [tree(i, riesgo_caida="ALTO" if i < 23 else "BAJO") for i in range(160)]
    assert reports.high_risk_by_district(star_of(spark, trees)).first().pct_riesgo_alto == Decimal("14.38")


def test_intervention_scores_and_ordering(spark):
    base = {"n_parque": 100, "n_barrio": 11}
    trees = [
        tree(1, riesgo_caida="ALTO", estado_sanitario="MALO", necesidad_poda=1, **base),
        tree(2, riesgo_caida="ALTO", estado_sanitario="SECO", necesidad_poda=0, **base),
        tree(3, riesgo_caida="MEDIO", estado_sanitario=None, necesidad_poda=None, **base),
        tree(4, riesgo_caida="BAJO", estado_sanitario="MALO", necesidad_poda=1, **base),
        tree(5, riesgo_caida="MEDIO", estado_sanitario=None, necesidad_poda=None, fecha_ultima_poda=None, **base),
        tree(6, riesgo_caida="MEDIO", estado_sanitario=None, necesidad_poda=None,
             fecha_ultima_poda=datetime.date(2020, 1, 1), **base),
    ]
    got = [(r.cod_num, r.score_prioridad) for r in reports.intervention_priority(star_of(spark, trees)).collect()]
    assert got == [(1, 6), (2, 3), (6, 2), (3, 2), (5, 2)]


def test_park_costs_with_missing_values(spark):
    parks = [(100, "NORTE", dec(1.0)), (200, "SUR", dec(2.0))]
    trees = [
        tree(1, n_parque=100, coste_mantenimiento=10),
        tree(2, n_parque=100, coste_mantenimiento=None),
        tree(3, n_parque=200, coste_mantenimiento=None),
    ]
    got = {(r.nombre_parque, r.total_arboles, r.coste_total, r.coste_medio) for r in reports.park_maintenance_cost(star_of(spark, trees, parks=parks)).collect()}
    assert got == {("NORTE", 2, Decimal("10.00"), Decimal("10.00")), ("SUR", 1, Decimal("0.00"), None)}


def test_namesake_parks_merge_to_pass_the_minimum(spark):
    parks = [(100, "GEMELO", dec(1.0)), (200, "GEMELO", dec(2.0))]
    trees = [tree(i, n_parque=100 if i < 30 else 200, cod_especie="A1" if i % 2 else "B2") for i in range(60)]
    rows = reports.allergenic_parks(star_of(spark, trees, species=SPECIES, parks=parks)).collect()
    assert [(r.nombre_parque, r.total_arboles, r.alergenicos_altos) for r in rows] == [("GEMELO", 60, 60)]


def test_minimum_group_sizes(spark):
    species = [(f"S{n}", f"Especie {n}", None, None, None, None, 0, None, None) for n in (49, 50, 79, 80)]
    trees = []
    for n in (49, 50, 79, 80):
        trees += [tree(len(trees) + 1, cod_especie=f"S{n}") for _ in range(n)]
    star = star_of(spark, trees, species=species)
    assert sorted(r.arboles_totales for r in reports.tallest_species(star).collect()) == [50, 79, 80]
    assert [r.total for r in reports.riskiest_species(star).collect()] == [80]


def test_population_and_area_guards(spark):
    districts = [(1, "UNO", dec(2.0), None), (2, "DOS", None, 0), (3, "TRES", dec(0), 400)]
    trees = [tree(i, n_distrito=d) for i, d in enumerate([1, 2, 3, 3])]
    star = star_of(spark, trees, districts=districts)
    assert [r.nombre_distrito for r in reports.trees_per_1000_residents(star).collect()] == ["TRES"]
    assert reports.trees_per_1000_residents(star).first().arboles_por_1000_hab == Decimal("5.00")
    assert [r.nombre_distrito for r in reports.trees_per_km2(star).collect()] == ["UNO"]


def test_districts_above_city_rate(spark):
    districts = [(1, "A", None, None), (2, "B", None, None), (3, "C", None, None)]

    def trees_for(spec):
        rows = []
        for district, hits, total in spec:
            rows += [tree(len(rows) + 1, n_distrito=district, riesgo_caida="ALTO" if i < hits else "BAJO") for i in range(total)]
        return rows

    equal = star_of(spark, trees_for([(1, 1, 4), (2, 2, 8)]), districts=districts)
    assert reports.districts_above_city_risk(equal).count() == 0
    mixed = star_of(spark, trees_for([(1, 1, 2), (2, 2, 10), (3, 1, 88)]), districts=districts)
    rows = reports.districts_above_city_risk(mixed).collect()
    assert [r.nombre_distrito for r in rows] == ["A", "B"]
    assert {r.media_ciudad_pct_riesgo_alto for r in rows} == {Decimal("4.00")}


def test_dominant_species_tie_goes_to_the_lower_code(spark):
    trees = [tree(1, cod_especie="C3"), tree(2, cod_especie="A1")]
    row = reports.dominant_species(star_of(spark, trees, species=SPECIES)).first()
    assert (row.nombre_comun, row.arboles_especie, row.porcentaje_arbol) == ("Acacia", 1, Decimal("50.00"))


def test_leaf_mix_keeps_null_apart_from_unknown(spark):
    trees = [tree(1, cod_especie="B2"), tree(2, cod_especie="C3"), tree(3, cod_especie="A1")]
    rows = {r.tipo_hoja: r.pct_en_distrito for r in reports.leaf_type_mix(star_of(spark, trees, species=SPECIES)).collect()}
    assert rows == {None: Decimal("33.33"), "DESCONOCIDA": Decimal("33.33"), "PERENNE": Decimal("33.33")}


def test_species_namesakes_merge_in_toxic_report(spark):
    trees = [tree(1, cod_especie="A1"), tree(2, cod_especie="C3"), tree(3, cod_especie="B2")]
    rows = reports.top_toxic_species(star_of(spark, trees, species=SPECIES)).collect()
    assert [(r.nombre_comun, r.num_arboles) for r in rows] == [("Acacia", 2)]


PARKS = [(1, "NORTE", dec(2)), (2, "NORTE", dec(2)), (3, None, dec(0)), (4, None, dec(3)), (5, "SUR", None)]


def test_groups_by_name_merge_namesakes_and_missing_names(spark):
    neighbourhoods = [(11, "SOL", None, None), (12, "SOL", None, None), (13, "ARCO", None, None)]
    trees = [tree(i, n_parque=p, n_barrio=b) for i, (p, b) in enumerate([(1, 11), (2, 12), (3, 13), (4, 13), (5, None), (None, 11)])]
    star = star_of(spark, trees, neighbourhoods=neighbourhoods, parks=PARKS)
    assert [tuple(r) for r in reports.top_neighbourhoods(star).collect()] == [("SOL", 3), ("ARCO", 2)]
    assert [tuple(r) for r in reports.top_parks(star).collect()] == [("NORTE", 2), (None, 2), ("SUR", 1)]
    density = [(r.nombre_parque, r.total_arboles, str(r.arboles_por_ha)) for r in reports.park_density(star, min_trees=1).collect()]
    assert density == [("NORTE", 2, "1.00"), (None, 1, "0.33")]


def test_means_skip_missing_measures(spark):
    trees = [tree(1, altura=1, perimetro=None), tree(2, altura=1.01, perimetro=None), tree(3, altura=None, perimetro=None), tree(4, n_distrito=2, altura=None, perimetro=7)]
    star = star_of(spark, trees, districts=[(1, "A", None, None), (2, "B", None, None)])
    got = [(r.num_distrito, r.num_arboles, r.altura_media and str(r.altura_media), r.perimetro_medio and str(r.perimetro_medio)) for r in reports.district_mean_size(star).collect()]
    assert got == [(1, 3, "1.01", None), (2, 1, None, "7.00")]


def test_species_lists_merge_namesakes(spark):
    trees = [tree(i, cod_especie=s, perimetro=g) for i, (s, g) in enumerate([("A1", 10), ("C3", 21), ("B2", 30), ("B2", None)])]
    star = star_of(spark, trees, species=SPECIES)
    assert [tuple(r) for r in reports.top_allergenic_species(star).collect()] == [("Acacia", "Acacia dealbata", 3, 2)]
    thick = [(r.nombre_comun, r.n, str(r.perimetro_medio)) for r in reports.thickest_species(star, min_trees=1).collect()]
    assert thick == [("Bonetero", 1, "30.00"), ("Acacia", 2, "15.50")]


def test_share_of_toxic_trees_per_park(spark):
    trees = [tree(i, n_parque=p, cod_especie=s) for i, (p, s) in enumerate([(1, "A1"), (2, "B2"), (2, "B2"), (4, "A1"), (5, "B2"), (None, "A1")])]
    star = star_of(spark, trees, species=SPECIES, parks=PARKS)
    got = [(r.nombre_parque, r.total_arboles, r.num_toxicos, str(r.pct_toxicos)) for r in reports.pet_toxic_parks(star, min_trees=1).collect()]
    assert got == [(None, 1, 1, "100.00"), ("NORTE", 3, 1, "33.33"), ("SUR", 1, 0, "0.00")]
