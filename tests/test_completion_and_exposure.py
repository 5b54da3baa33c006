"""Completed reference tables and the exposure to pests, on made-up rows."""

from __future__ import annotations

from dataclasses import replace

from arboreal.operators.enrichment import complete_dimensions
from arboreal.plans import runs
from arboreal.plans.profiles import pest_exposure
from arboreal.plans.summary import summarise
from arboreal.schema import LEAF_TYPES, PET_TOXICITY, POLLINATION
from tests.builders import dec, star_of, tree


def _species(code, scientific):
    return (code, code, scientific, None, None, None, 0, None, None)


def test_missing_attributes_are_generated_and_marked(spark):
    star = star_of(
        spark,
        [],
        species=[_species("E1", None), ("E2", None, None, None, None, "VIENTO", None, "TOXICO", "PERENNE")],
        districts=[(1, "A", None, 1000), (2, "B", dec(0), None), (3, "C", None, None), (99, "NONE", None, None)],
        neighbourhoods=[(11, "a", dec(2.5), None), (12, "b", dec(1), 7), (21, "c", None, None), (992, "none", None, None)],
        parks=[(1, "P", dec(4)), (2, "Q", None), (3, "R", dec(0)), (4, None, dec(8))],
    )
    got = {(r.table_name, r.row_key, r.attribute): (r.valor, r.generado) for t in complete_dimensions(star.dimensions()) for r in t.values().collect()}
    assert len(got) == 2 * 4 + 4 * 2 + 4 * 2 + 4
    assert got["distrito", "1", "superficie_km2"] == ("3.50", True)
    assert got["distrito", "1", "poblacion"] == ("1000", False)
    assert got["distrito", "2", "superficie_km2"] == ("0.00", False)
    assert got["distrito", "99", "superficie_km2"] == got["barrio", "992", "poblacion"] == (None, False)
    assert got["barrio", "11", "poblacion"] == ("500", True)
    assert got["parque", "2", "dimension_ha"] == ("6.00", True) and got["parque", "3", "dimension_ha"] == ("0.00", False)
    assert got["especie", "E2", "polinizacion"] == ("VIENTO", False) and got["especie", "E1", "nivel_alergenico"] == ("0", False)
    assert all(generated and float(value) > 0 for (t, key, _), (value, generated) in got.items() if t in ("distrito", "barrio") and key in ("3", "21"))


def test_completed_values_lie_in_their_domains(spark, odd):
    rows = runs.run_enrich_dimensions(spark, odd).collect()
    assert len(rows) == len({(r.table_name, r.row_key, r.attribute) for r in rows})
    domains = {"polinizacion": POLLINATION, "toxicidad_mascotas": PET_TOXICITY, "tipo_hoja": LEAF_TYPES, "nivel_alergenico": tuple("0123")}
    for r in rows:
        if r.valor is None:
            assert (r.table_name, r.row_key) in {("distrito", "99"), ("barrio", "992")} and not r.generado
        elif r.attribute in domains:
            assert r.valor in domains[r.attribute]
        else:
            assert float(r.valor) > 0 or not r.generado
    assert {r.table_name for r in rows if r.generado} >= {"especie", "parque"}


def test_pest_exposure(spark):
    species = [_species("U1", "Ulmus minor"), _species("U2", "  ulmus\tpumila"), _species("P1", "Pinus pinea"), _species("X1", "  "), _species("X2", None)]
    trees = [tree(i, n_distrito=d, cod_especie=s) for i, (d, s) in enumerate([(2, "U1"), (2, "U2"), (2, "X1"), (1, "U1"), (1, "P1"), (1, "X2"), (3, "P1"), (3, "X1"), (3, "X2")])]
    star = star_of(spark, trees, species=species, districts=[(d, f"D{d}", None, None) for d in (1, 2, 3)])
    want = {("ULMUS", 2, 3, "33.33", 2, "D2", "66.67"), ("PINUS", 1, 2, "22.22", 1, "D1", "33.33")}
    for s in (star, replace(star, summary=summarise(star.fact))):
        got = pest_exposure(s)
        assert {(*tuple(r)[:3], str(r.pct_ciudad), *tuple(r)[4:6], str(r.pct_distrito)) for r in got.collect()} == want
