"""Reports made from the summary equal those made from the trees; the cube adds up."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from arboreal.plans.reports import REPORTS
from arboreal.plans.star import star_from_folder
from arboreal.plans.summary import CUBE_KEYS, inventory_cube, summarise
from tests.builders import facts, tree


@pytest.fixture(scope="module")
def stars(spark, odd):
    star = star_from_folder(spark, odd)
    fact = star.fact.persist()
    return star.with_fact(fact), replace(star, fact=fact, summary=summarise(fact).persist())


@pytest.mark.parametrize("name", list(REPORTS))
def test_a_report_is_the_same_from_the_summary(stars, name):
    trees, summed = (REPORTS[name](star) for star in stars)
    assert summed.collect() == trees.collect()
    assert summed.schema.simpleString() == trees.schema.simpleString()


def test_the_cube_adds_up_in_every_subset(spark):
    # Made-up trees; a null risk is a value of its own.
    rows = [
        tree(1, altura=3, perimetro=None, coste_mantenimiento=1.25),
        tree(2, altura=3, riesgo_caida=None, coste_mantenimiento=None),
        tree(3, altura=None, riesgo_caida=None, n_distrito=2, coste_mantenimiento=2),
    ]
    cube = inventory_cube(summarise(facts(spark, rows)))
    got = {(r.agrupado_por, *[r[k] for k in CUBE_KEYS]): r for r in cube.collect()}
    assert len(got) == cube.count()
    assert len({k[0] for k in got}) == 16
    total = got["", None, None, None, None]
    assert (total.num_arboles, total.num_altura, str(total.suma_altura), total.num_perimetro, str(total.suma_perimetro)) == (3, 2, "6.00", 2, "200.00")
    assert (total.num_coste, str(total.suma_coste)) == (2, "3.25")
    assert {k[4]: r.num_arboles for k, r in got.items() if k[0] == "riesgo_caida"} == {"BAJO": 1, None: 2}
    alone = got["n_distrito,cod_especie,categoria_altura,riesgo_caida", 2, "E1", "SIN_DATO", None]
    assert (alone.num_altura, str(alone.suma_altura)) == (0, "0.00")
    numbers = [c for c in cube.columns if c.startswith(("num_", "suma_"))]
    sums = {r.agrupado_por: tuple(r)[1:] for r in cube.groupBy("agrupado_por").agg(*[F.sum(c) for c in numbers]).collect()}
    assert set(sums.values()) == {sums[""]}


def test_the_cube_of_no_trees_is_empty(spark):
    assert inventory_cube(summarise(facts(spark, []))).collect() == []
