"""The working sample keeps whole trees in proportion; enrichment fills only what is missing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from arboreal.operators.enrichment import enrich_star
from arboreal.operators.sampling import sample_inventory
from arboreal.plans.star import star_from_folder
from arboreal.sources.raw import read_raw
from arboreal.schema import FACT_COLUMNS


def test_sample_keeps_whole_trees_in_proportion(spark, sf001):
    raw = read_raw(spark, sf001, "arbol")
    sample = sample_inventory(raw, fraction=0.2, seed=7)
    trees = raw.select("cod_num").distinct().count()
    kept = sample.select("cod_num").distinct()
    share = kept.count() / trees
    assert 0.18 < share < 0.22
    # Every delivery of a kept tree is kept.
    assert raw.join(kept, "cod_num", "left_semi").count() == sample.count()
    assert sorted(sample.collect()) == sorted(sample_inventory(raw, fraction=0.2, seed=7).collect())
    # Each district keeps about its share of trees.
    per = raw.groupBy("n_distrito").agg(F.countDistinct("cod_num").alias("n")).join(
        sample.groupBy("n_distrito").agg(F.countDistinct("cod_num").alias("s")), "n_distrito"
    )
    for r in per.filter("n >= 1000").collect():
        assert 0.15 < r.s / r.n < 0.25


def test_enrichment_fills_missing_values_and_keeps_present_ones(spark, odd):
    star = star_from_folder(spark, odd)
    enriched = enrich_star(star)
    fact = enriched.fact
    assert fact.columns == FACT_COLUMNS
    assert fact.count() == star.fact.count()
    filled = ["edad_arbol", "estado_sanitario", "riesgo_caida", "necesidad_poda", "fecha_ultima_poda", "coste_mantenimiento"]
    nulls = fact.select([F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in filled]).first()
    assert all(v == 0 for v in nulls)
    bad = fact.filter(
        ~F.col("edad_arbol").between(0, 200)
        | ~F.col("estado_sanitario").isin("SANO", "REGULAR", "MALO", "SECO")
        | ~F.col("riesgo_caida").isin("BAJO", "MEDIO", "ALTO")
        | ~F.col("necesidad_poda").isin(0, 1)
        | (F.col("coste_mantenimiento") < 0)
    )
    assert bad.count() == 0
    before = star.fact.select("cod_num", F.col("riesgo_caida").alias("r0"), F.col("coste_mantenimiento").alias("c0"))
    changed = fact.join(before, "cod_num").filter(
        (F.col("r0").isNotNull() & (F.col("r0") != F.col("riesgo_caida")))
        | (F.col("c0").isNotNull() & (F.col("c0") != F.col("coste_mantenimiento")))
    )
    assert changed.count() == 0
    species = enriched.species
    assert species.filter(F.col("tipo_hoja").isNull() | F.col("nivel_alergenico").isNull()).count() == 0
    assert enriched.parks.filter(F.col("dimension_ha").isNull()).count() == 0
    assert sorted(fact.collect()) == sorted(enrich_star(star).fact.collect())
    assert enriched.parks.filter(F.col("dimension_ha") < Decimal("0.01")).count() == star.parks.filter(
        F.col("dimension_ha") < Decimal("0.01")
    ).count()
