"""Accounts of deliveries and corrections, and replanting, against plain step-by-step versions."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from arboreal.operators.corrections import apply_corrections
from arboreal.plans import runs
from arboreal.plans.accounting import UnaccountedRecords, correction_outcomes, delivery_reconciliation, require_balance
from arboreal.plans.maintenance import plan_replanting
from arboreal.plans.star import star_from_folder
from arboreal.schema import CORRECTABLE_COLUMNS, CORRECTION_SCHEMA
from arboreal.sources.raw import read_corrections
from tests.builders import dec, facts, star_of, tree


def _at(month, day=1):
    return datetime.datetime(2025, month, day)


def test_every_record_has_one_outcome(spark):
    rows = [
        tree(1, cargado_en=_at(1)), tree(1, cargado_en=_at(1)), tree(1, cargado_en=_at(2)),
        tree(2, cargado_en=_at(1), edad_arbol=999), tree(2, cargado_en=_at(2), edad_arbol=999), tree(2, cargado_en=_at(2), edad_arbol=999),
        tree(3, cargado_en=_at(1), altura=600), tree(4, cargado_en=_at(1, 31)),
    ]
    got = delivery_reconciliation(facts(spark, rows), star_of(spark, []).dimensions())
    assert {(r.mes.month, r.outcome): (r.num_registros, str(r.pct_mes)) for r in got.collect()} == {
        (1, "repeated"): (1, "20.00"), (1, "superseded"): (2, "40.00"), (1, "deleted"): (1, "20.00"), (1, "published"): (1, "20.00"),
        (2, "repeated"): (1, "33.33"), (2, "rejected"): (1, "33.33"), (2, "published"): (1, "33.33"),
    }
    require_balance(got, 8, 2)
    for wrong in ((9, 2), (8, 3)):
        with pytest.raises(UnaccountedRecords):
            require_balance(got, *wrong)


def test_all_deliveries_are_accounted_for(spark, odd):
    assert runs.run_delivery_reconciliation(spark, odd).count() > 30


def _correction(cod_num, day, **values):
    row = {"cod_num": cod_num, "corregido_en": _at(3, day)} | values
    return tuple(dec(row.get(f.name)) if "decimal" in f.dataType.simpleString() else row.get(f.name) for f in CORRECTION_SCHEMA.fields)


def test_outcomes_of_corrections(spark):
    rows = [
        _correction(1, 5, altura=9, riesgo_caida="alto"), _correction(1, 5, altura=9, riesgo_caida="alto"),
        _correction(1, 2, altura=8, riesgo_caida="EXTREMO"), _correction(1, 9, necesidad_poda=3, altura=-1),
        _correction(7, 1, altura=9),
    ]
    got = correction_outcomes(facts(spark, [tree(1)]), spark.createDataFrame(rows, CORRECTION_SCHEMA))
    assert sorted((r.cod_num, r.corregido_en.day, r.field, r.outcome) for r in got.collect()) == [
        (1, 2, "altura", "superseded"), (1, 2, "riesgo_caida", "unusable"),
        (1, 5, "altura", "superseded"), (1, 5, "riesgo_caida", "applied"),
        (1, 9, "altura", "nulled"), (1, 9, "necesidad_poda", "unusable"),
        (7, 1, "altura", "unknown_tree"),
    ]


def test_every_changed_value_has_the_outcome_that_explains_it(spark, odd):
    fact, corrections = star_from_folder(spark, odd).fact.persist(), read_corrections(spark, odd)
    in_effect = correction_outcomes(fact, corrections).where("outcome in ('applied', 'nulled')").select("cod_num", "field")
    assert in_effect.count() == in_effect.distinct().count()
    new = apply_corrections(fact, corrections).fact.alias("n").join(fact.alias("o"), "cod_num")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")), F.lit(c)) for c in CORRECTABLE_COLUMNS]))
    differing = new.select("cod_num", F.explode(changed).alias("field"))
    assert differing.count() > 0 and differing.exceptAll(in_effect).isEmpty()


@pytest.mark.parametrize("seed", range(3))
def test_replanting_one_tree_at_a_time(spark, seed):
    rng = random.Random(seed)
    codes = ["A", "B", "C", "D", "a", "X", "Y"]
    species = [(c, c.lower(), None, None, None, None, {"X": 2, "Y": None}.get(c, rng.randrange(2)), "NO_REPORTADO", None) for c in codes]
    trees = [tree(i, n_distrito=rng.randrange(1, 4), cod_especie=rng.choice(codes[seed:]), estado_sanitario=rng.choice(["SECO", None, "SANO"])) for i in range(90)]
    star = star_of(spark, trees, species=species, districts=[(d, f"D{d}", None, None) for d in (1, 2, 3)])
    want = {}
    for d in (1, 2, 3):
        living = {c: sum(t[2] == d and t[4] == c and t[8] != "SECO" for t in trees) for c in codes[:5]}
        total = dict(living)
        for _ in range(sum(t[2] == d and t[8] == "SECO" for t in trees)):
            total[min(total, key=lambda c: (total[c], c))] += 1
        want |= {(d, c): (living[c], total[c] - living[c]) for c in total if total[c] > living[c]}
    assert {(r.num_distrito, r.codigo_especie): (r.num_vivos, r.num_plantar) for r in plan_replanting(star).collect()} == want


def test_without_suitable_species_nothing_is_planted(spark):
    toxic = [("E1", "x", None, None, None, None, 0, "TOXICO", None)]
    assert plan_replanting(star_of(spark, [tree(1, estado_sanitario="SECO")], species=toxic)).collect() == []
