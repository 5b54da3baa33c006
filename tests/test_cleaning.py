"""Measure repairs and cleaning at their boundaries; cleaning order and idempotence."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arboreal.functions.sql_functions import repaired_through_sql
from arboreal.operators import cleaning
from tests.builders import facts, tree

HEIGHTS = [
    (None, None),
    (-1.00, None),
    (0.00, None),
    (0.01, "0.01"),
    (50.00, "50.00"),
    (50.01, "5.00"),
    (50.05, "5.01"),
    (470.00, "47.00"),
    (500.00, "50.00"),
    (500.01, None),
]
GIRTHS = [
    (None, None),
    (0.00, None),
    (0.99, None),
    (1.00, "1.00"),
    (650.00, "650.00"),
    (650.01, "65.00"),
    (4800.00, "480.00"),
    (5400.00, "540.00"),
    (6500.00, "650.00"),
    (6500.01, None),
]


def _expected(v):
    return None if v is None else Decimal(v)


def test_height_repair_boundaries(spark):
    df = facts(spark, [tree(i, altura=h) for i, (h, _) in enumerate(HEIGHTS)])
    got = {r.cod_num: r.altura_limpia for r in cleaning.repair_height(df).collect()}
    assert got == {i: _expected(want) for i, (_, want) in enumerate(HEIGHTS)}


def test_girth_repair_boundaries(spark):
    df = facts(spark, [tree(i, perimetro=g) for i, (g, _) in enumerate(GIRTHS)])
    got = {r.cod_num: r.perimetro_limpio for r in cleaning.repair_girth(df).collect()}
    assert got == {i: _expected(want) for i, (_, want) in enumerate(GIRTHS)}


def test_sql_functions_agree_with_column_repairs(spark):
    rows = [tree(i, altura=h, perimetro=g) for i, ((h, _), (g, _)) in enumerate(zip(HEIGHTS, GIRTHS))]
    df = facts(spark, rows)
    via_sql = {(r.cod_num, r.altura_limpia, r.perimetro_limpio) for r in repaired_through_sql(df).collect()}
    direct = {
        (r.cod_num, r.altura_limpia, r.perimetro_limpio)
        for r in cleaning.repair_height(df).join(cleaning.repair_girth(df), "cod_num").collect()
    }
    assert via_sql == direct
    # Registering again replaces the functions instead of failing.
    assert repaired_through_sql(df).count() == len(rows)


def test_drop_impossible_keeps_nulls_and_drops_either_measure(spark):
    df = facts(
        spark,
        [
            tree(1, altura=None, perimetro=None),
            tree(2, altura=500.01, perimetro=None),
            tree(3, altura=10, perimetro=6500.01),
            tree(4, altura=500.00, perimetro=6500.00),
        ],
    )
    assert sorted(r.cod_num for r in cleaning.drop_impossible(df).collect()) == [1, 4]


def test_cleaning_deletes_first_then_repairs_and_is_idempotent(spark):
    df = facts(spark, [tree(i, altura=h, perimetro=g) for i, ((h, _), (g, _)) in enumerate(zip(HEIGHTS, GIRTHS))])
    once = cleaning.clean_inventory(df)
    twice = cleaning.clean_inventory(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    # Repairing first would null the impossible values and delete nothing.
    assert cleaning.clean_inventory(cleaning.normalize_measures(df)).count() == df.count()
    assert once.count() == df.count() - 1


def test_normalize_keeps_every_row_and_column(spark):
    df = facts(spark, [tree(1, altura=600), tree(2, perimetro=0.5)])
    out = cleaning.normalize_measures(df)
    assert out.columns == df.columns and out.count() == 2
    assert out.schema == df.schema


def test_cleaning_audit_adds_up_per_measure(spark):
    rows = [tree(i, altura=h, perimetro=g) for i, ((h, _), (g, _)) in enumerate(zip(HEIGHTS, GIRTHS))]
    audit = {(r.measure, r.outcome): r.num_arboles for r in cleaning.cleaning_audit(facts(spark, rows)).collect()}
    assert audit[("altura", "null")] == 1
    assert audit[("altura", "nulled")] == 2
    assert audit[("altura", "kept")] == 2
    assert audit[("altura", "rescaled")] == 4
    assert audit[("altura", "impossible")] == 1
    for measure in ("altura", "perimetro"):
        assert sum(v for (m, _), v in audit.items() if m == measure) == len(rows)


def test_update_and_lookup_by_id(spark):
    df = facts(spark, [tree(1, perimetro=100), tree(2, perimetro=200)])
    updated = cleaning.update_by_id(df, 1, "perimetro", Decimal("5400.00"))
    got = {r.cod_num: r.perimetro for r in updated.collect()}
    assert got == {1: Decimal("5400.00"), 2: Decimal("200.00")}
    assert sorted(cleaning.update_by_id(updated, 1, "perimetro", Decimal("5400.00")).collect()) == sorted(updated.collect())
    assert sorted(cleaning.update_by_id(df, 99, "perimetro", Decimal("1.00")).collect()) == sorted(df.collect())
    assert [r.cod_num for r in cleaning.lookup_by_id(df, 2).collect()] == [2]
    assert cleaning.lookup_by_id(df, 99).count() == 0


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_rank_by_girth_matches_a_full_sort(spark, partitions):
    girths = [None, 5, 5, 5, 650, 1, None, 5, 300, 300] * 7
    df = facts(spark, [tree(1000 - i, perimetro=g) for i, g in enumerate(girths)]).repartition(partitions)
    got = {r.cod_num: r.posicion for r in cleaning.rank_by_girth(df).collect()}
    rows = [(1000 - i, g) for i, g in enumerate(girths)]
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {cod: pos for pos, (cod, _) in enumerate(ordered, start=1)}


def test_rank_by_girth_splits_a_hot_value(spark):
    # A third of the rows share one girth; positions stay gap-free.
    rows = [tree(i, perimetro=7 if i % 3 == 0 else i % 500 + 1) for i in range(3000)]
    ranked = cleaning.rank_by_girth(facts(spark, rows).repartition(6))
    stats = ranked.agg(F.min("posicion"), F.max("posicion"), F.countDistinct("posicion")).first()
    assert tuple(stats) == (1, 3000, 3000)
