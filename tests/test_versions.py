"""Dated versions of trees: made-up histories, and past states rebuilt from them."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from arboreal.operators.versions import VERSION_COLUMNS, tree_history, valid_at
from arboreal.plans import runs
from arboreal.plans.star import load_folder
from arboreal.sources.inventory import inventory_as_of
from arboreal.sources.raw import read_raw
from tests.builders import facts, star_of, tree


def _day(n):
    return datetime.datetime(2025, 1, n)


def _versions(spark, rows):
    history = tree_history(facts(spark, rows), star_of(spark, []).dimensions())
    return sorted(
        ((r.cod_num, r.riesgo_caida, r.valido_desde.day, r.valido_hasta and r.valido_hasta.day) for r in history.collect()), key=str
    )


def test_equal_records_in_a_row_are_one_version(spark):
    rows = [tree(1, cargado_en=_day(d), riesgo_caida=r) for d, r in ((5, "ALTO"), (1, "BAJO"), (3, "bajo"), (7, "BAJO"), (3, "bajo"))]
    assert _versions(spark, rows) == [(1, "ALTO", 5, 7), (1, "BAJO", 1, 5), (1, "BAJO", 7, None)]


def test_a_rejected_record_ends_a_version_and_starts_none(spark):
    rows = [tree(1, cargado_en=_day(d), edad_arbol=a) for d, a in ((1, 300), (2, 30), (3, 30), (4, 300), (5, 301), (6, 30))]
    assert _versions(spark, rows) == [(1, "BAJO", 2, 4), (1, "BAJO", 6, None)]


def test_null_equals_null(spark):
    rows = [tree(1, cargado_en=_day(d), riesgo_caida=None, altura=None) for d in (1, 2)] + [tree(2, cargado_en=_day(1), edad_arbol=300)]
    assert _versions(spark, rows) == [(1, None, 1, None)]


@pytest.mark.parametrize("moment", ["2024-01-01", "2024-06-30 12:00:00", "2025-01-01", "2025-10-05 08:00:00", "2027-01-01"])
def test_versions_valid_at_a_moment_are_the_fact_of_then(spark, odd, moment):
    dims = load_folder(spark, odd).dimensions()
    raw = read_raw(spark, odd, "arbol")
    at = F.lit(moment).cast("timestamp")
    want = inventory_as_of(raw, dims, at).accepted.select(*VERSION_COLUMNS)
    got = valid_at(tree_history(raw, dims), at)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_history_table_holds_each_change_once(spark, odd):
    history = runs.run_tree_history(spark, odd)
    values = [c for c in VERSION_COLUMNS if c != "cod_num"]
    later = history.select("cod_num", *[F.col(c).alias(f"n_{c}") for c in values], F.col("valido_desde").alias("valido_hasta"))
    # No version is followed at once by an equal one.
    joined = history.join(later, ["cod_num", "valido_hasta"])
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"n_{c}"))
    assert joined.count() > 0 and joined.where(same).isEmpty()
