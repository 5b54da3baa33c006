"""Nightly refreshes, published changes and withdrawn deliveries against full rebuilds."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from arboreal.operators.corrections import apply_corrections
from arboreal.plans import nightly
from arboreal.plans.nightly import NightlyInventory, row_changes, tree_changes
from arboreal.plans.reports import REPORTS
from arboreal.plans.star import load_folder
from arboreal.schema import FACT, QUARANTINE
from arboreal.sources.inventory import load_inventory
from arboreal.sources.raw import read_corrections, read_raw
from arboreal.sources.stored_inventory import StoredInventory
from tests.builders import facts, star_of, tree


def _same(got, want):
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_row_changes_count_repeats(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "n int, t string")
    new = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "d")], "n int, t string")
    assert tuple(row_changes(new, old).first()) == (4, 2, 2)
    assert tuple(row_changes(old.limit(0), old).first()) == (0, 0, 4)
    assert tuple(row_changes(old.limit(0), old.limit(0)).first()) == (0, 0, 0)


def test_two_nights_equal_a_full_rebuild(spark, odd, scratch, monkeypatch):
    loaded = load_folder(spark, odd)
    dims = loaded.dimensions()
    trees, corrections = read_raw(spark, odd, "arbol"), read_corrections(spark, odd)
    some = {n: REPORTS[n] for n in ("tallest_trees", "trees_per_district", "leaf_type_mix", "intervention_priority")}
    inventory = NightlyInventory(spark, scratch, some)
    cutoff = F.lit("2025-03-01").cast("timestamp")
    night = [
        (trees.where(F.col("cargado_en") < cutoff), corrections.where(F.col("corregido_en") < cutoff), dims),
        (trees.where(F.col("cargado_en") >= cutoff), corrections.where(F.col("corregido_en") >= cutoff), dims),
    ]
    first = {r.report_name: r for r in inventory.refresh("one", *night[0]).collect()}
    assert all(r.rows_added == r.row_count and r.rows_removed == 0 for r in first.values())
    old = inventory.read(FACT)

    # A night that fails half-way leaves the reports of the night before.
    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(nightly, "row_changes", fail)
        with pytest.raises(RuntimeError):
            inventory.refresh("two", *night[1])
    assert {r.report_name: r for r in inventory.read(nightly.REPORT_CHANGES).collect()} == first
    _same(inventory.read(FACT), old)

    second = {r.report_name: r for r in inventory.refresh("two", *night[1]).collect()}
    assert {r.report_name: r for r in inventory.refresh("two", *night[1]).collect()} == second
    star = loaded.star()
    rebuilt = star.with_fact(apply_corrections(star.fact, corrections).fact)
    new = inventory.read(FACT)
    _same(new, rebuilt.fact)
    for name, report in some.items():
        _same(inventory.read(name), report(rebuilt))
        r = second[name]
        assert r.row_count == report(rebuilt).count()
        assert r.row_count - r.rows_added + r.rows_removed == first[name].row_count
    _same(inventory.read(QUARANTINE), loaded.trees.rejected)

    changes = inventory.read(nightly.TREE_CHANGES)
    assert {r[0] for r in changes.select("change").distinct().collect()} == {"insert", "update", "delete"}
    kept = old.join(changes, "cod_num", "left_anti").select(*new.columns)
    _same(kept.unionByName(changes.where("change <> 'delete'").drop("change")), new)


def test_tree_changes(spark):
    old = facts(spark, [tree(1), tree(2, altura=3), tree(3), tree(4, riesgo_caida=None)])
    new = facts(spark, [tree(1), tree(2, altura=4), tree(4, riesgo_caida=None), tree(5)])
    got = {(r.cod_num, r.change, r.altura and int(r.altura)) for r in tree_changes(new, old).collect()}
    assert got == {(2, "update", 4), (3, "delete", None), (5, "insert", 10)}


def test_a_first_state_is_listed_without_a_shuffle(spark):
    new = facts(spark, [tree(1), tree(2, altura=None)])
    got = tree_changes(new, None)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    _same(got, tree_changes(new, new.limit(0)))


def test_rejected_trees_are_found_without_their_measures(spark, scratch):
    stored = StoredInventory(spark, scratch)
    stored.merge(facts(spark, [tree(1), tree(2, edad_arbol=999)]), star_of(spark, []).dimensions(), "first")
    rejected = stored.rejected()
    assert "altura" not in rejected._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in rejected.collect()] == [("arbol", "ck_fact_edad_arbol", "2")]


def _day(n):
    return datetime.datetime(2025, 1, n)


def test_a_withdrawn_delivery_leaves_no_trace(spark, scratch):
    dims = star_of(spark, []).dimensions()
    rows = [
        tree(1, cargado_en=_day(1)), tree(1, cargado_en=_day(5), altura=9),  # reverted
        tree(2, cargado_en=_day(5)),  # removed
        tree(3, cargado_en=_day(1)), tree(3, cargado_en=_day(5), edad_arbol=999),  # restored
        tree(4, cargado_en=_day(1)), tree(4, cargado_en=_day(5)), tree(4, cargado_en=_day(9)),  # superseded anyway
        tree(5, cargado_en=_day(5), edad_arbol=999),  # absent before and after
        tree(6, cargado_en=_day(1), edad_arbol=999), tree(6, cargado_en=_day(5)),  # removed
    ]
    stored = StoredInventory(spark, scratch, least_rows=3, every_record=True)
    for i, part in enumerate((rows[:5], rows[5:], rows[2:4])):
        stored.merge(facts(spark, part), dims, str(i))
    before = stored.fact().collect()
    faulty = F.col("cargado_en") == F.lit(_day(5))
    want = {(1, "reverted", _day(1)), (2, "removed", None), (3, "restored", _day(1)), (6, "removed", None)}
    for _ in range(2):
        assert {tuple(r) for r in stored.withdraw(faulty, "bad").collect()} == want
        _same(stored.fact(), load_inventory(facts(spark, [r for r in rows if r[-1] != _day(5)]), dims).accepted)
        assert {r.row_key for r in stored.rejected().collect()} == {"6"}
        assert {r.cod_num for r in stored.quarantine.read().collect()} == {6}
    stored.merge(stored.withdrawn.read(), dims, "again")
    assert sorted(stored.fact().collect()) == sorted(before)


def test_a_withdrawal_does_not_sort_out_all_records_again(spark, scratch):
    stored = StoredInventory(spark, scratch, every_record=True)
    stored.merge(facts(spark, [tree(1, cargado_en=_day(1)), tree(1, cargado_en=_day(5))]), star_of(spark, []).dimensions(), "first")
    stored.trees.keep = None
    assert [tuple(r) for r in stored.withdraw(F.col("cargado_en") == F.lit(_day(5)), "bad").collect()] == [(1, "reverted", _day(1))]
    assert [r.cargado_en for r in stored.fact().collect()] == [_day(1)]


def test_only_an_inventory_with_every_record_can_withdraw(spark, scratch):
    with pytest.raises(ValueError):
        StoredInventory(spark, scratch).withdraw(F.lit(True), "x")
