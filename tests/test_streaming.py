"""Streams give the batch result whatever the micro-batch boundaries, late records and restarts."""

from __future__ import annotations

import datetime
import os
import random
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from arboreal.operators.corrections import apply_corrections
from arboreal.operators.quality import tree_record_violations, validate_star
from arboreal.operators.versions import raised_risks
from arboreal.sources.inventory import one_per_delivery
from arboreal.plans import reports
from arboreal.plans import runs
from arboreal.plans.star import load_folder
from arboreal.schema import CORRECTION_SCHEMA
from arboreal.sources.raw import read_corrections, read_inputs
from arboreal.sources.storage import StarStore
from arboreal.sources.stored_inventory import StoredInventory, accepted, check_records
from arboreal.streaming import feeds
from arboreal.streaming.feeds import (
    DistrictFigures,
    RiskAlerts,
    correction_log,
    corrected_fact,
    feed_stream,
    publish_after_each_batch,
    start_alert_stream,
    start_corrections_stream,
    start_inventory_stream,
    start_quarantine_stream,
    violation_log,
)

from tests.builders import facts, star_of, tree


def _split(source: str, folder: str, prefix: str, order_column: str, parts: int = 4) -> list[str]:
    """Writes a raw table as ``parts`` delivery files, newest records first, so later files arrive late."""
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_column, "descending")]))
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    files = []
    for i in range(parts):
        path = f"{folder}/{prefix}-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return files


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_loaded(spark, odd):
    return load_folder(spark, odd)


def test_inventory_stream_equals_the_batch_load_after_a_restart(spark, odd, odd_loaded, scratch):
    files = _split(f"{odd}/arbol.parquet", f"{scratch}/all", "arbol", "cargado_en")
    feed_dir = f"{scratch}/feed"
    os.makedirs(feed_dir)
    for f in files[:2]:
        shutil.copy2(f, feed_dir)
    dims = odd_loaded.dimensions()
    stored = StoredInventory(spark, f"{scratch}/stored")
    feed = feed_stream(spark, feed_dir, pattern="arbol-*.parquet")
    start_inventory_stream(feed, dims, stored, f"{scratch}/ckpt").awaitTermination()
    # The second start resumes from the checkpoint and only sees the new files.
    for f in files[2:]:
        shutil.copy2(f, feed_dir)
    feed = feed_stream(spark, feed_dir, pattern="arbol-*.parquet")
    start_inventory_stream(feed, dims, stored, f"{scratch}/ckpt").awaitTermination()
    assert _bag(stored.fact()) == _bag(odd_loaded.trees.accepted)


def test_district_counts_stream_equals_the_report(spark, odd, odd_loaded, scratch):
    _split(f"{odd}/arbol.parquet", f"{scratch}/feed", "arbol", "cargado_en", parts=3)
    store = StarStore(spark, "stream_counts_test", scratch)
    store.reset()
    dims = odd_loaded.dimensions()
    figures = DistrictFigures(spark, f"{scratch}/figures")
    hook = publish_after_each_batch(store, "high_risk", figures, lambda counts: reports.district_risk_report(counts, dims))
    feed = feed_stream(spark, f"{scratch}/feed", pattern="arbol-*.parquet")
    start_inventory_stream(feed, dims, StoredInventory(spark, f"{scratch}/stored"), f"{scratch}/ckpt", on_batch=hook).awaitTermination()
    assert _bag(store.read("high_risk")) == _bag(reports.high_risk_by_district(odd_loaded.star()))


def test_quarantine_stream_holds_each_tree_violation_once(spark, odd, scratch):
    _split(f"{odd}/arbol.parquet", f"{scratch}/feed", "arbol", "cargado_en", parts=3)
    raw = read_inputs(spark, odd)
    feed = feed_stream(spark, f"{scratch}/feed", pattern="arbol-*.parquet")
    quarantine = violation_log(spark, f"{scratch}/quarantine")
    start_quarantine_stream(feed, raw, quarantine, f"{scratch}/ckpt").awaitTermination()
    got = quarantine.read()
    want = validate_star(raw).filter("table_name = 'arbol'")
    assert got.count() == want.count()
    assert _bag(got) == _bag(want)


def test_all_rules_of_a_streamed_record_are_checked_in_one_read(spark, odd):
    raw = read_inputs(spark, odd)
    plan = tree_record_violations(raw.trees, raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [cod_num") == 1


def test_corrections_stream_equals_the_batch_merge(spark, odd, odd_loaded, scratch):
    _split(f"{odd}/arbol_correccion.parquet", f"{scratch}/feed", "corr", "corregido_en", parts=4)
    state = correction_log(spark, f"{scratch}/state")
    feed = feed_stream(spark, f"{scratch}/feed", CORRECTION_SCHEMA, pattern="corr-*.parquet")
    start_corrections_stream(feed, state, f"{scratch}/ckpt").awaitTermination()
    fact = odd_loaded.star().fact
    want = apply_corrections(fact, read_corrections(spark, odd)).fact
    assert _bag(corrected_fact(fact, state)) == _bag(want)


def test_stream_jobs_read_a_table_of_many_files(spark, odd, odd_loaded, scratch):
    for table in ("especie", "distrito", "barrio", "parque", "arbol_correccion"):
        spark.read.parquet(f"{odd}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    spark.read.parquet(f"{odd}/arbol.parquet").repartition(3).write.parquet(f"{scratch}/arbol.parquet")
    assert _bag(runs.run_stream_inventory_load(spark, scratch)) == _bag(odd_loaded.trees.accepted)
    assert _bag(runs.run_stream_corrections_upsert(spark, scratch)) == _bag(runs.run_apply_corrections(spark, odd))


@pytest.mark.parametrize(
    "job",
    [
        runs.run_stream_risk_alerts,
        runs.run_stream_high_risk_by_district,
        runs.run_stream_inventory_load,
        runs.run_stream_trees_per_district,
        runs.run_stream_quarantine,
    ],
)
def test_stream_jobs_take_many_small_files_in_one_batch(spark, odd, scratch, monkeypatch, job):
    for table in ("especie", "distrito", "barrio", "parque"):
        spark.read.parquet(f"{odd}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    spark.read.parquet(f"{odd}/arbol.parquet").repartition(3).write.parquet(f"{scratch}/arbol.parquet")
    batches, start = [], feeds.start_batches

    def counted(feed, work, *more):
        return start(feed, lambda batch, number: (batches.append(number), work(batch, number)), *more)

    monkeypatch.setattr(feeds, "start_batches", counted)
    job(spark, scratch)
    assert batches == [0]


def test_a_batch_done_again_after_a_stop_changes_no_figure(spark, odd, odd_loaded, scratch):
    files = _split(f"{odd}/arbol.parquet", f"{scratch}/feed", "arbol", "cargado_en", parts=3)
    dims = odd_loaded.dimensions()
    stored = StoredInventory(spark, f"{scratch}/stored", least_rows=10)
    figures = DistrictFigures(spark, f"{scratch}/figures")
    for i, f in enumerate(files):
        batch = spark.read.parquet(f)
        # Stopped after the merge, then after the figures: each time the whole batch is repeated.
        stored.merge(batch, dims, f"delivery {i}")
        for _ in range(2):
            stored.merge(batch, dims, f"delivery {i}")
            figures.add(stored, f"delivery {i}")
    want = reports.trees_per_district(odd_loaded.star())
    assert _bag(reports.district_tree_report(figures.read(), dims)) == _bag(want)


def test_trees_of_a_first_delivery_are_not_looked_up(spark, scratch):
    stored = StoredInventory(spark, scratch)
    stored.merge(facts(spark, [tree(1), tree(2)]), star_of(spark, []).dimensions(), "first")
    before, after = stored.change("first")
    assert "Join" not in after._jdf.queryExecution().optimizedPlan().toString()
    assert before.isEmpty() and {r.cod_num for r in after.collect()} == {1, 2}


def test_change_of_a_delivery_takes_each_tree_as_of_its_latest_record(spark, scratch):
    days = [datetime.datetime(2025, 1, d) for d in (1, 2, 3)]
    stored, dims = StoredInventory(spark, scratch), star_of(spark, []).dimensions()
    stored.merge(facts(spark, [tree(t, cargado_en=days[1], riesgo_caida="BAJO") for t in (1, 2, 3, 4)]), dims, "first")
    # Tree 1 is updated, 2 comes late, 3 is now rejected, 4 stays away and 5 is new.
    second = [tree(1, cargado_en=days[2], riesgo_caida="ALTO"), tree(2, cargado_en=days[0], riesgo_caida="ALTO")]
    second += [tree(3, cargado_en=days[2], edad_arbol=999), tree(5, cargado_en=days[2], riesgo_caida="MEDIO")]
    for _ in range(2):
        stored.merge(facts(spark, second), dims, "second")
        before, after = stored.change("second", ["cod_num", "riesgo_caida"])
        assert _bag(before) == [(1, "BAJO"), (2, "BAJO"), (3, "BAJO")]
        assert _bag(after) == [(1, "ALTO"), (2, "BAJO"), (5, "MEDIO")]


def _alerts_by_hand(rows):
    """Alerts among (tree, time, risk, valid) records, by walking through each tree's valid records in order."""
    out, last = set(), {}
    for tree_id, time, risk, valid in sorted(set(rows), key=lambda r: r[:2]):
        if valid:
            if risk == "ALTO" and tree_id in last and last[tree_id] != "ALTO":
                out.add((tree_id, time, last[tree_id]))
            last[tree_id] = risk
    return out


@pytest.mark.parametrize("seed", [1, 4])
def test_alerts_do_not_depend_on_arrival(spark, scratch, seed):
    rng = random.Random(seed)
    start = datetime.datetime(2025, 1, 1)
    rows = [(t, start + datetime.timedelta(days=d), rng.choice(["ALTO", "BAJO", "MEDIO", None]), rng.random() < 0.8) for t in range(12) for d in range(8)]
    arriving = rows + rng.sample(rows, 20)
    rng.shuffle(arriving)
    dims = star_of(spark, []).dimensions()
    alerts = RiskAlerts(spark, scratch, least_rows=rng.choice([5, 1000]))
    size = rng.choice([30, 45])
    for at in range(0, len(arriving), size):
        batch = facts(spark, [tree(t, cargado_en=time, riesgo_caida=risk, edad_arbol=30 if valid else 999) for t, time, risk, valid in arriving[at : at + size]])
        alerts.add(batch, dims)
        if at == size:
            # A stop before the checkpoint repeats the batch: no alert gets a further revision.
            given = set(alerts.alerts.read().collect())
            alerts.add(batch, dims)
            assert set(alerts.alerts.read().collect()) == given
    got = [(r.cod_num, r.cargado_en, r.riesgo_anterior) for r in alerts.read().collect()]
    assert len(got) == len(set(got)) and set(got) == _alerts_by_hand(rows)


def test_alert_stream_equals_the_alerts_over_all_records(spark, odd, odd_loaded, scratch):
    _split(f"{odd}/arbol.parquet", f"{scratch}/feed", "arbol", "cargado_en", parts=3)
    dims = odd_loaded.dimensions()
    alerts = RiskAlerts(spark, f"{scratch}/alerts")
    start_alert_stream(feed_stream(spark, f"{scratch}/feed", pattern="arbol-*.parquet"), dims, alerts, f"{scratch}/ckpt").awaitTermination()
    records = accepted(check_records(one_per_delivery(read_inputs(spark, odd).trees), dims))
    assert _bag(alerts.read().na.fill("-")) == _bag(raised_risks(records).na.fill("-"))
