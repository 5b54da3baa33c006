"""Writers: backups refuse to overwrite, snapshots switch atomically, the clustered layout prunes."""

from __future__ import annotations

import glob
import os
import random
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arboreal.operators.cleaning import lookup_by_id
from arboreal.plans.jobs import publish_by_id, publish_reports, publish_star, rebuild_tree_database
from arboreal.plans.star import load_folder
from arboreal.schema import FACT
from arboreal.sources.raw import read_inputs
from arboreal.sources.record_log import RecordLog
from arboreal.sources.storage import StarStore, back_up_once, backup_fact, read_fact, write_clustered_fact
from tests.builders import facts, tree


def _store(spark, scratch):
    store = StarStore(spark, f"test_{uuid.uuid4().hex[:10]}", scratch)
    store.reset()
    return store


def test_backup_round_trip_and_refuses_to_overwrite(spark, scratch):
    df = facts(spark, [tree(1), tree(2)])
    back = backup_fact(df, f"{scratch}/backup")
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        backup_fact(df, f"{scratch}/backup")


def test_publish_switches_readers_and_a_failed_write_keeps_the_old_snapshot(spark, scratch):
    store = _store(spark, scratch)
    store.publish(FACT, facts(spark, [tree(1)]))
    assert [r.cod_num for r in store.read(FACT).collect()] == [1]
    store.publish(FACT, facts(spark, [tree(2), tree(3)]))
    assert sorted(r.cod_num for r in store.read(FACT).collect()) == [2, 3]
    failing = facts(spark, [tree(4)]).withColumn("cod_num", F.col("cod_num") / F.lit(0))
    with pytest.raises(Exception):
        store.publish(FACT, failing)
    assert sorted(r.cod_num for r in store.read(FACT).collect()) == [2, 3]


def test_lookup_reads_one_range_of_ids_of_the_stored_fact(spark, scratch):
    store = _store(spark, scratch)
    ids = random.Random(5).sample(range(10_000), 400)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows make one file
    try:
        fact = publish_by_id(store, facts(spark, [tree(i) for i in ids]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = fact.groupBy(F.input_file_name()).agg(F.min("cod_num").alias("low"), F.max("cod_num").alias("high")).orderBy("low").collect()
    assert len(files) > 1
    assert all(a.high < b.low for a, b in zip(files, files[1:]))
    found = lookup_by_id(fact, ids[7])
    assert [r.cod_num for r in found.collect()] == [ids[7]]
    assert f"EqualTo(cod_num,{ids[7]})" in found._jdf.queryExecution().executedPlan().toString()
    assert lookup_by_id(fact, 10_001).isEmpty()


def test_versioned_publish_resumes_instead_of_rewriting(spark, scratch):
    store = _store(spark, scratch)
    store.publish(FACT, facts(spark, [tree(1)]), "run1")
    # Same version again: the complete snapshot is reused, not replaced.
    store.publish(FACT, facts(spark, [tree(9)]), "run1")
    assert [r.cod_num for r in store.read(FACT).collect()] == [1]


def test_clustered_layout_splits_by_district_and_orders_rows(spark, scratch):
    rows = [tree(i, n_distrito=i % 3 + 1, n_barrio=(i * 7) % 5, cod_especie=f"E{i % 4}") for i in range(60)]
    df = facts(spark, rows)
    path = f"{scratch}/clustered"
    back = write_clustered_fact(df, path, partitions=4)
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.columns == df.columns
    assert sorted(d for d in os.listdir(path) if d.startswith("n_distrito=")) == ["n_distrito=1", "n_distrito=2", "n_distrito=3"]
    one = read_fact(spark, path).filter(F.col("n_distrito") == 2)
    assert one.count() == 20
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(n_distrito" in plan and "= 2)]" in plan


def test_a_filter_on_any_key_skips_half_the_files(spark, scratch):
    rng = random.Random(1)
    rows = [tree(i, n_distrito=rng.choice([1, 1, 2]), n_barrio=rng.randrange(40), n_parque=rng.choice([None, *range(60)]), cod_especie=f"ESP{rng.randrange(80):04d}") for i in range(6000)]
    write_clustered_fact(facts(spark, rows), f"{scratch}/clustered", partitions=128)
    files = [pq.read_metadata(f).row_group(0) for f in glob.glob(f"{scratch}/clustered/*/*.parquet")]
    for key, value in (("n_barrio", 17), ("n_parque", 31), ("cod_especie", "ESP0042")):
        spans = [c.statistics for f in files for c in (f.column(i) for i in range(f.num_columns)) if c.path_in_schema == key]
        opened = sum(s.has_min_max and s.min <= value <= s.max for s in spans)
        assert opened <= len(files) / 2, (key, opened, len(files))


def test_rebuild_publishes_every_table_and_reruns_the_same(spark, scratch, odd):
    store = _store(spark, scratch)
    raw = read_inputs(spark, odd)
    first = {r.table_name: r.row_count for r in rebuild_tree_database(store, raw, f"{scratch}/backup", "r1").collect()}
    again = {r.table_name: r.row_count for r in rebuild_tree_database(store, raw, f"{scratch}/backup", "r1").collect()}
    assert first == again
    loaded = load_folder(spark, odd)
    assert first["fact_arbol"] == loaded.star().fact.count()
    assert first["dim_parque"] == loaded.parks.accepted.count()
    backup = spark.read.parquet(f"{scratch}/backup/r1")
    assert backup.count() == loaded.trees.accepted.count()


def test_reports_publish_from_one_snapshot(spark, scratch, sf0001):
    store = _store(spark, scratch)
    star = publish_star(store, load_folder(spark, sf0001).star())
    counts = {r.report_name: r.row_count for r in publish_reports(store, star).collect()}
    assert len(counts) == 24
    assert counts["tallest_trees"] == 10
    assert store.read("report_trees_per_district").count() == counts["trees_per_district"]


def test_backup_goes_on_after_a_stop(spark, scratch):
    df = spark.range(5)
    os.makedirs(f"{scratch}/backup/_temporary")  # what a stopped write leaves
    first = back_up_once(df, f"{scratch}/backup")
    assert first == back_up_once(df, f"{scratch}/backup") == f"{scratch}/backup-2"
    assert spark.read.parquet(first).count() == 5


def test_a_large_first_delivery_is_not_written_again(spark, scratch):
    ids = spark.range(50)
    log = RecordLog(spark, scratch, ids.schema, DataFrame.distinct, least_rows=10)
    log.append(ids)
    files = set(log.rows().inputFiles())
    log.tidy()
    assert set(log.rows().inputFiles()) == files
    # Once more rows were added than came first, the rows that count move to a new base.
    log.append(ids)
    log.append(ids)
    log.tidy()
    assert not files & set(log.rows().inputFiles())
    assert log.rows().count() == 50
