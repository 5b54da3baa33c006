"""Physical plans: no Python evaluation, broadcast dimension joins, pruned scans, one shuffle to clean."""

from __future__ import annotations

import pytest

from arboreal.operators.quality import column_profile
from arboreal.operators.cleaning import clean_inventory
from arboreal.plans import profiles, reports
from arboreal.plans.star import load_folder
from tests.builders import star_of, tree


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    return load_folder(spark, sf0001)


@pytest.mark.parametrize("name", list(reports.REPORTS))
def test_reports_stay_in_the_jvm_and_broadcast_dimensions(loaded, name):
    plan = _plan(reports.REPORTS[name](loaded.star()))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("report", [reports.tallest_trees, reports.intervention_priority])
def test_lists_of_trees_join_names_only_to_the_listed_trees(spark, report):
    trees = [tree(i, altura=i, n_parque=100, n_barrio=11, riesgo_caida="ALTO") for i in range(1, 9)]
    trees += [tree(20, altura=30, n_barrio=11, riesgo_caida="ALTO"), tree(21, altura=30, n_parque=100, riesgo_caida="ALTO")]
    df = report(star_of(spark, trees), k=3)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Join Inner") < plan.index("GlobalLimit 3")
    assert [int(r.altura) for r in df.collect()] == ([8, 7, 6] if report is reports.tallest_trees else [1, 2, 3])


def test_cleaning_adds_no_shuffle_to_the_load(loaded):
    load_plan = _plan(loaded.trees.accepted)
    clean_plan = _plan(clean_inventory(loaded.trees.accepted))
    assert clean_plan.count("Exchange hashpartitioning") == load_plan.count("Exchange hashpartitioning")


def test_report_scans_read_only_needed_columns(loaded):
    df = profiles.neighbourhood_density(loaded.star())
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<num_barrio:bigint,nombre_barrio:string,superficie_km2:double,poblacion:bigint>" in plan


def test_latest_record_is_limited_per_tree_before_and_after_the_shuffle(loaded):
    plan = _plan(loaded.trees.accepted)
    before_shuffle = plan.index("row_number(), 1, Partial")
    assert plan.index("Exchange hashpartitioning(cod_num") < before_shuffle
    assert "row_number(), 1, Final" in plan
    assert plan.count("Exchange hashpartitioning(cod_num") == 1


def test_column_profile_groups_each_column_alone(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (2, "b")], "n int, t string")
    profile = column_profile({"t": rows, "empty": rows.limit(0)})
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in profile.collect()} == {("t", "n", 4, 0, 2), ("t", "t", 4, 1, 2), ("empty", "n", 0, 0, 0), ("empty", "t", 0, 0, 0)}
