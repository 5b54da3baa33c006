"""Load, cleaning, correction, integrity and profile jobs against their SQL statement."""

from __future__ import annotations

import pytest

from arboreal.plans import runs
from arboreal.plans.jobs_sql import JOBS_SQL
from tests.sql_check import assert_same_rows

WITH_RUN = [n for n in JOBS_SQL if hasattr(runs, f"run_{n}")]


@pytest.mark.parametrize("name", WITH_RUN)
def test_job_matches_sql_on_dirty_data(spark, odd, name):
    assert_same_rows(getattr(runs, f"run_{name}")(spark, odd), odd, JOBS_SQL[name])


@pytest.mark.parametrize(
    "name",
    [
        "load_inventory",
        "validate_star",
        "apply_corrections",
        "rank_by_girth",
        "pruning_backlog",
        "species_risk_trend",
        "park_risk_trend",
        "district_pruning_trend",
    ],
)
def test_job_matches_sql_on_sample(spark, sf001, name):
    assert_same_rows(getattr(runs, f"run_{name}")(spark, sf001), sf001, JOBS_SQL[name])


def test_every_tree_is_either_loaded_or_rejected(spark, odd):
    from pyspark.sql import functions as F

    from arboreal.sources.raw import read_raw

    trees = read_raw(spark, odd, "arbol").select(F.countDistinct("cod_num")).first()[0]
    loaded = runs.run_load_inventory(spark, odd).count()
    rejected = runs.run_rejected_trees(spark, odd)
    assert loaded + rejected.count() == trees
    assert rejected.filter(F.size("rules") == 0).count() == 0


def test_approximate_richness_stays_within_ten_percent(spark, sf001):
    exact = {r.nombre_distrito: (r.total_arboles, r.especies_distintas) for r in runs.run_species_richness(spark, sf001).collect()}
    approx = {r.nombre_distrito: (r.total_arboles, r.especies_aprox) for r in runs.run_approx_species_richness(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for name, (total, distinct) in exact.items():
        assert approx[name][0] == total
        assert abs(approx[name][1] - distinct) <= 0.1 * distinct


def test_enforce_quarantines_and_fails(spark, odd, scratch):
    import pytest

    from arboreal.operators.quality import IntegrityError, enforce

    violations = runs.run_validate_star(spark, odd)
    with pytest.raises(IntegrityError):
        enforce(violations, f"{scratch}/quarantine")
    assert spark.read.parquet(f"{scratch}/quarantine").count() == violations.count()
    enforce(violations.limit(0))


def test_loads_and_validation_keep_what_they_reject(spark, odd):
    from arboreal.plans.jobs import publish_load, publish_validation
    from arboreal.plans.star import load_folder
    from arboreal.sources.storage import StarStore, new_work_dir

    store = StarStore(spark, "arboreal_kept", new_work_dir(spark, "kept"))
    store.reset()
    trees = load_folder(spark, odd).trees
    assert publish_load(store, "fact_arbol", trees).count() == trees.accepted.count()
    assert store.read("quarantine").count() == trees.rejected.select("row_key").distinct().count() > 0
    publish_validation(store, trees.rejected)
    assert store.read("validation_status").first().passed is False
    publish_validation(store, trees.rejected.limit(0))
    assert tuple(store.read("validation_status").first()) == (0, True)
