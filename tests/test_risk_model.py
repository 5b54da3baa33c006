"""The estimated fall risk: error, calibration, and odd inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from arboreal.plans.risk_model import estimate_fall_risk
from arboreal.plans.star import star_from_folder
from tests.builders import facts, tree


def test_estimates_are_calibrated_and_no_worse_than_the_mean(spark, sf001):
    fact = star_from_folder(spark, sf001).fact
    estimates = estimate_fall_risk(fact)
    assert estimates.count() == fact.count()
    assert estimates.where("prob_alto is null or prob_alto not between 0 and 1").isEmpty()
    known = estimates.where("riesgo_caida is not null").withColumn("high", (F.col("riesgo_caida") == "ALTO").cast("double"))
    share = known.agg(F.avg("high")).first()[0]
    error, plain = known.agg(F.avg(F.pow(F.col("high") - F.col("prob_alto"), 2)), F.avg(F.pow(F.col("high") - share, 2))).first()
    assert error <= plain + 0.001
    groups = known.join(fact.select("cod_num", "estado_sanitario"), "cod_num").groupBy("estado_sanitario")
    for r in groups.agg(F.count("*").alias("n"), F.avg("high").alias("seen"), F.avg("prob_alto").alias("estimated")).where("n >= 1000").collect():
        assert abs(r.seen - r.estimated) < 0.02


def test_a_clear_pattern_is_learned_and_unassessed_trees_follow_it(spark):
    rows = [tree(i, estado_sanitario="SECO" if i % 2 else "SANO", riesgo_caida="ALTO" if i % 2 else "BAJO") for i in range(200)]
    odd = [tree(500, estado_sanitario="SECO", riesgo_caida=None), tree(501, estado_sanitario="SANO", riesgo_caida=None)]
    odd += [tree(502, **dict.fromkeys(("estado_sanitario", "riesgo_caida", "altura", "perimetro", "edad_arbol", "necesidad_poda"))), tree(503, cod_especie="NEW", n_distrito=77)]
    got = {r.cod_num: r.prob_alto for r in estimate_fall_risk(facts(spark, rows + odd)).collect()}
    assert got[500] == got[1] > 0.9 and got[501] == got[0] < 0.1
    assert 0 <= got[502] <= 1 and 0 <= got[503] <= 1


def test_without_assessed_trees_there_is_no_estimate(spark):
    got = estimate_fall_risk(facts(spark, [tree(1, riesgo_caida=None)])).collect()
    assert [tuple(r) for r in got] == [(1, None, None)]
    assert estimate_fall_risk(facts(spark, [])).collect() == []
    assert {r.prob_alto for r in estimate_fall_risk(facts(spark, [tree(1), tree(2)])).collect()} == {0.0}
