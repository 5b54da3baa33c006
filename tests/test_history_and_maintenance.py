"""Quarter-end risk trend against the fact rebuilt quarter by quarter, and the pruning backlog rules.

Every tree, code and date here is made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from arboreal.plans import runs
from arboreal.functions import measures as m
from arboreal.operators.cleaning import clean_inventory
from arboreal.plans.history import district_pruning_trend, park_risk_trend, species_risk_trend
from arboreal.plans.maintenance import measure_outliers, overdue, pruning_backlog, pruning_backlog_by_district
from arboreal.sources.inventory import inventory_as_of
from tests.builders import facts, star_of, tree

UTC = datetime.timezone.utc
SPECIES = [
    ("E1", "Olmo", "Ulmus minor", "ARBOL", "ACTIVO", "VIENTO", 1, "NO_REPORTADO", "CADUCA"),
    ("E2", "Pino", "Pinus pinea", "ARBOL", "ACTIVO", "VIENTO", 0, "NO_REPORTADO", "PERENNE"),
]


def at(y: int, mo: int, d: int = 15, h: int = 12) -> datetime.datetime:
    return datetime.datetime(y, mo, d, h, tzinfo=UTC)


def trend_feed() -> list[tuple]:
    rows = [
        # Risk rises in the third quarter.
        tree(1, cargado_en=at(2024, 2)),
        tree(1, cargado_en=at(2024, 8), riesgo_caida="ALTO"),
        # Reclassified from E1 to E2 in the second quarter.
        tree(2, cargado_en=at(2024, 1), riesgo_caida="ALTO"),
        tree(2, cargado_en=at(2024, 5), cod_especie="e2", riesgo_caida="ALTO"),
        # Valid, then rejected by an unknown risk label, then valid again.
        tree(3, cargado_en=at(2024, 3)),
        tree(3, cargado_en=at(2024, 6), riesgo_caida="N/D"),
        tree(3, cargado_en=at(2024, 11), riesgo_caida="alto"),
        # Never delivered by any quarter end.
        tree(5, cargado_en=None, riesgo_caida="ALTO"),
        # Becomes an impossible measurement in the third quarter, then is fixed.
        tree(6, cargado_en=at(2024, 4), cod_especie="E2"),
        tree(6, cargado_en=at(2024, 9), cod_especie="E2", altura=900),
        tree(6, cargado_en=at(2025, 5), cod_especie="E2", riesgo_caida="ALTO"),
        # Delivered at the very first instant of a quarter.
        tree(7, cargado_en=datetime.datetime(2024, 10, 1, tzinfo=UTC), riesgo_caida="ALTO"),
        # Unknown species: never accepted.
        tree(8, cargado_en=at(2024, 2), cod_especie="ZZ"),
    ]
    # A hot tree: delivered many times in one quarter, with verbatim copies; the last record wins.
    for day in range(1, 29):
        rows.append(tree(4, cargado_en=at(2024, 4, day), riesgo_caida="BAJO"))
        rows.append(tree(4, cargado_en=at(2024, 4, day), riesgo_caida="BAJO"))
    rows.append(tree(4, cargado_en=at(2024, 4, 29), riesgo_caida="ALTO"))
    return rows


def rebuilt_at_each_quarter_end(spark, raw, dims, key: str = "cod_especie", flag=None) -> dict:
    # Quarter starts from the first delivery (2024 Q1) to the first quarter after the last (2025 Q3).
    quarter_starts = [datetime.date(y, mo, 1) for y in (2024, 2025) for mo in (1, 4, 7, 10)][:7]
    flagged = flag if flag is not None else F.col("riesgo_caida") == "ALTO"
    expected = {}
    for start, nxt in zip(quarter_starts, quarter_starts[1:]):
        end = nxt - datetime.timedelta(days=1)
        as_of = datetime.datetime(nxt.year, nxt.month, 1, tzinfo=UTC) - datetime.timedelta(microseconds=1)
        fact = clean_inventory(inventory_as_of(raw, dims, as_of).accepted)
        per_member = (
            fact.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count("*").alias("n"), F.count(F.when(flagged, 1)).alias("h"))
            .withColumn("pct", m.percent_of("h", "n"))
        )
        for r in per_member.collect():
            expected[(r[key], end)] = (r.n, r.h, r.pct)
    return expected


def test_trend_matches_the_fact_rebuilt_at_each_quarter_end(spark):
    star = star_of(spark, [tree(1)], species=SPECIES)
    raw = facts(spark, trend_feed())
    got = {(r.cod_especie, r.fin_trimestre): r for r in species_risk_trend(raw, star.dimensions()).collect()}
    expected = rebuilt_at_each_quarter_end(spark, raw, star.dimensions())
    assert {k: (r.num_arboles, r.num_riesgo_alto, r.pct_riesgo_alto) for k, r in got.items()} == expected
    # The quarter with no delivery at all (first of 2025) still has its counts.
    assert ("E1", datetime.date(2025, 3, 31)) in got
    for (code, end), r in got.items():
        before = got.get((code, _previous_end(end)))
        if before is None:
            assert r.cambio_pct is None
        else:
            assert r.cambio_pct == r.pct_riesgo_alto - before.pct_riesgo_alto


def _previous_end(end: datetime.date) -> datetime.date:
    """Last day of the quarter before the one ending on ``end``."""
    return datetime.date(end.year, end.month - 2, 1) - datetime.timedelta(days=1)


def test_park_trend_matches_the_fact_rebuilt_at_each_quarter_end(spark):
    parks = [(100, "RETIRO", None), (200, "OESTE", None)]
    feed = trend_feed() + [
        tree(20, cargado_en=at(2024, 2), n_parque=100, riesgo_caida="ALTO"),
        tree(21, cargado_en=at(2024, 5), n_parque=100),
        # Moves from one park to the other.
        tree(22, cargado_en=at(2024, 2), n_parque=100),
        tree(22, cargado_en=at(2024, 8), n_parque=200, riesgo_caida="ALTO"),
        # An unknown park rejects the tree.
        tree(23, cargado_en=at(2024, 3), n_parque=999),
        tree(24, cargado_en=at(2025, 4), n_parque=200),
    ]
    star = star_of(spark, [tree(1)], species=SPECIES, parks=parks)
    raw = facts(spark, feed)
    got = {(r.num_parque, r.fin_trimestre): r for r in park_risk_trend(raw, star.dimensions()).collect()}
    expected = rebuilt_at_each_quarter_end(spark, raw, star.dimensions(), key="n_parque")
    assert {k: (r.num_arboles, r.num_riesgo_alto, r.pct_riesgo_alto) for k, r in got.items()} == expected
    assert {r.nombre_parque for r in got.values()} == {"RETIRO", "OESTE"}


def test_pruning_trend_matches_the_backlog_of_the_fact_rebuilt_at_each_quarter_end(spark):
    districts = [(1, "CENTRO", None, 1000), (2, "NORTE", None, 10)]
    feed = trend_feed() + [
        # Overdue, then pruned and no longer overdue.
        tree(30, cargado_en=at(2024, 2), necesidad_poda=1, fecha_ultima_poda=datetime.date(2020, 1, 1)),
        tree(30, cargado_en=at(2024, 8), necesidad_poda=1, fecha_ultima_poda=datetime.date(2024, 7, 1)),
        # Never pruned, in the second district.
        tree(31, cargado_en=at(2024, 5), n_distrito=2, necesidad_poda=1, fecha_ultima_poda=None),
        # Exactly two years: not overdue.
        tree(32, cargado_en=at(2025, 4), n_distrito=2, necesidad_poda=1, fecha_ultima_poda=datetime.date(2023, 4, 15)),
    ]
    star = star_of(spark, [tree(1)], species=SPECIES, districts=districts)
    raw = facts(spark, feed)
    got = {(r.num_distrito, r.fin_trimestre): r for r in district_pruning_trend(raw, star.dimensions()).collect()}
    expected = rebuilt_at_each_quarter_end(spark, raw, star.dimensions(), key="n_distrito", flag=overdue())
    assert {k: (r.num_arboles, r.arboles_pendientes, r.pct_pendientes) for k, r in got.items()} == expected
    assert got[(2, datetime.date(2025, 6, 30))].arboles_pendientes == 1


def test_trend_rows_are_in_species_and_quarter_order(spark):
    star = star_of(spark, [tree(1)], species=SPECIES)
    rows = species_risk_trend(facts(spark, trend_feed()), star.dimensions()).collect()
    keys = [(r.cod_especie, r.fin_trimestre) for r in rows]
    assert keys == sorted(keys)
    assert all(r.num_arboles > 0 for r in rows)


def backlog_star(spark):
    delivered = datetime.datetime(2025, 3, 1, 12, tzinfo=UTC)
    trees = [
        # Pruned exactly two years before delivery: not yet overdue.
        tree(10, necesidad_poda=1, fecha_ultima_poda=datetime.date(2023, 3, 1), cargado_en=delivered),
        tree(11, necesidad_poda=1, fecha_ultima_poda=datetime.date(2023, 2, 28), cargado_en=delivered),
        tree(12, necesidad_poda=1, fecha_ultima_poda=None, cargado_en=delivered),
        tree(13, necesidad_poda=0, fecha_ultima_poda=datetime.date(2010, 1, 1), cargado_en=delivered),
        tree(14, necesidad_poda=None, fecha_ultima_poda=datetime.date(2010, 1, 1), cargado_en=delivered),
        tree(15, necesidad_poda=1, fecha_ultima_poda=datetime.date(2015, 6, 1), cargado_en=delivered),
        tree(
            16,
            necesidad_poda=1,
            fecha_ultima_poda=datetime.date(2015, 6, 1),
            cargado_en=delivered,
            n_distrito=2,
            coste_mantenimiento=5,
        ),
    ]
    districts = [(1, "CENTRO", None, 1000), (2, "NORTE", None, 10)]
    return star_of(spark, trees, districts=districts)


def test_backlog_lists_overdue_trees_never_pruned_first(spark):
    rows = pruning_backlog(backlog_star(spark)).collect()
    assert [(r.num_distrito, r.cod_num) for r in rows] == [(1, 12), (1, 15), (1, 11), (2, 16)]
    by_id = {r.cod_num: r for r in rows}
    assert by_id[11].dias_sin_poda == (datetime.date(2025, 3, 1) - datetime.date(2023, 2, 28)).days
    assert by_id[12].dias_sin_poda is None


def test_backlog_by_district_sums_the_listed_trees(spark):
    star = backlog_star(spark)
    listed = pruning_backlog(star).collect()
    summary = {r.num_distrito: r for r in pruning_backlog_by_district(star).collect()}
    assert {d: s.arboles_pendientes for d, s in summary.items()} == {1: 3, 2: 1}
    assert summary[1].nunca_podados == 1
    assert summary[1].poda_mas_antigua == datetime.date(2015, 6, 1)
    waited = [r.dias_sin_poda for r in listed if r.num_distrito == 1 and r.dias_sin_poda is not None]
    assert summary[1].max_dias_sin_poda == max(waited)
    assert str(summary[2].coste_pendiente) == "5.00"


def test_days_do_not_depend_on_the_session_time_zone(spark, sf0001):
    def rows():
        return sorted(map(str, runs.run_district_pruning_trend(spark, sf0001).collect())), runs.run_pruning_backlog(spark, sf0001).count()

    before = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_outliers_lie_beyond_three_quartile_ranges(spark):
    # Heights 1 to 49 and one more: quartiles 13.25 and 37.75, so the upper limit is 111.25.
    def species(code: str, first: int, last: str, n: int = 50) -> list[tuple]:
        return [tree(first + i, cod_especie=code, altura=i, perimetro=100) for i in range(1, n)] + [tree(first + n, cod_especie=code, altura=last, perimetro=100)]

    rows = species("OVER", 0, "111.26") + species("EDGE", 1000, "111.25") + species("FEW", 2000, "900", 49)
    rows += [tree(3000, cod_especie="EDGE", altura=None, perimetro="100.01")]
    got = {(r.cod_num, r.measure): (str(r.valor), str(r.limite_inferior), str(r.limite_superior)) for r in measure_outliers(facts(spark, rows)).collect()}
    assert got == {
        (50, "altura"): ("111.26", "-60.2500", "111.2500"),
        (3000, "perimetro"): ("100.01", "100.0000", "100.0000"),
    }
