"""Properties that hold for any data: totals add up, subsets nest, layout changes nothing."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from arboreal.functions.measures import exact_ratio
from arboreal.plans import reports
from arboreal.plans.star import star_from_folder
from arboreal.schema import RATE


@pytest.fixture(scope="module")
def star(spark, sf001):
    return star_from_folder(spark, sf001)


def test_district_counts_add_up_to_the_fact(star):
    total = reports.trees_per_district(star).agg(F.sum("num_arboles")).first()[0]
    assert total == star.fact.count()


def test_bands_add_up_to_each_district_name(star):
    bands = reports.height_bands_by_district(star).groupBy("nombre_distrito").agg(F.sum("num_arboles").alias("n"))
    totals = reports.high_risk_by_district(star).select("nombre_distrito", F.col("total_arboles").alias("n"))
    assert Counter(bands.collect()) == Counter(totals.collect())


def test_districts_above_city_rate_are_a_subset_of_the_risk_report(star):
    above = reports.districts_above_city_risk(star).select("nombre_distrito", "total_arboles", "num_riesgo_alto", "pct_riesgo_alto")
    assert above.subtract(reports.high_risk_by_district(star)).count() == 0
    assert above.count() > 0


@pytest.mark.parametrize("name", ["dominant_species", "band_leaders", "leaf_type_mix", "species_richness"])
def test_repartitioning_the_fact_changes_no_result(star, name):
    shuffled = star.with_fact(star.fact.repartition(13, "cod_especie"))
    assert Counter(reports.REPORTS[name](star).collect()) == Counter(reports.REPORTS[name](shuffled).collect())


def _half_up(value: Fraction) -> Decimal:
    """A non-negative fraction rounded half up to hundredths, in integer arithmetic."""
    hundredths = (200 * value.numerator + value.denominator) // (2 * value.denominator)
    return Decimal(hundredths).scaleb(-2)


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(min_value=0, max_value=10**12), st.integers(min_value=1, max_value=10**12)).map(
            lambda t: (min(t), max(t))
        ),
        min_size=50,
        max_size=200,
    )
)
def test_exact_ratio_rounds_the_exact_quotient(spark, pairs):
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])
    df = spark.createDataFrame(pairs, schema)
    got = df.select(
        "a", "b", exact_ratio("a", "b", factor=100).alias("p"), exact_ratio("b", "a", result=RATE).alias("q")
    ).collect()
    for r in got:
        assert r.p == _half_up(Fraction(100 * r.a, r.b))
        assert r.q == (None if r.a == 0 else _half_up(Fraction(r.b, r.a)))
