"""The inventory's twenty-four reports, numbered as the analysts know them (1-5, 7-25).

Every report takes the cleaned ``Star`` and returns a DataFrame in its
stated order.  Most reports aggregate the fact by its own foreign keys first
and attach dimension names afterwards: the fact, which is the only large
input, is reduced map side by a partial hash aggregate keyed by integers,
and the joins and the regrouping by name then run over a few hundred rows.
Reports grouped by a name merge namesakes, exactly as the names compare.

Quotients are exact and rounded half away from zero to two places
(``exact_ratio``); ties at a limit or at a group's first place are broken by
the grouping keys ascending with nulls last, or by the tree id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arboreal.functions import measures as m
from arboreal.plans.star import Star
from arboreal.plans.summary import count_known, count_trees, total, with_band
from arboreal.schema import HEIGHT_BANDS, MEAN, RATE, TOTAL_MONEY

HIGH_RISK = "ALTO"
TOXIC = "TOXICO"


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def _per(trees: DataFrame, *keys: str, **aggs: Column) -> DataFrame:
    """Partial-then-final aggregate of the fact or its summary by its own keys: n = trees, plus ``aggs``."""
    return trees.groupBy(*keys).agg(count_trees(trees).alias("n"), *[a.alias(k) for k, a in aggs.items()])


def _names(star: Star, dim: str) -> DataFrame:
    return {
        "district": star.districts,
        "neighbourhood": star.neighbourhoods,
        "park": star.parks,
        "species": star.species,
    }[dim]


_JOIN_KEYS = {
    "district": ("n_distrito", "num_distrito"),
    "neighbourhood": ("n_barrio", "num_barrio"),
    "park": ("n_parque", "num_parque"),
    "species": ("cod_especie", "codigo_especie"),
}


def _attach(df: DataFrame, star: Star, dim: str, *columns: str) -> DataFrame:
    """Inner join to a dimension; a tree with a null or unknown key drops out."""
    fk, pk = _JOIN_KEYS[dim]
    names = _names(star, dim).select(F.col(pk).alias(fk), *columns)
    return df.join(names, fk, "inner")


# --- Distribution and density ------------------------------------------------


def trees_per_district(star: Star) -> DataFrame:
    """Report 2: trees in each district id, most first."""
    return district_tree_report(_per(star.counted(), "n_distrito"), star)


def district_tree_report(counts: DataFrame, star: Star) -> DataFrame:
    """Report 2 from the number of trees ``n`` per ``n_distrito``."""
    return (
        _attach(counts, star, "district", "nombre_distrito")
        .select(
            F.col("n_distrito").alias("num_distrito"),
            "nombre_distrito",
            F.col("n").alias("num_arboles"),
        )
        .orderBy(F.desc("num_arboles"), F.asc("num_distrito"))
    )


def top_neighbourhoods(star: Star, k: int = 10) -> DataFrame:
    """Report 4: the ``k`` neighbourhood names with most trees."""
    counts = _attach(_per(star.counted().filter(F.col("n_barrio").isNotNull()), "n_barrio"), star, "neighbourhood", "nombre_barrio")
    return (
        counts.groupBy("nombre_barrio")
        .agg(F.sum("n").alias("num_arboles"))
        .orderBy(F.desc("num_arboles"), *_asc("nombre_barrio"))
        .limit(k)
    )


def top_parks(star: Star, k: int = 10) -> DataFrame:
    """Report 5: the ``k`` park names with most trees; unnamed parks form one group."""
    counts = _attach(_per(star.counted().filter(F.col("n_parque").isNotNull()), "n_parque"), star, "park", "nombre_parque")
    return (
        counts.groupBy("nombre_parque")
        .agg(F.sum("n").alias("num_arboles"))
        .orderBy(F.desc("num_arboles"), *_asc("nombre_parque"))
        .limit(k)
    )


def park_density(star: Star, min_trees: int = 50, k: int = 15) -> DataFrame:
    """Report 22: trees per hectare of parks with a known positive area and at least ``min_trees``."""
    parks = star.parks.filter(F.col("dimension_ha") > 0)
    counts = _per(star.counted().filter(F.col("n_parque").isNotNull()), "n_parque")
    joined = counts.join(parks.select(F.col("num_parque").alias("n_parque"), "nombre_parque", "dimension_ha"), "n_parque")
    return (
        joined.groupBy("nombre_parque", "dimension_ha")
        .agg(F.sum("n").alias("total_arboles"))
        .filter(F.col("total_arboles") >= min_trees)
        .withColumn(
            "arboles_por_ha",
            m.exact_ratio("total_arboles", "dimension_ha", denominator_scale=2, result=RATE),
        )
        .orderBy(F.desc("arboles_por_ha"), *_asc("nombre_parque", "dimension_ha"))
        .limit(k)
    )


def trees_per_1000_residents(star: Star) -> DataFrame:
    """Report 23: 1000 x trees / population, for districts with a positive population."""
    counts = _per(star.counted(), "n_distrito")
    districts = star.districts.filter(F.col("poblacion") > 0)
    joined = counts.join(
        districts.select(F.col("num_distrito").alias("n_distrito"), "nombre_distrito", "poblacion"), "n_distrito"
    )
    return (
        joined.groupBy("nombre_distrito", "poblacion")
        .agg(F.sum("n").alias("total_arboles"))
        .withColumn(
            "arboles_por_1000_hab",
            m.exact_ratio("total_arboles", "poblacion", factor=1000, result=RATE),
        )
        .orderBy(F.desc("arboles_por_1000_hab"), *_asc("nombre_distrito", "poblacion"))
    )


def trees_per_km2(star: Star) -> DataFrame:
    """Report 24: trees / area in km2, for districts with a positive area (as loaded, two places)."""
    counts = _per(star.counted(), "n_distrito")
    districts = star.districts.filter(F.col("superficie_km2") > 0)
    joined = counts.join(
        districts.select(F.col("num_distrito").alias("n_distrito"), "nombre_distrito", "superficie_km2"), "n_distrito"
    )
    return (
        joined.groupBy("nombre_distrito", "superficie_km2")
        .agg(F.sum("n").alias("total_arboles"))
        .withColumn(
            "arboles_por_km2",
            m.exact_ratio("total_arboles", "superficie_km2", denominator_scale=2, result=RATE),
        )
        .orderBy(F.desc("arboles_por_km2"), *_asc("nombre_distrito", "superficie_km2"))
    )


# --- Size ------------------------------------------------------------------------


def _attach_to_first(trees: DataFrame, star: Star, k: int, order: list[Column], **names: str) -> DataFrame:
    """The first ``k`` trees that have a key for each dimension in ``names``, with that dimension's column.

    Every key in the fact exists in its dimension, as the load rejects
    others.  So the trees can be picked first, and only ``k`` are joined.
    """
    for dim in names:
        trees = trees.filter(F.col(_JOIN_KEYS[dim][0]).isNotNull())
    first = trees.orderBy(*order).limit(k)
    for dim, column in names.items():
        first = _attach(first, star, dim, column)
    return first.orderBy(*order)


def tallest_trees(star: Star, k: int = 10) -> DataFrame:
    """Report 1: the ``k`` tallest measured trees with all four dimension names.

    A tree without a park or a neighbourhood is not listed.
    """
    first = _attach_to_first(
        star.fact.filter(F.col("altura").isNotNull()).select("cod_num", "altura", "n_parque", "n_barrio", "n_distrito", "cod_especie"),
        star,
        k,
        [F.desc("altura"), F.asc("cod_num")],
        species="nombre_comun",
        park="nombre_parque",
        neighbourhood="nombre_barrio",
        district="nombre_distrito",
    )
    return first.select("nombre_comun", "altura", "nombre_parque", "nombre_barrio", "nombre_distrito")


def district_mean_size(star: Star) -> DataFrame:
    """Report 3: per district id, all trees and the mean height and girth of the measured ones."""
    trees = star.counted()
    sums = _per(
        trees,
        "n_distrito",
        h_sum=total(trees, "altura"),
        h_n=count_known(trees, "altura"),
        g_sum=total(trees, "perimetro"),
        g_n=count_known(trees, "perimetro"),
    )
    return (
        _attach(sums, star, "district", "nombre_distrito")
        .select(
            F.col("n_distrito").alias("num_distrito"),
            "nombre_distrito",
            F.col("n").alias("num_arboles"),
            m.exact_ratio("h_sum", "h_n", numerator_scale=2, result=MEAN).alias("altura_media"),
            m.exact_ratio("g_sum", "g_n", numerator_scale=2, result=MEAN).alias("perimetro_medio"),
        )
        .orderBy(F.col("altura_media").desc_nulls_last(), F.asc("num_distrito"))
    )


def height_bands_by_district(star: Star) -> DataFrame:
    """Report 8: trees per district name and height band; unmeasured trees are ``SIN_DATO``."""
    banded = _per(with_band(star.counted()), "n_distrito", "categoria_altura")
    return (
        _attach(banded, star, "district", "nombre_distrito")
        .groupBy("nombre_distrito", "categoria_altura")
        .agg(F.sum("n").alias("num_arboles"))
        .orderBy(F.asc("nombre_distrito"), m.band_position("categoria_altura"))
    )


def band_leaders(star: Star) -> DataFrame:
    """Report 9: per height band, the neighbourhood name with most trees and its share.

    Unlike report 8, an unmeasured tree counts in the tallest band, and only
    trees with a neighbourhood count.
    """
    tallest = HEIGHT_BANDS[-1]
    banded = _per(
        with_band(star.counted().filter(F.col("n_barrio").isNotNull()), null_label=tallest),
        "n_barrio",
        "categoria_altura",
    )
    per_name = (
        _attach(banded, star, "neighbourhood", "nombre_barrio")
        .groupBy("categoria_altura", "nombre_barrio")
        .agg(F.sum("n").alias("num_arboles"))
    )
    by_band = Window.partitionBy("categoria_altura")
    return (
        per_name.withColumn("total_categoria", F.sum("num_arboles").over(by_band))
        .withColumn(
            "_rank",
            F.row_number().over(by_band.orderBy(F.desc("num_arboles"), F.col("nombre_barrio").asc_nulls_last())),
        )
        .filter(F.col("_rank") == 1)
        .select(
            "categoria_altura",
            "nombre_barrio",
            "num_arboles",
            "total_categoria",
            m.percent_of("num_arboles", "total_categoria").alias("pct_en_categoria"),
        )
        .orderBy(m.band_position("categoria_altura"))
    )


def _species_mean(star: Star, measure: str, count_name: str, mean_name: str, min_trees: int, k: int) -> DataFrame:
    trees = star.counted()
    sums = _per(trees, "cod_especie", s=total(trees, measure), c=count_known(trees, measure)).filter("c > 0")
    return (
        _attach(sums, star, "species", "nombre_comun", "nombre_cientifico")
        .groupBy("nombre_comun", "nombre_cientifico")
        .agg(F.sum("c").alias(count_name), F.sum("s").alias("s"))
        .filter(F.col(count_name) >= min_trees)
        .select(
            "nombre_comun",
            "nombre_cientifico",
            count_name,
            m.exact_ratio("s", count_name, numerator_scale=2, result=MEAN).alias(mean_name),
        )
        .orderBy(F.desc(mean_name), *_asc("nombre_comun", "nombre_cientifico"))
        .limit(k)
    )


def tallest_species(star: Star, min_trees: int = 50, k: int = 10) -> DataFrame:
    """Report 18: species names with the greatest mean height among those with ``min_trees`` measured trees."""
    return _species_mean(star, "altura", "arboles_totales", "altura_media", min_trees, k)


def thickest_species(star: Star, min_trees: int = 50, k: int = 10) -> DataFrame:
    """Report 19: species names with the greatest mean girth among those with ``min_trees`` measured trees."""
    return _species_mean(star, "perimetro", "n", "perimetro_medio", min_trees, k)


# --- Biodiversity ------------------------------------------------------------------


def dominant_species(star: Star) -> DataFrame:
    """Report 7: each district id's most common species code and its share.

    Counts by (district id, species code), ranks within the district (ties
    to the lower code) and only then attaches the names.
    """
    counts = _per(star.counted(), "n_distrito", "cod_especie")
    by_district = Window.partitionBy("n_distrito")
    leaders = (
        counts.withColumn("total", F.sum("n").over(by_district))
        .withColumn("_rank", F.row_number().over(by_district.orderBy(F.desc("n"), F.asc("cod_especie"))))
        .filter(F.col("_rank") == 1)
    )
    named = _attach(_attach(leaders, star, "district", "nombre_distrito"), star, "species", "nombre_comun")
    return named.select(
        "nombre_distrito",
        "nombre_comun",
        F.col("n").alias("arboles_especie"),
        F.col("total").alias("total_arboles_distrito"),
        m.percent_of("n", "total").alias("porcentaje_arbol"),
        "n_distrito",
    ).orderBy(F.desc("porcentaje_arbol"), F.asc("n_distrito")).drop("n_distrito")


def species_richness(star: Star) -> DataFrame:
    """Report 17: per district name, trees and the exact number of distinct species codes."""
    pairs = _attach(_per(star.counted(), "n_distrito", "cod_especie"), star, "district", "nombre_distrito")
    return (
        pairs.groupBy("nombre_distrito")
        .agg(F.sum("n").alias("total_arboles"), F.countDistinct("cod_especie").alias("especies_distintas"))
        .orderBy(F.desc("especies_distintas"), F.asc("nombre_distrito"))
    )


def leaf_type_mix(star: Star) -> DataFrame:
    """Report 20: each leaf type's share of a district name's trees; a null leaf type is its own group."""
    pairs = _per(star.counted(), "n_distrito", "cod_especie")
    named = _attach(_attach(pairs, star, "district", "nombre_distrito"), star, "species", "tipo_hoja")
    grouped = named.groupBy("nombre_distrito", "tipo_hoja").agg(F.sum("n").alias("num_arboles"))
    return grouped.withColumn(
        "pct_en_distrito",
        m.percent_of("num_arboles", F.sum("num_arboles").over(Window.partitionBy("nombre_distrito"))),
    ).orderBy(F.asc("nombre_distrito"), F.desc("pct_en_distrito"), F.col("tipo_hoja").asc_nulls_last())


# --- Safety and maintenance ----------------------------------------------------------


def risk_counts(trees: DataFrame) -> DataFrame:
    """Per ``n_distrito``, the trees ``n`` and those at high fall risk ``h``."""
    return _per(trees, "n_distrito", h=count_trees(trees, F.col("riesgo_caida") == HIGH_RISK))


def _risk_by_district_name(counts: DataFrame, star: Star) -> DataFrame:
    return (
        _attach(counts, star, "district", "nombre_distrito")
        .groupBy("nombre_distrito")
        .agg(F.sum("n").alias("total_arboles"), F.sum("h").alias("num_riesgo_alto"))
    )


def high_risk_by_district(star: Star) -> DataFrame:
    """Report 10: per district name, trees and the number and share at high fall risk.

    The share is over all trees, including those with no risk recorded.
    """
    return district_risk_report(risk_counts(star.counted()), star)


def district_risk_report(counts: DataFrame, star: Star) -> DataFrame:
    """Report 10 from ``risk_counts``."""
    return (
        _risk_by_district_name(counts, star)
        .withColumn("pct_riesgo_alto", m.percent_of("num_riesgo_alto", "total_arboles"))
        .orderBy(F.desc("pct_riesgo_alto"), F.desc("num_riesgo_alto"), F.asc("nombre_distrito"))
    )


def districts_above_city_risk(star: Star) -> DataFrame:
    """Report 25: district names whose high-risk share is strictly above the city's.

    The city share is over all trees, not a mean of district shares, and the
    comparison is exact (cross-multiplied) before any rounding.  The city
    totals are summed from the per-name counts, one row per district name,
    so the fact is scanned once.
    """
    per_name = _risk_by_district_name(risk_counts(star.counted()), star)
    city = per_name.agg(F.sum("total_arboles").alias("city_n"), F.sum("num_riesgo_alto").alias("city_h"))
    wide = "decimal(20,0)"
    return (
        per_name.crossJoin(F.broadcast(city))
        .filter(
            F.col("num_riesgo_alto").cast(wide) * F.col("city_n").cast(wide)
            > F.col("city_h").cast(wide) * F.col("total_arboles").cast(wide)
        )
        .select(
            "nombre_distrito",
            "total_arboles",
            "num_riesgo_alto",
            m.percent_of("num_riesgo_alto", "total_arboles").alias("pct_riesgo_alto"),
            m.percent_of("city_h", "city_n").alias("media_ciudad_pct_riesgo_alto"),
        )
        .orderBy(F.desc("pct_riesgo_alto"), F.desc("num_riesgo_alto"), F.asc("nombre_distrito"))
    )


def intervention_priority(star: Star, k: int = 50) -> DataFrame:
    """Report 11: work list of the ``k`` most urgent medium and high risk trees in parks.

    Score = risk points + health points + 1 if pruning is needed (see
    ``priority_score``); a dead tree gets no health points and a tree
    outside a park or neighbourhood is not listed.  Ties go to the oldest
    pruning date, undated last, then the tree id.
    """
    trees = star.fact.filter(F.col("riesgo_caida").isin(HIGH_RISK, "MEDIO"))
    first = _attach_to_first(
        trees.withColumn("score_prioridad", m.priority_score()),
        star,
        k,
        [F.desc("score_prioridad"), F.col("fecha_ultima_poda").asc_nulls_last(), F.asc("cod_num")],
        neighbourhood="nombre_barrio",
        park="nombre_parque",
        species="nombre_comun",
    )
    return first.select(
        "cod_num",
        "nombre_barrio",
        "nombre_parque",
        "nombre_comun",
        "altura",
        "perimetro",
        "estado_sanitario",
        "riesgo_caida",
        "necesidad_poda",
        "fecha_ultima_poda",
        "score_prioridad",
    )


def park_maintenance_cost(star: Star, k: int = 10) -> DataFrame:
    """Report 12: park names with the highest mean yearly upkeep per tree.

    Total upkeep counts a missing cost as 0; the mean skips missing costs
    and is null when a group has none.  No minimum size.
    """
    trees = star.counted().filter(F.col("n_parque").isNotNull())
    sums = _per(trees, "n_parque", s=total(trees, "coste"), c=count_known(trees, "coste"))
    return (
        _attach(sums, star, "park", "nombre_parque")
        .groupBy("nombre_parque")
        .agg(
            F.sum("n").alias("total_arboles"),
            F.coalesce(F.sum("s"), F.lit(0)).cast(TOTAL_MONEY).alias("coste_total"),
            F.sum("s").alias("s"),
            F.sum("c").alias("c"),
        )
        .select(
            "nombre_parque",
            "total_arboles",
            "coste_total",
            m.exact_ratio("s", "c", numerator_scale=2, result=MEAN).alias("coste_medio"),
        )
        .orderBy(F.col("coste_medio").desc_nulls_last(), *_asc("nombre_parque"))
        .limit(k)
    )


def riskiest_species(star: Star, min_trees: int = 80, k: int = 15) -> DataFrame:
    """Report 21: species names with the highest high-risk share, among those with ``min_trees`` trees."""
    trees = star.counted()
    counts = _per(trees, "cod_especie", h=count_trees(trees, F.col("riesgo_caida") == HIGH_RISK))
    named = _attach(counts, star, "species", "nombre_comun", "nombre_cientifico")
    return (
        named.groupBy("nombre_comun", "nombre_cientifico")
        .agg(F.sum("n").alias("total"), F.sum("h").alias("num_riesgo_alto"))
        .filter(F.col("total") >= min_trees)
        .withColumn("pct_riesgo_alto", m.percent_of("num_riesgo_alto", "total"))
        .orderBy(F.desc("pct_riesgo_alto"), F.desc("num_riesgo_alto"), *_asc("nombre_comun", "nombre_cientifico"))
        .limit(k)
    )


# --- Public and pet health ----------------------------------------------------------


def top_allergenic_species(star: Star, level: int = 3, k: int = 10) -> DataFrame:
    """Report 13: the ``k`` most numerous species names at allergen level ``level`` exactly."""
    species = star.species.filter(F.col("nivel_alergenico") == level)
    counts = _per(star.counted(), "cod_especie")
    named = counts.join(
        species.select(
            F.col("codigo_especie").alias("cod_especie"), "nombre_comun", "nombre_cientifico", "nivel_alergenico"
        ),
        "cod_especie",
    )
    return (
        named.groupBy("nombre_comun", "nombre_cientifico", "nivel_alergenico")
        .agg(F.sum("n").alias("num_arboles"))
        .orderBy(F.desc("num_arboles"), *_asc("nombre_comun", "nombre_cientifico"))
        .limit(k)
    )


def top_toxic_species(star: Star, k: int = 10) -> DataFrame:
    """Report 16: the ``k`` most numerous species names toxic to pets."""
    species = star.species.filter(F.col("toxicidad_mascotas") == TOXIC)
    counts = _per(star.counted(), "cod_especie")
    named = counts.join(
        species.select(F.col("codigo_especie").alias("cod_especie"), "nombre_comun", "nombre_cientifico"),
        "cod_especie",
    )
    return (
        named.groupBy("nombre_comun", "nombre_cientifico")
        .agg(F.sum("n").alias("num_arboles"))
        .orderBy(F.desc("num_arboles"), *_asc("nombre_comun", "nombre_cientifico"))
        .limit(k)
    )


def _park_share(star: Star, species_pred: Column, hits: str, pct: str, min_trees: int, k: int) -> DataFrame:
    pairs = _per(star.counted().filter(F.col("n_parque").isNotNull()), "n_parque", "cod_especie")
    species = star.species.select(F.col("codigo_especie").alias("cod_especie"), species_pred.alias("_hit"))
    named = _attach(pairs.join(species, "cod_especie"), star, "park", "nombre_parque")
    return (
        named.groupBy("nombre_parque")
        .agg(F.sum("n").alias("total_arboles"), F.sum(F.when(F.col("_hit"), F.col("n")).otherwise(0)).alias(hits))
        .filter(F.col("total_arboles") >= min_trees)
        .withColumn(pct, m.percent_of(hits, "total_arboles"))
        .orderBy(F.desc(pct), F.desc(hits), *_asc("nombre_parque"))
        .limit(k)
    )


def allergenic_parks(star: Star, min_level: int = 2, min_trees: int = 50, k: int = 10) -> DataFrame:
    """Report 14: park names with the largest share of trees at allergen level ``min_level`` or more."""
    return _park_share(
        star,
        F.coalesce(F.col("nivel_alergenico") >= min_level, F.lit(False)),
        "alergenicos_altos",
        "pct_alergenicos_altos",
        min_trees,
        k,
    )


def pet_toxic_parks(star: Star, min_trees: int = 50, k: int = 10) -> DataFrame:
    """Report 15: park names with the largest share of trees toxic to pets."""
    return _park_share(
        star,
        F.coalesce(F.col("toxicidad_mascotas") == TOXIC, F.lit(False)),
        "num_toxicos",
        "pct_toxicos",
        min_trees,
        k,
    )


REPORTS = {
    "tallest_trees": tallest_trees,
    "trees_per_district": trees_per_district,
    "district_mean_size": district_mean_size,
    "top_neighbourhoods": top_neighbourhoods,
    "top_parks": top_parks,
    "dominant_species": dominant_species,
    "height_bands_by_district": height_bands_by_district,
    "band_leaders": band_leaders,
    "high_risk_by_district": high_risk_by_district,
    "intervention_priority": intervention_priority,
    "park_maintenance_cost": park_maintenance_cost,
    "top_allergenic_species": top_allergenic_species,
    "allergenic_parks": allergenic_parks,
    "pet_toxic_parks": pet_toxic_parks,
    "top_toxic_species": top_toxic_species,
    "species_richness": species_richness,
    "tallest_species": tallest_species,
    "thickest_species": thickest_species,
    "leaf_type_mix": leaf_type_mix,
    "riskiest_species": riskiest_species,
    "park_density": park_density,
    "trees_per_1000_residents": trees_per_1000_residents,
    "trees_per_km2": trees_per_km2,
    "districts_above_city_risk": districts_above_city_risk,
}
"""The reports, by name, in the analysts' numbering order."""
