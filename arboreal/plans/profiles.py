"""One-row-per-member summaries of the star, for dashboards and data stewards.

Unlike the reports, which group by names, these group by ids and codes, so
namesakes stay apart.  Each reads the fact once: a partial aggregate by the
fact's own keys (and the species code where a species attribute is needed)
reduces it map side, and the dimension attributes are joined to the reduced
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arboreal.functions import measures as m
from arboreal.plans.star import Star
from arboreal.plans.summary import count_trees
from arboreal.schema import MEAN, RATE, TOTAL_MONEY

HIGH_RISK = "ALTO"
TOXIC = "TOXICO"


def _measure_sums(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum("altura").alias("h_sum"),
        F.count("altura").alias("h_n"),
        F.sum("perimetro").alias("g_sum"),
        F.count("perimetro").alias("g_n"),
        F.count(F.when(F.col("riesgo_caida") == HIGH_RISK, 1)).alias("high"),
    )


def _means() -> list:
    return [
        m.exact_ratio("h_sum", "h_n", numerator_scale=2, result=MEAN).alias("altura_media"),
        m.exact_ratio("g_sum", "g_n", numerator_scale=2, result=MEAN).alias("perimetro_medio"),
    ]


def district_dashboard(star: Star) -> DataFrame:
    """Per district id with trees: count, mean size, high-risk share, species richness and densities.

    Densities are null when the district's population or area is null or zero.
    """
    pairs = _measure_sums(star.fact, "n_distrito", "cod_especie")
    per = pairs.groupBy("n_distrito").agg(
        *[F.sum(c).alias(c) for c in ("n", "h_sum", "h_n", "g_sum", "g_n", "high")],
        F.count("cod_especie").alias("especies_distintas"),
    )
    d = star.districts.select(F.col("num_distrito").alias("n_distrito"), "nombre_distrito", "poblacion", "superficie_km2")
    return per.join(d, "n_distrito").select(
        F.col("n_distrito").alias("num_distrito"),
        "nombre_distrito",
        F.col("n").alias("num_arboles"),
        *_means(),
        F.col("high").alias("num_riesgo_alto"),
        m.percent_of("high", "n").alias("pct_riesgo_alto"),
        "especies_distintas",
        m.exact_ratio("n", "poblacion", factor=1000, result=RATE).alias("arboles_por_1000_hab"),
        m.exact_ratio("n", "superficie_km2", denominator_scale=2, result=RATE).alias("arboles_por_km2"),
    )


def species_profile(star: Star) -> DataFrame:
    """Per species code with trees: count, mean size, high-risk share and the species' attributes."""
    per = _measure_sums(star.fact, "cod_especie")
    e = star.species.select(
        F.col("codigo_especie").alias("cod_especie"), "nombre_comun", "nivel_alergenico", "toxicidad_mascotas", "tipo_hoja"
    )
    return per.join(e, "cod_especie").select(
        F.col("cod_especie").alias("codigo_especie"),
        "nombre_comun",
        F.col("n").alias("num_arboles"),
        *_means(),
        m.percent_of("high", "n").alias("pct_riesgo_alto"),
        "nivel_alergenico",
        "toxicidad_mascotas",
        "tipo_hoja",
    )


def park_profile(star: Star) -> DataFrame:
    """Per park id with trees: count, density, upkeep, and allergen and pet-toxicity shares."""
    pairs = (
        star.fact.filter(F.col("n_parque").isNotNull())
        .groupBy("n_parque", "cod_especie")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.coalesce(F.col("coste_mantenimiento"), F.lit(0))).alias("total"),
            F.sum("coste_mantenimiento").alias("s"),
            F.count("coste_mantenimiento").alias("c"),
        )
    )
    e = star.species.select(
        F.col("codigo_especie").alias("cod_especie"),
        F.coalesce(F.col("nivel_alergenico") >= 2, F.lit(False)).alias("_allergenic"),
        F.coalesce(F.col("toxicidad_mascotas") == TOXIC, F.lit(False)).alias("_toxic"),
    )
    per = (
        pairs.join(e, "cod_especie")
        .groupBy("n_parque")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.sum("s").alias("s"),
            F.sum("c").alias("c"),
            F.sum(F.when(F.col("_allergenic"), F.col("n")).otherwise(0)).alias("allergenic"),
            F.sum(F.when(F.col("_toxic"), F.col("n")).otherwise(0)).alias("toxic"),
        )
    )
    p = star.parks.select(F.col("num_parque").alias("n_parque"), "nombre_parque", "dimension_ha")
    return per.join(p, "n_parque").select(
        F.col("n_parque").alias("num_parque"),
        "nombre_parque",
        F.col("n").alias("num_arboles"),
        m.exact_ratio("n", "dimension_ha", denominator_scale=2, result=RATE).alias("arboles_por_ha"),
        F.col("total").cast(TOTAL_MONEY).alias("coste_total"),
        m.exact_ratio("s", "c", numerator_scale=2, result=MEAN).alias("coste_medio"),
        m.percent_of("allergenic", "n").alias("pct_alergenicos_altos"),
        m.percent_of("toxic", "n").alias("pct_toxicos"),
    )


def neighbourhood_density(star: Star) -> DataFrame:
    """Per neighbourhood id with trees: trees per 1000 residents and per km2 (null without a denominator)."""
    per = star.fact.filter(F.col("n_barrio").isNotNull()).groupBy("n_barrio").agg(F.count("*").alias("n"))
    b = star.neighbourhoods.select(F.col("num_barrio").alias("n_barrio"), "nombre_barrio", "poblacion", "superficie_km2")
    return per.join(b, "n_barrio").select(
        F.col("n_barrio").alias("num_barrio"),
        "nombre_barrio",
        F.col("n").alias("num_arboles"),
        m.exact_ratio("n", "poblacion", factor=1000, result=RATE).alias("arboles_por_1000_hab"),
        m.exact_ratio("n", "superficie_km2", denominator_scale=2, result=RATE).alias("arboles_por_km2"),
    )


def approx_species_richness(star: Star, relative_error: float = 0.02) -> DataFrame:
    """Per district name: exact tree count and an estimate of distinct species.

    The estimate is a HyperLogLog++ sketch merged map side; its size does not
    grow with the number of trees, so the grouping never holds a district's
    species set.  A relative standard error of 2% keeps estimates well within
    10% of the exact count.
    """
    d = star.districts.select(F.col("num_distrito").alias("n_distrito"), "nombre_distrito")
    return (
        star.fact.select("n_distrito", "cod_especie")
        .join(d, "n_distrito")
        .groupBy("nombre_distrito")
        .agg(
            F.count("*").alias("total_arboles"),
            F.approx_count_distinct("cod_especie", rsd=relative_error).cast("double").alias("especies_aprox"),
        )
    )


def dimension_coverage(star: Star) -> DataFrame:
    """(dimension, member_key, member_name): loaded members no tree refers to."""
    fact = star.fact
    parts = []
    for label, dim, key, name, fk in (
        ("distrito", star.districts, "num_distrito", "nombre_distrito", "n_distrito"),
        ("barrio", star.neighbourhoods, "num_barrio", "nombre_barrio", "n_barrio"),
        ("parque", star.parks, "num_parque", "nombre_parque", "n_parque"),
        ("especie", star.species, "codigo_especie", "nombre_comun", "cod_especie"),
    ):
        used = fact.select(F.col(fk).alias(key)).filter(F.col(key).isNotNull()).distinct()
        parts.append(
            dim.join(used, key, "left_anti").select(
                F.lit(label).alias("dimension"),
                F.col(key).cast("string").alias("member_key"),
                F.col(name).alias("member_name"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_tables(star: Star, n: int = 20) -> DataFrame:
    """(table_name, row_key): the ``n`` smallest keys of each star table.

    Ids order as numbers and species codes by character codes.  Each preview
    is a top-``n`` (no full sort).
    """
    parts = []
    for table, df in star.tables().items():
        key = {
            "dim_distrito": "num_distrito",
            "dim_barrio": "num_barrio",
            "dim_parque": "num_parque",
            "dim_especie": "codigo_especie",
            "fact_arbol": "cod_num",
        }[table]
        parts.append(
            df.select(key).orderBy(F.asc(key)).limit(n).select(
                F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pest_exposure(star: Star) -> DataFrame:
    """What a pest of each tree genus would hit: its share of the city, and of the district that depends on it most.

    The genus is the first word of the scientific name.  Trees without one
    give no row but count in all totals.  Shares are compared exactly before
    rounding; ties go to the lower district id.
    """
    trees = star.counted()
    counts = trees.groupBy("n_distrito", "cod_especie").agg(count_trees(trees).alias("n"))
    genus = F.upper(F.regexp_extract("nombre_cientifico", r"^\s*(\S+)", 1))
    species = star.species.select(F.col("codigo_especie").alias("cod_especie"), F.when(genus != "", genus).alias("genero"))
    named = counts.join(species, "cod_especie", "left")
    totals = named.groupBy("n_distrito").agg(F.sum("n").alias("total"))
    city = totals.agg(F.sum("total").alias("city"))
    per_genus = named.where("genero is not null").groupBy("genero").agg(F.countDistinct("cod_especie").alias("num_especies"), F.sum("n").alias("num_arboles"))
    shares = named.where("genero is not null").groupBy("genero", "n_distrito").agg(F.sum("n").alias("n")).join(totals, "n_distrito")
    # Twenty decimal places tell any two different shares of up to ten billion trees apart.
    share = (F.col("n").cast("decimal(18,0)") / F.col("total").cast("decimal(19,0)")).alias("share")
    most = F.max_by(F.struct("n_distrito", "n", "total"), F.struct(share, -F.col("n_distrito"))).alias("most")
    districts = star.districts.select(F.col("num_distrito"), "nombre_distrito")
    return (
        per_genus.join(shares.groupBy("genero").agg(most), "genero")
        .crossJoin(F.broadcast(city))
        .select(
            "genero",
            "num_especies",
            "num_arboles",
            m.percent_of("num_arboles", "city").alias("pct_ciudad"),
            F.col("most.n_distrito").alias("num_distrito"),
            m.percent_of("most.n", "most.total").alias("pct_distrito"),
        )
        .join(districts, "num_distrito")
        .select("genero", "num_especies", "num_arboles", "pct_ciudad", "num_distrito", "nombre_distrito", "pct_distrito")
    )
