"""Work for the field teams: overdue pruning, doubtful measures, and what to plant for dead trees.

A tree is in the backlog when its record says it needs pruning and its last
pruning happened more than ``years`` years before the day of that record's
delivery, or was never recorded.  Waiting time is measured from the
delivery, not from today, so rerunning the job on the same data gives the
same backlog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arboreal.functions.measures import utc_day
from arboreal.plans.star import Star
from arboreal.schema import TOTAL_MONEY


def overdue(years: int = 2) -> Column:
    """True when a fact row needs pruning and was last pruned over ``years`` years before its delivery, or never."""
    delivered_on = utc_day("cargado_en")
    pruned = F.col("fecha_ultima_poda")
    return (F.col("necesidad_poda") == 1) & (pruned.isNull() | (pruned < F.add_months(delivered_on, -12 * years)))


def _backlog_trees(star: Star, years: int) -> DataFrame:
    return star.fact.filter(overdue(years)).select(
        "cod_num",
        "n_distrito",
        "cod_especie",
        "fecha_ultima_poda",
        F.datediff(utc_day("cargado_en"), F.col("fecha_ultima_poda")).alias("dias_sin_poda"),
        "riesgo_caida",
        "coste_mantenimiento",
    )


def pruning_backlog(star: Star, years: int = 2) -> DataFrame:
    """One row per overdue tree: district, species, last pruning and days waited.

    Ordered by district id, then never-pruned trees first, then the oldest
    pruning first, then tree id.  The order is a global sort on the full key
    (range partitioned), so a district holding a third of all trees is still
    spread over many tasks; the filter runs in the scan stage and only the
    overdue trees reach the dimension joins.
    """
    districts = star.districts.select(F.col("num_distrito").alias("n_distrito"), "nombre_distrito")
    species = star.species.select(F.col("codigo_especie").alias("cod_especie"), "nombre_comun")
    return (
        _backlog_trees(star, years)
        .join(districts, "n_distrito")
        .join(species, "cod_especie")
        .select(
            F.col("n_distrito").alias("num_distrito"),
            "nombre_distrito",
            "cod_num",
            "cod_especie",
            "nombre_comun",
            "fecha_ultima_poda",
            "dias_sin_poda",
            "riesgo_caida",
        )
        .orderBy(
            F.asc("num_distrito"),
            F.col("fecha_ultima_poda").asc_nulls_first(),
            F.asc("cod_num"),
        )
    )


def pruning_backlog_by_district(star: Star, years: int = 2) -> DataFrame:
    """Per district: overdue trees, how many were never pruned, the oldest pruning and the cost.

    A partial aggregate by district id reduces the overdue trees map side;
    names are attached to the one-row-per-district result.  Districts with
    no overdue tree are left out.  Ordered by overdue trees, most first,
    then district id.
    """
    per_district = (
        _backlog_trees(star, years)
        .groupBy("n_distrito")
        .agg(
            F.count("*").alias("arboles_pendientes"),
            F.count(F.when(F.col("fecha_ultima_poda").isNull(), 1)).alias("nunca_podados"),
            F.min("fecha_ultima_poda").alias("poda_mas_antigua"),
            F.max("dias_sin_poda").alias("max_dias_sin_poda"),
            F.sum("coste_mantenimiento").cast(TOTAL_MONEY).alias("coste_pendiente"),
        )
    )
    districts = star.districts.select(F.col("num_distrito").alias("n_distrito"), "nombre_distrito")
    return (
        per_district.join(districts, "n_distrito")
        .select(
            F.col("n_distrito").alias("num_distrito"),
            "nombre_distrito",
            "arboles_pendientes",
            "nunca_podados",
            "poda_mas_antigua",
            "max_dias_sin_poda",
            "coste_pendiente",
        )
        .orderBy(F.desc("arboles_pendientes"), F.asc("num_distrito"))
    )


def measure_outliers(fact: DataFrame, min_values: int = 50) -> DataFrame:
    """One row per tree and measure that lies far outside the middle half of its species.

    The limits are three quartile ranges below the lower and above the upper
    quartile, interpolated between neighbouring values; a value on a limit is
    no outlier.  Species with fewer than ``min_values`` values of a measure
    are left out.  Quartiles are built from counts of distinct values, which
    two decimals keep few however many trees a species has, and are combined
    map side.
    """
    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(10,2)").alias("valor")) for c in ("altura", "perimetro")]
    values = fact.select("cod_num", "cod_especie", F.inline(F.array(*measures))).where("valor is not null")
    quartiles = F.percentile("valor", F.array(F.lit(0.25), F.lit(0.75))).alias("q")
    species = values.groupBy("cod_especie", "measure").agg(F.count("*").alias("n"), quartiles).where(F.col("n") >= min_values)
    low, high = (F.round(F.col("q")[i], 4).cast("decimal(12,4)") for i in (0, 1))
    limits = species.select(
        "cod_especie",
        "measure",
        (low - 3 * (high - low)).cast("decimal(14,4)").alias("limite_inferior"),
        (high + 3 * (high - low)).cast("decimal(14,4)").alias("limite_superior"),
    )
    outside = (F.col("valor") < F.col("limite_inferior")) | (F.col("valor") > F.col("limite_superior"))
    found = values.join(limits, ["cod_especie", "measure"]).where(outside)
    return found.select("cod_num", "cod_especie", "measure", "valor", "limite_inferior", "limite_superior")


def plan_replanting(star: Star) -> DataFrame:
    """Which species replace each district's dead trees, so that the mix of species evens out.

    Each new tree goes to the suitable species with the fewest trees in the
    district, new ones included, ties to the lower code.  Suitable are species
    that are hardly allergenic and not known to be toxic to pets, also those
    that the district lacks.  The result of this filling up is computed at
    once: the scarcest species all reach the same number, and what is left
    over goes to the lowest codes among them.
    """
    dead = F.col("estado_sanitario") == "SECO"
    counts = star.fact.groupBy("n_distrito", "cod_especie").agg(F.count_if(dead).alias("dead"), F.count_if(~F.coalesce(dead, F.lit(False))).alias("num_vivos"))
    districts = counts.groupBy("n_distrito").agg(F.sum("dead").alias("dead")).where("dead > 0")
    suitable = star.species.where("nivel_alergenico in (0, 1) and toxicidad_mascotas = 'NO_REPORTADO'").select(F.col("codigo_especie").alias("cod_especie"), "nombre_comun")
    # One row per district and suitable species: both tables are short and don't grow with the trees.
    pairs = districts.crossJoin(suitable).join(counts.select("n_distrito", "cod_especie", "num_vivos"), ["n_distrito", "cod_especie"], "left").na.fill(0, ["num_vivos"])
    scarcest = Window.partitionBy("n_distrito").orderBy("num_vivos", "cod_especie")
    filled = pairs.withColumns({"place": F.row_number().over(scarcest), "living": F.sum("num_vivos").over(scarcest.rowsBetween(Window.unboundedPreceding, 0))})
    # As long as raising all scarcer species to this one's number takes no more trees than there are.
    filled = filled.where(F.col("place") * F.col("num_vivos") - F.col("living") <= F.col("dead"))
    together = Window.partitionBy("n_distrito")
    filled = filled.withColumns({"species": F.count("*").over(together), "trees": F.col("dead") + F.sum("num_vivos").over(together)})
    left_over = F.row_number().over(together.orderBy("cod_especie")) <= F.col("trees") % F.col("species")
    planted = F.floor(F.col("trees") / F.col("species")) - F.col("num_vivos") + left_over.cast("int")
    names = star.districts.select(F.col("num_distrito").alias("n_distrito"), "nombre_distrito")
    return (
        filled.withColumn("num_plantar", planted.cast("bigint"))
        .where("num_plantar > 0")
        .join(names, "n_distrito")
        .select(F.col("n_distrito").alias("num_distrito"), "nombre_distrito", F.col("cod_especie").alias("codigo_especie"), "nombre_comun", "num_vivos", "num_plantar")
    )
