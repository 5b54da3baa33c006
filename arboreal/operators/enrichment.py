"""Filling missing tree, species and area attributes by generating rules.

The inventory's field data leaves attributes empty that the reports need:
age, health, fall risk, pruning, upkeep, allergen level, pet toxicity, leaf
type, and the areas and populations of neighbourhoods and parks.  Each rule
below derives a missing value from the attributes that are present (a thick
tree is old, a tall tree in poor health is at risk, a tree at risk needs
pruning and costs more), with a per-tree pseudo-random draw from a hash of
its id where the evidence leaves a choice.  Values already present are
never changed, the same input always gives the same output, and every rule
is a column expression, so enrichment is one narrow pass over each table.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboreal.functions.measures import utc_day
from arboreal.operators.sampling import unit_hash
from arboreal.plans.star import Star
from arboreal.schema import FACT_COLUMNS, FACT_SCHEMA, MONEY, PARK_AREA, SMALL_AREA
from arboreal.sources.inventory import Dimensions

# Trunk girth grows by about 2.5 cm a year; height by about a third of a metre.
GIRTH_CM_PER_YEAR = 2.5
HEIGHT_M_PER_YEAR = 0.33
MAX_AGE = 200
# Parks hold about 100 trees per hectare.
TREES_PER_HECTARE = 100


def _draw(salt: int) -> Column:
    return unit_hash("cod_num", seed=salt)


def _age() -> Column:
    by_girth = F.col("perimetro") / F.lit(GIRTH_CM_PER_YEAR)
    by_height = F.col("altura") / F.lit(HEIGHT_M_PER_YEAR)
    estimate = F.coalesce(by_girth, by_height, F.lit(5) + _draw(1) * 60)
    return F.least(F.greatest(F.round(estimate), F.lit(1)), F.lit(MAX_AGE)).cast("smallint")


def _health(age: Column) -> Column:
    # Older trees are more often in poor health.
    u = _draw(2) - F.when(age > 100, 0.10).otherwise(0.0)
    return F.when(u < 0.03, "SECO").when(u < 0.10, "MALO").when(u < 0.30, "REGULAR").otherwise("SANO")


def _risk(health: Column) -> Column:
    poor = health.isin("MALO", "SECO")
    tall = F.coalesce(F.col("altura"), F.lit(0)) >= 15
    return F.when(poor & tall, "ALTO").when(poor | (F.coalesce(F.col("altura"), F.lit(0)) >= 20), "MEDIO").otherwise("BAJO")


def _pruning(health: Column, risk: Column) -> Column:
    return F.when(risk.isin("ALTO", "MEDIO") | health.isin("MALO", "SECO"), 1).otherwise(0).cast("tinyint")


def _last_pruning(pruning: Column) -> Column:
    # A tree that needs pruning was pruned longer ago.
    days = F.when(pruning == 1, F.lit(730) + _draw(3) * 1460).otherwise(_draw(3) * 730)
    return F.date_sub(utc_day("cargado_en"), days.cast("int"))


def _cost(risk: Column, pruning: Column) -> Column:
    base = F.lit(20) + F.coalesce(F.col("altura"), F.lit(8)) * F.lit(4)
    extra = F.when(risk == "ALTO", 50).when(risk == "MEDIO", 25).otherwise(0) + F.when(pruning == 1, 30).otherwise(0)
    return F.round(base + extra, 2).cast(MONEY)


def enrich_trees(fact: DataFrame) -> DataFrame:
    """Fills missing age, health, risk, pruning need, last pruning date and upkeep of each tree."""
    age = F.coalesce(F.col("edad_arbol"), _age())
    out = fact.withColumn("edad_arbol", age)
    health = F.coalesce(F.col("estado_sanitario"), _health(F.col("edad_arbol")))
    out = out.withColumn("estado_sanitario", health)
    out = out.withColumn("riesgo_caida", F.coalesce(F.col("riesgo_caida"), _risk(F.col("estado_sanitario"))))
    out = out.withColumn(
        "necesidad_poda",
        F.coalesce(F.col("necesidad_poda"), _pruning(F.col("estado_sanitario"), F.col("riesgo_caida"))),
    )
    out = out.withColumn("fecha_ultima_poda", F.coalesce(F.col("fecha_ultima_poda"), _last_pruning(F.col("necesidad_poda"))))
    out = out.withColumn(
        "coste_mantenimiento",
        F.coalesce(F.col("coste_mantenimiento"), _cost(F.col("riesgo_caida"), F.col("necesidad_poda"))),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields])


def enrich_species(species: DataFrame) -> DataFrame:
    """Fills missing pollination, allergen level, pet toxicity and leaf type of each species.

    Wind-pollinated species release the most pollen, so the allergen level
    follows the pollination mode when it is missing.
    """
    u = unit_hash("codigo_especie", seed=4)
    pollination = F.coalesce(
        F.col("polinizacion"), F.when(u < 0.5, "VIENTO").when(u < 0.85, "INSECTOS").otherwise("MIXTA")
    )
    out = species.withColumn("polinizacion", pollination)
    allergen = F.when(F.col("polinizacion") == "VIENTO", 3).when(F.col("polinizacion") == "MIXTA", 2).otherwise(1)
    return out.withColumns(
        {
            "nivel_alergenico": F.coalesce(F.col("nivel_alergenico"), allergen).cast("tinyint"),
            "toxicidad_mascotas": F.coalesce(F.col("toxicidad_mascotas"), F.lit("NO_REPORTADO")),
            "tipo_hoja": F.coalesce(F.col("tipo_hoja"), F.lit("DESCONOCIDA")),
        }
    )


def enrich_neighbourhoods(neighbourhoods: DataFrame, districts: DataFrame) -> DataFrame:
    """Fills a neighbourhood's missing area and population with an equal share of its district's.

    A neighbourhood id's leading digits are its district id (``num_barrio``
    divided by ten); when the district has no figure either, the value stays
    missing.
    """
    counts = neighbourhoods.groupBy((F.col("num_barrio") / 10).cast("long").alias("_d")).agg(F.count("*").alias("_n"))
    d = districts.select(F.col("num_distrito").alias("_d"), F.col("superficie_km2").alias("_a"), F.col("poblacion").alias("_p"))
    shares = counts.join(d, "_d")
    joined = neighbourhoods.withColumn("_d", (F.col("num_barrio") / 10).cast("long")).join(shares, "_d", "left")
    return joined.select(
        "num_barrio",
        "nombre_barrio",
        F.coalesce(F.col("superficie_km2"), F.round(F.col("_a") / F.col("_n"), 2)).cast(SMALL_AREA).alias("superficie_km2"),
        F.coalesce(F.col("poblacion"), F.round(F.col("_p") / F.col("_n")).cast("int")).alias("poblacion"),
    )


def enrich_districts(districts: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Fills a district's missing area and population with the sums over its neighbourhoods."""
    sums = neighbourhoods.groupBy((F.col("num_barrio") / 10).cast("long").alias("num_distrito")).agg(
        F.sum("superficie_km2").alias("_a"), F.sum("poblacion").alias("_p")
    )
    joined = districts.join(sums, "num_distrito", "left")
    return joined.select(
        "num_distrito",
        "nombre_distrito",
        F.coalesce(F.col("superficie_km2"), F.col("_a")).cast(SMALL_AREA).alias("superficie_km2"),
        F.coalesce(F.col("poblacion"), F.col("_p")).cast("int").alias("poblacion"),
    )


def enrich_parks(parks: DataFrame, fact: DataFrame) -> DataFrame:
    """Fills a park's missing area from its number of trees (at a typical planting density)."""
    counts = fact.filter(F.col("n_parque").isNotNull()).groupBy(F.col("n_parque").alias("num_parque")).agg(F.count("*").alias("_n"))
    estimate = F.greatest(F.round(F.col("_n") / F.lit(TREES_PER_HECTARE), 2), F.lit(Decimal("0.01")))
    return parks.join(counts, "num_parque", "left").select(
        "num_parque",
        "nombre_parque",
        F.coalesce(F.col("dimension_ha"), estimate).cast(PARK_AREA).alias("dimension_ha"),
    )


def enrich_star(star: Star) -> Star:
    """The star with every missing attribute a rule can derive filled in."""
    return Star(
        fact=enrich_trees(star.fact).select(*FACT_COLUMNS),
        species=enrich_species(star.species),
        districts=enrich_districts(star.districts, star.neighbourhoods),
        neighbourhoods=enrich_neighbourhoods(star.neighbourhoods, star.districts),
        parks=enrich_parks(star.parks, star.fact),
    )


# --- Completed reference tables ---------------------------------------------------------

# Members that stand for "unassigned": they have no area or residents to complete.
UNASSIGNED_DISTRICT, UNASSIGNED_NEIGHBOURHOOD = 99, 992


@dataclass(frozen=True)
class Completed:
    """A dimension before and after its missing attributes were generated."""

    table_name: str
    key: str
    attributes: tuple[str, ...]
    loaded: DataFrame
    completed: DataFrame

    def values(self) -> DataFrame:
        """(table_name, row_key, attribute, valor, generado), one row per member and attribute."""
        before = self.loaded.select(self.key, *[F.col(a).isNull().alias(f"_{a}") for a in self.attributes])
        each = [
            F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("valor"), (F.col(f"_{a}") & F.col(a).isNotNull()).alias("generado"))
            for a in self.attributes
        ]
        rows = self.completed.join(before, self.key).select(F.col(self.key).cast("string").alias("row_key"), F.explode(F.array(*each)).alias("v"))
        return rows.select(F.lit(self.table_name).alias("table_name"), "row_key", "v.*")


def _filled(table: DataFrame, key: str, estimates: dict[str, tuple[Column, int]], unassigned: int | None = None) -> DataFrame:
    """Fills null numbers by their estimate, else by the table's median, else by a given number; all above zero."""
    names = list(estimates)
    medians = table.agg(*[F.median(F.when(F.col(c) > 0, F.col(c))).alias(f"_{c}") for c in names])
    columns = {}
    for c, (estimate, otherwise) in estimates.items():
        kind = table.schema[c].dataType
        guesses = [F.when(g.cast(kind) > 0, g.cast(kind)) for g in (estimate, F.col(f"_{c}"), F.lit(otherwise))]
        guess = F.coalesce(*guesses)
        if unassigned is not None:
            guess = F.when(F.col(key) != unassigned, guess)
        columns[c] = F.coalesce(F.col(c), guess).cast(kind)
    # One row of medians.
    return table.crossJoin(F.broadcast(medians)).withColumns(columns).drop(*[f"_{c}" for c in names])


def complete_dimensions(dims: Dimensions) -> list[Completed]:
    """The four reference tables with every attribute filled that the sources lack.

    A neighbourhood gets an equal share of its district's area and residents,
    a district the sum of its neighbourhoods, a park the median area.  Where
    that gives nothing above zero, the median of the table is taken.  Loaded
    values stay, also zeros, and so do the nulls of the unassigned district
    and neighbourhood.
    """
    size = ("superficie_km2", "poblacion")

    def estimated(table: DataFrame, enriched: DataFrame, key: str, unassigned: int) -> DataFrame:
        guesses = enriched.select(key, *[F.col(c).alias(f"_guess_{c}") for c in size])
        known = table.join(guesses, key)
        return _filled(known, key, {"superficie_km2": (F.col("_guess_superficie_km2"), 1), "poblacion": (F.col("_guess_poblacion"), 1000)}, unassigned).select(*table.columns)

    districts = estimated(dims.districts, enrich_districts(dims.districts, dims.neighbourhoods), "num_distrito", UNASSIGNED_DISTRICT)
    neighbourhoods = estimated(dims.neighbourhoods, enrich_neighbourhoods(dims.neighbourhoods, dims.districts), "num_barrio", UNASSIGNED_NEIGHBOURHOOD)
    parks = _filled(dims.parks, "num_parque", {"dimension_ha": (F.lit(None), 1)})
    return [
        Completed("especie", "codigo_especie", ("polinizacion", "nivel_alergenico", "toxicidad_mascotas", "tipo_hoja"), dims.species, enrich_species(dims.species)),
        Completed("distrito", "num_distrito", size, dims.districts, districts),
        Completed("barrio", "num_barrio", size, dims.neighbourhoods, neighbourhoods),
        Completed("parque", "num_parque", ("dimension_ha",), dims.parks, parks),
    ]
