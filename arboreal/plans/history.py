"""How the inventory changed over time: reports over the fact as it stood at each quarter end.

The fact at the end of a quarter is what the load would have produced from
the records delivered by then: each tree's latest record, accepted only if
it passes every rule and is not an impossible measurement.  Rebuilding the
fact once per quarter would read the feed once per quarter; instead the
feed is read once:

1. Each tree's records are reduced to its latest record per delivery
   quarter (limited to one record per key on the map side, like the load
   itself), so no tree has more rows than there are quarters, however
   often it is delivered.
2. Each reduced record holds from its quarter until the tree's next
   delivery quarter.  It adds one tree to its species (and one high-risk
   tree, if so) when it starts and removes it when it ends.
3. These +1/-1 events are summed per (species, quarter), and a running sum
   over each species' quarters gives the counts at every quarter end.

Every window runs over one tree's or one species' quarters, so no task
holds more rows than there are quarters, whatever the skew of trees or
species.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arboreal.functions import measures as m
from arboreal.operators.rules import VIOLATIONS, with_violations
from arboreal.plans.maintenance import overdue
from arboreal.schema import FACT_COLUMNS, PERCENT
from arboreal.sources.inventory import Dimensions, conform_labels, latest_records, tree_rules, with_references

HIGH_RISK = "ALTO"
_Q = "_quarter"


def quarter_states(raw_trees: DataFrame, dims: Dimensions) -> DataFrame:
    """(cod_num, quarter start, next delivery quarter, species, park, district, accepted, high risk, overdue pruning).

    One row per tree and delivery quarter.

    A row's state holds from its quarter up to, not including, the next
    quarter in which the tree was delivered again (null: up to now).
    Records without a delivery time were never delivered by any quarter end
    and are left out.
    """
    records = (
        raw_trees.select(*FACT_COLUMNS)
        .filter(F.col("cargado_en").isNotNull())
        .withColumn(_Q, F.trunc(m.utc_day("cargado_en"), "quarter"))
    )
    latest = conform_labels(latest_records(records, key=["cod_num", _Q]))
    checked = with_violations(with_references(latest, dims), tree_rules())
    tree_quarters = Window.partitionBy("cod_num").orderBy(_Q)
    return checked.select(
        "cod_num",
        F.col(_Q).alias("quarter"),
        F.lead(_Q).over(tree_quarters).alias("next_quarter"),
        "cod_especie",
        "n_parque",
        "n_distrito",
        ((F.size(VIOLATIONS) == 0) & ~m.impossible_measure()).alias("accepted"),
        F.coalesce(F.col("riesgo_caida") == HIGH_RISK, F.lit(False)).alias("high_risk"),
        F.coalesce(overdue(), F.lit(False)).alias("overdue"),
    )


def _risk_trend(
    raw_trees: DataFrame,
    dims: Dimensions,
    key: str,
    names: DataFrame,
    flag: str = "high_risk",
    flagged: str = "num_riesgo_alto",
    share: str = "pct_riesgo_alto",
) -> DataFrame:
    """Quarter-end counts per member ``key`` of the fact, and of its trees with state ``flag``.

    ``names`` maps ``key`` to the member's name columns; ``flagged`` and
    ``share`` name the flagged count and its percentage.

    Trees whose ``key`` is null (no park, say) belong to no member and are
    dropped before any aggregate, so they never gather in one task.
    """
    states = quarter_states(raw_trees, dims)
    high = F.col(flag).cast("int")
    step = F.struct(F.col("quarter").alias("q"), F.lit(1).alias("dn"), high.alias("dh"))
    stop = F.struct(F.col("next_quarter").alias("q"), F.lit(-1).alias("dn"), (-high).alias("dh"))
    events = (
        states.filter(F.col("accepted") & F.col(key).isNotNull())
        .select(key, F.explode(F.array(step, stop)).alias("e"))
        .filter(F.col("e.q").isNotNull())
        .groupBy(key, F.col("e.q").alias("q"))
        .agg(F.sum("e.dn").alias("dn"), F.sum("e.dh").alias("dh"))
    )
    # The feed's last delivery quarter, from a one-column scan rather than a second pass over the states.
    last_quarter = raw_trees.agg(F.trunc(m.utc_day(F.max("cargado_en")), "quarter").alias("last_q"))
    grid = (
        events.groupBy(key)
        .agg(F.min("q").alias("first_q"))
        .crossJoin(F.broadcast(last_quarter))
        .select(key, F.explode(F.sequence("first_q", "last_q", F.expr("INTERVAL 3 MONTHS"))).alias("q"))
    )
    so_far = Window.partitionBy(key).orderBy("q").rowsBetween(Window.unboundedPreceding, 0)
    counts = (
        grid.join(events, [key, "q"], "left")
        .select(
            key,
            "q",
            F.sum(F.coalesce("dn", F.lit(0))).over(so_far).alias("num_arboles"),
            F.sum(F.coalesce("dh", F.lit(0))).over(so_far).alias(flagged),
        )
        .withColumn(share, m.percent_of(flagged, "num_arboles"))
    )
    by_quarter = Window.partitionBy(key).orderBy("q")
    name_columns = [c for c in names.columns if c != key]
    return (
        counts.withColumn(
            "cambio_pct", (F.col(share) - F.lag(share).over(by_quarter)).cast(PERCENT)
        )
        .filter(F.col("num_arboles") > 0)
        .join(names, key)
        .select(
            key,
            *name_columns,
            F.date_sub(F.add_months("q", 3), 1).alias("fin_trimestre"),
            "num_arboles",
            flagged,
            share,
            "cambio_pct",
        )
        .orderBy(key, "fin_trimestre")
    )


def species_risk_trend(raw_trees: DataFrame, dims: Dimensions) -> DataFrame:
    """Per species and quarter end: trees in the fact, high fall-risk trees, their share and its change.

    Quarters run from the species' first accepted tree to the last quarter
    with any delivery; quarters in which the species has no tree are left
    out.  ``cambio_pct`` is the change of the share since the quarter
    before, null when the species had no tree then.  Ordered by species
    code and quarter end.
    """
    names = dims.species.select(F.col("codigo_especie").alias("cod_especie"), "nombre_comun")
    return _risk_trend(raw_trees, dims, "cod_especie", names)


def park_risk_trend(raw_trees: DataFrame, dims: Dimensions) -> DataFrame:
    """Per park and quarter end: trees in the fact, high fall-risk trees, their share and its change.

    The same figures as ``species_risk_trend``, by park id, for scheduling
    inspections where risk grows.  Trees outside any park are not counted.
    Ordered by park id and quarter end.
    """
    names = dims.parks.select(F.col("num_parque").alias("n_parque"), "nombre_parque")
    return _risk_trend(raw_trees, dims, "n_parque", names).withColumnRenamed("n_parque", "num_parque")


def district_pruning_trend(raw_trees: DataFrame, dims: Dimensions) -> DataFrame:
    """Per district and quarter end: trees in the fact, trees overdue for pruning, their share and its change.

    Overdue is the pruning backlog's rule (needs pruning, last pruned over
    two years before the record's delivery, or never), applied to the fact
    as it stood at each quarter end, to see whether the crews keep up.
    Ordered by district id and quarter end.
    """
    names = dims.districts.select(F.col("num_distrito").alias("n_distrito"), "nombre_distrito")
    return _risk_trend(
        raw_trees, dims, "n_distrito", names, flag="overdue", flagged="arboles_pendientes", share="pct_pendientes"
    ).withColumnRenamed("n_distrito", "num_distrito")
