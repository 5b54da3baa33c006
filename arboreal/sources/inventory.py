"""Loader of the raw tree feed into the tree fact.

The feed delivers a tree again whenever the field team updates it, repeats
some records verbatim, and lets some records arrive weeks late.  The fact
holds one row per tree: the record with the latest delivery time, its labels
upper-cased, provided it passes every integrity rule of the schema.  A tree
whose latest record breaks a rule is rejected as a whole, even if an older
record was valid, and is quarantined with every rule it broke.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arboreal.operators.lookups import flag_references, found
from arboreal.operators.rules import outside, passing, violation_rows, with_violations
from arboreal.schema import FACT_COLUMNS, HEALTH_STATES, RAW_TREES, RISK_LEVELS
from arboreal.sources.dimensions import LoadResult

_LATEST = "_latest"


@dataclass(frozen=True)
class Dimensions:
    """The four loaded dimensions a tree may refer to."""

    species: DataFrame
    districts: DataFrame
    neighbourhoods: DataFrame
    parks: DataFrame


def latest_records(
    records: DataFrame, key: str | Sequence[str] = "cod_num", order: str = "cargado_en"
) -> DataFrame:
    """One row per ``key`` (a column or several): the record with the greatest ``order``.

    In batch this is ``row_number() = 1`` over the key, which Spark plans as
    a partial group limit before the shuffle and a final one after it: each
    map task keeps one record per key, so a tree delivered or repeated a
    million times reaches the shuffle as one row per map task and no reduce
    task receives a hot key's records.  A stream, where such windows are not
    available, keeps ``max(struct(order, ...))`` per key in its state store.
    Records sharing (key, order) are copies; should they differ, the
    remaining columns, compared in order, pick the same record both ways
    (the greatest, nulls lowest).
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in records.columns if c not in (*keys, order)]
    if records.isStreaming:
        return (
            records.groupBy(*keys)
            .agg(F.max(F.struct(order, *others)).alias(_LATEST))
            .select(*keys, *[F.col(f"{_LATEST}.{c}").alias(c) for c in [order, *others]])
            .select(*records.columns)
        )
    newest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in [order, *others]])
    return (
        records.withColumn(_LATEST, F.row_number().over(newest_first))
        .filter(F.col(_LATEST) == 1)
        .drop(_LATEST)
    )


def one_per_delivery(records: DataFrame) -> DataFrame:
    """One record per tree and delivery time: repeats are dropped in the map tasks already."""
    # The same order as for a tree's latest record, should records of one moment differ.
    return latest_records(records, ["cod_num", "cargado_en"], "n_parque")


def conform_labels(trees: DataFrame) -> DataFrame:
    """Upper-cases the species code and the two label columns (case carries no meaning)."""
    return trees.withColumns({c: F.upper(c) for c in ("cod_especie", "estado_sanitario", "riesgo_caida")})


def with_references(trees: DataFrame, dims: Dimensions) -> DataFrame:
    """Adds one flag per reference, true when the referenced member exists.

    Dimensions are small next to the fact, so Catalyst plans these as
    broadcast hash joins whenever its size estimate of a dimension is below
    the broadcast threshold, and as shuffle joins otherwise (with null keys
    spread, see ``flag_references``); no hint forces a broadcast of a table
    whose size is not known.
    """
    return flag_references(
        trees,
        [
            (dims.species, F.col("codigo_especie"), "cod_especie", "_sp"),
            (dims.districts, F.col("num_distrito"), "n_distrito", "_ds"),
            (dims.neighbourhoods, F.col("num_barrio"), "n_barrio", "_nb"),
            (dims.parks, F.col("num_parque"), "n_parque", "_pk"),
        ],
        "cod_num",
    )


def tree_rules() -> list[tuple[str, Column]]:
    """Rules a tree's latest record must pass, after its labels are conformed."""

    def missing(alias: str, fact_key: str) -> Column:
        return F.col(fact_key).isNotNull() & F.col(found(alias)).isNull()

    return [
        ("not_null:n_distrito", F.col("n_distrito").isNull()),
        ("not_null:cod_especie", F.col("cod_especie").isNull()),
        ("type:cod_especie", F.char_length("cod_especie") > 10),
        ("foreign_key:cod_especie", missing("_sp", "cod_especie")),
        ("foreign_key:n_distrito", missing("_ds", "n_distrito")),
        ("foreign_key:n_barrio", missing("_nb", "n_barrio")),
        ("foreign_key:n_parque", missing("_pk", "n_parque")),
        ("ck_fact_edad_arbol", ~F.col("edad_arbol").between(0, 200)),
        ("ck_fact_necesidad_poda", ~F.col("necesidad_poda").isin(0, 1)),
        ("ck_fact_coste", F.col("coste_mantenimiento") < 0),
        ("enum:estado_sanitario", outside(F.col("estado_sanitario"), HEALTH_STATES)),
        ("enum:riesgo_caida", outside(F.col("riesgo_caida"), RISK_LEVELS)),
    ]


def validate_trees(latest: DataFrame, dims: Dimensions) -> LoadResult:
    """Splits conformed latest records into accepted fact rows and violations."""
    checked = with_violations(with_references(latest, dims), tree_rules())
    accepted = passing(checked).select(*FACT_COLUMNS)
    return LoadResult(accepted, violation_rows(checked, RAW_TREES, F.col("cod_num")))


def load_inventory(raw_trees: DataFrame, dims: Dimensions) -> LoadResult:
    """Raw tree feed → tree fact (one accepted row per tree) and quarantined trees.

    Measures are not changed here; cleaning is a separate step.
    """
    return validate_trees(conform_labels(latest_records(raw_trees.select(*FACT_COLUMNS))), dims)


def inventory_as_of(raw_trees: DataFrame, dims: Dimensions, as_of) -> LoadResult:
    """The tree fact as it stood at ``as_of``: the load over records delivered by then.

    The time filter reaches the Parquet scan, so row groups delivered later
    are skipped by their statistics.
    """
    return load_inventory(raw_trees.filter(F.col("cargado_en") <= F.lit(as_of)), dims)
