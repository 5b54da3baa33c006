"""Integrity checks over the raw inputs, re-expressed as jobs that list violations.

Parquet tables accept what a database's constraints would refuse, so each
constraint of the star schema becomes a check that returns one row per
violation: ``(table_name, rule, row_key)``, where ``row_key`` is the
violating row's first column as text.  Every raw record counts (repeats and
superseded deliveries included); repeated violations are reported once.

Row-level rules of a table are evaluated together in one projection over one
scan (see ``arboreal.operators.rules``); key uniqueness needs a grouping by
the key, combined map side so a hot key is reduced before the shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arboreal.functions.measures import fits_decimal
from arboreal.operators.lookups import flag_references, found
from arboreal.operators.rules import Rule, outside, violation_rows, with_violations
from arboreal.schema import (
    ENUM_DOMAINS,
    RAW_DISTRICTS,
    RAW_KEYS,
    RAW_NEIGHBOURHOODS,
    RAW_PARKS,
    RAW_SPECIES,
    RAW_TREES,
    REQUIRED_COLUMNS,
    ROW_KEY_COLUMN,
    TEXT_LENGTHS,
    VIOLATION_SCHEMA,
)
from arboreal.sources.raw import RawInputs

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _rows(raw: RawInputs, rules_of: Callable[[str], list[Rule]]) -> DataFrame:
    """Violations of row-level rules in every raw table, each reported once."""
    parts = []
    for table, df in raw.by_name().items():
        rules = rules_of(table)
        if rules:
            checked = with_violations(df, rules)
            parts.append(violation_rows(checked, table, F.col(ROW_KEY_COLUMN[table])))
    return _union(raw, parts).distinct()


def _union(raw: RawInputs, parts: list[DataFrame]) -> DataFrame:
    if not parts:
        return raw.trees.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_rules(table: str) -> list[Rule]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS.get(table, ())]


def range_rules(table: str) -> list[Rule]:
    """The schema's nine CHECK constraints; bounds are inclusive and null passes.

    Areas and populations are checked as stored, i.e. after rounding to the
    declared number of places.
    """
    area = F.round(F.col("superficie_km2"), 2)
    population = F.round(F.col("poblacion").cast("double"), 0)
    return {
        RAW_SPECIES: [("ck_especie_nivel_alergenico", ~F.col("nivel_alergenico").between(0, 3))],
        RAW_DISTRICTS: [("ck_distrito_superficie", area < 0), ("ck_distrito_poblacion", population < 0)],
        RAW_NEIGHBOURHOODS: [("ck_barrio_superficie", area < 0), ("ck_barrio_poblacion", population < 0)],
        RAW_PARKS: [("ck_parque_dimension", F.round(F.col("dimension_ha"), 2) < 0)],
        RAW_TREES: [
            ("ck_fact_necesidad_poda", ~F.col("necesidad_poda").isin(0, 1)),
            ("ck_fact_edad_arbol", ~F.col("edad_arbol").between(0, 200)),
            ("ck_fact_coste", F.col("coste_mantenimiento") < 0),
        ],
    }.get(table, [])


def enum_rules(table: str) -> list[Rule]:
    """Labels outside their domain, ignoring case; the empty string is outside every domain."""
    return [(f"enum:{c}", outside(F.col(c), domain)) for (t, c), domain in ENUM_DOMAINS.items() if t == table]


def type_rules(table: str) -> list[Rule]:
    """Values that do not fit the star's declared column types."""
    rules = [(f"type:{c}", F.char_length(c) > n) for (t, c), n in TEXT_LENGTHS.items() if t == table]
    if table in (RAW_DISTRICTS, RAW_NEIGHBOURHOODS):
        population = F.round(F.col("poblacion").cast("double"), 0)
        rules += [
            ("type:poblacion", F.isnan(population) | (population > INT_MAX) | (population < INT_MIN)),
            ("type:superficie_km2", ~fits_decimal(F.col("superficie_km2"), 7, 2)),
        ]
    if table == RAW_PARKS:
        rules.append(("type:dimension_ha", ~fits_decimal(F.col("dimension_ha"), 10, 2)))
    return rules


def check_not_null(raw: RawInputs) -> DataFrame:
    """Raw rows missing a value the schema requires."""
    return _rows(raw, not_null_rules)


def check_ranges(raw: RawInputs) -> DataFrame:
    """Raw rows breaking one of the schema's nine value rules."""
    return _rows(raw, range_rules)


def check_enums(raw: RawInputs) -> DataFrame:
    """Raw rows whose labels fall outside their fixed domains."""
    return _rows(raw, enum_rules)


def check_types(raw: RawInputs) -> DataFrame:
    """Raw values that do not fit the declared column types."""
    return _rows(raw, type_rules)


def check_primary_keys(raw: RawInputs) -> DataFrame:
    """Key values held by two or more rows that differ in some column.

    Exact repeats are not violations.  Per key, the smallest and the largest
    row (as structs) are kept; they differ exactly when two distinct rows
    share the key.  Both are combined map side, so a key repeated by a third
    of the table reaches the reduce side as one row per map task.
    """
    parts = []
    for table, df in raw.by_name().items():
        key = list(RAW_KEYS[table])
        row = F.struct(*df.columns)
        dup = (
            df.groupBy(*key)
            .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .filter(~F.col("_lo").eqNullSafe(F.col("_hi")))
        )
        parts.append(
            dup.select(
                F.lit(table).alias("table_name"),
                F.lit("primary_key").alias("rule"),
                F.col(ROW_KEY_COLUMN[table]).cast("string").alias("row_key"),
            )
        )
    return _union(raw, parts).distinct()


def check_foreign_keys(raw: RawInputs) -> DataFrame:
    """Tree records pointing to a district, neighbourhood, park or species that does not exist.

    Looked up against the raw reference files; species codes compare without
    regard to case (white space still matters).  One scan of the feed with
    four left joins to the (small, broadcast-planned) key sets.
    """
    return foreign_key_violations(raw.trees, raw).distinct()


def _reference_checks(records: DataFrame, raw: RawInputs) -> tuple[DataFrame, list[Rule]]:
    """Tree records with their references looked up, and the rules that find the missing ones."""
    trees = records.withColumn("_code", F.upper("cod_especie"))
    refs = [
        (raw.districts, F.col("num_dto"), "n_distrito", "_d"),
        (raw.neighbourhoods, F.col("num_barrio"), "n_barrio", "_b"),
        (raw.parks, F.col("num_parque"), "n_parque", "_p"),
        (raw.species, F.upper("codigo_especie"), "_code", "_s"),
    ]
    rules = [
        (f"foreign_key:{'cod_especie' if fk == '_code' else fk}", F.col(fk).isNotNull() & F.col(found(alias)).isNull())
        for _, _, fk, alias in refs
    ]
    return flag_references(trees, refs, "cod_num"), rules


def foreign_key_violations(records: DataFrame, raw: RawInputs) -> DataFrame:
    """Foreign-key violations of tree records, which may be a stream, before de-duplication."""
    return violation_rows(with_violations(*_reference_checks(records, raw)), RAW_TREES, F.col("cod_num"))


def tree_record_violations(records: DataFrame, raw: RawInputs) -> DataFrame:
    """Every row-level and reference violation of tree records, which may be a stream.

    Key uniqueness is not checked here: records sharing a tree id and a
    delivery time are copies of each other by the feed's own guarantee.  All
    rules are checked together: a streamed batch is read again for each use.
    """
    rules = not_null_rules(RAW_TREES) + range_rules(RAW_TREES) + enum_rules(RAW_TREES) + type_rules(RAW_TREES)
    trees, reference_rules = _reference_checks(records, raw)
    return violation_rows(with_violations(trees, rules + reference_rules), RAW_TREES, F.col("cod_num"))


def validate_star(raw: RawInputs) -> DataFrame:
    """Every violation of every check over all raw inputs, each row once.

    The rules on single rows are checked together, in one pass over each table.
    """
    row_rules = _rows(raw, lambda t: not_null_rules(t) + range_rules(t) + enum_rules(t) + type_rules(t))
    return row_rules.unionByName(foreign_key_violations(raw.trees, raw)).unionByName(check_primary_keys(raw)).distinct()


def quarantine_summary(violations: DataFrame) -> DataFrame:
    """(table_name, rule, violations, keys): counts per rule for the data steward.

    ``keys`` counts distinct row keys, a null key counting as one value.
    """
    return violations.groupBy("table_name", "rule").agg(
        F.count("*").alias("violations"),
        (F.countDistinct("row_key") + F.max(F.when(F.col("row_key").isNull(), 1).otherwise(0))).alias("keys"),
    )


class IntegrityError(Exception):
    """Raised when a load finds integrity violations."""


def enforce(violations: DataFrame, quarantine_path: str | None = None) -> None:
    """Writes the violations to the quarantine (if given) and fails when there are any."""
    if quarantine_path is not None:
        violations.write.mode("overwrite").parquet(quarantine_path)
        violations = violations.sparkSession.read.parquet(quarantine_path)
    if not violations.isEmpty():
        raise IntegrityError(f"integrity violations found; see {quarantine_path or 'the violation rows'}")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, num_rows, num_nulls, num_distinct) for every raw column.

    Distinct counts are exact and compare values as typed (so 1.50 equals 1.5).
    Each column is grouped on its own, so a task holds the values of one column
    and not those of whole rows.
    """
    parts = []
    for table, df in tables.items():
        for c in df.columns:
            values = df.groupBy(F.col(c).alias("value")).agg(F.count("*").alias("n"))
            parts.append(
                values.agg(
                    F.coalesce(F.sum("n"), F.lit(0)).alias("num_rows"),
                    F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("num_nulls"),
                    F.count("value").alias("num_distinct"),
                ).select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "num_rows", "num_nulls", "num_distinct")
            )
    return functools.reduce(DataFrame.unionByName, parts)
