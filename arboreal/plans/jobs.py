"""Whole-database jobs: the nightly rebuild, the cleaning publish and the report publish.

Each job writes through a ``StarStore``: dimensions before the fact, the
uncleaned fact backed up before cleaning, and every table published as a
complete snapshot before readers are switched to it.  Steps are versioned by
a run id, so rerunning a stopped job with the same id reuses the snapshots
that were already complete and produces the same tables.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arboreal.operators.cleaning import clean_inventory
from arboreal.operators.corrections import CorrectionResult
from arboreal.plans.reports import REPORTS
from arboreal.plans.star import Star, load_dimensions
from arboreal.plans.summary import summarise
from arboreal.schema import DIM_DISTRICT, DIM_NEIGHBOURHOOD, DIM_PARK, DIM_SPECIES, FACT, QUARANTINE
from arboreal.sources.dimensions import LoadResult
from arboreal.sources.inventory import Dimensions, load_inventory
from arboreal.sources.raw import RawInputs
from arboreal.sources.storage import StarStore, back_up_once

ORPHANS, VIOLATION_TABLE, VALIDATION_STATUS = "correction_orphans", "violations", "validation_status"
SUMMARY = "fact_summary"


def quarantine_rows(rejected: DataFrame) -> DataFrame:
    """One row per rejected input row or tree, with the sorted list of rules it broke."""
    return rejected.groupBy("table_name", "row_key").agg(F.array_sort(F.collect_set("rule")).alias("rules"))


def publish_load(store: StarStore, table: str, result: LoadResult) -> DataFrame:
    """Publishes a load's rejected rows as the quarantine, then its accepted rows as ``table``, and returns these read back."""
    store.publish(QUARANTINE, quarantine_rows(result.rejected))
    return store.publish(table, result.accepted)


def publish_by_id(store: StarStore, fact: DataFrame) -> DataFrame:
    """Publishes the fact with each file holding one range of tree ids, in order, and returns it read back.

    A filter on a tree's id then reads one part of one file and skips the others.
    """
    return store.publish(FACT, fact.repartitionByRange("cod_num").sortWithinPartitions("cod_num"))


def publish_corrections(store: StarStore, result: CorrectionResult) -> DataFrame:
    """Publishes the corrections set aside, then the corrected fact, and returns the fact read back."""
    store.publish(ORPHANS, result.orphans)
    return store.publish(FACT, result.fact)


def publish_validation(store: StarStore, violations: DataFrame) -> DataFrame:
    """Publishes the violations and whether there are any, and returns the violations read back.

    The table ``validation_status`` has one row (violations, passed), so a
    scheduler can stop the steps that need a valid star.
    """
    found = store.publish(VIOLATION_TABLE, violations)
    store.publish(VALIDATION_STATUS, found.agg(F.count("*").alias("violations")).withColumn("passed", F.col("violations") == 0))
    return found


def clean_and_publish(store: StarStore, backup_path: str, version: str | None = None) -> DataFrame:
    """Backs up the published fact, cleans it and publishes the cleaned snapshot.

    The backup is written first and never overwritten; the cleaned fact is a
    new snapshot, and the table is switched to it only once it is complete,
    so a failure leaves the previous snapshot readable.
    """
    loaded = store.read(FACT)
    back_up_once(loaded, backup_path)
    return store.publish(FACT, clean_inventory(loaded), f"{version}-cleaned" if version else None)


def publish_star(store: StarStore, star: Star, version: str | None = None) -> Star:
    """Publishes the five tables of a star and returns the star read back from the store."""
    for table, df in star.tables().items():
        store.publish(table, df, version)
    return Star(
        fact=store.read(FACT),
        species=store.read(DIM_SPECIES),
        districts=store.read(DIM_DISTRICT),
        neighbourhoods=store.read(DIM_NEIGHBOURHOOD),
        parks=store.read(DIM_PARK),
    )


def publish_reports(store: StarStore, star: Star, version: str | None = None) -> DataFrame:
    """Writes each of the twenty-four reports to its own table, in its stated order.

    ``star`` should be a published snapshot (see ``publish_star``) so that
    all reports read the same data; the reports only read it.  The fact is
    read three times: for its summary, which most reports are made from, and
    for the two lists of single trees.  Returns (report_name, row_count) read
    from the published tables.
    """
    star = replace(star, summary=store.publish(SUMMARY, summarise(star.fact), version))
    counts = []
    for name, report in REPORTS.items():
        table = f"report_{name}"
        store.publish(table, report(star).coalesce(1), version)
        counts.append(store.read(table).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("report_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def rebuild_tree_database(store: StarStore, raw: RawInputs, backup_root: str, run_id: str | None = None) -> DataFrame:
    """The nightly job: reset, create, load dimensions, load and back up the fact, clean, publish.

    The fact is validated against the published dimensions, so the star is
    consistent with what readers see.  Returns (table_name, row_count) of
    the published tables, ``quarantine`` counting one row per rejected input
    row or tree.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    store.reset()
    store.create_star_tables()
    species, districts, neighbourhoods, parks = load_dimensions(raw)
    for table, result in (
        (DIM_DISTRICT, districts),
        (DIM_NEIGHBOURHOOD, neighbourhoods),
        (DIM_SPECIES, species),
        (DIM_PARK, parks),
    ):
        store.publish(table, result.accepted, run_id)
    dims = Dimensions(
        species=store.read(DIM_SPECIES),
        districts=store.read(DIM_DISTRICT),
        neighbourhoods=store.read(DIM_NEIGHBOURHOOD),
        parks=store.read(DIM_PARK),
    )
    trees = load_inventory(raw.trees, dims)
    rejected = districts.rejected
    for r in (neighbourhoods.rejected, parks.rejected, species.rejected, trees.rejected):
        rejected = rejected.unionByName(r)
    store.publish(QUARANTINE, quarantine_rows(rejected), run_id)
    store.publish(FACT, trees.accepted, f"{run_id}-loaded")
    clean_and_publish(store, f"{backup_root.rstrip('/')}/{run_id}", run_id)
    counts = [
        store.read(t).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in (DIM_DISTRICT, DIM_NEIGHBOURHOOD, DIM_SPECIES, DIM_PARK, FACT, QUARANTINE)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
