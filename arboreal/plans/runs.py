"""Runnable jobs: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the raw tables as ``<table>.parquet``.
Each function reads the raw tables, builds what its job needs (for the
reports, the cleaned star) and returns the job's result as a DataFrame.
Jobs that write return a read-back of what they wrote; they write under the
session's shared work folder (see ``arboreal.storage``).
"""

from __future__ import annotations

import functools
import uuid
from dataclasses import replace
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.operators import cleaning, quality
from arboreal.operators.corrections import apply_corrections
from arboreal.operators.enrichment import complete_dimensions, enrich_star
from arboreal.operators.sampling import sample_inventory
from arboreal.operators.versions import tree_history
from arboreal.functions.sql_functions import repaired_through_sql
from arboreal.plans import accounting, history, maintenance, profiles, reports
from arboreal.plans.jobs import (
    clean_and_publish,
    publish_by_id,
    publish_corrections,
    publish_load,
    publish_reports,
    publish_star,
    publish_validation,
    quarantine_rows,
    rebuild_tree_database,
)
from arboreal.plans.nightly import REPORT_CHANGES, TREE_CHANGES, NightlyInventory
from arboreal.plans.risk_model import estimate_fall_risk
from arboreal.plans.star import load_folder, star_from_folder
from arboreal.plans.summary import inventory_cube, summarise
from arboreal.schema import (
    CORRECTION_SCHEMA,
    DIM_DISTRICT,
    DIM_NEIGHBOURHOOD,
    DIM_PARK,
    DIM_SPECIES,
    FACT,
    RAW_CORRECTIONS,
    RAW_DISTRICTS,
    RAW_NEIGHBOURHOODS,
    RAW_PARKS,
    RAW_SPECIES,
    RAW_TREES,
)
from arboreal.sources.dimensions import load_districts, load_neighbourhoods, load_parks, load_species
from arboreal.sources.inventory import Dimensions, inventory_as_of
from arboreal.sources.open_data import OpenData, open_inventory
from arboreal.sources.raw import read_corrections, read_inputs, read_raw
from arboreal.sources.storage import StarStore, backup_fact, new_work_dir, write_clustered_fact
from arboreal.sources.stored_inventory import StoredInventory
from arboreal.sources.text_delivery import latest_delivered, load_text_delivery, read_text_delivery
from arboreal.streaming.feeds import (
    DistrictFigures,
    RiskAlerts,
    correction_log,
    corrected_fact,
    publish_after_each_batch,
    start_alert_stream,
    start_corrections_stream,
    start_inventory_stream,
    start_quarantine_stream,
    table_stream,
    violation_log,
)

# Moment the audit rebuild looks back to, and the start of the merged delivery batch.
AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
BATCH_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)

# First moment of the delivery that is taken back, and the first after it.
FAULTY_DELIVERY = datetime(2026, 1, 1, tzinfo=timezone.utc), datetime(2026, 4, 1, tzinfo=timezone.utc)


def run_tallest_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.tallest_trees(star_from_folder(spark, source_dir))


def run_trees_per_district(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.trees_per_district(star_from_folder(spark, source_dir))


def run_district_mean_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.district_mean_size(star_from_folder(spark, source_dir))


def run_top_neighbourhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_neighbourhoods(star_from_folder(spark, source_dir))


def run_top_parks(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_parks(star_from_folder(spark, source_dir))


def run_dominant_species(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.dominant_species(star_from_folder(spark, source_dir))


def run_height_bands_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.height_bands_by_district(star_from_folder(spark, source_dir))


def run_band_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.band_leaders(star_from_folder(spark, source_dir))


def run_high_risk_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.high_risk_by_district(star_from_folder(spark, source_dir))


def run_intervention_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.intervention_priority(star_from_folder(spark, source_dir))


def run_park_maintenance_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.park_maintenance_cost(star_from_folder(spark, source_dir))


def run_top_allergenic_species(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_allergenic_species(star_from_folder(spark, source_dir))


def run_allergenic_parks(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.allergenic_parks(star_from_folder(spark, source_dir))


def run_pet_toxic_parks(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pet_toxic_parks(star_from_folder(spark, source_dir))


def run_top_toxic_species(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_toxic_species(star_from_folder(spark, source_dir))


def run_species_richness(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.species_richness(star_from_folder(spark, source_dir))


def run_tallest_species(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.tallest_species(star_from_folder(spark, source_dir))


def run_thickest_species(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.thickest_species(star_from_folder(spark, source_dir))


def run_leaf_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.leaf_type_mix(star_from_folder(spark, source_dir))


def run_riskiest_species(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.riskiest_species(star_from_folder(spark, source_dir))


def run_park_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.park_density(star_from_folder(spark, source_dir))


def run_trees_per_1000_residents(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.trees_per_1000_residents(star_from_folder(spark, source_dir))


def run_trees_per_km2(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.trees_per_km2(star_from_folder(spark, source_dir))


def run_districts_above_city_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.districts_above_city_risk(star_from_folder(spark, source_dir))


# --- Loads ------------------------------------------------------------------------


def run_load_districts(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_load(_fresh_store(spark, "load"), DIM_DISTRICT, load_districts(read_raw(spark, source_dir, RAW_DISTRICTS)))


def run_load_neighbourhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_load(_fresh_store(spark, "load"), DIM_NEIGHBOURHOOD, load_neighbourhoods(read_raw(spark, source_dir, RAW_NEIGHBOURHOODS)))


def run_load_species(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_load(_fresh_store(spark, "load"), DIM_SPECIES, load_species(read_raw(spark, source_dir, RAW_SPECIES)))


def run_load_parks(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_load(_fresh_store(spark, "load"), DIM_PARK, load_parks(read_raw(spark, source_dir, RAW_PARKS)))


def run_load_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_load(_fresh_store(spark, "load"), FACT, load_folder(spark, source_dir).trees)


def load_text_folder(spark: SparkSession, delivery_dir: str, source_dir: str) -> DataFrame:
    """Loads a tree delivery of text files, with the reference tables of ``source_dir``, and returns the fact.

    The tables ``quarantine`` and ``unreadable`` get the rejected trees and
    the texts that could not be read.  The text is parsed once, into the table
    ``delivered``, and each tree's latest record is found once, for ``latest``.
    """
    store = _fresh_store(spark, "text_load")
    delivered = store.publish("delivered", read_text_delivery(spark, delivery_dir))
    latest = store.publish("latest", latest_delivered(delivered))
    result, unreadable = load_text_delivery(delivered, load_folder(spark, source_dir).dimensions(), latest)
    store.publish("unreadable", unreadable)
    return publish_load(store, FACT, result)


def run_inventory_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tree fact as it stood at the start of 2025 (UTC)."""
    loaded = load_folder(spark, source_dir)
    raw = read_raw(spark, source_dir, RAW_TREES)
    return inventory_as_of(raw, loaded.dimensions(), AS_OF).accepted


def run_merge_inventory_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the records delivered before mid-2025, merges the later ones as one delivery and returns the fact."""
    dims = load_folder(spark, source_dir).dimensions()
    raw = read_raw(spark, source_dir, RAW_TREES)
    before = F.col("cargado_en") < F.lit(BATCH_CUTOFF)
    stored = StoredInventory(spark, new_work_dir(spark, "merge"))
    stored.merge(raw.filter(before), dims, "stored")
    stored.merge(raw.filter(~before), dims, "batch")
    return stored.fact()


def run_tree_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every tree's dated versions as the history table and returns it."""
    dims = load_folder(spark, source_dir).dimensions()
    return _fresh_store(spark, "history").publish("historia_arbol", tree_history(read_raw(spark, source_dir, RAW_TREES), dims))


# --- Cleaning -----------------------------------------------------------------------


def run_repair_height(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.repair_height(load_folder(spark, source_dir).trees.accepted)


def run_repair_girth(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.repair_girth(load_folder(spark, source_dir).trees.accepted)


def run_drop_impossible(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.drop_impossible(load_folder(spark, source_dir).trees.accepted)


def run_normalize_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.normalize_measures(load_folder(spark, source_dir).trees.accepted)


def run_cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(load_folder(spark, source_dir).trees.accepted)


def _first_tree(fact: DataFrame):
    """The smallest tree id of a fact, as a scalar subquery (no value passes through the driver)."""
    return fact.agg(F.min("cod_num")).scalar()


def run_update_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets the girth of the tree with the smallest id to 5400.00 and publishes the fact as a new snapshot."""
    store = _fresh_store(spark, "update")
    fact = publish_by_id(store, star_from_folder(spark, source_dir).fact)
    return store.publish(FACT, cleaning.update_by_id(fact, _first_tree(fact), "perimetro", Decimal("5400.00")))


def run_lookup_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored record of the tree with the smallest id."""
    fact = publish_by_id(_fresh_store(spark, "lookup"), star_from_folder(spark, source_dir).fact)
    return cleaning.lookup_by_id(fact, _first_tree(fact))


def run_rank_by_girth(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.rank_by_girth(star_from_folder(spark, source_dir).fact)


# --- Corrections ---------------------------------------------------------------------


def run_apply_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = star_from_folder(spark, source_dir).fact
    return publish_corrections(_fresh_store(spark, "corrections"), apply_corrections(fact, read_corrections(spark, source_dir)))


def run_priority_after_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_from_folder(spark, source_dir)
    corrected = apply_corrections(star.fact, read_corrections(spark, source_dir)).fact
    return reports.intervention_priority(star.with_fact(corrected))


# --- Integrity checks ------------------------------------------------------------------


def run_check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(read_inputs(spark, source_dir))


def run_check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_primary_keys(read_inputs(spark, source_dir))


def run_check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(read_inputs(spark, source_dir))


def run_check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_ranges(read_inputs(spark, source_dir))


def run_check_enums(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_enums(read_inputs(spark, source_dir))


def run_check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_types(read_inputs(spark, source_dir))


def run_validate_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_validation(_fresh_store(spark, "validation"), quality.validate_star(read_inputs(spark, source_dir)))


def run_quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quarantine_summary(quality.validate_star(read_inputs(spark, source_dir)))


def run_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {t: read_raw(spark, source_dir, t) for t in (RAW_TREES, RAW_CORRECTIONS, RAW_SPECIES, RAW_DISTRICTS, RAW_NEIGHBOURHOODS, RAW_PARKS)}
    return quality.column_profile(tables)


# --- Profiles -----------------------------------------------------------------------------


def run_district_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.district_dashboard(star_from_folder(spark, source_dir))


def run_species_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.species_profile(star_from_folder(spark, source_dir))


def run_park_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.park_profile(star_from_folder(spark, source_dir))


def run_neighbourhood_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.neighbourhood_density(star_from_folder(spark, source_dir))


def run_approx_species_richness(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.approx_species_richness(star_from_folder(spark, source_dir))


def run_dimension_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.dimension_coverage(star_from_folder(spark, source_dir))


def run_preview_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.preview_tables(star_from_folder(spark, source_dir))


def run_inventory_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbers and sums of the trees for every combination of district, species, height band and fall risk."""
    return inventory_cube(summarise(star_from_folder(spark, source_dir).fact))


# --- Jobs that write -----------------------------------------------------------------------


def _fresh_store(spark: SparkSession, label: str) -> StarStore:
    root = new_work_dir(spark, label)
    store = StarStore(spark, f"arboreal_{uuid.uuid4().hex[:12]}", root)
    store.reset()
    return store


def run_backup_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backs up the loaded (uncleaned) fact to a new folder and returns the backup read back."""
    return backup_fact(load_folder(spark, source_dir).trees.accepted, new_work_dir(spark, "backup"))


def run_clean_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the loaded fact, backs it up, cleans it and returns the published cleaned snapshot."""
    store = _fresh_store(spark, "clean")
    store.publish(FACT, load_folder(spark, source_dir).trees.accepted)
    return clean_and_publish(store, f"{store.root}/backup")


def run_write_clustered_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_clustered_fact(star_from_folder(spark, source_dir).fact, new_work_dir(spark, "clustered"))


def run_repair_functions_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    return repaired_through_sql(load_folder(spark, source_dir).trees.accepted)


def run_publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the cleaned star once, then all twenty-four reports over that one snapshot."""
    store = _fresh_store(spark, "reports")
    star = publish_star(store, star_from_folder(spark, source_dir))
    return publish_reports(store, star)


def _two_nights(spark: SparkSession, source_dir: str, published: dict) -> NightlyInventory:
    """An inventory refreshed twice: with everything from before mid-2025, then with the rest."""
    dims = load_folder(spark, source_dir).dimensions()
    trees, corrections = read_raw(spark, source_dir, RAW_TREES), read_corrections(spark, source_dir)
    inventory = NightlyInventory(spark, new_work_dir(spark, "nightly"), published)
    cutoff = F.lit(BATCH_CUTOFF)
    inventory.refresh("before", trees.where(F.col("cargado_en") < cutoff), corrections.where(F.col("corregido_en") < cutoff), dims)
    inventory.refresh("since", trees.where(F.col("cargado_en") >= cutoff), corrections.where(F.col("corregido_en") >= cutoff), dims)
    return inventory


def run_nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each report changed by when everything delivered since mid-2025 was merged in one night."""
    return _two_nights(spark, source_dir, reports.REPORTS).read(REPORT_CHANGES)


def run_publish_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trees that changed when everything delivered since mid-2025 was merged in one night."""
    return _two_nights(spark, source_dir, {}).read(TREE_CHANGES)


def run_withdraw_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trees that change when the records delivered in the first quarter of 2026 are taken back."""
    stored = StoredInventory(spark, new_work_dir(spark, "withdraw"), every_record=True)
    stored.merge(read_raw(spark, source_dir, RAW_TREES), load_folder(spark, source_dir).dimensions(), "all")
    start, end = FAULTY_DELIVERY
    return stored.withdraw((F.col("cargado_en") >= F.lit(start)) & (F.col("cargado_en") < F.lit(end)), "first quarter of 2026")


def run_rebuild_tree_database(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_work_dir(spark, "rebuild")
    store = StarStore(spark, f"arboreal_{uuid.uuid4().hex[:12]}", root)
    return rebuild_tree_database(store, read_inputs(spark, source_dir), f"{root}/backup")


def run_export_open_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the cleaned inventory with all names as text files and returns them read back."""
    return OpenData(spark, new_work_dir(spark, "open-data")).publish(open_inventory(star_from_folder(spark, source_dir)))


def run_estimate_fall_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every tree's estimated probability of high fall risk, learned from the assessed trees."""
    return estimate_fall_risk(star_from_folder(spark, source_dir).fact)


# --- Streams -----------------------------------------------------------------------------------


def _stream_inventory(spark: SparkSession, source_dir: str, dims: Dimensions, label: str, hook=None) -> StoredInventory:
    """Streams the whole tree feed of ``source_dir`` into a stored inventory."""
    work = new_work_dir(spark, label)
    stored = StoredInventory(spark, work)
    feed = table_stream(spark, source_dir, RAW_TREES)
    start_inventory_stream(feed, dims, stored, f"{work}/checkpoint", on_batch=hook).awaitTermination()
    return stored


def run_stream_inventory_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tree fact after streaming the whole feed."""
    return _stream_inventory(spark, source_dir, load_folder(spark, source_dir).dimensions(), "stream-load").fact()


def _stream_report(spark: SparkSession, source_dir: str, label: str, report) -> DataFrame:
    store = _fresh_store(spark, label)
    dims = load_folder(spark, source_dir).dimensions()
    figures = DistrictFigures(spark, f"{store.root}/figures")
    hook = publish_after_each_batch(store, label, figures, lambda counts: report(counts, dims))
    _stream_inventory(spark, source_dir, dims, label, hook)
    return store.read(label)


def run_stream_trees_per_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-district tree counts, republished after every micro-batch of the feed; the last publish."""
    return _stream_report(spark, source_dir, "trees_per_district", reports.district_tree_report)


def run_stream_high_risk_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-district high-risk counts and shares, republished after every micro-batch; the last publish."""
    return _stream_report(spark, source_dir, "high_risk_by_district", reports.district_risk_report)


def run_stream_risk_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alerts in force after streaming the whole feed: records that raised a tree's fall risk to high."""
    work = new_work_dir(spark, "stream-alerts")
    alerts = RiskAlerts(spark, work)
    dims = load_folder(spark, source_dir).dimensions()
    start_alert_stream(table_stream(spark, source_dir, RAW_TREES), dims, alerts, f"{work}/checkpoint").awaitTermination()
    return alerts.read()


def run_stream_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine after streaming the whole feed through the record checks."""
    work = new_work_dir(spark, "stream-quarantine")
    quarantine = violation_log(spark, f"{work}/quarantine")
    feed = table_stream(spark, source_dir, RAW_TREES)
    start_quarantine_stream(feed, read_inputs(spark, source_dir), quarantine, f"{work}/checkpoint").awaitTermination()
    return quarantine.read()


def run_stream_corrections_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned fact after streaming the whole correction feed into it."""
    work = new_work_dir(spark, "stream-corrections")
    corrections = correction_log(spark, f"{work}/corrections")
    feed = table_stream(spark, source_dir, RAW_CORRECTIONS, CORRECTION_SCHEMA)
    start_corrections_stream(feed, corrections, f"{work}/checkpoint").awaitTermination()
    return corrected_fact(star_from_folder(spark, source_dir).fact, corrections)


# --- Working sample and enrichment -------------------------------------------------------------


def run_sample_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivery of about 1 in 27 trees, chosen by a hash of the tree id."""
    return sample_inventory(read_raw(spark, source_dir, RAW_TREES))


def run_enrich_artificial_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned fact with missing tree attributes filled by the generating rules."""
    return enrich_star(star_from_folder(spark, source_dir)).fact


def run_enrich_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the four completed reference tables and returns every attribute, with whether it was generated."""
    store = _fresh_store(spark, "enriched")
    completed = complete_dimensions(load_folder(spark, source_dir).dimensions())
    for table in completed:
        store.publish(table.table_name, table.completed)
    return functools.reduce(DataFrame.unionByName, [replace(t, completed=store.read(t.table_name)).values() for t in completed])


def run_correction_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrections set aside because their tree is not in the cleaned fact."""
    fact = star_from_folder(spark, source_dir).fact
    return apply_corrections(fact, read_corrections(spark, source_dir)).orphans


def run_rejected_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    """(table_name, row_key, rules): each tree the load rejects, with every rule it breaks."""
    return quarantine_rows(load_folder(spark, source_dir).trees.rejected)


# --- Maintenance and history ------------------------------------------------------------------


def run_pruning_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trees that need pruning and were last pruned over two years before their delivery, by district."""
    return maintenance.pruning_backlog(star_from_folder(spark, source_dir))


def run_pruning_backlog_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per district: overdue pruning count, never-pruned trees, oldest pruning and pending cost."""
    return maintenance.pruning_backlog_by_district(star_from_folder(spark, source_dir))


def run_measure_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trees whose height or girth is extreme for their species, to be measured again."""
    return maintenance.measure_outliers(star_from_folder(spark, source_dir).fact)


def run_plan_replanting(spark: SparkSession, source_dir: str) -> DataFrame:
    """The species to plant in each district for its dead trees."""
    return maintenance.plan_replanting(star_from_folder(spark, source_dir))


def run_delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every delivered tree record, by month; fails if any is unaccounted for."""
    trees, loaded = read_raw(spark, source_dir, RAW_TREES), load_folder(spark, source_dir)
    result = _fresh_store(spark, "reconciliation").publish("delivery_reconciliation", accounting.delivery_reconciliation(trees, loaded.dimensions()))
    accounting.require_balance(result, trees.count(), loaded.star().fact.count())
    return result


def run_correction_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every value that the field teams corrected."""
    return accounting.correction_outcomes(star_from_folder(spark, source_dir).fact, read_corrections(spark, source_dir))


def run_pest_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tree genus's share of the city and of the district that depends on it most."""
    return profiles.pest_exposure(star_from_folder(spark, source_dir))


def run_species_risk_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per species, the high fall-risk share of the cleaned fact at every quarter end of the feed."""
    dims = load_folder(spark, source_dir).dimensions()
    return history.species_risk_trend(read_raw(spark, source_dir, RAW_TREES), dims)


def run_park_risk_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per park, the high fall-risk share of the cleaned fact at every quarter end of the feed."""
    dims = load_folder(spark, source_dir).dimensions()
    return history.park_risk_trend(read_raw(spark, source_dir, RAW_TREES), dims)


def run_district_pruning_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per district, the share of the cleaned fact overdue for pruning at every quarter end of the feed."""
    dims = load_folder(spark, source_dir).dimensions()
    return history.district_pruning_trend(read_raw(spark, source_dir, RAW_TREES), dims)
