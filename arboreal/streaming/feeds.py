"""Continuous loading of the tree feed and the correction feed with Structured Streaming.

Deliveries arrive as Parquet files in a folder; each micro-batch reads the
next files in arrival order and adds its rows to append-only tables (see
``RecordLog``).  Which record of a tree counts is decided by its time when the
tables are read, so neither the order of arrival nor the size of the batches
matters, and the streams need no state.  A restart repeats the batch that was
under way, which adds nothing new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arboreal.operators.cleaning import clean_inventory
from arboreal.operators.corrections import apply_field_values, latest_field_values, merge_field_values
from arboreal.operators.quality import tree_record_violations
from arboreal.operators.versions import raised_risks
from arboreal.plans.reports import risk_counts
from arboreal.schema import CORRECTION_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, VIOLATION_SCHEMA
from arboreal.sources.inventory import Dimensions, latest_records, one_per_delivery
from arboreal.sources.raw import RawInputs
from arboreal.sources.record_log import RecordLog
from arboreal.sources.storage import StarStore
from arboreal.sources.stored_inventory import StoredInventory, accepted, check_records

BatchHook = Callable[[StoredInventory, str], None]

#: How many bytes of a table one micro-batch takes.  Each batch looks its trees up among all stored
#: records, so a table of many files is read in few large batches.
TABLE_BATCH = 16 * 2**30


def feed_stream(
    spark: SparkSession, folder: str, schema=FACT_SCHEMA, pattern: str | None = None, batch_bytes: int | None = None
) -> DataFrame:
    """A stream of the Parquet files of ``folder`` (those matching ``pattern``), oldest first.

    A micro-batch takes one file or, with ``batch_bytes``, as many as fit in these.
    """
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader.option("maxFilesPerTrigger", 1)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, table: str, schema=FACT_SCHEMA, batch_bytes: int = TABLE_BATCH) -> DataFrame:
    """A stream of one raw table, which may be a single Parquet file or a folder of part files."""
    # As a pattern the path finds a file as well as a folder; a plain path finds only a folder.
    return feed_stream(spark, f"{folder.rstrip('/')}/{table}.parque[t]", schema, batch_bytes=batch_bytes)


def start_batches(feed: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Runs ``work`` on each micro-batch: on what has arrived by now, or on new files every minute."""
    writer = feed.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_inventory_stream(
    feed: DataFrame,
    dims: Dimensions,
    stored: StoredInventory,
    checkpoint: str,
    on_batch: BatchHook | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts merging the tree feed into ``stored``; ``on_batch`` gets the name of each merged delivery."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        delivery = f"{checkpoint}#{batch_id}"
        stored.merge(batch, dims, delivery)
        if on_batch is not None:
            on_batch(stored, delivery)

    return start_batches(feed, merge, checkpoint, available_now)


class DistrictFigures:
    """Trees and high-risk trees per district, kept current by adding up what each delivery changes."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "delivery string, n_distrito long, n long, h long"
        self.changes = RecordLog(spark, path, spark.createDataFrame([], schema).schema, DataFrame.distinct)

    def add(self, stored: StoredInventory, delivery: str) -> None:
        """Adds the difference that a merged delivery makes; adding it again changes nothing."""
        columns = ["n_distrito", "riesgo_caida", "altura", "perimetro"]
        before, after = (risk_counts(clean_inventory(fact)) for fact in stored.change(delivery, columns))
        change = after.unionByName(before.withColumns({"n": -F.col("n"), "h": -F.col("h")}))
        summed = change.groupBy("n_distrito").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
        self.changes.append(summed.where("n <> 0 or h <> 0").withColumn("delivery", F.lit(delivery)))

    def read(self) -> DataFrame:
        """Per district with trees, their number ``n`` and those at high fall risk ``h``."""
        return self.changes.read().groupBy("n_distrito").agg(F.sum("n").alias("n"), F.sum("h").alias("h")).where("n > 0")


def publish_after_each_batch(store: StarStore, table: str, figures: DistrictFigures, report: Callable[[DataFrame], DataFrame]) -> BatchHook:
    """A hook that brings the district figures up to date and publishes the report made from them."""

    def hook(stored: StoredInventory, delivery: str) -> None:
        figures.add(stored, delivery)
        store.publish(table, report(figures.read()))

    return hook


class RiskAlerts:
    """Alerts for trees whose fall risk rises to high, corrected when late records change their history.

    The table of alerts only grows: an alert that changes or is withdrawn gets
    a further row with the next revision, so inspectors can follow each one.
    """

    def __init__(self, spark: SparkSession, path: str, least_rows: int = 1_000_000):
        records = "cod_num long, cargado_en timestamp, n_distrito long, cod_especie string, riesgo_caida string"
        alerts = "cod_num long, cargado_en timestamp, n_distrito long, cod_especie string, riesgo_anterior string, withdrawn boolean, revision int"
        self.records = RecordLog(spark, f"{path}/records", spark.createDataFrame([], records).schema, DataFrame.distinct, least_rows)
        self.alerts = RecordLog(
            spark, f"{path}/alerts", spark.createDataFrame([], alerts).schema, lambda rows: latest_records(rows, ["cod_num", "cargado_en"], "revision"), least_rows
        )

    def add(self, batch: DataFrame, dims: Dimensions) -> None:
        """Takes in raw tree records and gives, changes or withdraws the alerts of their trees."""
        self.records.tidy()
        self.alerts.tidy()
        self.records.append(accepted(check_records(one_per_delivery(batch.select(*FACT_COLUMNS)), dims)))
        trees = batch.select("cod_num").distinct()
        key = ["cod_num", "cargado_en"]
        due = raised_risks(self.records.read().join(trees, "cod_num", "left_semi"))
        given = self.alerts.read().join(trees, "cod_num", "left_semi")
        content = F.struct("n_distrito", "cod_especie", "riesgo_anterior")
        both = due.select(*key, content.alias("due")).join(given.select(*key, content.alias("given"), "withdrawn", "revision"), key, "full")
        in_force = F.when(~F.col("withdrawn"), F.col("given"))
        changed = both.where(~F.col("due").eqNullSafe(in_force)).withColumn("content", F.coalesce("due", "given"))
        self.alerts.append(
            changed.select(*key, "content.*", F.col("due").isNull().alias("withdrawn"), (F.coalesce("revision", F.lit(0)) + 1).alias("revision"))
        )

    def read(self) -> DataFrame:
        """The alerts in force."""
        return self.alerts.read().where("not withdrawn").drop("withdrawn", "revision")


def start_alert_stream(feed: DataFrame, dims: Dimensions, alerts: RiskAlerts, checkpoint: str) -> StreamingQuery:
    """Starts keeping the alerts current while tree records arrive."""
    return start_batches(feed, lambda batch, _: alerts.add(batch, dims), checkpoint)


def violation_log(spark: SparkSession, path: str) -> RecordLog:
    """The quarantine of streamed records: (table_name, rule, row_key), read once each."""
    return RecordLog(spark, path, VIOLATION_SCHEMA, DataFrame.distinct)


def start_quarantine_stream(feed: DataFrame, raw: RawInputs, quarantine: RecordLog, checkpoint: str) -> StreamingQuery:
    """Adds every rule broken by a streamed tree record to the quarantine."""
    # A batch is read with all columns of its feed, so those that no rule needs are left out here.
    checked = feed.drop("perimetro", "altura", "fecha_ultima_poda", "cargado_en")
    return start_batches(checked, lambda batch, _: quarantine.append(tree_record_violations(batch, raw).distinct()), checkpoint)


def correction_log(spark: SparkSession, path: str) -> RecordLog:
    """The table holding, per tree, the latest usable value of each correctable field."""
    schema = latest_field_values(spark.createDataFrame([], CORRECTION_SCHEMA)).schema
    return RecordLog(spark, path, schema, merge_field_values)


def start_corrections_stream(feed: DataFrame, corrections: RecordLog, checkpoint: str) -> StreamingQuery:
    """Keeps, per tree and field, the latest usable correction, whatever the arrival order."""

    def add(batch: DataFrame, _: int) -> None:
        corrections.tidy()
        corrections.append(latest_field_values(batch.select(*CORRECTION_SCHEMA.fieldNames())))

    return start_batches(feed, add, checkpoint)


def corrected_fact(fact: DataFrame, corrections: RecordLog) -> DataFrame:
    """The fact with the streamed corrections applied (unchanged before any arrive)."""
    return apply_field_values(fact, corrections.read())
