"""The nightly refresh: merges what has arrived, republishes every report and says what changed.

A night's publication is one folder with the star, the quarantine, the
corrections set aside, all twenty-four reports and their differences from the
night before.  Readers move to it when all of it is written, so they never
see reports of two nights side by side, and a night that fails leaves them
with the last one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.operators.cleaning import clean_inventory
from arboreal.operators.corrections import apply_field_values, latest_field_values
from arboreal.plans.jobs import ORPHANS, SUMMARY
from arboreal.plans.reports import REPORTS
from arboreal.plans.star import Star
from arboreal.plans.summary import summarise
from arboreal.schema import DIM_DISTRICT, DIM_NEIGHBOURHOOD, DIM_PARK, DIM_SPECIES, FACT, QUARANTINE
from arboreal.sources.inventory import Dimensions
from arboreal.sources.record_log import CurrentFolder
from arboreal.sources.stored_inventory import StoredInventory
from arboreal.streaming.feeds import correction_log

#: Tables written at the same time; most are small and would leave the cluster idle one by one.
_AT_ONCE = 6

REPORT_CHANGES, TREE_CHANGES = "report_changes", "tree_changes"

Report = Callable[[Star], DataFrame]


def row_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """One row: the rows of ``new``, those without an equal row in ``old``, and the reverse.

    Nulls are equal, and each repeat counts: of two equal rows against one, one was added.
    """
    sides = new.withColumn("_side", F.lit(1)).unionByName(old.withColumn("_side", F.lit(-1)))
    rows = sides.groupBy(*new.columns).agg(F.sum("_side").alias("_more"), F.count_if(F.col("_side") > 0).alias("_new"))

    def total(count: str | Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0))

    return rows.agg(
        total("_new").alias("row_count"),
        total(F.greatest("_more", F.lit(0))).alias("rows_added"),
        total(F.greatest(-F.col("_more"), F.lit(0))).alias("rows_removed"),
    )


def tree_changes(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """The trees that differ between two states of the fact, with how they ``change`` and their new row.

    Without the listed trees, and with the rows of ``insert`` and ``update``,
    the old state becomes the new one.  Without an old state all trees are new.
    """
    columns = [c for c in new.columns if c != "cod_num"]
    if old is None:
        return new.select("cod_num", F.lit("insert").alias("change"), *columns)
    sides = [df.select("cod_num", F.struct(*columns).alias(side)) for df, side in ((new, "new"), (old, "old"))]
    both = sides[0].join(sides[1], "cod_num", "full").where(~F.col("new").eqNullSafe(F.col("old")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.select("cod_num", change.alias("change"), "new.*")


class NightlyInventory:
    """The stored tree records and corrections, and the publication made from them, under one shared folder.

    Besides the ``reports``, every night publishes the trees that changed, so
    that holders of a copy can follow without loading everything again.
    """

    def __init__(self, spark: SparkSession, path: str, reports: dict[str, Report] = REPORTS):
        self.spark = spark
        self.reports = reports
        self.path = path.rstrip("/")
        self.stored = StoredInventory(spark, f"{self.path}/inventory")
        self.corrections = correction_log(spark, f"{self.path}/corrections")
        self._published = CurrentFolder(spark, f"{self.path}/published")

    def read(self, table: str) -> DataFrame:
        """A table of the current publication: a star table, a report by its name, or what was set aside."""
        return self.spark.read.parquet(f"{self._published.get().folder}/{table}")

    def state(self) -> DataFrame:
        """The cleaned fact with all corrections, over everything merged so far."""
        return apply_field_values(clean_inventory(self.stored.fact()), self.corrections.read())

    def _write(self, folder: str, tables: dict[str, DataFrame]) -> None:
        with ThreadPoolExecutor(_AT_ONCE) as pool:
            list(pool.map(lambda item: item[1].write.parquet(f"{folder}/{item[0]}"), tables.items()))

    def refresh(self, night: str, records: DataFrame, corrections: DataFrame, dims: Dimensions) -> DataFrame:
        """Merges a night's tree records and corrections; returns (report_name, row_count, rows_added, rows_removed).

        ``night`` names this run.  Repeating the last published night changes
        nothing and returns its result again; repeating one that failed takes
        it up from the start, without counting anything twice.
        """
        last = self._published.get()
        if last is None or last.label != night:
            self.stored.merge(records, dims, night)
            self.corrections.append(latest_field_values(corrections))
            self._publish(night, corrections, dims, last.folder if last else None)
        return self.read(REPORT_CHANGES)

    def _publish(self, night: str, corrections: DataFrame, dims: Dimensions, old: str | None) -> None:
        folder = f"{self.path}/night-{uuid.uuid4().hex[:12]}"
        star = Star(self.state(), dims.species, dims.districts, dims.neighbourhoods, dims.parks)
        tables = star.tables()
        self._write(folder, tables | {QUARANTINE: self.stored.rejected()})
        written = {name: self.spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in tables.items()}
        fact = written[FACT]
        self._write(folder, {SUMMARY: summarise(fact)})
        summary = self.spark.read.parquet(f"{folder}/{SUMMARY}")
        star = Star(fact, written[DIM_SPECIES], written[DIM_DISTRICT], written[DIM_NEIGHBOURHOOD], written[DIM_PARK], summary)
        reports = {name: report(star).coalesce(1) for name, report in self.reports.items()}
        before = self.spark.read.schema(tables[FACT].schema).parquet(f"{old}/{FACT}") if old else None
        orphans = corrections.distinct().join(fact, "cod_num", "left_anti")
        self._write(folder, reports | {ORPHANS: orphans, TREE_CHANGES: tree_changes(fact, before)})
        changes = self.spark.createDataFrame([], "report_name string, row_count long, rows_added long, rows_removed long")
        for name, report in reports.items():
            new = self.spark.read.schema(report.schema).parquet(f"{folder}/{name}")
            before = self.spark.read.schema(report.schema).parquet(f"{old}/{name}") if old else new.limit(0)
            changes = changes.unionByName(row_changes(new, before).withColumn("report_name", F.lit(name)))
        self._write(folder, {REPORT_CHANGES: changes.coalesce(1)})
        self._published.move(folder, night)
