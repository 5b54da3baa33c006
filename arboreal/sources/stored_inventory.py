"""The stored tree inventory, kept current by merging deliveries.

Each delivery adds its trees' latest records with the rules they break.  The
fact consists of the trees whose latest record, over all deliveries, breaks
none.  A newer rejected record so removes a tree, a newer valid one restores
it, and an older record that arrives late changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from arboreal.operators.rules import VIOLATIONS, with_violations
from arboreal.schema import FACT_COLUMNS, FACT_SCHEMA, RAW_TREES
from arboreal.sources.inventory import Dimensions, conform_labels, latest_records, one_per_delivery, tree_rules, with_references
from arboreal.sources.record_log import RecordLog

#: Column that names the delivery a stored record came with.
DELIVERY = "_delivery"

_RULES = StructField(VIOLATIONS, ArrayType(StringType()))
TREE_LOG_SCHEMA = StructType([*FACT_SCHEMA.fields, _RULES, StructField(DELIVERY, StringType())])
QUARANTINE_LOG_SCHEMA = StructType([FACT_SCHEMA["cod_num"], FACT_SCHEMA["cargado_en"], _RULES, StructField(DELIVERY, StringType())])
WITHDRAWAL_SCHEMA = StructType([StructField("name", StringType()), FACT_SCHEMA["cod_num"], StructField("outcome", StringType()), FACT_SCHEMA["cargado_en"]])


def check_records(records: DataFrame, dims: Dimensions) -> DataFrame:
    """Raw tree records with conformed labels and the list of rules each one breaks."""
    return with_violations(with_references(conform_labels(records), dims), tree_rules()).select(*FACT_COLUMNS, VIOLATIONS)


def accepted(records: DataFrame) -> DataFrame:
    """The fact rows among checked records: those that break no rule."""
    return records.where(F.size(VIOLATIONS) == 0).select(*FACT_COLUMNS)


class StoredInventory:
    """Tree records and the quarantine, each in an append-only table under ``path``.

    With ``every_record``, superseded records are kept as well, so that a
    delivery can be withdrawn and the records before it take effect again.
    """

    def __init__(self, spark: SparkSession, path: str, least_rows: int = 1_000_000, every_record: bool = False):
        self._pick = one_per_delivery if every_record else latest_records
        self.every_record = every_record
        self.trees = RecordLog(spark, f"{path}/trees", TREE_LOG_SCHEMA, self._pick, least_rows)
        self.quarantine = RecordLog(spark, f"{path}/quarantine", QUARANTINE_LOG_SCHEMA, DataFrame.distinct, least_rows)
        self.withdrawn = RecordLog(spark, f"{path}/withdrawn", TREE_LOG_SCHEMA, DataFrame.distinct, least_rows)
        self.withdrawals = RecordLog(spark, f"{path}/withdrawals", WITHDRAWAL_SCHEMA, DataFrame.distinct, least_rows)

    def merge(self, records: DataFrame, dims: Dimensions, delivery: str) -> None:
        """Adds the raw records of one delivery; merging it again changes nothing.

        ``delivery`` must name this delivery alone.
        """
        # A delivery done again must still find the records that it replaced, see ``change``.
        if self.trees.rows().where(F.col(DELIVERY) == delivery).isEmpty():
            self.trees.tidy()
        checked = check_records(self._pick(records.select(*FACT_COLUMNS)), dims).withColumn(DELIVERY, F.lit(delivery))
        self.trees.append(checked)
        # Read back, so that the records are neither checked twice nor held in memory.
        self.quarantine.append(self.trees.rows().where((F.col(DELIVERY) == delivery) & (F.size(VIOLATIONS) > 0)))

    def latest(self) -> DataFrame:
        """Each tree's latest record, with the rules it breaks."""
        return latest_records(self.trees.rows())

    def fact(self) -> DataFrame:
        """The loaded tree fact: trees whose latest record breaks no rule."""
        return accepted(self.latest())

    def rejected(self) -> DataFrame:
        """(table_name, rule, row_key) for every rule that a tree's latest record breaks."""
        # Copies of a record break the same rules, so no other column is needed to find the latest.
        latest = latest_records(self.trees.rows().select("cod_num", "cargado_en", VIOLATIONS))
        return latest.select(F.lit(RAW_TREES).alias("table_name"), F.explode(VIOLATIONS).alias("rule"), F.col("cod_num").cast("string").alias("row_key"))

    def change(self, delivery: str, columns: Sequence[str] = FACT_COLUMNS) -> tuple[DataFrame, DataFrame]:
        """``columns`` of the fact rows of the delivery's trees before it was merged, and after."""
        merged = F.col(DELIVERY) == delivery
        # Copies of a record are equal, so no other column is needed to find the latest.
        needed = list(dict.fromkeys(["cod_num", "cargado_en", *columns, VIOLATIONS]))
        new, old = (self.trees.rows().where(side).select(*needed) for side in (merged, ~merged))
        # Files hold one delivery each, so a first delivery is noticed from their statistics, and no tree is looked up.
        known = not old.isEmpty()
        if known:
            old = old.join(new.select("cod_num").distinct(), "cod_num", "left_semi").select(*needed)
        sides = latest_records(old), latest_records(new.unionByName(old) if known else new)
        before, after = (side.where(F.size(VIOLATIONS) == 0).select(*columns) for side in sides)
        return before, after

    def withdraw(self, faulty: Column, name: str) -> DataFrame:
        """Takes out the records for which ``faulty`` holds, as if they had never arrived.

        Returns the trees whose row in the fact changes: (cod_num, outcome,
        cargado_en), the time being that of the record now in effect.  A tree
        is ``removed``, ``reverted`` to an older record or, if the withdrawn
        record was rejected, ``restored``.  The records stay readable in
        ``withdrawn`` and can be merged again.  Repeating a withdrawal, also
        one that was stopped, changes nothing more and returns the same.
        """
        if not self.every_record:
            raise ValueError("older records are needed to withdraw a delivery: store every record")
        # Only the time of a tree's latest record and whether it is valid matter here, with the faulty records and without.
        record = F.struct("cargado_en", (F.size(VIOLATIONS) == 0).alias("valid"))
        latest = self.trees.rows().groupBy("cod_num").agg(
            F.bool_or(faulty).alias("affected"), F.max(record).alias("with"), F.max(F.when(~faulty, record)).alias("without")
        )
        in_effect = [F.when(F.col(side)["valid"], F.col(side)["cargado_en"]).alias(name) for side, name in (("with", "old"), ("without", "new"))]
        outcome = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "restored").otherwise("reverted")
        changed = latest.where("affected").select("cod_num", *in_effect).where(~F.col("old").eqNullSafe(F.col("new")))
        self.withdrawals.append(changed.select(F.lit(name).alias("name"), "cod_num", outcome.alias("outcome"), F.col("new").alias("cargado_en")))
        self.withdrawn.append(self.trees.rows().where(faulty))
        self.quarantine.replace(self.quarantine.read().where(~faulty))
        # Last, as a repetition finds the faulty records only until then.
        self.trees.replace(self.trees.rows().where(~faulty))
        return self.withdrawals.read().where(F.col("name") == name).drop("name")
