"""Every tree's history as dated versions, and the alerts that follow from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arboreal.operators.rules import VIOLATIONS
from arboreal.schema import FACT_COLUMNS
from arboreal.sources.inventory import Dimensions, one_per_delivery
from arboreal.sources.stored_inventory import check_records

#: What a version holds: every column of the fact but the delivery time.
VERSION_COLUMNS = [c for c in FACT_COLUMNS if c != "cargado_en"]


def tree_history(raw_trees: DataFrame, dims: Dimensions) -> DataFrame:
    """A tree's records as versions, valid from ``valido_desde`` until before ``valido_hasta``.

    A version is a run of successive accepted records that differ in nothing
    but their delivery time.  It ends with the tree's next record, and stays
    open without one.  A rejected record ends a version and starts none, as
    the tree is absent from the fact until its next valid record.
    """
    values = F.struct(*[c for c in VERSION_COLUMNS if c != "cod_num"])
    records = check_records(one_per_delivery(raw_trees.select(*FACT_COLUMNS)), dims).withColumn("state", F.when(F.size(VIOLATIONS) == 0, values))
    in_time = Window.partitionBy("cod_num").orderBy("cargado_en")
    # Rejected records have a null state.  Only records that change the state are kept; the next one ends it.
    changes = records.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    ended = changes.withColumn("valido_hasta", F.lead("cargado_en").over(in_time))
    return ended.where("state is not null").select(*VERSION_COLUMNS, F.col("cargado_en").alias("valido_desde"), "valido_hasta")


def valid_at(history: DataFrame, moment: Column) -> DataFrame:
    """The versions valid at a moment: the fact as it stood then, without delivery times."""
    valid = (F.col("valido_desde") <= moment) & (F.col("valido_hasta").isNull() | (F.col("valido_hasta") > moment))
    return history.where(valid).select(*VERSION_COLUMNS)


def raised_risks(accepted: DataFrame) -> DataFrame:
    """Records with which a tree's fall risk rises to high: one alert each.

    ``accepted`` holds valid records, one per tree and delivery time.  The
    tree's record before must have had a lower or no risk; its first record
    raises nothing.
    """
    in_time = Window.partitionBy("cod_num").orderBy("cargado_en")
    known = accepted.withColumns({"riesgo_anterior": F.lag("riesgo_caida").over(in_time), "place": F.row_number().over(in_time)})
    rises = (F.col("riesgo_caida") == "ALTO") & ~F.col("riesgo_anterior").eqNullSafe("ALTO") & (F.col("place") > 1)
    return known.where(rises).select("cod_num", "cargado_en", "n_distrito", "cod_especie", "riesgo_anterior")
