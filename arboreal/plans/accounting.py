"""What became of everything that was delivered: tree records by month, and single corrected values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arboreal.functions import measures as m
from arboreal.functions.measures import utc_day
from arboreal.operators.corrections import latest_field_values, usable_value
from arboreal.operators.rules import VIOLATIONS
from arboreal.schema import CORRECTABLE_COLUMNS, FACT_COLUMNS
from arboreal.sources.inventory import Dimensions, latest_records, one_per_delivery
from arboreal.sources.stored_inventory import check_records


class UnaccountedRecords(Exception):
    """Raised when the outcomes don't add up to the records delivered or published."""


def delivery_reconciliation(raw_trees: DataFrame, dims: Dimensions) -> DataFrame:
    """(mes, outcome, num_registros, pct_mes): what became of the tree records of each month.

    Every delivered row counts once: as ``repeated`` beyond the first copy of
    a record, as ``superseded`` by a later record of its tree, as ``rejected``
    by a rule of the load, as ``deleted`` by the cleaning, or as ``published``.
    Months are those of the delivery times in UTC.
    """
    month = F.trunc(utc_day("cargado_en"), "month").alias("mes")
    rows = raw_trees.select(*FACT_COLUMNS)
    latest = check_records(latest_records(rows), dims)
    fate = F.when(F.size(VIOLATIONS) > 0, "rejected").when(m.impossible_measure(), "deleted").otherwise("published")
    # What is left of a larger number after the next one is taken away needs no label on any row.
    counts = [
        rows.groupBy(month).count().withColumn("outcome", F.lit("repeated")),
        one_per_delivery(rows).groupBy(month).count().withColumn("outcome", F.lit("superseded")),
        latest.groupBy(month, fate.alias("outcome")).count(),
    ]
    numbers = counts[0].unionByName(counts[1]).unionByName(counts[2])
    per_month = numbers.groupBy("mes").pivot("outcome", ["repeated", "superseded", "rejected", "deleted", "published"]).sum("count").na.fill(0)
    kept = F.col("rejected") + F.col("deleted") + F.col("published")
    final = {"repeated": F.col("repeated") - F.col("superseded"), "superseded": F.col("superseded") - kept}
    each = [F.struct(F.lit(o).alias("outcome"), final.get(o, F.col(o)).alias("num_registros")) for o in ("repeated", "superseded", "rejected", "deleted", "published")]
    listed = per_month.select("mes", F.col("repeated").alias("delivered"), F.explode(F.array(*each)).alias("o")).select("mes", "delivered", "o.*")
    return listed.where("num_registros <> 0").select("mes", "outcome", "num_registros", m.percent_of("num_registros", "delivered").alias("pct_mes"))


def require_balance(reconciliation: DataFrame, delivered: int, published: int) -> None:
    """Fails when the outcomes don't add up to the rows delivered and the trees published."""
    found = reconciliation.agg(F.sum("num_registros"), F.sum(F.when(F.col("outcome") == "published", F.col("num_registros")))).first()
    if (found[0] or 0, found[1] or 0) != (delivered, published):
        raise UnaccountedRecords(f"{found[0]} of {delivered} delivered and {found[1]} of {published} published records are accounted for")


def correction_outcomes(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """(cod_num, corregido_en, field, outcome): what became of every corrected value.

    ``unknown_tree``: the cleaned fact lacks the tree; ``unusable``: the value
    lies outside its domain; ``superseded``: a later usable correction of the
    same field counts instead; ``nulled``: it counts, but is no plausible
    measure; else ``applied``.
    """
    repaired = {"altura": m.repair_height("altura"), "perimetro": m.repair_girth("perimetro")}
    fields = []
    for c in CORRECTABLE_COLUMNS:
        outcome = (
            F.when(F.col("known").isNull(), "unknown_tree")
            .when(~F.coalesce(usable_value(c)[0], F.lit(False)), "unusable")
            .when(F.col("corregido_en") < F.col(f"_new_{c}.t"), "superseded")
            .when(repaired.get(c, F.lit(0)).isNull(), "nulled")
            .otherwise("applied")
        )
        fields.append(F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("field"), outcome.alias("outcome"))))
    trees = fact.select("cod_num", F.lit(True).alias("known"))
    # Latest values and known trees have one row per tree, so no correction is multiplied.
    joined = corrections.distinct().join(latest_field_values(corrections), "cod_num").join(trees, "cod_num", "left")
    return joined.select("cod_num", "corregido_en", F.explode(F.array_compact(F.array(*fields))).alias("f")).select("cod_num", "corregido_en", "f.*")
