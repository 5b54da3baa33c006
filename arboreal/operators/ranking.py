"""Distributed global ordering: a gap-free 1-based position for every row.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task.  Here the rows are range-partitioned on the full sort key, so a
value shared by a third of all rows is still split across tasks by the
tie-breaking columns; each partition is sorted locally, and a partition's
first position is the number of rows in the partitions before it.  Those
offsets form a table with one row per partition, small by construction, which
is the only thing broadcast.

The sorted partitions are materialized once with a reliable checkpoint (in
the shared checkpoint folder) before they are counted and numbered: range
bounds come from sampling, and two evaluations of the same plan could
otherwise draw different bounds and disagree on partition sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arboreal.sources.storage import shared_dir

_PART = "_part"
_SEQ = "_seq"
_ROWS = "_rows"
_OFFSET = "_offset"

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_RECORD_BITS = 33


def global_position(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the row's 1-based place in ``order`` over the whole frame.

    ``order`` must be a total order (end it with a unique key) for the
    positions to be deterministic.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .checkpoint(eager=True)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
    )
    sizes = ordered.groupBy(_PART).agg(F.count("*").alias(_ROWS))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum(_ROWS).over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    local = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("long"), _RECORD_BITS)
    return (
        ordered.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col(_OFFSET) + local + 1)
        .drop(_PART, _SEQ, _OFFSET)
    )
