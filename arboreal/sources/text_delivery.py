"""Tree deliveries that arrive as text, and typed values read from them without loss.

The asset system exports every field as text, under its own headers.  A field
that can't be read as its column's type must not slip in as null: the tree is
rejected, and the quarantine keeps the column and the text for the sender.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType, StructField, StructType, TimestampType

from arboreal.operators.rules import passing, violation_rows, with_violations
from arboreal.schema import FACT_COLUMNS, FACT_SCHEMA, RAW_TREES
from arboreal.sources.dimensions import LoadResult
from arboreal.sources.inventory import Dimensions, conform_labels, latest_records, tree_rules, with_references
from arboreal.sources.raw import TREE_EXPORT_HEADERS

#: Fields of a record whose text could not be read: their column and the text.
UNREADABLE_FIELDS = "_unreadable_fields"

_FIELD = "struct<column_name:string,text:string>"


def typed(text: Column, kind: DataType) -> Column:
    """The value that ``text`` states in full, or null if it isn't of this type or doesn't fit it.

    Casts alone are too lenient: they drop decimals, round, and accept blanks
    around a number or letters after it.  ``35.0`` is the whole number 35.
    """
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, IntegralType):
        return F.when(text.rlike(r"^[+-]?\d+(\.0*)?$"), F.regexp_extract(text, r"^([+-]?\d+)", 1).try_cast(kind))
    if isinstance(kind, DecimalType):
        return F.when(text.rlike(rf"^[+-]?\d+(\.\d{{0,{kind.scale}}}0*)?$"), text.try_cast(kind))
    if isinstance(kind, DateType):
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast(kind))
    if isinstance(kind, TimestampType):
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}"), text.try_cast(kind))
    raise TypeError(f"no text form for {kind.simpleString()}")


def read_text_delivery(spark: SparkSession, path: str) -> DataFrame:
    """A delivery's files (``;``-separated UTF-8 with a header) as tree records with ``UNREADABLE_FIELDS``.

    Columns are found by their header, in any order; an empty field is null,
    and other text is taken exactly as it stands, white space included.
    """
    headers = {star: export for export, star in TREE_EXPORT_HEADERS.items()}
    # Without a schema the reader takes the columns from the header, all of them as text.
    lines = spark.read.option("sep", ";").option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return parse_records(lines.select(*[F.col(headers.get(c, c)).alias(c) for c in FACT_COLUMNS]))


def parse_records(lines: DataFrame) -> DataFrame:
    """Text columns named as in the fact → typed columns and the fields that could not be read."""
    values = {f.name: typed(F.col(f.name), f.dataType) for f in FACT_SCHEMA.fields}
    lost = [F.when(F.col(c).isNotNull() & v.isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"))) for c, v in values.items()]
    return lines.select(*[v.alias(c) for c, v in values.items()], F.array_compact(F.array(*lost)).cast(f"array<{_FIELD}>").alias(UNREADABLE_FIELDS))


def _placed() -> Column:
    """True for a record whose tree id and time could be read."""
    return F.col("cod_num").isNotNull() & F.col("cargado_en").isNotNull()


def latest_delivered(records: DataFrame) -> DataFrame:
    """Each tree's latest record among those of ``parse_records``."""
    return latest_records(records.where(_placed()))


def load_text_delivery(records: DataFrame, dims: Dimensions, latest: DataFrame | None = None) -> tuple[LoadResult, DataFrame]:
    """Records of ``parse_records`` → the tree fact and its rejected trees, and the unreadable texts.

    As in every load, a tree's latest record decides, and an unreadable field
    in it breaks the rule ``unreadable:<column>``.  The last frame lists (row_key,
    column_name, text) of the latest records.  A record whose tree id or time
    can't be read belongs to no tree: it is listed there and affects nothing
    else.  ``latest`` is ``latest_delivered`` of the records, if it was stored.
    """
    latest = latest_delivered(records) if latest is None else latest
    rules = [(f"unreadable:{c}", F.array_contains(F.col(UNREADABLE_FIELDS)["column_name"], c)) for c in FACT_COLUMNS]
    checked = with_violations(with_references(conform_labels(latest), dims), tree_rules() + rules)
    lost = latest.unionByName(records.where(~_placed())).select(F.col("cod_num").cast("string").alias("row_key"), F.explode(UNREADABLE_FIELDS).alias("field"))
    result = LoadResult(passing(checked).select(*FACT_COLUMNS), violation_rows(checked, RAW_TREES, F.col("cod_num")))
    return result, lost.select("row_key", "field.*")


def as_text(schema: StructType) -> StructType:
    """The schema with every column as text."""
    return StructType([StructField(f.name, StringType()) for f in schema.fields])
