"""Readers for the raw inputs: the tree feed, its corrections and the reference files.

Each raw table is one Parquet dataset named after the table inside a source
folder.  Reading with an explicit schema keeps a drifting export from
silently changing column types; Catalyst still prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from arboreal.schema import (
    CORRECTION_SCHEMA,
    FACT_SCHEMA,
    RAW_CORRECTIONS,
    RAW_DISTRICTS,
    RAW_NEIGHBOURHOODS,
    RAW_PARKS,
    RAW_SPECIES,
    RAW_TREES,
    SPECIES_SCHEMA,
)

# The raw district file keeps its source headers and float-formatted numbers.
RAW_DISTRICT_SCHEMA = StructType(
    [
        StructField("num_dto", LongType()),
        StructField("nbre_dto", StringType()),
        StructField("superficie_km2", DoubleType()),
        StructField("poblacion", DoubleType()),
    ]
)

RAW_NEIGHBOURHOOD_SCHEMA = StructType(
    [
        StructField("num_barrio", LongType()),
        StructField("nombre_barrio", StringType()),
        StructField("superficie_km2", DoubleType()),
        StructField("poblacion", LongType()),
    ]
)

RAW_PARK_SCHEMA = StructType(
    [
        StructField("num_parque", LongType()),
        StructField("nombre_parque", StringType()),
        StructField("dimension_ha", DoubleType()),
    ]
)

RAW_SCHEMAS = {
    RAW_TREES: FACT_SCHEMA,
    RAW_CORRECTIONS: CORRECTION_SCHEMA,
    RAW_SPECIES: SPECIES_SCHEMA,
    RAW_DISTRICTS: RAW_DISTRICT_SCHEMA,
    RAW_NEIGHBOURHOODS: RAW_NEIGHBOURHOOD_SCHEMA,
    RAW_PARKS: RAW_PARK_SCHEMA,
}


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table, typed by its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(source_dir, table))


@dataclass(frozen=True)
class RawInputs:
    """The raw tables of one delivery folder, read lazily."""

    trees: DataFrame
    species: DataFrame
    districts: DataFrame
    neighbourhoods: DataFrame
    parks: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            RAW_TREES: self.trees,
            RAW_SPECIES: self.species,
            RAW_DISTRICTS: self.districts,
            RAW_NEIGHBOURHOODS: self.neighbourhoods,
            RAW_PARKS: self.parks,
        }


def read_inputs(spark: SparkSession, source_dir: str) -> RawInputs:
    return RawInputs(
        trees=read_raw(spark, source_dir, RAW_TREES),
        species=read_raw(spark, source_dir, RAW_SPECIES),
        districts=read_raw(spark, source_dir, RAW_DISTRICTS),
        neighbourhoods=read_raw(spark, source_dir, RAW_NEIGHBOURHOODS),
        parks=read_raw(spark, source_dir, RAW_PARKS),
    )


def read_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, RAW_CORRECTIONS)


#: Array column naming the fields of a delivered row whose text could not be read as a number.
UNREADABLE = "_unreadable"


def _unreadable(numbers: dict[str, Column]) -> Column:
    """Names of the text fields in ``numbers`` that hold something while their parsed value is null."""
    lost = [F.when(F.col(name).isNotNull() & value.isNull(), F.lit(name.lower())) for name, value in numbers.items()]
    return F.array_compact(F.array(*lost)).alias(UNREADABLE)


def _semicolon_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads a ``;``-separated file with a header line, every field as text; empty fields are null."""
    text = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.option("sep", ";").option("header", True).option("encoding", "UTF-8").schema(text).csv(path)


def read_district_csv(spark: SparkSession, path: str) -> DataFrame:
    """The district file as delivered (``NUM_DTO;NBRE_DTO;superficie_km2;poblacion``), in the raw shape.

    Numbers are parsed from text with ``try_cast``: the population is written
    as a float (``20517.0``), which a typed integer read would silently turn
    into null.  Fields that do not parse are named in ``_unreadable``, by
    which the loader rejects the row.
    """
    df = _semicolon_csv(spark, path, ["NUM_DTO", "NBRE_DTO", "superficie_km2", "poblacion"])
    numbers = {
        "NUM_DTO": F.col("NUM_DTO").try_cast("bigint"),
        "superficie_km2": F.col("superficie_km2").try_cast("double"),
        "poblacion": F.col("poblacion").try_cast("double"),
    }
    return df.select(
        numbers["NUM_DTO"].alias("num_dto"),
        F.col("NBRE_DTO").alias("nbre_dto"),
        numbers["superficie_km2"].alias("superficie_km2"),
        numbers["poblacion"].alias("poblacion"),
        _unreadable(numbers),
    )


def read_neighbourhood_csv(spark: SparkSession, path: str) -> DataFrame:
    """The neighbourhood file as delivered (``num_barrio;nombre_barrio;superficie_km2;poblacion``).

    Fields that do not parse are named in ``_unreadable``, as for districts.
    """
    df = _semicolon_csv(spark, path, ["num_barrio", "nombre_barrio", "superficie_km2", "poblacion"])
    numbers = {
        "num_barrio": F.col("num_barrio").try_cast("bigint"),
        "superficie_km2": F.col("superficie_km2").try_cast("double"),
        "poblacion": F.round(F.col("poblacion").try_cast("double"), 0).try_cast("bigint"),
    }
    return df.select(
        numbers["num_barrio"].alias("num_barrio"),
        "nombre_barrio",
        numbers["superficie_km2"].alias("superficie_km2"),
        numbers["poblacion"].alias("poblacion"),
        _unreadable(numbers),
    )


# Headers of the tree export as it comes from the asset system, and the star's names for them.
TREE_EXPORT_HEADERS = {
    "ASSETNUM": "cod_num",
    "NUM_PARQUE": "n_parque",
    "NUM_DTO": "n_distrito",
    "NUM_BARRIO": "n_barrio",
    "CODIGO_ESPECIE": "cod_especie",
    "PERIMETRO": "perimetro",
    "ALTURA_TOTAL": "altura",
}


def conform_export(df: DataFrame, schema: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Renames an export's headers (case-insensitively) and types its columns as ``schema`` declares.

    Values that do not parse become null (``try_cast``) instead of failing
    the load, so the type checks can report them; a column the export lacks
    is added as null.
    """
    renames = {k.lower(): v for k, v in (renames or {}).items()}
    named = {renames.get(c.lower(), c.lower()): c for c in df.columns}
    return df.select(
        *[
            (F.col(f"`{named[f.name]}`").try_cast(f.dataType) if f.name in named else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
