"""Typed star schema of the tree inventory, with its value domains and rules.

The star has one fact (a tree) and four dimensions (species, district,
neighbourhood, park).  Column names keep the inventory's Spanish vocabulary
because they are the data contract shared with the field teams:

    arbol tree, distrito district, barrio neighbourhood, parque park,
    especie species, altura height (m), perimetro trunk girth (cm),
    riesgo_caida fall risk, poda pruning, hoja leaf, poblacion population,
    superficie area.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw input table names, as delivered.
RAW_TREES = "arbol"
RAW_CORRECTIONS = "arbol_correccion"
RAW_SPECIES = "especie"
RAW_DISTRICTS = "distrito"
RAW_NEIGHBOURHOODS = "barrio"
RAW_PARKS = "parque"
RAW_TABLES = (RAW_TREES, RAW_CORRECTIONS, RAW_SPECIES, RAW_DISTRICTS, RAW_NEIGHBOURHOODS, RAW_PARKS)

# Published star table names.
FACT = "fact_arbol"
DIM_SPECIES = "dim_especie"
DIM_DISTRICT = "dim_distrito"
DIM_NEIGHBOURHOOD = "dim_barrio"
DIM_PARK = "dim_parque"
QUARANTINE = "quarantine"

HEIGHT = DecimalType(6, 2)
GIRTH = DecimalType(10, 2)
MONEY = DecimalType(10, 2)
SMALL_AREA = DecimalType(7, 2)
PARK_AREA = DecimalType(10, 2)
MEAN = DecimalType(10, 2)
PERCENT = DecimalType(10, 2)
RATE = DecimalType(20, 2)
TOTAL_MONEY = DecimalType(20, 2)

FACT_SCHEMA = StructType(
    [
        StructField("cod_num", LongType(), False),
        StructField("n_parque", LongType()),
        StructField("n_distrito", LongType()),
        StructField("n_barrio", LongType()),
        StructField("cod_especie", StringType()),
        StructField("perimetro", GIRTH),
        StructField("altura", HEIGHT),
        StructField("edad_arbol", ShortType()),
        StructField("estado_sanitario", StringType()),
        StructField("riesgo_caida", StringType()),
        StructField("necesidad_poda", ByteType()),
        StructField("fecha_ultima_poda", DateType()),
        StructField("coste_mantenimiento", MONEY),
        StructField("cargado_en", TimestampType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

CORRECTION_SCHEMA = StructType(
    [
        StructField("cod_num", LongType(), False),
        StructField("corregido_en", TimestampType(), False),
        StructField("perimetro", GIRTH),
        StructField("altura", HEIGHT),
        StructField("riesgo_caida", StringType()),
        StructField("estado_sanitario", StringType()),
        StructField("necesidad_poda", ByteType()),
        StructField("fecha_ultima_poda", DateType()),
        StructField("coste_mantenimiento", MONEY),
    ]
)

SPECIES_SCHEMA = StructType(
    [
        StructField("codigo_especie", StringType(), False),
        StructField("nombre_comun", StringType()),
        StructField("nombre_cientifico", StringType()),
        StructField("tipo_planta", StringType()),
        StructField("estado", StringType()),
        StructField("polinizacion", StringType()),
        StructField("nivel_alergenico", ByteType()),
        StructField("toxicidad_mascotas", StringType()),
        StructField("tipo_hoja", StringType()),
    ]
)

DISTRICT_SCHEMA = StructType(
    [
        StructField("num_distrito", LongType(), False),
        StructField("nombre_distrito", StringType(), False),
        StructField("superficie_km2", SMALL_AREA),
        StructField("poblacion", IntegerType()),
    ]
)

NEIGHBOURHOOD_SCHEMA = StructType(
    [
        StructField("num_barrio", LongType(), False),
        StructField("nombre_barrio", StringType(), False),
        StructField("superficie_km2", SMALL_AREA),
        StructField("poblacion", IntegerType()),
    ]
)

PARK_SCHEMA = StructType(
    [
        StructField("num_parque", LongType(), False),
        StructField("nombre_parque", StringType()),
        StructField("dimension_ha", PARK_AREA),
    ]
)

STAR_SCHEMAS = {
    FACT: FACT_SCHEMA,
    DIM_SPECIES: SPECIES_SCHEMA,
    DIM_DISTRICT: DISTRICT_SCHEMA,
    DIM_NEIGHBOURHOOD: NEIGHBOURHOOD_SCHEMA,
    DIM_PARK: PARK_SCHEMA,
}

# Violation rows produced by every integrity check and by the loaders.
VIOLATION_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rule", StringType()),
        StructField("row_key", StringType()),
    ]
)

# Fixed label domains of the schema's ENUM columns.
HEALTH_STATES = ("SANO", "REGULAR", "MALO", "SECO")
RISK_LEVELS = ("BAJO", "MEDIO", "ALTO")
POLLINATION = ("VIENTO", "INSECTOS", "MIXTA")
PET_TOXICITY = ("TOXICO", "NO_REPORTADO")
LEAF_TYPES = ("CADUCA", "PERENNE", "SEMICADUCA", "DESCONOCIDA")

# (raw table, column) -> domain, for the label checks.
ENUM_DOMAINS = {
    (RAW_TREES, "estado_sanitario"): HEALTH_STATES,
    (RAW_TREES, "riesgo_caida"): RISK_LEVELS,
    (RAW_SPECIES, "polinizacion"): POLLINATION,
    (RAW_SPECIES, "toxicidad_mascotas"): PET_TOXICITY,
    (RAW_SPECIES, "tipo_hoja"): LEAF_TYPES,
}

# Maximum text length, in characters, of each VARCHAR column of the star.
TEXT_LENGTHS = {
    (RAW_TREES, "cod_especie"): 10,
    (RAW_SPECIES, "codigo_especie"): 10,
    (RAW_SPECIES, "nombre_comun"): 150,
    (RAW_SPECIES, "nombre_cientifico"): 150,
    (RAW_SPECIES, "tipo_planta"): 30,
    (RAW_SPECIES, "estado"): 20,
    (RAW_DISTRICTS, "nbre_dto"): 60,
    (RAW_NEIGHBOURHOODS, "nombre_barrio"): 60,
    (RAW_PARKS, "nombre_parque"): 120,
}

# Columns the schema declares NOT NULL, per raw table.
REQUIRED_COLUMNS = {
    RAW_TREES: ("cod_num", "n_distrito", "cod_especie"),
    RAW_SPECIES: ("codigo_especie",),
    RAW_DISTRICTS: ("num_dto", "nbre_dto"),
    RAW_NEIGHBOURHOODS: ("num_barrio", "nombre_barrio"),
    RAW_PARKS: ("num_parque",),
}

# Key of each raw table: its first column, except the tree feed, whose trees
# are redelivered and are keyed by the delivery as well.
RAW_KEYS = {
    RAW_TREES: ("cod_num", "cargado_en"),
    RAW_SPECIES: ("codigo_especie",),
    RAW_DISTRICTS: ("num_dto",),
    RAW_NEIGHBOURHOODS: ("num_barrio",),
    RAW_PARKS: ("num_parque",),
}

# First column of each raw table, reported as the violating row's key.
ROW_KEY_COLUMN = {
    RAW_TREES: "cod_num",
    RAW_CORRECTIONS: "cod_num",
    RAW_SPECIES: "codigo_especie",
    RAW_DISTRICTS: "num_dto",
    RAW_NEIGHBOURHOODS: "num_barrio",
    RAW_PARKS: "num_parque",
}

# Height bands of the size reports, from small to tall, and the label of an
# unmeasured tree.
HEIGHT_BANDS = ("PEQUEÑO", "MEDIO", "ALTO", "MUY_ALTO")
NO_HEIGHT_BAND = "SIN_DATO"

# Columns a field correction may change.
CORRECTABLE_COLUMNS = (
    "perimetro",
    "altura",
    "riesgo_caida",
    "estado_sanitario",
    "necesidad_poda",
    "fecha_ultima_poda",
    "coste_mantenimiento",
)
