"""Publishing tables as text files from which every value can be read back exactly.

Fields are separated by semicolons and quoted where needed.  ``\\N`` stands for
null, so it stays apart from empty text; backslashes are doubled and line
breaks written as ``\\n`` and ``\\r``, so each row is one line and large files
can be read in parts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from arboreal.plans.star import Star
from arboreal.sources.record_log import CurrentFolder
from arboreal.sources.text_delivery import as_text, typed

_FORMAT = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
}


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def _unescaped(text: Column) -> Column:
    # Between doubled backslashes, a single one can only start a line break.
    parts = F.transform(F.split(text, r"\\\\", -1), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def write_text(table: DataFrame, path: str) -> None:
    """Writes a table of texts, numbers and dates to a new folder of text files with a header."""
    columns = [_escaped(F.col(f.name)) if isinstance(f.dataType, StringType) else F.col(f.name).cast("string") for f in table.schema.fields]
    table.select(*[c.alias(f.name) for c, f in zip(columns, table.schema.fields, strict=True)]).write.options(**_FORMAT).csv(path)


def read_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads what ``write_text`` wrote, with the types of ``schema``."""
    lines = spark.read.options(**_FORMAT).schema(as_text(schema)).csv(path)
    return lines.select(*[(_unescaped(F.col(f.name)) if isinstance(f.dataType, StringType) else typed(F.col(f.name), f.dataType)).alias(f.name) for f in schema.fields])


def open_inventory(star: Star) -> DataFrame:
    """One flat row per tree, with the names of what it refers to; a tree without a park or neighbourhood keeps its row."""
    species = star.species.select(F.col("codigo_especie").alias("cod_especie"), "nombre_comun", "nombre_cientifico", "nivel_alergenico", "toxicidad_mascotas", "tipo_hoja")
    joined = (
        star.fact.join(star.districts.select(F.col("num_distrito").alias("n_distrito"), "nombre_distrito"), "n_distrito", "left")
        .join(star.neighbourhoods.select(F.col("num_barrio").alias("n_barrio"), "nombre_barrio"), "n_barrio", "left")
        .join(star.parks.select(F.col("num_parque").alias("n_parque"), "nombre_parque"), "n_parque", "left")
        .join(species, "cod_especie", "left")
    )
    return joined.select(
        "cod_num", "nombre_distrito", "nombre_barrio", "nombre_parque", *species.columns[1:], "perimetro", "altura", "edad_arbol",
        "estado_sanitario", "riesgo_caida", "necesidad_poda", "fecha_ultima_poda", "coste_mantenimiento",
    )


class OpenData:
    """The public export under ``path``.  Readers keep the previous one until the next is complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.current = CurrentFolder(spark, f"{self.path}/current")

    def publish(self, table: DataFrame) -> DataFrame:
        """Writes the table as text files, makes them the current ones and returns them read back."""
        folder = f"{self.path}/{uuid.uuid4().hex[:12]}"
        write_text(table, folder)
        self.current.move(folder)
        return self.read(table.schema)

    def read(self, schema: StructType) -> DataFrame:
        return read_text(self.spark, self.current.get().folder, schema)
