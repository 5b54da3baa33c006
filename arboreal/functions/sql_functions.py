"""The two measure repairs as named SQL functions, for analysts working in SQL.

They are SQL user-defined functions: Spark inlines their body into the
calling projection, so they run as native expressions (no Python), exactly
like ``repair_height`` and ``repair_girth`` in ``measures``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

HEIGHT_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION fn_altura_limpia(altura DECIMAL(10,2))
RETURNS DECIMAL(10,2)
DETERMINISTIC
RETURN CASE
  WHEN altura > 0 AND altura <= 50 THEN altura
  WHEN altura > 50 AND altura <= 500 THEN round(altura * 0.1, 2)
END
"""

GIRTH_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION fn_perimetro_limpio(perimetro DECIMAL(10,2))
RETURNS DECIMAL(10,2)
DETERMINISTIC
RETURN CASE
  WHEN perimetro >= 1 AND perimetro <= 650 THEN perimetro
  WHEN perimetro > 650 AND perimetro <= 6500 THEN round(perimetro * 0.1, 2)
END
"""


def register_repair_functions(spark: SparkSession) -> None:
    """Registers ``fn_altura_limpia`` and ``fn_perimetro_limpio`` in the session, replacing earlier ones."""
    spark.sql(HEIGHT_FUNCTION_SQL)
    spark.sql(GIRTH_FUNCTION_SQL)


def repaired_through_sql(fact: DataFrame) -> DataFrame:
    """(cod_num, altura_limpia, perimetro_limpio) computed by calling the SQL functions."""
    spark = fact.sparkSession
    register_repair_functions(spark)
    view = f"trees_{uuid.uuid4().hex[:12]}"
    fact.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT cod_num, fn_altura_limpia(altura) AS altura_limpia, "
        f"fn_perimetro_limpio(perimetro) AS perimetro_limpio FROM {view}"
    )
