"""The load, cleaning, correction, integrity and profile jobs restated in plain SQL.

Like ``reports_sql``, written for DuckDB over the raw tables registered as
views under their own names, as an independent statement of each job's
result for the tests.  Statements over the star go through ``with_star``.
"""

from __future__ import annotations

from arboreal.plans.reports_sql import INTERVENTION_PRIORITY_SQL, REPORTS_SQL, with_star
from arboreal.schema import CORRECTABLE_COLUMNS
from arboreal.sources.raw import RAW_SCHEMAS

HEIGHT_REPAIR = """CAST(CASE WHEN altura > 0 AND altura <= 50 THEN altura
  WHEN altura > 50 AND altura <= 500 THEN round(altura * 0.1, 2) END AS DECIMAL(6,2))"""
GIRTH_REPAIR = """CAST(CASE WHEN perimetro >= 1 AND perimetro <= 650 THEN perimetro
  WHEN perimetro > 650 AND perimetro <= 6500 THEN round(perimetro * 0.1, 2) END AS DECIMAL(10,2))"""

LOAD_DISTRICTS_SQL = with_star("SELECT * FROM dim_distrito")
LOAD_NEIGHBOURHOODS_SQL = with_star("SELECT * FROM dim_barrio")
LOAD_SPECIES_SQL = with_star("SELECT * FROM dim_especie")
LOAD_PARKS_SQL = with_star("SELECT * FROM dim_parque")
LOAD_INVENTORY_SQL = with_star("SELECT * FROM fact_loaded")
CLEAN_INVENTORY_SQL = with_star("SELECT * FROM fact_arbol")
INVENTORY_AS_OF_SQL = with_star(
    "SELECT * FROM fact_loaded",
    trees="(SELECT * FROM arbol WHERE cargado_en <= TIMESTAMPTZ '2025-01-01 00:00:00+00')",
)
REPAIR_HEIGHT_SQL = with_star(f"SELECT cod_num, altura, {HEIGHT_REPAIR} AS altura_limpia FROM fact_loaded")
REPAIR_GIRTH_SQL = with_star(f"SELECT cod_num, perimetro, {GIRTH_REPAIR} AS perimetro_limpio FROM fact_loaded")
DROP_IMPOSSIBLE_SQL = with_star(
    "SELECT * FROM fact_loaded WHERE NOT coalesce(altura > 500 OR perimetro > 6500, FALSE)"
)
NORMALIZE_MEASURES_SQL = with_star(
    f"SELECT * REPLACE ({HEIGHT_REPAIR} AS altura, {GIRTH_REPAIR} AS perimetro) FROM fact_loaded"
)
REPAIR_FUNCTIONS_SQL = with_star(
    f"""SELECT cod_num, CAST({HEIGHT_REPAIR} AS DECIMAL(10,2)) AS altura_limpia,
    {GIRTH_REPAIR} AS perimetro_limpio FROM fact_loaded"""
)

CLEANING_AUDIT_SQL = with_star(
    f"""
SELECT measure, outcome, count(*) AS num_arboles FROM (
  SELECT 'altura' AS measure,
    CASE WHEN altura IS NULL THEN 'null' WHEN altura > 500 THEN 'impossible'
         WHEN {HEIGHT_REPAIR} IS NULL THEN 'nulled' WHEN {HEIGHT_REPAIR} = altura THEN 'kept'
         ELSE 'rescaled' END AS outcome
  FROM fact_loaded
  UNION ALL
  SELECT 'perimetro',
    CASE WHEN perimetro IS NULL THEN 'null' WHEN perimetro > 6500 THEN 'impossible'
         WHEN {GIRTH_REPAIR} IS NULL THEN 'nulled' WHEN {GIRTH_REPAIR} = perimetro THEN 'kept'
         ELSE 'rescaled' END
  FROM fact_loaded
) GROUP BY ALL
"""
)

UPDATE_BY_ID_SQL = with_star(
    """SELECT * REPLACE (CASE WHEN cod_num = (SELECT min(cod_num) FROM fact_arbol)
    THEN CAST(5400.00 AS DECIMAL(10,2)) ELSE perimetro END AS perimetro) FROM fact_arbol"""
)
LOOKUP_BY_ID_SQL = with_star("SELECT * FROM fact_arbol WHERE cod_num = (SELECT min(cod_num) FROM fact_arbol)")
RANK_BY_GIRTH_SQL = with_star(
    "SELECT cod_num, perimetro, row_number() OVER (ORDER BY perimetro DESC NULLS LAST, cod_num) AS posicion FROM fact_arbol"
)
PREVIEW_TABLES_SQL = with_star(
    """
SELECT * FROM (SELECT 'dim_distrito' AS table_name, CAST(num_distrito AS VARCHAR) AS row_key FROM dim_distrito ORDER BY num_distrito LIMIT 20)
UNION ALL SELECT * FROM (SELECT 'dim_barrio', CAST(num_barrio AS VARCHAR) FROM dim_barrio ORDER BY num_barrio LIMIT 20)
UNION ALL SELECT * FROM (SELECT 'dim_parque', CAST(num_parque AS VARCHAR) FROM dim_parque ORDER BY num_parque LIMIT 20)
UNION ALL SELECT * FROM (SELECT 'dim_especie', codigo_especie FROM dim_especie ORDER BY codigo_especie COLLATE C LIMIT 20)
UNION ALL SELECT * FROM (SELECT 'fact_arbol', CAST(cod_num AS VARCHAR) FROM fact_arbol ORDER BY cod_num LIMIT 20)
"""
)
DIMENSION_COVERAGE_SQL = with_star(
    """
SELECT 'distrito' AS dimension, CAST(num_distrito AS VARCHAR) AS member_key, nombre_distrito AS member_name
FROM dim_distrito WHERE num_distrito NOT IN (SELECT n_distrito FROM fact_arbol)
UNION ALL SELECT 'barrio', CAST(num_barrio AS VARCHAR), nombre_barrio FROM dim_barrio
WHERE num_barrio NOT IN (SELECT n_barrio FROM fact_arbol WHERE n_barrio IS NOT NULL)
UNION ALL SELECT 'parque', CAST(num_parque AS VARCHAR), nombre_parque FROM dim_parque
WHERE num_parque NOT IN (SELECT n_parque FROM fact_arbol WHERE n_parque IS NOT NULL)
UNION ALL SELECT 'especie', codigo_especie, nombre_comun FROM dim_especie
WHERE codigo_especie NOT IN (SELECT cod_especie FROM fact_arbol)
"""
)


def _round2(p: str, q: str, kind: str = "DECIMAL(10,2)") -> str:
    """Exact half-up rounding of P / Q to two places, for non-negative integers; null when Q is 0 or null."""
    return f"CAST(((200 * ({p}) + ({q})) // nullif(2 * ({q}), 0)) * 0.01 AS {kind})"


def _mean(column: str) -> str:
    return _round2(f"CAST(sum({column}) * 100 AS HUGEINT)", f"100 * count({column})")


DISTRICT_DASHBOARD_SQL = with_star(
    f"""
SELECT d.num_distrito, d.nombre_distrito, count(*) AS num_arboles,
  {_mean('f.altura')} AS altura_media, {_mean('f.perimetro')} AS perimetro_medio,
  count(*) FILTER (WHERE f.riesgo_caida = 'ALTO') AS num_riesgo_alto,
  {_round2("100 * count(*) FILTER (WHERE f.riesgo_caida = 'ALTO')", "count(*)")} AS pct_riesgo_alto,
  count(DISTINCT f.cod_especie) AS especies_distintas,
  {_round2("1000 * count(*)", "d.poblacion", "DECIMAL(20,2)")} AS arboles_por_1000_hab,
  {_round2("100 * count(*)", "CAST(d.superficie_km2 * 100 AS BIGINT)", "DECIMAL(20,2)")} AS arboles_por_km2
FROM fact_arbol f JOIN dim_distrito d ON f.n_distrito = d.num_distrito
GROUP BY d.num_distrito, d.nombre_distrito, d.poblacion, d.superficie_km2
"""
)

SPECIES_PROFILE_SQL = with_star(
    f"""
SELECT e.codigo_especie, e.nombre_comun, count(*) AS num_arboles,
  {_mean('f.altura')} AS altura_media, {_mean('f.perimetro')} AS perimetro_medio,
  {_round2("100 * count(*) FILTER (WHERE f.riesgo_caida = 'ALTO')", "count(*)")} AS pct_riesgo_alto,
  e.nivel_alergenico, e.toxicidad_mascotas, e.tipo_hoja
FROM fact_arbol f JOIN dim_especie e ON f.cod_especie = e.codigo_especie
GROUP BY e.codigo_especie, e.nombre_comun, e.nivel_alergenico, e.toxicidad_mascotas, e.tipo_hoja
"""
)

PARK_PROFILE_SQL = with_star(
    f"""
SELECT p.num_parque, p.nombre_parque, count(*) AS num_arboles,
  {_round2("100 * count(*)", "CAST(p.dimension_ha * 100 AS BIGINT)", "DECIMAL(20,2)")} AS arboles_por_ha,
  CAST(sum(coalesce(f.coste_mantenimiento, 0)) AS DECIMAL(20,2)) AS coste_total,
  {_mean('f.coste_mantenimiento')} AS coste_medio,
  {_round2("100 * count(*) FILTER (WHERE e.nivel_alergenico >= 2)", "count(*)")} AS pct_alergenicos_altos,
  {_round2("100 * count(*) FILTER (WHERE e.toxicidad_mascotas = 'TOXICO')", "count(*)")} AS pct_toxicos
FROM fact_arbol f
JOIN dim_parque p ON f.n_parque = p.num_parque
JOIN dim_especie e ON f.cod_especie = e.codigo_especie
GROUP BY p.num_parque, p.nombre_parque, p.dimension_ha
"""
)

NEIGHBOURHOOD_DENSITY_SQL = with_star(
    f"""
SELECT b.num_barrio, b.nombre_barrio, count(*) AS num_arboles,
  {_round2("1000 * count(*)", "b.poblacion", "DECIMAL(20,2)")} AS arboles_por_1000_hab,
  {_round2("100 * count(*)", "CAST(b.superficie_km2 * 100 AS BIGINT)", "DECIMAL(20,2)")} AS arboles_por_km2
FROM fact_arbol f JOIN dim_barrio b ON f.n_barrio = b.num_barrio
GROUP BY b.num_barrio, b.nombre_barrio, b.poblacion, b.superficie_km2
"""
)

_USABLE = {
    "perimetro": "perimetro IS NOT NULL",
    "altura": "altura IS NOT NULL",
    "riesgo_caida": "upper(riesgo_caida) IN ('BAJO', 'MEDIO', 'ALTO')",
    "estado_sanitario": "upper(estado_sanitario) IN ('SANO', 'REGULAR', 'MALO', 'SECO')",
    "necesidad_poda": "necesidad_poda IN (0, 1)",
    "fecha_ultima_poda": "fecha_ultima_poda IS NOT NULL",
    "coste_mantenimiento": "coste_mantenimiento >= 0",
}
_VALUE = {"riesgo_caida": "upper(riesgo_caida)", "estado_sanitario": "upper(estado_sanitario)"}
_LATEST_FIELDS = ",\n  ".join(
    f"arg_max({_VALUE.get(c, c)}, corregido_en) FILTER (WHERE {_USABLE[c]}) AS new_{c},"
    f" count(*) FILTER (WHERE {_USABLE[c]}) AS has_{c}"
    for c in CORRECTABLE_COLUMNS
)
_CORRECTED = ",\n  ".join(
    f"CASE WHEN coalesce(c.has_{col}, 0) > 0 THEN "
    + (
        HEIGHT_REPAIR.replace("altura", f"c.new_{col}")
        if col == "altura"
        else GIRTH_REPAIR.replace("perimetro", f"c.new_{col}")
        if col == "perimetro"
        else f"c.new_{col}"
    )
    + f" ELSE f.{col} END AS {col}"
    for col in CORRECTABLE_COLUMNS
)
CORRECTED_FACT_CTE = f"""
latest_corrections AS (
  SELECT cod_num,
  {_LATEST_FIELDS}
  FROM arbol_correccion GROUP BY cod_num
),
fact_corrected AS (
  SELECT f.* REPLACE (
  {_CORRECTED})
  FROM fact_arbol f LEFT JOIN latest_corrections c ON f.cod_num = c.cod_num
)"""

APPLY_CORRECTIONS_SQL = with_star(
    """SELECT cod_num, n_parque, n_distrito, n_barrio, cod_especie, perimetro, altura, edad_arbol,
  estado_sanitario, riesgo_caida, necesidad_poda, fecha_ultima_poda, coste_mantenimiento, cargado_en
  FROM fact_corrected""",
    more=CORRECTED_FACT_CTE,
)
PRIORITY_AFTER_CORRECTIONS_SQL = with_star(
    INTERVENTION_PRIORITY_SQL.replace("FROM fact_arbol f", "FROM fact_corrected f"), more=CORRECTED_FACT_CTE
)

# --- Integrity checks over the raw tables --------------------------------------------

CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'arbol' AS table_name, 'not_null:cod_num' AS rule, CAST(cod_num AS VARCHAR) AS row_key FROM arbol WHERE cod_num IS NULL
  UNION ALL SELECT 'arbol', 'not_null:n_distrito', CAST(cod_num AS VARCHAR) FROM arbol WHERE n_distrito IS NULL
  UNION ALL SELECT 'arbol', 'not_null:cod_especie', CAST(cod_num AS VARCHAR) FROM arbol WHERE cod_especie IS NULL
  UNION ALL SELECT 'especie', 'not_null:codigo_especie', codigo_especie FROM especie WHERE codigo_especie IS NULL
  UNION ALL SELECT 'distrito', 'not_null:num_dto', CAST(num_dto AS VARCHAR) FROM distrito WHERE num_dto IS NULL
  UNION ALL SELECT 'distrito', 'not_null:nbre_dto', CAST(num_dto AS VARCHAR) FROM distrito WHERE nbre_dto IS NULL
  UNION ALL SELECT 'barrio', 'not_null:num_barrio', CAST(num_barrio AS VARCHAR) FROM barrio WHERE num_barrio IS NULL
  UNION ALL SELECT 'barrio', 'not_null:nombre_barrio', CAST(num_barrio AS VARCHAR) FROM barrio WHERE nombre_barrio IS NULL
  UNION ALL SELECT 'parque', 'not_null:num_parque', CAST(num_parque AS VARCHAR) FROM parque WHERE num_parque IS NULL
)
"""

CHECK_PRIMARY_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'arbol' AS table_name, 'primary_key' AS rule, CAST(cod_num AS VARCHAR) AS row_key
  FROM (SELECT DISTINCT * FROM arbol) GROUP BY cod_num, cargado_en HAVING count(*) > 1
  UNION ALL SELECT 'especie', 'primary_key', codigo_especie
  FROM (SELECT DISTINCT * FROM especie) GROUP BY codigo_especie HAVING count(*) > 1
  UNION ALL SELECT 'distrito', 'primary_key', CAST(num_dto AS VARCHAR)
  FROM (SELECT DISTINCT * FROM distrito) GROUP BY num_dto HAVING count(*) > 1
  UNION ALL SELECT 'barrio', 'primary_key', CAST(num_barrio AS VARCHAR)
  FROM (SELECT DISTINCT * FROM barrio) GROUP BY num_barrio HAVING count(*) > 1
  UNION ALL SELECT 'parque', 'primary_key', CAST(num_parque AS VARCHAR)
  FROM (SELECT DISTINCT * FROM parque) GROUP BY num_parque HAVING count(*) > 1
)
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT 'arbol' AS table_name, rule, row_key FROM (
  SELECT 'foreign_key:n_distrito' AS rule, CAST(cod_num AS VARCHAR) AS row_key FROM arbol
  WHERE n_distrito IS NOT NULL AND n_distrito NOT IN (SELECT num_dto FROM distrito WHERE num_dto IS NOT NULL)
  UNION ALL SELECT 'foreign_key:n_barrio', CAST(cod_num AS VARCHAR) FROM arbol
  WHERE n_barrio IS NOT NULL AND n_barrio NOT IN (SELECT num_barrio FROM barrio WHERE num_barrio IS NOT NULL)
  UNION ALL SELECT 'foreign_key:n_parque', CAST(cod_num AS VARCHAR) FROM arbol
  WHERE n_parque IS NOT NULL AND n_parque NOT IN (SELECT num_parque FROM parque WHERE num_parque IS NOT NULL)
  UNION ALL SELECT 'foreign_key:cod_especie', CAST(cod_num AS VARCHAR) FROM arbol
  WHERE cod_especie IS NOT NULL
    AND upper(cod_especie) NOT IN (SELECT upper(codigo_especie) FROM especie WHERE codigo_especie IS NOT NULL)
)
"""

CHECK_RANGES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'especie' AS table_name, 'ck_especie_nivel_alergenico' AS rule, codigo_especie AS row_key
  FROM especie WHERE NOT (nivel_alergenico BETWEEN 0 AND 3)
  UNION ALL SELECT 'distrito', 'ck_distrito_superficie', CAST(num_dto AS VARCHAR) FROM distrito WHERE round(superficie_km2, 2) < 0
  UNION ALL SELECT 'distrito', 'ck_distrito_poblacion', CAST(num_dto AS VARCHAR) FROM distrito WHERE round(poblacion) < 0
  UNION ALL SELECT 'barrio', 'ck_barrio_superficie', CAST(num_barrio AS VARCHAR) FROM barrio WHERE round(superficie_km2, 2) < 0
  UNION ALL SELECT 'barrio', 'ck_barrio_poblacion', CAST(num_barrio AS VARCHAR) FROM barrio WHERE poblacion < 0
  UNION ALL SELECT 'parque', 'ck_parque_dimension', CAST(num_parque AS VARCHAR) FROM parque WHERE round(dimension_ha, 2) < 0
  UNION ALL SELECT 'arbol', 'ck_fact_necesidad_poda', CAST(cod_num AS VARCHAR) FROM arbol WHERE necesidad_poda NOT IN (0, 1)
  UNION ALL SELECT 'arbol', 'ck_fact_edad_arbol', CAST(cod_num AS VARCHAR) FROM arbol WHERE NOT (edad_arbol BETWEEN 0 AND 200)
  UNION ALL SELECT 'arbol', 'ck_fact_coste', CAST(cod_num AS VARCHAR) FROM arbol WHERE coste_mantenimiento < 0
)
"""

CHECK_ENUMS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'arbol' AS table_name, 'enum:estado_sanitario' AS rule, CAST(cod_num AS VARCHAR) AS row_key FROM arbol
  WHERE upper(estado_sanitario) NOT IN ('SANO', 'REGULAR', 'MALO', 'SECO')
  UNION ALL SELECT 'arbol', 'enum:riesgo_caida', CAST(cod_num AS VARCHAR) FROM arbol
  WHERE upper(riesgo_caida) NOT IN ('BAJO', 'MEDIO', 'ALTO')
  UNION ALL SELECT 'especie', 'enum:polinizacion', codigo_especie FROM especie
  WHERE upper(polinizacion) NOT IN ('VIENTO', 'INSECTOS', 'MIXTA')
  UNION ALL SELECT 'especie', 'enum:toxicidad_mascotas', codigo_especie FROM especie
  WHERE upper(toxicidad_mascotas) NOT IN ('TOXICO', 'NO_REPORTADO')
  UNION ALL SELECT 'especie', 'enum:tipo_hoja', codigo_especie FROM especie
  WHERE upper(tipo_hoja) NOT IN ('CADUCA', 'PERENNE', 'SEMICADUCA', 'DESCONOCIDA')
)
"""

CHECK_TYPES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'arbol' AS table_name, 'type:cod_especie' AS rule, CAST(cod_num AS VARCHAR) AS row_key FROM arbol WHERE length(cod_especie) > 10
  UNION ALL SELECT 'especie', 'type:codigo_especie', codigo_especie FROM especie WHERE length(codigo_especie) > 10
  UNION ALL SELECT 'especie', 'type:nombre_comun', codigo_especie FROM especie WHERE length(nombre_comun) > 150
  UNION ALL SELECT 'especie', 'type:nombre_cientifico', codigo_especie FROM especie WHERE length(nombre_cientifico) > 150
  UNION ALL SELECT 'especie', 'type:tipo_planta', codigo_especie FROM especie WHERE length(tipo_planta) > 30
  UNION ALL SELECT 'especie', 'type:estado', codigo_especie FROM especie WHERE length(estado) > 20
  UNION ALL SELECT 'distrito', 'type:nbre_dto', CAST(num_dto AS VARCHAR) FROM distrito WHERE length(nbre_dto) > 60
  UNION ALL SELECT 'barrio', 'type:nombre_barrio', CAST(num_barrio AS VARCHAR) FROM barrio WHERE length(nombre_barrio) > 60
  UNION ALL SELECT 'parque', 'type:nombre_parque', CAST(num_parque AS VARCHAR) FROM parque WHERE length(nombre_parque) > 120
  UNION ALL SELECT 'distrito', 'type:poblacion', CAST(num_dto AS VARCHAR) FROM distrito
  WHERE isnan(round(poblacion)) OR round(poblacion) > 2147483647 OR round(poblacion) < -2147483648
  UNION ALL SELECT 'barrio', 'type:poblacion', CAST(num_barrio AS VARCHAR) FROM barrio
  WHERE poblacion > 2147483647 OR poblacion < -2147483648
  UNION ALL SELECT 'distrito', 'type:superficie_km2', CAST(num_dto AS VARCHAR) FROM distrito WHERE abs(round(superficie_km2, 2)) >= 100000
  UNION ALL SELECT 'barrio', 'type:superficie_km2', CAST(num_barrio AS VARCHAR) FROM barrio WHERE abs(round(superficie_km2, 2)) >= 100000
  UNION ALL SELECT 'parque', 'type:dimension_ha', CAST(num_parque AS VARCHAR) FROM parque WHERE abs(round(dimension_ha, 2)) >= 100000000
)
"""

VALIDATE_STAR_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT * FROM ({q})"
    for q in (CHECK_NOT_NULL_SQL, CHECK_PRIMARY_KEYS_SQL, CHECK_FOREIGN_KEYS_SQL, CHECK_RANGES_SQL, CHECK_ENUMS_SQL, CHECK_TYPES_SQL)
) + ")"

QUARANTINE_SUMMARY_SQL = f"""
SELECT table_name, rule, count(*) AS violations,
  count(DISTINCT row_key) + max(CASE WHEN row_key IS NULL THEN 1 ELSE 0 END) AS keys
FROM ({VALIDATE_STAR_SQL}) GROUP BY table_name, rule
"""


def _profile(table: str) -> str:
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS num_rows,"
        f" count(*) - count({c}) AS num_nulls, count(DISTINCT {c}) AS num_distinct FROM {table}"
        for c in cols
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile(t) for t in ("arbol", "arbol_correccion", "especie", "distrito", "barrio", "parque")
)

PUBLISH_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({with_star(sql)})" for name, sql in REPORTS_SQL.items()
)

REBUILD_TREE_DATABASE_SQL = with_star(
    """
SELECT 'dim_distrito' AS table_name, (SELECT count(*) FROM dim_distrito) AS row_count
UNION ALL SELECT 'dim_barrio', (SELECT count(*) FROM dim_barrio)
UNION ALL SELECT 'dim_especie', (SELECT count(*) FROM dim_especie)
UNION ALL SELECT 'dim_parque', (SELECT count(*) FROM dim_parque)
UNION ALL SELECT 'fact_arbol', (SELECT count(*) FROM fact_arbol)
UNION ALL SELECT 'quarantine',
  (SELECT count(*) FROM distrito) - (SELECT count(*) FROM dim_distrito)
  + (SELECT count(*) FROM barrio) - (SELECT count(*) FROM dim_barrio)
  + (SELECT count(*) FROM (SELECT DISTINCT * FROM parque)) - (SELECT count(*) FROM dim_parque)
  + (SELECT count(*) FROM especie) - (SELECT count(*) FROM dim_especie)
  + (SELECT count(DISTINCT cod_num) FROM arbol) - (SELECT count(*) FROM fact_loaded)
"""
)

CORRECTION_ORPHANS_SQL = with_star(
    "SELECT * FROM arbol_correccion WHERE cod_num NOT IN (SELECT cod_num FROM fact_arbol)"
)

_OVERDUE = """f.necesidad_poda = 1 AND (f.fecha_ultima_poda IS NULL
    OR f.fecha_ultima_poda < CAST(f.cargado_en AS DATE) - INTERVAL 24 MONTH)"""

PRUNING_BACKLOG_SQL = with_star(
    f"""
SELECT f.n_distrito AS num_distrito, d.nombre_distrito, f.cod_num, f.cod_especie, e.nombre_comun,
  f.fecha_ultima_poda, CAST(f.cargado_en AS DATE) - f.fecha_ultima_poda AS dias_sin_poda, f.riesgo_caida
FROM fact_arbol f
JOIN dim_distrito d ON f.n_distrito = d.num_distrito
JOIN dim_especie e ON f.cod_especie = e.codigo_especie
WHERE {_OVERDUE}
"""
)

PRUNING_BACKLOG_BY_DISTRICT_SQL = with_star(
    f"""
SELECT d.num_distrito, d.nombre_distrito, count(*) AS arboles_pendientes,
  count(*) FILTER (WHERE f.fecha_ultima_poda IS NULL) AS nunca_podados,
  min(f.fecha_ultima_poda) AS poda_mas_antigua,
  max(CAST(f.cargado_en AS DATE) - f.fecha_ultima_poda) AS max_dias_sin_poda,
  CAST(sum(f.coste_mantenimiento) AS DECIMAL(20,2)) AS coste_pendiente
FROM fact_arbol f JOIN dim_distrito d ON f.n_distrito = d.num_distrito
WHERE {_OVERDUE}
GROUP BY d.num_distrito, d.nombre_distrito
"""
)

def _risk_trend_sql(
    key: str,
    out_key: str,
    dim: str,
    dim_key: str,
    name: str,
    flag: str = "high_risk",
    flagged: str = "num_riesgo_alto",
    share: str = "pct_riesgo_alto",
) -> str:
    """Quarter-end counts per ``key`` and of its trees with ``flag``, with the fact rebuilt by brute force.

    Each quarter joins every record delivered by its end and keeps each
    tree's latest one; trees with a null ``key`` are not counted.
    """
    return with_star(
        f"""
SELECT c.{key} AS {out_key}, d.{name}, c.fin_trimestre, c.num_arboles, c.{flagged}, c.{share},
  CAST(c.{share} - p.{share} AS DECIMAL(10,2)) AS cambio_pct
FROM quarter_counts c
JOIN {dim} d ON c.{key} = d.{dim_key}
LEFT JOIN quarter_counts p ON p.{key} = c.{key} AND p.q = c.q - INTERVAL 3 MONTH
""",
        more=f"""
records_checked AS (
  SELECT cod_num, cargado_en, upper(cod_especie) AS cod_especie, n_parque, n_distrito,
    coalesce(upper(riesgo_caida) = 'ALTO', FALSE) AS high_risk,
    coalesce(necesidad_poda = 1 AND (fecha_ultima_poda IS NULL
      OR fecha_ultima_poda < CAST(cargado_en AS DATE) - INTERVAL 24 MONTH), FALSE) AS overdue,
    (n_distrito IS NOT NULL AND cod_especie IS NOT NULL AND length(cod_especie) <= 10
      AND upper(cod_especie) IN (SELECT codigo_especie FROM dim_especie)
      AND n_distrito IN (SELECT num_distrito FROM dim_distrito)
      AND (n_parque IS NULL OR n_parque IN (SELECT num_parque FROM dim_parque))
      AND (n_barrio IS NULL OR n_barrio IN (SELECT num_barrio FROM dim_barrio))
      AND coalesce(edad_arbol BETWEEN 0 AND 200, TRUE)
      AND coalesce(necesidad_poda IN (0, 1), TRUE)
      AND coalesce(coste_mantenimiento >= 0, TRUE)
      AND coalesce(upper(estado_sanitario) IN ('SANO', 'REGULAR', 'MALO', 'SECO'), TRUE)
      AND coalesce(upper(riesgo_caida) IN ('BAJO', 'MEDIO', 'ALTO'), TRUE)
      AND NOT coalesce(altura > 500 OR perimetro > 6500, FALSE)) AS accepted
  FROM arbol WHERE cargado_en IS NOT NULL
),
quarters AS (
  SELECT CAST(generate_series AS DATE) AS q FROM generate_series(
    (SELECT CAST(date_trunc('quarter', CAST(min(cargado_en) AS TIMESTAMP)) AS DATE) FROM arbol),
    (SELECT CAST(date_trunc('quarter', CAST(max(cargado_en) AS TIMESTAMP)) AS DATE) FROM arbol),
    INTERVAL 3 MONTH)
),
fact_at_quarter_end AS (
  SELECT q.q, r.* FROM quarters q JOIN records_checked r ON CAST(r.cargado_en AS TIMESTAMP) < q.q + INTERVAL 3 MONTH
  QUALIFY row_number() OVER (PARTITION BY q.q, r.cod_num ORDER BY r.cargado_en DESC) = 1
),
quarter_counts AS (
  SELECT q, CAST(q + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS fin_trimestre, {key},
    count(*) AS num_arboles, count(*) FILTER (WHERE {flag}) AS {flagged},
    {_round2(f"100 * count(*) FILTER (WHERE {flag})", "count(*)")} AS {share}
  FROM fact_at_quarter_end WHERE accepted AND {key} IS NOT NULL
  GROUP BY q, {key}
)""",
    )


SPECIES_RISK_TREND_SQL = _risk_trend_sql("cod_especie", "cod_especie", "dim_especie", "codigo_especie", "nombre_comun")
PARK_RISK_TREND_SQL = _risk_trend_sql("n_parque", "num_parque", "dim_parque", "num_parque", "nombre_parque")
DISTRICT_PRUNING_TREND_SQL = _risk_trend_sql(
    "n_distrito",
    "num_distrito",
    "dim_distrito",
    "num_distrito",
    "nombre_distrito",
    flag="overdue",
    flagged="arboles_pendientes",
    share="pct_pendientes",
)

JOBS_SQL = {
    "load_districts": LOAD_DISTRICTS_SQL,
    "load_neighbourhoods": LOAD_NEIGHBOURHOODS_SQL,
    "load_species": LOAD_SPECIES_SQL,
    "load_parks": LOAD_PARKS_SQL,
    "load_inventory": LOAD_INVENTORY_SQL,
    "inventory_as_of": INVENTORY_AS_OF_SQL,
    "merge_inventory_batch": LOAD_INVENTORY_SQL,
    "clean_inventory": CLEAN_INVENTORY_SQL,
    "backup_fact": LOAD_INVENTORY_SQL,
    "write_clustered_fact": CLEAN_INVENTORY_SQL,
    "publish_reports": PUBLISH_REPORTS_SQL,
    "rebuild_tree_database": REBUILD_TREE_DATABASE_SQL,
    "stream_inventory_load": LOAD_INVENTORY_SQL,
    "stream_trees_per_district": with_star(REPORTS_SQL["trees_per_district"]),
    "stream_high_risk_by_district": with_star(REPORTS_SQL["high_risk_by_district"]),
    "stream_quarantine": f"SELECT * FROM ({VALIDATE_STAR_SQL}) WHERE table_name = 'arbol'",
    "stream_corrections_upsert": APPLY_CORRECTIONS_SQL,
    "correction_orphans": CORRECTION_ORPHANS_SQL,
    "pruning_backlog": PRUNING_BACKLOG_SQL,
    "pruning_backlog_by_district": PRUNING_BACKLOG_BY_DISTRICT_SQL,
    "species_risk_trend": SPECIES_RISK_TREND_SQL,
    "park_risk_trend": PARK_RISK_TREND_SQL,
    "district_pruning_trend": DISTRICT_PRUNING_TREND_SQL,
    "repair_height": REPAIR_HEIGHT_SQL,
    "repair_girth": REPAIR_GIRTH_SQL,
    "drop_impossible": DROP_IMPOSSIBLE_SQL,
    "normalize_measures": NORMALIZE_MEASURES_SQL,
    "repair_functions_sql": REPAIR_FUNCTIONS_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "update_by_id": UPDATE_BY_ID_SQL,
    "lookup_by_id": LOOKUP_BY_ID_SQL,
    "rank_by_girth": RANK_BY_GIRTH_SQL,
    "preview_tables": PREVIEW_TABLES_SQL,
    "dimension_coverage": DIMENSION_COVERAGE_SQL,
    "district_dashboard": DISTRICT_DASHBOARD_SQL,
    "species_profile": SPECIES_PROFILE_SQL,
    "park_profile": PARK_PROFILE_SQL,
    "neighbourhood_density": NEIGHBOURHOOD_DENSITY_SQL,
    "apply_corrections": APPLY_CORRECTIONS_SQL,
    "priority_after_corrections": PRIORITY_AFTER_CORRECTIONS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "check_ranges": CHECK_RANGES_SQL,
    "check_enums": CHECK_ENUMS_SQL,
    "check_types": CHECK_TYPES_SQL,
    "validate_star": VALIDATE_STAR_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
}
"""Each job's result as a DuckDB statement over the raw tables."""
