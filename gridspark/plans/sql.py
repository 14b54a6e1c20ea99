"""Reference DuckDB SQL that builds the clean tables from the raw tables. Tests compare the Spark plans against it."""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]"


def number(expr: str) -> str:
    trimmed = rf"regexp_replace({expr}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({trimmed} AS DOUBLE)) THEN TRY_CAST({trimmed} AS DOUBLE) END"""


def parse_timestamp(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND {expr} >= '0001' THEN TRY_CAST({expr} AS TIMESTAMP) END"""


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def name_key(expr: str) -> str:
    """Build SQL to normalize a name.

    DuckDB lacks NFKD, so this handles only accents and the compatibility characters used in plant names.
    """
    key = f"strip_accents(upper({expr}))"
    for character, ascii_text in zip(
        "ⅠⅡⅢⅣⅤⅥ\N{NO-BREAK SPACE}", ("I", "II", "III", "IV", "V", "VI", " ")
    ):
        key = f"replace({key}, chr({ord(character)}), '{ascii_text}')"
    for suffix, replacement in (
        (r"\pN+", ""),
        (r"G\pN+", ""),
        (rf"CC{WHITESPACE_PATTERN}*\pN*", " CC"),
    ):
        key = rf"regexp_replace({key}, '{WHITESPACE_PATTERN}{suffix}(\n?)$', '{replacement}\1')"
    return strip_whitespace(key)


def first_unit_per_plant(units_table: str, order_by: str) -> str:
    return f"""
SELECT codigo_planta AS plant_code, {strip_whitespace("nombre_unidad")} AS unit_name, tipo_generacion AS gen_type,
       ({parse_timestamp("fpo")})::DATE AS commissioned_on
FROM {units_table} QUALIFY row_number() OVER (PARTITION BY codigo_planta ORDER BY {order_by}) = 1"""


MONTH = "date_trunc('month', date)::DATE"
VERSION_RANK = (
    "coalesce(list_position(['TX1', 'TX2', 'TX3', 'TXF', 'TXR'], tx_version), 6)"
)

SPOT_DELIVERIES = f"""
SELECT codigo_variable AS variable, moment::DATE AS date, hour(moment)::INT AS hour, {number("valor")} AS price,
       tx_version, seq, received_at
FROM (SELECT *, {parse_timestamp("fecha_hora")} AS moment FROM spot_feed) WHERE variable IS NOT NULL AND moment IS NOT NULL"""

SPOT_LATEST_ALL_VARIABLES = f"""
SELECT variable, date, hour, price, tx_version, seq, count(*) OVER (PARTITION BY variable, date, hour) AS deliveries
FROM ({SPOT_DELIVERIES})
QUALIFY row_number() OVER (PARTITION BY variable, date, hour ORDER BY {VERSION_RANK} DESC, seq DESC) = 1"""

SERIES_PRICES = f"SELECT variable, date, hour, price FROM ({SPOT_LATEST_ALL_VARIABLES}) WHERE price IS NOT NULL"

SPOT_PRICE = (
    f"SELECT date, hour, price FROM ({SERIES_PRICES}) WHERE variable = 'PB_Nal'"
)

SHEET_PRICE = rf"""
SELECT date, hour, price
FROM (SELECT *, ({parse_timestamp("fecha")})::DATE AS date, label[2:]::INT AS hour, {number("cell")} AS price
      FROM (UNPIVOT spot_sheets ON COLUMNS('^h\d\d$') INTO NAME label VALUE cell))
WHERE date IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, hour ORDER BY source_file, row_no) = 1"""

PLANTS = first_unit_per_plant("plant_master", "seq")

OPERATOR_MAP = f"""
SELECT nombre AS name, {name_key("nombre")} AS name_key, operador AS operator, estado AS status,
       departamento AS department, municipio AS municipality
FROM plant_registry QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY seq) = 1"""

UNIT_NAME_KEYS = f"""
SELECT *, {name_key("unit_name")} AS name_key
FROM (SELECT seq, {strip_whitespace("nombre_unidad")} AS unit_name FROM plant_master)"""


def enrich_with_plants(facts_sql: str, plants_sql: str = PLANTS) -> str:
    return f"""
SELECT keyed.* EXCLUDE (own_key), coalesce(to_key, own_key) AS match_key,
       coalesce(overrides.operador, entries.operator) AS operator,
       CASE WHEN overrides.operador IS NOT NULL THEN 'override' WHEN entries.operator IS NULL THEN 'none'
            WHEN to_key != own_key THEN 'alias' ELSE 'name' END AS matched_by
FROM (FROM ({facts_sql}) LEFT JOIN (SELECT *, {name_key("unit_name")} AS own_key FROM ({plants_sql})) USING (plant_code)) keyed
LEFT JOIN name_aliases ON from_key = own_key
LEFT JOIN ({OPERATOR_MAP}) entries ON name_key IS NOT DISTINCT FROM coalesce(to_key, own_key)
LEFT JOIN operator_overrides overrides ON overrides.codigo_planta = plant_code"""


def parse_offers(feed: str) -> str:
    return f"""
SELECT *, codigo_planta AS plant_code, {parse_timestamp("fecha_hora")} AS offer_time, offer_time::DATE AS date,
       {number("valor")} AS price
FROM {feed} WHERE plant_code IS NOT NULL AND offer_time IS NOT NULL"""


def generation_readings(feed: str) -> str:
    return f"""
SELECT *, codigo_planta AS plant_code, ({parse_timestamp("fecha")})::DATE AS date,
       {number("generacion_real_estimada")} AS gen_actual,
       {number("generacion_programada_despacho")} AS gen_scheduled,
       {number("generacion_programada_redespacho")} AS gen_redispatch
FROM {feed} WHERE plant_code IS NOT NULL AND date IS NOT NULL"""


def build_generation(feed: str) -> str:
    daily_sql = f"""
SELECT date, plant_code, coalesce(sum(gen_actual), 0) AS gen_actual, coalesce(sum(gen_scheduled), 0) AS gen_scheduled,
       coalesce(sum(gen_redispatch), 0) AS gen_redispatch
FROM ({generation_readings(feed)}) GROUP BY date, plant_code"""
    return f"""
SELECT date, coalesce(operator, 'SIN OPERADOR') AS operator, plant_code, unit_name, gen_type,
       gen_actual, gen_scheduled, gen_redispatch
FROM ({enrich_with_plants(daily_sql)})"""


PLANT_OPERATOR_MATCH = enrich_with_plants("""
SELECT codigo_planta AS plant_code
FROM (SELECT codigo_planta FROM plant_master UNION SELECT codigo_planta FROM offer_feed
      UNION SELECT codigo_planta FROM generation_feed)
WHERE plant_code IS NOT NULL""")

OFFER_ROWS = parse_offers("offer_feed")
SINGLE_OFFERS = f"SELECT plant_code, offer_time, date, price FROM ({OFFER_ROWS}) WHERE price IS NOT NULL"
OFFER_DAYS = f"SELECT date, plant_code, avg(price) AS offer_price FROM ({OFFER_ROWS}) GROUP BY ALL"
OFFER_COLUMNS = (
    "date, operator, plant_code, unit_name, gen_type, commissioned_on, offer_price"
)
OFFER_PRICE = f"SELECT {OFFER_COLUMNS} FROM ({enrich_with_plants(OFFER_DAYS)})"

GENERATION_READINGS = generation_readings("generation_feed")
GENERATION = build_generation("generation_feed")
