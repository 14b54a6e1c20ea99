"""DuckDB reference queries for the expected output of the batch jobs. Tests compare the Spark results against these."""

from gridspark.plans import sql as clean
from gridspark.plans.sql import (
    OFFER_COLUMNS,
    VERSION_RANK,
    enrich_with_plants,
    number,
    parse_timestamp,
)
from gridspark.sources.sql import FEED_REQUEST_OUTCOMES, RAW_RECORDS

SPOT_PRICE_LOAD = clean.SPOT_PRICE
SPOT_SHEET_LOAD = clean.SHEET_PRICE
PLANT_MASTER_LOAD = clean.PLANTS
OPERATOR_MAP_LOAD = clean.OPERATOR_MAP
OFFER_PRICE_LOAD = clean.OFFER_PRICE
GENERATION_LOAD = clean.GENERATION

MARKET_REFRESH = f"""
SELECT 'offer_price' AS table_name, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (operator IS NULL) AS missing_operators
FROM ({clean.OFFER_PRICE})
UNION ALL SELECT 'generation', count(*), min(date), max(date), count(*) FILTER (operator = 'SIN OPERADOR')
FROM ({clean.GENERATION})
UNION ALL SELECT 'spot_price', count(*), min(date), max(date), NULL FROM ({clean.SPOT_PRICE})
UNION ALL SELECT 'plants', count(*), NULL, NULL, NULL FROM ({clean.PLANTS})
UNION ALL SELECT 'operator_map', count(*), NULL, NULL, count(*) FILTER (operator IS NULL) FROM ({clean.OPERATOR_MAP})"""


def _valid_reply_records_sql(dataset: str, time_column: str) -> str:
    return f"""(
FROM ({RAW_RECORDS}) WHERE dataset = '{dataset}'
QUALIFY NOT bool_or({time_column} IS NOT NULL AND {parse_timestamp(time_column)} IS NULL) OVER (PARTITION BY reply_id))"""


SPOT_PRICE_FETCH = f"""
SELECT moment::DATE AS date, hour(moment)::INT AS hour, {number("valor")} AS price
FROM (SELECT *, {parse_timestamp("fecha_hora")} AS moment FROM ({RAW_RECORDS}))
WHERE dataset = 'spot' AND codigo_variable = 'PB_Nal' AND moment IS NOT NULL
QUALIFY price IS NOT NULL
    AND row_number() OVER (PARTITION BY date, hour ORDER BY {VERSION_RANK} DESC, reply_id DESC, record_no DESC) = 1"""

_FETCHED_OFFER_DAYS = f"""
SELECT date, plant_code, avg(price) AS offer_price
FROM (SELECT reply_id, date, plant_code, avg(price) AS price
      FROM ({clean.parse_offers(_valid_reply_records_sql("offer", "fecha_hora"))}) GROUP BY ALL)
GROUP BY ALL"""

OFFER_PRICE_FETCH = (
    f"SELECT {OFFER_COLUMNS} FROM ({enrich_with_plants(_FETCHED_OFFER_DAYS)})"
)

GENERATION_FETCH = clean.build_generation(
    _valid_reply_records_sql("generation", "fecha")
)

PLANT_SNAPSHOT_FETCH = clean.first_unit_per_plant(
    f"(FROM ({RAW_RECORDS}) WHERE dataset = 'plants')", "reply_id, record_no"
)

OFFER_CSV_EXPORT = f"""
SELECT date, nullif(operator, '') AS operator, nullif(plant_code, '') AS plant_code, nullif(unit_name, '') AS unit_name,
       nullif(gen_type, '') AS gen_type, commissioned_on, offer_price
FROM ({clean.OFFER_PRICE})"""

UNMATCHED_GENERATION_PLANTS = f"""
SELECT DISTINCT plant_code, unit_name, gen_type FROM ({clean.GENERATION}) WHERE operator = 'SIN OPERADOR'"""

SPOT_PRICE_UPSERT = f"""
SELECT date, hour, price, latest.tx_version, seq,
       CASE WHEN received_at < '2024-08-20' THEN 1 WHEN received_at < '2024-09-05' THEN 2 ELSE 3 END AS batch
FROM ({clean.SPOT_LATEST_ALL_VARIABLES}) latest JOIN spot_feed USING (seq) WHERE variable = 'PB_Nal'"""

_FOLDED_OFFER_DAYS = f"""
SELECT date, plant_code, avg(price) AS offer_price, count(price) AS readings,
       CASE WHEN max(received_at) < '2024-09-01' THEN 'kept' WHEN min(received_at) >= '2024-09-01' THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM ({clean.OFFER_ROWS}) GROUP BY date, plant_code"""

OFFER_PRICE_INCREMENTAL = f"SELECT {OFFER_COLUMNS}, readings, merge_action FROM ({enrich_with_plants(_FOLDED_OFFER_DAYS)})"

GENERATION_RESTATEMENT_MERGE = f"""
WITH base AS ({clean.GENERATION}), fetched AS ({GENERATION_FETCH})
SELECT *, 'kept' AS merge_action FROM base ANTI JOIN fetched USING (date, plant_code)
UNION ALL SELECT *, 'replaced' FROM fetched SEMI JOIN base USING (date, plant_code)
UNION ALL SELECT *, 'inserted' FROM fetched ANTI JOIN base USING (date, plant_code)"""

PLANT_MASTER_MERGE = f"""
WITH base AS (FROM ({clean.PLANTS}) WHERE plant_code IS NOT NULL),
     fetched AS (FROM ({PLANT_SNAPSHOT_FETCH}) WHERE plant_code IS NOT NULL)
SELECT differing.*, 'changed' AS merge_action,
       base.unit_name AS old_unit_name, base.gen_type AS old_gen_type, base.commissioned_on AS old_commissioned_on
FROM (FROM fetched EXCEPT FROM base) differing JOIN base USING (plant_code)
UNION ALL SELECT *, 'unchanged', NULL, NULL, NULL FROM (FROM fetched INTERSECT FROM base)
UNION ALL SELECT *, 'added', NULL, NULL, NULL FROM fetched ANTI JOIN base USING (plant_code)
UNION ALL SELECT *, 'absent', NULL, NULL, NULL FROM base ANTI JOIN fetched USING (plant_code)"""

_PLANT_TOTALS = f"""
SELECT plant_code, operator AS old_operator, count(*) AS plant_days, sum(gen_actual) AS gen_actual
FROM ({clean.GENERATION}) GROUP BY ALL"""

GENERATION_OPERATOR_REASSIGNMENT = f"""
SELECT plant_code, old_operator, coalesce(operator, 'SIN OPERADOR') AS new_operator, plant_days, gen_actual
FROM ({enrich_with_plants(_PLANT_TOTALS, PLANT_MASTER_MERGE)}) WHERE old_operator != new_operator"""

SPOT_HISTORY_BACKFILL = f"""
SELECT date, hour, coalesce(feed.price, sheet.price) AS price, if(feed.price IS NULL, 'sheet', 'feed') AS source
FROM ({clean.SPOT_PRICE}) feed FULL JOIN ({clean.SHEET_PRICE}) sheet USING (date, hour)"""

_PAGE_ROWS = f"""
SELECT 'spot' AS page, date, NULL AS operator, NULL AS gen_type, NULL AS unit_name, price AS value
FROM ({clean.SPOT_PRICE})
UNION ALL SELECT 'offer', date, operator, gen_type, unit_name, offer_price FROM ({clean.OFFER_PRICE})
UNION ALL SELECT 'generation', date, operator, gen_type, unit_name, gen_actual FROM ({clean.GENERATION})"""


def _run_snapshot_sql(run: int, cut: str) -> str:
    feeds = ("spot_feed", "offer_feed", "generation_feed")
    predicates = (
        f"(coalesce(len({c}s), 0) = 0 OR list_contains({c}s, {c}))"
        for c in ("operator", "gen_type", "unit_name")
    )
    return f"""(
WITH {", ".join(f"{feed} AS (FROM main.{feed} WHERE received_at < '{cut}')" for feed in feeds)},
     facts AS MATERIALIZED ({_PAGE_ROWS}),
     resolved AS (
    SELECT * REPLACE (coalesce(start_date, if(report_page = 'offer', latest - 180, earliest)) AS start_date,
                      coalesce(end_date, latest) AS end_date)
    FROM report_filters
    LEFT JOIN (SELECT page AS report_page, min(date) AS earliest, max(date) AS latest FROM facts GROUP BY page)
    USING (report_page))
SELECT {run} AS run, filter_id, report_page, start_date, end_date,
       (report_page IN ('spot', 'offer', 'generation') AND start_date <= end_date) IS TRUE AS valid,
       count(date) AS row_count, if(report_page = 'generation', sum(value), avg(value)) AS value,
       latest AS last_available_date
FROM resolved LEFT JOIN facts
  ON page = report_page AND date BETWEEN start_date AND end_date AND (page = 'spot' OR {" AND ".join(predicates)})
GROUP BY filter_id, report_page, start_date, end_date, latest)"""


MARKET_UPDATE = " UNION ALL ".join(
    map(_run_snapshot_sql, (1, 2, 3), ("2024-08-20", "2024-09-05", "infinity"))
)

MARKET_RANGE_REFETCH = f"""
WITH feed_replies AS (
    FROM main.feed_replies SEMI JOIN (
        FROM ({FEED_REQUEST_OUTCOMES}) WHERE start_date BETWEEN '2024-06-01' AND '2024-08-31') USING (request_id)),
     fetched AS (
    SELECT dataset, moment::DATE AS date, hour(moment)::INT AS hour, {number("valor")} AS price,
           {VERSION_RANK} AS revision, reply_id, record_no
    FROM (SELECT *, {parse_timestamp("fecha_hora")} AS moment FROM ({RAW_RECORDS}))
    WHERE dataset = 'spot' AND codigo_variable = 'PB_Nal'
    UNION ALL BY NAME SELECT 'offer' AS dataset, * FROM ({OFFER_PRICE_FETCH})
    UNION ALL BY NAME SELECT 'generation' AS dataset, * FROM ({GENERATION_FETCH})),
     loaded AS (
    SELECT 'spot' AS dataset, date, hour, price, {VERSION_RANK} AS revision
    FROM ({clean.SPOT_LATEST_ALL_VARIABLES}) WHERE variable = 'PB_Nal'
    UNION ALL BY NAME SELECT 'offer' AS dataset, * FROM ({clean.OFFER_PRICE})
    UNION ALL BY NAME SELECT 'generation' AS dataset, * FROM ({clean.GENERATION}))
SELECT dataset, date, hour, plant_code, operator, coalesce(price, offer_price, gen_actual) AS value,
       gen_scheduled, gen_redispatch, refetched
FROM (SELECT *, true AS refetched FROM fetched WHERE date BETWEEN '2024-06-01' AND '2024-08-31'
      UNION ALL BY NAME SELECT *, false AS refetched FROM loaded)
QUALIFY (dataset != 'spot' OR price IS NOT NULL) AND row_number() OVER (
    PARTITION BY dataset, date, hour, plant_code
    ORDER BY revision DESC, refetched DESC, reply_id DESC, record_no DESC) = 1"""
