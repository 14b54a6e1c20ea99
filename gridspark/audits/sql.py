"""Brute-force reference implementations of the audits in DuckDB SQL. Tests compare the Spark queries with these."""

from gridspark.plans import sql as clean
from gridspark.plans.sql import MONTH, VERSION_RANK, name_key, number, parse_timestamp
from gridspark.sources.sql import FEED_REQUEST_OUTCOMES

_MASTER_PLANTS = clean.enrich_with_plants(
    f"SELECT plant_code FROM ({clean.PLANTS}) WHERE plant_code IS NOT NULL"
)

_FEED_ROWS = """
SELECT 'spot' AS feed, codigo_variable AS code, fecha_hora AS moment, valor AS amount, received_at FROM spot_feed
UNION ALL SELECT 'offer', codigo_planta, fecha_hora, valor, received_at FROM offer_feed
UNION ALL SELECT 'generation', codigo_planta, fecha, generacion_real_estimada, received_at FROM generation_feed"""

UNMATCHED_OFFER_PLANTS = f"""
SELECT plant_code, unit_name, gen_type, count(*) AS plant_days
FROM ({clean.OFFER_PRICE}) WHERE operator IS NULL GROUP BY ALL"""

NAME_KEY_COLLISIONS = f"""
SELECT *, (SELECT count(*) FROM ({_MASTER_PLANTS}) WHERE match_key = shared.name_key) AS plants
FROM (SELECT {name_key("nombre")} AS name_key, count(*) AS registry_rows, count(DISTINCT operador) AS operators,
             first(operador ORDER BY seq) AS kept_operator
      FROM plant_registry WHERE nombre IS NOT NULL GROUP BY ALL) shared
WHERE operators > 1"""

MATCHING_RULE_USAGE = f"""
WITH codes AS (SELECT *, {name_key("unit_name")} AS own_key FROM ({clean.PLANT_OPERATOR_MATCH})),
     entries AS (SELECT name_key, operator AS otherwise FROM ({clean.OPERATOR_MAP}))
SELECT 'alias' AS rule, from_key AS applies_to, to_key AS gives, count(plant_code) AS plants,
       count(*) FILTER (matched_by != 'override' AND operator IS DISTINCT FROM otherwise) AS decides
FROM name_aliases LEFT JOIN codes ON own_key = from_key LEFT JOIN entries ON name_key = from_key GROUP BY ALL
UNION ALL
SELECT 'override', codigo_planta, operador, count(plant_code),
       count(plant_code) FILTER (operator IS DISTINCT FROM otherwise)
FROM operator_overrides LEFT JOIN codes ON plant_code = codigo_planta
LEFT JOIN entries ON name_key IS NOT DISTINCT FROM match_key GROUP BY ALL"""

PLANT_CODE_VARIANTS = f"""
SELECT feed, plant_code, min(codigo_planta) AS master_code, row_count
FROM (SELECT feed, code AS plant_code, count(*) AS row_count FROM ({_FEED_ROWS}) WHERE feed != 'spot' GROUP BY ALL)
JOIN plant_master ON upper({clean.strip_whitespace("codigo_planta")}) = upper({clean.strip_whitespace("plant_code")})
GROUP BY ALL HAVING NOT bool_or(codigo_planta = plant_code)"""

UNMATCHED_NAME_SUGGESTIONS = f"""
SELECT plant_code, match_key,
       row_number() OVER (PARTITION BY plant_code ORDER BY levenshtein(match_key, name_key), name_key)::INT AS rank,
       name_key, entries.operator, levenshtein(match_key, name_key)::INT AS distance
FROM (FROM ({_MASTER_PLANTS}) WHERE operator IS NULL AND match_key != '')
JOIN (FROM ({clean.OPERATOR_MAP}) WHERE operator IS NOT NULL AND name_key != '') entries
  ON levenshtein(match_key, name_key) <= 2
QUALIFY rank <= 3"""

PLANT_SITE_GROUPS = f"""
WITH RECURSIVE units AS (
    SELECT codigo_planta AS code, nullif(name_key, '') AS name_key
    FROM plant_master JOIN ({clean.UNIT_NAME_KEYS}) USING (seq) WHERE code IS NOT NULL),
reach(plant_code, code) AS (
    SELECT code, code FROM units
    UNION SELECT plant_code, there.code FROM reach JOIN units here USING (code) JOIN units there USING (name_key))
SELECT plant_code, min(code) AS site_code, count(*) AS site_plants FROM reach GROUP BY plant_code"""

FEED_QUALITY_PROFILE = f"""
SELECT feed, {MONTH} AS month, count(*) AS row_count, count(*) - count(code) AS null_keys,
       count(*) - count(amount) AS null_values, count(amount) - count({number("amount")}) AS junk_values,
       count(DISTINCT code) AS distinct_keys, min(date) AS first_date, max(date) AS last_date,
       max(received_at::DATE - date)::INT AS max_delay_days
FROM (SELECT *, ({parse_timestamp("moment")})::DATE AS date FROM ({_FEED_ROWS})) GROUP BY ALL"""

MALFORMED_TIME_ROWS = f"""
SELECT feed, code AS series, moment AS time_text, amount AS value_text, received_at
FROM ({_FEED_ROWS}) WHERE moment IS NOT NULL AND {parse_timestamp("moment")} IS NULL"""

PLANT_REPORTING_GAPS = f"""
SELECT plant_code, date + 1 AS start_date, lead(date) OVER plant - 1 AS end_date,
       (lead(date) OVER plant - date - 1)::INT AS days
FROM ({clean.GENERATION}) WINDOW plant AS (PARTITION BY plant_code ORDER BY date) QUALIFY days > 0"""

GENERATION_BEFORE_COMMISSIONING = f"""
SELECT plant_code, unit_name, commissioned_on, min(date) AS first_output,
       count(DISTINCT date) FILTER (date < commissioned_on) AS early_days,
       coalesce(sum(gen_actual) FILTER (date < commissioned_on), 0) AS early_output
FROM ({clean.GENERATION_READINGS}) JOIN ({clean.PLANTS}) USING (plant_code)
WHERE commissioned_on IS NOT NULL AND gen_actual > 0 GROUP BY ALL"""

REPEATED_DELIVERY_AUDIT = f"""
SELECT plant_code, {MONTH} AS month, count(*) AS row_count, count(*) FILTER (nth > 1) AS surplus_rows,
       coalesce(sum(gen_actual) FILTER (nth > 1), 0) AS surplus_actual
FROM (SELECT *, row_number() OVER (PARTITION BY plant_code, date, gen_actual, gen_scheduled, gen_redispatch) AS nth
      FROM ({clean.GENERATION_READINGS}))
GROUP BY ALL HAVING surplus_rows > 0"""

FETCH_MONTH_COVERAGE = f"""
WITH datasets(dataset, begins) AS (
    VALUES ('spot', DATE '2020-01-01'), ('generation', DATE '2020-01-01'), ('offer', DATE '2024-01-01')),
months AS (
    SELECT dataset, today, unnest(generate_series(begins, today, INTERVAL 1 MONTH))::DATE AS window_start
    FROM (SELECT *, (SELECT max(end_date) FROM feed_replies) AS today FROM datasets)),
windows AS (SELECT dataset, window_start, least(last_day(window_start), today) AS window_end FROM months)
SELECT windows.*, count(outcome) AS requests, count(*) FILTER (outcome = 'failed') AS failed,
       CASE WHEN requests = 0 THEN 'missing' WHEN failed = 0 THEN 'complete' WHEN failed = requests THEN 'failed'
            ELSE 'partial' END AS status
FROM windows LEFT JOIN ({FEED_REQUEST_OUTCOMES}) tried
  ON tried.dataset = windows.dataset AND start_date BETWEEN window_start AND window_end
GROUP BY windows.dataset, window_start, window_end"""

SPOT_SOURCE_RECONCILIATION = f"""
SELECT date, hour, feed.price AS feed_price, sheet.price AS sheet_price, feed.price - sheet.price AS difference,
       CASE WHEN sheet.price IS NULL THEN 'feed_only' WHEN feed.price IS NULL THEN 'sheet_only'
            WHEN round(abs(feed.price - sheet.price), 9) <= 0.01 THEN 'agree' ELSE 'differ' END AS status
FROM ({clean.SPOT_PRICE}) feed FULL JOIN ({clean.SHEET_PRICE}) sheet USING (date, hour)"""

SPOT_REVISION_IMPACT = f"""
SELECT variable, {MONTH} AS month, count(*) AS hours, count(*) FILTER (price != published) AS revised_hours,
       avg(abs(price - published)) AS mean_abs_change, max(abs(price - published)) AS max_abs_change
FROM ({clean.SERIES_PRICES})
JOIN (SELECT variable, date, hour, first(price ORDER BY seq) AS published
      FROM ({clean.SPOT_DELIVERIES}) WHERE tx_version = 'TX1' GROUP BY ALL) USING (variable, date, hour)
WHERE published IS NOT NULL GROUP BY ALL"""

SPOT_PRICE_AS_OF = f"""
SELECT date, hour, lag_days, price, tx_version
FROM (SELECT *, unnest([2, 7, 30]) AS lag_days FROM ({clean.SPOT_DELIVERIES}))
WHERE variable = 'PB_Nal' AND received_at < date + lag_days
QUALIFY price IS NOT NULL
    AND row_number() OVER (PARTITION BY date, hour, lag_days ORDER BY {VERSION_RANK} DESC, seq DESC) = 1"""

SPOT_MISSING_HOURS = f"""
SELECT variable, moment + INTERVAL 1 HOUR AS gap_start, next_moment - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', moment, next_moment) - 1 AS hours
FROM (SELECT variable, date + to_hours(hour) AS moment,
             lead(moment) OVER (PARTITION BY variable ORDER BY date, hour) AS next_moment
      FROM ({clean.SERIES_PRICES}))
WHERE hours > 0"""

_ALL_FEED_ROWS = f"""
SELECT feed, plant_code, ({parse_timestamp("moment")})::DATE AS date, {number("text")} AS value, seq
FROM (SELECT 'spot' AS feed, codigo_variable AS plant_code, fecha_hora AS moment, valor AS text, seq FROM spot_feed
      UNION ALL SELECT 'offer', codigo_planta, fecha_hora, valor, NULL FROM offer_feed
      UNION ALL SELECT 'generation', codigo_planta, fecha, generacion_real_estimada, NULL FROM generation_feed)"""

FEED_REPORT_RECONCILIATION = f"""
SELECT feed, month, fate, count(*) AS row_count, coalesce(sum(value), 0) AS value_sum
FROM (SELECT feed, {MONTH} AS month, value,
             CASE WHEN date IS NULL THEN 'unreadable_time' WHEN plant_code IS NULL THEN 'null_key'
                  WHEN feed = 'spot' AND plant_code != 'PB_Nal' THEN 'other_series'
                  WHEN feed = 'spot' AND seq NOT IN (SELECT seq FROM ({clean.SPOT_LATEST_ALL_VARIABLES}))
                  THEN 'superseded'
                  WHEN value IS NULL THEN 'missing_number'
                  WHEN feed = 'offer' AND operator || gen_type || unit_name IS NULL THEN 'unidentified_plant'
                  WHEN feed = 'generation'
                   AND coalesce(gen_type, '') NOT IN ('Solar', 'Eolica', 'Hidraulica', 'Termica')
                  THEN 'other_type'
                  ELSE 'reported' END AS fate
      FROM ({clean.enrich_with_plants(_ALL_FEED_ROWS)}))
GROUP BY feed, month, fate"""
