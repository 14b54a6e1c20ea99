"""Brute-force DuckDB reference queries for the exact analyses. Tests compare the Spark results against these."""

from gridspark.plans import sql as clean
from gridspark.plans.sql import GENERATION, MONTH, OFFER_DAYS, SINGLE_OFFERS, SPOT_PRICE
from gridspark.reports.sql import OFFER_DAILY, SPOT_DAILY_BAND

GENERATION_MIX_ROLLUP = f"""
SELECT CASE grouping(month, gen_type, operator) WHEN 0 THEN 'operator' WHEN 1 THEN 'type' WHEN 3 THEN 'month'
            ELSE 'total' END AS grain,
       month, gen_type, operator, count(DISTINCT plant_code) AS plants,
       sum(gen_actual) AS gen_actual, sum(gen_scheduled) AS gen_scheduled
FROM (SELECT *, {MONTH} AS month FROM ({GENERATION})) GROUP BY ROLLUP (month, gen_type, operator) HAVING plants > 0"""

GENERATION_BY_DEPARTMENT = f"""
SELECT {MONTH} AS month, department, status, count(DISTINCT plant_code) AS plants, sum(gen_actual) AS gen_actual
FROM ({GENERATION}) JOIN ({clean.PLANT_OPERATOR_MATCH}) USING (plant_code)
LEFT JOIN ({clean.OPERATOR_MAP}) ON name_key = match_key GROUP BY ALL"""

REDISPATCH_ACCURACY = f"""
SELECT {MONTH} AS month, gen_type, count(*) AS plant_days, avg(abs(gen_actual - gen_scheduled)) AS scheduled_error,
       avg(abs(gen_actual - gen_redispatch)) AS redispatch_error,
       coalesce(sum(gen_redispatch - gen_scheduled) FILTER (gen_redispatch > gen_scheduled), 0) AS moved_up,
       coalesce(sum(gen_scheduled - gen_redispatch) FILTER (gen_redispatch < gen_scheduled), 0) AS moved_down
FROM ({GENERATION}) GROUP BY ALL"""

PLANT_IDLE_SPELLS = f"""
SELECT plant_code, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
       sum(gen_scheduled) AS gen_scheduled
FROM (SELECT *, date - row_number() OVER (PARTITION BY plant_code ORDER BY date)::INT AS spell
      FROM ({GENERATION}) WHERE gen_actual <= 0)
GROUP BY plant_code, spell"""

OPERATOR_MARKET_CONCENTRATION = f"""
WITH monthly AS (SELECT {MONTH} AS month, operator, sum(gen_actual) AS energy FROM ({GENERATION}) GROUP BY ALL),
shares AS (SELECT *, energy / sum(energy) OVER (PARTITION BY month) AS part
           FROM monthly WHERE operator != 'SIN OPERADOR' AND energy > 0)
SELECT month, count(*) AS operators, 10000 * sum(part * part) AS hhi, list_sum(max(part, 3)) AS top3_share,
       first(operator ORDER BY energy DESC, operator) AS leader, coalesce(max(nobody), 0) AS unattributed
FROM shares LEFT JOIN (SELECT month, energy AS nobody FROM monthly WHERE operator = 'SIN OPERADOR') USING (month)
GROUP BY month"""

GENERATION_SPOT_VALUE = f"""
SELECT {MONTH} AS month, operator, count(*) AS plant_days, count(avg_price) AS priced_days,
       sum(gen_actual * avg_price) AS spot_value, sum((gen_actual - gen_scheduled) * avg_price) AS deviation_value
FROM ({GENERATION}) LEFT JOIN ({SPOT_DAILY_BAND}) USING (date) GROUP BY ALL"""

OFFER_OUTLIER_READINGS = f"""
SELECT plant_code, offer_time, price, p25, p75, if(price > p75, 'high', 'low') AS side
FROM (SELECT *, quantile_cont(price, 0.25) OVER plant AS p25, quantile_cont(price, 0.75) OVER plant AS p75
      FROM ({SINGLE_OFFERS}) WINDOW plant AS (PARTITION BY plant_code))
WHERE price < p25 - 1.5 * (p75 - p25) OR price > p75 + 1.5 * (p75 - p25)"""

OFFER_OUTLIERS_UNTIL_STABLE = f"""
WITH RECURSIVE trimmed AS (
    SELECT plant_code, 0 AS rounds, count(*) AS offered, list(offer_price) AS prices
    FROM ({OFFER_DAILY}) WHERE offer_price IS NOT NULL GROUP BY plant_code
    UNION ALL
    SELECT plant_code, rounds + 1, offered,
           [price FOR price IN prices IF price BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25)] AS rest
    FROM (SELECT *, list_aggregate(prices, 'quantile_cont', 0.25) AS p25,
                    list_aggregate(prices, 'quantile_cont', 0.75) AS p75 FROM trimmed)
    WHERE len(rest) < len(prices))
SELECT plant_code, rounds, len(prices) AS kept, offered - len(prices) AS removed,
       list_min(prices) AS min_price, list_avg(prices) AS avg_price, list_max(prices) AS max_price
FROM trimmed QUALIFY rounds = max(rounds) OVER (PARTITION BY plant_code)"""

OFFER_MERIT_ORDER = f"""
SELECT date, plant_code, (row_number() OVER curve)::INT AS rank, offer_price, gen_scheduled,
       sum(gen_scheduled) OVER curve AS cumulative_scheduled
FROM ({OFFER_DAYS}) JOIN ({GENERATION}) USING (date, plant_code) WHERE offer_price IS NOT NULL
WINDOW curve AS (PARTITION BY date ORDER BY round(offer_price, 6), plant_code)"""

SPOT_ROLLING_STATS = f"""
SELECT *, if(lag(date) OVER series = date - 1, avg_price - lag(avg_price) OVER series, NULL) AS day_change,
       (count(*) OVER lookback)::INT AS days, avg(avg_price) OVER lookback AS rolling_avg,
       stddev_samp(avg_price) OVER lookback AS rolling_stddev
FROM (SELECT variable, date, avg(price) AS avg_price FROM ({clean.SERIES_PRICES}) GROUP BY ALL)
WINDOW series AS (PARTITION BY variable ORDER BY date),
       lookback AS (PARTITION BY variable ORDER BY date RANGE INTERVAL 30 DAYS PRECEDING)"""

OFFERS_WITH_SPOT = f"""
SELECT plant_code, spot.date, spot.hour, offers.price AS offered, spot.price
FROM ({SINGLE_OFFERS}) offers JOIN ({SPOT_PRICE}) spot ON spot.date = offers.date AND spot.hour = hour(offer_time)"""

OFFER_SPOT_SPREAD = f"""
SELECT {MONTH} AS month, operator, count(*) AS offers, count(*) FILTER (offered <= price) AS in_merit,
       avg(offered - price) AS avg_spread
FROM ({clean.enrich_with_plants(OFFERS_WITH_SPOT)}) GROUP BY ALL"""

MARGINAL_OFFER_BY_HOUR = f"""
SELECT spot.date, hour, price, count(plant_code) AS plants_in_merit,
       first(plant_code ORDER BY round(offer_price, 6) DESC, plant_code) AS plant_code,
       first(offer_price ORDER BY round(offer_price, 6) DESC, plant_code) AS offer_price
FROM ({SPOT_PRICE}) spot
LEFT JOIN ({OFFER_DAYS}) offers ON offers.date = spot.date AND round(offer_price, 6) <= round(price, 6)
GROUP BY spot.date, hour, price"""

OFFER_SPOT_SENSITIVITY = f"""
SELECT plant_code, count(*) AS days,
       if(min(offer_price) = max(offer_price), 0, regr_slope(offer_price, avg_price)) AS slope,
       if(min(offer_price) = max(offer_price), min(offer_price), regr_intercept(offer_price, avg_price)) AS intercept,
       if(min(offer_price) = max(offer_price), NULL, regr_r2(offer_price, avg_price)) AS r2
FROM ({OFFER_DAYS}) JOIN ({SPOT_DAILY_BAND}) USING (date) WHERE offer_price IS NOT NULL
GROUP BY plant_code HAVING days >= 3 AND min(avg_price) < max(avg_price)"""
