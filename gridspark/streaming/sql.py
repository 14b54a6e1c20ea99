"""DuckDB reference queries giving each stream's expected result over its full input, for comparison in tests."""

from gridspark.analytics.sql import OFFERS_WITH_SPOT
from gridspark.jobs.sql import UNMATCHED_GENERATION_PLANTS
from gridspark.plans.sql import (
    GENERATION_READINGS,
    OFFER_PRICE,
    SERIES_PRICES,
    SPOT_PRICE,
    enrich_with_plants,
)
from gridspark.sources.sql import FEED_REQUEST_OUTCOMES

STREAM_SPOT_PRICE = SPOT_PRICE
STREAM_OFFER_PRICE = OFFER_PRICE

STREAM_SPOT_DAILY_BAND = f"""
SELECT variable, date, count(*)::INT AS hours, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM ({SERIES_PRICES}) GROUP BY ALL"""

STREAM_SPOT_PRICE_ALERTS = f"""
SELECT min(moment) AS alert_start, max(moment) AS alert_end, count(*)::INT AS hours, max(price) AS peak_price
FROM (SELECT price, date + to_hours(hour) AS moment, moment - to_hours(row_number() OVER (ORDER BY moment)) AS episode
      FROM ({SPOT_PRICE}) WHERE price >= 400)
GROUP BY episode"""

STREAM_OFFERS_AGAINST_SPOT = f"""
SELECT date, hour, price, count(*) AS offers, count(*) FILTER (offered <= price) AS in_merit
FROM ({OFFERS_WITH_SPOT}) GROUP BY date, hour, price"""

STREAM_OPERATOR_DEVIATION = f"""
SELECT *, gen_actual - gen_scheduled AS deviation
FROM (SELECT date, coalesce(operator, 'SIN OPERADOR') AS operator, count(*) AS readings,
             coalesce(sum(gen_actual), 0) AS gen_actual, coalesce(sum(gen_scheduled), 0) AS gen_scheduled
      FROM ({enrich_with_plants(GENERATION_READINGS)}) GROUP BY 1, 2)"""

STREAM_GENERATION_DEDUP = f"""
SELECT DISTINCT plant_code, date, gen_actual, gen_scheduled, gen_redispatch FROM ({GENERATION_READINGS})"""

STREAM_UNMATCHED_PLANTS = f"""
SELECT plant_code, unit_name, gen_type, min(received_at) AS first_seen, max(date) AS last_date, count(*) AS readings,
       coalesce(sum(gen_actual), 0) AS gen_actual
FROM ({UNMATCHED_GENERATION_PLANTS}) JOIN ({GENERATION_READINGS}) USING (plant_code) GROUP BY ALL"""

STREAM_REPLY_INGEST = f"""
SELECT dataset, start_date, count(*) AS requests, sum(attempts)::BIGINT AS replies,
       count(*) FILTER (outcome = 'failed') AS failed, coalesce(sum(records), 0)::BIGINT AS records
FROM ({FEED_REQUEST_OUTCOMES}) GROUP BY ALL"""
