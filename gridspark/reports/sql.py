"""DuckDB SQL reference implementations of the reports, used in tests to verify the Spark queries."""

from gridspark.plans.sql import GENERATION, MONTH, OFFER_PRICE, SPOT_PRICE

_BAND_AGGREGATES = (
    "avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price"
)
_BOX_PLOT_AGGREGATES = """min(price) AS min_price, quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS median_price,
       avg(price) AS avg_price, quantile_cont(price, 0.75) AS p75, max(price) AS max_price"""
_HAS_PLANT_LABELS = (
    "operator IS NOT NULL AND gen_type IS NOT NULL AND unit_name IS NOT NULL"
)
_WITHIN_IQR_BOUNDS = (
    "offer_price BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25)"
)
_MEAN_OFFER = "round_even(avg(offer_price), 0)::BIGINT"
_TYPE_ORDER = "list_position(['Solar', 'Eolica', 'Hidraulica', 'Termica'], gen_type)"
_MEAN_DEVIATION = "avg(gen_actual - gen_scheduled)"

SPOT_SUMMARY = f"""
SELECT avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price, count(DISTINCT date) AS days,
       max(date) AS last_date, format('{{:,.2f}}', avg_price) AS avg_label,
       format('{{:,.2f}}', max_price) AS max_label, format('{{:,.2f}}', min_price) AS min_label
FROM ({SPOT_PRICE})"""

SPOT_DAILY_BAND = f"SELECT date, {_BAND_AGGREGATES} FROM ({SPOT_PRICE}) GROUP BY date"

SPOT_HOUR_HEATMAP = f"""
SELECT date, {", ".join(f"max(price) FILTER (hour = {hour}) AS h{hour:02d}" for hour in range(24))}
FROM (FROM ({SPOT_PRICE}) QUALIFY date >= max(date) OVER () - 30) GROUP BY date"""

SPOT_MONTHLY_DISTRIBUTION = f"""
SELECT {MONTH} AS month, {_BOX_PLOT_AGGREGATES} FROM (SELECT date, avg_price AS price FROM ({SPOT_DAILY_BAND})) GROUP BY ALL"""

OFFER_DAILY = f"""
SELECT operator, gen_type, plant_code, unit_name, date, offer_price FROM ({OFFER_PRICE})
QUALIFY date >= max(date) OVER () - 180 AND {_HAS_PLANT_LABELS}"""


def _with_quartiles(query: str, partition_by: str) -> str:
    return f"""
SELECT *, quantile_cont(offer_price, 0.25) OVER plant AS p25, quantile_cont(offer_price, 0.75) OVER plant AS p75
FROM ({query}) WINDOW plant AS (PARTITION BY {partition_by})"""


OFFER_DAILY_WITHOUT_OUTLIERS = f"""
SELECT * EXCLUDE (p25, p75) FROM ({_with_quartiles(OFFER_DAILY, "plant_code")}) WHERE {_WITHIN_IQR_BOUNDS}"""

OFFER_OPERATOR_MATRIX = f"""
SELECT operator, date, round_even(cell, 0)::BIGINT AS offer_price,
       dense_rank() OVER (ORDER BY overall DESC NULLS LAST, operator)::INT AS rank
FROM (SELECT operator, date, avg(offer_price) AS cell, avg(avg(offer_price)) OVER (PARTITION BY operator) AS overall
      FROM ({OFFER_DAILY}) GROUP BY operator, date)"""

OFFER_TYPE_MATRIX = f"""
SELECT gen_type, date, {_MEAN_OFFER} AS offer_price FROM ({OFFER_DAILY}) WHERE offer_price IS NOT NULL GROUP BY ALL"""

OFFER_PLANT_MATRIX = f"""
SELECT operator, gen_type, plant_code, unit_name, date, round_even(offer_price, 0)::BIGINT AS offer_price,
       round_even(overall, 0)::BIGINT AS period_avg,
       dense_rank() OVER (ORDER BY overall DESC NULLS LAST, operator, gen_type, plant_code)::INT AS rank
FROM (SELECT *, avg(offer_price) OVER (PARTITION BY plant_code) AS overall FROM ({OFFER_DAILY}))"""

OFFER_TOP_OPERATORS = f"""
SELECT row_number() OVER (ORDER BY avg(offer_price) DESC NULLS LAST, operator)::INT AS rank, operator,
       {_MEAN_OFFER} AS offer_price
FROM ({OFFER_DAILY}) GROUP BY operator QUALIFY rank <= 10"""

OFFER_PLANT_SERIES = (
    f"SELECT gen_type, unit_name, date, offer_price FROM ({OFFER_DAILY})"
)

GENERATION_DAILY_TOTAL = (
    f"SELECT date, sum(gen_actual) AS gen_actual FROM ({GENERATION}) GROUP BY date"
)

GENERATION_BY_TYPE = f"""
SELECT date, gen_type, {_TYPE_ORDER} AS type_order, sum(gen_actual) AS gen_actual
FROM ({GENERATION}) WHERE type_order IS NOT NULL GROUP BY ALL"""

GENERATION_TOP_OPERATOR_SERIES = f"""
SELECT date, operator, dense_rank() OVER (ORDER BY overall DESC, operator)::INT AS rank, energy AS gen_actual
FROM (SELECT date, operator, sum(gen_actual) AS energy, sum(sum(gen_actual)) OVER (PARTITION BY operator) AS overall
      FROM ({GENERATION}) GROUP BY date, operator)
QUALIFY rank <= 10"""

DEVIATION_DAILY = f"SELECT date, sum(gen_actual - gen_scheduled) AS deviation FROM ({GENERATION}) GROUP BY date"

DEVIATION_TOP_OPERATORS = f"""
SELECT row_number() OVER (ORDER BY abs({_MEAN_DEVIATION}) DESC, operator)::INT AS rank, operator,
       {_MEAN_DEVIATION} AS deviation
FROM ({GENERATION}) GROUP BY operator QUALIFY rank <= 10"""

DEVIATION_TOP_PLANTS = f"""
SELECT row_number() OVER (ORDER BY abs({_MEAN_DEVIATION}) DESC, plant_code)::INT AS rank, plant_code, unit_name,
       {_MEAN_DEVIATION} AS deviation, abs({_MEAN_DEVIATION}) AS abs_deviation
FROM ({GENERATION}) WHERE unit_name IS NOT NULL GROUP BY plant_code, unit_name QUALIFY rank <= 10"""


def _facet_predicate(column: str) -> str:
    return f"(report_page = 'spot' OR coalesce(len({column}s), 0) = 0 OR list_contains({column}s, {column}))"


_SAVED_FILTERS = f"""
WITH facts AS (
    SELECT 'spot' AS report_page, * FROM ({SPOT_PRICE})
    UNION ALL BY NAME SELECT 'offer' AS report_page, * FROM ({OFFER_PRICE})
    UNION ALL BY NAME SELECT 'generation' AS report_page, * FROM ({GENERATION})),
spans AS (SELECT report_page, min(date) AS earliest, max(date) AS latest FROM facts GROUP BY ALL),
resolved AS (
    SELECT * REPLACE (coalesce(start_date, if(report_page = 'offer', latest - 180, earliest)) AS start_date,
                      coalesce(end_date, latest) AS end_date)
    FROM report_filters LEFT JOIN spans USING (report_page)),
in_range AS (FROM resolved JOIN facts USING (report_page) WHERE date BETWEEN start_date AND end_date),
selected AS (FROM in_range WHERE {_facet_predicate("operator")} AND {_facet_predicate("gen_type")} AND {_facet_predicate("unit_name")})"""

REPORT_FILTER_SELECTION = f"""{_SAVED_FILTERS}
SELECT filter_id, report_page, start_date, end_date,
       coalesce(report_page IN ('spot', 'offer', 'generation') AND start_date <= end_date, false) AS valid,
       count(date) AS row_count, count(DISTINCT date) AS days
FROM resolved LEFT JOIN (SELECT filter_id, date FROM selected) USING (filter_id) GROUP BY ALL"""

FILTER_OPTIONS = f"""{_SAVED_FILTERS}
FROM (SELECT filter_id, 'operator' AS facet, operator AS value FROM in_range
      UNION SELECT filter_id, 'gen_type', gen_type FROM in_range WHERE {_facet_predicate("operator")}
      UNION SELECT filter_id, 'unit_name', unit_name FROM in_range
            WHERE {_facet_predicate("operator")} AND {_facet_predicate("gen_type")})
WHERE value IS NOT NULL"""

SPOT_PAGE = f"""{_SAVED_FILTERS},
prices AS (FROM selected WHERE report_page = 'spot'),
figures AS (
    SELECT filter_id, 'band' AS report, date, {_BAND_AGGREGATES} FROM prices GROUP BY ALL
    UNION ALL BY NAME
    SELECT filter_id, 'summary' AS report, {_BAND_AGGREGATES}, count(DISTINCT date)::DOUBLE AS days FROM prices GROUP BY ALL
    UNION ALL BY NAME
    SELECT filter_id, 'monthly' AS report, month AS date, {_BOX_PLOT_AGGREGATES}
    FROM (SELECT filter_id, {MONTH} AS month, avg(price) AS price FROM prices GROUP BY filter_id, date) GROUP BY ALL)
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (filter_id, report, date)) INTO NAME measure VALUE value)
UNION ALL SELECT filter_id, 'heatmap', date, printf('h%02d', hour), price FROM prices WHERE date >= end_date - 30"""

_SELECTED_OFFERS = f"FROM selected WHERE report_page = 'offer' AND offer_price IS NOT NULL AND {_HAS_PLANT_LABELS}"

OFFER_PAGE = f"""{_SAVED_FILTERS},
daily AS (FROM ({_with_quartiles(_SELECTED_OFFERS, "filter_id, plant_code")})
          WHERE drop_outliers IS NOT TRUE OR {_WITHIN_IQR_BOUNDS})
SELECT filter_id, 'operator' AS report, operator AS label, date, {_MEAN_OFFER} AS value, NULL::INT AS rank
FROM daily GROUP BY ALL
UNION ALL SELECT filter_id, 'type', gen_type, date, {_MEAN_OFFER}, NULL FROM daily GROUP BY ALL
UNION ALL SELECT filter_id, 'plant', plant_code, date, {_MEAN_OFFER}, NULL FROM daily GROUP BY ALL
UNION ALL SELECT filter_id, 'plant_period', plant_code, NULL, {_MEAN_OFFER}, NULL FROM daily GROUP BY ALL
UNION ALL SELECT filter_id, 'top_operator', operator, NULL, {_MEAN_OFFER},
                 row_number() OVER (PARTITION BY filter_id ORDER BY avg(offer_price) DESC, operator)::INT AS rank
          FROM daily GROUP BY filter_id, operator QUALIFY rank <= 10"""

GENERATION_PAGE = f"""{_SAVED_FILTERS},
daily AS (FROM selected WHERE report_page = 'generation')
SELECT filter_id, 'generation_by_type' AS report, gen_type AS label, date, sum(gen_actual) AS value,
       {_TYPE_ORDER} AS rank
FROM daily WHERE rank IS NOT NULL GROUP BY ALL
UNION ALL SELECT filter_id, 'generation_daily_total', NULL, date, sum(gen_actual), NULL FROM daily GROUP BY ALL
UNION ALL SELECT filter_id, 'deviation_daily', NULL, date, sum(gen_actual - gen_scheduled), NULL FROM daily GROUP BY ALL
UNION ALL SELECT filter_id, 'generation_top_operator_series', operator, date, energy,
                 dense_rank() OVER (PARTITION BY filter_id ORDER BY overall DESC, operator)::INT AS rank
          FROM (SELECT filter_id, date, operator, sum(gen_actual) AS energy,
                       sum(sum(gen_actual)) OVER (PARTITION BY filter_id, operator) AS overall
                FROM daily GROUP BY filter_id, date, operator)
          QUALIFY rank <= 10
UNION ALL SELECT filter_id, 'deviation_top_operators', operator, NULL, {_MEAN_DEVIATION} AS value,
                 row_number() OVER (PARTITION BY filter_id ORDER BY abs(value) DESC, operator)::INT AS rank
          FROM daily GROUP BY filter_id, operator QUALIFY rank <= 10
UNION ALL SELECT filter_id, 'deviation_top_plants', plant_code, NULL, {_MEAN_DEVIATION} AS value,
                 row_number() OVER (PARTITION BY filter_id ORDER BY abs(value) DESC, plant_code)::INT AS rank
          FROM daily WHERE unit_name IS NOT NULL GROUP BY filter_id, plant_code QUALIFY rank <= 10"""
