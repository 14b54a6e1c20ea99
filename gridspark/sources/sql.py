"""DuckDB SQL reference implementation of reply decoding, used in tests to verify the Spark queries."""

from gridspark.plans.sql import WHITESPACE_PATTERN, number, parse_timestamp
from gridspark.sources.replies import DATASETS, get_field_mapping

_VALIDATED_REPLIES = f"""
SELECT *, CASE WHEN http_status < 400 THEN CASE
    WHEN regexp_full_match(coalesce(body, ''), '{WHITESPACE_PATTERN}*') THEN if(dataset = 'plants', NULL, []::JSON[])
    WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
    THEN json_extract(document, '$[*]') END END AS items
FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM feed_replies)"""

_RESOLVED_REPLIES = f"""
SELECT *, count(*) OVER (PARTITION BY request_id) AS attempts FROM ({_VALIDATED_REPLIES})
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY items IS NULL, reply_id) = 1"""

FEED_REQUEST_OUTCOMES = f"""
SELECT request_id, dataset, start_date, attempts, if(items IS NULL, NULL, reply_id) AS reply_id, len(items) AS records,
       CASE WHEN items IS NULL THEN 'failed' WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS outcome
FROM ({_RESOLVED_REPLIES})"""

RAW_RECORDS = f"""
SELECT dataset, request_id, reply_id, record_no,
       {", ".join(f"item ->> '{field}' AS {column}" for field, column in get_field_mapping(DATASETS).items())}
FROM (SELECT dataset, request_id, reply_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS record_no
      FROM ({_RESOLVED_REPLIES}))"""

FEED_REPLY_RECORDS = f"""
SELECT reply_id, record_no, dataset, if(dataset = 'spot', codigo_variable, codigo_planta) AS series,
       {parse_timestamp("if(dataset = 'generation', fecha, fecha_hora)")} AS record_time, tx_version,
       {number("if(dataset = 'generation', generacion_real_estimada, valor)")} AS value,
       {number("generacion_programada_despacho")} AS scheduled,
       {number("generacion_programada_redespacho")} AS redispatch
FROM ({RAW_RECORDS}) WHERE dataset IN ('spot', 'offer', 'generation')"""
