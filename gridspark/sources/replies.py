"""Parse, validate and deduplicate landed replies from the market data service.

A request covers one page of a month or snapshot, and may have several replies: errors, blank
bodies, truncated JSON or duplicate successes. ``validate_replies`` decodes each body once, and
``settle_requests`` selects one reply per request.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from gridspark.functions.parsing import parse_number, parse_timestamp
from gridspark.operators.dedup import keep_first
from gridspark.operators.joins import join_lookup

SNAPSHOT_DATASET = "plants"
TIME_SERIES_DATASETS = ("spot", "offer", "generation")
DATASETS = (*TIME_SERIES_DATASETS, SNAPSHOT_DATASET)

# Maps each dataset's JSON fields to their column names in the raw tables.
FIELD_MAPPINGS = {
    "spot": {
        "CodigoVariable": "codigo_variable",
        "FechaHora": "fecha_hora",
        "Version": "tx_version",
        "Valor": "valor",
    },
    "offer": {
        "FechaHora": "fecha_hora",
        "CodigoPlanta": "codigo_planta",
        "Valor": "valor",
    },
    "generation": {
        "Fecha": "fecha",
        "CodigoPlanta": "codigo_planta",
        "GeneracionRealEstimada": "generacion_real_estimada",
        "GeneracionProgramadaDespacho": "generacion_programada_despacho",
        "GeneracionProgramadaRedespacho": "generacion_programada_redespacho",
    },
    "plants": {
        "CodigoPlanta": "codigo_planta",
        "NombreUnidad": "nombre_unidad",
        "TipoGeneracion": "tipo_generacion",
        "FPO": "fpo",
    },
}

# Columns that sort records by arrival order.
ARRIVAL_ORDER = ("reply_id", "record_no")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def get_field_mapping(datasets: Sequence[str]) -> dict[str, str]:
    return {
        field: column
        for dataset in datasets
        for field, column in FIELD_MAPPINGS[dataset].items()
    }


def decode_bodies(
    payloads: DataFrame, fields: Sequence[str], blank_is_empty: Column
) -> DataFrame:
    """Replace ``body`` with parsed ``records``, reading ``fields`` as strings, and set ``problem`` if it is invalid.

    A body must be a single complete JSON array of objects. Missing fields are null and extra fields are ignored.
    """
    record_schema = ", ".join(f"`{name}`: STRING" for name in (*fields, "_seal"))
    # ``from_json`` accepts a single object and ignores anything after the first value. To reject both, wrap
    # the body in an outer array and append a sentinel that the body cannot contain: its own hash.
    wrapped_body = expr("""'[' || body || ',[{"_seal":' || xxhash64(body) || '}]]'""")
    parsed = payloads.withColumns(
        {
            "_parsed": from_json(
                wrapped_body,
                f"ARRAY<ARRAY<STRUCT<{record_schema}>>>",
                _STRICT_JSON_OPTIONS,
            ),
            "_blank": ~col("body").rlike(r"(?U)\S").eqNullSafe(True),
        }
    )
    records = get("_parsed", 0)
    sentinel_matches = expr("get(get(_parsed, 1), 0)._seal = string(xxhash64(body))")
    is_valid = (sentinel_matches & forall(records, isnotnull)).eqNullSafe(True)
    is_blank = col("_blank")
    return parsed.withColumns(
        {
            "records": when(is_valid, records).when(is_blank & blank_is_empty, array()),
            "problem": when(is_blank & ~blank_is_empty, "blank body").when(
                ~is_blank & ~is_valid, "not a whole JSON array of objects"
            ),
        }
    ).drop("body", "_parsed", "_blank")


def validate_replies(replies: DataFrame, datasets: Sequence[str] = ()) -> DataFrame:
    """Parse each reply into ``records`` with the fields of ``datasets``, and add ``problem``, which is null if valid."""
    decoded = decode_bodies(
        replies,
        list(get_field_mapping(datasets)),
        blank_is_empty=col("dataset") != SNAPSHOT_DATASET,
    )
    http_error_expr = "CASE WHEN http_status IS NULL THEN 'no answer' WHEN http_status >= 400 THEN 'HTTP ' || http_status END"
    return decoded.withColumn("problem", coalesce(expr(http_error_expr), "problem"))


def unusable_replies(judged: DataFrame) -> DataFrame:
    return judged.filter("problem IS NOT NULL").select(
        "reply_id", "request_id", "dataset", "start_date", "attempt", "problem"
    )


def settle_requests(judged: DataFrame) -> DataFrame:
    """Deduplicate to each request's first valid reply, or its first reply if none is valid, and count ``attempts``.

    The input may include previously deduplicated rows; their ``attempts`` are added to the total.
    """
    if "attempts" not in judged.columns:
        judged = judged.withColumn("attempts", lit(1))
    deduplicated = keep_first(
        judged,
        ["request_id"],
        [isnotnull("problem"), "reply_id"],
        F.sum("attempts").alias("_all"),
    )
    return deduplicated.drop("attempts").withColumnRenamed("_all", "attempts")


def resolve_replies(replies: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Validate and deduplicate raw replies. Reply IDs are selected first to avoid sorting or shuffling parsed records."""
    selected_ids = settle_requests(validate_replies(replies).drop("records")).select(
        "reply_id", "attempts"
    )
    return validate_replies(join_lookup(replies, selected_ids, ["reply_id"]), datasets)


def request_outcomes(resolved: DataFrame) -> DataFrame:
    """Classify each request as ``ok``, ``empty`` or ``failed``, with its selected reply and record count."""
    return resolved.selectExpr(
        "request_id",
        "dataset",
        "start_date",
        "attempts",
        "if(problem IS NULL, reply_id, NULL) AS reply_id",
        "if(problem IS NULL, bigint(array_size(records)), NULL) AS records",
        "if(problem IS NULL, if(array_size(records) = 0, 'empty', 'ok'), 'failed') AS outcome",
    )


def extract_raw_records(
    resolved: DataFrame, datasets: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Extract records from the selected replies, with lineage columns and the raw table column names of ``datasets``."""
    records = _explode_records(resolved, datasets)
    return records.selectExpr(
        "dataset",
        *passthrough_columns,
        "request_id",
        *ARRIVAL_ORDER,
        *_raw_column_exprs(datasets),
    )


def extract_typed_records(resolved: DataFrame) -> DataFrame:
    """Extract all three time series from the selected replies into one typed table. Unparseable fields become null."""
    records = _explode_records(resolved, TIME_SERIES_DATASETS).selectExpr(
        *ARRIVAL_ORDER,
        "dataset",
        "if(dataset = 'spot', record.CodigoVariable, record.CodigoPlanta) AS series",
        "if(dataset = 'generation', record.Fecha, record.FechaHora) AS record_time",
        "record.Version AS tx_version",
        "if(dataset = 'generation', record.GeneracionRealEstimada, record.Valor) AS value",
        "record.GeneracionProgramadaDespacho AS scheduled",
        "record.GeneracionProgramadaRedespacho AS redispatch",
    )
    numeric_columns = {
        name: parse_number(name) for name in ("value", "scheduled", "redispatch")
    }
    return records.withColumns(
        {"record_time": parse_timestamp("record_time"), **numeric_columns}
    )


def read_json_records(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read JSON payloads, one per file, into a dataset's raw columns plus ``source_file`` and ``record_no``.

    A blank file yields no rows; any other file that is not an array of objects raises an error.
    """
    payloads = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_name AS source_file", "value AS body"
    )
    decoded = decode_bodies(
        payloads, list(FIELD_MAPPINGS[dataset]), blank_is_empty=lit(True)
    )
    records = expr(
        "if(problem IS NULL, records, raise_error(source_file || ': ' || problem))"
    )
    exploded = decoded.select(
        "source_file", posexplode(records).alias("position", "record")
    )
    return exploded.selectExpr(
        "source_file", "position + 1 AS record_no", *_raw_column_exprs([dataset])
    )


def _raw_column_exprs(datasets: Sequence[str]) -> list[str]:
    return [
        f"record.{field} AS {column}"
        for field, column in get_field_mapping(datasets).items()
    ]


def _explode_records(resolved: DataFrame, datasets: Sequence[str]) -> DataFrame:
    valid_replies = resolved.filter(isnull("problem") & col("dataset").isin(*datasets))
    records = valid_replies.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (position, record)"
    )
    return records.withColumn("record_no", col("position") + 1)
