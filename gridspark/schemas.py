"""Explicit schemas for the raw inputs and the clean tables.

Schemas are never inferred, because plant codes such as ``7E120`` or ``00731`` would be read as numbers.
Raw numbers and timestamps arrive as strings and are parsed by ``gridspark.functions.parsing``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gridspark.conventions import GENERATION_MEASURES, HOUR_COLUMNS, PLANT_DAY
from gridspark.errors import SchemaMismatch

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW = {
    "spot_feed": struct(
        seq=LONG,
        codigo_variable=TEXT,
        fecha_hora=TEXT,
        tx_version=TEXT,
        valor=TEXT,
        received_at=TIMESTAMP,
    ),
    "spot_sheets": struct(
        source_file=TEXT, row_no=LONG, fecha=TEXT, **dict.fromkeys(HOUR_COLUMNS, TEXT)
    ),
    "offer_feed": struct(
        codigo_planta=TEXT, fecha_hora=TEXT, valor=TEXT, received_at=TIMESTAMP
    ),
    "generation_feed": struct(
        codigo_planta=TEXT,
        fecha=TEXT,
        generacion_real_estimada=TEXT,
        generacion_programada_despacho=TEXT,
        generacion_programada_redespacho=TEXT,
        received_at=TIMESTAMP,
    ),
    "plant_master": struct(
        seq=LONG, codigo_planta=TEXT, nombre_unidad=TEXT, tipo_generacion=TEXT, fpo=TEXT
    ),
    "plant_registry": struct(
        seq=LONG,
        nombre=TEXT,
        operador=TEXT,
        estado=TEXT,
        departamento=TEXT,
        municipio=TEXT,
    ),
    "name_aliases": struct(from_key=TEXT, to_key=TEXT),
    "operator_overrides": struct(codigo_planta=TEXT, operador=TEXT),
    "feed_replies": struct(
        reply_id=LONG,
        request_id=LONG,
        dataset=TEXT,
        start_date=DATE,
        end_date=DATE,
        attempt=INT,
        http_status=INT,
        body=TEXT,
    ),
    "landed_files": struct(file_name=TEXT, file_bytes=BinaryType()),
    "report_filters": struct(
        filter_id=LONG,
        report_page=TEXT,
        start_date=DATE,
        end_date=DATE,
        operators=ArrayType(TEXT),
        gen_types=ArrayType(TEXT),
        unit_names=ArrayType(TEXT),
        drop_outliers=BooleanType(),
    ),
}

SPOT_PRICE = struct(date=DATE, hour=INT, price=DOUBLE)
PLANTS = struct(plant_code=TEXT, unit_name=TEXT, gen_type=TEXT, commissioned_on=DATE)
OPERATOR_MAP = struct(
    name=TEXT,
    name_key=TEXT,
    operator=TEXT,
    status=TEXT,
    department=TEXT,
    municipality=TEXT,
)
OFFER_PRICE = struct(
    date=DATE,
    operator=TEXT,
    plant_code=TEXT,
    unit_name=TEXT,
    gen_type=TEXT,
    commissioned_on=DATE,
    offer_price=DOUBLE,
)
GENERATION = struct(
    date=DATE,
    operator=TEXT,
    plant_code=TEXT,
    unit_name=TEXT,
    gen_type=TEXT,
    **dict.fromkeys(GENERATION_MEASURES, DOUBLE),
)

# Columns that uniquely identify a row in each clean table.
PRIMARY_KEYS = {
    "plants": ("plant_code",),
    "operator_map": ("name_key",),
    "spot_price": ("date", "hour"),
    "offer_price": PLANT_DAY,
    "generation": PLANT_DAY,
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, in order, filling missing columns with nulls."""
    existing_columns = df.columns
    if existing_columns == schema.names:
        return df
    null_exprs = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    }
    return df.selectExpr(
        *(
            name if name in existing_columns else null_expr
            for name, null_expr in null_exprs.items()
        )
    )


def check_schema(df: DataFrame, schema: StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` if a column of ``schema`` is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
