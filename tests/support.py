"""Helpers for building test inputs and comparing results."""

import io
import math
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridspark.schemas import RAW

DEFAULT_RECEIVED_AT = datetime(2024, 9, 30)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(day_number)


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls. ``received_at`` defaults to ``DEFAULT_RECEIVED_AT``."""
    records = [
        {"received_at": DEFAULT_RECEIVED_AT, **dict(zip(schema.names, row))}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is a ``StructType``, a DDL string or the name of a raw table."""
    if isinstance(schema, str):
        schema = RAW[schema] if schema in RAW else StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_raw_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, schema in RAW.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for name in RAW:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def in_order(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance to allow for summation order."""

    def collect_tuples(rows) -> list[tuple]:
        return [
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ]

    actual, expected = collect_tuples(actual), collect_tuples(expected)
    assert len(actual) == len(expected), f"{actual[:8]} != {expected[:8]}"
    float_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        exact_key = [
            (value is None, str(value))
            for i, value in enumerate(row)
            if i not in float_indices
        ]
        return exact_key + [
            (row[i] is None, round(row[i] or 0, 6)) for i in sorted(float_indices)
        ]

    def values_match(left, right) -> bool:
        is_close = (
            isinstance(left, float)
            and right is not None
            and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        )
        return is_close or left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"


def workbook(
    rows: Mapping[int, Sequence], shared_strings: bool = False, **xml_overrides: str
) -> bytes:
    """Build an XLSX file from ``rows``, keyed by row number.

    The data goes in the first tab, stored as ``sheet2.xml``. ``sheet1.xml`` holds dummy data to catch
    readers that pick a sheet by file name.
    """
    strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        column_letters = (
            "A" * (i // 26) + chr(ord("A") + i % 26) for i in range(len(values))
        )
        cells = (
            render_cell(f"{column}{row_number}", value)
            for column, value in zip(column_letters, values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    def render_relationships(*relationships: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{i}" Type="x/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(relationships)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    fragments = {
        "sheet": "".join(
            render_row(row_number, values) for row_number, values in rows.items()
        ),
        "properties": "",
    }
    fragments |= {
        "strings": "".join(strings),
        "styles": '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>',
    }
    fragments |= xml_overrides
    namespaces = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="urn:relationships"'
    sheets_xml = '<sheets><sheet r:id="r1"/><sheet r:id="r0"/></sheets>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"<workbook {namespaces}>{fragments['properties']}{sheets_xml}</workbook>",
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {namespaces}><sheetData>{render_row(1, [-1])}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {namespaces}><sheetData>{fragments['sheet']}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {namespaces}>{fragments['strings']}</sst>",
        "xl/styles.xml": f"<styleSheet {namespaces}>{fragments['styles']}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
