"""Read multiple XLSX workbooks as a single table.

Spark has no XLSX reader, so Python is used only to parse each file into rows of cells on the
executors. Header resolution, type casting and row filtering are DataFrame operations.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    lit,
    transform,
)

from gridspark.operators.joins import spread
from gridspark.sources import xlsx
from gridspark.sources.landed import read_files

# Serialize the parser with its tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_ROW_SCHEMA = "file_name STRING, row_no INT, col_nos ARRAY<INT>, kinds ARRAY<STRING>, texts ARRAY<STRING>, problem STRING"
_ROWS_PER_BATCH = 2000


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty row of each file's first sheet, with its cells in parallel arrays.

    A file that cannot be fully parsed produces a single row with the error in ``problem`` instead.
    """
    string_list_type = pa.list_(pa.string())
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "row_no": pa.int32(),
            "col_nos": pa.list_(pa.int32()),
            "kinds": string_list_type,
            "texts": string_list_type,
            "problem": pa.string(),
        }
    )

    def to_record_batch(rows) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                rows = (
                    (name, row_no, list(cells), *zip(*cells.values()), None)
                    for row_no, cells in xlsx.iter_sheet_rows(content.as_py())
                )
                try:
                    decoded = [
                        to_record_batch(chunk)
                        for chunk in batched(rows, _ROWS_PER_BATCH)
                    ]
                except xlsx.UNREADABLE as error:
                    decoded = [
                        to_record_batch(
                            [
                                (
                                    name,
                                    None,
                                    None,
                                    None,
                                    None,
                                    f"not a readable workbook: {error!r}",
                                )
                            ]
                        )
                    ]
                yield from decoded

    return spread(files_df.select("file_name", "file_bytes"), "file_name").mapInArrow(
        decode_batches, _ROW_SCHEMA
    )


def extract_typed_cells(sheets_df: DataFrame) -> DataFrame:
    """Explode decoded workbooks into one row per cell, with its position and a text, number or date value."""
    cells_df = sheets_df.selectExpr(
        "*", "inline(arrays_zip(col_nos, kinds, texts)) AS (col_no, kind, text)"
    )
    return cells_df.selectExpr(
        "file_name",
        "row_no",
        "col_no",
        f"if(kind = '{xlsx.TEXT}', text, NULL) AS text_value",
        f"if(kind = '{xlsx.NUMBER}', double(text), NULL) AS number_value",
        f"if(kind = '{xlsx.DATE}', date(text), NULL) AS date_value",
    )


class SheetTable:
    """A tabular view of decoded workbooks, with columns resolved by name from each file's header row.

    ``label`` maps a header cell's text to a column name. Files missing a ``required`` column
    are rejected; missing ``optional`` columns are filled with nulls.
    """

    def __init__(
        self,
        sheets_df: DataFrame,
        required: Sequence[str],
        optional: Sequence[str] = (),
        header_row: int = 1,
        label: Callable[[Column], Column] | None = None,
    ):
        self._sheets = sheets_df
        self._header_row = header_row
        self._required = list(required)
        self._columns = [*required, *optional]
        labels = transform("texts", lambda text: label(text)) if label else col("texts")
        self._headers = (
            sheets_df.filter(col("row_no") == header_row)
            .withColumn("labels", labels)
            .filter(array_size(array_except(lit(self._required), "labels")) == 0)
        )

    def rows(self) -> DataFrame:
        """Return ``source_file``, ``row_no`` and the columns as strings (dates as ``yyyy-MM-dd``, empty cells null)."""
        position_exprs = ", ".join(
            _array_lookup_expr("labels", repr(name), "col_nos")
            for name in self._columns
        )
        headers_df = self._headers.selectExpr(
            "file_name", f"array({position_exprs}) AS places"
        )
        data_df = self._sheets.filter(col("row_no") > self._header_row).join(
            headers_df, "file_name"
        )
        cell_exprs = (
            f"{_array_lookup_expr('col_nos', f'places[{i}]', 'texts')} AS `{name}`"
            for i, name in enumerate(self._columns)
        )
        return data_df.selectExpr(
            "file_name AS source_file", "bigint(row_no) AS row_no", *cell_exprs
        )

    def accepted(self) -> DataFrame:
        """Return the ``file_name`` of each file that has all required columns."""
        return self._headers.select("file_name")

    def rejected(self) -> DataFrame:
        """Return ``file_name`` and ``problem`` for files that are unreadable or missing a required column."""
        missing_column_message = lit(
            f"row {self._header_row} lacks one of: {', '.join(self._required)}"
        )
        files_df = self._sheets.select(
            "file_name", coalesce("problem", missing_column_message).alias("problem")
        ).distinct()
        return files_df.join(self.accepted(), "file_name", "left_anti")


def read_workbooks(
    spark: SparkSession,
    folder: str,
    glob: str,
    columns: Sequence[str],
    header_row: int = 1,
) -> DataFrame:
    """Read ``columns`` from the first sheet of every matching workbook in a folder; see ``SheetTable.rows``."""
    return SheetTable(
        decode_workbooks(read_files(spark, folder, glob)),
        columns,
        header_row=header_row,
    ).rows()


def _array_lookup_expr(keys: str, key: str, values: str) -> str:
    """Build SQL that returns the element of ``values`` at the first index of ``key`` in ``keys``, or null if absent."""
    return f"get({values}, int(array_position({keys}, {key})) - 1)"
