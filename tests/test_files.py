"""Tests for workbook and CSV parsing, using synthetic files and a reference parser for the sample files."""

import csv
import io
import re
import zipfile
from contextlib import suppress
from datetime import date, timedelta
from xml.dom import minidom

import pytest
from gridspark.jobs import queries
from gridspark.plans import sql
from gridspark.sources import workbooks
from tests.support import assert_same_rows, day, create_dataframe, in_order, workbook


def read_typed_cells(spark, content: bytes) -> list[tuple]:
    decoded_df = workbooks.decode_workbooks(
        create_dataframe(spark, "landed_files", [("a.xlsx", content)])
    )
    return in_order(workbooks.extract_typed_cells(decoded_df).drop("file_name"))


@pytest.mark.parametrize("shared_strings", [False, True])
def test_preserves_cell_position_and_type(spark, shared_strings):
    content = workbook(
        {2: [" 7 ", None, 1.5, ""], 5: [*[None] * 27, day(1), "<&>"]}, shared_strings
    )
    assert read_typed_cells(spark, content) == [
        (2, 1, " 7 ", None, None),
        (2, 3, None, 1.5, None),
        (5, 28, None, None, day(1)),
        (5, 29, "<&>", None, None),
    ]


def test_parses_uncommon_cell_types(spark):
    content = workbook(
        {},
        sheet="""<row><c t="s"><v>0</v></c><c t="str"><f>A1</f><v>x</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c>
                 <c s="1"><v>1.75</v></c><c s="2"><v>3</v></c><c s="1"/><c s="1"><v>1e9</v></c></row>""",
        strings="<si><r><t>Ri</t></r><r><t>o_x000D_</t></r><rPh><t>hint</t></rPh></si>",
        styles="""<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
                  <numFmt numFmtId="165" formatCode='[Red]0 "days"'/></numFmts>
                  <cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>""",
        properties='<workbookPr date1904="1"/>',
    )
    values = {
        column: text or number or date_value
        for _, column, text, number, date_value in read_typed_cells(spark, content)
    }
    assert values == {
        1: "Rio\r",
        2: "x",
        3: "TRUE",
        4: "#N/A",
        5: date(1904, 1, 2),
        6: 3,
        8: 1e9,
    }


def test_corrupt_workbook_reports_error_and_yields_no_cells(spark):
    # Synthetic files, each corrupted in a different way.
    valid_file = workbook({1: ["a"]})
    corrupt_files = [
        b"",
        b"<html>",
        valid_file[:300],
        workbook({}, sheet="<row><c><v>1</v></c></row><row>"),
    ]
    corrupt_files += [
        workbook({}, sheet=f"<row>{cell}</row>")
        for cell in ('<c t="s"><v>5</v></c>', "<c><v>NaN</v></c>")
    ]
    sheets_df = workbooks.decode_workbooks(
        create_dataframe(
            spark, "landed_files", zip("abcdefg", [*corrupt_files, valid_file])
        )
    )
    assert_same_rows(
        sheets_df.filter("problem IS NOT NULL").select("file_name"), "abcdef"
    )
    assert_same_rows(workbooks.extract_typed_cells(sheets_df).select("file_name"), "g")


def test_resolves_columns_by_name_per_file(spark, tmp_path):
    (tmp_path / "m 1.xlsx").write_bytes(
        workbook({1: ["Code", "Extra", "When"], 2: [731, "x", day(1)], 4: [None, "y"]})
    )
    (tmp_path / "m 2.xlsx").write_bytes(
        workbook({1: ["When", "Code"], 2: [None, "NA"]})
    )
    (tmp_path / "m 3.xlsx").write_bytes(workbook({1: ["Code"], 2: ["lost"]}))
    result_df = workbooks.read_workbooks(
        spark, str(tmp_path), "m*.xlsx", ["Code", "When"]
    )
    expected = [
        ("m 1.xlsx", 2, "731", "2024-01-01"),
        ("m 1.xlsx", 4, None, None),
        ("m 2.xlsx", 2, "NA", None),
    ]
    assert_same_rows(result_df, expected)


@pytest.fixture(scope="module")
def landed(sample) -> dict[str, bytes]:
    return {
        name: bytes(content)
        for name, content in sorted(sample.raw("landed_files").collect())
    }


@pytest.fixture(scope="module")
def books(landed) -> dict[str, dict[int, dict[int, object]]]:
    sheets_by_file = {}
    for name in (name for name in landed if name.endswith(".xlsx")):
        with suppress(zipfile.BadZipFile):
            sheets_by_file[name] = read_first_sheet_with_dom(
                zipfile.ZipFile(io.BytesIO(landed[name]))
            )
    return sheets_by_file


def read_first_sheet_with_dom(archive: zipfile.ZipFile) -> dict[int, dict[int, object]]:
    """Read the first sheet of a simple workbook with a minimal DOM-based reference parser."""

    def find_elements(part: str, tag: str) -> list:
        return minidom.parse(archive.open(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    sheet_rel_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    (rel,) = (
        rel
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
        if rel.getAttribute("Id") == sheet_rel_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in find_elements("styles.xml", "cellXfs")[0].childNodes
    ]

    sheet = {}
    for cell in find_elements(rel.getAttribute("Target"), "c"):
        value = get_text(cell, "t") or get_text(cell, "v")
        if cell.getAttribute("t") == "s":
            value = shared_strings[int(value)]
        elif value and cell.getAttribute("t") in ("", "n"):
            is_date = format_ids[int(cell.getAttribute("s") or 0)] == "14"
            value = (
                date(1899, 12, 30) + timedelta(float(value))
                if is_date
                else float(value)
            )
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        if value != "":
            column = sum(
                (ord(letter) - 64) * 26**position
                for position, letter in enumerate(letters[::-1])
            )
            sheet.setdefault(int(row), {})[column] = value
    return sheet
