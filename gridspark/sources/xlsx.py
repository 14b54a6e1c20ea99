"""Parse the cells of an XLSX file's first sheet. Runs in the executor tasks of ``sources.workbooks``."""

import io
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from math import floor, isfinite
from xml.etree import ElementTree

TEXT, NUMBER, DATE = "text", "number", "date"

# Exceptions that a corrupt archive, a missing part or malformed XML can raise.
UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Number format IDs that ECMA-376 reserves for dates.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def iter_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    """Yield each non-empty row's number and its cells as ``{column: (kind, text)}``. Rows and columns are 1-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        parts = _read_relationships(archive, workbook_part)
        sheet_attrs = {
            name.rpartition("}")[2]: value
            for name, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
        }
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.findall("{*}workbookPr")
        )
        epoch = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)
        shared_strings = [
            _extract_rich_text(item)
            for item in _read_part(archive, parts.get("sharedStrings")).findall("{*}si")
        ]
        date_styles = _find_date_styles(_read_part(archive, parts.get("styles")))

        row_no = 0
        for _, element in ElementTree.iterparse(archive.open(parts[sheet_attrs["id"]])):
            namespace, _, tag = element.tag.rpartition("}")
            if tag != "row":
                continue
            value_tag = f"{namespace}}}v" if namespace else "v"
            row_no, col_no, cells = int(element.get("r", row_no + 1)), 0, {}
            for cell in element:
                col_no = _column_number(cell.get("r")) if cell.get("r") else col_no + 1
                cell_type, kind, text = (
                    cell.get("t", "n"),
                    TEXT,
                    cell.findtext(value_tag),
                )
                if cell_type == "inlineStr":
                    text = "".join(map(_extract_rich_text, cell))
                elif not text:
                    continue
                elif cell_type == "s":
                    text = shared_strings[int(text)]
                elif cell_type == "b":
                    text = "TRUE" if text == "1" else "FALSE"
                elif cell_type == "d":
                    kind, text = DATE, date.fromisoformat(text[:10]).isoformat()
                elif cell_type == "n":
                    kind, text = _parse_numeric_cell(
                        float(text),
                        epoch if cell.get("s", "0") in date_styles else None,
                    )
                if text:
                    cells[col_no] = (kind, text)
            element.clear()
            if cells:
                yield row_no, cells


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            relationship.attrib["Type"].rpartition("/")[2]
        ] = target
    return targets


def _read_part(archive: zipfile.ZipFile, name: str | None) -> ElementTree.Element:
    return (
        ElementTree.fromstring(archive.read(name))
        if name in archive.namelist()
        else ElementTree.Element("absent")
    )


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic hints."""
    text = "".join(
        node.text or "" for path in ("{*}t", "{*}r/{*}t") for node in item.findall(path)
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date[int(custom_format.attrib["numFmtId"])] = any(
            token in format_code for token in ("d", "y", "mmm")
        )
    formats = styles.findall("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(formats)
        if is_date.get(int(style.get("numFmtId", 0)))
    }


def _parse_numeric_cell(number: float, epoch: date | None) -> tuple[str, str]:
    if not isfinite(number):
        raise ValueError(f"a numeric cell holds {number}")
    if epoch and (date.min - epoch).days <= number <= (date.max - epoch).days:
        return DATE, (epoch + timedelta(days=floor(number))).isoformat()
    return NUMBER, repr(number).removesuffix(".0")


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip(string.digits):
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    return number
