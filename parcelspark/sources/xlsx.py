"""Read cell text from one sheet of an xlsx workbook. Runs inside Spark tasks."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised when reading a truncated, corrupt or encrypted workbook.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# XML cannot hold control characters, so workbooks escape them (and underscores), e.g. _x000D_.
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def iter_sheet_rows(content: bytes, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and its cells by column number, skipping empty cells and rows."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _locate_parts(archive, sheet)
        shared_strings = [
            _text(item) for item in _iter_elements(archive, strings_part, "si")
        ]
        row_number = 0
        for row in _iter_elements(archive, sheet_part, "row"):
            row_number = int(row.get("r", row_number + 1))
            if cells := dict(_iter_cells(row, shared_strings)):
                yield row_number, cells


def _locate_parts(archive: zipfile.ZipFile, sheet: str) -> tuple[str, str | None]:
    """Return the archive paths of the sheet and the shared strings table (None if absent)."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    entry = next(
        (e for e in workbook.iterfind(".//{*}sheet") if e.get("name") == sheet), None
    )
    if entry is None:
        raise LookupError(f"no sheet named {sheet}")
    rel_id = next(
        (value for name, value in entry.items() if name.endswith("}id")), None
    )

    by_id, by_type = {}, {}
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        member = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        by_id[rel.attrib["Id"]] = by_type[posixpath.basename(rel.attrib["Type"])] = (
            member
        )
    return by_id[rel_id], by_type.get("sharedStrings")


def _iter_elements(
    archive: zipfile.ZipFile, member: str | None, tag: str
) -> Iterator[Element]:
    """Yield elements matching ``tag``, clearing each after use so large sheets fit in memory."""
    if member is None:
        return
    with archive.open(member) as xml:
        for _, element in ElementTree.iterparse(xml):
            element.tag = element.tag.rpartition("}")[2]
            if element.tag == tag:
                yield element
                element.clear()


def _iter_cells(row: Element, shared_strings: list[str]) -> Iterator[tuple[int, str]]:
    column = 0
    for cell in row.findall("c"):
        column = (
            _parse_column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
        )
        value = cell.findtext("v")
        if (inline_string := cell.find("is")) is not None:
            value = _text(inline_string)
        elif value and cell.get("t") == "s":
            value = shared_strings[int(value)]
        if value:
            yield column, value


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _text(item: Element) -> str:
    """Return the unescaped plain text or concatenated rich text runs, excluding phonetic hints."""
    text = item.findtext("t", "")
    for run in item.findall("r"):
        text += run.findtext("t", "")
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
