"""Excel workbooks (.xlsx) as a Spark source: the first sheet of each file, cells bound by position.

Spark has no workbook reader, so files are listed with the binaryFile source
and decoded on the executors inside ``mapInArrow``: a workbook is a zip of XML
parts, read here with ``zipfile`` and a streaming XML parser. A workbook
cannot be split, so each file is decoded whole by one task; many files spread
over many tasks. The first row is the header and is skipped; a missing cell is
null. Text comes from the shared-string table or inline strings; numbers
(including date serials) come back as their stored text, and
``date_from_serial`` turns a serial into a date.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.session import ship_by_value

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ROW, _CELL, _VALUE, _INLINE = (f"{_NS}{tag}" for tag in ("row", "c", "v", "is"))
_CELL_REF = re.compile(r"([A-Z]+)")
BATCH_ROWS = 8192


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """All text of a string item (plain or rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(f"{_NS}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.open("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    for _, el in ET.iterparse(data, events=("end",)):
        if el.tag == f"{_NS}si":
            out.append(_text_of(el))
            el.clear()
    return out


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.parse(zf.open("xl/workbook.xml")).getroot()
    sheet = wb.find(f"{_NS}sheets/{_NS}sheet")
    rid = sheet.get(f"{_REL_NS}id")
    rels = ET.parse(zf.open("xl/_rels/workbook.xml.rels")).getroot()
    for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def iter_sheet_rows(content: bytes, ncols: int) -> Iterator[list[str | None]]:
    """Data rows of the first sheet (header skipped), `ncols` cells each, by column position."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(zf)
    indexes: dict[str, int] = {}  # by a column's letters, as all rows have the same few columns
    first = True
    for _, el in ET.iterparse(zf.open(_first_sheet_path(zf)), events=("end",)):
        if el.tag != _ROW:
            continue
        if first:
            first = False
            el.clear()
            continue
        row: list[str | None] = [None] * ncols
        for pos, c in enumerate(el.iter(_CELL)):
            ref = c.get("r")
            letters = ref.rstrip("0123456789") if ref else None
            idx = indexes.get(letters, -1) if ref else pos
            if idx < 0:
                idx = indexes[letters] = _column_index(ref)
            if idx >= ncols:
                continue
            kind = c.get("t", "n")
            if kind == "inlineStr":
                is_node = c.find(_INLINE)
                row[idx] = _text_of(is_node) if is_node is not None else None
                continue
            v = c.find(_VALUE)
            if v is None or v.text is None:
                continue
            if kind == "s":
                row[idx] = strings[int(v.text)]
            elif kind == "b":
                row[idx] = "TRUE" if v.text == "1" else "FALSE"
            else:
                row[idx] = v.text
        el.clear()
        yield row


def _decoder(columns: Sequence[str]):
    ncols = len(columns)
    names = [*columns, "file_name"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                name = path.rsplit("/", 1)[-1]
                buf: list[list[str | None]] = []
                for row in iter_sheet_rows(content, ncols):
                    buf.append(row)
                    if len(buf) >= BATCH_ROWS:
                        yield _to_batch(buf, name, names)
                        buf = []
                if buf:
                    yield _to_batch(buf, name, names)

    return decode


def _to_batch(rows: list[list[str | None]], name: str, names: list[str]) -> pa.RecordBatch:
    cols = [pa.array([r[i] for r in rows], pa.string()) for i in range(len(names) - 1)]
    cols.append(pa.array([name] * len(rows), pa.string()))
    return pa.RecordBatch.from_arrays(cols, names=names)


def read_xlsx_feed(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                   glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook under `paths`, as text, plus `file_name`."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob)
        .load(list(paths) if not isinstance(paths, str) else paths)
        .select("path", "content")
    )
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "file_name"]])
    ship_by_value(sys.modules[__name__])
    return files.mapInArrow(_decoder(list(columns)), schema)


def date_from_serial(serial: str | Column) -> Column:
    """Date of a spreadsheet day serial (days since 1899-12-30); null for non-numeric text."""
    c = F.col(serial) if isinstance(serial, str) else serial
    days = c.try_cast("double")
    return F.when(days.isNotNull(), F.date_add(F.lit("1899-12-30").cast("date"), F.floor(days).cast("int")))
