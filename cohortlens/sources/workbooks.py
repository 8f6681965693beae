"""Spreadsheet workbooks (``.xlsx``) as a Spark source.

Spark has no workbook reader, so each workbook is read as one binary file
and its first sheet is decoded inside the task by a small cell reader built
on ``zipfile`` and ``xml.etree`` (stored cell values only; formulas are not
evaluated).  Work is parallel across files; one file is never split, but its
rows are read one after the other, so a long sheet takes no more memory.
"""

from __future__ import annotations

import datetime as dt
import decimal
import io
import itertools
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_FRAME_ROWS = 10_000


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """The cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    # Built-in date and time formats.
    dates = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
    for f in styles.findall("m:numFmts/m:numFmt", _NS):
        shown = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
        if re.search("[ymdhs]", shown) and "general" not in shown:
            dates.add(int(f.get("numFmtId")))
    return {i for i, xf in enumerate(styles.findall("m:cellXfs/m:xf", _NS)) if int(xf.get("numFmtId", 0)) in dates}


def _epoch(z: zipfile.ZipFile) -> dt.datetime:
    """The day that a workbook counts from."""
    options = ET.fromstring(z.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    since_1904 = options is not None and options.get("date1904") in ("1", "true")
    return dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)


def _elements(z: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` of a workbook part; each leaves the tree once it has been used."""
    name, parents = f"{{{_NS['m']}}}{tag}", []
    with z.open(part) as source:
        for event, element in ET.iterparse(source, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == name:
                yield element
                parents[-1].remove(element)


def read_first_sheet(content: bytes) -> Iterator[list[object]]:
    """Rows of the first sheet as lists of Python values (str, Decimal, datetime, bool or None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "si")]
        is_date, epoch = _date_styles(z), _epoch(z)
        for row in _elements(z, _first_sheet_path(z), "row"):
            yield _row_values(row, shared, is_date, epoch)


def _row_values(row: ET.Element, shared: list[str], is_date: set[int], epoch: dt.datetime) -> list[object]:
    values: dict[int, object] = {}
    for i, cell in enumerate(row.findall("m:c", _NS)):
        ref = cell.get("r")
        col = _column_index(ref) if ref else i
        kind = cell.get("t")
        v = cell.find("m:v", _NS)
        if kind == "inlineStr":
            values[col] = _text(cell.find("m:is", _NS))
        elif v is None or v.text is None:
            values[col] = None
        elif kind == "s":
            values[col] = shared[int(v.text)]
        elif kind == "b":
            values[col] = v.text.strip() == "1"
        elif kind in ("str", "e"):
            values[col] = v.text
        else:
            number = decimal.Decimal(v.text)
            values[col] = (epoch + dt.timedelta(microseconds=round(number * 86_400_000) * 1000)
                           if int(cell.get("s", 0)) in is_date else number)
    width = max(values) + 1 if values else 0
    return [values.get(j) for j in range(width)]


def _lossy(value, data_type: T.DataType) -> ValueError:
    return ValueError(f"cell {value!r} does not fit a column of type {data_type.simpleString()}")


def _convert(value, data_type: T.DataType):
    """A cell value as ``data_type``; an error if that would change it."""
    if value is None:
        return None
    number = isinstance(value, decimal.Decimal)
    if isinstance(data_type, T.StringType):
        if isinstance(value, bool):
            return "true" if value else "false"
        if isinstance(value, dt.datetime):
            return value.isoformat(sep=" ") if value.time() != dt.time() else value.date().isoformat()
        return (str(int(value)) if value == value.to_integral_value() else str(float(value))) if number else str(value)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        value = decimal.Decimal(str(int(value) if isinstance(value, bool) else value))
        if value != value.to_integral_value():
            raise _lossy(value, data_type)
        return int(value)
    if isinstance(data_type, T.DecimalType):
        # Workbooks hold binary fractions, of which 15 digits are meant.
        meant = decimal.Context(prec=15).create_decimal(str(value))
        exact = meant.quantize(decimal.Decimal(1).scaleb(-data_type.scale), context=decimal.Context(prec=60))
        if exact != meant:
            raise _lossy(value, data_type)
        return exact
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return float(value)
    if isinstance(data_type, T.BooleanType):
        return value if isinstance(value, bool) else str(value).strip().lower() in ("true", "1")
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        if number or isinstance(value, bool):
            raise _lossy(value, data_type)
        when = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value.strip())
        if not isinstance(data_type, T.DateType):
            return when
        if when.time() != dt.time():
            raise _lossy(value, data_type)
        return when.date()
    return value


def _kind(value) -> str:
    """The narrowest column type that holds a cell value."""
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, dt.datetime):
        return "date" if value.time() == dt.time() else "timestamp_ntz"
    if isinstance(value, decimal.Decimal):
        return "long" if value == value.to_integral_value() and abs(value) < 1 << 63 else "double"
    return "string"


_WIDER = {frozenset(("long", "double")): "double", frozenset(("date", "timestamp_ntz")): "timestamp_ntz"}


def _sheet_frames(content: bytes, schema: T.StructType) -> Iterator[pd.DataFrame]:
    rows = read_first_sheet(content)
    position = {str(h) if h is not None else "": i for i, h in enumerate(next(rows, []))}
    while some := list(itertools.islice(rows, _FRAME_ROWS)):
        yield _frame(some, position, schema)


def _frame(rows: list[list[object]], position: dict[str, int], schema: T.StructType) -> pd.DataFrame:
    out = {}
    for f in schema.fields:
        j = position.get(f.name)
        out[f.name] = [(_convert(r[j], f.dataType) if j is not None and j < len(r) else None)
                       for r in rows if any(x is not None for x in r)]
    frame = pd.DataFrame(out, columns=schema.names)
    for f in schema.fields:
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            frame[f.name] = frame[f.name].astype("Int64")
        elif isinstance(f.dataType, T.BooleanType):
            frame[f.name] = frame[f.name].astype("boolean")
        else:
            frame[f.name] = frame[f.name].astype(object)
    return frame


def infer_workbook_schema(files: DataFrame) -> T.StructType:
    """Column names and types of the first sheets of ``files`` (content).

    Tasks report the types that each column's cells have; columns keep the order
    of the sheets, mixed ones are text, and those without values too.
    """
    def kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = read_first_sheet(bytes(content))
                named = [(j, str(h)) for j, h in enumerate(next(rows, [])) if h is not None]
                found = {(j, h, _kind(r[j]) if j < len(r) and r[j] is not None else "")
                         for r in itertools.chain([[]], rows) for j, h in named}
                yield pd.DataFrame(sorted(found), columns=["place", "name", "kind"])

    seen = (files.select("content").mapInPandas(kinds, "place int, name string, kind string")
            .groupBy("name").agg(F.min("place").alias("place"), F.collect_set("kind").alias("kinds")).collect())
    schema = T.StructType()
    for row in sorted(seen, key=lambda r: (r["place"], r["name"])):
        found = frozenset(row["kinds"]) - {""}
        kind = next(iter(found)) if len(found) == 1 else _WIDER.get(found, "string")
        schema = schema.add(row["name"], kind)
    return schema


def ingest_workbooks(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read the first sheet of every workbook under ``path`` (a file, folder or glob).

    The first row of each sheet names the columns; columns are matched to
    ``schema`` by name (missing ones are null) and values converted to its
    types, with an error where that would lose something.  Without a schema the
    types are those of the cells.  Workbooks are spread over tasks; each is
    decoded whole by one.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path))
    if schema is None:
        schema = infer_workbook_schema(files)
    elif isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield from _sheet_frames(bytes(content), schema)

    return files.select("content").mapInPandas(decode, schema)
