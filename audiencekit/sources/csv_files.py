"""Parsing of uploaded customer CSV files held as text in a table.

Each ``import_files`` row carries one whole file. Files are spread over tasks by
``file_id`` and each task tokenises its files with a small regex-driven reader, yielding
one output row per record in Arrow batches. Everything after parsing (validation, merge,
reporting) is ordinary DataFrame work.

CSV rules: the first record is the header; records end at LF or CRLF outside quotes; a
quoted cell may hold commas, line breaks and doubled quotes; white space outside quotes
is dropped and quoted text is kept exactly; blank lines are skipped and not numbered;
cells are picked by exact header name and a column missing from the header reads as ''.
A record whose cell count differs from the header's is malformed. A quote counts as text
unless it opens a cell that another quote closes, so a stray one spoils no other record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.session import ship_package_code

IMPORT_COLUMNS = ["name", "email", "phone", "channel_preference", "city", "tags"]
RECORD_SCHEMA = (
    "file_id string, row_no bigint, malformed boolean, name string, email string, phone string, "
    "channel_preference string, city string, tags string, line bigint, raw string"
)
_BLANKS = " \t"
# One cell, quoted or plain, and the comma, line end or end of the text after it.
_CELL = re.compile(r'[ \t]*+(?:"((?:[^"]++|"")*+)"[ \t]*+|((?:[^,\r\n]|\r(?!\n))*+))(,|\r?\n|\Z)')


def located_records(text: str) -> Iterator[tuple[int, str, list[str]]]:
    """The non-blank records of a CSV text: number of the first line, raw text and cells."""
    at = start = 1 if text.startswith("\ufeff") else 0
    line, cells, quoted_any = 1, [], False
    while at < len(text) or cells:
        match = _CELL.match(text, at)
        quoted, plain, end = match.groups()
        cells.append(plain.rstrip(_BLANKS) if quoted is None else quoted.replace('""', '"'))
        quoted_any |= quoted is not None
        at = match.end()
        if end == ",":
            continue
        if quoted_any or len(cells) > 1 or cells[0] != "":
            yield line, text[start : match.start(3)], cells
        line += text.count("\n", start, at)
        start, cells, quoted_any = at, [], False


def read_records(text: str) -> Iterator[list[str]]:
    """The non-blank records of a CSV text, each as its list of cells."""
    return (cells for _, _, cells in located_records(text))


def parse_file(file_id: str, text: str) -> Iterator[tuple]:
    """(file_id, row_no, malformed, *IMPORT_COLUMNS, line, raw) for each data record of one file."""
    records = located_records(text or "")
    _, _, header = next(records, (0, "", None))
    if header is None:
        return
    index = {}
    for i, name in enumerate(header):
        index.setdefault(name, i)
    width = len(header)
    for row_no, (line, raw, cells) in enumerate(records, start=1):
        if len(cells) != width:
            values = [None] * len(IMPORT_COLUMNS)
        else:
            values = [cells[index[c]] if c in index else "" for c in IMPORT_COLUMNS]
        yield (file_id, row_no, len(cells) != width, *values, line, raw)


def _parse_batches(batches: Iterator[pd.DataFrame], batch_rows: int = 10_000) -> Iterator[pd.DataFrame]:
    columns = ["file_id", "row_no", "malformed", *IMPORT_COLUMNS, "line", "raw"]
    out: list[tuple] = []
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"]):
            for row in parse_file(file_id, content):
                out.append(row)
                if len(out) >= batch_rows:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
    if out:
        yield pd.DataFrame(out, columns=columns)


def csv_records(import_files: DataFrame) -> DataFrame:
    """The rows of :func:`csv_customer_scan` with the ``line`` each record begins on and its
    ``raw`` text, for review of those that are refused."""
    ship_package_code()
    files = import_files.select("file_id", "content").repartition(F.col("file_id"))
    return files.mapInPandas(_parse_batches, RECORD_SCHEMA)


def csv_customer_scan(import_files: DataFrame) -> DataFrame:
    """One row per data record of every uploaded file (re-uploads included, under their
    own file_id): file_id, row_no, malformed and the six customer cells."""
    return csv_records(import_files).drop("line", "raw")
