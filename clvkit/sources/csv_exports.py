"""Invoice lines from raw CSV export files that are stored whole, one file a row.

The files are ISO-8859-1 text with a header.  Fields are found by header name,
so column order, further columns, quoting and line ends make no difference.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from clvkit.sources.schemas import CSV_HEADER

#: Records handed to Spark together, which bounds what a task holds besides one file.
_BATCH_RECORDS = 20_000
_TEXT_COLUMNS = [name for _, name in CSV_HEADER]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for name, received, content in zip(*batch.columns):
            text = (content.as_py() or b"").decode("iso-8859-1")
            reader = csv.reader(io.StringIO(text, newline=""))
            header = next(reader, [])
            missing = [source for source, _ in CSV_HEADER if source not in header]
            if missing:
                places, rows = [], iter([[""]])
            else:
                places, rows = [header.index(source) for source, _ in CSV_HEADER], filter(None, reader)
            while part := list(islice(rows, _BATCH_RECORDS)):
                texts = [[row[at] or None if at < len(row) else None for row in part] for at in places]
                texts = texts or [[None] * len(part)] * len(_TEXT_COLUMNS)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(column, pa.string()) for column in texts),
                        pa.repeat(name, len(part)),
                        pa.repeat(received, len(part)),
                        pa.array([missing or None] * len(part), pa.list_(pa.string())),
                    ],
                    [*_TEXT_COLUMNS, "source_file", "ingested_at", "missing_columns"],
                )


def parse_exports(files: DataFrame) -> DataFrame:
    """One row per data record of ``files`` (``file_name``, ``received_at``, ``content``).

    Texts are kept as they stand; an empty field is NULL.  A file whose header
    lacks a business column gives one row instead, with the absent names in
    ``missing_columns``, which is NULL otherwise.
    """
    texts = ", ".join(f"{name} string" for name in _TEXT_COLUMNS)
    return files.select("file_name", "received_at", "content").mapInArrow(
        _records, f"{texts}, source_file string, ingested_at timestamp_ntz, missing_columns array<string>"
    )
