"""JSON and CSV options for lossless write/read round trips."""

from __future__ import annotations

import uuid
from dataclasses import replace

from stationwise.functions.csv_lines import DOUBLED_QUOTES
from stationwise.sources.outputs import FileFormat

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "lineSep": "\n",
    "encoding": "UTF-8",
    **DOUBLED_QUOTES,
}
# Gzip is not splittable, so keep each file small enough for a single task to read.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}

JSON_LINES = FileFormat("json", _TIMESTAMP_OPTIONS, {"mode": "FAILFAST"})

SEMICOLON_CSV = FileFormat(
    "csv",
    {
        **_CSV_OPTIONS,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        # Nulls are written as empty fields and empty strings as "". The reader distinguishes them
        # only if `nullValue` is a sentinel that never appears in the data.
        "nullValue": uuid.uuid4().hex,
    },
)

TEXT_FORMATS = {"json": JSON_LINES, "csv": SEMICOLON_CSV}


def with_gzip(text_format: FileFormat) -> FileFormat:
    """Return a copy of `text_format` with gzip compression enabled."""
    return replace(
        text_format, write_options={**text_format.write_options, **_GZIP_OPTIONS}
    )
