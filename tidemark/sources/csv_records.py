"""Records of CSV files, byte for byte, with the reason where a record is broken.

Spark's own reader splits, repairs or drops damaged records silently and cannot say which record of
a file was damaged. Here a record ends at CRLF or LF outside quotes or at the end of the file, empty
lines are no records, and a leading UTF-8 byte-order mark is no data. A field may stand in double
quotes, in which a doubled quote stands for one; quotes inside an unquoted field are ordinary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# A field up to the comma or line end behind it: the text in quotes, the closing quote and what follows
# it, or the whole of an unquoted field. Nothing that has matched is given back, so time stays linear.
FIELD = re.compile(
    rb'(?:"([^"]*+(?:""[^"]*+)*+)("?)((?:[^,\r\n]|\r(?!\n))*+)|((?:[^,\r\n]|\r(?!\n))*+))(,|\r?\n|\Z)')
# Rows handed to Spark at once.
BATCH_ROWS = 20_000

Record = tuple[list[str] | None, str | None, bytes]


def records(data: bytes, n_fields: int) -> Iterator[Record]:
    """Each record's fields, or the reason why it is broken, and its bytes.

    Reasons, first that applies: ``unclosed_quote``, ``text_after_quote``, ``field_count``,
    ``invalid_utf8``.
    """
    at = begin = len(BYTE_ORDER_MARK) if data.startswith(BYTE_ORDER_MARK) else 0
    fields: list[bytes] = []
    reason, more = None, False
    while at < len(data) or more:
        match = FIELD.match(data, at)
        quoted, closing, rest, plain, end = match.groups()
        if quoted is None:
            fields.append(plain)
        else:
            fields.append(quoted.replace(b'""', b'"'))
            reason = reason or ("text_after_quote" if rest else None if closing else "unclosed_quote")
        at, more = match.end(), end == b","
        if more:
            continue
        line = data[begin:match.start(5)]
        if line:
            if reason is None and len(fields) != n_fields:
                reason = "field_count"
            texts = None
            if reason is None:
                try:
                    texts = [f.decode() for f in fields]
                except UnicodeDecodeError:
                    reason = "invalid_utf8"
            yield texts, reason, line
        fields, reason, begin = [], None, at


def read_csv_contents(files: DataFrame, id: str, content: str, header: Sequence[str]) -> DataFrame:
    """All records of the CSV files in column ``content``: (``id``, ``record_no``, one text column per
    name in ``header``, ``reason``, ``record``).

    ``record_no`` counts the records after the header, broken ones included. A broken record has a
    ``reason`` and its bytes in ``record`` instead of fields. A file whose first record is not the
    header gives one row, with reason ``other_header``, no number and the line found. Files without any
    record (empty, or NULL) give no rows.
    """
    header = list(header)
    schema = T.StructType([T.StructField(id, files.schema[id].dataType), T.StructField("record_no", T.LongType()),
                           *(T.StructField(c, T.StringType()) for c in header),
                           T.StructField("reason", T.StringType()), T.StructField("record", T.BinaryType())])
    arrow_schema = to_arrow_schema(schema)
    none = [None] * len(header)

    def rows_of(file, data: bytes) -> Iterator[tuple]:
        found = records(data, len(header))
        first = next(found, None)
        if first is not None and first[0] != header:
            yield file, None, *none, "other_header", first[2]
        elif first is not None:
            for number, (fields, reason, line) in enumerate(found, start=1):
                yield file, number, *(fields or none), reason, line if reason else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        batch_of = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), arrow_schema, strict=True)], schema=arrow_schema)
        for batch in batches:
            for file, data in zip(batch.column(0), batch.column(1), strict=True):
                for row in rows_of(file.as_py(), data.as_py() or b""):
                    out.append(row)
                    if len(out) >= BATCH_ROWS:
                        yield batch_of()
                        out = []
        if out:
            yield batch_of()

    return files.select(id, content).mapInArrow(run, schema)
