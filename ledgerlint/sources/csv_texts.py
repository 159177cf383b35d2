"""CSV files that are held as text, one file in each row of a table.

Every file is read by its own header, so files may differ in the order and
number of their columns. A file is read in one task, its records one after the
other; files that together are large are read side by side.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.functions.parsing import ASCII_SPACE
from ledgerlint.functions.tokens import MISSING_TOKENS, as_read

# Records handed to Spark at a time.
_RECORDS = 10_000


def read_records(text: str) -> Iterator[list[str]]:
    """The fields of each record, header first. Lines of nothing but white space between records are left out."""
    taken: list[str] = []

    def lines() -> Iterator[str]:
        for line in io.StringIO(text, newline=""):
            taken.append(line)
            yield line

    for fields in csv.reader(lines()):
        blank = not any(line.strip(ASCII_SPACE) for line in taken)
        taken.clear()
        if not blank:
            yield fields


def _numbered(text: str | None, columns: Sequence[str]) -> Iterator[tuple]:
    """row_number, the wanted fields, the other ones by name, and all fields of a record that has too many."""
    records = read_records((text or "").removeprefix("\ufeff"))
    header = next(records, [])
    places = {name: header.index(name) for name in dict.fromkeys(header)}
    wanted = [places.pop(name, len(header)) for name in columns]
    for number, fields in enumerate(records, 2):
        surplus = fields if len(fields) > len(header) else None
        fields = fields + [None] * (len(header) - len(fields) + 1)
        yield number, *[None if surplus or place == len(header) else fields[place] for place in wanted], [] if surplus else [(n, fields[p]) for n, p in places.items()], surplus


def parse_csv_texts(files: DataFrame, columns: Sequence[str], content: str = "content", tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """One row per record of the CSV files in `content`, with the other columns of `files`.

    `row_number` counts the records of a file from 2. Then come `columns`, found
    by their exact names in the file's header (the first one, if a name
    repeats), and `other_fields`, a map of all further columns. Missing-value
    tokens, columns that the file lacks and absent last fields are null. A record
    with more fields than the header can't be read: it has all its fields in
    `unreadable`, and null in the others. A null or empty text has no records.
    """
    kept = [c for c in files.columns if c != content]
    texts = pa.list_(pa.string())
    kinds = [pa.int64(), *[pa.string()] * len(columns), pa.map_(pa.string(), pa.string()), texts]
    names = ["row_number", *columns, "other_fields", "unreadable"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            rows, owners = [], []
            for place in range(batch.num_rows):
                for record in _numbered(batch.column(content)[place].as_py(), columns):
                    rows.append(record)
                    owners.append(place)
                    if len(rows) == _RECORDS:
                        yield packed(batch, rows, owners)
                        rows, owners = [], []
            if rows:
                yield packed(batch, rows, owners)

    def packed(batch: pa.RecordBatch, rows: list[tuple], owners: list[int]) -> pa.RecordBatch:
        fields = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(owners)) for c in kept], *fields], [*kept, *names])

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema if f.name != content]
    schema = ", ".join([*types, "row_number bigint", *[f"`{c}` string" for c in columns], "other_fields map<string,string>", "unreadable array<string>"])
    parsed = files.mapInArrow(read, schema)
    as_text = {c: as_read(F.col(f"`{c}`"), tokens) for c in columns}
    return parsed.withColumns(as_text | {"other_fields": F.transform_values("other_fields", lambda _, value: as_read(value, tokens))})


def csv_file_texts(spark: SparkSession, path: str) -> DataFrame:
    """The CSV files under `path` as rows of file_path and content."""
    return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))
