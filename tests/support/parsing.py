"""Pure-Python reference parsers for landing files, used to verify the Spark readers."""

import csv
import json
import re
import struct
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    IntegralType,
    StringType,
    StructType,
)

from pitwall.sources.feeds import Format


class RawJsonNumber(str):
    """A JSON number that preserves its original text representation."""


def read_feed_files(archive_dir, feed):
    files = pq.read_table(f"{archive_dir}/landing_files.parquet").to_pylist()
    return [file for file in files if file["feed"] == feed.name]


def split_nonblank_lines(content):
    return [line for line in re.split(r"\r?\n", content) if line.strip(" \t\r")]


def json_or_none(text):
    try:
        return json.loads(text, parse_int=RawJsonNumber, parse_float=RawJsonNumber)
    except json.JSONDecodeError:
        return None


def parse_csv_fields(line, num_fields):
    fields = next(csv.reader([line]))
    return [field or None for field in (fields + [""] * num_fields)[:num_fields]]


def read_feed_records(archive_dir, feed):
    """Parse all of a feed's files into dictionaries keyed by column name, including ``file_date``."""
    return [
        {**dict(zip(feed.columns, values)), "file_date": file["file_date"]}
        for file in read_feed_files(archive_dir, feed)
        for values in parse_file(feed, file["content"])
    ]


def parse_file(feed, content):
    lines = split_nonblank_lines(content)
    if feed.format.provider == "csv":
        rows = (
            parse_csv_fields(line, len(feed.schema))
            for line in lines[feed.format is Format.CSV_WITH_HEADER :]
        )
        return [
            [_from_text(text, field.dataType) for text, field in zip(row, feed.schema)]
            for row in rows
        ]
    if feed.format is Format.JSON_LINES:
        objects = map(json_or_none, lines)
    else:
        array = json_or_none(content) if lines else []
        objects = array if isinstance(array, list) else [None]
    return [
        list(_from_json(value if isinstance(value, dict) else {}, feed.schema).values())
        for value in objects
    ]


def _from_json(value, data_type):
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return {
            field.name: _from_json(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, (StringType, DateType)) or isinstance(
        value, RawJsonNumber
    ):
        return _from_text(value and str(value), data_type)
    return None


def _from_text(text, data_type):
    if text is None or isinstance(data_type, StringType):
        return text
    try:
        if isinstance(data_type, DateType):
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        if isinstance(data_type, IntegralType):
            bound = 2**31 if isinstance(data_type, IntegerType) else 2**63
            return int(text) if -bound <= int(text) < bound else None
        return (
            struct.unpack("f", struct.pack("f", float(text)))[0]
            if isinstance(data_type, FloatType)
            else float(text)
        )
    except ValueError:
        return None
