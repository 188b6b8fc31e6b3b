"""Generate malformed CSV and JSON landing files. All records and errors are synthetic."""

import json

from pyspark.sql.types import DateType, FractionalType, IntegralType, StructType

from pitwall.sources.feeds import FEEDS, Format

# Raw values, exactly as they appear in a file.
BAD_CSV_FIELDS = (
    "",
    '""',
    "\\N",
    "n/a",
    "TBC",
    "1.5.1",
    "2021-02-30",
    '"a,b"',
    " x ",
    "99999999999999999999x",
)
BAD_JSON_VALUES = (
    "null",
    '"7"',
    '"\\\\N"',
    "8.110",
    "1e3",
    "-0",
    '""',
    '"\\u00fc\\"q\\""',
    "99999999999999999999",
)
BAD_JSON_LINES = (
    "null",
    "12",
    "[]",
    "[1,2]",
    '[{"ID":1},{"ID":2}]',
    "{'ID':1}",
    '{"ID":1} junk',
    "{}{}",
    "}",
)
BAD_JSON_LINES += ('{"ID":1},{"ID":2}]', '{"ID":1},{"ID":2}', '{"ID":1}\r{"ID":2}')
BAD_JSON_ARRAYS = (
    '{"ID":1}',
    *(
        '[{"ID":1}]' + suffix
        for suffix in (" junk", '[{"ID":1}]', ',[{"ID":1}]', ",[{}]]", "]")
    ),
)


def generate_malformed_files(chance, file_dates):
    """Generate ``landing_files`` rows with malformed files and one empty file per feed and date."""
    files = [{"feed": "weather", "content": "sunny", "file_date": file_dates[0]}]
    for file_date in file_dates:
        for feed in FEEDS:
            generate_file = (
                _generate_csv_file
                if feed.format.provider == "csv"
                else _generate_json_file
            )
            ids = range(1, 60) if feed.merge_key else range(1, 7)
            contents = [
                generate_file(chance, feed, ids),
                generate_file(chance, feed, ids[-1:]),
                "",
            ]
            if feed.format is Format.JSON_ARRAY:
                contents += [
                    _substitute_id_column(feed, template)
                    for template in BAD_JSON_ARRAYS
                ]
            files += [
                {"feed": feed.name, "content": content, "file_date": file_date}
                for content in contents
            ]
    return [{"file_id": file_id, **file} for file_id, file in enumerate(files)]


def _substitute_id_column(feed, template):
    return template.replace("ID", feed.schema.names[0])


def _generate_value(chance, field):
    if isinstance(field.dataType, StructType):
        return _generate_json_object(chance, field.dataType, None)
    if isinstance(field.dataType, IntegralType):
        return str(
            chance.choice((2020, 2021))
            if field.name == "year"
            else chance.randint(1, 6)
        )
    if isinstance(field.dataType, FractionalType):
        return chance.choice(("0", "7.5", "25"))
    if isinstance(field.dataType, DateType):
        return '"2020-02-29"'
    return json.dumps(
        chance.choice(("Ring, North", "Größe", "Club")), ensure_ascii=False
    )


def _generate_csv_file(chance, feed, ids):
    lines = ["", "Respelled,HEADER"] if feed.format is Format.CSV_WITH_HEADER else []
    for record_id in ids:
        fields = [
            str(record_id),
            *(_generate_value(chance, field) for field in feed.schema[1:]),
            "extra",
        ]
        fields = [
            chance.choice(BAD_CSV_FIELDS) if chance.random() < 0.08 else field
            for field in fields
        ]
        line = ",".join(
            fields[: chance.choice((3, len(fields), *[len(fields) - 1] * 8))]
        )
        lines += chance.choice(([line], [line], [line, line], [line, "", "  "]))
    return chance.choice(("\n", "\r\n")).join(lines) + chance.choice(("", "\n"))


def _generate_json_object(chance, schema, record_id):
    values = {field.name: _generate_value(chance, field) for field in schema}
    if record_id is not None:
        values[schema.names[0]] = str(record_id)
    values = {
        name: chance.choice(BAD_JSON_VALUES) if chance.random() < 0.08 else value
        for name, value in values.items()
    }
    extra_fields = chance.choice(
        (
            {},
            {"flag": "true"},
            {"tags": "[1]"},
            {"note": "null"},
            {"mix": "1"},
            {"mix": "{}"},
        )
    )
    pairs = (
        f'"{name}": {value}'
        for name, value in (values | extra_fields).items()
        if chance.random() < 0.97
    )
    return "{" + ", ".join(pairs) + "}"


def _generate_json_file(chance, feed, ids):
    records = [
        _generate_json_object(chance, feed.schema, record_id) for record_id in ids
    ]
    if feed.format is Format.JSON_ARRAY:
        json_array = "[\n " + ",\n ".join(records + records[:1]) + "\n]\n"
        return (
            json_array
            if len(records) > 1
            else chance.choice(("[]", json_array[:-4], json_array[:40]))
        )
    lines = [*records, records[0], records[0][:-1], records[0][:25], "", " "]
    lines += [_substitute_id_column(feed, line) for line in BAD_JSON_LINES]
    return chance.choice(("\n", "\r\n")).join(lines)
